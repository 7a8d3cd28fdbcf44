"""Inputs of the allocation plans, resolved from a folder of raw tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pnlspread import schemas
from pnlspread.functions.sizing import sized_broadcast
from pnlspread.functions.text import fund_key
from pnlspread.schemas import DATASET, PL_SHEET, TRANCHE_SHEET
from pnlspread.sources.sheets import clean_pl, rows_of_uploads, usable_tranche
from pnlspread.sources.sinks import stored
from pnlspread.sources.tables import Tables
from pnlspread.sources.uploads import current_uploads


@dataclass
class Inputs:
    """Current clean sheets of every dataset under ``root``.

    With ``requested_only``, only datasets that a report request names count as ready.
    """

    spark: SparkSession
    root: str
    requested_only: bool = False

    @cached_property
    def tables(self) -> Tables:
        return Tables(self.spark, self.root)

    @cached_property
    def uploads(self) -> DataFrame:
        return self.tables.uploads()

    @cached_property
    def current(self) -> DataFrame:
        """The current upload of every dataset sheet, computed once (one row per dataset sheet)."""
        return stored(current_uploads(self.uploads), "current-uploads")

    def _chosen(self, sheet: str) -> DataFrame:
        return self.current.where(F.col("sheet") == sheet).select("upload_id", "owner", "fund")

    @cached_property
    def tranche(self) -> DataFrame:
        """Current tranche rows of every dataset (load_current_tranche)."""
        return self.tranche_rows.distinct()

    @cached_property
    def pl(self) -> DataFrame:
        """Current PL rows of every dataset (load_current_pl)."""
        rows = rows_of_uploads(self.tables.pl_rows(), self._chosen(PL_SHEET))
        return clean_pl(rows).select(*schemas.CURRENT_PL.fieldNames())

    @cached_property
    def ready(self) -> DataFrame:
        """Datasets with both a current TrancheData and a current PL upload, broadcast-ready."""
        both = self.current.groupBy(*DATASET).agg(F.count_distinct("sheet").alias("_sheets"))
        if self.requested_only:
            wanted = self.tables.report_requests().select("owner", fund_key(F.col("fund")).alias("fund"))
            both = both.join(wanted, DATASET, "left_semi")
        return sized_broadcast(both.where(F.col("_sheets") == 2).select(*DATASET))

    @cached_property
    def tranche_rows(self) -> DataFrame:
        """Usable current tranche rows, repeats not yet removed (for account aggregations)."""
        rows = rows_of_uploads(self.tables.tranche_rows(), self._chosen(TRANCHE_SHEET))
        return usable_tranche(rows).select(*schemas.CURRENT_TRANCHE.fieldNames())

    @cached_property
    def ready_tranche(self) -> DataFrame:
        """Current tranche rows of ready datasets, repeats not yet removed.

        Every consumer aggregates accounts, which removes repeats in the same
        exchange (:func:`pnlspread.operators.shares.account_partitions`).
        """
        return self.tranche_rows.join(self.ready, DATASET, "left_semi")

    @cached_property
    def ready_pl(self) -> DataFrame:
        return self.pl.join(self.ready, DATASET, "left_semi")
