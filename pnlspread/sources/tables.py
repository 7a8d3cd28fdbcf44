"""Typed reads of the raw tables of the service.

Each table is one Parquet dataset under a root folder.  Reads use the fixed
schemas of :mod:`pnlspread.schemas`, so a missing column fails fast instead
of being inferred, and Catalyst prunes columns and pushes filters into the
scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pnlspread import schemas


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Parquet at ``path`` read with ``schema``; the columns come back in schema order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


@dataclass(frozen=True)
class Tables:
    """The raw tables under ``root``: ``<root>/<name>.parquet``."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def uploads(self) -> DataFrame:
        """fund_uploads: one row per uploaded workbook."""
        return read_table(self.spark, self.path("fund_uploads"), schemas.FUND_UPLOADS)

    def tranche_rows(self) -> DataFrame:
        """tranche_rows: TrancheData sheet rows as landed."""
        return read_table(self.spark, self.path("tranche_rows"), schemas.TRANCHE_ROWS)

    def pl_rows(self) -> DataFrame:
        """pl_rows: PL sheet rows as landed."""
        return read_table(self.spark, self.path("pl_rows"), schemas.PL_ROWS)

    def run_requests(self) -> DataFrame:
        """run_requests: one row per press of Run Allocation."""
        return read_table(self.spark, self.path("run_requests"), schemas.RUN_REQUESTS)

    def report_requests(self) -> DataFrame:
        """report_requests: one row per report view or download."""
        return read_table(self.spark, self.path("report_requests"), schemas.REPORT_REQUESTS)
