"""Clean sheet rows: current tranche and PL tables, and the quarantine list.

Sheet rows land as read, so a row can arrive twice (same upload_id and row_no,
identical) and can miss the fields the allocation needs.  Rows are kept once
per (upload_id, row_no); rows without class or account (tranche) or without
class or ledger (PL) are quarantined.  Repeated deliveries are identical rows,
so deduplication is a hash aggregation on the whole row (``distinct``), with
partial aggregation before its shuffle; the key includes row_no, which
spreads any single large upload evenly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pnlspread import schemas
from pnlspread.functions.decimals import half_up
from pnlspread.functions.sizing import sized_broadcast
from pnlspread.schemas import PL_SHEET, TRANCHE_SHEET
from pnlspread.sources.uploads import current_upload_ids

ROW_KEY = ["upload_id", "row_no"]


def usable_tranche(rows: DataFrame) -> DataFrame:
    """Tranche rows with class and account present, gross in cents; repeated deliveries kept."""
    return rows.where(F.col("AllocationClass").isNotNull() & F.col("AccountSegmentID").isNotNull()).withColumn(
        "AdjustedBeginningGross", half_up(F.col("AdjustedBeginningGross"), 2, 15)
    )


def clean_tranche(rows: DataFrame) -> DataFrame:
    """Tranche rows once per (upload_id, row_no), class and account present, gross in cents."""
    return usable_tranche(rows).distinct()


def clean_pl(rows: DataFrame) -> DataFrame:
    """PL rows once per (upload_id, row_no), class and ledger present, values as landed."""
    return rows.where(F.col("AllocationClass").isNotNull() & F.col("LedgerAccount").isNotNull()).distinct()


def rows_of_uploads(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """Rows whose upload_id is in ``chosen`` (upload_id + tag columns), tagged.

    ``chosen`` holds one row per upload (a few per dataset); it is broadcast
    after a size check so the sheet rows are filtered where they are read.
    """
    return rows.join(sized_broadcast(chosen), "upload_id")


def current_tranche_rows(uploads: DataFrame, tranche_rows: DataFrame) -> DataFrame:
    """Usable rows of each dataset's current TrancheData upload, repeated deliveries not yet removed.

    Account-level aggregations remove repeats inside their own partitions
    (see :func:`pnlspread.operators.shares.pool_accounts`), which saves a
    shuffle of the largest input.
    """
    chosen = current_upload_ids(uploads, TRANCHE_SHEET)
    return usable_tranche(rows_of_uploads(tranche_rows, chosen)).select(*schemas.CURRENT_TRANCHE.fieldNames())


def current_tranche(uploads: DataFrame, tranche_rows: DataFrame) -> DataFrame:
    """Clean rows of each dataset's current TrancheData upload (CURRENT_TRANCHE columns)."""
    return current_tranche_rows(uploads, tranche_rows).distinct()


def current_pl(uploads: DataFrame, pl_rows: DataFrame) -> DataFrame:
    """Clean rows of each dataset's current PL upload (CURRENT_PL columns)."""
    chosen = current_upload_ids(uploads, PL_SHEET)
    return clean_pl(rows_of_uploads(pl_rows, chosen)).select(*schemas.CURRENT_PL.fieldNames())


def _first_reason(checks: list[tuple[Column, str]]) -> Column:
    reason = F.lit(None).cast("string")
    for cond, label in reversed(checks):
        reason = F.when(cond, F.lit(label)).otherwise(reason)
    return reason


def tranche_problem(col=F.col) -> Column:
    """The first problem of a tranche row, null when it has none."""
    return _first_reason(
        [
            (col("AllocationClass").isNull(), "no class"),
            (col("AccountSegmentID").isNull(), "no account"),
            (col("AdjustedBeginningGross").isNull(), "no gross"),
            (col("TrancheTag").isNotNull() & ~col("TrancheTag").isin(0, 1, 2), "bad tag"),
        ]
    )


def pl_problem(col=F.col) -> Column:
    """The first problem of a PL row, null when it has none."""
    return _first_reason(
        [
            (col("AllocationClass").isNull(), "no class"),
            (col("LedgerAccount").isNull(), "no ledger"),
            (col("Amount").isNull(), "no amount"),
        ]
    )


def quarantine_rows(tranche_rows: DataFrame, pl_rows: DataFrame) -> DataFrame:
    """Sheet rows with a problem, every upload: sheet, upload_id, row_no, reason.

    Only 'no class', 'no account' and 'no ledger' rows are kept out of the
    current tables; 'no gross', 'bad tag' and 'no amount' are reported only.
    """
    tranche = (
        tranche_rows.select(*ROW_KEY, tranche_problem().alias("reason"))
        .where(F.col("reason").isNotNull())
        .withColumn("sheet", F.lit(TRANCHE_SHEET))
    )
    pl = (
        pl_rows.select(*ROW_KEY, pl_problem().alias("reason"))
        .where(F.col("reason").isNotNull())
        .withColumn("sheet", F.lit(PL_SHEET))
    )
    return (
        tranche.unionByName(pl)
        .distinct()
        .select("sheet", "upload_id", "row_no", "reason")
    )
