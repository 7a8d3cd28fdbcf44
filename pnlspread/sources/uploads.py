"""The upload log: datasets, routed sheets, current uploads, readiness.

A dataset is (owner, fund with outer blanks removed).  Each workbook lists
its sheet names as typed; a name routes rows to the TrancheData or PL input
once every space is removed.  A later upload of a sheet replaces earlier
ones: the current upload of a dataset sheet is the one with the greatest
``uploaded_at``, ties to the greater ``upload_id``, whenever it landed.

All of these are aggregations over the upload log (one row per workbook),
partially aggregated before their shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pnlspread.functions.text import fund_key, names_contain, squeeze_spaces
from pnlspread.schemas import PL_SHEET, TRANCHE_SHEET

ROUTED_SHEETS = (TRANCHE_SHEET, PL_SHEET)


def sheet_uploads(uploads: DataFrame) -> DataFrame:
    """One row per (upload_id, sheet) for each routed sheet an upload lists.

    Columns: owner, fund (trimmed), sheet ('TrancheData' or 'PL'), upload_id,
    uploaded_at, landed_at.
    """
    routed = F.filter(
        F.array(*[F.lit(s) for s in ROUTED_SHEETS]),
        lambda s: F.exists(F.col("sheet_names"), lambda n: squeeze_spaces(n) == s),
    )
    return uploads.select(
        "owner",
        fund_key(F.col("fund")).alias("fund"),
        F.explode(routed).alias("sheet"),
        "upload_id",
        "uploaded_at",
        "landed_at",
    )


def latest_upload(sheet_rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``: the upload with the greatest (uploaded_at, upload_id).

    Returns ``keys`` + upload_id, uploaded_at, landed_at.
    """
    best = F.max(F.struct("uploaded_at", "upload_id", "landed_at")).alias("best")
    return sheet_rows.groupBy(*keys).agg(best).select(
        *keys, "best.upload_id", "best.uploaded_at", "best.landed_at"
    )


def current_uploads(uploads: DataFrame) -> DataFrame:
    """Current upload of every dataset sheet: owner, fund, sheet, upload_id, ..."""
    return latest_upload(sheet_uploads(uploads), ["owner", "fund", "sheet"])


def current_upload_ids(uploads: DataFrame, sheet: str) -> DataFrame:
    """(upload_id, owner, fund) of the current uploads of one sheet."""
    return current_uploads(uploads).where(F.col("sheet") == sheet).select("upload_id", "owner", "fund")


def fund_readiness(uploads: DataFrame) -> DataFrame:
    """Per dataset with any upload: has_tranche, has_pl and ready (both)."""
    return (
        uploads.select(
            "owner",
            fund_key(F.col("fund")).alias("fund"),
            names_contain(F.col("sheet_names"), TRANCHE_SHEET).alias("t"),
            names_contain(F.col("sheet_names"), PL_SHEET).alias("p"),
        )
        .groupBy("owner", "fund")
        .agg(F.bool_or("t").alias("has_tranche"), F.bool_or("p").alias("has_pl"))
        .withColumn("ready", F.col("has_tranche") & F.col("has_pl"))
    )


def ready_datasets(uploads: DataFrame) -> DataFrame:
    """(owner, fund) of the datasets holding both a TrancheData and a PL upload."""
    return fund_readiness(uploads).where("ready").select("owner", "fund")


def list_funds(uploads: DataFrame) -> DataFrame:
    """Per dataset: first and last upload time and the number of uploads."""
    return (
        uploads.select("owner", fund_key(F.col("fund")).alias("fund"), "uploaded_at", "upload_id")
        .groupBy("owner", "fund")
        .agg(
            F.min("uploaded_at").alias("first_upload"),
            F.max("uploaded_at").alias("last_upload"),
            F.count_distinct("upload_id").alias("uploads"),
        )
    )


def unknown_sheets(uploads: DataFrame) -> DataFrame:
    """Listed sheets that route nowhere: one row per (upload_id, sheet_name as listed)."""
    return (
        uploads.select(
            "upload_id",
            "owner",
            fund_key(F.col("fund")).alias("fund"),
            F.explode(F.array_distinct("sheet_names")).alias("sheet_name"),
        )
        .where(~squeeze_spaces(F.col("sheet_name")).isin(*ROUTED_SHEETS))
    )
