"""Report plans over a folder of raw tables: ``fn(spark, root) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pnlspread.operators import combined as cb
from pnlspread.operators import reports as rp
from pnlspread.operators import totals
from pnlspread.operators.pivots import pivot
from pnlspread.operators.three import combined_from_wide, wide_pieces
from pnlspread.plans.allocation import reconciled, three_wide
from pnlspread.plans.inputs import Inputs
from pnlspread.schemas import SENTINEL_LEDGER


def _detail(spark: SparkSession, root: str) -> DataFrame:
    return combined_from_wide(three_wide(Inputs(spark, root)).wide, "alloc", keep_sentinel=False)


def combined_detail(spark: SparkSession, root: str) -> DataFrame:
    """Combined Detail of every ready dataset."""
    return _detail(spark, root)


def combined_detail_actual(spark: SparkSession, root: str) -> DataFrame:
    """Combined before adjustment (unrepaired Actual) of every ready dataset."""
    return combined_from_wide(three_wide(Inputs(spark, root)).wide, "actual", keep_sentinel=True)


def combined_summary(spark: SparkSession, root: str) -> DataFrame:
    """Combined Summary: per-account totals of every ready dataset."""
    return cb.combined_summary(_detail(spark, root))


def combined_pl(spark: SparkSession, root: str) -> DataFrame:
    """Combined PL: per-line totals over the three scopes."""
    return totals.combined_pl(reconciled(Inputs(spark, root)))


def detail_lines(inputs: Inputs) -> DataFrame:
    """Class and ledger of every line in Combined Detail, per dataset.

    A Master line reaches the detail when its class matches a pool of the
    dataset; finding them needs only PL lines and class names, not the allocation.
    """
    lines = inputs.ready_pl.select(
        "owner", "fund", F.lower("AllocationClass").alias("AllocationClass"), "LedgerAccount"
    ).where(F.col("LedgerAccount") != SENTINEL_LEDGER)
    pools = inputs.ready_tranche.select(
        "owner", "fund", F.lower("AllocationClass").alias("AllocationClass")
    ).distinct()
    return lines.distinct().join(pools, ["owner", "fund", "AllocationClass"], "left_semi")


def detail_ledgers(inputs: Inputs) -> list[str]:
    """The ledgers of Combined Detail in order; they become the pivots' columns."""
    return sorted(r[0] for r in detail_lines(inputs).select("LedgerAccount").distinct().collect())


def _pivot(spark: SparkSession, root: str, kind: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return pivot(reconciled(inputs), kind, detail_ledgers(inputs))


def pivot_all(spark: SparkSession, root: str) -> DataFrame:
    """Combined Detail pivot: Master, Onshore and Offshore P&L per ledger column."""
    return _pivot(spark, root, "ALL")


def pivot_master(spark: SparkSession, root: str) -> DataFrame:
    """Combined Detail pivot of Master P&L per ledger column."""
    return _pivot(spark, root, "Master")


def pivot_onshore(spark: SparkSession, root: str) -> DataFrame:
    """Combined Detail pivot of Onshore P&L per ledger column."""
    return _pivot(spark, root, "Onshore")


def pivot_offshore(spark: SparkSession, root: str) -> DataFrame:
    """Combined Detail pivot of Offshore P&L per ledger column."""
    return _pivot(spark, root, "Offshore")


def pivot_total(spark: SparkSession, root: str) -> DataFrame:
    """Combined Detail pivot of total P&L per ledger column."""
    return _pivot(spark, root, "Total")


def report_top100(spark: SparkSession, root: str) -> DataFrame:
    """The first 100 Combined Detail rows of each dataset, in report order."""
    base = reconciled(Inputs(spark, root))
    return rp.preview(combined_from_wide(wide_pieces(base, rp.first_lines(base)), "alloc", keep_sentinel=False))


def filter_options_classes(spark: SparkSession, root: str) -> DataFrame:
    """Class choices of each dataset's report filters."""
    return rp.class_choices(detail_lines(Inputs(spark, root)))


def filter_options_ledgers(spark: SparkSession, root: str) -> DataFrame:
    """Ledger choices of each dataset's report filters."""
    return rp.ledger_choices(detail_lines(Inputs(spark, root)))


def report_filter_detail(spark: SparkSession, root: str) -> DataFrame:
    """Combined Detail requests served: rows within each request's choices."""
    inputs = Inputs(spark, root, requested_only=True)
    return rp.detail_for_requests(combined_from_wide(three_wide(inputs).wide, "alloc", keep_sentinel=False), inputs.tables.report_requests())


def report_filter_class(spark: SparkSession, root: str) -> DataFrame:
    """Combined Summary requests served: account totals within each request's classes."""
    inputs = Inputs(spark, root, requested_only=True)
    summary = cb.combined_summary(combined_from_wide(three_wide(inputs).wide, "alloc", keep_sentinel=False))
    return rp.summary_for_requests(summary, inputs.tables.report_requests())


def serve_report_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every queued report request answered in long form (request, row keys, measure, value)."""
    inputs = Inputs(spark, root, requested_only=True)
    three = three_wide(inputs)
    wide = three.wide
    detail = combined_from_wide(wide, "alloc", keep_sentinel=False)
    actual = combined_from_wide(wide, "actual", keep_sentinel=True)
    return rp.all_reports_long(
        inputs.tables.report_requests(), detail, actual, cb.combined_summary(detail), totals.combined_pl(three.base), rp.wide_cells(wide)
    )
