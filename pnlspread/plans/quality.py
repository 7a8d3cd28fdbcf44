"""Data-quality, upload-log and history plans: ``fn(spark, root) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pnlspread.operators import allocate as alloc
from pnlspread.operators import checks as ck
from pnlspread.operators import history as hs
from pnlspread.operators import mistakes
from pnlspread.operators import shares as sh
from pnlspread.operators import totals
from pnlspread.plans.allocation import reconciled
from pnlspread.plans.inputs import Inputs
from pnlspread.schemas import DATASET
from pnlspread.sources import sheets as st
from pnlspread.sources import uploads as up


def list_funds(spark: SparkSession, root: str) -> DataFrame:
    """Every owner's funds with any upload, with first and last upload times."""
    return up.list_funds(Inputs(spark, root).uploads)


def fund_readiness(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset: whether TrancheData and PL uploads exist, and so whether it may run."""
    return up.fund_readiness(Inputs(spark, root).uploads)


def check_unknown_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Listed workbook sheets that are neither TrancheData nor PL."""
    return up.unknown_sheets(Inputs(spark, root).uploads)


def quarantine_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw sheet rows that cannot be allocated, with the first reason."""
    tables = Inputs(spark, root).tables
    return st.quarantine_rows(tables.tranche_rows(), tables.pl_rows())


def upload_history(spark: SparkSession, root: str) -> DataFrame:
    """Every upload of each dataset sheet in order, with the current one marked."""
    return hs.upload_history(Inputs(spark, root).uploads)


def late_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Uploads that landed after a newer upload of the same dataset sheet."""
    return hs.late_uploads(Inputs(spark, root).uploads)


def current_uploads_asof(spark: SparkSession, root: str) -> DataFrame:
    """For each run request, the uploads current at request time."""
    inputs = Inputs(spark, root)
    return hs.uploads_asof(inputs.tables.run_requests(), inputs.uploads)


def restatement_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Run requests answered before an upload of their as-of state had landed."""
    inputs = Inputs(spark, root)
    requests = inputs.tables.run_requests()
    asof = hs.uploads_asof(requests, inputs.uploads)
    return hs.restatement_candidates(asof, requests, inputs.uploads)


def tranche_upload_changes(spark: SparkSession, root: str) -> DataFrame:
    """Accounts added, removed or re-valued between consecutive TrancheData uploads."""
    inputs = Inputs(spark, root)
    return hs.tranche_changes(inputs.uploads, inputs.tables.tranche_rows())


def check_unallocated_pl(spark: SparkSession, root: str) -> DataFrame:
    """PL lines of ready datasets whose class has no accounts."""
    inputs = Inputs(spark, root)
    return ck.unallocated_lines(alloc.pl_lines(inputs.ready_pl, DATASET), inputs.ready_tranche)


def suggest_pl_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class that P&L without accounts was probably meant for."""
    inputs = Inputs(spark, root)
    return mistakes.suggested_classes(alloc.pl_lines(inputs.ready_pl, DATASET), inputs.ready_tranche)


def misfiled_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Accounts that each TrancheData upload shares with its own dataset's past and with another's."""
    tables = Inputs(spark, root).tables
    return mistakes.misfiled_uploads(tables.uploads(), tables.tranche_rows())


def check_zero_gross_pools(spark: SparkSession, root: str) -> DataFrame:
    """Classes with zero or missing capital and the P&L they leave unplaced."""
    inputs = Inputs(spark, root)
    accounts = sh.pool_accounts(inputs.tranche_rows, DATASET)
    return ck.zero_gross_pools(accounts, alloc.pl_lines(inputs.pl, DATASET))


def check_class_case_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Classes written in several letter cases in one tranche sheet."""
    return ck.class_case_conflicts(Inputs(spark, root).tranche)


def check_duplicate_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts listed more than once in one class of a tranche sheet."""
    return ck.duplicate_accounts(Inputs(spark, root).tranche)


def check_code_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """PL lines whose class and ledger carry several class codes."""
    return ck.code_conflicts(Inputs(spark, root).pl)


def check_pl_split(spark: SparkSession, root: str) -> DataFrame:
    """PL rows whose onshore, offshore and master-only parts miss the total."""
    return ck.pl_split_gaps(Inputs(spark, root).pl)


def check_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Scope lines whose allocated pieces do not add up to the ledger amount."""
    return totals.reconciliation_gaps(reconciled(Inputs(spark, root)))


def check_share_sum(spark: SparkSession, root: str) -> DataFrame:
    """Classes whose final shares do not add up to exactly one."""
    accounts = sh.pool_accounts(Inputs(spark, root).tranche_rows, DATASET).persist()
    return ck.share_sum_misses(sh.normalised_shares(accounts, DATASET))


def scope_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset and scope: P&L to allocate, allocated, accounts and lines."""
    return totals.scope_totals(reconciled(Inputs(spark, root)))


def dataset_health(spark: SparkSession, root: str) -> DataFrame:
    """One data-quality line per dataset combining every check."""
    inputs = Inputs(spark, root)
    tables = inputs.tables
    current = up.current_uploads(inputs.uploads).select("upload_id", "sheet", *DATASET)
    quarantined = st.quarantine_rows(tables.tranche_rows(), tables.pl_rows()).join(current, ["upload_id", "sheet"])
    accounts = sh.pool_accounts(inputs.tranche_rows, DATASET)
    checks = [
        ck.count_per_dataset(quarantined, "quarantined"),
        ck.count_per_dataset(
            ck.unallocated_lines(alloc.pl_lines(inputs.ready_pl, DATASET), inputs.ready_tranche),
            "unallocated_lines",
        ),
        ck.count_per_dataset(ck.zero_gross_pools(accounts, alloc.pl_lines(inputs.pl, DATASET)), "zero_pools"),
        ck.count_per_dataset(ck.class_case_conflicts(inputs.tranche), "case_conflicts"),
        ck.count_per_dataset(ck.duplicate_accounts(inputs.tranche), "duplicate_accounts"),
        ck.count_per_dataset(ck.code_conflicts(inputs.pl), "code_conflicts"),
        ck.count_per_dataset(totals.reconciliation_gaps(reconciled(inputs)), "gaps"),
        ck.count_per_dataset(ck.pl_split_gaps(inputs.pl), "split_errors"),
    ]
    return ck.dataset_health(up.list_funds(inputs.uploads), up.fund_readiness(inputs.uploads), checks)
