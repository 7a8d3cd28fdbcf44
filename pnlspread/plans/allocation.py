"""Allocation plans over a folder of raw tables: ``fn(spark, root) -> DataFrame``.

Each function resolves the current sheets of every dataset from the upload
log and returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pnlspread import schemas
from pnlspread.operators import allocate as alloc
from pnlspread.operators import shares as sh
from pnlspread.operators import three
from pnlspread.plans.inputs import Inputs
from pnlspread.schemas import DATASET

TRANCHE_COLUMNS = schemas.CURRENT_TRANCHE.fieldNames()
OUTPUT = ["owner", "fund", *schemas.ALLOCATION_COLUMNS]


def load_current_tranche(spark: SparkSession, root: str) -> DataFrame:
    """Clean rows of each dataset's current TrancheData upload."""
    return Inputs(spark, root).tranche


def load_current_pl(spark: SparkSession, root: str) -> DataFrame:
    """Clean rows of each dataset's current PL upload."""
    return Inputs(spark, root).pl


def _tagged(spark: SparkSession, root: str, scope: alloc.Scope) -> DataFrame:
    return Inputs(spark, root).tranche.where(scope.takes_account())


def tranche_master_untagged(spark: SparkSession, root: str) -> DataFrame:
    """Current tranche rows whose TrancheTag is null or 0."""
    return _tagged(spark, root, alloc.UNTAGGED_MASTER_SCOPE)


def tranche_onshore(spark: SparkSession, root: str) -> DataFrame:
    """Current tranche rows tagged 1."""
    return _tagged(spark, root, alloc.ONSHORE_SCOPE)


def tranche_offshore(spark: SparkSession, root: str) -> DataFrame:
    """Current tranche rows tagged 2."""
    return _tagged(spark, root, alloc.OFFSHORE_SCOPE)


def _scope_amounts(spark: SparkSession, root: str, scope: alloc.Scope) -> DataFrame:
    pl = Inputs(spark, root).pl
    return pl.where(scope.takes_line()).select(
        "owner",
        "fund",
        "upload_id",
        "row_no",
        "AllocationClass",
        "AllocationClassCode",
        "LedgerAccount",
        F.col(scope.amount).alias("Amount"),
    )


def pl_onshore(spark: SparkSession, root: str) -> DataFrame:
    """Current PL rows with a nonzero onshore part, that part as Amount."""
    return _scope_amounts(spark, root, alloc.ONSHORE_SCOPE)


def pl_offshore(spark: SparkSession, root: str) -> DataFrame:
    """Current PL rows with a nonzero offshore part, that part as Amount."""
    return _scope_amounts(spark, root, alloc.OFFSHORE_SCOPE)


def pl_master_amount3(spark: SparkSession, root: str) -> DataFrame:
    """Current PL rows with a nonzero master-only part (Amount3), that part as Amount."""
    return _scope_amounts(spark, root, alloc.UNTAGGED_MASTER_SCOPE)


def _accounts(spark: SparkSession, root: str) -> DataFrame:
    return sh.pool_accounts(Inputs(spark, root).tranche_rows, DATASET).persist()


def class_gross(spark: SparkSession, root: str) -> DataFrame:
    """Total capital of each exact class per dataset."""
    return sh.class_gross(_accounts(spark, root), DATASET)


def class_share(spark: SparkSession, root: str) -> DataFrame:
    """Each account's exact share of its class capital, before repair."""
    return sh.class_share(_accounts(spark, root), DATASET)


def share_residual(spark: SparkSession, root: str) -> DataFrame:
    """Per class: sum of shares and how far it misses one."""
    shares = sh.class_share(_accounts(spark, root), DATASET)
    return sh.share_residual(sh.share_stats(shares, DATASET), DATASET)


def share_holder(spark: SparkSession, root: str) -> DataFrame:
    """Per class: the residual holder and its repaired share."""
    shares = sh.class_share(_accounts(spark, root), DATASET)
    return sh.share_holder(sh.share_stats(shares, DATASET), DATASET)


def share_normalised(spark: SparkSession, root: str) -> DataFrame:
    """Final shares, repaired so each class adds up to exactly one."""
    return sh.normalised_shares(_accounts(spark, root), DATASET)


def pl_prepared(spark: SparkSession, root: str) -> DataFrame:
    """Current PL collapsed to one amount per lower class, code and ledger."""
    return alloc.pl_lines(Inputs(spark, root).pl, DATASET)


def _master(spark: SparkSession, root: str) -> alloc.Allocation:
    inputs = Inputs(spark, root)
    return alloc.allocate(inputs.ready_tranche, inputs.ready_pl, DATASET)


def pl_allocated(spark: SparkSession, root: str) -> DataFrame:
    """Master Actual amounts: each account's rounded piece of each line."""
    return _master(spark, root).pieces.select(
        *DATASET,
        "pool",
        "AllocationClass",
        "AllocationClassCode",
        "LedgerAccount",
        "AccountSegmentID",
        "EP",
        "Actual",
    )


def ledger_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Per Master line: allocated sum, ledger amount and the difference to place."""
    return _master(spark, root).recon


def allocation_master(spark: SparkSession, root: str) -> DataFrame:
    """Master allocation with the rounding difference on each class's holder."""
    return _master(spark, root).result


def _single_scope(spark: SparkSession, root: str, scope: alloc.Scope) -> DataFrame:
    inputs = Inputs(spark, root)
    run = alloc.allocate_scopes(inputs.ready_tranche, inputs.ready_pl, DATASET, (scope,))
    return run.result.select(*OUTPUT)


def allocation_onshore(spark: SparkSession, root: str) -> DataFrame:
    """Onshore allocation: tag-1 accounts, Amount1."""
    return _single_scope(spark, root, alloc.ONSHORE_SCOPE)


def allocation_offshore(spark: SparkSession, root: str) -> DataFrame:
    """Offshore allocation: tag-2 accounts, Amount2."""
    return _single_scope(spark, root, alloc.OFFSHORE_SCOPE)


def allocation_master_untagged(spark: SparkSession, root: str) -> DataFrame:
    """Alternative Master: untagged accounts, Amount3."""
    return _single_scope(spark, root, alloc.UNTAGGED_MASTER_SCOPE)


def reconciled(inputs: Inputs) -> three.Reconciled:
    """Shares and reconciled lines of every ready dataset, without their pieces."""
    return three.reconcile_three(inputs.ready_tranche, inputs.ready_pl, DATASET)


def three_wide(inputs: Inputs) -> three.ThreeScopes:
    """Master, Onshore and Offshore pieces of every ready dataset, side by side."""
    return three.allocate_three(inputs.ready_tranche, inputs.ready_pl, DATASET)


def three_scopes(inputs: Inputs) -> DataFrame:
    """Master, Onshore and Offshore allocations of every ready dataset, one row per scope piece."""
    return three_wide(inputs).long.select("owner", "fund", "alloc_type", *schemas.ALLOCATION_COLUMNS)


def allocation_three(spark: SparkSession, root: str) -> DataFrame:
    """The Run Allocation result: three scopes of every ready dataset."""
    return three_scopes(Inputs(spark, root))
