"""Laws of the allocation that hold on any input."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from pnlspread.operators.allocate import allocate
from pnlspread.operators.shares import normalised_shares, pool_accounts
from pnlspread.plans import allocation
from pnlspread.plans.inputs import Inputs
from pnlspread.sources.sheets import current_tranche
from pnlspread.sources.uploads import current_uploads
from tests.conftest import data_dir, spark_rows

KEYS = ["owner", "fund"]


def test_shares_sum_to_one_in_pools_with_a_holder(spark):
    inputs = Inputs(spark, data_dir("odd"))
    shares = normalised_shares(pool_accounts(inputs.tranche, KEYS), KEYS)
    sums = shares.groupBy(*KEYS, "AllocationClass").agg(
        F.sum("EP").alias("s"), F.sum(F.col("IsHolder").cast("int")).alias("holders")
    ).collect()
    assert sums
    for r in sums:
        assert r.holders in (0, 1)
        if r.holders == 1:
            assert r.s == Decimal(1)
        else:
            assert r.s is None


def test_single_pool_lines_reconcile(spark):
    result = allocation.allocation_master(spark, data_dir("odd"))
    per_line = (
        result.where(F.col("LedgerAccount") != "0")
        .groupBy(*KEYS, "AllocationClass", "AllocationClassCode", "LedgerAccount")
        .agg(
            F.count_distinct("pool").alias("pools"),
            F.sum(F.coalesce("AllocatedPL", F.lit(0))).alias("allocated"),
            F.max("AllocatedPLSUM").alias("total"),
            F.max("LedgerAmountDiff").alias("diff"),
            F.max(F.when(F.col("EP").isNotNull(), 1)).alias("has_share"),
        )
        .where("pools = 1 and has_share = 1")
        .collect()
    )
    assert per_line
    for r in per_line:
        assert r.allocated == r.total + r.diff


def test_independent_of_row_order_and_partitioning(spark):
    inputs = Inputs(spark, data_dir("sf0.001"))
    base = allocate(inputs.ready_tranche, inputs.ready_pl, KEYS).result
    shuffled = allocate(
        inputs.ready_tranche.repartition(7, "AccountSegmentID").orderBy(F.rand(5)),
        inputs.ready_pl.repartition(3).orderBy(F.rand(9)),
        KEYS,
    ).result
    assert spark_rows(base) == spark_rows(shuffled)


def test_repeated_rows_count_once(spark):
    inputs = Inputs(spark, data_dir("sf0.001"))
    doubled_rows = inputs.tables.tranche_rows().unionByName(inputs.tables.tranche_rows())
    again = current_tranche(inputs.uploads, doubled_rows)
    assert spark_rows(again) == spark_rows(inputs.tranche)
