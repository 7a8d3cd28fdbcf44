"""Allocation results must stay cheap to plan and to build on, however many steps use them."""

from __future__ import annotations

from pnlspread.operators.allocate import allocate
from pnlspread.operators.three import allocate_three

KEYS = ["owner", "fund"]


def tables(spark):
    # two spellings of one class share account 7
    tranche = spark.createDataFrame(
        [("o", "f", c, a, g, t) for c, a, g, t in [("Alpha", 7, 10, 1), ("ALPHA", 7, 20, 2), ("ALPHA", 8, 30, 0), ("Beta", 9, 5, 1), ("Idle", 10, 5, 2)]],
        "owner string, fund string, AllocationClass string, AccountSegmentID long, AdjustedBeginningGross int, TrancheTag int",
    ).selectExpr("owner", "fund", "AllocationClass", "AccountSegmentID", "cast(AdjustedBeginningGross as decimal(18,4)) AdjustedBeginningGross", "TrancheTag")
    pl = spark.createDataFrame(
        [("o", "f", c, code, ledger, a, b) for c, code, ledger, a, b in [("alpha", "1", "Fees", 100, 10), ("alpha", None, "Rent", 50, 5), ("Beta", "2", "Fees", 33, 0)]],
        "owner string, fund string, AllocationClass string, AllocationClassCode string, LedgerAccount string, a int, b int",
    ).selectExpr(*KEYS, "AllocationClass", "AllocationClassCode", "LedgerAccount", "cast(a as decimal(24,12)) Amount", "cast(b as decimal(24,12)) Amount1", "cast(b as decimal(24,12)) Amount2", "cast(b as decimal(24,12)) Amount3")
    return tranche, pl


def test_plans_on_results_are_short(spark):
    """Every use of the results repeats their plan, so it must not hold the steps before them."""
    three = allocate_three(*tables(spark), KEYS)
    for rows in (three.wide, three.long):
        plan = rows._jdf.queryExecution().analyzed().toString()
        assert len(plan.splitlines()) < 60
