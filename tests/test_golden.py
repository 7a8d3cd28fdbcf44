"""A hand-worked allocation: ties, half cents, mixed-case PL classes, empty and zero pools.

Expected values were worked out with exact decimal arithmetic by hand.
"""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from pnlspread import schemas
from pnlspread.operators.allocate import allocate, allocate_scopes
from pnlspread.operators.three import allocate_three, reconcile_three

KEYS = ["owner", "fund"]

TRANCHE = [
    ("Alpha", 101, "100.00", 1), ("Alpha", 102, "100.00", 1), ("Alpha", 103, "100.00", 2),
    ("Beta", 201, "250.00", None), ("Beta", 202, "750.00", 1), ("Beta", 203, "-100.00", 2),
    ("Gamma", 301, "10.00", 0), ("Gamma", 302, "30.00", 1),
    ("Delta", 401, "5.00", 0), ("Delta", 402, "-5.00", 1),
]
PL = [
    ("Alpha", "A1", "4000", "100.00", "60.00", None, "40.00"),
    ("ALPHA", "A1", "5000", "-50.005", None, "-10.00", "-40.005"),
    ("BETA", "B1", "4000", "1000.01", "500.00", "0", "500.01"),
    ("beta", "B1", "4000", "0.004", None, None, None),
    ("Delta", "D1", "4000", "7.00", None, None, None),
    ("Omega", "O1", "4000", "9.00", "9.00", "9.00", None),
]

# class, code, ledger, account, EP, Actual, AllocatedPLSUM, LedgerAmount, LedgerAmountDiff, AllocatedPL
MASTER = [
    ("alpha", "A1", "4000", 101, "0.333333333333333334", "33.33", "99.99", "100.00", "0.01", "33.34"),
    ("alpha", "A1", "4000", 102, "0.333333333333333333", "33.33", "99.99", "100.00", "0.01", "33.33"),
    ("alpha", "A1", "4000", 103, "0.333333333333333333", "33.33", "99.99", "100.00", "0.01", "33.33"),
    ("alpha", "A1", "5000", 101, "0.333333333333333334", "-16.67", "-50.01", "-50.01", "0.01", "-16.66"),
    ("alpha", "A1", "5000", 102, "0.333333333333333333", "-16.67", "-50.01", "-50.01", "0.01", "-16.67"),
    ("alpha", "A1", "5000", 103, "0.333333333333333333", "-16.67", "-50.01", "-50.01", "0.01", "-16.67"),
    ("beta", "B1", "4000", 201, "0.277777777777777778", "277.78", "1000.01", "1000.01", "0.00", "277.78"),
    ("beta", "B1", "4000", 202, "0.833333333333333333", "833.34", "1000.01", "1000.01", "0.00", "833.34"),
    ("beta", "B1", "4000", 203, "-0.111111111111111111", "-111.11", "1000.01", "1000.01", "0.00", "-111.11"),
    ("delta", "D1", "4000", 401, None, "0.00", "0.00", "7.00", "7.00", "0.00"),
    ("delta", "D1", "4000", 402, None, "0.00", "0.00", "7.00", "7.00", "0.00"),
    ("gamma", None, "0", 301, "0.250000000000000000", "0.00", None, None, None, "0.00"),
    ("gamma", None, "0", 302, "0.750000000000000000", "0.00", None, None, None, None),
]


def _dec(v):
    return None if v is None else D(v)


@pytest.fixture
def inputs(spark):
    tranche = spark.createDataFrame(
        [("o", "f", c, a, _dec(g), t) for c, a, g, t in TRANCHE],
        "owner string, fund string, AllocationClass string, AccountSegmentID bigint, "
        "AdjustedBeginningGross decimal(15,2), TrancheTag int",
    )
    pl = spark.createDataFrame(
        [("o", "f", c, k, led, *[_dec(x) for x in amounts]) for c, k, led, *amounts in PL],
        "owner string, fund string, AllocationClass string, AllocationClassCode string, LedgerAccount string, "
        "Amount decimal(24,12), Amount1 decimal(24,12), Amount2 decimal(24,12), Amount3 decimal(24,12)",
    )
    return tranche, pl


def test_master(inputs):
    tranche, pl = inputs
    rows = allocate(tranche, pl, KEYS).result.collect()
    got = sorted(
        (r.AllocationClass, r.AllocationClassCode, r.LedgerAccount, r.AccountSegmentID, r.EP, r.Actual,
         r.AllocatedPLSUM, r.LedgerAmount, r.LedgerAmountDiff, r.AllocatedPL)
        for r in rows
    )
    want = sorted((c, k, led, a, *[_dec(x) for x in rest]) for c, k, led, a, *rest in MASTER)
    assert got == want


def test_onshore_and_offshore(inputs):
    tranche, pl = inputs
    three = allocate_scopes(tranche, pl, KEYS).result
    on = {(r.AllocationClass, r.LedgerAccount, r.AccountSegmentID): (r.EP, r.Actual, r.AllocatedPL)
          for r in three.where("alloc_type = 1").collect()}
    assert on == {
        ("alpha", "4000", 101): (D("0.5"), D("30.00"), D("30.00")),
        ("alpha", "4000", 102): (D("0.5"), D("30.00"), D("30.00")),
        ("beta", "4000", 202): (D("1"), D("500.00"), D("500.00")),
        ("delta", "0", 402): (D("1"), D("0.00"), None),
        ("gamma", "0", 302): (D("1"), D("0.00"), None),
    }
    off = {(r.AllocationClass, r.LedgerAccount, r.AccountSegmentID): (r.EP, r.Actual, r.AllocatedPL)
           for r in three.where("alloc_type = 2").collect()}
    assert off == {
        ("alpha", "5000", 103): (D("1"), D("-10.00"), D("-10.00")),
        ("beta", "0", 203): (D("1"), D("0.00"), None),
    }


def test_result_types(inputs):
    tranche, pl = inputs
    result = allocate(tranche, pl, KEYS).result
    types = {f.name: f.dataType for f in result.schema.fields}
    assert types["EP"] == schemas.SHARE
    assert types["AllocatedPL"] == schemas.MONEY
    assert types["AdjustedBeginningGross"] == schemas.GROSS_SUM
