"""Exact decimal helpers against Python's decimal module."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal, getcontext

import pytest
from pyspark.sql import functions as F

from pnlspread.functions.decimals import amount_halves, cents_product, exact_share, share_halves, share_via_28, spread, spread_cents

getcontext().prec = 90


def q(value: Decimal, places: int) -> Decimal:
    return value.quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)


def _pairs(seed: int, n: int):
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        whole = Decimal(rnd.randint(-10**12, 10**12)) / 100
        part = Decimal(rnd.randint(-10**11, 10**11)) / 100
        out.append((part, whole))
    # ties and edges: equal parts, zero and negative totals
    out += [(Decimal("100.00"), Decimal("300.00")), (Decimal("-100.00"), Decimal("900.00")),
            (Decimal("5.00"), Decimal("0.00")), (Decimal("1.00"), Decimal("-3.00"))]
    return out


def test_exact_share_matches_decimal(spark):
    pairs = _pairs(7, 300)
    df = spark.createDataFrame([(p, w) for p, w in pairs], "p decimal(25,2), w decimal(25,2)")
    got = [r[0] for r in df.select(exact_share(F.col("p"), F.col("w"))).collect()]
    for (p, w), g in zip(pairs, got):
        assert g == (None if w == 0 else q(p / w, 18))


def test_share_via_28_matches_decimal(spark):
    # made-up capitals chosen so the 28-decimal rounding lifts the share one unit
    pairs = _pairs(11, 200) + [(Decimal("99999999.51"), Decimal("100000000.01"))]
    df = spark.createDataFrame([(p, w) for p, w in pairs], "p decimal(25,2), w decimal(25,2)")
    got = [r[0] for r in df.select(share_via_28(F.col("p"), F.col("w"))).collect()]
    for (p, w), g in zip(pairs, got):
        assert g == (None if w == 0 else q(q(p / w, 28), 18)), (p, w)
    assert got[-1] == Decimal("0.999999995000000001")


@pytest.mark.parametrize("scale", [2, 12])
def test_spread_matches_decimal(spark, scale):
    rnd = random.Random(scale)
    rows = [(Decimal(rnd.randint(-10**13, 10**13)) / 10**6, Decimal(rnd.randint(-10**18, 10**18)) / 10**18)
            for _ in range(300)]
    rows.append((Decimal("-50.005"), Decimal("0.333333333333333333")))
    df = spark.createDataFrame(rows, "a decimal(38,6), e decimal(38,18)")
    got = [r[0] for r in df.select(spread(F.col("a"), F.col("e"), scale)).collect()]
    for (a, e), g in zip(rows, got):
        assert g == q(a * e, scale)


def test_spread_cents_matches_decimal(spark):
    rnd = random.Random(3)
    rows = [(Decimal(rnd.randint(-10**11, 10**11)) / 100, Decimal(rnd.randint(-10**18, 10**18)) / 10**18)
            for _ in range(300)]
    df = spark.createDataFrame(rows, "a decimal(36,2), e decimal(38,18)")
    got = [r[0] for r in df.select(spread_cents(F.col("a"), F.col("e"), 12)).collect()]
    for (a, e), g in zip(rows, got):
        assert g == q(a * e, 12)


def test_products_are_exact_for_any_size(spark):
    """Classes whose capital nearly nets out have shares in the thousands; large amounts occur too."""
    quantum = {2: Decimal("0.01"), 12: Decimal("1e-12")}
    shares = ["5882.352941176470588235", "-5882.352941176470588235", "99.999999999999999999", "0.333333333333333333", "123456789012.000000000000000001"]
    amounts = ["-61.39", "0.17", "361102.642353", "99999999999.999999", "100000000000.000001", "-123456789012345.675", "0.000001"]
    cases = [(Decimal(a), Decimal(s)) for a in amounts for s in shares if abs(Decimal(a) * Decimal(s)) < 10**24]
    df = spark.createDataFrame(cases, "a decimal(24,6), s decimal(38,18)")
    for scale, unit in quantum.items():
        got = df.select("a", "s", spread(F.col("a"), F.col("s"), scale)).collect()
        assert all(r[2] == (r[0] * r[1]).quantize(unit, ROUND_HALF_UP) for r in got)
    got = df.where("a = round(a, 2)").select("a", "s", spread_cents(F.col("a"), F.col("s"), 12)).collect()
    assert got and all(r[2] == (r[0] * r[1]).quantize(quantum[12], ROUND_HALF_UP) for r in got)


def test_cents_from_integer_halves(spark):
    """The integer product equals exact arithmetic up to its widest operands, on both sides of a half cent."""
    rnd = random.Random(9)
    rows = [(Decimal(rnd.randint(-(10**d), 10**d)) / 10**6, Decimal(rnd.randint(-(10**18), 10**18) * rnd.choice((1, 7))) / 10**18) for d in range(1, 18) for _ in range(30)]
    rows += [(Decimal(a), Decimal(s)) for a in ("99999999999.999999", "-99999999999.999999", "0.01", "-0.03", "0.000001", "0") for s in ("7.999999999999999999", "-7.999999999999999999", "0.5", "0.499999999999999999", "1", "0")]
    df = spark.createDataFrame(rows, "a decimal(38,6), s decimal(38,18)")
    got = df.select("a", "s", cents_product(amount_halves(F.col("a")), share_halves(F.col("s")))).collect()
    assert all(r[2] == int(q(r[0] * r[1], 2) * 100) for r in got)
    wide = spark.createDataFrame([(Decimal(10**11), Decimal(8))], "a decimal(38,6), s decimal(38,18)")
    assert wide.select(*amount_halves(F.col("a")), *share_halves(F.col("s"))).first() == (None,) * 6
