"""Exact decimal arithmetic as Spark Column expressions.

Spark keeps decimals exact only while a result fits 38 digits; past that it
silently lowers the scale of products, sums and quotients.  Money here must be
exact and rounded half away from zero (Spark's rounding for decimals), so each
helper casts its operands to widths whose result type keeps the full scale,
and documents the magnitudes it supports.  Nothing leaves the JVM: these are
plain expressions inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def dec(value: str, precision: int, scale: int) -> Column:
    """A decimal literal of a fixed type."""
    return F.lit(value).cast(DecimalType(precision, scale))


def half_up(col: Column, scale: int, precision: int = 38) -> Column:
    """Round half away from zero to ``scale`` decimals, typed decimal(precision, scale)."""
    return F.round(col, scale).cast(DecimalType(precision, scale))


def exact_share(part: Column, whole: Column) -> Column:
    """part / whole rounded half away from zero to 18 decimals, as decimal(38,18).

    A decimal(20,2) numerator over a decimal(38,2) denominator gives Spark's
    result type decimal(38,18) exactly, and Spark divides at 39 decimals before
    rounding half up to that type.  Rounding twice is harmless here: a
    quotient of cents can only sit within 1e-39 of a half unit when the
    denominator exceeds 1e19.  Null when either side is null or whole is 0.
    Supports |part| < 1e18.
    """
    return F.try_divide(part.cast(DecimalType(20, 2)), whole.cast(DecimalType(38, 2)))


def share_via_28(part: Column, whole: Column) -> Column:
    """part / whole rounded half away from zero to 28 decimals, then to 18.

    Differs from :func:`exact_share` only when the exact quotient lies less
    than 0.5e-28 below a half unit of the 18th decimal, where the first
    rounding lifts it onto the half unit.  The remainder of the 18-decimal
    quotient, ``|part| - |share| * |whole|``, is computed exactly (the share's
    whole part and its fraction are multiplied apart) and compared with
    ``|whole| * (0.5e-18 - 0.5e-28)``; when it reaches it, the share moves one
    unit away from zero.  Supports |part| < 1e18 and |whole| < 1e15.
    """
    share = exact_share(part, whole)
    t = F.abs(whole).cast(DecimalType(17, 2))
    ones, fraction = _parts(share, 18)
    left = (F.abs(part).cast(DecimalType(20, 2)) - (ones * t).cast(DecimalType(20, 2))).cast(DecimalType(18, 2))
    remainder = left - (fraction * t)
    threshold = t * dec("0.00000000000000000049999999995", 29, 29)
    unit = F.when(share < 0, dec("-0.000000000000000001", 18, 18)).otherwise(
        dec("0.000000000000000001", 18, 18)
    )
    lifted = (share.cast(DecimalType(36, 18)) + unit).cast(DecimalType(38, 18))
    return F.when(remainder >= threshold, lifted).otherwise(share)


def _parts(value: Column, scale: int) -> tuple[Column, Column]:
    """|value| as its whole part and its fraction of ``scale`` decimals."""
    size = F.abs(value).cast(DecimalType(18 + scale, scale))
    ones = F.floor(size).cast(DecimalType(18, 0))
    return ones, (size - ones).cast(DecimalType(scale, scale))


def exact_product(amount: Column, share: Column, scale: int) -> Column:
    """amount * share rounded once, half away from zero, to ``scale`` decimals, as decimal(38, scale).

    ``amount`` has up to 6 decimals and ``share`` 18; both may have 18 digits
    before the point.  A product of 24 decimals next to many whole digits does
    not fit Spark's 38, so whole parts and fractions are multiplied apart, each
    exactly, and only the sum of the fractions is rounded.
    """
    a, b = _parts(amount, 6)
    s, t = _parts(share, 18)
    # each term is exact: scales 0, 18, 6 and 24
    terms = [(a * t).cast(DecimalType(36, 18)), (b * s).cast(DecimalType(24, 6))]
    wholes = [F.floor(x).cast(DecimalType(18, 0)) for x in terms]
    fractions = [(x - w).cast(DecimalType(24, 24)) for x, w in zip(terms, wholes)]
    fraction = (fractions[0] + fractions[1] + (b * t).cast(DecimalType(24, 24))).cast(DecimalType(26, 24))
    whole = ((a * s).cast(DecimalType(35, 0)) + wholes[0] + wholes[1]).cast(DecimalType(36 - scale, 0))
    size = (whole + half_up(fraction, scale, scale + 2)).cast(DecimalType(38, scale))
    return F.when((amount < 0) != (share < 0), -size).otherwise(size)


def spread(amount: Column, share: Column, scale: int) -> Column:
    """amount * share rounded half away from zero to ``scale`` decimals, exactly, for operands of any size.

    Operands of few digits have a product of at most 38, which one
    multiplication gives; the others go through :func:`exact_product`.
    """
    narrow = (F.abs(amount) < F.lit(10**11)) & (F.abs(share) < F.lit(100))
    near = half_up(amount.cast(DecimalType(17, 6)) * share.cast(DecimalType(20, 18)), scale)
    return F.when(narrow, near).otherwise(exact_product(amount, share, scale))


# The accounts x lines product is the hottest expression of an allocation, so it runs on 64-bit integers:
# amounts in millionths and shares in units of 1e-18 are each split into two halves of nine digits.
HALF = 10**9
WIDEST_SHARE = 8
WIDEST_AMOUNT = 10**11


def _divided(value: Column, by: int) -> Column:
    """Integer quotient, rounded towards zero."""
    return F.call_function("div", value, F.lit(by).cast("long"))


def share_halves(share: Column) -> list[Column]:
    """Upper half, lower half and sign of ``share``, as longs for :func:`cents_product`; null from 8 on."""
    units = F.when(F.abs(share) < F.lit(WIDEST_SHARE), (share.cast(DecimalType(19, 18)) * dec("1000000000000000000", 19, 0)).cast("long"))
    return [_divided(units, HALF), units % HALF, F.signum(units).cast("long")]


def amount_halves(amount: Column) -> list[Column]:
    """Upper half, lower half and half a cent with the sign of ``amount``, as longs; null from 1e11 on."""
    units = F.when(F.abs(amount) < F.lit(WIDEST_AMOUNT), (amount.cast(DecimalType(17, 6)) * F.lit(10**6).cast(DecimalType(7, 0))).cast("long"))
    return [_divided(units, HALF), units % HALF, F.signum(units).cast("long") * 5000]


def cents_product(amount: list[Column], share: list[Column]) -> Column:
    """The cents of amount * share, rounded half away from zero, from the halves of both.

    Everything below a millionth only matters by what it carries over, since a
    half cent is a whole number of millionths.
    """
    (a, b, half_cent), (s, t, sign) = amount, share
    carried = _divided(a * t + b * s + _divided(b * t, HALF), HALF)
    return _divided(a * s + carried + half_cent * sign, 10_000)


def cents_to_money(cents: Column) -> Column:
    """Whole cents as decimal(18,2)."""
    return (cents.cast(DecimalType(18, 0)) * dec("0.01", 2, 2)).cast(DecimalType(18, 2))


def narrow_spread_cents(amount: Column, share: Column, scale: int) -> Column:
    """:func:`spread_cents` for |amount| < 1e15 and |share| < 100."""
    return half_up(amount.cast(DecimalType(17, 2)) * share.cast(DecimalType(20, 18)), scale)


def spread_cents(amount: Column, share: Column, scale: int) -> Column:
    """amount (2 decimals) * share (18 decimals) rounded to ``scale`` decimals, exactly."""
    fits = (F.abs(amount) < F.lit(10**15)) & (F.abs(share) < F.lit(100))
    return F.when(fits, narrow_spread_cents(amount, share, scale)).otherwise(exact_product(amount, share, scale))


def zero(precision: int, scale: int) -> Column:
    """0 as decimal(precision, scale)."""
    return F.lit(0).cast(DecimalType(precision, scale))
