"""Spread ledger P&L over accounts and place the rounding difference.

Steps, for any run key (dataset, scope, request):

1. ``pl_lines``      collapse PL rows to one amount per (lower class, code, ledger)
2. ``spread_lines``  pair each account with every line of its lower-cased class;
                     Actual = amount x EP rounded to cents (a pool without lines
                     gets one '0' row per account)
3. ``reconcile``     per line: AllocatedPLSUM, LedgerAmount, LedgerAmountDiff
4. ``place_residual`` the pool's holder takes the line's difference

The accounts x lines fan-out is the volume peak.  Lines are broadcast after a
size check, so the fan-out happens where the account rows already are; the
per-line sums are partial aggregations, broadcast back the same way.

Scopes: Master spreads ``Amount`` over all accounts, Onshore ``Amount1`` over
tag-1 accounts, Offshore ``Amount2`` over tag-2 accounts; the alternative
Master spreads ``Amount3`` over untagged accounts.  Several scopes run in one
plan: each tranche and PL row is read once and tagged with the scopes it
belongs to (``alloc_type``), which joins the run key.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pnlspread.functions.decimals import (
    WIDEST_AMOUNT,
    WIDEST_SHARE,
    amount_halves,
    cents_product,
    cents_to_money,
    half_up,
    share_halves,
    spread,
    zero,
)
from pnlspread.functions.sizing import beside
from pnlspread.operators.shares import by_run, normalised_shares, pool_accounts
from pnlspread.schemas import (
    LINE_AMOUNT,
    MASTER,
    MONEY,
    OFFSHORE,
    ONSHORE,
    SENTINEL_LEDGER,
    TAG_OFFSHORE,
    TAG_ONSHORE,
)
from pnlspread.sources.sinks import stored

LINE = ["AllocationClass", "AllocationClassCode", "LedgerAccount"]


@dataclass(frozen=True)
class Scope:
    """Which accounts and which PL amount one allocation scope uses."""

    code: int
    amount: str  # PL column allocated
    tags: tuple[int | None, ...] | None  # allowed TrancheTag values; None = every row
    nonzero_only: bool  # keep only PL rows whose amount is neither null nor 0

    def takes_account(self) -> Column:
        if self.tags is None:
            return F.lit(True)
        tag = F.col("TrancheTag")
        cond = F.lit(False)
        for value in self.tags:
            cond = cond | (tag.isNull() if value is None else tag == F.lit(value))
        return cond

    def takes_line(self) -> Column:
        if not self.nonzero_only:
            return F.lit(True)
        amount = F.col(self.amount)
        return amount.isNotNull() & (amount != 0)


MASTER_SCOPE = Scope(MASTER, "Amount", None, False)
ONSHORE_SCOPE = Scope(ONSHORE, "Amount1", (TAG_ONSHORE,), True)
OFFSHORE_SCOPE = Scope(OFFSHORE, "Amount2", (TAG_OFFSHORE,), True)
UNTAGGED_MASTER_SCOPE = Scope(MASTER, "Amount3", (None, 0), True)
THREE_SCOPES = (MASTER_SCOPE, ONSHORE_SCOPE, OFFSHORE_SCOPE)


def scoped_tranche(tranche: DataFrame, scopes: tuple[Scope, ...]) -> DataFrame:
    """Tranche rows once per scope they belong to, tagged ``alloc_type``."""
    codes = F.array(*[F.when(s.takes_account(), F.lit(s.code)) for s in scopes])
    return tranche.withColumn("alloc_type", F.explode(F.filter(codes, lambda c: c.isNotNull())))


def scoped_pl(pl: DataFrame, scopes: tuple[Scope, ...]) -> DataFrame:
    """PL rows once per scope they feed, tagged ``alloc_type``, its amount as ``Amount``."""
    entries = F.array(
        *[
            F.when(
                s.takes_line(),
                F.struct(F.lit(s.code).alias("alloc_type"), F.col(s.amount).alias("_amount")),
            )
            for s in scopes
        ]
    )
    others = [c for c in pl.columns if c not in ("Amount", "Amount1", "Amount2", "Amount3")]
    return pl.select(*others, F.inline(F.filter(entries, lambda e: e.isNotNull()))).withColumnRenamed(
        "_amount", "Amount"
    )


def pl_lines(pl: DataFrame, keys: list[str]) -> DataFrame:
    """One row per (keys, lower class, code, ledger): Amount = sum of amounts rounded to 6 decimals.

    A null amount counts as 0; a null code is its own group; repeated lines add up.
    """
    amount = half_up(F.coalesce(F.col("Amount"), zero(24, 12)), 6, 20)
    return pl.groupBy(
        *keys,
        F.lower(F.col("AllocationClass")).alias("AllocationClass"),
        "AllocationClassCode",
        "LedgerAccount",
    ).agg(F.sum(amount).cast(LINE_AMOUNT).alias("Amount"))


def rare_classes(shares: DataFrame, lines: DataFrame, keys: list[str], wide_share: Column, wide_line: Column) -> DataFrame | None:
    """Lower-cased classes (``_class``) with a share or an amount too wide for the fast product; None if there are none.

    ``shares`` carries ``_class``; such classes are those whose capital nearly nets out.
    """
    found = shares.where(wide_share).select(*keys, "_class")
    found = found.union(lines.where(wide_line).select(*keys, "AllocationClass")).distinct()
    found = stored(found, "rare-classes")
    return None if found.isEmpty() else found


def by_width(shares: DataFrame, rare: DataFrame | None, keys: list[str], fan_out: Callable[[DataFrame, bool], DataFrame]) -> DataFrame:
    """``fan_out(shares, wide)`` of the common classes and, apart from them, of the ``rare`` ones.

    The general product needs so much code that the JVM would not compile a
    stage that holds it; no common row shares a stage with it.
    """
    if rare is None:
        return fan_out(shares, False)
    own = [*keys, "_class"]
    return fan_out(shares.join(rare, own, "left_anti"), False).unionByName(fan_out(shares.join(rare, own, "left_semi"), True))


def ready_shares(shares: DataFrame, keys: list[str]) -> DataFrame:
    """``shares`` with their lower-cased class and the halves of EP, stored for every pass over the lines."""
    halves = dict(zip(("_s1", "_s0", "_sign"), share_halves(F.col("EP"))))
    return stored(by_run(shares.withColumn("_class", F.lower(F.col("AllocationClass"))), keys).withColumns(halves), "shares")


def spread_lines(shares: DataFrame, lines: DataFrame, keys: list[str], rare: DataFrame | None, carry: tuple[str, ...] = ()) -> DataFrame:
    """Pair each account with every line of its lower-cased class; Actual = amount x EP in cents.

    ``shares`` come from :func:`ready_shares`, ``rare`` from :func:`rare_classes`.
    Columns: keys, pool, AllocationClass (lower), AllocationClassCode,
    LedgerAccount, AccountSegmentID, AdjustedBeginningGross, EP, IsHolder,
    Actual, ``_line_amount`` (null on '0' rows) and the line columns ``carry``.
    """
    halves = dict(zip(("_a1", "_a0", "_half"), amount_halves(F.col("_line_amount"))))
    side = lines.select(
        *keys,
        F.col("AllocationClass").alias("_class"),
        "AllocationClassCode",
        "LedgerAccount",
        F.col("Amount").alias("_line_amount"),
        *carry,
    ).withColumns(halves)
    joined = beside(side, [*keys, "_class"], "AccountSegmentID")
    has_line = F.col("LedgerAccount").isNotNull()

    def fan_out(accounts: DataFrame, wide: bool) -> DataFrame:
        if wide:
            actual = F.when(has_line & F.col("EP").isNotNull(), spread(F.col("_line_amount"), F.col("EP"), 2)).otherwise(zero(18, 2))
        else:
            cents = cents_product([F.col(c) for c in halves], [F.col(c) for c in ("_s1", "_s0", "_sign")])
            actual = cents_to_money(F.coalesce(cents, F.lit(0)))
        return joined(accounts, "left").select(
            *keys,
            F.col("AllocationClass").alias("pool"),
            F.col("_class").alias("AllocationClass"),
            "AllocationClassCode",
            F.coalesce(F.col("LedgerAccount"), F.lit(SENTINEL_LEDGER)).alias("LedgerAccount"),
            "AccountSegmentID",
            "AdjustedBeginningGross",
            "EP",
            "IsHolder",
            actual.cast(MONEY).alias("Actual"),
            "_line_amount",
            *carry,
        )

    return by_width(shares, rare, keys, fan_out)


def reconcile(pieces: DataFrame, keys: list[str]) -> DataFrame:
    """Per line with pieces: AllocatedPLSUM, LedgerAmount, LedgerAmountDiff.

    The difference uses the unrounded line amount: -50.005 against -50.01 is 0.01.
    """
    sums = (
        pieces.where(F.col("_line_amount").isNotNull())
        .groupBy(*keys, *LINE)
        .agg(F.sum("Actual").alias("_sum"), F.max("_line_amount").alias("_amount"))
    )
    allocated = half_up(F.col("_sum"), 2, 18)
    return sums.select(
        *keys,
        *LINE,
        allocated.alias("AllocatedPLSUM"),
        half_up(F.col("_amount"), 2, 18).alias("LedgerAmount"),
        half_up(F.col("_amount").cast("decimal(30,6)") - allocated, 2, 18).alias("LedgerAmountDiff"),
    )


RECON = ("AllocatedPLSUM", "LedgerAmount", "LedgerAmountDiff")


def reconciled_lines(lines: DataFrame, recon: DataFrame, keys: list[str]) -> DataFrame:
    """Lines that reached accounts, with their reconciliation columns (a line-sized join)."""
    r = recon.select(*keys, *[F.col(c).alias(f"_r_{c}") for c in LINE], *RECON)
    cond = [lines[k] == r[k] for k in keys] + [
        lines["AllocationClass"] == r["_r_AllocationClass"],
        lines["AllocationClassCode"].eqNullSafe(r["_r_AllocationClassCode"]),
        lines["LedgerAccount"] == r["_r_LedgerAccount"],
    ]
    return lines.join(r, cond).select(*[lines[c] for c in lines.columns], *RECON)


def place_residual(shares: DataFrame, lines: DataFrame, recon: DataFrame, keys: list[str], rare: DataFrame | None) -> DataFrame:
    """Final rows: every piece with its line's reconciliation; the holder adds LedgerAmountDiff.

    The reconciliation rides on the broadcast line table, so the accounts x
    lines rows are produced once more by a single map-side join.
    """
    pieces = spread_lines(shares, reconciled_lines(lines, recon, keys), keys, rare, RECON)
    diff = F.col("LedgerAmountDiff")
    allocated = F.when(F.col("IsHolder"), F.col("Actual") + diff).otherwise(F.col("Actual"))
    return pieces.select(
        *keys,
        "pool",
        "AllocationClass",
        "AllocationClassCode",
        "AccountSegmentID",
        "AdjustedBeginningGross",
        "EP",
        "LedgerAccount",
        "Actual",
        "AllocatedPLSUM",
        "LedgerAmount",
        "LedgerAmountDiff",
        allocated.cast(MONEY).alias("AllocatedPL"),
    )


@dataclass
class Allocation:
    """The intermediate tables of one allocation run, all lazy."""

    keys: list[str]
    accounts: DataFrame
    shares: DataFrame
    lines: DataFrame
    pieces: DataFrame
    recon: DataFrame
    ready: DataFrame
    rare: DataFrame | None

    @cached_property
    def result(self) -> DataFrame:
        """The final rows; asking for them runs the reconciliation."""
        return place_residual(self.ready, self.lines, self.recon, self.keys, self.rare)


def allocate(tranche: DataFrame, pl: DataFrame, keys: list[str]) -> Allocation:
    """Allocate ``pl`` (keys, class, code, ledger, Amount) over ``tranche`` accounts.

    ``tranche`` carries keys, AllocationClass, AccountSegmentID and
    AdjustedBeginningGross.  Both inputs must already be limited to the run
    keys that may run (datasets with both sheets).
    """
    accounts = stored(pool_accounts(tranche, keys), "accounts")
    shares = normalised_shares(accounts, keys)
    lines = stored(pl_lines(pl, keys), "lines")
    ready = ready_shares(shares, keys)
    rare = rare_classes(ready, lines, keys, F.abs("EP") >= WIDEST_SHARE, F.abs("Amount") >= WIDEST_AMOUNT)
    pieces = spread_lines(ready, lines, keys, rare)
    return Allocation(keys, accounts, shares, lines, pieces, reconcile(pieces, keys), ready, rare)


def allocate_scopes(
    tranche: DataFrame, pl: DataFrame, keys: list[str], scopes: tuple[Scope, ...] = THREE_SCOPES
) -> Allocation:
    """Allocate several scopes in one plan; ``alloc_type`` joins the run key."""
    run_keys = [*keys, "alloc_type"]
    return allocate(scoped_tranche(tranche, scopes), scoped_pl(pl, scopes), run_keys)
