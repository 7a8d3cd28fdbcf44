"""Master, Onshore and Offshore allocations computed side by side in one pass.

The three scopes share their accounts and their ledger lines: an Onshore
account is a tag-1 account of the same class, an Onshore line is a Master
line (same class, code and ledger) whose rows carry a nonzero ``Amount1``.
So one row per (pool, account, line) can carry all three pieces:

* accounts: one aggregation gives each account's Master, Onshore and Offshore
  capital (``g_<s>``) and scope membership (``in_<s>``);
* shares: pool totals and holder statistics of the three scopes are each one
  small aggregation, broadcast back after a size check;
* lines: one aggregation gives each line's three amounts and whether it
  feeds each scope; lines and their classes are numbered, so that accounts
  find their lines, and pieces their sums, by one number;
* pieces: the accounts x lines fan-out is generated map-side against the
  broadcast lines, with the three rounded products per row; per-line sums of
  the three scopes are one partial aggregation; the final pass carries each
  line's reconciliation on the broadcast line table.

Shares, lines and reconciled lines are stored before they are used.  The pieces
are many times larger and never kept: each use makes them again.

The combined reports read these wide rows directly (no self-join, no
shuffle of the pieces), and the per-scope rows of the Run Allocation result
are the wide rows unpivoted, plus one '0' row for each scope account whose
class has no line in that scope.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pnlspread.functions.decimals import (
    WIDEST_AMOUNT,
    WIDEST_SHARE,
    amount_halves,
    cents_product,
    cents_to_money,
    exact_share,
    half_up,
    share_halves,
    spread,
    zero,
)
from pnlspread.functions.sizing import beside, sized_broadcast
from pnlspread.operators.allocate import MASTER_SCOPE, OFFSHORE_SCOPE, ONSHORE_SCOPE, Scope, by_width, rare_classes
from pnlspread.operators.shares import account_partitions, by_run
from pnlspread.schemas import DATASET, GROSS_SUM, LINE_AMOUNT, MASTER, MONEY, OFFSHORE, ONSHORE, SENTINEL_LEDGER, SHARE
from pnlspread.sources.sinks import stored

SCOPES: tuple[tuple[str, Scope], ...] = (("m", MASTER_SCOPE), ("on", ONSHORE_SCOPE), ("off", OFFSHORE_SCOPE))
POOL, ACCOUNT, GROSS = "AllocationClass", "AccountSegmentID", "AdjustedBeginningGross"
LINE = ["AllocationClass", "AllocationClassCode", "LedgerAccount"]
RECON = ("sum", "ledger", "diff")
# Numbers of a line and of its lower-cased class.
LINE_NO, CLASS_NO = "_line_no", "_class_no"


def wide_accounts(tranche: DataFrame, keys: list[str]) -> DataFrame:
    """Per (keys, pool, account): capital and membership of each scope.

    Rows may repeat; :func:`account_partitions` removes repeats in the same
    exchange that serves the aggregation.
    """
    aggs = []
    for s, scope in SCOPES:
        member = F.coalesce(scope.takes_account(), F.lit(False))
        aggs += [
            F.sum(F.when(member, F.col(GROSS))).cast(GROSS_SUM).alias(f"g_{s}"),
            F.bool_or(member).alias(f"in_{s}"),
        ]
    return account_partitions(tranche, keys).groupBy(*keys, POOL, ACCOUNT).agg(*aggs)


def wide_shares(accounts: DataFrame, keys: list[str], classes: DataFrame) -> DataFrame:
    """Each account's repaired share and holder flag in each scope (``ep_<s>``, ``hold_<s>``).

    Each account also gets its lower-cased class (``_class``) and what ``classes``
    says of it, null for a class without lines.  ``_spelling`` numbers the pools of
    a lower-cased class from 1, ``_spellings`` counts them.  Accounts come in the order of :func:`by_run`.
    """
    totals = accounts.groupBy(*keys, POOL).agg(*[F.sum(f"g_{s}").alias(f"t_{s}") for s, _ in SCOPES])
    totals = sized_broadcast(totals)

    def with_shares(rows: DataFrame) -> DataFrame:
        shares = [F.when(F.col(f"in_{s}"), exact_share(F.col(f"g_{s}"), F.col(f"t_{s}"))).alias(f"ep0_{s}") for s, _ in SCOPES]
        return rows.join(totals, [*keys, POOL]).select(*rows.columns, *shares)

    stat_aggs = []
    for s, _ in SCOPES:
        ep = F.col(f"ep0_{s}")
        stat_aggs += [
            F.sum(ep).alias(f"epsum_{s}"),
            F.max(F.when(ep.isNotNull(), F.struct(ep.alias("ep"), (-F.col(ACCOUNT)).alias("neg")))).alias(f"top_{s}"),
        ]
    stats = with_shares(accounts).groupBy(*keys, POOL).agg(*stat_aggs)
    cols = []
    for s, _ in SCOPES:
        diff = F.lit(1).cast("decimal(1,0)") - F.col(f"epsum_{s}").cast("decimal(36,18)")
        cols += [
            (-F.col(f"top_{s}.neg")).alias(f"holder_{s}"),
            (F.col(f"top_{s}.ep").cast("decimal(36,18)") + diff).cast(SHARE).alias(f"final_{s}"),
        ]
    same_class = Window.partitionBy(*keys, "_class")
    pools = stats.select(*keys, POOL, F.lower(POOL).alias("_class"), *cols).select(
        "*", F.row_number().over(same_class.orderBy(POOL)).alias("_spelling"), F.count("*").over(same_class).alias("_spellings")
    )
    holders = pools.join(classes, [*keys, "_class"], "left").drop("_class")
    # accounts are put in order before their shares are worked out: Spark reads them twice for that
    placed = by_run(accounts.withColumn("_class", F.lower(POOL)), keys)
    joined = with_shares(placed).join(sized_broadcast(holders), [*keys, POOL], "left")
    out = [*keys, POOL, ACCOUNT, "_spelling", "_spellings", *[c for c in classes.columns if c not in keys]]
    for s, _ in SCOPES:
        hold = F.coalesce(F.col(ACCOUNT) == F.col(f"holder_{s}"), F.lit(False))
        out += [
            f"g_{s}",
            f"in_{s}",
            F.when(hold, F.col(f"final_{s}")).otherwise(F.col(f"ep0_{s}")).cast(SHARE).alias(f"ep_{s}"),
            hold.alias(f"hold_{s}"),
        ]
    return joined.select(*out)


def wide_lines(pl: DataFrame, keys: list[str]) -> DataFrame:
    """Per (keys, lower class, code, ledger): each scope's amount ``a_<s>`` and ``has_<s>``."""
    aggs = []
    for s, scope in SCOPES:
        take = scope.takes_line()
        amount = half_up(F.coalesce(F.col(scope.amount), zero(24, 12)), 6, 20)
        aggs += [
            F.sum(F.when(take, amount)).cast(LINE_AMOUNT).alias(f"a_{s}"),
            F.bool_or(take).alias(f"has_{s}"),
        ]
    return pl.groupBy(
        *keys, F.lower("AllocationClass").alias("AllocationClass"), "AllocationClassCode", "LedgerAccount"
    ).agg(*aggs)


def line_classes(lines: DataFrame, keys: list[str]) -> DataFrame:
    """The lower-cased classes of numbered ``lines``: their number, and whether they have lines in each scope (``any_<s>``)."""
    return lines.groupBy(*keys, F.col("AllocationClass").alias("_class")).agg(
        F.min(LINE_NO).alias(CLASS_NO), *[F.bool_or(f"has_{s}").alias(f"any_{s}") for s, _ in SCOPES]
    )


def _beside_lines(lines: DataFrame, columns: list[str], wide: bool) -> Callable[[DataFrame, str], DataFrame]:
    """A join of accounts with the lines of their class: ``columns`` and what pieces are made from."""
    factors = [h.alias(f"a{k}_{s}") for s, _ in SCOPES for k, h in enumerate(amount_halves(F.col(f"a_{s}")))]
    exact = [f"a_{s}" for s, _ in SCOPES] if wide else []
    return beside(lines.select(CLASS_NO, *[f"has_{s}" for s, _ in SCOPES[1:]], *factors, *exact, *columns), [CLASS_NO], ACCOUNT)


def _cents(has_line: Column, wide: bool) -> list[Column]:
    """The cents of each scope's piece (``cents_<s>``), null where the scope has no such piece."""
    cols = []
    for s, _ in SCOPES:
        if wide:
            product = (spread(F.col(f"a_{s}"), F.col(f"ep_{s}"), 2) * F.lit(100)).cast("long")
        else:
            product = cents_product(*[[F.col(f"{side}{k}_{s}") for k in range(3)] for side in ("a", "s")])
        cents = F.coalesce(product, F.lit(0).cast("long"))
        if s != "m":
            cents = F.when(has_line & F.col(f"in_{s}") & F.coalesce(F.col(f"has_{s}"), F.lit(False)), cents)
        cols.append(cents.alias(f"cents_{s}"))
    return cols


def _pieces(shares: DataFrame, lines: DataFrame, keys: list[str], rare: DataFrame | None) -> DataFrame:
    """Every account of ``shares`` beside every reconciled line of its class, with the cents of each scope's piece."""
    carry = [f"{c}_{s}" for s, _ in SCOPES for c in RECON]
    joined = _beside_lines(lines, ["AllocationClassCode", "LedgerAccount", *carry], rare is not None)

    def fan_out(accounts: DataFrame, wide: bool) -> DataFrame:
        return joined(accounts, "left").select(
            *keys,
            F.col(POOL).alias("pool"),
            F.col("_class").alias("AllocationClass"),
            "AllocationClassCode",
            F.coalesce(F.col("LedgerAccount"), F.lit(SENTINEL_LEDGER)).alias("LedgerAccount"),
            ACCOUNT,
            "_spellings",
            *[c for s, _ in SCOPES for c in (f"g_{s}", f"ep_{s}", f"hold_{s}")],
            *_cents(F.col("LedgerAccount").isNotNull(), wide),
            *carry,
        )

    return by_width(shares, rare, keys, fan_out)


def pool_sums(shares: DataFrame, lines: DataFrame, keys: list[str], rare: DataFrame | None) -> DataFrame:
    """What the pieces of each line add up to in each pool (``_spelling``) of its class and in each scope, in cents.

    Pieces are whole cents, so their sums run on 64-bit integers (cents) and
    are turned back into decimals once per line.  ``cents_<s>`` is null where the
    scope has no piece.
    """
    joined = _beside_lines(lines, [LINE_NO], rare is not None)

    def fan_out(accounts: DataFrame, wide: bool) -> DataFrame:
        return joined(accounts, "inner").select(LINE_NO, "_spelling", *_cents(F.lit(True), wide))

    return by_width(shares, rare, keys, fan_out).groupBy(LINE_NO, "_spelling").agg(*[F.sum(f"cents_{s}").alias(f"cents_{s}") for s, _ in SCOPES])


def wide_recon(lines: DataFrame, sums: DataFrame) -> DataFrame:
    """Lines that reached accounts with each scope's sum, ledger amount and difference; ``sums`` from :func:`pool_sums`."""
    sums = sums.groupBy(LINE_NO).agg(*[F.sum(f"cents_{s}").alias(f"_cents_{s}") for s, _ in SCOPES])
    cols = []
    for s, _ in SCOPES:
        any_s = F.col(f"_cents_{s}").isNotNull()
        total = half_up(F.col(f"_cents_{s}").cast("decimal(20,0)") / F.lit(100), 2, 18)
        cols += [
            total.alias(f"sum_{s}"),
            F.when(any_s, half_up(F.col(f"a_{s}"), 2, 18)).alias(f"ledger_{s}"),
            F.when(any_s, half_up(F.col(f"a_{s}").cast("decimal(30,6)") - total, 2, 18)).alias(f"diff_{s}"),
        ]
    return lines.join(sums, LINE_NO).select(*lines.columns, *cols)


@dataclass
class Reconciled:
    """Every account's shares and every line's reconciliation: enough for totals by line, without the pieces.

    ``lines`` are all lines; ``recon`` those that reached accounts, with ``sum_<s>``,
    ``ledger_<s>`` and ``diff_<s>`` (null where a scope has no piece of the line).
    ``sums`` come from :func:`pool_sums`.
    """

    keys: list[str]
    shares: DataFrame
    lines: DataFrame
    rare: DataFrame | None
    sums: DataFrame
    recon: DataFrame


@dataclass
class ThreeScopes:
    """The wide rows and their long (per-scope) form, both made anew by each use."""

    base: Reconciled
    wide: DataFrame
    long: DataFrame


def _allocated(s: str) -> Column:
    actual = F.col(f"actual_{s}")
    return F.when(F.col(f"hold_{s}"), actual + F.col(f"diff_{s}")).otherwise(actual).cast(MONEY)


def reconcile_three(tranche: DataFrame, pl: DataFrame, keys: list[str]) -> Reconciled:
    """Shares of the three scopes, and what the pieces of each line add up to."""
    numbered = stored(wide_lines(pl, keys).withColumn(LINE_NO, F.monotonically_increasing_id()), "lines")
    classes = line_classes(numbered, keys)
    lines = numbered.join(classes.select(*keys, F.col("_class").alias("AllocationClass"), CLASS_NO), [*keys, "AllocationClass"])
    accounts = stored(wide_accounts(tranche, keys), "accounts")
    halves = [h.alias(f"s{k}_{s}") for s, _ in SCOPES for k, h in enumerate(share_halves(F.col(f"ep_{s}")))]
    shares = stored(wide_shares(accounts, keys, classes).select("*", *halves), "shares")
    wide_share, wide_line = (reduce(or_, [F.coalesce(F.abs(f"{c}_{s}") >= most, F.lit(False)) for s, _ in SCOPES]) for c, most in (("ep", WIDEST_SHARE), ("a", WIDEST_AMOUNT)))
    rare = rare_classes(shares, numbered, keys, wide_share, wide_line)
    sums = stored(pool_sums(shares, lines, keys, rare), "line-sums")
    recon = stored(wide_recon(lines, sums), "reconciled-lines")
    return Reconciled(keys, shares, numbered, rare, sums, recon)


def wide_pieces(base: Reconciled, recon: DataFrame) -> DataFrame:
    """The pieces of the reconciled lines ``recon`` with their amounts: ``actual_<s>`` and, repaired, ``alloc_<s>``.

    Accounts without any of these lines have one row of ledger '0'.
    """
    final = _pieces(base.shares, recon, base.keys, base.rare)
    final = final.select("*", *[cents_to_money(F.col(f"cents_{s}")).alias(f"actual_{s}") for s, _ in SCOPES])
    return final.select("*", *[_allocated(s).alias(f"alloc_{s}") for s, _ in SCOPES])


def allocate_three(tranche: DataFrame, pl: DataFrame, keys: list[str], codes=(MASTER, ONSHORE, OFFSHORE)) -> ThreeScopes:
    """Allocate the three scopes side by side; ``codes`` are their alloc_type values."""
    base = reconcile_three(tranche, pl, keys)
    wide = wide_pieces(base, base.recon)

    row_key = [*keys, "pool", "AllocationClass", "AllocationClassCode", "LedgerAccount", ACCOUNT]
    entries = F.array(*[
        F.when(
            F.col(f"actual_{s}").isNotNull(),
            F.struct(
                F.lit(code).alias("alloc_type"),
                F.col(f"g_{s}").alias(GROSS),
                F.col(f"ep_{s}").alias("EP"),
                F.col(f"actual_{s}").alias("Actual"),
                F.col(f"sum_{s}").alias("AllocatedPLSUM"),
                F.col(f"ledger_{s}").alias("LedgerAmount"),
                F.col(f"diff_{s}").alias("LedgerAmountDiff"),
                F.col(f"alloc_{s}").alias("AllocatedPL"),
            ),
        )
        for (s, _), code in zip(SCOPES, codes)
    ])
    long = wide.select(*row_key, F.inline(F.filter(entries, lambda e: e.isNotNull())))

    # Scope accounts whose class has no line in that scope get one '0' row there.
    for (s, _), code in list(zip(SCOPES, codes))[1:]:
        lonely = base.shares.where(F.col(f"in_{s}") & ~F.coalesce(f"any_{s}", F.lit(False)))
        zero_rows = lonely.select(
            *keys,
            F.col(POOL).alias("pool"),
            F.col("_class").alias("AllocationClass"),
            F.lit(None).cast("string").alias("AllocationClassCode"),
            F.lit(SENTINEL_LEDGER).alias("LedgerAccount"),
            ACCOUNT,
            F.lit(code).alias("alloc_type"),
            F.col(f"g_{s}").alias(GROSS),
            F.col(f"ep_{s}").alias("EP"),
            zero(18, 2).alias("Actual"),
            F.lit(None).cast(MONEY).alias("AllocatedPLSUM"),
            F.lit(None).cast(MONEY).alias("LedgerAmount"),
            F.lit(None).cast(MONEY).alias("LedgerAmountDiff"),
            F.when(F.col(f"hold_{s}"), F.lit(None).cast(MONEY)).otherwise(zero(18, 2)).alias("AllocatedPL"),
        )
        long = long.unionByName(zero_rows)
    return ThreeScopes(base, wide, long)


def combined_from_wide(wide: DataFrame, amount: str, keep_sentinel: bool, keys: list[str] = DATASET) -> DataFrame:
    """Combined Detail (``amount`` = 'alloc') or before-adjustment (``amount`` = 'actual') rows.

    ``keys`` are those that the accounts were allocated by.

    A scope's value is matched only when its piece exists and the class code
    is not null; unmatched values read as 0 and their EP as null.
    """
    rows = wide if keep_sentinel else wide.where(F.col("LedgerAccount") != F.lit(SENTINEL_LEDGER))
    code_ok = F.col("AllocationClassCode").isNotNull()

    def matched(s: str) -> Column:
        return code_ok & F.col(f"actual_{s}").isNotNull()

    m = F.coalesce(F.col(f"{amount}_m"), zero(18, 2))
    on = F.when(matched("on"), F.coalesce(F.col(f"{amount}_on"), zero(18, 2))).otherwise(zero(18, 2))
    off = F.when(matched("off"), F.coalesce(F.col(f"{amount}_off"), zero(18, 2))).otherwise(zero(18, 2))
    return rows.select(
        *keys, "pool", "AllocationClass", "AllocationClassCode", "LedgerAccount", ACCOUNT,
        F.col("ep_m").alias("MasterEP"),
        F.when(matched("on"), F.col("ep_on")).alias("OnshoreEP"),
        F.when(matched("off"), F.col("ep_off")).alias("OffshoreEP"),
        m.cast(MONEY).alias("MasterAllocatedPL"),
        on.cast(MONEY).alias("OnShoreAllocatedPL"),
        off.cast(MONEY).alias("OffShoreAllocatedPL"),
        (m + on + off).cast(MONEY).alias("TotalAllocatedPL"),
    )
