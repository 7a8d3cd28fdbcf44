"""Account shares of their allocation class, repaired to add up to exactly one.

A pool is one allocation class, taken with its exact text, within a run key
(a dataset, optionally a scope or a request).  Each account's share (EP) is
its capital over the pool capital, exact and rounded half away from zero to 18
decimals; the account with the largest share (lowest id on ties) absorbs the
rounding miss ``1 - sum(EP)`` so the shares of every pool with a holder sum to
exactly 1.

Plan shape: the account rows are aggregated once (keyed by pool and account,
so no single task holds a hot pool) and persisted; pool totals and holder
statistics are small partial aggregations over them that are broadcast back
after a size check.  No window runs over a pool.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pnlspread.functions.decimals import exact_share
from pnlspread.functions.sizing import sized_broadcast
from pnlspread.schemas import GROSS_SUM, SHARE

POOL = "AllocationClass"
ACCOUNT = "AccountSegmentID"
GROSS = "AdjustedBeginningGross"


def account_partitions(tranche: DataFrame, keys: list[str]) -> DataFrame:
    """Tranche rows hash-partitioned by (keys, pool, account), repeated deliveries removed.

    One exchange into the session's shuffle parallelism serves both the
    removal of repeats (identical rows share the key) and the account
    aggregation after it.  Account rows are small next to the accounts x
    lines rows generated from them, so they stay spread over every task
    rather than being coalesced by size.
    """
    parts = int(tranche.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return tranche.repartition(parts, *keys, POOL, ACCOUNT).distinct()


def by_run(accounts: DataFrame, keys: list[str]) -> DataFrame:
    """``accounts`` (with ``_class``) in ranges of (keys, class, account), as many as the session's shuffle partitions.

    What is added up or written per run or line then comes from few tasks.
    """
    parts = int(accounts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return accounts.repartitionByRange(parts, *keys, "_class", ACCOUNT)


def pool_accounts(tranche: DataFrame, keys: list[str]) -> DataFrame:
    """One row per (keys, pool, account); gross = sum of its non-null grosses."""
    rows = account_partitions(tranche, keys)
    return rows.groupBy(*keys, POOL, ACCOUNT).agg(F.sum(GROSS).cast(GROSS_SUM).alias(GROSS))


def class_gross(accounts: DataFrame, keys: list[str]) -> DataFrame:
    """Total capital per pool: keys, AllocationClass, AdjustedBeginningGross (null if all null)."""
    return accounts.groupBy(*keys, POOL).agg(F.sum(GROSS).cast(GROSS_SUM).alias(GROSS))


def class_share(accounts: DataFrame, keys: list[str], share=exact_share) -> DataFrame:
    """Each account's exact share of its pool: keys, pool, account, gross, EP.

    ``share(part, whole)`` rounds the quotient; the default rounds it half
    away from zero to 18 decimals.
    """
    totals = class_gross(accounts, keys).withColumnRenamed(GROSS, "_pool_gross")
    return (
        accounts.join(sized_broadcast(totals), [*keys, POOL])
        .withColumn("EP", share(F.col(GROSS), F.col("_pool_gross")))
        .drop("_pool_gross")
    )


def share_stats(shares: DataFrame, keys: list[str]) -> DataFrame:
    """Per pool: EPSUM, Diff = 1 - EPSUM, holder (largest EP, lowest id), MAXEP, FinalMaxEp.

    EPSUM and Diff are null when every EP is null; so are the holder columns.
    """
    top = F.max(F.when(F.col("EP").isNotNull(), F.struct(F.col("EP"), (-F.col(ACCOUNT)).alias("neg"))))
    stats = shares.groupBy(*keys, POOL).agg(F.sum("EP").alias("EPSUM"), top.alias("_top"))
    epsum = F.col("EPSUM").cast("decimal(36,18)")
    diff = (F.lit(1).cast("decimal(1,0)") - epsum).cast(SHARE)
    maxep = F.col("_top.EP")
    return stats.select(
        *keys,
        POOL,
        F.col("EPSUM").cast(SHARE).alias("EPSUM"),
        diff.alias("Diff"),
        (-F.col("_top.neg")).alias("HolderAccount"),
        maxep.cast(SHARE).alias("MAXEP"),
        (maxep.cast("decimal(36,18)") + diff.cast("decimal(36,18)")).cast(SHARE).alias("FinalMaxEp"),
    )


def share_residual(stats: DataFrame, keys: list[str]) -> DataFrame:
    """Per pool: EPSUM and Diff."""
    return stats.select(*keys, POOL, "EPSUM", "Diff")


def share_holder(stats: DataFrame, keys: list[str]) -> DataFrame:
    """Per pool with a non-null share: HolderAccount, MAXEP, FinalMaxEp."""
    return stats.where(F.col("HolderAccount").isNotNull()).select(
        *keys, POOL, "HolderAccount", "MAXEP", "FinalMaxEp"
    )


def normalised_shares(accounts: DataFrame, keys: list[str], share=exact_share) -> DataFrame:
    """Final shares: keys, pool, account, gross, EP (holder repaired), IsHolder."""
    shares = class_share(accounts, keys, share)
    holders = share_holder(share_stats(shares, keys), keys).drop("MAXEP")
    joined = shares.join(sized_broadcast(holders), [*keys, POOL], "left")
    is_holder = F.coalesce(F.col(ACCOUNT) == F.col("HolderAccount"), F.lit(False))
    return joined.select(
        *keys,
        POOL,
        ACCOUNT,
        GROSS,
        F.when(is_holder, F.col("FinalMaxEp")).otherwise(F.col("EP")).cast(SHARE).alias("EP"),
        is_holder.alias("IsHolder"),
    )
