"""Joins with sides whose size has been measured.

Class-level tables (one row per pool, line or dataset) are tiny next to the
account rows they are joined to, and broadcasting them keeps the large side
where it is: no shuffle, and no task owning a hot class.  Their size still
grows with the number of datasets, so each is stored and measured first.  What counts
is the size of its rows in a hash table, which can be many times that of their
files.  Since they are stored, plans that use such a side do not repeat the steps
that made it, and nothing of it stays in memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DecimalType, StringType, StructType

from pnlspread.sources.sinks import stored

# Bytes of a broadcast side; every executor holds one copy, the driver up to three while it is built.
MAX_BYTES = 64 << 20
# Joined rows of one class that one task makes at most, and those it makes of all classes on average.
CLASS_ROWS = 1 << 20
TASK_ROWS = 1 << 22


def value_bytes(value: Column, kind: DataType) -> Column:
    """About how many bytes a value takes in memory: a word, and what does not fit in it."""
    word = F.lit(8).cast("long")
    if isinstance(kind, StringType):
        return word + 16 + F.coalesce(F.octet_length(value), F.lit(0))
    if isinstance(kind, DecimalType) and kind.precision > 18:
        return word + 16
    if isinstance(kind, StructType):
        return sum((value_bytes(value[f.name], f.dataType) for f in kind), word)
    if isinstance(kind, ArrayType):
        return word + 16 + F.coalesce(F.aggregate(value, F.lit(0).cast("long"), lambda total, one: total + value_bytes(one, kind.elementType)), F.lit(0))
    return word


def measured(df: DataFrame) -> tuple[DataFrame, int]:
    """``df``, stored, and about how many bytes its rows take in memory."""
    table = stored(df, "side")
    size = sum((value_bytes(F.col(f"`{f.name}`"), f.dataType) for f in table.schema), F.lit(16))
    return table, table.agg(F.sum(size)).first()[0] or 0


def sized_broadcast(df: DataFrame) -> DataFrame:
    """``df`` stored, and broadcast when its rows take at most :data:`MAX_BYTES` in memory.

    A larger side is joined by sorting both, where adaptive execution splits skewed partitions.
    Left without a hint, Spark would broadcast it after all if its files are small.
    """
    table, size = measured(df)
    return F.broadcast(table) if size <= MAX_BYTES else table.hint("merge")


def beside(side: DataFrame, key: list[str], deal_by: str) -> Callable[[DataFrame, str], DataFrame]:
    """A join ``(rows, how)`` of rows with every row of ``side`` that has the same ``key``; ``how`` is inner or left.

    It makes many times the rows that it reads.  A side too large to broadcast is
    therefore dealt by the number of joined rows: a key with many of them goes to
    several tasks, each with a part of the rows (by their column ``deal_by``) and
    all that ``side`` has of the key.
    """
    table, size = measured(side)
    if size <= MAX_BYTES:
        return lambda rows, how: rows.join(F.broadcast(table), key, how)

    def dealt(rows: DataFrame, how: str) -> DataFrame:
        lines = table.groupBy(*key).agg(F.count("*").alias("_lines"))
        made = F.col("_rows") * F.coalesce("_lines", F.lit(1))
        sizes = stored(rows.groupBy(*key).agg(F.count("*").alias("_rows")).join(lines, key, "left").select(*key, made.alias("_made")), "class-sizes")
        tasks = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), (sizes.agg(F.sum("_made")).first()[0] or 0) // TASK_ROWS)
        # few keys are this large: at most one for each CLASS_ROWS of the result
        large = F.broadcast(sizes.where(F.col("_made") > CLASS_ROWS).select(*key, F.ceil(F.col("_made") / CLASS_ROWS).cast("int").alias("_parts")))
        # rows without a key match nothing and may go anywhere
        keyless = F.greatest(*[F.col(k).isNull() for k in key]) if len(key) > 1 else F.col(key[0]).isNull()
        parts = F.when(keyless, F.lit(tasks)).otherwise(F.coalesce("_parts", F.lit(1)))
        left = rows.join(large, key, "left").withColumn("_part", F.pmod(F.xxhash64(deal_by), parts).cast("int")).drop("_parts")
        every = F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1))
        right = table.join(large, key, "left").withColumn("_part", every).drop("_parts")
        own = [*key, "_part"]
        return left.repartition(tasks, *own).join(right.repartition(tasks, *own).hint("shuffle_hash"), own, how).drop("_part")

    return dealt
