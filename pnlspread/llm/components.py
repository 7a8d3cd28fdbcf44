"""Connected components of a graph of long ids, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pnlspread.llm.tables import stored


def connected(links: DataFrame, rounds: int = 50) -> DataFrame:
    """``id`` and ``root`` (the smallest id that it reaches) of every id in ``links`` (``a``, ``b``) other than the roots.

    Each round hangs every neighbour of an id below the smallest one, until only
    stars are left; the number of rounds grows with the logarithm of the longest
    path.  Minima are combined before they are shuffled.
    """
    # child > root always holds
    edges = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("root")).distinct(), "links")
    before = None
    for _ in range(rounds):
        # larger neighbours of an id move to its smallest neighbour
        both = edges.unionByName(edges.select(F.col("root").alias("id"), F.col("id").alias("root")))
        least = both.groupBy("id").agg(F.min("root").alias("least")).select("id", F.least("id", "least").alias("least"))
        moved = both.filter("root > id").join(least, "id").select(F.col("root").alias("id"), F.col("least").alias("root")).distinct()
        # smaller neighbours and the id itself move to the smallest of them
        least = moved.groupBy("id").agg(F.min("root").alias("least"))
        rest = moved.join(least, "id").filter("root > least").select(F.col("root").alias("id"), F.col("least").alias("root"))
        edges = stored(rest.unionByName(least.select("id", F.col("least").alias("root"))).distinct(), "stars")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("id", "root").cast("decimal(38,0)"))).first()
        if now == before:
            return edges
        before = now
    raise RuntimeError(f"components did not settle in {rounds} rounds")
