"""Quality rules for documents: fixed limits, then robust multivariate outliers within each language and source.

Every text becomes a short vector of transformed statistics.  For each language
and source the half of the documents that lie closest together gives mean and
covariance (minimum covariance determinant): starting from medians, the nearest
documents are chosen anew by the last estimate until it settles, from several
starts of which the tightest counts.  Documents far from the mean by Mahalanobis
distance are rejected.  Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pnlspread.llm.tables import stored

SYMBOLS = "#*$%&|<>"
#: A text is no worse for being long, so its size is not among them.
VECTOR = ["word_length", "symbols", "dup_lines", "repeats"]
#: Variance that each statistic has at least, so that a rule never turns on a difference too small to matter.
FLOORS = [0.0025, 0.0025, 0.0025, 0.0025]
STARTS = 3
STEPS = 4
#: Documents of smaller groups are judged together.
LEAST_GROUP = 50
#: Median of the chi-square distribution with four degrees of freedom.
MEDIAN = 3.3567


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """How many of ``words`` lie in a run of three that occurs at least twice."""

    def places(windows: Column) -> Column:
        def again(x: Column, k: Column) -> Column:
            return (F.get(windows, k - 1)["run"] == x["run"]) | (F.get(windows, k + 1)["run"] == x["run"])

        return F.sort_array(F.transform(F.filter(windows, again), lambda x: x["at"]))

    def covered(at: Column) -> Column:
        new = F.transform(at, lambda a, k: F.coalesce(F.least(F.get(at, k + 1) - a, F.lit(3)), F.lit(3)))
        return F.aggregate(new, F.lit(0), add)

    # the last two windows are short and so unlike all others
    windows = F.transform(words, lambda w, k: F.struct(F.xxhash64(w, F.get(words, k + 1), F.get(words, k + 2)).alias("run"), k.alias("at")))
    return _let(_let(F.sort_array(windows), places), covered)


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and counts over each whole text; null texts are empty.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``;
    ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, words in runs of three that occur at least twice.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    chars = F.length(text) - F.length(F.translate(text, SYMBOLS, ""))
    counts = _let(words, lambda w: F.struct(F.size(w).alias("n"), F.aggregate(w, F.lit(0), lambda n, x: n + F.length(x)).alias("chars"), _repeated_words(w).alias("again")))
    repeats = _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    rows = docs.select("doc_id", "lang", "source", counts.alias("w"), chars.alias("symbols"), repeats.alias("lines"))
    return rows.select(
        "doc_id",
        "lang",
        "source",
        *[F.col(c).cast("long").alias(name) for c, name in (("w.n", "n_words"), ("w.chars", "word_chars"), ("symbols", "n_symbols"), ("lines", "n_dup_lines"), ("w.again", "n_repeat_words"))],
    )


def vectors(rows: DataFrame) -> DataFrame:
    """The transformed statistics of ``rows``: lengths by their logarithm, shares by their square root."""
    return rows.select(
        "*",
        F.log(F.col("word_chars") / F.col("n_words")).alias("word_length"),
        F.sqrt(F.col("n_symbols") / F.col("word_chars")).alias("symbols"),
        F.sqrt(F.col("n_dup_lines") / F.col("n_words")).alias("dup_lines"),
        F.sqrt(F.col("n_repeat_words") / F.col("n_words")).alias("repeats"),
    )


def estimates(members: DataFrame, keys: list[str]) -> DataFrame:
    """Mean and inverse Cholesky factor of the covariance of each group, by column.

    Columns: ``keys``, ``mean_i``, ``f_i_j`` (the Cholesky factor, lower
    triangle) and ``volume``, the logarithm of its determinant.
    """
    size = range(len(VECTOR))
    sums = [F.avg(VECTOR[i]).alias(f"mean_{i}") for i in size] + [F.covar_pop(VECTOR[i], VECTOR[j]).alias(f"c_{i}_{j}") for i in size for j in range(i + 1)]
    out = members.groupBy(*keys).agg(*sums)
    for j in size:
        for i in range(j, len(VECTOR)):
            left = F.col(f"c_{i}_{j}") - reduce(add, [F.col(f"f_{i}_{k}") * F.col(f"f_{j}_{k}") for k in range(j)], F.lit(0.0))
            # what the floor adds keeps the square root away from zero
            out = out.withColumn(f"f_{i}_{j}", F.sqrt(F.greatest(left, F.lit(0.0)) + FLOORS[i]) if i == j else left / F.col(f"f_{j}_{j}"))
    return out.withColumn("volume", reduce(add, [F.log(f"f_{i}_{i}") for i in size])).drop(*[f"c_{i}_{j}" for i in size for j in range(i + 1)])


def with_distance(rows: DataFrame) -> DataFrame:
    """``rows`` with the squared Mahalanobis ``distance`` by the estimate that stands beside each vector."""
    for i in range(len(VECTOR)):
        known = reduce(add, [F.col(f"f_{i}_{k}") * F.col(f"z_{k}") for k in range(i)], F.lit(0.0))
        rows = rows.withColumn(f"z_{i}", (F.col(VECTOR[i]) - F.col(f"mean_{i}") - known) / F.col(f"f_{i}_{i}"))
    return rows.withColumn("distance", reduce(add, [F.col(f"z_{i}") ** 2 for i in range(len(VECTOR))]))


def nearest(rows: DataFrame, keys: list[str], share: float) -> DataFrame:
    """Of each group the ``share`` of rows with the smallest ``distance``."""
    limits = rows.groupBy(*keys).agg(F.percentile_approx("distance", share, 1000).alias("limit"))
    return rows.join(limits, keys).filter("distance <= limit")


def tightest_estimates(rows: DataFrame, share: float) -> DataFrame:
    """The estimate of least determinant for each ``team`` among ``rows``, with ``scale``.

    The nearest documents vary less than all do.  ``scale`` makes up for that: it
    brings the median of squared distances down to that of a normal sample.
    """
    quartiles = rows.groupBy("team").agg(*[F.percentile_approx(c, [0.25, 0.5, 0.75], 1000).alias(f"q_{i}") for i, c in enumerate(VECTOR)])
    apart = [F.abs(F.col(c) - F.col(f"q_{i}")[1]) / ((F.col(f"q_{i}")[2] - F.col(f"q_{i}")[0]) / 1.35 + FLOORS[i] ** 0.5) for i, c in enumerate(VECTOR)]
    first = F.array(reduce(add, [a * a for a in apart]), reduce(add, apart), F.greatest(*apart))
    begun = rows.join(quartiles, "team").select("team", *VECTOR, F.posexplode(first).alias("start", "distance"))
    keys = ["team", "start"]
    found = stored(estimates(nearest(begun, keys, share), keys), "estimates")
    for _ in range(STEPS):
        found = stored(estimates(nearest(with_distance(rows.select("team", *VECTOR).join(found, "team")), keys, share), keys), "estimates")
    best = found.groupBy("team").agg(F.min_by("start", "volume").alias("start"))
    found = found.join(best, keys)
    middle = with_distance(rows.join(found, "team")).groupBy("team").agg(F.percentile_approx("distance", 0.5, 1000).alias("middle"))
    return stored(found.join(middle, "team").withColumn("scale", MEDIAN / F.greatest("middle", F.lit(MEDIAN))), "estimates")


def judge_quality(docs: DataFrame, share: float = 0.5, farthest: float = 30.0) -> DataFrame:
    """Whether each document stays.

    Columns: ``doc_id``, the counts of :func:`text_statistics`, ``base_failed``
    (under 50 words, or over half of them in repeated runs of three), ``kept`` and
    ``distance``.  What passes the fixed limits goes if its squared ``distance``
    from the documents of its language and source is above ``farthest``.  A null
    language or source is one of its own; groups of under 50 documents are judged
    together, and the same documents in another order give the same result.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = stored(text_statistics(docs).withColumn("base_failed", failed), "statistics")
    passed = vectors(rows.filter("not base_failed"))
    own = F.to_json(F.struct("lang", "source"))
    large = passed.groupBy(own.alias("team")).count().filter(F.col("count") >= LEAST_GROUP).select("team", F.lit(True).alias("large"))
    passed = passed.withColumn("team", own).join(large, "team", "left").withColumn("team", F.when(F.col("large"), F.col("team")).otherwise(""))
    passed = stored(passed.drop("large"), "vectors")
    judged = with_distance(passed.join(tightest_estimates(passed, share), "team"))
    distance = F.col("distance") * F.col("scale")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    out = judged.select("doc_id", *counts, (distance <= farthest).alias("kept"), distance.alias("distance"))
    return out.unionByName(rows.filter("base_failed").select("doc_id", *counts, F.lit(False).alias("kept"), F.lit(None).cast("double").alias("distance")))
