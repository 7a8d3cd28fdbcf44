"""Spelling variants: words one edit apart, grouped under their most frequent form.

Comparing all words of a vocabulary is out of the question, and so is listing
every string that is one edit away from a word over a full alphabet.  So letters
are first hashed to a few symbols.  Words that are one edit apart are at most one
edit apart in that spelling too, where a word has few neighbours: all of them are
generated and joined with the reduced vocabulary.  Pairs that meet are verified
on the original words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pnlspread.llm.exact import folded
from pnlspread.llm.tables import stored

#: What is left of Latin letters once A to Z are in lower case.
LETTERS = "".join(map(chr, [*range(0x61, 0x7B), *range(0xC0, 0x100)]))


def letter_runs(docs: DataFrame, least_length: int = 6) -> DataFrame:
    """``doc_id`` and ``run`` of every maximal run of at least ``least_length`` Latin letters, A to Z in lower case."""
    runs = F.regexp_extract_all("text", F.lit(f"[A-Za-z\\u00C0-\\u00FF]{{{least_length},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("run")).select("doc_id", folded(F.col("run")).alias("run"))


def reduced(word: Column, symbols: str) -> Column:
    """``word`` with every letter replaced by one of ``symbols``."""
    return F.translate(word, LETTERS, "".join(symbols[(ord(c) * 0x9E3779B1 >> 16) % len(symbols)] for c in LETTERS))


def neighbourhood(word: Column, symbols: str) -> Column:
    """All strings over ``symbols`` that are at most one edit away from ``word``."""
    places = F.sequence(F.lit(1), F.length(word) + 1)

    def edited(symbol: str, skipped: int) -> Column:
        """``word`` with ``symbol`` put in at every place, over ``skipped`` letters."""
        return F.transform(places, lambda at: F.concat(F.substring(word, F.lit(1), at - 1), F.lit(symbol), F.substring(word, at + skipped, F.length(word))))

    return F.array_distinct(F.concat(edited("", 1), *[edited(s, k) for s in symbols for k in (0, 1)]))


def near_words(words: DataFrame) -> DataFrame:
    """For each of ``words`` (``word``, ``n``) every ``other`` with its ``other_n`` that is exactly one edit away.

    The number of symbols rises slowly with the vocabulary, so that a reduced
    word stands for few words at any size.
    """
    symbols = "abcdefghijklmnopqrstuvwxyz"[: max(2, min(26, round(words.count() ** 0.125)))]
    words = stored(words.withColumn("reduced", reduced(F.col("word"), symbols)), "reduced")
    kinds = words.select("reduced").distinct()
    around = kinds.select("reduced", F.explode(neighbourhood(F.col("reduced"), symbols)).alias("met"))
    met = stored(around.join(kinds.withColumnRenamed("reduced", "met"), "met"), "met")
    others = words.select(F.col("reduced").alias("met"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    pairs = words.join(met, "reduced").join(others, "met").filter(F.levenshtein("word", "other", 1) == 1)
    return pairs.select("word", "n", "other", "other_n")


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and the ``root`` reached from it by following ``forms`` (``word``, ``form``, free of circles) to the end.

    Each round doubles the steps taken.
    """
    ways = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(ways.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if longer.filter("moved").isEmpty():
            return longer.select("word", "root")
        ways = longer.select("word", "root")


def spelling_variants(runs: DataFrame, least_length: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """The vocabulary of ``runs`` (``run``, a row for each occurrence) with the usual form of each word.

    Words are the runs of at least ``least_length`` code points that occur at
    least ``least_count`` times.  Columns: ``word``; ``n``, its occurrences;
    ``n_near``, how many words are one inserted, deleted or replaced code point
    away; ``form``, the most frequent of these (of equals the first in code-point
    order) if it is at least ``times`` as frequent, else null, and ``form_n``;
    ``root``, where following the forms ends, the word itself without one.  Null
    and short runs are no words.
    """
    counted = runs.filter(F.length("run") >= least_length).groupBy(F.col("run").alias("word")).agg(F.count("*").alias("n"))
    words = stored(counted.filter(F.col("n") >= least_count), "words")
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), F.col("other").alias("word")))
    near = near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.rank") >= times * F.col("n")
    near = stored(near.select("word", "n_near", F.when(usual, F.col("best.word")).alias("form"), F.when(usual, -F.col("best.rank")).alias("form_n")), "near")
    roots = last_forms(near.filter("form is not null"))
    return words.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"
    )
