"""Near-duplicate lines across documents, by an exact set-similarity join.

A line is the set of its words, ordered from the rarest on.  Two sets can only
be similar if they share a word among their first few, if their sizes are close
enough, and if enough words follow the shared one in both.  Besides, each set has
64 parity bits: every word flips one, so two sets differ in at least as many
words as bits.  What passes is confirmed by the Jaccard similarity of the full
sets.  Of similar lines, the later ones go.

One earlier partner is enough for a line to go.  So each line first meets only
the earliest line of each of its rare words, and the full join takes up those
that this leaves open: a large group of similar lines is never paired off.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pnlspread.llm.bytetext import LOWER, blocks, distinct, mixed, string_bytes, word_hashes
from pnlspread.llm.tables import stored

CLASSES = 1 << 16
LINES = "id long, text_hash long, line int, n int, set_a long, set_b long, bits long, rare array<int>"


def line_words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of every line, words per line, and lines per text (an empty text has one)."""
    ends = np.flatnonzero(data == 10) + 1
    begin = np.sort(np.concatenate([starts[:-1], ends]))
    words, counts = word_hashes(LOWER[data], np.append(begin, len(data)))
    lines = np.searchsorted(ends, starts[1:], side="right") - np.searchsorted(ends, starts[:-1], side="right")
    return words, counts, lines + 1


def word_ranks(docs: DataFrame) -> np.ndarray:
    """How common each of 65,536 classes of words is, as a rank; classes are the low bits of the word's hash."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES, np.int64)
        for batch in batches:
            data, starts = string_bytes(batch.column("text"))
            for i, j in blocks(starts):
                words, _ = word_hashes(LOWER[data[starts[i] : starts[j]]], starts[i : j + 1] - starts[i])
                total += np.bincount((words & np.uint64(CLASSES - 1)).astype(np.int64), minlength=CLASSES)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["class", "words"])

    total = np.zeros(CLASSES, np.int64)
    for row in docs.select("text").mapInArrow(counted, "class long, words long").groupBy("class").agg(F.sum("words")).collect():
        total[row[0]] = row[1]
    ranks = np.empty(CLASSES, np.uint64)
    ranks[np.argsort(total, kind="stable")] = np.arange(CLASSES)
    return ranks


def by_rarity(words: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """The hashes renamed one to one, so that their order is that of rarity."""
    return (ranks[words & np.uint64(CLASSES - 1)] << np.uint64(48)) | (words >> np.uint64(16))


def _keyed(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))


def similar_lines(docs: DataFrame, similarity: float = 0.85) -> DataFrame:
    """Which lines repeat earlier ones.

    Columns: ``id`` (doc_id, or the smallest long where it is null),
    ``text_hash``, ``n_lines``, ``removed`` (numbers of the lines that go, from
    0).  Lines are ordered by document, text and place; a line goes if an earlier
    one has the same set of words or one at least ``similarity`` alike.  Blank
    lines stay.  Repeated rows are one document.
    """
    texts = _keyed(docs)
    ranks = word_ranks(docs)
    percent = round(100 * similarity)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = string_bytes(batch.column("text"))
            for i, j in blocks(starts):
                words, counts, lines = line_words(data[starts[i] : starts[j]], starts[i : j + 1] - starts[i])
                values, sizes = distinct(by_rarity(words, ranks), counts)
                owner = np.repeat(np.arange(i, j), lines)
                number = np.arange(len(owner)) - np.repeat(np.cumsum(lines) - lines, lines)
                keys, full = np.zeros((3, len(sizes)), np.uint64), np.flatnonzero(sizes)
                first = np.cumsum(sizes) - sizes
                if len(full):
                    keys[0, full] = np.add.reduceat(mixed(values), first[full])
                    keys[1, full] = np.add.reduceat(mixed(values ^ np.uint64(0x5DEECE66D)), first[full])
                    keys[2, full] = np.bitwise_xor.reduceat(np.uint64(1) << (mixed(values) >> np.uint64(58)), first[full])
                prefix = np.minimum(sizes, sizes - -(-sizes * percent // 100) + 1)
                rare = values[np.arange(len(values)) - np.repeat(first, sizes) < np.repeat(prefix, sizes)]
                # words that fall together in 32 bits only add candidates
                rare = mixed(rare).astype(np.uint32).view(np.int32)
                own = batch.select(["id", "text_hash"]).take(pa.array(owner))
                bounds = np.concatenate([[0], np.cumsum(prefix)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, pa.array(number.astype(np.int32)), pa.array(sizes.astype(np.int32)), *(pa.array(k.view(np.int64)) for k in keys), pa.ListArray.from_arrays(bounds, rare)],
                    ["id", "text_hash", "line", "n", "set_a", "set_b", "bits", "rare"],
                )

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = string_bytes(batch.column("text"))
            for i, j in blocks(starts):
                words, counts, lines = line_words(data[starts[i] : starts[j]], starts[i : j + 1] - starts[i])
                ends, first = np.cumsum(counts), np.cumsum(lines) - lines
                wanted = batch.column("wanted").slice(i, j - i)
                line, number = wanted.flatten().flatten()
                owner = np.repeat(np.arange(j - i), wanted.value_lengths().to_numpy())
                sets = [np.unique(words[ends[k] - counts[k] : ends[k]]).tobytes() for k in first[owner] + line.to_numpy()]
                yield pa.RecordBatch.from_arrays([number, pa.array(sets, pa.binary())], ["number", "words"])

    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("words_x"), batch.column("words_y")):
                both = np.concatenate([np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y)])
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["later"]).filter(pa.array(keep, pa.bool_()))

    def repeats(pairs: DataFrame) -> DataFrame:
        """The ``later`` lines of those pairs whose full sets are similar."""
        pairs = stored(pairs, "pairs")
        ends = pairs.select(F.explode(F.array("earlier", "later")).alias("number")).distinct()
        wanted = sets.join(ends, "number").groupBy("id", "text_hash").agg(F.collect_list(F.struct("line", "number")).alias("wanted"))
        found = texts.join(wanted, ["id", "text_hash"]).dropDuplicates(["id", "text_hash"]).select("text", "wanted")
        words = stored(found.mapInArrow(spelled, "number long, words binary"), "words")
        sides = pairs.join(words.toDF("earlier", "words_x"), "earlier").join(words.toDF("later", "words_y"), "later")
        return sides.select("later", "words_x", "words_y").mapInArrow(confirmed, "later long").distinct()

    def can_be_similar(x: str, y: str) -> Column:
        """Whether sizes and parity bits of two sides allow the similarity."""
        n, m = F.col(f"{x}.n"), F.col(f"{y}.n")
        apart = F.bit_count(F.col(f"{x}.bits").bitwiseXOR(F.col(f"{y}.bits")))
        return (F.least(n, m) * 100 >= F.greatest(n, m) * percent) & (apart <= n + m - 2 * needed(n, m))

    def needed(n: Column, m: Column) -> Column:
        """How many words sets of ``n`` and ``m`` must share."""
        return F.ceil((n + m) * percent / (100 + percent) - 1e-9)

    key, place = ["set_a", "set_b"], ["id", "text_hash", "line"]
    lines = stored(texts.mapInArrow(listed, LINES), "lines")
    # the first line of each set stands for all; numbers rise in the order of lines
    firsts = lines.filter("n > 0").groupBy(*key).agg(F.min(F.struct(*place, "n", "bits", "rare")).alias("first")).select(*key, "first.*")
    sets = stored(firsts.orderBy(*place).withColumn("number", F.monotonically_increasing_id()), "sets")
    tokens = sets.select("number", "n", "bits", F.posexplode("rare").alias("at", "token"))
    heads = tokens.groupBy("token").agg(F.min("number").alias("head"), F.count("*").alias("lines")).filter("lines > 1").drop("lines")
    tokens = stored(tokens.join(heads, "token"), "tokens")

    # most lines of a large group repeat the first line that has their rare words; one comparison each settles them
    own = ["number", "n", "bits"]
    # one exchange serves both counts
    met = tokens.filter("head < number").select(*own, "head").repartition("number")
    nearest = met.groupBy(*own, "head").count().groupBy(*own).agg(F.max_by("head", "count").alias("head"))
    nearest = nearest.alias("y").join(sets.select(*own).alias("x"), F.col("y.head") == F.col("x.number")).filter(can_be_similar("x", "y"))
    settled = stored(repeats(nearest.select(F.col("x.number").alias("earlier"), F.col("y.number").alias("later"))), "settled")
    # only lines that are still open need all their partners, among which settled lines count too
    x, y = tokens.alias("x"), tokens.join(settled, tokens["number"] == settled["later"], "left_anti").alias("y")
    behind = F.least(F.col("x.n") - F.col("x.at"), F.col("y.n") - F.col("y.at")) >= needed(F.col("x.n"), F.col("y.n"))
    met = x.join(y, (F.col("x.token") == F.col("y.token")) & (F.col("x.number") < F.col("y.number")) & behind & can_be_similar("x", "y"))
    pairs = met.select(F.col("x.number").alias("earlier"), F.col("y.number").alias("later")).distinct()
    gone = settled.unionByName(repeats(pairs))

    judged = sets.select(*key, "number", F.struct(*place).alias("first")).join(gone.select(F.col("later").alias("number"), F.lit(True).alias("repeats")), "number", "left")
    judged = lines.drop("rare").join(judged, key, "left")
    removed = (F.col("n") > 0) & (F.col("repeats").isNotNull() | (F.col("first") < F.struct(*place)))
    return judged.groupBy("id", "text_hash").agg((F.max("line") + 1).alias("n_lines"), F.array_sort(F.collect_set(F.when(removed, F.col("line")))).alias("removed"))


def repeated_lines(docs: DataFrame, similarity: float = 0.85) -> DataFrame:
    """``doc_id``, ``n_lines`` and ``removed`` (numbers of the lines that repeat earlier ones) of every document."""
    doc_id = F.when(F.col("id") != -(1 << 63), F.col("id")).alias("doc_id")
    return similar_lines(docs, similarity).select(doc_id, "n_lines", "removed")


def without_repeated_lines(docs: DataFrame, similarity: float = 0.85) -> DataFrame:
    """``doc_id`` and ``text`` of every document, without the lines that repeat earlier ones."""
    texts = _keyed(docs).distinct().join(similar_lines(docs, similarity), ["id", "text_hash"])
    kept = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("removed", i))
    return texts.select(F.when(F.col("id") != -(1 << 63), F.col("id")).alias("doc_id"), F.array_join(kept, "\n").alias("text"))
