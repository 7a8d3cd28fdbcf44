"""Near-duplicate documents by a chosen-path set similarity join over MinHash values.

A document is the set of its 5-word shingles.  In each of several independent
trees, documents branch by the minwise shingle of a chosen hash function: those
that share it meet in a node.  Nodes of few documents are compared
exhaustively; larger ones branch again by further hash functions.  Documents
that still share a large node after the last branching are nearly all copies of
one text: each is compared with the node's centre.  If that leaves a node in
several groups, its documents are matched by their rarest shingles, which finds
every remaining link without comparing all pairs of the node.

Short sketches sort out unlikely pairs, and parity bits those that cannot be
similar; the rest are confirmed on full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pnlspread.llm.bytetext import LOWER, blocks, distinct, mixed, shingles, string_bytes, word_hashes
from pnlspread.llm.components import connected
from pnlspread.llm.tables import stored

WIDTH = 5
TREES = 8
LEVELS = 4
BRANCHES = 2
HASHES = 32
SMALL = 16
FACTORS = mixed(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
#: Of 32 sketch digits, pairs with similarity 0.75 share 24.5 on average with a deviation of 2.4, others with 0.2 share 8.
LIKELY = 14
#: Longs of parity bits: every shingle flips one bit of 1,024, so two sets differ in at least as many shingles as bits.
PARITY = 16
PROFILE = "doc_id long, n_shingles long, set_a long, set_b long, sketch_a long, sketch_b long, least array<int>, bits array<long>"


def _sets(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For ranges of texts: first, last, distinct shingle hashes end to end, how many each text has."""
    data, starts = string_bytes(texts)
    for i, j in blocks(starts):
        words, counts = word_hashes(LOWER[data[starts[i] : starts[j]]], starts[i : j + 1] - starts[i])
        yield i, j, *distinct(*shingles(words, counts, WIDTH))


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, j, values, counts in _sets(batch.column("text")):
            full = np.flatnonzero(counts)
            first = (np.cumsum(counts) - counts)[full]
            keys = np.zeros((4, j - i), np.uint64)
            least = np.zeros((j - i, HASHES), np.uint64)
            bits, place = np.zeros((j - i) * PARITY, np.uint64), mixed(values ^ FACTORS[1])
            np.bitwise_xor.at(bits, np.repeat(np.arange(j - i) * PARITY, counts) + (place >> np.uint64(60)).astype(np.int64), np.uint64(1) << (place & np.uint64(63)))
            if len(full):
                keys[0, full] = np.add.reduceat(mixed(values), first)
                keys[1, full] = np.add.reduceat(mixed(values ^ FACTORS[0]), first)
                for k, factor in enumerate(FACTORS):
                    least[full, k] = np.minimum.reduceat(values * factor, first)
            least &= np.uint64(0xFFFFFFFF)
            for k in range(HASHES):
                keys[2 + k // 16] |= (least[:, k] & np.uint64(15)) << np.uint64(4 * (k % 16))
            lists = [pa.ListArray.from_arrays(np.arange(0, x.size + 1, n, dtype=np.int32), x) for x, n in ((least.astype(np.uint32).view(np.int32).ravel(), HASHES), (bits.view(np.int64), PARITY))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(i, j - i), pa.array(counts.astype(np.int64)), *(pa.array(k.view(np.int64)) for k in keys), *lists],
                ["doc_id", "n_shingles", "set_a", "set_b", "sketch_a", "sketch_b", "least", "bits"],
            )


def _shared_digits(a: Column, b: Column) -> Column:
    """How many of the 16 hexadecimal digits of two longs are equal."""
    x = a.bitwiseXOR(b)
    x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
    x = x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x1111111111111111))
    return 16 - F.bit_count(x)


def _likely(a: str, b: str, similarity: float) -> Column:
    """Whether two sides' set sizes allow the similarity and their sketches suggest it."""
    sizes = [F.col(f"{s}.n_shingles") for s in (a, b)]
    digits = sum(_shared_digits(F.col(f"{a}.{k}"), F.col(f"{b}.{k}")) for k in ("sketch_a", "sketch_b"))
    return (F.least(*sizes) >= similarity * F.greatest(*sizes)) & (digits >= LIKELY)


def _needed(n: Column, m: Column, similarity: float) -> Column:
    """How many shingles sets of ``n`` and ``m`` must share."""
    percent = round(100 * similarity)
    return F.ceil((n + m) * percent / (100 + percent) - 1e-9)


def _parity_allows(a: str, b: str, similarity: float) -> Column:
    """Whether two sides (``n``, ``bits``) differ in few enough bits to be similar; true for all similar sets."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    apart = reduce(add, [F.bit_count(F.col(f"{a}.bits")[k].bitwiseXOR(F.col(f"{b}.bits")[k])) for k in range(PARITY)])
    return apart <= n + m - 2 * _needed(n, m, similarity)


def possible(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) that the parity bits of ``sets`` allow to be similar."""
    own = sets.select("doc_id", F.col("n_shingles").alias("n"), "bits")
    left = pairs.join(own.alias("x"), F.col("a") == F.col("x.doc_id"))
    return left.join(own.alias("y"), F.col("b") == F.col("y.doc_id")).filter(_parity_allows("x", "y", similarity)).select("a", "b")


def _pairs(members: DataFrame, similarity: float) -> DataFrame:
    """Likely pairs (``a`` < ``b``) among the documents of each node."""
    return members.alias("x").join(members.alias("y"), (F.col("x.node") == F.col("y.node")) & (F.col("x.doc_id") < F.col("y.doc_id")) & _likely("x", "y", similarity)).select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))


def chosen_paths(sets: DataFrame, similarity: float) -> tuple[DataFrame, DataFrame]:
    """Likely pairs from small nodes and from each large node's centre, and the members of the large nodes that remain.

    ``sets`` has one row per distinct set.  A pair as similar as 0.75 misses
    every tree's root with probability 0.25 ** 8, below 1 in 60,000.  If its
    nodes branch again at every level, it shares none of the last ones with
    probability of about 1 in 670.
    """
    keep = ["doc_id", "n_shingles", "sketch_a", "sketch_b"]
    roots = F.explode(F.array(*[F.xxhash64(F.lit(t), F.col("least")[t]) for t in range(TREES)]))
    rows, found = sets.select(*keep, roots.alias("node")), []
    for level in range(1, LEVELS + 1):
        # the roots are cheap to make again from the sets
        rows = rows if level == 1 else stored(rows, "nodes")
        sizes = rows.groupBy("node").agg(F.count("*").alias("members"), F.min(F.struct(F.xxhash64("doc_id"), *keep)).alias("c")).filter("members > 1")
        rows = rows.join(sizes, "node")
        found.append(_pairs(rows.filter(F.col("members") <= SMALL).select("node", *keep), similarity))
        large = rows.filter(F.col("members") > SMALL)
        centre = large.select("node", *keep, F.col("c")).alias("x").filter("x.doc_id <> x.c.doc_id")
        centre = centre.select(F.struct(*keep).alias("x"), F.col("x.c").alias("y")).filter(_likely("x", "y", similarity))
        found.append(centre.select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")))
        if level == LEVELS or large.isEmpty():
            break
        choices = [TREES * level + F.pmod(F.xxhash64("node", F.lit(level)) + 3 * b, F.lit(TREES)).cast("int") for b in range(BRANCHES)]
        branched = F.explode(F.array(*[F.xxhash64("node", F.get("least", k)) for k in choices]))
        rows = large.select("node", *keep).join(sets.select("doc_id", "least"), "doc_id").select(*keep, branched.alias("node"))
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.unionByName(more)
    return pairs.distinct(), large.select("node", *keep)


def rare_shingles(texts: DataFrame, similarity: float) -> DataFrame:
    """The first few shingles of each document, ordered from the rarest on, as far as others have them too.

    Two documents that are ``similarity`` alike share one of these, and have
    enough shingles left behind it.  Columns: ``doc_id``, ``n`` (size of the
    set), ``at`` (place in the order), ``shingle``.
    """
    percent = round(100 * similarity)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, values, counts in _sets(batch.column("text")):
                owner = np.repeat(np.arange(i, j), counts)
                for at in range(0, len(values), 1 << 17):
                    part = slice(at, at + (1 << 17))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(owner[part])), pa.array(np.repeat(counts, counts)[part]), pa.array(values[part].view(np.int64))], ["doc_id", "n", "shingle"]
                    )

    rows = stored(texts.mapInArrow(listed, "doc_id long, n long, shingle long"), "shingles")
    common = rows.groupBy("shingle").count().filter("count > 1")
    ranked = rows.join(common, "shingle", "left").groupBy("doc_id", "n").agg(F.array_sort(F.collect_list(F.struct(F.coalesce("count", F.lit(1)).alias("count"), "shingle"))).alias("all"))
    prefix = F.slice("all", F.lit(1), (F.col("n") - F.ceil(F.col("n") * percent / 100 - 1e-9) + 1).cast("int"))
    return ranked.select("doc_id", "n", F.posexplode(prefix).alias("at", "s")).filter("s.count > 1").select("doc_id", "n", "at", "s.shingle")


def _can_be_similar(similarity: float) -> Column:
    """Whether ``x`` and ``y``, of different groups, can be similar given that they share the shingle at hand."""
    percent = round(100 * similarity)
    sizes = F.col("x.n"), F.col("y.n")
    needed = _needed(*sizes, similarity)
    fits = (F.least(*sizes) * 100 >= F.greatest(*sizes) * percent) & (F.least(sizes[0] - F.col("x.at"), sizes[1] - F.col("y.at")) >= needed)
    return (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.doc_id") < F.col("y.doc_id")) & (F.col("x.root") != F.col("y.root")) & fits & _parity_allows("x", "y", similarity)


def nearest_shared(rare: DataFrame, similarity: float) -> DataFrame:
    """For each document, the one pair (``a`` < ``b``) with which it shares most among the first documents of its rare shingles."""
    firsts = rare.groupBy("shingle").agg(F.min(F.struct("doc_id", "n", "at", "root", "bits")).alias("first")).select("shingle", "first.*")
    met = firsts.alias("x").join(rare.alias("y"), _can_be_similar(similarity)).groupBy(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).count()
    return met.groupBy("b").agg(F.max_by("a", "count").alias("a")).select("a", "b")


def rarest_shared(rare: DataFrame, similarity: float) -> DataFrame:
    """All pairs (``a`` < ``b``) of different groups (``root``) that can be ``similarity`` alike, by the prefix filter."""
    pairs = rare.alias("x").join(rare.alias("y"), _can_be_similar(similarity))
    return pairs.select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct()


def confirm(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose full shingle sets have a Jaccard similarity of ``similarity`` or more."""
    percent = round(100 * similarity)

    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                sides = []
                for side in ("text_a", "text_b"):
                    own = []
                    for _, _, values, counts in _sets(part.column(side)):
                        own += np.split(values, np.cumsum(counts)[:-1])
                    sides.append(own)
                keep = []
                for x, y in zip(*sides):
                    both = np.concatenate([x, y])
                    both.sort()
                    shared = int((both[1:] == both[:-1]).sum())
                    keep.append(len(both) > 0 and 100 * shared >= percent * (len(both) - shared))
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    both = left.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(confirmed, "a long, b long")


def near_copies(docs: DataFrame, similarity: float = 0.75) -> DataFrame:
    """Each document's group of near copies.

    Columns: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id
    that it reaches over links of ``similarity`` or more, itself included),
    ``kept`` (it is that document).  Null, empty and blank texts have no shingles
    and no links.  Rows that share a doc_id are one document with several texts;
    rows without doc_id belong to the group of an equal set, or to none and stay.
    """
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    rows = stored(docs.mapInArrow(_profiles, PROFILE), "sets")
    key = ["n_shingles", "set_a", "set_b"]
    # one document stands for all that have the same set; counts and minima are combined before the shuffle
    same = rows.filter("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("first"))
    firsts = stored(same.filter("first is not null"), "firsts")
    sets = rows.join(firsts.withColumnRenamed("first", "doc_id"), [*key, "doc_id"]).dropDuplicates(["doc_id", *key])
    sets = stored(sets.select("doc_id", "n_shingles", "sketch_a", "sketch_b", "least", "bits"), "documents")
    pairs, large = chosen_paths(sets, similarity)
    pairs, large = stored(possible(pairs, sets, similarity), "pairs"), stored(large, "large")
    twins = rows.filter("n_shingles > 0 and doc_id is not null").join(firsts, key).select(F.col("doc_id").alias("a"), F.col("first").alias("b")).filter("a <> b")

    ids = pairs.select("a").union(pairs.select("b")).union(large.select("doc_id")).distinct().withColumnRenamed("a", "doc_id")
    texts = stored(docs.join(ids.hint("merge"), "doc_id", "left_semi"), "texts")
    links = stored(confirm(pairs, texts, similarity), "links")
    groups = connected(links.unionByName(twins))
    if not large.isEmpty():
        placed = stored(large.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left").select("node", "doc_id", F.coalesce("root", "doc_id").alias("root")), "placed")
        mixed_nodes = placed.groupBy("node").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low <> high").select("node")
        open_ids = stored(placed.join(mixed_nodes, "node", "left_semi").select("doc_id").distinct(), "open")
        rare = stored(rare_shingles(texts.join(open_ids, "doc_id", "left_semi"), similarity), "prefixes")
        # one comparison each brings most documents into their group; links within a group would add nothing
        for matched in (nearest_shared, rarest_shared):
            roots = open_ids.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left").select("doc_id", F.coalesce("root", "doc_id").alias("root")).join(sets.select("doc_id", "bits"), "doc_id")
            more = stored(matched(stored(rare.join(roots, "doc_id"), "rooted"), similarity), "rest")
            if more.isEmpty():
                continue
            groups = connected(groups.toDF("a", "b").unionByName(confirm(more, texts, similarity)))
    groups = groups.withColumnRenamed("id", "first").withColumnRenamed("root", "reached")
    component = F.coalesce("reached", "first", "doc_id")
    placed = rows.select("doc_id", *key).join(firsts, key, "left").join(groups, "first", "left")
    return placed.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def without_near_copies(docs: DataFrame, similarity: float = 0.75) -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the smallest doc_id."""
    own = "__dropped_id"
    dropped = near_copies(docs, similarity).filter("not kept and doc_id is not null").select(F.col("doc_id").alias(own)).distinct()
    return docs.join(dropped, docs["doc_id"] == dropped[own], "left_anti")
