"""Benchmark items that leaked into documents, found by SimHash over windows of each item's size.

Every item has a 64-bit SimHash of its words, and so has every window of a
document with as many words.  Fingerprints are cut into one block more than the
Hamming radius, so two within the radius agree in at least one block: an index
by block finds all of them.  Candidates are confirmed by the similarity of
their 5-word shingles, each weighted by how often it occurs.  Windows that hold
no shingle of any item cannot be similar to one and are passed over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pnlspread.llm.bytetext import LOWER, blocks, shingles, string_bytes, word_hashes

WIDTH = 5
RADIUS = 16
ITEMS_AT_ONCE = 10_000
#: Longer texts are searched in pieces of so many words, each with one longest item more, so that memory stays bounded.
PIECE = 1 << 16
LEAKS = "doc_id long, item_id long, first_word int, n_words int, similarity double"


def running_bits(words: np.ndarray) -> np.ndarray:
    """For each of 64 bits, the running sum over words of +1 where it is set and -1 where not."""
    bits = np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32)
    return np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(2 * bits - 1, axis=0)])


def fingerprints(sums: np.ndarray, begin: np.ndarray, size: int) -> np.ndarray:
    """SimHash of the ``size`` words from each of ``begin`` on."""
    return np.packbits(sums[begin + size] > sums[begin], axis=1).view(np.uint64).ravel()


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Sum of the smaller over sum of the larger occurrence counts of two shingle lists."""
    (x, m), (y, n) = (np.unique(s, return_counts=True) for s in (a, b))
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    shared = np.minimum(m[i], n[j]).sum()
    return float(shared / (len(a) + len(b) - shared))


class ItemIndex:
    """Fingerprints of up to ITEMS_AT_ONCE items, by size and block value."""

    def __init__(self, items: list[tuple[int, str]], radius: int = RADIUS):
        data, starts = string_bytes(pa.array([text for _, text in items], pa.string()))
        words, counts = word_hashes(LOWER[data], starts)
        values, have = shingles(words, counts, WIDTH)
        self.ids, self.radius = [i for i, _ in items], radius
        self.shingles = np.split(values, np.cumsum(have)[:-1])
        self.seen = np.zeros(1 << 22, bool)
        self.seen[values & np.uint64(len(self.seen) - 1)] = True
        self.values = np.unique(values)
        cuts = np.linspace(0, 64, radius + 2).astype(int)
        self.blocks = [(np.uint64(a), np.uint64((1 << int(b - a)) - 1)) for a, b in zip(cuts, cuts[1:])]
        self.sizes = {}
        first = np.cumsum(counts) - counts
        for size in np.unique(counts[counts > 0]).tolist():
            own = np.flatnonzero(counts == size)
            prints = np.concatenate([fingerprints(running_bits(words[a : a + size]), np.array([0]), size) for a in first[own]])
            order = [np.argsort((prints >> shift) & mask) for shift, mask in self.blocks]
            self.sizes[size] = own, prints, order, [((prints >> s) & m)[o] for (s, m), o in zip(self.blocks, order)]

    def anchors(self, values: np.ndarray) -> np.ndarray:
        """Places of shingles that some item has."""
        maybe = np.flatnonzero(self.seen[values & np.uint64(len(self.seen) - 1)])
        return maybe[np.isin(values[maybe], self.values)]

    def near(self, size: int, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (window, item of ``size``) whose fingerprints differ in no more bits than the radius."""
        own, known, order, values = self.sizes[size]
        pairs = []
        for (shift, mask), by, value in zip(self.blocks, order, values):
            part = (prints >> shift) & mask
            low, high = np.searchsorted(value, part), np.searchsorted(value, part, side="right")
            many = high - low
            window = np.repeat(np.arange(len(prints)), many)
            place = np.arange(len(window)) - np.repeat(np.cumsum(many) - many, many) + np.repeat(low, many)
            pairs.append(window * len(own) + by[place])
        window, item = np.divmod(np.unique(np.concatenate(pairs)), len(own))
        close = np.bitwise_count(prints[window] ^ known[item]) <= self.radius
        return window[close], own[item[close]]

    def search(self, words: np.ndarray, values: np.ndarray, anchors: np.ndarray, similarity: float) -> dict[int, tuple[float, int, int]]:
        """Best window (similarity, first word, words) of one text for each item that it holds."""
        found: dict[int, tuple[float, int, int]] = {}
        sums, n = running_bits(words), len(words)
        for size in self.sizes:
            long = min(size, n)
            if long < similarity * size:
                continue
            # every start whose window covers an anchor
            edge = np.zeros(n + 2, np.int64)
            np.add.at(edge, np.maximum(anchors - max(long - WIDTH, 0), 0), 1)
            np.add.at(edge, anchors + 1, -1)
            begin = np.flatnonzero(np.cumsum(edge)[: n - long + 1])
            if not len(begin):
                continue
            for window, item in zip(*(x.tolist() for x in self.near(size, fingerprints(sums, begin, long)))):
                a = int(begin[window])
                alike = weighted_similarity(values[a : a + max(long - WIDTH + 1, 1)], self.shingles[item])
                if alike >= similarity and alike > found.get(item, (0.0,))[0]:
                    found[item] = alike, a, long
        return found

    def search_pieces(self, words: np.ndarray, values: np.ndarray, anchors: np.ndarray, similarity: float) -> dict[int, tuple[float, int, int]]:
        """:func:`search` over a text of any length; of equally similar windows the first counts."""
        found: dict[int, tuple[float, int, int]] = {}
        longest = max(self.sizes)
        for a in range(0, max(1, len(words) - longest), PIECE):
            b = a + PIECE + longest
            near = anchors[(anchors >= a) & (anchors < b)] - a
            for item, (alike, at, n) in self.search(words[a:b], values[a:b], near, similarity).items() if len(near) else ():
                if alike > found.get(item, (0.0,))[0]:
                    found[item] = alike, a + at, n
        return found

    def leaks(self, batch: pa.RecordBatch, similarity: float) -> list[tuple[int, int, int, int, float]]:
        """Row number, item id, first word, words and similarity of every leak in a batch of texts."""
        data, starts = string_bytes(batch.column("text"))
        rows = []
        for i, j in blocks(starts):
            words, counts = word_hashes(LOWER[data[starts[i] : starts[j]]], starts[i : j + 1] - starts[i])
            values, have = shingles(words, counts, WIDTH)
            anchors = self.anchors(values)
            ends, word_ends = np.cumsum(have), np.cumsum(counts)
            owner = np.searchsorted(ends, anchors, side="right")
            for text in np.unique(owner).tolist():
                a, b = ends[text] - have[text], ends[text]
                own = words[word_ends[text] - counts[text] : word_ends[text]]
                best = self.search_pieces(own, values[a:b], anchors[owner == text] - a, similarity)
                rows += [(i + text, self.ids[item], at, n, alike) for item, (alike, at, n) in sorted(best.items())]
        return rows


def item_indexes(items: DataFrame) -> Iterator[ItemIndex]:
    """Indexes over all ``items`` (``item_id``, ``text``), a bounded number of items at a time."""
    block = []
    for row in items.filter("text is not null").selectExpr("cast(item_id as long) item_id", "text").distinct().toLocalIterator():
        block.append((row["item_id"], row["text"]))
        if len(block) == ITEMS_AT_ONCE:
            yield ItemIndex(block)
            block = []
    if block:
        yield ItemIndex(block)


def find_leaks(docs: DataFrame, items: DataFrame, similarity: float = 0.75) -> DataFrame:
    """Every item found in every document, at its best place.

    Columns: ``doc_id``, ``item_id``, ``first_word``, ``n_words``,
    ``similarity``.  Each block of items passes over all documents.  Items
    without words match nothing; items with fewer than five words match only
    texts that consist of them.  Null and empty documents hold no item.
    """

    def pass_over(index: ItemIndex) -> DataFrame:
        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if rows := index.leaks(batch, similarity):
                    text, *rest = zip(*rows)
                    kinds = pa.int64(), pa.int32(), pa.int32(), pa.float64()
                    yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(text)), *map(pa.array, rest, kinds)], ["doc_id", "item_id", "first_word", "n_words", "similarity"])

        return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(found, LEAKS)

    out = docs.sparkSession.createDataFrame([], LEAKS)
    for index in item_indexes(items):
        out = out.unionByName(pass_over(index))
    return out


def without_leaks(docs: DataFrame, items: DataFrame, similarity: float = 0.75) -> DataFrame:
    """``docs``, whole rows, without those that hold an item."""

    def pass_over(docs: DataFrame, index: ItemIndex) -> DataFrame:
        def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                keep[[row[0] for row in index.leaks(batch, similarity)]] = False
                yield batch.filter(pa.array(keep))

        return docs.mapInArrow(clean, docs.schema)

    for index in item_indexes(items):
        docs = pass_over(docs, index)
    return docs
