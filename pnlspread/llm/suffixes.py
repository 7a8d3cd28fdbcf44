"""Repeated passages: every byte that lies in a long string which also starts elsewhere.

All suffixes of all texts would be far more than the texts.  So each string of
``length`` bytes is filed under its smallest fingerprint among the shorter
strings inside it, which equal strings share; neighbouring strings mostly share
it too and travel as one stretch of text (about one for each 130 bytes).
Stretches whose fingerprint occurs once are done with.  Of equal stretches one
stands for all.  The rest is range-partitioned by fingerprint with sampled
splitters, and each bucket sorts the strings of its stretches by 64-bit hashes:
of their first half, and where that is equal, of their second.  Strings that
occur again then lie side by side.  Equal fingerprints never part
at a splitter, so no repeat straddles two buckets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pnlspread.llm.bytetext import blocks, span_hashes, string_bytes, window_sums
from pnlspread.llm.tables import stored

STRETCHES = "id long, text_hash long, family long, content long, at int, starts int"
BUCKET_BYTES = 1 << 21


def find_stretches(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Stretches of neighbouring strings whose smallest fingerprint lies at the same place.

    Returns text number, fingerprint, hash of the content, place in the text,
    and number of strings.
    """
    many = 1 << max(0, (2 * length // 3).bit_length() - 1)
    inner = window_sums(data, length - many + 1)
    least, width = inner, 1
    while width < many:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[: len(least)]
    whole = starts[owner + 1] - np.arange(len(least)) >= length
    new = np.ones(len(least), bool)
    # in periodic text the next smallest fingerprint has the same value, so its place counts too
    new[1:] = (least[1:] != least[:-1]) | (owner[1:] != owner[:-1]) | (inner[: len(least) - 1] == least[:-1])
    begin = np.flatnonzero(new & whole)
    end = np.append(np.flatnonzero(new | ~whole), len(least))
    end = end[np.searchsorted(end, begin, side="right")]
    content = span_hashes(data, begin, end + length - 1)
    return owner[begin], least[begin], content, begin - starts[owner[begin]], end - begin


def repeated_suffixes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Which of the suffixes occur more than once, by sorting on ``first`` and, within equal ones, on ``second``."""
    order = np.argsort(first)
    equal = first[order][1:] == first[order][:-1]
    tied = np.append(equal, False) | np.append(False, equal)
    group = np.cumsum(~np.append(False, equal))[tied]
    order = order[tied]
    finer = np.lexsort((second[order], group))
    order, group = order[finer], group[finer]
    equal = (group[1:] == group[:-1]) & (second[order][1:] == second[order][:-1])
    out = np.zeros(len(first), bool)
    out[order[1:][equal]] = True
    out[order[:-1][equal]] = True
    return out


def _bucket_spans(rows: pa.Table, length: int) -> pa.RecordBatch:
    """Spans of repeated strings among single stretches of some whole families."""
    column = rows.column("bytes").combine_chunks().cast(pa.large_binary())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
    starts = rows.column("starts").to_numpy().astype(np.int64)
    row = np.repeat(np.arange(len(starts)), starts)
    inside = np.arange(len(row)) - np.repeat(np.cumsum(starts) - starts, starts)
    place = (bounds[:-1] - bounds[0])[row] + inside
    half = length - length // 2
    sums = window_sums(data, half)
    again = repeated_suffixes(sums[place], sums[place + length // 2])
    again &= (rows.column("copies").to_numpy() == 1)[row]
    hit = np.flatnonzero(again)
    fresh = np.ones(len(hit), bool)
    fresh[1:] = (np.diff(hit) > 1) | (row[hit][1:] != row[hit][:-1])
    a, b = hit[fresh], hit[np.append(fresh[1:], True)] if len(hit) else hit
    at = rows.column("at").to_numpy()[row[a]]
    own = rows.select(["id", "text_hash"]).take(pa.array(row[a]))
    return pa.RecordBatch.from_arrays(
        [own.column(0).combine_chunks(), own.column(1).combine_chunks(), pa.array((at + inside[a]).astype(np.int32)), pa.array((at + inside[b] + length).astype(np.int32))],
        ["id", "text_hash", "begin", "end"],
    )


def repeated_spans(docs: DataFrame, length: int = 400) -> DataFrame:
    """``docs`` (``id``, ``text_hash``, ``text``) with ``spans``: begin and end of each repeated string or run of them."""

    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = string_bytes(batch.column("text"))
            for i, j in blocks(starts):
                part = data[starts[i] : starts[j]]
                if len(part) < length:
                    continue
                owner, family, content, at, many = find_stretches(part, starts[i : j + 1] - starts[i], length)
                own = batch.slice(i, j - i).select(["id", "text_hash"]).take(pa.array(owner))
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, *(pa.array(x.view(np.int64)) for x in (family, content)), *(pa.array(x.astype(np.int32)) for x in (at, many))],
                    ["id", "text_hash", "family", "content", "at", "starts"],
                )

    def sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = [("id", pa.int64()), ("text_hash", pa.int64()), ("family", pa.int64()), ("copies", pa.int64()), ("at", pa.int32()), ("starts", pa.int32()), ("bytes", pa.binary())]
        for batch in batches:
            rows, size = [], 0
            for k, text in enumerate(batch.column("text")):
                text = text.as_buffer().to_pybytes()
                own = batch.column("id")[k].as_py(), batch.column("text_hash")[k].as_py()
                for w in batch.column("wanted")[k].as_py():
                    part = text[w["at"] : w["at"] + w["starts"] + length - 1]
                    rows.append((*own, w["family"], w["copies"], w["at"], w["starts"], part))
                    size += len(part)
                if rows and (size > BUCKET_BYTES or k == batch.num_rows - 1):
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*rows), fields)], [n for n, _ in fields])
                    rows, size = [], 0

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size > BUCKET_BYTES:
                rows = pa.Table.from_batches(held)
                family = rows.column("family").to_numpy()
                whole = int(np.searchsorted(family, family[-1]))
                if whole:
                    yield _bucket_spans(rows.slice(0, whole), length)
                    held = rows.slice(whole).to_batches()
                    size = sum(b.nbytes for b in held)
        if held:
            yield _bucket_spans(pa.Table.from_batches(held), length)

    own = ["id", "text_hash"]
    filings = stored(docs.mapInArrow(filed, STRETCHES), "stretches")
    shared = filings.groupBy("family").count().filter("count > 1").select("family")
    shared = stored(filings.join(shared, "family", "left_semi"), "shared")
    contents = shared.groupBy("family", "content").agg(F.count("*").alias("copies"), F.min(F.struct("id", "text_hash", "at", "starts")).alias("one"))
    copied = shared.join(contents.filter("copies > 1").select("family", "content"), ["family", "content"], "left_semi")
    spans = copied.select(*own, F.col("at").alias("begin"), (F.col("at") + F.col("starts") + (length - 1)).alias("end"))

    several = contents.groupBy("family").count().filter("count > 1").select("family")
    wanted = contents.join(several, "family", "left_semi").groupBy("one.id", "one.text_hash").agg(F.collect_list(F.struct("family", "copies", "one.at", "one.starts")).alias("wanted"))
    pieces = docs.join(wanted, own).select(*own, "text", "wanted").mapInArrow(sliced, "id long, text_hash long, family long, copies long, at int, starts int, bytes binary")
    found = pieces.repartitionByRange("family").sortWithinPartitions("family").mapInArrow(compared, "id long, text_hash long, begin int, end int")
    lists = spans.unionByName(found).groupBy(*own).agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    return docs.join(lists, own, "left")


def merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Overlapping and adjoining spans as one each, in order."""
    out: list[tuple[int, int]] = []
    for begin, end in sorted((s["begin"], s["end"]) for s in spans or ()):
        if out and begin <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((begin, end))
    return out


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """What is left of every text without its repeated passages.

    Columns: ``doc_id``, ``n_bytes``, ``spans`` (begin and end of each removed
    run, in bytes), ``kept`` (the remaining bytes).  Every byte of a string of
    ``length`` bytes that starts at two places of the corpus goes, at all of its
    places; matches never cross texts.  Null is empty.  Rows may repeat or lack
    their doc_id: each row is a text of its own.
    """
    # a stand-in for missing ids keeps the join keys free of nulls
    lone = -(1 << 63)
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(lone)).alias("id"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"),
        F.coalesce("text", F.lit("")).alias("text"),
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                sizes, removed, kept = [], [], []
                for text, spans in zip(part.column("text"), part.column("spans")):
                    text, runs = text.as_buffer().to_pybytes(), merged(spans.as_py())
                    sizes.append(len(text))
                    removed.append([{"begin": a, "end": b} for a, b in runs])
                    kept.append(b"".join(text[a:b] for a, b in zip([0, *(b for _, b in runs)], [*(a for a, _ in runs), len(text)])))
                kinds = pa.int64(), pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())])), pa.binary()
                yield pa.RecordBatch.from_arrays([part.column("id"), *map(pa.array, (sizes, removed, kept), kinds)], ["id", "n_bytes", "spans", "kept"])

    done = repeated_spans(texts, length).select("id", "text", "spans").mapInArrow(cut, "id long, n_bytes long, spans array<struct<begin:int,end:int>>, kept binary")
    return done.select(F.when(F.col("id") != lone, F.col("id")).alias("doc_id"), "n_bytes", "spans", "kept")
