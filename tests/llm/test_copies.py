"""Exact copies, near copies, repeated lines and passages against brute force."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from pnlspread.llm import exact, lines, near, suffixes

A_TO_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(A_TO_Z))


def shingles(text):
    w = words(text)
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def components(ids, linked):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def test_exact_copies(docs, rows):
    found = exact.copy_groups(docs).filter("doc_id is not null").distinct().collect()
    folded = {r[0]: (r[1] or "").translate(A_TO_Z) for r in rows}
    copies = Counter(folded.values())
    copies[folded[3]] += 1  # its row is there twice
    assert len(found) == len(rows)
    for r in found:
        text = folded[r.doc_id]
        assert r.keep_id == max(i for i, t in folded.items() if t == text)
        assert (r.group_size, r.kept) == (copies[text], r.keep_id == r.doc_id)
        assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_without_copies_keeps_whole_rows(docs, rows):
    left = exact.without_copies(docs)
    assert left.columns == docs.columns
    assert left.count() == len({(r[1] or "").translate(A_TO_Z) for r in rows}) + 1


def test_near_copies(docs, rows):
    sets = {r[0]: shingles(r[1]) for r in rows}
    linked = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    expected = components(sets, linked)
    found = near.near_copies(docs).collect()
    assert len(found) == docs.count()
    for r in found:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), expected[r.doc_id], expected[r.doc_id] == r.doc_id)


def test_near_copies_inside_a_large_template_group(spark):
    # made-up texts: all share a long passage, and only the last two are similar enough to be linked
    def own(doc_id, n):
        return " ".join(f"own{doc_id}x{k}" for k in range(n))

    template = " ".join(f"template{k}" for k in range(884))
    texts = [(i, f"{template} {own(i, 220 if i < 200 else 120)}") for i in range(202)]
    found = near.near_copies(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: min(i, 200) for i in range(202)}


def test_rarest_shared_misses_no_pair(spark, rows):
    sets = {r[0]: shingles(r[1]) for r in rows}
    similar = {(a, b) for a, b in combinations(sets, 2) if sets[a] and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])}
    texts = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    bits = texts.mapInArrow(near._profiles, near.PROFILE).select("doc_id", "bits", F.col("doc_id").alias("root"))
    found = near.rarest_shared(near.rare_shingles(texts, 0.75).join(bits, "doc_id"), 0.75)
    assert similar <= {tuple(r) for r in found.collect()}


def test_repeated_lines(docs, rows):
    earlier, expected = [], {}
    for doc_id, text, *_ in rows:
        gone = []
        for k, line in enumerate((text or "").split("\n")):
            own = set(words(line))
            if own and any(100 * len(own & other) >= 85 * len(own | other) for other in earlier):
                gone.append(k)
            if own:
                earlier.append(own)
        expected[doc_id] = gone
    found = lines.repeated_lines(docs).filter("doc_id is not null").collect()
    assert {r.doc_id: r.removed for r in found} == expected
    assert {r.doc_id: r.n_lines for r in found} == {r[0]: (r[1] or "").count("\n") + 1 for r in rows}
    kept = {r.doc_id: r.text for r in lines.without_repeated_lines(docs).collect()}
    assert all(kept[i] == "\n".join(x for k, x in enumerate((t or "").split("\n")) if k not in expected[i]) for i, t, *_ in rows)


def test_parity_allows_every_similar_pair(spark, rows):
    sets = {r[0]: shingles(r[1]) for r in rows}
    pairs = [(a, b) for a, b in combinations(sets, 2) if sets[a] and sets[b]]
    similar = {(a, b) for a, b in pairs if 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])}
    profiles = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string").mapInArrow(near._profiles, near.PROFILE)
    found = {tuple(r) for r in near.possible(spark.createDataFrame(pairs, "a long, b long"), profiles, 0.75).collect()}
    assert similar <= found and len(found) < len(pairs) / 2


def test_repeated_passages(docs, rows):
    length = 60
    everything = [(r[1] or "").encode() for r in rows] + [rows[3][1].encode(), b"lone text"]
    counts = Counter(t[i : i + length] for t in everything for i in range(len(t) - length + 1))
    found = {r.doc_id: r for r in suffixes.remove_repeats(docs, length).collect()}
    assert len(found) == len(rows) + 1
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        assert found[doc_id].kept == bytes(b for b, g in zip(data, gone) if not g), doc_id
        assert len(found[doc_id].spans) == len(re.findall(b"\1+", bytes(gone)))


def test_repeated_passages_of_400_bytes(spark):
    """All documents of a small corpus against a plain search for strings that start twice."""
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    texts = {r.doc_id: (r.text or "").encode() for r in table.select("doc_id", "text").collect()}
    counts = Counter(hash(t[i : i + 400]) for t in texts.values() for i in range(len(t) - 399))
    found = {r.doc_id: r for r in suffixes.remove_repeats(table).collect()}
    assert set(found) == set(texts)
    for doc_id, data in texts.items():
        gone, until = bytearray(len(data)), 0
        for i in range(len(data) - 399):
            if counts[hash(data[i : i + 400])] > 1:
                gone[max(i, until) : i + 400] = b"\1" * (i + 400 - max(i, until))
                until = i + 400
        assert found[doc_id].kept == bytes(b for b, g in zip(data, gone) if not g), doc_id
        assert [(s.begin, s.end) for s in found[doc_id].spans] == [m.span() for m in re.finditer(b"\1+", bytes(gone))]
    assert any(r.spans for r in found.values())


def test_empty_tables(nothing):
    for job in (exact.copy_groups, exact.without_copies, near.near_copies, near.without_near_copies, lines.repeated_lines, suffixes.remove_repeats):
        assert job(nothing).count() == 0
