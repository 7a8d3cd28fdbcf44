"""Spelling variants, whitening and quality rules against brute force.  All rows are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from pnlspread.llm import outliers, spelling, whitening

WORDS = ["harbour", "harbours", "harbor", "árbolés", "arbolés", "lanterns", "lantern", "lanternz", "ÉCLAIRS", "short"]


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants(spark):
    r = random.Random(3)
    words = WORDS + ["".join(r.choice("abé") for _ in range(r.randrange(6, 9))) for _ in range(150)]
    text = [w for k, w in enumerate(words) for _ in range((5, 4, 40, 1, 260)[k % 5])]
    text += ["q" * 6] * 6 + ["q" * 7] * 40 + ["q" * 8] * 250
    r.shuffle(text)
    rows = [(i, " ".join(text[i::7]) + ("-" if i else "×÷"), "clash") for i in range(7)] + [(7, None, None), (8, "", None)]
    found = spelling.spelling_variants(spelling.letter_runs(spark.createDataFrame(rows, "doc_id long, text string, word string"))).collect()

    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = Counter(w for _, t, _ in rows for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)))
    counts = {w: n for w, n in runs.items() if n >= 5 and len(w) >= 6}
    forms = {}
    for w, n in counts.items():
        near = [v for v in counts if one_edit(w, v)]
        best = min(near, key=lambda v: (-counts[v], v), default=None)
        forms[w] = len(near), best if best and counts[best] >= 5 * n else None
    assert {r.word for r in found} == set(counts)
    for r in found:
        root = r.word
        while forms[root][1]:
            root = forms[root][1]
        assert (r.n, r.n_near, r.form, r.form_n, r.root) == (counts[r.word], *forms[r.word], counts.get(forms[r.word][1]), root)
    assert any(forms[f][1] for _, f in forms.values() if f)  # some forms have a form of their own


def test_whitening(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(90, 3)) @ rng.normal(size=(3, 6)) + rng.normal(scale=0.1, size=(90, 6))).tolist()
    odd = [None, [None] + [0.0] * 5, [math.nan] * 6, [math.inf] * 6, [1.0, 2.0], []]
    rows = [(i, v, "clash") for i, v in enumerate(vectors + vectors[:30] + odd)] + [(None, vectors[0], None)]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>, n string")).collect()

    x = np.floor(np.array(vectors) * 256).astype(int)
    centred = x - x.mean(axis=0)
    values, parts = np.linalg.eigh(centred.T @ centred / 90)
    assert len(found) == 4 * 121
    for r in found:
        own = x[(r.vec_id or 0) % 90]
        assert (r.n, r.deviation) == (90, int(((90 * own - x.sum(axis=0)) ** 2).sum()))
        expected = (own - x.mean(axis=0)) @ parts[:, -r.component] / values[-r.component] ** 0.5
        assert abs(r.whitened) == pytest.approx(abs(expected), abs=1e-9)
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9


@pytest.mark.parametrize("rank", [1, 4, 7])
def test_decomposition_of_scatter(rank):
    rng = np.random.default_rng(rank)
    half = rng.normal(size=(7, rank)) * 10.0 ** rng.integers(-3, 3, 7)[:, None]
    factor = whitening.pivoted_cholesky(half @ half.T)
    assert factor.shape[1] == rank
    columns = whitening.orthogonal_columns(factor)
    assert np.allclose(columns @ columns.T, half @ half.T)
    gram = columns.T @ columns
    assert np.allclose(gram, np.diag(np.sort(np.diag(gram))[::-1]), atol=1e-9 * gram.max())


def test_deviation_beyond_a_long():
    x = np.array([[1 << 40, 0], [0, 0]])
    assert whitening.deviations(x, 2, np.array([1 << 40, 0], object)) == [None, None]
    assert whitening.deviations(x, 1, np.array([1 << 40, 0], object)) == [0, None]


def test_vectors_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [])], [(1, [0.5, 2.0])], [(1, [0.5, 2.0]), (2, [0.5, 2.0])]):
        assert whitening.whiten(spark.createDataFrame(rows, schema)).count() == 0


def counted(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    many = Counter(runs)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    repeated = {i + k for i, run in enumerate(runs) if many[run] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def test_quality_rules(spark, docs, rows):
    r = random.Random(8)
    plain = [(1000 + i, " ".join(r.choice("abcdefgh") * r.randrange(2, 9) + str(r.randrange(999)) for _ in range(r.randrange(60, 200))), "en", None, i, "") for i in range(120)]
    noise = [(2000 + i, plain[i][1].replace(" ", " #|%$ "), "en", None, 0, "") for i in range(12)]
    texts = [(3000, "a b c a b c\na b c\n \n\na b c", None, None, 0, ""), (3001, "x x x x", "", "", 0, "")]
    everything = docs.unionByName(spark.createDataFrame(plain + noise + texts, docs.schema))
    found = outliers.judge_quality(everything).collect()
    assert len(found) == everything.count()
    known = {x[0]: x[1] or "" for x in rows + plain + noise + texts} | {None: "lone text"}
    for x in found:
        counts = counted(known[x.doc_id])
        assert (x.n_words, x.word_chars, x.n_symbols, x.n_dup_lines, x.n_repeat_words) == counts
        assert x.base_failed == (counts[0] < 50 or 2 * counts[4] > counts[0])
        assert not (x.base_failed and x.kept)
        if x.doc_id and 1000 <= x.doc_id < 3000:
            assert x.kept == (x.doc_id < 2000)


def test_estimates_follow_the_tight_half(spark):
    """Mean, covariance and distance of the chosen documents equal a direct computation."""
    r = np.random.default_rng(4)
    x = r.normal(size=(300, 4)) * [1, 2, 0.5, 1] + [3, 0, 1, 2]
    frame = spark.createDataFrame([(0, *map(float, v)) for v in x], ["team", *outliers.VECTOR])
    found = outliers.with_distance(frame.join(outliers.estimates(frame, ["team"]), "team")).collect()
    covariance = np.cov(x.T, bias=True) + np.diag(outliers.FLOORS)
    for row in found:
        apart = np.array(row[1:5]) - x.mean(axis=0)
        assert row.distance == pytest.approx(apart @ np.linalg.solve(covariance, apart))
        assert row.volume == pytest.approx(0.5 * np.linalg.slogdet(covariance)[1])


def test_empty_tables(nothing, spark):
    assert outliers.judge_quality(nothing).count() == 0
    assert spelling.spelling_variants(spelling.letter_runs(nothing)).count() == 0
