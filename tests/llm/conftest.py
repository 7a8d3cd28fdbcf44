"""Small corpora that the tests of the corpus operators share.  All texts are made up."""

from __future__ import annotations

import random

import pytest

WORDS = ["amber", "boat", "cedar", "dune", "ember", "fjord", "grove", "harbour", "island", "juniper", "kelp", "lagoon"]


def prose(seed: int, n: int) -> str:
    """``n`` made-up words, a few of them common and most of them rare."""
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) if r.random() < 0.2 else f"{r.choice(WORDS)}{r.randrange(5000)}" for _ in range(n))


def edited(text: str, seed: int, share: float) -> str:
    """``text`` with some words replaced."""
    r = random.Random(seed)
    return " ".join(f"edit{r.randrange(10**6)}" if r.random() < share else w for w in text.split(" "))


def corpus() -> list[tuple]:
    """Exact and near copies, shared passages, empty, null, short and long texts; clashing column names besides."""
    base = [prose(i, 60) for i in range(12)]
    texts = base + [base[0], base[0].upper(), base[1] + "  ", "", None, " \n ", "one two", "ONE two", "é É", "x" * 3000]
    texts += [edited(base[k % 3], k, 0.02) for k in range(60)] + [edited(base[3], k, 0.06) for k in range(10)]
    texts += [f"{prose(100 + k, 8)}\n{base[5]}\n{prose(200 + k, 8)}" for k in range(6)] + [prose(7, 4000)]
    return [(i, t, "en", "made up", -1, "clash") for i, t in enumerate(texts)]


SCHEMA = "doc_id long, text string, lang string, source string, component_id long, spans string"


@pytest.fixture(scope="session")
def rows():
    return corpus()


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The rows of :func:`corpus`, one repeated, and one without doc_id."""
    return spark.createDataFrame(rows + [rows[3], (None, "lone text", None, None, None, None)], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
