"""Suggested classes against a plain search, and on hand-worked rows."""

from __future__ import annotations

import re
from decimal import Decimal as D

from pnlspread.operators.mistakes import suggested_classes
from pnlspread.plans import quality as plans
from tests.conftest import data_dir


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain(text: str) -> str:
    return re.sub(r"\s+", " ", text.lower()).strip()


def test_nearest_class_equals_a_plain_search(spark):
    root = data_dir("odd")
    known: dict[tuple, set] = {}
    for r in plans.Inputs(spark, root).tranche.select("owner", "fund", "AllocationClass").distinct().collect():
        known.setdefault(tuple(r[:2]), set()).add(r.AllocationClass)
    lines: dict[tuple, list] = {}
    for r in plans.check_unallocated_pl(spark, root).collect():
        lines.setdefault((r.owner, r.fund, r.AllocationClass), []).append(r.Amount)
    found = plans.suggest_pl_classes(spark, root).collect()
    assert {tuple(r[:5]) for r in found} == {(*k, len(v), sum(v)) for k, v in lines.items()}
    assert len(found) == len(lines)
    for r in found:
        best = min(((edits(plain(r.AllocationClass), plain(c)), c) for c in known.get((r.owner, r.fund), [])), default=(None, None))
        assert (r.distance, r.SuggestedClass) == best


def test_suggestions(spark):
    lines = [("f", "class a ", "X1"), ("f", "class a ", None), ("f", "class a", "X1"), ("f", "klässe", None), ("none", "b", "X1")]
    rows = [("o", fund, name, code, str(i), D(i)) for i, (fund, name, code) in enumerate(lines)]
    pl = spark.createDataFrame(rows, "owner string, fund string, AllocationClass string, AllocationClassCode string, LedgerAccount string, Amount decimal(38,6)")
    tranche = spark.createDataFrame([("o", "f", c) for c in ("Class A", "Klasse", "klasse", "Class A")], "owner string, fund string, AllocationClass string")
    found = {r.AllocationClass: tuple(r[3:]) for r in suggested_classes(pl, tranche).collect()}
    assert found == {
        "class a ": (2, D(1), "Class A", 0, True), "klässe": (1, D(3), "Klasse", 1, False), "b": (1, D(4), None, None, False),
    }
