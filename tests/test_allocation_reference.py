"""Allocation plans against the reference SQL over the shared test tables."""

from __future__ import annotations

import pytest

from pnlspread.plans import allocation as plans
from pnlspread.plans.reference_sql import ALLOCATION_SQL
from tests.conftest import assert_same_rows, data_dir, duck_over

CASES = [(name, getattr(plans, name)) for name in ALLOCATION_SQL]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,plan", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, plan):
    root = data_dir(folder)
    df = plan(spark, root)
    assert_same_rows(df, duck_over(root), ALLOCATION_SQL[name])
