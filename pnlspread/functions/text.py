"""Text normalisation of keys typed by users."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def squeeze_spaces(col: Column) -> Column:
    """Remove every space: 'Tranche Data' and ' TrancheData' both become 'TrancheData'."""
    return F.translate(col, " ", "")


def fund_key(col: Column) -> Column:
    """Fund name as a dataset key: leading and trailing blanks removed, case kept."""
    return F.trim(col)


def names_contain(names: Column, sheet: str) -> Column:
    """True when a sheet-name array, spaces removed, holds ``sheet`` (case-sensitive)."""
    return F.exists(names, lambda n: squeeze_spaces(n) == F.lit(sheet))
