"""Text standardisation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(col: Column) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs and other blanks stay."""
    return F.trim(col)


def title_case(col: Column) -> Column:
    """Upper-case the first character of each space-separated word, lower-case the rest.

    Spark's ``initcap`` splits on spaces only and applies Unicode case rules, so
    'MÉXICO' becomes 'México' and a word after a tab is not capitalised.
    """
    return F.initcap(col)


def strip_whitespace(col: Column) -> Column:
    """Strip any leading and trailing whitespace (spaces, tabs, line breaks)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")
