"""Unicode normalisation and spelling keys, which Spark has no built-in function for.

They run as Arrow-batched pandas UDFs; callers apply them to aggregated
groups (distinct values), not to every fact row.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def _nfc(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))


def nfc(col: Column) -> Column:
    """NFC form of a string column."""
    return _nfc(col)


HYPHENS = "-\u2010\u2011"  # hyphen-minus, hyphen, non-breaking hyphen


def key_of(text: str) -> str:
    """``text`` up to the first '|', without case, accents, white space and hyphens."""
    letters = unicodedata.normalize("NFD", text.partition("|")[0])
    return "".join(c for c in letters if not (unicodedata.category(c)[0] == "M" or c.isspace() or c in HYPHENS)).casefold()


@F.pandas_udf(StringType())
def _spelling_key(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else key_of(v))


def spelling_key(col: Column) -> Column:
    """A key that different spellings of one name share."""
    return _spelling_key(col)
