"""Bringing back rejected purchase lines whose date or price is only written differently.

Other spellings are rewritten to the one that cleaning reads, so a repaired
line passes through the same steps as any other.  Text that cleaning accepts
as it stands is never rewritten: lines valid before keep their values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import strip_whitespace, trim_spaces
from tillroll.operators.cleaning import (
    coerce_types,
    deduplicate,
    keep_valid,
    reject_reasons,
    standardize_text,
    with_calendar,
    with_line_total,
)
from tillroll.schemas import SILVER_COLUMNS, TYPED_LINE_COLUMNS


def respell_date(text: Column) -> Column:
    """dd/MM/yyyy and yyyyMMdd as yyyy-MM-dd; any other text stays as it is."""
    bare = strip_whitespace(text)
    return (F.when(bare.rlike(r"^\d{2}/\d{2}/\d{4}\z"), F.concat_ws("-", bare.substr(7, 4), bare.substr(4, 2), bare.substr(1, 2)))
            .when(bare.rlike(r"^\d{8}\z"), F.concat_ws("-", bare.substr(1, 4), bare.substr(5, 2), bare.substr(7, 2)))
            .otherwise(text))


def respell_price(text: Column) -> Column:
    """A price without outer white space, a ',' before its last one or two digits as '.'."""
    return F.regexp_replace(strip_whitespace(text), r"^([+-]?\d*),(\d{1,2})$", "$1.$2")


def respell(raw: DataFrame) -> DataFrame:
    """Raw lines with dates and prices in the spelling that cleaning reads."""
    return raw.withColumns({"purchase_date": respell_date(F.col("purchase_date")), "unit_price": respell_price(F.col("unit_price"))})


def silver_with_repairs(raw: DataFrame) -> DataFrame:
    """Silver over all lines that are valid once respelled; ``reinstated`` marks the rows that were rejected before.

    Repaired lines compete for their transaction id by the usual rule.  Of two
    lines equal in every column, the one valid before stays.
    """
    date, price = F.col("purchase_date"), F.col("unit_price")
    changed = ~respell_date(date).eqNullSafe(date) | ~respell_price(price).eqNullSafe(trim_spaces(price))
    typed = coerce_types(respell(standardize_text(raw.withColumn("reinstated", changed))))
    # the mark comes last, so it only decides between lines that are equal otherwise
    chosen = deduplicate(keep_valid(typed).select(*TYPED_LINE_COLUMNS, "reinstated"))
    return with_calendar(with_line_total(chosen)).select(*SILVER_COLUMNS, "reinstated")


def still_rejected(raw: DataFrame) -> DataFrame:
    """Lines that no accepted spelling makes valid, with the first rule each breaks and its texts as landed."""
    return reject_reasons(raw, lambda lines: coerce_types(respell(lines)))
