"""Cleaning raw register lines into silver.

The steps are separate operators so that each can be checked on its own:

* :func:`standardize_text` trims the text dimensions and title-cases two;
* :func:`coerce_types` turns date, units and price text into typed values;
* :func:`with_line_total` and :func:`with_calendar` derive columns;
* :func:`keep_valid` / :func:`reject_reasons` split valid from invalid lines;
* :func:`deduplicate` keeps one line per transaction id;
* :func:`clean_sales` chains them into the silver table.

Validation runs before deduplication, so an invalid redelivery never erases a
valid line, and the deduplication shuffle only carries valid rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import line_total
from tillroll.functions.parsing import parse_date_text, parse_price_text, parse_units_text
from tillroll.functions.text import title_case, trim_spaces
from tillroll.schemas import (
    SILVER_COLUMNS,
    TITLE_CASED_COLUMNS,
    TRIMMED_COLUMNS,
    TYPED_LINE_COLUMNS,
    VALID_LINE_COLUMNS,
)


def standardize_text(
    df: DataFrame,
    trim: Sequence[str] = TRIMMED_COLUMNS,
    title: Sequence[str] = TITLE_CASED_COLUMNS,
) -> DataFrame:
    """Trim spaces from ``trim`` columns and title-case the ``title`` columns.

    Idempotent, and the input case of title-cased columns does not matter.
    No Unicode normalisation is applied.
    """
    changes: dict[str, Column] = {}
    for name in trim:
        changes[name] = trim_spaces(F.col(name))
    for name in title:
        changes[name] = title_case(changes.get(name, F.col(name)))
    return df.withColumns(changes)


def coerce_types(df: DataFrame) -> DataFrame:
    """Parse purchase_date, units and unit_price text; unparseable text gives NULL."""
    return df.withColumns({
        "purchase_date": parse_date_text(F.col("purchase_date")),
        "units": parse_units_text(F.col("units")),
        "unit_price": parse_price_text(F.col("unit_price")),
    })


def with_line_total(df: DataFrame) -> DataFrame:
    """Add line_total = units x unit_price rounded half-up to cents (DECIMAL(18,2))."""
    return df.withColumn("line_total", line_total(F.col("units"), F.col("unit_price")))


def with_calendar(df: DataFrame, date_col: str = "purchase_date") -> DataFrame:
    """Add calendar year, quarter (1-4) and month (1-12) of ``date_col``."""
    d = F.col(date_col)
    return df.withColumns({"year": F.year(d), "quarter": F.quarter(d), "month": F.month(d)})


def is_valid_line() -> Column:
    """A line is valid with a date, units > 0 and unit_price > 0 (NULLs fail)."""
    return (
        F.col("purchase_date").isNotNull()
        & F.coalesce(F.col("units") > 0, F.lit(False))
        & F.coalesce(F.col("unit_price") > 0, F.lit(False))
    )


def first_failed_rule() -> Column:
    """The first validation rule a typed line breaks, or NULL when it is valid."""
    return (
        F.when(F.col("purchase_date").isNull(), F.lit("bad_date"))
        .when(~F.coalesce(F.col("units") > 0, F.lit(False)), F.lit("bad_units"))
        .when(~F.coalesce(F.col("unit_price") > 0, F.lit(False)), F.lit("bad_price"))
    )


def keep_valid(df: DataFrame) -> DataFrame:
    """Keep typed lines that pass validation; copies and repeated ids stay."""
    return df.filter(is_valid_line())


def reject_reasons(raw: DataFrame, coerce: Callable[[DataFrame], DataFrame] = coerce_types) -> DataFrame:
    """Raw lines that fail validation as ``coerce`` reads them, with the first rule each breaks and its raw texts."""
    typed = coerce(raw.withColumns({
        "purchase_date_text": F.col("purchase_date"),
        "units_text": F.col("units"),
        "unit_price_text": F.col("unit_price"),
    }))
    return (typed.withColumn("reason", first_failed_rule())
            .filter(F.col("reason").isNotNull())
            .select("transaction_id", "source_file", "reason",
                    "purchase_date_text", "units_text", "unit_price_text"))


def deduplicate(df: DataFrame, key: str = "transaction_id", prefer_latest: str = "source_file") -> DataFrame:
    """One row per ``key`` (NULL keys form one group).

    The survivor has the greatest ``prefer_latest`` value; remaining ties go to
    the smallest values of the other columns in table order, NULLs last.  The
    ``row_number() == 1`` filter lets Spark insert a partial group limit before
    the shuffle, so a hot key sends at most one row per input partition.
    """
    others = [c for c in df.columns if c not in (key, prefer_latest)]
    order = [F.col(prefer_latest).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in others]
    w = Window.partitionBy(key).orderBy(*order)
    return (df.withColumn("_pick", F.row_number().over(w))
              .filter(F.col("_pick") == 1)
              .drop("_pick"))


def valid_typed_lines(raw: DataFrame) -> DataFrame:
    """Standardised, typed and validated lines, without the columns that follow from others."""
    return keep_valid(coerce_types(standardize_text(raw))).select(*TYPED_LINE_COLUMNS)


def valid_lines(raw: DataFrame) -> DataFrame:
    """Standardised, typed and validated lines with their line totals (no dedup)."""
    return with_line_total(valid_typed_lines(raw)).select(*VALID_LINE_COLUMNS)


def silver_lines(valid: DataFrame) -> DataFrame:
    """Valid typed lines -> silver: dedup, then the line total and calendar, which never decide between lines."""
    return with_calendar(with_line_total(deduplicate(valid))).select(*SILVER_COLUMNS)


def clean_sales(raw: DataFrame) -> DataFrame:
    """Raw landed lines -> silver: standardise, type, validate, dedup, add line total and calendar.

    Few lines share an id, so sorting before the shuffle would drop little and
    spill much: lines with an id are shuffled first, then sorted once in small
    partitions.  Lines without an id are one group, whatever its size; they are
    limited before their shuffle, and told apart before anything is parsed.
    """
    keyed, unkeyed = (valid_typed_lines(raw.filter(has_id)) for has_id in (
        F.col("transaction_id").isNotNull(), F.col("transaction_id").isNull()))
    return silver_lines(keyed.repartition("transaction_id")).unionByName(silver_lines(unkeyed))
