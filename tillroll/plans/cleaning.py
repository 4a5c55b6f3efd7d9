"""Each cleaning step on its own, and quality reports over the landed lines.

``*_SQL`` constants state the same results in DuckDB SQL over ``pos_lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.context import fresh_dir
from tillroll.operators import cleaning, quality, repairs
from tillroll.plans.sales import (
    DATE_EXPR,
    PRICE_EXACT_EXPR,
    PRICE_EXPR,
    SILVER_CTE,
    TEXT_EXPRS,
    UNITS_EXPR,
    VALID_CTE,
    select_lines,
)
from tillroll.schemas import RAW_LINE_COLUMNS, SILVER_COLUMNS, VALID_LINE_COLUMNS
from tillroll.sources.tables import read_input, read_table, write_table


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "pos_lines")


def standardize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines with text dimensions trimmed and country/category title-cased."""
    return cleaning.standardize_text(_raw(spark, data_dir)).select(*RAW_LINE_COLUMNS)


def coerce_sale_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines with date, units and price parsed; unparseable text gives NULL."""
    return cleaning.coerce_types(_raw(spark, data_dir)).select(*RAW_LINE_COLUMNS)


def line_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each typed line's total, units x price rounded half-up to cents."""
    typed = cleaning.with_line_total(cleaning.coerce_types(_raw(spark, data_dir)))
    return typed.select("transaction_id", "source_file", "units", "unit_price", "line_total")


def calendar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar year, quarter and month of each typed line's purchase date."""
    typed = cleaning.with_calendar(cleaning.coerce_types(_raw(spark, data_dir)))
    return typed.select("transaction_id", "source_file", "purchase_date", "year", "quarter", "month")


def keep_valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised, typed lines that pass validation, with line totals; no dedup."""
    return cleaning.valid_lines(_raw(spark, data_dir)).select(*VALID_LINE_COLUMNS)


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw line per transaction id, the latest landed file winning."""
    return cleaning.deduplicate(_raw(spark, data_dir)).select(*RAW_LINE_COLUMNS)


def reject_report(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Lines that fail validation with their first broken rule, written to a quarantine table."""
    path = quarantine_path or fresh_dir(spark, "quarantine_lines")
    write_table(cleaning.reject_reasons(_raw(spark, data_dir)), path)
    return read_table(spark, path)


def reinstate_rejects(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Repair rejected lines whose date or price is only written differently; returns their rows in silver.

    Silver with the repaired lines merged in goes to ``{root}/silver``, lines
    that stay rejected to ``{root}/quarantine``.  Both come from the landed
    lines alone, so a second run changes nothing.
    """
    root = root or fresh_dir(spark, "reinstated")
    write_table(repairs.silver_with_repairs(_raw(spark, data_dir)), f"{root}/silver")
    write_table(repairs.still_rejected(_raw(spark, data_dir)), f"{root}/quarantine")
    return read_table(spark, f"{root}/silver").where("reinstated").select(*SILVER_COLUMNS)


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows landed, valid, rejected, removed as duplicates, and kept in silver."""
    typed = cleaning.coerce_types(cleaning.standardize_text(_raw(spark, data_dir)))
    return quality.layer_counts(typed)


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids delivered more than once with differing contents."""
    return quality.duplicate_conflicts(_raw(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, blanks, distinct values and longest value of every landed column."""
    return quality.column_profile(_raw(spark, data_dir))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.
# ---------------------------------------------------------------------------

STANDARDIZE_TEXT_SQL = select_lines(TEXT_EXPRS)

COERCE_SALE_TYPES_SQL = select_lines({"purchase_date": DATE_EXPR, "units": UNITS_EXPR, "unit_price": PRICE_EXPR})

TYPED_RAW_CTE = "typed AS (" + select_lines(
    {"purchase_date": DATE_EXPR, "units": UNITS_EXPR, "unit_price": PRICE_EXPR},
    extra=f", {PRICE_EXACT_EXPR} AS _price_exact") + ")"

LINE_TOTAL_SQL = "WITH " + TYPED_RAW_CTE + """
SELECT transaction_id, source_file, units, unit_price,
       CAST(round(CAST(units AS DECIMAL(10,0)) * _price_exact, 2) AS DECIMAL(18,2)) AS line_total
FROM typed"""

CALENDAR_COLUMNS_SQL = "WITH " + TYPED_RAW_CTE + """
SELECT transaction_id, source_file, purchase_date,
       CAST(year(purchase_date) AS INTEGER) AS year, CAST(quarter(purchase_date) AS INTEGER) AS quarter,
       CAST(month(purchase_date) AS INTEGER) AS month
FROM typed"""

KEEP_VALID_LINES_SQL = "WITH " + VALID_CTE + " SELECT * FROM valid"

DEDUPLICATE_LINES_SQL = """
SELECT * FROM pos_lines
QUALIFY row_number() OVER (
  PARTITION BY transaction_id
  ORDER BY source_file DESC, purchase_date ASC NULLS LAST, customer_id ASC NULLS LAST,
           country ASC NULLS LAST, branch ASC NULLS LAST, product ASC NULLS LAST,
           category ASC NULLS LAST, units ASC NULLS LAST, unit_price ASC NULLS LAST,
           channel ASC NULLS LAST, payment_method ASC NULLS LAST) = 1"""

REJECT_REPORT_SQL = "WITH typed AS (" + select_lines(
    {"purchase_date": DATE_EXPR, "units": UNITS_EXPR, "unit_price": PRICE_EXPR},
    extra=", purchase_date AS purchase_date_text, units AS units_text, unit_price AS unit_price_text") + """)
SELECT transaction_id, source_file,
       CASE WHEN purchase_date IS NULL THEN 'bad_date'
            WHEN NOT coalesce(units > 0, false) THEN 'bad_units'
            ELSE 'bad_price' END AS reason,
       purchase_date_text, units_text, unit_price_text
FROM typed
WHERE purchase_date IS NULL OR NOT coalesce(units > 0, false) OR NOT coalesce(unit_price > 0, false)"""

# Every line with its odd spellings rewritten, cleaned beside the lines valid as they stand.
_BARE_DATE, _BARE_PRICE = (rf"regexp_replace({c}, '^\s+|\s+$', '', 'g')" for c in ("purchase_date", "unit_price"))
_RESPELLED = select_lines({
    "purchase_date": f"""CASE WHEN regexp_full_match({_BARE_DATE}, '\\d{{2}}/\\d{{2}}/\\d{{4}}')
        THEN strftime(try_strptime({_BARE_DATE}, '%d/%m/%Y'), '%Y-%m-%d')
      WHEN regexp_full_match({_BARE_DATE}, '\\d{{8}}') THEN strftime(try_strptime({_BARE_DATE}, '%Y%m%d'), '%Y-%m-%d')
      ELSE purchase_date END""",
    "unit_price": f"""CASE WHEN regexp_full_match({_BARE_PRICE}, '[+-]?\\d*,\\d{{1,2}}')
      THEN replace({_BARE_PRICE}, ',', '.') ELSE {_BARE_PRICE} END""",
})

REINSTATE_REJECTS_SQL = f"""
WITH before AS (WITH {VALID_CTE} SELECT * FROM valid),
respelled AS ({_RESPELLED}),
readable AS (WITH {VALID_CTE.replace("FROM pos_lines", "FROM respelled")} SELECT * FROM valid),
competing AS (SELECT *, false AS reinstated FROM before
              UNION ALL SELECT *, true FROM (SELECT * FROM readable EXCEPT ALL SELECT * FROM before)),
chosen AS (
  SELECT * FROM competing
  QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY source_file DESC, purchase_date, customer_id NULLS LAST, country NULLS LAST, branch NULLS LAST,
             product NULLS LAST, category NULLS LAST, units, unit_price, line_total NULLS LAST, channel NULLS LAST,
             payment_method NULLS LAST, reinstated) = 1)
SELECT transaction_id, purchase_date, customer_id, country, branch, product, category, units, unit_price, line_total,
       channel, payment_method, CAST(year(purchase_date) AS INTEGER) AS year,
       CAST(quarter(purchase_date) AS INTEGER) AS quarter, CAST(month(purchase_date) AS INTEGER) AS month, source_file
FROM chosen WHERE reinstated"""

LAYER_COUNTS_SQL = "WITH " + SILVER_CTE + """
, c AS (SELECT (SELECT count(*) FROM pos_lines) AS bronze, (SELECT count(*) FROM valid) AS valid,
               (SELECT count(*) FROM silver) AS silver)
SELECT 'bronze' AS stage, bronze AS rows FROM c
UNION ALL SELECT 'valid', valid FROM c
UNION ALL SELECT 'rejected', bronze - valid FROM c
UNION ALL SELECT 'duplicates_removed', valid - silver FROM c
UNION ALL SELECT 'silver', silver FROM c"""

DUPLICATE_CONFLICTS_SQL = """
SELECT transaction_id, count(*) AS deliveries,
       count(DISTINCT (purchase_date, customer_id, country, branch, product, category, units,
                       unit_price, channel, payment_method)) AS versions,
       count(DISTINCT source_file) AS files
FROM pos_lines WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
HAVING count(DISTINCT (purchase_date, customer_id, country, branch, product, category, units,
                       unit_price, channel, payment_method)) >= 2"""


def _profile_sql(column: str, is_id: bool) -> str:
    text = f"CAST({column} AS VARCHAR)"
    blank = "0" if is_id else f"count(*) FILTER (WHERE regexp_matches({column}, '^\\s*$'))"
    longest = "CAST(NULL AS INTEGER)" if is_id else f"CAST(max(length({column})) AS INTEGER)"
    return (f"SELECT '{column}' AS column_name, count({column}) AS non_null, "
            f"count(*) - count({column}) AS nulls, {blank} AS blank, "
            f"count(DISTINCT {text}) AS distinct_values, {longest} AS max_length FROM pos_lines")


COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile_sql(c, c in ("transaction_id", "customer_id")) for c in RAW_LINE_COLUMNS
)
