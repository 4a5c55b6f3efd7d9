"""Reports over silver: the gold marts and further sales breakdowns.

Each function reads ``pos_lines`` below ``data_dir``, cleans it into silver
in the same plan (:func:`tillroll.operators.cleaning.clean_sales`) and
aggregates.  The ``*_SQL`` constants state the same reports in DuckDB SQL over
a view named ``pos_lines``; ``SILVER_CTE`` restates the cleaning rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import marts
from tillroll.operators.cleaning import clean_sales
from tillroll.sources.tables import read_input


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows computed from the landed lines (not persisted)."""
    return clean_sales(read_input(spark, data_dir, "pos_lines"))


def global_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall KPIs: transactions, revenue, average ticket and units, distinct counts."""
    return marts.global_kpis(silver(spark, data_dir))


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: transactions, units, revenue, average ticket; highest revenue first."""
    return marts.sales_by_category(silver(spark, data_dir))


def sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country as written on the line: transactions, revenue, distinct customers."""
    return marts.sales_by_country(silver(spark, data_dir))


def sales_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar year and quarter of purchase: transactions and revenue, oldest first."""
    return marts.sales_by_quarter(silver(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten (product, category) groups with the highest revenue."""
    return marts.top_products(silver(spark, data_dir))


def sales_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel: transactions, revenue, average units per line."""
    return marts.sales_by_channel(silver(spark, data_dir))


def channel_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each channel's share of total revenue."""
    return marts.channel_share(silver(spark, data_dir))


def sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar month: transactions, units, revenue, distinct customers."""
    return marts.sales_by_month(silver(spark, data_dir))


def sales_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per branch code: transactions, revenue, average ticket, distinct customers."""
    return marts.sales_by_branch(silver(spark, data_dir))


def sales_by_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payment method: transactions, revenue, average ticket."""
    return marts.sales_by_payment_method(silver(spark, data_dir))


def payment_mix_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per country with one column per payment method."""
    return marts.payment_mix_by_country(silver(spark, data_dir))


def country_category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and transactions by country and category, with subtotals and a grand total."""
    return marts.country_category_rollup(silver(spark, data_dir))


def category_product_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's revenue share and rank within its category."""
    return marts.category_product_share(silver(spark, data_dir))


def top_products_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three highest-revenue products of each country."""
    return marts.top_products_per_country(silver(spark, data_dir))


def late_arrivals_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per purchase quarter, the lines and revenue that landed after the quarter ended."""
    return marts.late_arrivals_by_quarter(silver(spark, data_dir))


# ---------------------------------------------------------------------------
# DuckDB statements of the same reports.
# ---------------------------------------------------------------------------
# Title case in DuckDB: first character of each space-separated word upper,
# the rest lower.
_TITLE = "array_to_string(list_transform(string_split({x}, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ')"

_DECIMAL_RE = r"'^[+-]?(\d+(\.\d*)?|\.\d+)$'"


def _title(x: str) -> str:
    return f"CASE WHEN {x} IS NULL THEN NULL ELSE {_TITLE.format(x=x)} END"


# DuckDB expressions of the per-column cleaning rules over raw pos_lines.
DATE_EXPR = (r"TRY_CAST(NULLIF(regexp_extract(regexp_replace(purchase_date, '^\s+|\s+$', '', 'g'), "
             r"'(?s)^(\d{4}-\d{1,2}-\d{1,2})([T ].*)?$', 1), '') AS DATE)")
UNITS_EXPR = (f"CASE WHEN regexp_matches(trim(units, ' '), {_DECIMAL_RE}) "
              r"THEN TRY_CAST(regexp_extract(trim(units, ' '), '^([+-]?)', 1) "
              r"|| COALESCE(NULLIF(regexp_extract(trim(units, ' '), '^[+-]?(\d*)', 1), ''), '0') AS INTEGER) END")
PRICE_EXPR = (f"CASE WHEN regexp_matches(trim(unit_price, ' '), {_DECIMAL_RE}) "
              "THEN TRY_CAST(trim(unit_price, ' ') AS DOUBLE) END")
PRICE_EXACT_EXPR = (f"CASE WHEN regexp_matches(trim(unit_price, ' '), {_DECIMAL_RE}) "
                    "THEN TRY_CAST(trim(unit_price, ' ') AS DECIMAL(27,10)) END")
TEXT_EXPRS = {
    "country": _title("trim(country, ' ')"),
    "branch": "trim(branch, ' ')",
    "product": "trim(product, ' ')",
    "category": _title("trim(category, ' ')"),
    "channel": "trim(channel, ' ')",
    "payment_method": "trim(payment_method, ' ')",
}


def select_lines(overrides: dict[str, str], extra: str = "") -> str:
    """SELECT over pos_lines in table order, replacing some columns by expressions."""
    columns = ["transaction_id", "purchase_date", "customer_id", "country", "branch", "product",
               "category", "units", "unit_price", "channel", "payment_method", "source_file"]
    parts = [f"{overrides[c]} AS {c}" if c in overrides else c for c in columns]
    return "SELECT " + ", ".join(parts) + extra + " FROM pos_lines"


TYPED_CTE = "\ntyped AS (" + select_lines(
    {**TEXT_EXPRS, "purchase_date": DATE_EXPR, "units": UNITS_EXPR, "unit_price": PRICE_EXPR},
    extra=f", {PRICE_EXACT_EXPR} AS _price_exact") + ")"

VALID_CTE = TYPED_CTE + """,
valid AS (
  SELECT transaction_id, purchase_date, customer_id, country, branch, product, category,
         units, unit_price,
         CAST(round(CAST(units AS DECIMAL(10,0)) * _price_exact, 2) AS DECIMAL(18,2)) AS line_total,
         channel, payment_method, source_file
  FROM typed
  WHERE purchase_date IS NOT NULL AND units > 0 AND unit_price > 0
)"""

SILVER_CTE = VALID_CTE + """,
silver AS (
  SELECT transaction_id, purchase_date, customer_id, country, branch, product, category,
         units, unit_price, line_total, channel, payment_method,
         CAST(year(purchase_date) AS INTEGER) AS year,
         CAST(quarter(purchase_date) AS INTEGER) AS quarter,
         CAST(month(purchase_date) AS INTEGER) AS month,
         source_file
  FROM valid
  QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY source_file DESC, purchase_date ASC NULLS LAST, customer_id ASC NULLS LAST,
             country ASC NULLS LAST, branch ASC NULLS LAST, product ASC NULLS LAST,
             category ASC NULLS LAST, units ASC NULLS LAST, unit_price ASC NULLS LAST,
             line_total ASC NULLS LAST, channel ASC NULLS LAST, payment_method ASC NULLS LAST) = 1
)"""


def mean_cents(total: str, count: str) -> str:
    """Exact half-up rounding of total / count to cents, in integer arithmetic."""
    cents = f"CAST({total} * 100 AS HUGEINT)"
    return (f"CASE WHEN {count} = 0 THEN NULL ELSE CAST(sign({cents}) * ((2 * abs({cents}) + {count}) "
            f"// (2 * {count})) AS DOUBLE) / 100 END")


def mean_units(total: str, count: str) -> str:
    """Exact half-up rounding of an integer mean to 2 decimals."""
    hundreds = f"CAST({total} AS HUGEINT) * 100"
    return (f"CASE WHEN {count} = 0 THEN NULL ELSE CAST(sign({hundreds}) * ((2 * abs({hundreds}) + {count}) "
            f"// (2 * {count})) AS DOUBLE) / 100 END")


SILVER_SQL = "WITH " + SILVER_CTE + " SELECT * FROM silver"

_LINE_VALUES = ("purchase_date, customer_id, country, branch, product, category, units, unit_price, line_total, "
                "channel, payment_method")

SALES_LINE_HISTORY_SQL = "WITH " + VALID_CTE + f""",
per_file AS (
  SELECT *, row({_LINE_VALUES}) AS line_values FROM valid WHERE transaction_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY transaction_id, source_file
    ORDER BY {", ".join(c + " NULLS LAST" for c in _LINE_VALUES.split(", "))}) = 1
),
compared AS (
  SELECT *, lag(line_values) OVER w AS before, row_number() OVER w AS n FROM per_file
  WINDOW w AS (PARTITION BY transaction_id ORDER BY source_file)
)
SELECT transaction_id, CAST(row_number() OVER w AS INTEGER) AS version, source_file AS valid_from,
       lead(source_file) OVER w AS valid_to, {_LINE_VALUES}
FROM compared WHERE n = 1 OR before IS DISTINCT FROM line_values
WINDOW w AS (PARTITION BY transaction_id ORDER BY source_file)"""

GLOBAL_KPIS_SQL = "WITH " + SILVER_CTE + f"""
SELECT count(transaction_id) AS transactions,
       CAST(sum(line_total) AS DOUBLE) AS revenue,
       {mean_cents("sum(line_total)", "count(*)")} AS avg_ticket,
       {mean_units("sum(units)", "count(units)")} AS avg_units,
       count(DISTINCT customer_id) AS unique_customers,
       count(DISTINCT product) AS distinct_products,
       count(DISTINCT branch) AS active_branches
FROM silver"""

SALES_BY_CATEGORY_SQL = "WITH " + SILVER_CTE + f"""
SELECT category, count(transaction_id) AS transactions, CAST(sum(units) AS BIGINT) AS units_sold,
       CAST(sum(line_total) AS DOUBLE) AS revenue,
       {mean_cents("sum(line_total)", "count(*)")} AS avg_ticket
FROM silver GROUP BY category
ORDER BY sum(line_total) DESC, category ASC NULLS LAST"""

SALES_BY_COUNTRY_SQL = "WITH " + SILVER_CTE + """
SELECT country, count(transaction_id) AS transactions, CAST(sum(line_total) AS DOUBLE) AS revenue,
       count(DISTINCT customer_id) AS unique_customers
FROM silver GROUP BY country
ORDER BY sum(line_total) DESC, country ASC NULLS LAST"""

SALES_BY_QUARTER_SQL = "WITH " + SILVER_CTE + """
SELECT year, quarter, count(transaction_id) AS transactions, CAST(sum(line_total) AS DOUBLE) AS revenue
FROM silver GROUP BY year, quarter ORDER BY year, quarter"""

TOP_PRODUCTS_SQL = "WITH " + SILVER_CTE + """
SELECT product, category, CAST(sum(units) AS BIGINT) AS units_sold, CAST(sum(line_total) AS DOUBLE) AS revenue
FROM silver GROUP BY product, category
ORDER BY sum(line_total) DESC, product ASC NULLS LAST, category ASC NULLS LAST
LIMIT 10"""

SALES_BY_CHANNEL_SQL = "WITH " + SILVER_CTE + f"""
SELECT channel, count(transaction_id) AS transactions, CAST(sum(line_total) AS DOUBLE) AS revenue,
       {mean_units("sum(units)", "count(units)")} AS avg_units
FROM silver GROUP BY channel
ORDER BY sum(line_total) DESC, channel ASC NULLS LAST"""

CHANNEL_SHARE_SQL = "WITH " + SILVER_CTE + """
SELECT channel, CAST(sum(line_total) AS DOUBLE) AS revenue,
       CAST(sum(line_total) AS DOUBLE) / CAST((SELECT sum(line_total) FROM silver) AS DOUBLE) AS revenue_share
FROM silver GROUP BY channel
ORDER BY sum(line_total) DESC, channel ASC NULLS LAST"""

SALES_BY_MONTH_SQL = "WITH " + SILVER_CTE + """
SELECT year, month, count(transaction_id) AS transactions, CAST(sum(units) AS BIGINT) AS units_sold,
       CAST(sum(line_total) AS DOUBLE) AS revenue, count(DISTINCT customer_id) AS unique_customers
FROM silver GROUP BY year, month ORDER BY year, month"""

SALES_BY_BRANCH_SQL = "WITH " + SILVER_CTE + f"""
SELECT branch, count(transaction_id) AS transactions, CAST(sum(line_total) AS DOUBLE) AS revenue,
       {mean_cents("sum(line_total)", "count(*)")} AS avg_ticket,
       count(DISTINCT customer_id) AS unique_customers
FROM silver GROUP BY branch
ORDER BY sum(line_total) DESC, branch ASC NULLS LAST"""

SALES_BY_PAYMENT_METHOD_SQL = "WITH " + SILVER_CTE + f"""
SELECT payment_method, count(transaction_id) AS transactions, CAST(sum(line_total) AS DOUBLE) AS revenue,
       {mean_cents("sum(line_total)", "count(*)")} AS avg_ticket
FROM silver GROUP BY payment_method
ORDER BY sum(line_total) DESC, payment_method ASC NULLS LAST"""

PAYMENT_MIX_BY_COUNTRY_SQL = "WITH " + SILVER_CTE + """,
named AS (
  SELECT country, line_total, CASE payment_method
    WHEN 'Contado' THEN 1 WHEN 'Tarjeta de Débito' THEN 2 WHEN 'Tarjeta de Crédito' THEN 3
    WHEN 'Billetera Digital' THEN 4 WHEN 'Vale de Despensa' THEN 5 ELSE 6 END AS kind FROM silver
)
SELECT country, """ + ", ".join(
    f"CAST(coalesce(sum(line_total) FILTER (kind = {i}), 0) AS DOUBLE) AS {name}_revenue"
    for i, name in enumerate(["cash", "debit", "credit", "wallet", "voucher", "other"], 1)) + """
FROM named GROUP BY country ORDER BY country NULLS LAST"""

COUNTRY_CATEGORY_ROLLUP_SQL = "WITH " + SILVER_CTE + """
SELECT country, category, 0 AS level, count(transaction_id) AS transactions, CAST(sum(line_total) AS DOUBLE) AS revenue
FROM silver GROUP BY country, category
UNION ALL SELECT country, NULL, 1, count(transaction_id), CAST(sum(line_total) AS DOUBLE) FROM silver GROUP BY country
UNION ALL SELECT NULL, NULL, 2, count(transaction_id), CAST(sum(line_total) AS DOUBLE) FROM silver
ORDER BY level, country NULLS LAST, category NULLS LAST"""

CATEGORY_PRODUCT_SHARE_SQL = "WITH " + SILVER_CTE + """,
g AS (SELECT category, product, sum(line_total) AS revenue FROM silver GROUP BY ALL)
SELECT category, product, CAST(revenue AS DOUBLE) AS revenue,
       CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY category) AS DOUBLE) AS share_of_category,
       CAST(row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product NULLS LAST) AS INTEGER) AS rank_in_category
FROM g"""

TOP_PRODUCTS_PER_COUNTRY_SQL = "WITH " + SILVER_CTE + """,
g AS (SELECT country, product, sum(line_total) AS revenue, CAST(sum(units) AS BIGINT) AS units_sold FROM silver GROUP BY ALL)
SELECT country, CAST(row_number() OVER (PARTITION BY country ORDER BY revenue DESC, product NULLS LAST) AS INTEGER) AS rank,
       product, CAST(revenue AS DOUBLE) AS revenue, units_sold
FROM g QUALIFY rank <= 3"""

LATE_ARRIVALS_BY_QUARTER_SQL = "WITH " + SILVER_CTE + """,
arrived AS (
  SELECT *, CAST(split_part(source_file, '/', 2) AS DATE) AS arrival,
         date_trunc('quarter', purchase_date) + INTERVAL 3 MONTH AS next_quarter FROM silver
)
SELECT year, quarter, count(*) AS lines, count(*) FILTER (arrival >= next_quarter) AS late_lines,
       CAST(coalesce(sum(line_total) FILTER (arrival >= next_quarter), 0) AS DOUBLE) AS late_revenue,
       CAST(max(date_diff('day', purchase_date, arrival)) AS INTEGER) AS max_lag_days
FROM arrived GROUP BY year, quarter ORDER BY year, quarter"""
