"""Customer, catalog, branch, sampling and basket reports over silver.

``*_SQL`` constants state exact results in DuckDB SQL over views named
``pos_lines``, ``product_catalog`` and ``branch_directory``.  Approximate
and sampled reports have no statement; their tests check the stated error
bounds against exact counts instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import baskets, conforming, customers, directory, forecast, repurchase, sampling, segments, timeseries
from tillroll.operators.cleaning import valid_typed_lines
from tillroll.plans.sales import SILVER_CTE, silver
from tillroll.sources.tables import read_input


def _branches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "branch_directory")


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "product_catalog")


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: transactions, revenue, first and last purchase, branches visited."""
    return customers.customer_spend(silver(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 customers with the highest revenue, ranked."""
    return customers.top_customers(customer_spend(spark, data_dir))


def customer_retention_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quarter: active customers and how many buy again the next quarter."""
    return customers.customer_retention_quarterly(silver(spark, data_dir))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly acquisition cohorts and their activity in later months."""
    return customers.customer_cohorts(silver(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per customer with quintile scores."""
    return customers.rfm_scores(silver(spark, data_dir))


def daily_revenue_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free daily revenue with a trailing seven-day average."""
    return timeseries.daily_revenue_moving_average(silver(spark, data_dir))


def branch_revenue_per_m2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per square metre of each listed branch, ranked within its country."""
    return directory.branch_revenue_per_m2(silver(spark, data_dir), _branches(spark, data_dir))


def inactive_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed branches without a sale in the last 30 days of data."""
    return directory.inactive_branches(silver(spark, data_dir), _branches(spark, data_dir))


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales of every catalog product, including those that never sold."""
    return directory.catalog_coverage(silver(spark, data_dir), _catalog(spark, data_dir))


def price_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines sold more than 20% away from the list price."""
    return directory.price_deviation(silver(spark, data_dir), _catalog(spark, data_dir))


def unknown_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product names sold that the catalog does not list."""
    return directory.unknown_products(silver(spark, data_dir), _catalog(spark, data_dir))


def branch_country_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose country disagrees with their branch's listed country."""
    return directory.branch_country_mismatch(silver(spark, data_dir), _branches(spark, data_dir))


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: lines and approximate distinct customers."""
    return sampling.approx_unique_customers(silver(spark, data_dir))


def ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: approximate median, 90th and 99th percentile line totals."""
    return sampling.ticket_quantiles(silver(spark, data_dir))


def stratified_sample(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """A reproducible 1% sample of silver drawn within each country."""
    return sampling.stratified_sample(silver(spark, data_dir), seed=seed).select(
        "transaction_id", "country", "line_total")


def product_pair_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 product pairs bought by the most shared customers."""
    return baskets.product_pair_customers(silver(spark, data_dir))


def customer_segments_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers grouped into four segments by recency, frequency and spend (k-means)."""
    return segments.customer_segments(silver(spark, data_dir))


def daily_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per product and branch for the next 14 days, from weekday averages of the last 8 weeks."""
    return forecast.daily_demand_forecast(silver(spark, data_dir))


def conform_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver lines with products, categories, branches and countries as the catalog and the branch directory spell them."""
    catalog, branches = _catalog(spark, data_dir), _branches(spark, data_dir)
    listed = {"product": catalog, "category": catalog, "branch": branches, "country": branches}
    valid = valid_typed_lines(read_input(spark, data_dir, "pos_lines"))  # silver's values, found without its deduplication
    return conforming.conform(silver(spark, data_dir), listed, valid).select(
        "transaction_id", "purchase_date", "customer_id", "country", "branch", "product", "category", "units", "line_total")


def repurchase_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each customer is to buy within 30 days, for the last 30 days of data and for the next."""
    return repurchase.repurchase_scores(silver(spark, data_dir))


# ---------------------------------------------------------------------------
# DuckDB statements of the exact reports.
# ---------------------------------------------------------------------------

CUSTOMER_SPEND_SQL = "WITH " + SILVER_CTE + """
SELECT customer_id, count(transaction_id) AS transactions, CAST(sum(line_total) AS DOUBLE) AS revenue,
       min(purchase_date) AS first_purchase, max(purchase_date) AS last_purchase,
       count(DISTINCT branch) AS branches
FROM silver WHERE customer_id IS NOT NULL GROUP BY customer_id"""

TOP_CUSTOMERS_SQL = "WITH " + SILVER_CTE + """,
s AS (SELECT customer_id, count(transaction_id) AS transactions, sum(line_total) AS revenue
      FROM silver WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer_id) AS INTEGER) AS rank, customer_id,
       CAST(revenue AS DOUBLE) AS revenue, transactions
FROM s ORDER BY revenue DESC, customer_id LIMIT 100"""

CUSTOMER_RETENTION_QUARTERLY_SQL = "WITH " + SILVER_CTE + """,
a AS (SELECT DISTINCT customer_id, year * 4 + quarter - 1 AS q FROM silver WHERE customer_id IS NOT NULL),
qs AS (SELECT DISTINCT year, quarter, year * 4 + quarter - 1 AS q FROM silver),
st AS (SELECT a.q, count(*) AS active_customers, count(b.customer_id) AS retained_next
       FROM a LEFT JOIN a b ON a.customer_id = b.customer_id AND b.q = a.q + 1 GROUP BY a.q)
SELECT year, quarter, coalesce(active_customers, 0) AS active_customers, coalesce(retained_next, 0) AS retained_next,
       CASE WHEN coalesce(active_customers, 0) = 0 THEN NULL
            ELSE CAST(retained_next AS DOUBLE) / active_customers END AS retention
FROM qs LEFT JOIN st USING (q) ORDER BY year, quarter"""

CUSTOMER_COHORTS_SQL = "WITH " + SILVER_CTE + """,
a AS (SELECT DISTINCT customer_id, year(purchase_date) * 12 + month(purchase_date) - 1 AS m
      FROM silver WHERE customer_id IS NOT NULL),
c AS (SELECT customer_id, min(m) AS c FROM a GROUP BY customer_id)
SELECT CAST(c // 12 AS INTEGER) AS cohort_year, CAST(c % 12 + 1 AS INTEGER) AS cohort_month,
       CAST(m - c AS INTEGER) AS months_since, count(*) AS customers
FROM a JOIN c USING (customer_id) GROUP BY c, m - c ORDER BY 1, 2, 3"""

RFM_SCORES_SQL = "WITH " + SILVER_CTE + """,
p AS (SELECT customer_id, CAST((SELECT max(purchase_date) FROM silver) - max(purchase_date) AS INTEGER) AS recency_days,
             count(*) AS frequency, sum(line_total) AS monetary
      FROM silver WHERE customer_id IS NOT NULL GROUP BY customer_id),
n AS (SELECT count(*) AS n FROM p)
SELECT customer_id, recency_days, frequency, CAST(monetary AS DOUBLE) AS monetary,
       CAST(1 + floor(5 * (row_number() OVER (ORDER BY recency_days DESC, customer_id) - 1) / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (row_number() OVER (ORDER BY frequency, customer_id) - 1) / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (row_number() OVER (ORDER BY monetary, customer_id) - 1) / n) AS INTEGER) AS m_score
FROM p, n"""

DAILY_REVENUE_MOVING_AVERAGE_SQL = "WITH " + SILVER_CTE + """,
d AS (SELECT purchase_date AS day, count(transaction_id) AS transactions, sum(line_total) AS revenue
      FROM silver GROUP BY 1),
cal AS (SELECT CAST(range AS DATE) AS day FROM range((SELECT min(day) FROM d), (SELECT max(day) FROM d) + INTERVAL 1 DAY, INTERVAL 1 DAY)),
s AS (SELECT cal.day, coalesce(d.transactions, 0) AS transactions, coalesce(d.revenue, 0) AS revenue
      FROM cal LEFT JOIN d USING (day))
SELECT day, transactions, CAST(revenue AS DOUBLE) AS revenue,
       avg(CAST(revenue AS DOUBLE)) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d
FROM s ORDER BY day"""

BRANCH_REVENUE_PER_M2_SQL = "WITH " + SILVER_CTE + """,
r AS (SELECT branch, sum(line_total) AS revenue FROM silver GROUP BY branch),
j AS (SELECT b.branch, b.country, b.floor_m2, coalesce(r.revenue, 0) AS revenue
      FROM branch_directory b LEFT JOIN r USING (branch))
SELECT branch, country, floor_m2, CAST(revenue AS DOUBLE) AS revenue,
       CAST(revenue AS DOUBLE) / floor_m2 AS revenue_per_m2,
       CAST(row_number() OVER (PARTITION BY country ORDER BY CAST(revenue AS DOUBLE) / floor_m2 DESC, branch) AS INTEGER)
         AS rank_in_country
FROM j"""

INACTIVE_BRANCHES_SQL = "WITH " + SILVER_CTE + """,
r AS (SELECT branch, max(purchase_date) AS last_sale_date, count(*) AS lines FROM silver GROUP BY branch)
SELECT b.branch, b.country, b.closed_on, r.last_sale_date, coalesce(r.lines, 0) AS lines
FROM branch_directory b LEFT JOIN r USING (branch)
WHERE r.last_sale_date IS NULL OR r.last_sale_date < (SELECT max(purchase_date) FROM silver) - 29
ORDER BY b.branch"""

CATALOG_COVERAGE_SQL = "WITH " + SILVER_CTE + """,
r AS (SELECT product, count(*) AS lines, sum(units) AS units_sold, sum(line_total) AS revenue
      FROM silver GROUP BY product)
SELECT c.product, c.category, coalesce(r.lines, 0) AS lines, CAST(coalesce(r.units_sold, 0) AS BIGINT) AS units_sold,
       CAST(coalesce(r.revenue, 0) AS DOUBLE) AS revenue
FROM product_catalog c LEFT JOIN r USING (product) ORDER BY c.product"""

PRICE_DEVIATION_SQL = "WITH " + SILVER_CTE + """
SELECT s.transaction_id, s.product, s.unit_price, c.list_price, s.unit_price / c.list_price - 1 AS deviation
FROM silver s JOIN product_catalog c USING (product)
WHERE abs(s.unit_price / c.list_price - 1) > 0.20"""

UNKNOWN_PRODUCTS_SQL = "WITH " + SILVER_CTE + """
SELECT product, count(*) AS lines, CAST(sum(line_total) AS DOUBLE) AS revenue
FROM silver WHERE product IS NOT NULL AND product NOT IN (SELECT product FROM product_catalog)
GROUP BY product"""

BRANCH_COUNTRY_MISMATCH_SQL = "WITH " + SILVER_CTE + """
SELECT s.branch, s.country, b.country AS directory_country, count(*) AS lines
FROM silver s JOIN branch_directory b USING (branch)
WHERE NOT coalesce(nfc_normalize(s.country) = nfc_normalize(b.country), false)
GROUP BY s.branch, s.country, b.country"""

PRODUCT_PAIR_CUSTOMERS_SQL = "WITH " + SILVER_CTE + """,
b AS (SELECT DISTINCT customer_id, product FROM silver WHERE customer_id IS NOT NULL AND product IS NOT NULL)
SELECT x.product AS product_a, y.product AS product_b, count(*) AS customers
FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.product < y.product
GROUP BY 1, 2 ORDER BY customers DESC, product_a, product_b LIMIT 100"""

_SPELLING_KEY = r"lower(regexp_replace(strip_accents(split_part({0}, '|', 1)), '[\s\p{{Z}}\x{{2010}}\x{{2011}}-]', '', 'g'))"


def _listed(column: str, table: str) -> str:
    key = _SPELLING_KEY.format(column)
    return f"{column}_names AS (SELECT {key} AS k, min({column}) AS listed FROM {table} GROUP BY 1)"


CONFORM_SALES_SQL = "WITH " + SILVER_CTE + f""",
{_listed("product", "product_catalog")}, {_listed("category", "product_catalog")},
{_listed("branch", "branch_directory")}, {_listed("country", "branch_directory")}
SELECT transaction_id, purchase_date, customer_id, coalesce(n.listed, country) AS country,
       coalesce(b.listed, branch) AS branch, coalesce(p.listed, product) AS product,
       coalesce(c.listed, category) AS category, units, line_total
FROM silver
LEFT JOIN product_names p ON p.k = {_SPELLING_KEY.format("product")}
LEFT JOIN category_names c ON c.k = {_SPELLING_KEY.format("category")}
LEFT JOIN branch_names b ON b.k = {_SPELLING_KEY.format("branch")}
LEFT JOIN country_names n ON n.k = {_SPELLING_KEY.format("country")}"""
