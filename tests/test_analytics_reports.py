"""Customer, directory, basket and series reports agree with DuckDB; approximate
and sampled reports stay within their stated bounds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.rows import assert_matches_sql, duck_rows, spark_rows
from tillroll.plans import analytics as an
from tillroll.plans.sales import SILVER_CTE

REPORTS = [
    ("customer_spend", an.customer_spend, an.CUSTOMER_SPEND_SQL, False),
    ("top_customers", an.top_customers, an.TOP_CUSTOMERS_SQL, True),
    ("customer_retention_quarterly", an.customer_retention_quarterly, an.CUSTOMER_RETENTION_QUARTERLY_SQL, True),
    ("customer_cohorts", an.customer_cohorts, an.CUSTOMER_COHORTS_SQL, True),
    ("rfm_scores", an.rfm_scores, an.RFM_SCORES_SQL, False),
    ("daily_revenue_moving_average", an.daily_revenue_moving_average, an.DAILY_REVENUE_MOVING_AVERAGE_SQL, True),
    ("branch_revenue_per_m2", an.branch_revenue_per_m2, an.BRANCH_REVENUE_PER_M2_SQL, False),
    ("inactive_branches", an.inactive_branches, an.INACTIVE_BRANCHES_SQL, True),
    ("catalog_coverage", an.catalog_coverage, an.CATALOG_COVERAGE_SQL, True),
    ("price_deviation", an.price_deviation, an.PRICE_DEVIATION_SQL, False),
    ("unknown_products", an.unknown_products, an.UNKNOWN_PRODUCTS_SQL, False),
    ("branch_country_mismatch", an.branch_country_mismatch, an.BRANCH_COUNTRY_MISMATCH_SQL, False),
    ("product_pair_customers", an.product_pair_customers, an.PRODUCT_PAIR_CUSTOMERS_SQL, True),
]


@pytest.mark.parametrize("name,report,sql,ordered", REPORTS, ids=[r[0] for r in REPORTS])
def test_report_matches_sql(spark, sf001, duck001, name, report, sql, ordered):
    assert_matches_sql(report(spark, sf001), duck001, sql, ordered=ordered, rel=1e-9)


@pytest.mark.parametrize("name,report,sql,ordered", REPORTS, ids=[r[0] for r in REPORTS])
def test_report_matches_sql_on_odd_rows(spark, odd, duck_odd, name, report, sql, ordered):
    assert_matches_sql(report(spark, odd), duck_odd, sql, ordered=ordered, rel=1e-9)


def test_approx_unique_customers_within_ten_percent(spark, sf001, duck001):
    exact = dict(((r[0],), r[1:]) for r in duck_rows(duck001, "WITH " + SILVER_CTE +
                 " SELECT country, count(*), count(DISTINCT customer_id) FROM silver GROUP BY country"))
    got = spark_rows(an.approx_unique_customers(spark, sf001))
    assert len(got) == len(exact)
    for country, lines, approx in got:
        true_lines, true_count = exact[(country,)]
        assert lines == true_lines
        assert abs(approx - true_count) <= 0.10 * true_count


def test_ticket_quantiles_rank_bounds(spark, sf001, duck001):
    values = {}
    for cat, total in duck_rows(duck001, "WITH " + SILVER_CTE + " SELECT category, line_total FROM silver"):
        values.setdefault(cat, []).append(total)
    for cat, lines, *qs in spark_rows(an.ticket_quantiles(spark, sf001)):
        vals = sorted(values[cat])
        n = len(vals)
        assert lines == n
        for q, v in zip([0.5, 0.9, 0.99], qs):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, f"{v} not a line total of {cat}"
            assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_stratified_sample_bounds_and_reproducible(spark, sf001, duck001):
    sample = an.stratified_sample(spark, sf001, seed=11)
    again = an.stratified_sample(spark, sf001, seed=11)
    assert sorted(spark_rows(sample)) == sorted(spark_rows(again))
    sizes = dict(duck_rows(duck001, "WITH " + SILVER_CTE + " SELECT country, count(*) FROM silver GROUP BY 1"))
    kept = dict(spark_rows(sample.groupBy("country").agg(F.count(F.lit(1)))))
    for country, n in sizes.items():
        k = kept.get(country, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
