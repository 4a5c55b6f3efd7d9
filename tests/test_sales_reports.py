"""Silver-based reports agree with their DuckDB statements, on normal and odd rows."""

from __future__ import annotations

import pytest

from tests.rows import assert_matches_sql
from tillroll.operators import marts
from tillroll.plans import sales
from tillroll.schemas import RAW_LINE_SCHEMA

REPORTS = [
    ("global_kpis", sales.global_kpis, sales.GLOBAL_KPIS_SQL, True),
    ("sales_by_category", sales.sales_by_category, sales.SALES_BY_CATEGORY_SQL, True),
    ("sales_by_country", sales.sales_by_country, sales.SALES_BY_COUNTRY_SQL, True),
    ("sales_by_quarter", sales.sales_by_quarter, sales.SALES_BY_QUARTER_SQL, True),
    ("top_products", sales.top_products, sales.TOP_PRODUCTS_SQL, True),
    ("sales_by_channel", sales.sales_by_channel, sales.SALES_BY_CHANNEL_SQL, True),
    ("channel_share", sales.channel_share, sales.CHANNEL_SHARE_SQL, True),
    ("sales_by_month", sales.sales_by_month, sales.SALES_BY_MONTH_SQL, True),
    ("sales_by_branch", sales.sales_by_branch, sales.SALES_BY_BRANCH_SQL, True),
    ("sales_by_payment_method", sales.sales_by_payment_method, sales.SALES_BY_PAYMENT_METHOD_SQL, True),
    ("payment_mix_by_country", sales.payment_mix_by_country, sales.PAYMENT_MIX_BY_COUNTRY_SQL, True),
    ("country_category_rollup", sales.country_category_rollup, sales.COUNTRY_CATEGORY_ROLLUP_SQL, True),
    ("category_product_share", sales.category_product_share, sales.CATEGORY_PRODUCT_SHARE_SQL, False),
    ("top_products_per_country", sales.top_products_per_country, sales.TOP_PRODUCTS_PER_COUNTRY_SQL, False),
    ("late_arrivals_by_quarter", sales.late_arrivals_by_quarter, sales.LATE_ARRIVALS_BY_QUARTER_SQL, True),
]


@pytest.mark.parametrize("name,report,sql,ordered", REPORTS, ids=[r[0] for r in REPORTS])
def test_report_matches_sql(spark, sf001, duck001, name, report, sql, ordered):
    assert_matches_sql(report(spark, sf001), duck001, sql, ordered=ordered)


@pytest.mark.parametrize("name,report,sql,ordered", REPORTS, ids=[r[0] for r in REPORTS])
def test_report_matches_sql_on_odd_rows(spark, odd, duck_odd, name, report, sql, ordered):
    assert_matches_sql(report(spark, odd), duck_odd, sql, ordered=ordered)


def test_silver_matches_sql(spark, sf001, duck001):
    assert_matches_sql(sales.silver(spark, sf001), duck001, sales.SILVER_SQL)


def test_grand_total_of_no_sales(spark):
    empty = sales.clean_sales(spark.createDataFrame([], RAW_LINE_SCHEMA))
    assert [tuple(r) for r in marts.country_category_rollup(empty).collect()] == [(None, None, 2, 0, None)]
