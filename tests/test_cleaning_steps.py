"""Each cleaning step and quality report agrees with its DuckDB statement."""

from __future__ import annotations

import pytest

from tests.rows import assert_matches_sql, spark_rows
from tillroll.plans import cleaning

STEPS = [
    ("standardize_text", cleaning.standardize_text, cleaning.STANDARDIZE_TEXT_SQL),
    ("coerce_sale_types", cleaning.coerce_sale_types, cleaning.COERCE_SALE_TYPES_SQL),
    ("line_total", cleaning.line_total, cleaning.LINE_TOTAL_SQL),
    ("calendar_columns", cleaning.calendar_columns, cleaning.CALENDAR_COLUMNS_SQL),
    ("keep_valid_lines", cleaning.keep_valid_lines, cleaning.KEEP_VALID_LINES_SQL),
    ("deduplicate_lines", cleaning.deduplicate_lines, cleaning.DEDUPLICATE_LINES_SQL),
    ("reject_report", cleaning.reject_report, cleaning.REJECT_REPORT_SQL),
    ("layer_counts", cleaning.layer_counts, cleaning.LAYER_COUNTS_SQL),
    ("duplicate_conflicts", cleaning.duplicate_conflicts, cleaning.DUPLICATE_CONFLICTS_SQL),
    ("column_profile", cleaning.column_profile, cleaning.COLUMN_PROFILE_SQL),
]


@pytest.mark.parametrize("name,step,sql", STEPS, ids=[s[0] for s in STEPS])
def test_step_matches_sql(spark, sf001, duck001, name, step, sql):
    assert_matches_sql(step(spark, sf001), duck001, sql)


@pytest.mark.parametrize("name,step,sql", STEPS, ids=[s[0] for s in STEPS])
def test_step_matches_sql_on_odd_rows(spark, odd, duck_odd, name, step, sql):
    assert_matches_sql(step(spark, odd), duck_odd, sql)


def test_rejects_plus_valid_equal_landed(spark, sf001):
    landed = spark.read.parquet(f"{sf001}/pos_lines.parquet").count()
    assert cleaning.reject_report(spark, sf001).count() + cleaning.keep_valid_lines(spark, sf001).count() == landed


def test_standardize_is_idempotent(spark):
    from tillroll.operators.cleaning import standardize_text
    df = spark.createDataFrame(
        [(" el  SALVADOR ", "\tgranos y cereales ", " B-1 "), (None, "LÁCTEOS", "x")],
        "country string, category string, branch string")
    once = standardize_text(df, trim=["country", "category", "branch"])
    twice = standardize_text(once, trim=["country", "category", "branch"])
    assert spark_rows(once) == spark_rows(twice)
    assert spark_rows(once) == [("El  Salvador", "\tgranos Y Cereales", "B-1"), (None, "Lácteos", "x")]


def test_parsers_on_hand_made_text(spark):
    from pyspark.sql import functions as F
    from tillroll.functions.parsing import parse_date_text, parse_price_text, parse_units_text
    dates = ["2024-02-30", "30/12/2024", "20241230", "n/a", "", " 2024-3-5 ", "2024-03-05T10:00:00Z",
             "2024-12-31 23:59:59", "2024"]
    df = spark.createDataFrame([(d,) for d in dates], "t string")
    got = [r[0] for r in df.select(parse_date_text(F.col("t"))).collect()]
    assert [str(g) if g else None for g in got] == [
        None, None, None, None, None, "2024-03-05", "2024-03-05", "2024-12-31", None]
    units = ["2.7", "-1", " 3 ", "x", "", "0", ".5", "-2.9", "1e3"]
    df = spark.createDataFrame([(u,) for u in units], "t string")
    assert [r[0] for r in df.select(parse_units_text(F.col("t"))).collect()] == [2, -1, 3, None, None, 0, 0, -2, None]
    prices = ["12.50", "NaN", "Infinity", "12,50", "", " 7.10", "-1.00", "0"]
    df = spark.createDataFrame([(p,) for p in prices], "t string")
    assert [r[0] for r in df.select(parse_price_text(F.col("t"))).collect()] == [12.5, None, None, None, None, 7.1, -1.0, 0.0]
