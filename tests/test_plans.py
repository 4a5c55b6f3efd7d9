"""Physical plans: pruned scans, partial limits before shuffles, top-k, JVM-only marts."""

from __future__ import annotations

from tillroll.operators import marts
from tillroll.operators.cleaning import deduplicate, valid_lines
from tillroll.operators.conforming import conform
from tillroll.operators.history import line_versions
from tillroll.operators.quality import column_profile, duplicate_conflicts
from tillroll.plans import messages, sales


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scan(df) -> str:
    return [line for line in _plan(df).splitlines() if "FileScan parquet" in line][0]


def test_marts_over_published_silver_read_only_needed_columns(spark, sf001, tmp_path):
    path = str(tmp_path / "silver")
    sales.silver(spark, sf001).write.parquet(path)
    scan = _scan(marts.sales_by_quarter(spark.read.parquet(path)))
    read_schema = scan.split("ReadSchema:")[1]
    assert "payment_method" not in read_schema and "product" not in read_schema and "year" in read_schema


def test_window_kpis_read_only_the_payload(spark, sf001):
    scan = _scan(messages.window_kpis(spark, sf001))
    assert "ReadSchema: struct<payload:binary>" in scan


def test_dedup_limits_each_group_before_the_shuffle(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/pos_lines.parquet")
    df = deduplicate(raw)
    df.collect()
    lines = [line.strip() for line in _plan(df).splitlines()]
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(transaction_id" in line)
    below = [line for line in lines[exchange + 1:] if "WindowGroupLimit" in line]
    above = [line for line in lines[:exchange] if "WindowGroupLimit" in line]
    assert below and above


def test_top_products_is_a_top_k(spark, sf001):
    plan = _plan(sales.top_products(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_marts_run_without_python(spark, sf001):
    for report in (sales.global_kpis, sales.sales_by_category, sales.sales_by_country,
                   sales.sales_by_quarter, sales.sales_by_channel):
        plan = _plan(report(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_derived_columns_are_not_deduplicated(spark, sf001):
    limits = [line for line in _plan(sales.silver(spark, sf001)).splitlines() if "WindowGroupLimit" in line]
    assert limits and not any("line_total" in line for line in limits)


def test_history_shuffles_lines_once(spark, sf001):
    valid = valid_lines(spark.read.parquet(f"{sf001}/pos_lines.parquet"))
    assert _plan(line_versions(valid)).count("Exchange hashpartitioning") == 1


def test_versions_are_shuffled_as_digests(spark):
    # made up: id 1 differs only in where a text ends, id 2 in null against empty, id 3 not at all
    rows = [(1, "ab", "c", "f"), (1, "a", "bc", "f"), (2, None, "", "f"), (2, "", None, "g"), (3, "a", None, "f"), (3, "a", None, "g")]
    found = duplicate_conflicts(spark.createDataFrame(rows, "transaction_id long, product string, branch string, source_file string"))
    assert "sha2(" in _plan(found)
    assert sorted(map(tuple, found.collect())) == [(1, 2, 2, 1), (2, 2, 2, 2)]


def test_spellings_are_looked_for_in_the_given_values(spark):
    df, listed = spark.createDataFrame([("cafe",)], "name string"), spark.createDataFrame([("Café",)], "name string")
    assert conform(df, {"name": listed}, df.union(listed)).collect()[0].name == "Café"


def test_column_profile_counts_ids_as_numbers_and_one_column_at_a_time(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/pos_lines.parquet")
    scans = [line.split("ReadSchema:")[1].strip() for line in _plan(column_profile(raw)).splitlines() if "FileScan parquet" in line]
    assert sorted(scans) == sorted(f"struct<{name}:{kind}>" for name, kind in raw.dtypes)
    assert "cast(transaction_id" not in _plan(column_profile(raw))


def test_lines_with_an_id_are_shuffled_before_they_are_sorted(spark, sf001):
    lines = [line.strip(" :+-*") for line in _plan(sales.silver(spark, sf001)).splitlines()]
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(transaction_id" in line)
    scan = next(i for i, line in enumerate(lines) if i > exchange and "FileScan" in line)
    assert not any("Sort" in line or "WindowGroupLimit" in line for line in lines[exchange:scan])
