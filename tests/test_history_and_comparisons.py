"""Sale history, conformed names, streamed against landed sales and repurchase scores."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.rows import assert_matches_sql, assert_same_rows, spark_rows
from tillroll.functions.unicode import key_of
from tillroll.operators.conforming import conform
from tillroll.operators.history import line_versions, lines_as_of
from tillroll.operators.repurchase import repurchase_scores
from tillroll.plans import analytics, jobs, messages, sales

REPORTS = [
    (jobs.sales_line_history, sales.SALES_LINE_HISTORY_SQL),
    (analytics.conform_sales, analytics.CONFORM_SALES_SQL),
    (messages.stream_vs_landed_sales, messages.STREAM_VS_LANDED_SALES_SQL),
]


@pytest.mark.parametrize("report,sql", REPORTS, ids=[r[0].__name__ for r in REPORTS])
@pytest.mark.parametrize("folder,con", [("sf001", "duck001"), ("odd", "duck_odd")])
def test_report_matches_sql(spark, request, folder, con, report, sql):
    assert_matches_sql(report(spark, request.getfixturevalue(folder)), request.getfixturevalue(con), sql)


def test_any_past_state_of_sales_can_be_rebuilt(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/pos_lines.parquet")
    versions = line_versions(jobs.valid_lines(raw)).persist()
    files = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    columns = [c for c in versions.columns if c not in ("version", "valid_from", "valid_to")]
    for file in (files[0], files[len(files) // 2], files[-1]):
        landed = jobs.clean_sales(raw.where(F.col("source_file") <= file)).where("transaction_id IS NOT NULL")
        assert_same_rows(spark_rows(lines_as_of(versions, file).select(columns)), spark_rows(landed.select(columns)))
    versions.unpersist()


def test_versions_of_made_up_deliveries(spark):
    # made up: a resent line, a correction, a return to the old units, and two rows of one file
    rows = [("a", 1), ("b", 1), ("c", 2), ("d", 1), ("d", 5), ("e", None)]
    valid = spark.createDataFrame([(7, f, u) for f, u in rows] + [(None, "a", 1)], "transaction_id long, source_file string, units int")
    rest = {c: F.lit(None).cast("int") for c in ("purchase_date", "customer_id", "country", "branch", "product", "category",
                                                 "unit_price", "line_total", "channel", "payment_method")}
    got = line_versions(valid.withColumns(rest)).select("version", "valid_from", "valid_to", "units")
    assert sorted(map(tuple, got.collect())) == [(1, "a", "c", 1), (2, "c", "d", 2), (3, "d", "e", 1), (4, "e", None, None)]


def test_spelling_variants_join_and_totals_stay(spark):
    assert key_of("  CAFÉ-Molido\t500 g | nota") == key_of("Café molido 500g") != key_of("Café molido 50 g")
    listed = spark.createDataFrame([("Café",), ("CAFE",), ("Té",)], "name string")
    rows = [("café |x", 1), ("Café", 2), (None, 3), ("otro", 4), ("T-É", 5), ("café |x", 6)]
    got = conform(spark.createDataFrame(rows, "name string, value int"), {"name": listed})
    assert got.columns == ["name", "value"]
    assert {r.value: r.name for r in got.collect()} == {1: "CAFE", 2: "CAFE", 3: None, 4: "otro", 5: "Té", 6: "CAFE"}


def chance_above(rows: list[tuple[bool, float]]) -> float:
    """The chance that a random buyer scores above a random other customer, ties counting half."""
    buyers, others = [s for b, s in rows if b], [s for b, s in rows if not b]
    return sum((b > o) + (b == o) / 2 for b in buyers for o in others) / (len(buyers) * len(others))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_repurchase_scores_on_held_out_days(spark, request, folder):
    silver = sales.silver(spark, request.getfixturevalue(folder)).where("customer_id IS NOT NULL").persist()
    latest = silver.agg(F.max("purchase_date")).first()[0]
    cutoff = latest - dt.timedelta(days=30)
    scores = {r.customer_id: r for r in repurchase_scores(silver).collect()}
    past = dict(spark_rows(silver.where(F.col("purchase_date") <= cutoff).groupBy("customer_id").count()))
    recent = {r[0] for r in silver.where(F.col("purchase_date") > cutoff).select("customer_id").distinct().collect()}
    assert scores.keys() == past.keys() | recent and all(r.bought == (i in recent) for i, r in scores.items())
    assert {i for i, r in scores.items() if r.test_score is not None} == past.keys()
    assert all(0 <= r.next_score <= 1 and 0 <= (r.test_score or 0) <= 1 for r in scores.values())
    learned = chance_above([(i in recent, scores[i].test_score) for i in past])
    by_count = chance_above([(i in recent, n) for i, n in past.items()])
    print(folder, learned, by_count)
    assert learned >= by_count - 0.03

    # later rows of one customer change no score that speaks about them
    later = silver.where(F.col("purchase_date") > cutoff).limit(1).withColumn("purchase_date", F.lit(latest))
    again = repurchase_scores(silver.unionByName(later)).collect()
    assert all(r.test_score == scores[r.customer_id].test_score for r in again)
    silver.unpersist()


def test_scores_with_nothing_to_learn_from(spark):
    rows = [(1, dt.date(2024, 1, 5)), (1, dt.date(2024, 1, 9)), (2, dt.date(2024, 1, 9)), (None, dt.date(2024, 1, 9))]
    scores = {r.customer_id: r for r in repurchase_scores(spark.createDataFrame(rows, "customer_id long, purchase_date date")).collect()}
    assert scores.keys() == {1, 2} and scores[1].test_score is None and 0 < scores[2].next_score < scores[1].next_score < 1
    assert repurchase_scores(spark.createDataFrame([], "customer_id long, purchase_date date")).count() == 0


def test_scoring_sends_only_learned_weights(spark):
    # made up: customers 0 to 9 keep buying, 10 to 19 stop after January
    rows = [(c, dt.date(2024, month, 1 + c)) for month in range(1, 7) for c in range(20) if c < 10 or month == 1]
    scores = repurchase_scores(spark.createDataFrame(rows, "customer_id long, purchase_date date"))
    assert "UDF" not in scores._jdf.queryExecution().optimizedPlan().toString()
    by_customer = {r.customer_id: r.next_score for r in scores.collect()}
    assert min(by_customer[c] for c in range(10)) > max(by_customer[c] for c in range(10, 20))
