"""Publishing jobs: idempotent writes, exact round trips and the layer arithmetic."""

from __future__ import annotations

import glob
import json
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.rows import assert_same_rows, spark_rows
from tillroll.operators import marts
from tillroll.plans import incremental, jobs, sales
from tillroll.schemas import RAW_LINE_COLUMNS


def _fresh():
    return tempfile.mkdtemp(prefix="tillroll-job-")


def test_bronze_equals_input_and_rerun_is_idempotent(spark, sf0001):
    root = _fresh()
    first = spark_rows(jobs.bronze_ingest(spark, sf0001, root))
    second = spark_rows(jobs.bronze_ingest(spark, sf0001, root))
    raw = spark.read.parquet(f"{sf0001}/pos_lines.parquet")
    assert first == second == [(raw.count(), raw.select("source_file").distinct().count())]
    bronze = spark.read.parquet(f"{root}/bronze")
    assert bronze.exceptAll(raw).count() == 0 and raw.exceptAll(bronze).count() == 0


def test_silver_job_equals_silver_rows(spark, sf0001):
    written = jobs.silver_clean(spark, sf0001, _fresh())
    assert_same_rows(spark_rows(written), spark_rows(sales.silver(spark, sf0001)))


def test_gold_build_counts_and_csv_equals_tables(spark, sf0001):
    root = _fresh()
    counts = dict(spark_rows(jobs.gold_build(spark, sf0001, root)))
    assert counts["global_kpis"] == 1 and counts["top_products"] <= 10 and len(counts) == 6
    for name in counts:
        table = spark.read.parquet(f"{root}/gold/{name}")
        files = [f for f in os.listdir(f"{root}/export/{name}") if f.endswith(".csv")]
        assert len(files) == 1
        back = spark.read.option("header", "true").schema(table.schema).csv(f"{root}/export/{name}")
        assert_same_rows(spark_rows(back), spark_rows(table))
        assert table.count() == counts[name]


def test_full_refresh_layers_and_rerun(spark, sf0001):
    root = _fresh()
    first = dict(spark_rows(jobs.full_refresh(spark, sf0001, root)))
    second = dict(spark_rows(jobs.full_refresh(spark, sf0001, root)))
    assert first == second
    assert first["bronze"] == spark.read.parquet(f"{sf0001}/pos_lines.parquet").count()
    assert first["silver"] == sales.silver(spark, sf0001).count()


def test_mart_csv_export_one_file_with_header(spark, sf0001):
    rows = spark_rows(jobs.mart_csv_export(spark, sf0001, _fresh()))
    assert len(rows) == 6
    by_mart = {r[0]: r for r in rows}
    assert by_mart["global_kpis"][1:] == (1, "transactions,revenue,avg_ticket,avg_units,unique_customers,"
                                             "distinct_products,active_branches", 1)
    assert all(r[1] == 1 for r in rows)


def test_raw_csv_roundtrip_is_lossless(spark, odd):
    back = jobs.raw_csv_roundtrip(spark, odd, os.path.join(_fresh(), "csv"))
    raw = spark.read.parquet(f"{odd}/pos_lines.parquet").select(*RAW_LINE_COLUMNS)
    assert back.schema == raw.schema
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0


def test_raw_csv_roundtrip_keeps_made_up_awkward_text(spark):
    # Made-up lines with awkward text: quotes, commas, tabs, newlines, empty vs NULL.
    rows = [(1, ' 2024-01-02 ', None, '\tPanamá', 'PA-1', 'Arroz "Extra", 5lb', '', '2', '1,50',
             'Caja\nRápida', 'Contado', 'landing/2024-01-02/a.csv'),
            (None, '', 3, 'México', None, 'x\\y', 'c', ' 3 ', 'NaN', '', None, 'landing/2024-01-03/b.csv')]
    df = spark.createDataFrame(rows, jobs.RAW_LINE_SCHEMA)
    folder = os.path.join(_fresh(), "csv")
    jobs.write_csv(df, folder)
    back = jobs.read_csv(spark, folder, jobs.RAW_LINE_SCHEMA)
    assert sorted(spark_rows(back), key=repr) == sorted(spark_rows(df), key=repr)


def test_schema_merge_write(spark, sf0001):
    merged = jobs.schema_merge_write(spark, sf0001, os.path.join(_fresh(), "t"))
    silver = sales.silver(spark, sf0001)
    assert merged.count() == silver.count()
    old = merged.filter(F.col("year") != 2024)
    assert old.filter(F.col("month").isNotNull() | F.col("source_file").isNotNull()).count() == 0
    assert_same_rows(spark_rows(merged.filter(F.col("year") == 2024)),
                     spark_rows(silver.filter(F.col("year") == 2024)))


def test_refresh_starts_from_files_however_lines_are_spread(spark, odd):
    raw = spark.read.parquet(f"{odd}/pos_lines.parquet").select(*RAW_LINE_COLUMNS)
    root = _fresh()
    jobs.write_csv(raw.repartition(7), f"{root}/seven")
    jobs.write_csv(raw.orderBy("product").coalesce(1), f"{root}/one")
    expected = spark_rows(sales.silver(spark, odd))
    marts = []
    for landed in ("seven", "one", "one"):
        assert_same_rows(spark_rows(jobs.refresh_from_csv(spark, f"{root}/{landed}", f"{root}/lake")), expected)
        marts.append({name: spark_rows(df) for name, df in jobs.read_marts(spark, f"{root}/lake/gold").items()})
    assert marts[0] == marts[1] == marts[2] and len(marts[0]) == 6
    assert spark.read.parquet(f"{root}/lake/bronze").count() == raw.count()


def test_refresh_stops_at_files_with_other_columns(spark):
    root = _fresh()
    spark.createDataFrame([(1, "2024-01-01")], "customer_id long, purchase_date string").write.option("header", True).csv(f"{root}/landed")
    with pytest.raises(Exception):
        jobs.refresh_from_csv(spark, f"{root}/landed", f"{root}/lake")
    assert not os.path.exists(f"{root}/lake/silver") and not os.path.exists(f"{root}/lake/gold")


def test_reconciliation_shows_a_mart_left_over_from_other_sales(spark, sf0001, odd):
    new, old = _fresh(), _fresh()
    jobs.gold_build(spark, sf0001, new)
    agreed = jobs.mart_reconciliation(spark, f"{new}/gold")
    total = jobs.read_marts(spark, f"{new}/gold")["global_kpis"].first()["revenue"]
    rows = {r.mart: r for r in agreed.collect()}
    assert len(rows) == 6 and all(r.agrees for r in rows.values())
    assert all(r.revenue == total and r.revenue_gap == 0 for r in rows.values() if r.mart != "top_products")
    assert rows["top_products"].revenue_gap < 0 and rows["top_products"].rows == 10

    jobs.gold_build(spark, odd, old)
    shutil.copytree(f"{old}/gold/sales_by_country", f"{new}/left_over")
    mixed = jobs.read_marts(spark, f"{new}/gold") | {"sales_by_country": spark.read.parquet(f"{new}/left_over")}
    rows = {r.mart: r for r in marts.reconcile(mixed).collect()}
    assert [m for m, r in rows.items() if not r.agrees] == ["sales_by_country"]
    assert rows["sales_by_country"].revenue_gap == pytest.approx(rows["sales_by_country"].revenue - total, abs=0.001) != 0


def test_marts_without_sales_agree(spark):
    root = _fresh()
    spark.createDataFrame([], jobs.RAW_LINE_SCHEMA).write.parquet(f"{root}/pos_lines.parquet")
    jobs.gold_build(spark, root, root)
    rows = jobs.mart_reconciliation(spark, f"{root}/gold").collect()
    assert len(rows) == 6 and all(r.agrees and r.revenue is None and r.revenue_gap is None for r in rows)


def test_readback_shows_the_marts_as_they_stand(spark, sf0001, capsys):
    root = _fresh()
    jobs.gold_build(spark, sf0001, root)
    written = os.path.getmtime(f"{root}/gold/top_products")
    rows = jobs.mart_readback(spark, f"{root}/gold", n=3).collect()
    assert os.path.getmtime(f"{root}/gold/top_products") == written
    names = [json.loads(r.row)["product"] for r in rows if r.mart == "top_products"]
    assert names == [r["product"] for r in spark.read.parquet(f"{root}/gold/top_products").limit(3).collect()]
    shown = capsys.readouterr().out
    assert all(f"|{name}" in shown for name in names) and len({r.mart for r in rows}) == 6


@pytest.mark.parametrize("ids_per_range", [incremental.IDS_PER_RANGE, 700])
def test_incremental_merge_equals_full_clean_and_resumes(spark, sf0001, ids_per_range):
    root = _fresh()
    merged = incremental.incremental_silver_merge(spark, sf0001, root, runs=3, ids_per_range=ids_per_range)
    expected = spark_rows(sales.silver(spark, sf0001))
    assert_same_rows(spark_rows(merged), expected)
    log = spark_rows(spark.read.parquet(f"{root}/applied"))
    again = incremental.incremental_silver_merge(spark, sf0001, root, runs=2, ids_per_range=ids_per_range)
    assert_same_rows(spark_rows(again), expected)
    assert sorted(spark_rows(spark.read.parquet(f"{root}/applied"))) == sorted(log)
    assert sorted(os.listdir(f"{root}/applied")) == ["version=1", "version=2", "version=3"]


@pytest.mark.parametrize("ids_per_range", [incremental.IDS_PER_RANGE, 3])
def test_incremental_merge_of_odd_rows(spark, odd, ids_per_range):
    raw = spark.read.parquet(f"{odd}/pos_lines.parquet").where("transaction_id IS NULL OR transaction_id % 40 = 0")
    folder = _fresh()
    raw.write.parquet(f"{folder}/pos_lines.parquet")
    merged = incremental.incremental_silver_merge(spark, folder, _fresh(), ids_per_range=ids_per_range)
    assert_same_rows(spark_rows(merged), spark_rows(sales.silver(spark, folder)))


def test_a_new_file_rewrites_only_its_id_ranges_and_a_failed_merge_counts_for_nothing(spark):
    # made-up lines: ids 1 to 30 in three ranges of ten, then a correction of id 12
    def lines(ids, units, file):
        return spark.createDataFrame([(i, "2024-01-01", 5, "México", "MX-1", "Arroz", "Granos", units, "2.50", "Caja", "Contado", file)
                                      for i in ids], jobs.RAW_LINE_SCHEMA)

    def files():
        return {path: os.path.getmtime(path) for path in glob.glob(f"{root}/silver/id_range=*/slot=*/*.parquet")}

    root = _fresh()
    incremental.merge_landed(spark, lines(range(1, 30), "1", "landing/2024-01-01/a.csv"), root, ids_per_range=10)
    before = files()
    incremental.merge_landed(spark, lines([12], "7", "landing/2024-01-02/b.csv"), root, ids_per_range=10)
    written = files().keys() - before.keys()
    assert before.items() <= files().items() and {p.split("/")[-3:-1][0] for p in written} == {"id_range=1"}
    units = {r.transaction_id: r.units for r in incremental.read_silver(spark, root).collect()}
    assert units == {i: 7 if i == 12 else 1 for i in range(1, 30)}

    # a merge that stops before its files are recorded leaves silver as it was, and is done anew
    late = lines([12, 40], "9", "landing/2024-01-03/c.csv")
    incremental.merge_landed(spark, late, root, ids_per_range=10)
    os.rename(f"{root}/applied/version=3", f"{root}/unrecorded")
    assert {r.transaction_id: r.units for r in incremental.read_silver(spark, root).collect()} == units
    assert incremental.merge_landed(spark, late, root, ids_per_range=10) == 3
    assert {r.transaction_id: r.units for r in incremental.read_silver(spark, root).collect()} == units | {12: 9, 40: 9}


def test_incremental_merge_of_nothing_valid(spark):
    root = _fresh()
    assert incremental.read_silver(spark, root).count() == 0
    incremental.merge_landed(spark, spark.createDataFrame([(1, "n/a") + (None,) * 9 + ("f",)], jobs.RAW_LINE_SCHEMA), root)
    assert incremental.read_silver(spark, root).count() == 0
