"""Streaming jobs give the batch results, and survive a stop and restart."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import duck_for
from tests.rows import assert_matches_sql, assert_same_rows, spark_rows
from tillroll.operators import events as ev
from tillroll.plans import messages as msg, streams
from tillroll.sources.messages import MESSAGE_SCHEMA, read_message_stream
from tillroll.streaming import archive, kpis
from tillroll.streaming.sinks import read_stream_table, start_table_stream, wait_for_queries


@pytest.fixture
def duck_for_small(sf0001):
    return duck_for(sf0001)


def _fresh():
    return tempfile.mkdtemp(prefix="tillroll-stream-")


def _stage(spark, data_dir, folder, slices):
    """Write the message log as ``slices`` files in broker-time order, one per write."""
    log = spark.read.parquet(f"{data_dir}/pos_messages.parquet")
    bounds = log.select(F.percentile_approx(F.unix_micros("broker_ts"), [i / slices for i in range(1, slices)])
                        .alias("q")).first()[0]
    edges = [None] + list(bounds) + [None]
    for lo, hi in zip(edges, edges[1:]):
        us = F.unix_micros("broker_ts")
        part = log.filter((F.lit(True) if lo is None else us > lo) & (F.lit(True) if hi is None else us <= hi))
        part.coalesce(1).write.mode("append").parquet(folder)
    return log


def test_live_kpis_equal_batch_window_kpis(spark, sf0001):
    got = streams.live_kpis(spark, sf0001, _fresh())
    assert_same_rows(spark_rows(got), spark_rows(msg.window_kpis(spark, sf0001)), ordered=True)


def test_live_board_keeps_whole_tables_in_order_and_shows_their_first_rows(spark, sf0001, duck_for_small, capsys):
    root = _fresh()
    assert_matches_sql(streams.live_kpi_board(spark, sf0001, root), duck_for_small, streams.LIVE_KPI_BOARD_SQL, ordered=True)
    shown = capsys.readouterr().out
    assert all(f"== {name}" in shown for name in kpis.KPI_KEYS)
    assert "only showing top 5 rows" in shown and "only showing top 10 rows" in shown
    countries = shown.partition("== window_sales_by_country")[2].splitlines()[4:14]
    first = duck_for_small.execute(f"SELECT name, place FROM ({streams.LIVE_KPI_BOARD_SQL}) WHERE kpi = 'country' "
                                   "ORDER BY window_start, place LIMIT 10").fetchall()
    cells = [[cell.strip(" ") for cell in line.split("|")] for line in countries]
    assert [(c[2], c[5]) for c in cells] == [(str(name or "NULL").strip(" "), str(place)) for name, place in first]


def test_complete_results_remove_their_own_older_epochs_only(spark, sf0001):
    root = _fresh()
    log = _stage(spark, sf0001, f"{root}/log", 5)
    older = f"{root}/out/_epoch=-1"
    log.limit(1).write.parquet(older)
    events = ev.decode_messages(read_message_stream(spark, f"{root}/log", max_files_per_trigger=1))
    query = start_table_stream(events.groupBy("branch").count(), "branches", f"{root}/out", f"{root}/ckpt", "complete",
                               {"availableNow": True}, kept=2)
    wait_for_queries(spark, [query], bounded=True)
    assert sorted(os.listdir(f"{root}/out")) == ["_epoch=-1", "_epoch=3", "_epoch=4"]
    got = read_stream_table(spark, f"{root}/out", "complete")
    assert_same_rows(spark_rows(got), spark_rows(ev.decode_messages(log).groupBy("branch").count()))
    os.remove(f"{root}/out/_epoch=4/_SUCCESS")  # a result that is still being written is not read
    assert read_stream_table(spark, f"{root}/out", "complete").agg(F.sum("count")).first()[0] < log.count()


def test_restart_counts_every_message_once(spark, sf0001):
    root = _fresh()
    source = f"{root}/log"
    log = _stage(spark, sf0001, source + "_all", 4)
    files = sorted(p for p in spark.read.parquet(source + "_all").inputFiles())
    # First run sees half of the files, the restart sees the rest.
    for i, chunk in enumerate([files[:2], files[2:]]):
        spark.read.parquet(*chunk).write.mode("append").parquet(source)
        tables = kpis.run_live_kpis(spark, source, f"{root}/out", f"{root}/ckpt", "complete",
                                    {"availableNow": True}, names=("window_kpis",), max_files_per_trigger=1)
    expected = ev.window_kpis(ev.decode_messages(log))
    assert_same_rows(spark_rows(tables["window_kpis"]), spark_rows(expected))


def test_state_of_live_kpis_has_few_partitions(spark):
    # one made-up sale message
    root, key, text = _fresh(), "spark.sql.shuffle.partitions", b'{"transaction_id": 1, "timestamp": "2024-01-01T00:00:00Z", "units": 2}'
    spark.createDataFrame([(0, 1, None, bytearray(text))], MESSAGE_SCHEMA).write.parquet(f"{root}/log")
    before = spark.conf.get(key)
    spark.conf.set(key, 40)
    try:
        tables = kpis.run_live_kpis(spark, f"{root}/log", f"{root}/out", f"{root}/ckpt", "complete", {"availableNow": True}, names=("window_kpis",))
        assert spark.conf.get(key) == "40"
    finally:
        spark.conf.set(key, before)
    assert [r.units_sold for r in tables["window_kpis"].collect()] == [2, 2, 2]
    assert len([p for p in os.listdir(f"{root}/ckpt/window_kpis/state/0") if p.isdigit()]) == kpis.STATE_PARTITIONS


def test_event_archive_exactly_once(spark, sf0001):
    got = streams.event_archive(spark, sf0001, _fresh())
    decoded = msg.decode_messages(spark, sf0001)
    assert got.count() == decoded.count()
    assert got.select("msg_partition", "msg_offset").exceptAll(decoded.select("msg_partition", "msg_offset")).count() == 0


def test_dedup_redelivered_keeps_first_delivery(spark, sf001):
    got = streams.dedup_redelivered_events(spark, sf001, _fresh())
    batch = ev.first_deliveries(ev.decode_messages(spark.read.parquet(f"{sf001}/pos_messages.parquet"))
                                .join(spark.read.parquet(f"{sf001}/pos_messages.parquet")
                                      .select("msg_partition", "msg_offset", "payload", "broker_ts"),
                                      ["msg_partition", "msg_offset"]))
    assert_same_rows(spark_rows(got), spark_rows(batch.select(*archive.EVENT_COLUMNS)))


def test_append_mode_drops_late_events(spark):
    # Made-up events in four batches (epoch seconds): 7 arrives after its windows closed.
    import datetime as dt
    root = _fresh()
    source = f"{root}/log"
    for offset, batch in enumerate([[5, 12], [100], [101], [7, 85]]):
        rows = [(0, offset * 10 + i, dt.datetime(2024, 1, 1), bytearray(
            ('{"transaction_id": %d, "timestamp": "%s", "line_total": 1.00, "units": 1}'
             % (s, dt.datetime.fromtimestamp(s, dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))).encode()))
                for i, s in enumerate(batch)]
        spark.createDataFrame(rows, "msg_partition int, msg_offset bigint, broker_ts timestamp, payload binary") \
            .coalesce(1).write.mode("append").parquet(source)
    tables = kpis.run_live_kpis(spark, source, f"{root}/out", f"{root}/ckpt", "append", {"availableNow": True},
                                names=("window_kpis",), max_files_per_trigger=1)
    counts = {r[0].timestamp(): r[1] for r in tables["window_kpis"].select(
        F.col("window_start"), "transactions").collect()}
    assert counts == {-20.0: 1, -10.0: 2, 0.0: 2, 10.0: 1}
