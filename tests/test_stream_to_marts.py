"""Live sales carried into the marts, however messages are spread over triggers."""

from __future__ import annotations

import functools

import pytest

from tests.rows import assert_matches_sql, assert_same_rows, spark_rows
from tillroll.plans import jobs, streams
from tillroll.streaming import medallion
from tillroll.streaming.archive import run_until_caught_up


@pytest.mark.parametrize("folder,con", [("sf001", "duck001"), ("odd", "duck_odd")])
def test_streamed_silver_matches_sql(spark, request, folder, con):
    got = streams.stream_to_marts(spark, request.getfixturevalue(folder))
    assert_matches_sql(got, request.getfixturevalue(con), streams.STREAM_TO_MARTS_SQL)


def test_triggers_and_restarts_change_neither_silver_nor_marts(spark, sf0001, tmp_path):
    at_once, in_parts, log = (str(tmp_path / name) for name in ("at_once", "in_parts", "log"))
    expected = spark_rows(streams.stream_to_marts(spark, sf0001, at_once))
    messages = spark.read.parquet(f"{sf0001}/pos_messages.parquet")
    # late deliveries first, so that a later trigger finds earlier copies
    parts = messages.repartitionByRange(3, messages.broker_ts.desc()).persist()
    publish = functools.partial(jobs.publish_marts, gold_root=f"{in_parts}/gold", export_root=f"{in_parts}/export")
    for part in range(3):
        parts.where(f"spark_partition_id() = {part}").coalesce(1).write.mode("append").parquet(log)
        for start in (functools.partial(medallion.start_bronze, spark, log, in_parts),
                      functools.partial(medallion.start_silver, spark, in_parts, publish)):
            spark.streams.resetTerminated()
            run_until_caught_up(spark, start(trigger=streams.AVAILABLE_NOW))
    parts.unpersist()
    assert spark.read.parquet(f"{in_parts}/bronze").exceptAll(messages).isEmpty()
    assert spark.read.parquet(f"{in_parts}/bronze").count() == messages.count()
    assert_same_rows(spark_rows(medallion.read_streamed_silver(spark, in_parts)), expected)
    for name, build in jobs.MART_BUILDERS.items():
        mart = spark_rows(spark.read.parquet(f"{in_parts}/gold/{name}"))
        assert_same_rows(mart, spark_rows(spark.read.parquet(f"{at_once}/gold/{name}")))
        assert_same_rows(mart, spark_rows(build(medallion.read_streamed_silver(spark, in_parts))))
