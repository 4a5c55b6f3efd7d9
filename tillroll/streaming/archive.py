"""Streaming archive and redelivery removal for the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.events import utc_date
from tillroll.operators import events as ev
from tillroll.schemas import DECODED_COLUMNS
from tillroll.sources.messages import read_message_stream
from tillroll.streaming.sinks import read_stream_table, start_table_stream, wait_for_queries

ARCHIVE_COLUMNS = [c for c in DECODED_COLUMNS if c != "timestamp"] + ["event_date"]
EVENT_COLUMNS = [c for c in DECODED_COLUMNS if c != "timestamp"]


def start_event_archive(spark: SparkSession, source: str, archive: str, checkpoint: str,
                        trigger: dict | None = None, **source_options) -> StreamingQuery:
    """Append every decoded message to ``archive``, partitioned by UTC event date.

    The file sink records committed batches in its own log and the checkpoint
    records consumed offsets, so a restart neither skips nor repeats a message.
    """
    messages = read_message_stream(spark, source, **source_options)
    decoded = ev.decode_messages(messages).withColumn("event_date", utc_date(F.col("event_ts")))
    writer = (decoded.select(*ARCHIVE_COLUMNS).writeStream.queryName("event_archive")
              .format("parquet").option("checkpointLocation", checkpoint)
              .partitionBy("event_date").outputMode("append"))
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start(archive)


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """The archive's committed rows."""
    return spark.read.parquet(archive).select(*ARCHIVE_COLUMNS)


def first_delivery_frame(messages: DataFrame) -> DataFrame:
    """Streaming aggregation keeping the earliest delivery of each distinct payload.

    The state holds one entry per distinct payload; the decoded columns are a
    function of the payload, so decoding happens after the aggregation.
    """
    first = F.min(F.struct("broker_ts", "msg_partition", "msg_offset"))
    return (messages.filter(F.col("payload").isNotNull() & (F.length("payload") > 0))
            .groupBy("payload").agg(first.alias("_first"))
            .select(F.col("_first.msg_partition").alias("msg_partition"),
                    F.col("_first.msg_offset").alias("msg_offset"),
                    F.col("_first.broker_ts").alias("broker_ts"), "payload"))


def start_dedup_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                       trigger: dict | None = None, **source_options) -> StreamingQuery:
    """Start the redelivery-removal query (update output into a keyed table)."""
    messages = read_message_stream(spark, source, **source_options)
    spark.streams.resetTerminated()
    return start_table_stream(first_delivery_frame(messages), "dedup_redelivered_events", out, checkpoint,
                              "update", trigger)


def read_deduplicated(spark: SparkSession, out: str) -> DataFrame:
    """Current distinct messages, decoded."""
    rows = read_stream_table(spark, out, "update", ["payload"])
    return ev.decode_messages(rows).select(*EVENT_COLUMNS)


def run_until_caught_up(spark: SparkSession, query: StreamingQuery) -> None:
    """Wait for a query started with an ``availableNow`` trigger."""
    wait_for_queries(spark, [query], bounded=True)
