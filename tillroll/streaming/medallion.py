"""Live sale events carried through bronze, silver and the marts.

Layout below a root folder::

    {root}/bronze          every message, unchanged
    {root}/silver          clean sales, one per distinct message, as changes per trigger
    {root}/gold, export    the six marts as tables and CSV files
    {root}/checkpoints     progress of the two queries

Bronze is itself the source of the silver query.  Each query resumes from its
own checkpoint, so a stop between any two triggers loses and repeats nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.events import utc_date
from tillroll.operators import events as ev
from tillroll.operators.cleaning import keep_valid, standardize_text, with_calendar, with_line_total
from tillroll.schemas import SILVER_COLUMNS
from tillroll.sources.messages import read_message_stream
from tillroll.streaming.archive import first_delivery_frame
from tillroll.streaming.sinks import read_stream_table, start_table_stream

STREAMED_COLUMNS = ["msg_partition", "msg_offset"] + [c for c in SILVER_COLUMNS if c != "source_file"]


def clean_deliveries(deliveries: DataFrame) -> DataFrame:
    """Messages as clean sales: dated by the UTC day of their event time, totals computed anew.

    Events without an event time, or without positive units and price, are left
    out.  Sales that share a transaction id all stay.  The payload stays too, as
    a later trigger may find an earlier delivery of it.
    """
    events = standardize_text(ev.decode_messages(deliveries, keep_payload=True))
    dated = events.withColumn("purchase_date", utc_date(F.col("event_ts")))
    return with_calendar(with_line_total(keep_valid(dated))).select(*STREAMED_COLUMNS, "payload")


def start_bronze(spark: SparkSession, source: str, root: str, trigger: dict | None = None,
                 source_format: str = "parquet", **source_options) -> StreamingQuery:
    """Append every message to bronze as it came, each exactly once."""
    messages = read_message_stream(spark, source, source_format, **source_options)
    writer = (messages.writeStream.queryName("bronze_messages").format("parquet")
              .option("checkpointLocation", f"{root}/checkpoints/bronze"))
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start(f"{root}/bronze")


def start_silver(spark: SparkSession, root: str, publish: Callable[[DataFrame], object], trigger: dict | None = None,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep silver up to date with bronze, and ``publish`` the whole of it after each trigger that changed a sale.

    Publishing reads all of silver, so the default trigger is a slow one.
    """
    def follow(changed: DataFrame) -> None:
        if not changed.isEmpty():
            silver = read_streamed_silver(spark, root).persist()
            publish(silver)
            silver.unpersist()

    first = first_delivery_frame(read_message_stream(spark, f"{root}/bronze", max_files_per_trigger=max_files_per_trigger))
    return start_table_stream(first, "streamed_silver", f"{root}/silver", f"{root}/checkpoints/silver", "update",
                              trigger or {"processingTime": "5 minutes"}, clean_deliveries, follow)


def read_streamed_silver(spark: SparkSession, root: str) -> DataFrame:
    """Silver as it stands: for each distinct message the sale of its earliest delivery so far."""
    return read_stream_table(spark, f"{root}/silver", "update", ["payload"]).select(*STREAMED_COLUMNS)
