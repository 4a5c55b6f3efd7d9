"""Operators over sale-event messages and decoded events.

They work on batch and streaming DataFrames alike: decoding is a projection,
and the windowed summaries are grouped aggregations over ``window`` buckets,
which Structured Streaming maintains as state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.events import (
    complete_event,
    encode_event,
    number_field,
    parse_event,
    payload_text,
    string_field,
)
from tillroll.functions.money import mean_to_cents
from tillroll.functions.parsing import parse_event_time
from tillroll.schemas import EVENT_FIELDS, EVENT_MONEY_FIELDS, EVENT_STRING_FIELDS

WINDOW = "30 seconds"
SLIDE = "10 seconds"
WATERMARK = "20 seconds"


def parse_messages(messages: DataFrame) -> DataFrame:
    """Messages with their text as ``_text`` and their event as ``_e``, NULL unless the
    payload is one complete JSON object.  Decoding and quarantine both build on this."""
    text = F.col("_text")
    return (messages.withColumn("_text", payload_text(F.col("payload")))
            .withColumn("_parsed", parse_event(text))
            .withColumn("_e", complete_event(text, F.col("_parsed")))
            .drop("_parsed"))


def decode_messages(messages: DataFrame, objects_only: bool = False, keep_payload: bool = False) -> DataFrame:
    """(msg_partition, msg_offset, broker_ts, payload) -> typed event columns.

    One row per message; bad input gives NULLs, never an error.  With
    ``objects_only``, messages that are not one JSON object are left out.
    ``ingest_ts`` is the broker time, ``event_ts`` the parsed event time.
    """
    parsed = parse_messages(messages.select("msg_partition", "msg_offset", F.col("broker_ts").alias("ingest_ts"), "payload"))
    if objects_only:
        parsed = parsed.filter(F.col("_e").isNotNull())

    def field(name: str) -> Column:
        value = F.col(f"_e.{name}")
        if name in EVENT_STRING_FIELDS:
            value = string_field(F.col("_text"), value, name)
        elif name in EVENT_MONEY_FIELDS:
            value = number_field(F.col("_text"), value, name)
        return value.alias(name)

    # Event time reads the parsed field directly: a non-string token never
    # looks like an ISO time, so the string check cannot change the result.
    event_ts = parse_event_time(F.col("_e.timestamp")).alias("event_ts")
    return parsed.select("msg_partition", "msg_offset", *map(field, EVENT_FIELDS), "ingest_ts", event_ts,
                         *(["payload"] if keep_payload else []))


def encode_events(events: DataFrame) -> DataFrame:
    """Decoded events with an event time -> (msg_partition, msg_offset, value JSON text)."""
    return (events.filter(F.col("event_ts").isNotNull())
            .select("msg_partition", "msg_offset", encode_event(F.col("event_ts")).alias("value")))


def roundtrip(events: DataFrame) -> DataFrame:
    """Encode events and decode the text again (a check that encoding loses nothing)."""
    encoded = encode_events(events).select(
        "msg_partition", "msg_offset", F.lit(None).cast("timestamp").alias("broker_ts"),
        F.col("value").cast("binary").alias("payload"))
    back = decode_messages(encoded)
    return back.select("msg_partition", "msg_offset", *[c for c in EVENT_FIELDS if c != "timestamp"], "event_ts")


def quarantine(messages: DataFrame) -> DataFrame:
    """Messages that cannot feed the KPIs, with the first reason that applies and their text."""
    reason = (F.when(F.col("payload").isNull(), F.lit("null"))
              .when(F.length("payload") == 0, F.lit("empty"))
              .when(F.col("_e").isNull(), F.lit("not_json"))
              .when(parse_event_time(F.col("_e.timestamp")).isNull(), F.lit("no_event_time")))
    return (parse_messages(messages).withColumn("reason", reason)
            .filter(F.col("reason").isNotNull())
            .select("msg_partition", "msg_offset", "broker_ts", "reason", F.col("_text").alias("payload_text")))


def _revenue() -> Column:
    return F.sum("line_total").cast("double").alias("revenue")


PANE_SUMS = ("transactions", "_revenue", "_totals", "units_sold")


def _summed(events: DataFrame, window: Column, *keys: str) -> DataFrame:
    """Sums per window ``w`` and keys."""
    return events.groupBy(window.alias("w"), *keys).agg(
        F.count("transaction_id").alias("transactions"), F.sum("line_total").alias("_revenue"),
        F.count("line_total").alias("_totals"), F.sum(F.col("units").cast("bigint")).alias("units_sold"))


def pane_sums(events: DataFrame, *keys: str, pane: str = SLIDE) -> DataFrame:
    """Sums per tumbling pane and keys; sliding windows add up panes, so each event is aggregated once."""
    return _summed(events, F.window("event_ts", pane), *keys).select(F.col("w.start").alias("pane"), *keys, *PANE_SUMS)


def panes_to_windows(panes: DataFrame, *keys: str, size: str = WINDOW, slide: str = SLIDE) -> DataFrame:
    """Sums per sliding window ``w`` and keys from panes of one slide each; ``size`` must be a multiple of ``slide``."""
    return panes.groupBy(F.window("pane", size, slide).alias("w"), *keys).agg(*(F.sum(c).alias(c) for c in PANE_SUMS))


def _sliding(events: DataFrame, size: str, slide: str, *keys: str) -> DataFrame:
    if events.isStreaming:  # windows must close by themselves, which takes one aggregation
        return _summed(events, F.window("event_ts", size, slide), *keys)
    return panes_to_windows(pane_sums(events, *keys, pane=slide), *keys, size=size, slide=slide)


def kpi_columns(sums: DataFrame) -> DataFrame:
    """Overall KPIs from sums per window."""
    return sums.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                       "transactions", F.col("_revenue").cast("double").alias("revenue"),
                       mean_to_cents(F.col("_revenue").cast("decimal(28,2)"), F.col("_totals")).alias("avg_ticket"), "units_sold")


def sales_columns(sums: DataFrame, key: str) -> DataFrame:
    """Transactions and revenue from sums per window and ``key``."""
    return sums.select(F.col("w.start").alias("window_start"), key, "transactions", F.col("_revenue").cast("double").alias("revenue"))


def window_kpis(events: DataFrame, size: str = WINDOW, slide: str = SLIDE) -> DataFrame:
    """Overall KPIs per sliding event-time window."""
    return kpi_columns(_sliding(events, size, slide))


def window_sales_by(events: DataFrame, key: str, size: str = WINDOW, slide: str = SLIDE) -> DataFrame:
    """Transactions and revenue per sliding window and one dimension."""
    return sales_columns(_sliding(events, size, slide, key), key)


def top_per_window(by_dimension: DataFrame, key: str = "category") -> DataFrame:
    """The best-selling ``key`` per window: highest revenue (NULL lowest), ties to the
    smallest key with NULL last.  Each window partition holds one row per key value."""
    rank = Window.partitionBy("window_start").orderBy(
        F.col("revenue").desc_nulls_last(), F.col(key).asc_nulls_last())
    return (by_dimension.withColumn("_rank", F.row_number().over(rank))
            .filter(F.col("_rank") == 1)
            .select("window_start", key, "revenue", "transactions"))


def tumbling_sales_by(events: DataFrame, key: str, size: str, with_units: bool = False,
                      with_customers: bool = False) -> DataFrame:
    """Transactions and revenue (optionally units and distinct customers) per
    tumbling event-time window and one dimension."""
    measures = [F.count("transaction_id").alias("transactions"), _revenue()]
    if with_units:
        measures.append(F.sum(F.col("units").cast("bigint")).alias("units_sold"))
    if with_customers:
        measures.append(F.count_distinct("customer_id").alias("customers"))
    names = ["transactions", "revenue"] + (["units_sold"] if with_units else []) \
        + (["customers"] if with_customers else [])
    return (events.filter(F.col("event_ts").isNotNull())
            .groupBy(F.window("event_ts", size).alias("w"), key)
            .agg(*measures)
            .select(F.col("w.start").alias("window_start"), key, *names))


def window_approx_customers(events: DataFrame, size: str = WINDOW, slide: str = SLIDE,
                            rsd: float = 0.02) -> DataFrame:
    """Events and HyperLogLog++ distinct customers per sliding window (small, fixed state)."""
    return (events.filter(F.col("event_ts").isNotNull())
            .groupBy(F.window("event_ts", size, slide).alias("w"))
            .agg(F.count(F.lit(1)).alias("exact_events"),
                 F.approx_count_distinct("customer_id", rsd).alias("approx_customers"))
            .select(F.col("w.start").alias("window_start"), "exact_events", "approx_customers"))


def late_event_audit(events: DataFrame) -> DataFrame:
    """Messages per lateness band (broker time minus event time) against the watermark."""
    lateness = (F.unix_micros("ingest_ts") - F.unix_micros("event_ts")) / F.lit(1_000_000.0)
    band = (F.when(F.col("event_ts").isNull(), F.lit("no_event_time"))
            .when(lateness < 0, F.lit("ahead"))
            .when(lateness <= 20, F.lit("on_time"))
            .when(lateness <= 600, F.lit("late"))
            .otherwise(F.lit("very_late")))
    order = F.array_position(F.array(*[F.lit(b) for b in
                                       ["no_event_time", "ahead", "on_time", "late", "very_late"]]), F.col("band"))
    return (events.select(band.alias("band"), lateness.alias("_lateness"))
            .groupBy("band")
            .agg(F.count(F.lit(1)).alias("messages"), F.max("_lateness").alias("max_lateness_s"))
            .orderBy(order))


def duplicate_message_audit(messages: DataFrame) -> DataFrame:
    """Payloads delivered two or more times with identical bytes."""
    first = F.min(F.struct("broker_ts", "msg_partition", "msg_offset"))
    return (messages.filter(F.col("payload").isNotNull() & (F.length("payload") > 0))
            .groupBy("payload")
            .agg(F.count(F.lit(1)).alias("copies"), first.alias("_first"), F.max("broker_ts").alias("last_broker_ts"))
            .filter(F.col("copies") >= 2)
            .select(F.col("_first.msg_partition").alias("first_partition"),
                    F.col("_first.msg_offset").alias("first_offset"), "copies",
                    F.col("_first.broker_ts").alias("first_broker_ts"), "last_broker_ts"))


def line_total_mismatch(events: DataFrame) -> DataFrame:
    """Events whose sender-computed total differs from units x price rounded to cents."""
    expected = F.round(F.col("units").cast("decimal(10,0)") * F.col("unit_price"), 2).try_cast("decimal(18,2)")
    return (events.withColumn("expected_total", expected)
            .filter(F.col("units").isNotNull() & F.col("unit_price").isNotNull() & F.col("line_total").isNotNull()
                    & (F.col("line_total") != F.col("expected_total")))
            .select("msg_partition", "msg_offset", "transaction_id", "units", "unit_price", "line_total",
                    "expected_total",
                    (F.col("line_total") - F.col("expected_total")).cast("decimal(18,2)").alias("difference")))


def partition_progress(messages: DataFrame) -> DataFrame:
    """Per topic partition: messages, offset range, missing offsets and broker time span."""
    return (messages.groupBy("msg_partition")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.min("msg_offset").alias("first_offset"), F.max("msg_offset").alias("last_offset"),
                 F.min("broker_ts").alias("first_broker_ts"), F.max("broker_ts").alias("last_broker_ts"))
            .withColumn("missing_offsets", F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages"))
            .select("msg_partition", "messages", "first_offset", "last_offset", "missing_offsets",
                    "first_broker_ts", "last_broker_ts")
            .orderBy("msg_partition"))


def first_deliveries(events: DataFrame) -> DataFrame:
    """Drop redelivered copies (identical payload bytes), keeping the earliest delivery
    by broker time, then partition, then offset; NULL and empty payloads are dropped.

    ``events`` must still carry the raw ``payload`` and ``broker_ts``."""
    order = Window.partitionBy("payload").orderBy("broker_ts", "msg_partition", "msg_offset")
    return (events.filter(F.col("payload").isNotNull() & (F.length("payload") > 0))
            .withColumn("_copy", F.row_number().over(order))
            .filter(F.col("_copy") == 1)
            .drop("_copy"))
