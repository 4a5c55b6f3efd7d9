"""Gap-based shopping sessions that stay balanced when one customer is huge.

A plain ``session_window`` or a ``lag`` over all of a customer's events puts
each customer in one task; the walk-in account alone can hold a large share
of all events.  Here the per-event work is partitioned by (customer, time
bucket); only one summary row per bucket is windowed per customer to carry
the session state across bucket boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GAP_SECONDS = 300
BUCKET_SECONDS = 900


def customer_sessions(events: DataFrame, gap_seconds: int = GAP_SECONDS,
                      bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Sessions per customer: consecutive events less than ``gap_seconds`` apart.

    Returns customer_id, session_start (first event), session_end (last event
    plus the gap), events and revenue (NULL when no event has a total).
    """
    gap = gap_seconds * 1_000_000
    ev = (events.filter(F.col("customer_id").isNotNull() & F.col("event_ts").isNotNull())
          .select("customer_id", "line_total", F.unix_micros("event_ts").alias("_us"))
          .withColumn("_bucket", F.floor(F.col("_us") / F.lit(bucket_seconds * 1_000_000))))
    in_bucket = Window.partitionBy("customer_id", "_bucket").orderBy("_us")
    ev = ev.withColumn("_prev", F.lag("_us").over(in_bucket))

    # One row per (customer, bucket): first and last event, latest start that
    # the bucket decides on its own (an event far enough from its predecessor).
    internal_start = F.when(F.col("_prev").isNotNull() & (F.col("_us") - F.col("_prev") >= gap), F.col("_us"))
    buckets = ev.groupBy("customer_id", "_bucket").agg(
        F.min("_us").alias("_first"), F.max("_us").alias("_last"), F.max(internal_start).alias("_internal"))
    by_customer = Window.partitionBy("customer_id").orderBy("_bucket")
    prev_last = F.lag("_last").over(by_customer)
    buckets = (buckets.withColumn("_prev_last", prev_last)
               .withColumn("_first_start", F.when(F.col("_prev_last").isNull()
                                                  | (F.col("_first") - F.col("_prev_last") >= gap), F.col("_first")))
               .withColumn("_latest", F.greatest("_internal", "_first_start"))
               .withColumn("_carry", F.max("_latest").over(by_customer.rowsBetween(Window.unboundedPreceding, -1)))
               .select("customer_id", "_bucket", "_prev_last", "_carry"))

    ev = ev.join(buckets, ["customer_id", "_bucket"])
    start = (F.when(F.col("_prev").isNull(),
                    F.when(F.col("_prev_last").isNull() | (F.col("_us") - F.col("_prev_last") >= gap), F.col("_us")))
             .when(F.col("_us") - F.col("_prev") >= gap, F.col("_us")))
    running = in_bucket.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ev = (ev.withColumn("_start", start)
          .withColumn("_session", F.coalesce(F.max("_start").over(running), F.col("_carry"))))
    return (ev.groupBy("customer_id", "_session")
            .agg(F.count(F.lit(1)).alias("events"), F.sum("line_total").cast("double").alias("revenue"),
                 F.max("_us").alias("_end"))
            .select("customer_id", F.timestamp_micros("_session").alias("session_start"),
                    F.timestamp_micros(F.col("_end") + F.lit(gap)).alias("session_end"),
                    "events", "revenue"))
