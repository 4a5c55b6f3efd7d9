"""Calendar series: gap-free daily revenue with a moving average, and minute
revenue anomalies against a trailing baseline.

Trailing windows are computed by shifting each period's totals forward to the
periods whose window covers it and aggregating there, which spreads the work
over all tasks instead of running one ordered window over the whole series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MINUTE_US = 60_000_000


def daily_revenue_moving_average(silver: DataFrame, days: int = 7) -> DataFrame:
    """One row per day from the first to the last purchase date, empty days included.

    avg_7d is the mean revenue of the day and the ``days - 1`` days before it,
    counting only days inside the range.
    """
    daily = silver.groupBy(F.col("purchase_date").alias("day")).agg(
        F.count("transaction_id").alias("transactions"), F.sum("line_total").alias("_revenue"))
    bounds = silver.agg(F.min("purchase_date").alias("lo"), F.max("purchase_date").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"), "lo")
    shifted = (daily.select("day", "_revenue", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_k"))
               .select(F.date_add("day", F.col("_k")).alias("day"), "_revenue")
               .groupBy("day").agg(F.sum("_revenue").alias("_window_revenue")))
    in_range = F.least(F.lit(days), F.datediff("day", "lo") + 1)
    return (calendar.join(daily, "day", "left").join(shifted, "day", "left")
            .select("day",
                    F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"),
                    F.coalesce("_revenue", F.lit(0)).cast("double").alias("revenue"),
                    (F.coalesce("_window_revenue", F.lit(0)).cast("double") / in_range).alias("avg_7d"))
            .orderBy("day"))


def minute_revenue_anomalies(events: DataFrame, baseline_minutes: int = 60, threshold: float = 3.0) -> DataFrame:
    """Minutes whose revenue departs more than ``threshold`` population standard
    deviations from the mean of the previous ``baseline_minutes`` minutes.

    Empty minutes count as revenue 0.  Mean and variance come from exact
    decimal sums, and the test |x - mean| > t * std is done exactly as
    (n x - S)^2 > t^2 (n Q - S^2).
    """
    n = baseline_minutes
    timed = events.filter(F.col("event_ts").isNotNull())
    minute = F.floor(F.unix_micros("event_ts") / F.lit(MINUTE_US))
    per_minute = (timed.groupBy(minute.alias("m"))
                  .agg(F.coalesce(F.sum("line_total"), F.lit(0)).cast("decimal(20,2)").alias("rev")))
    first = per_minute.agg(F.min("m")).scalar()
    last = per_minute.agg(F.max("m")).scalar()
    contributions = (per_minute
                     .select("m", "rev", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("_k"))
                     .select((F.col("m") + F.col("_k")).alias("t"), "rev")
                     .filter((F.col("t") - n >= first) & (F.col("t") <= last))
                     .groupBy("t")
                     .agg(F.sum("rev").alias("s"), F.sum(F.col("rev") * F.col("rev")).alias("q")))
    base = contributions.join(per_minute.withColumnRenamed("m", "t"), "t", "left") \
        .withColumn("rev", F.coalesce("rev", F.lit(0).cast("decimal(20,2)")))
    spread = F.lit(n) * F.col("q") - F.col("s") * F.col("s")
    deviation = F.lit(n) * F.col("rev") - F.col("s")
    flagged = base.filter((spread > 0) & (deviation * deviation > F.lit(threshold * threshold).cast("decimal(12,4)") * spread))
    mean = F.col("s").cast("double") / n
    std = F.sqrt(spread.cast("double")) / n
    return (flagged.select(F.timestamp_micros(F.col("t") * F.lit(MINUTE_US)).alias("minute_start"),
                           F.col("rev").cast("double").alias("revenue"),
                           mean.alias("baseline_mean"), std.alias("baseline_std"))
            .withColumn("z", (F.col("revenue") - F.col("baseline_mean")) / F.col("baseline_std"))
            .orderBy("minute_start"))
