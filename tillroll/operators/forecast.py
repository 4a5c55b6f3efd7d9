"""Daily demand forecast per product and branch: seasonal weekday averages.

For each (product, branch) the forecast for a coming day is the mean units
sold on the same weekday over the last ``weeks`` weeks of history, days
without sales counting as 0.  Every pair with sales in that history gets every
day of the horizon.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HORIZON_DAYS = 14
HISTORY_WEEKS = 8


def daily_demand_forecast(silver: DataFrame, horizon_days: int = HORIZON_DAYS, weeks: int = HISTORY_WEEKS,
                          as_of=None) -> DataFrame:
    """product, branch, day, forecast_units for the ``horizon_days`` days after ``as_of``
    (default: the latest purchase date)."""
    end = F.lit(as_of).cast("date") if as_of is not None else silver.agg(F.max("purchase_date")).scalar()
    start = F.date_sub(end, 7 * weeks - 1)
    history = silver.filter((F.col("purchase_date") >= start) & (F.col("purchase_date") <= end))
    weekday = F.dayofweek("purchase_date")
    means = F.array(*[F.coalesce(F.sum(F.when(weekday == d, F.col("units").cast("bigint"))), F.lit(0)) / F.lit(weeks)
                      for d in range(1, 8)])
    by_pair = history.groupBy("product", "branch").agg(means.alias("_means"))
    future = F.explode(F.sequence(F.date_add(end, 1), F.date_add(end, horizon_days))).alias("day")
    return (by_pair.select("product", "branch", "_means", future)
            .select("product", "branch", "day", F.element_at("_means", F.dayofweek("day")).alias("forecast_units"))
            .orderBy("product", "branch", "day"))
