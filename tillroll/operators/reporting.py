"""How completely branches report: sales streamed by registers against sales later landed in files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.events import utc_date


def compare_days(events: DataFrame, silver: DataFrame) -> DataFrame:
    """Sales and revenue of both sides per day and branch, on the days with at least one streamed sale.

    Both sides are counted in one aggregation, so a branch that one side lacks
    still has its row, and sales without a branch share one.  Events without an event time are left out.
    """
    sides = [events.where("event_ts IS NOT NULL").select(utc_date(F.col("event_ts")).alias("sale_date"), "branch", "line_total", F.lit(True).alias("streamed")),
             silver.select(F.col("purchase_date").alias("sale_date"), "branch", "line_total", F.lit(False).alias("streamed"))]
    streamed, landed = F.col("streamed"), ~F.col("streamed")

    def revenue(side):
        return F.coalesce(F.sum(F.when(side, F.col("line_total"))), F.lit(0).cast("decimal(28,2)"))

    counted = sides[0].unionByName(sides[1]).groupBy("sale_date", "branch").agg(
        F.count_if(streamed).alias("streamed_sales"), revenue(streamed).alias("_streamed"),
        F.count_if(landed).alias("landed_sales"), revenue(landed).alias("_landed"))
    that_day = F.sum("streamed_sales").over(Window.partitionBy("sale_date"))
    return counted.withColumn("_day", that_day).where("_day > 0").select(
        "sale_date", "branch", "streamed_sales", F.col("_streamed").cast("double").alias("streamed_revenue"),
        "landed_sales", F.col("_landed").cast("double").alias("landed_revenue"),
        (F.col("_streamed") - F.col("_landed")).cast("double").alias("revenue_gap"))
