"""Reports that check sales against the branch directory and the product catalog.

Both reference tables are small and fixed (tens of rows), and the fact side is
aggregated before every join, so the joins move grouped rows, not sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.unicode import nfc


def branch_revenue_per_m2(silver: DataFrame, branches: DataFrame) -> DataFrame:
    """Revenue per square metre of each directory branch, ranked within its country."""
    sold = silver.groupBy("branch").agg(F.sum("line_total").alias("_revenue"))
    joined = (branches.select("branch", "country", "floor_m2")
              .join(sold, "branch", "left")
              .withColumn("_revenue", F.coalesce("_revenue", F.lit(0)).cast("decimal(28,2)")))
    per_m2 = F.col("_revenue").cast("double") / F.col("floor_m2")
    rank = Window.partitionBy("country").orderBy(F.col("revenue_per_m2").desc(), F.col("branch").asc())
    return (joined.withColumn("revenue_per_m2", per_m2)
            .withColumn("rank_in_country", F.row_number().over(rank))
            .select("branch", "country", "floor_m2", F.col("_revenue").cast("double").alias("revenue"),
                    "revenue_per_m2", "rank_in_country"))


def inactive_branches(silver: DataFrame, branches: DataFrame, days: int = 30) -> DataFrame:
    """Directory branches without a sale in the last ``days`` days of data."""
    latest = silver.agg(F.max("purchase_date")).scalar()
    per_branch = silver.groupBy("branch").agg(
        F.max("purchase_date").alias("last_sale_date"), F.count(F.lit(1)).alias("lines"))
    return (branches.select("branch", "country", "closed_on")
            .join(per_branch, "branch", "left")
            .filter(F.col("last_sale_date").isNull() | (F.col("last_sale_date") < F.date_sub(latest, days - 1)))
            .select("branch", "country", "closed_on", "last_sale_date",
                    F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"))
            .orderBy("branch"))


def catalog_coverage(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sales of every catalog product, zero for products that never sold."""
    sold = silver.groupBy("product").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("units").cast("bigint")).alias("units_sold"),
        F.sum("line_total").alias("_revenue"))
    return (catalog.select("product", "category").join(sold, "product", "left")
            .select("product", "category",
                    F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                    F.coalesce("units_sold", F.lit(0)).cast("bigint").alias("units_sold"),
                    F.coalesce("_revenue", F.lit(0)).cast("double").alias("revenue"))
            .orderBy("product"))


def price_deviation(silver: DataFrame, catalog: DataFrame, tolerance: float = 0.20) -> DataFrame:
    """Silver lines priced more than ``tolerance`` away from the catalog list price.

    Spark broadcasts the catalog while it is small.
    """
    prices = catalog.select("product", "list_price")
    deviation = F.col("unit_price") / F.col("list_price") - 1
    return (silver.select("transaction_id", "product", "unit_price")
            .join(prices, "product")
            .withColumn("deviation", deviation)
            .filter(F.abs("deviation") > tolerance)
            .select("transaction_id", "product", "unit_price", "list_price", "deviation"))


def unknown_products(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """Product names sold that the catalog does not list, with lines and revenue."""
    sold = (silver.filter(F.col("product").isNotNull())
            .groupBy("product").agg(F.count(F.lit(1)).alias("lines"), F.sum("line_total").alias("_revenue")))
    return (sold.join(catalog.select("product"), "product", "left_anti")
            .select("product", "lines", F.col("_revenue").cast("double").alias("revenue"))
            .orderBy(F.col("lines").desc(), "product"))


def branch_country_mismatch(silver: DataFrame, branches: DataFrame) -> DataFrame:
    """(branch, country) pairs of silver lines whose country is not the branch's
    listed country, compared in NFC form; a NULL country is a mismatch."""
    pairs = silver.groupBy("branch", "country").agg(F.count(F.lit(1)).alias("lines"))
    listed = branches.select("branch", F.col("country").alias("directory_country"))
    joined = pairs.join(listed, "branch")
    same = F.coalesce(nfc(F.col("country")) == nfc(F.col("directory_country")), F.lit(False))
    return (joined.filter(~same)
            .select("branch", "country", "directory_country", F.col("lines").cast("bigint"))
            .orderBy("branch", F.col("country").asc_nulls_last()))


def stream_branch_check(events: DataFrame, branches: DataFrame) -> DataFrame:
    """(branch, country) pairs of events with an unknown branch or a country that is
    not the branch's listed one (NFC-compared; padding and case count)."""
    pairs = events.groupBy("branch", "country").agg(F.count(F.lit(1)).alias("events"))
    listed = branches.select("branch", F.col("country").alias("directory_country"))
    joined = pairs.join(listed, "branch", "left")
    same = F.coalesce(nfc(F.col("country")) == nfc(F.col("directory_country")), F.lit(False))
    return (joined.filter(~same)
            .select("branch", "country", "directory_country", F.col("events").cast("bigint"))
            .orderBy(F.col("branch").asc_nulls_last(), F.col("country").asc_nulls_last()))
