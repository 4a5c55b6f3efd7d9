"""Approximate aggregates and reproducible sampling over silver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILE_ACCURACY = 10_000


def approx_unique_customers(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per country: exact lines and a HyperLogLog++ estimate of distinct customers."""
    return (silver.groupBy("country")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.approx_count_distinct("customer_id", rsd).alias("approx_customers"))
            .orderBy(F.col("country").asc_nulls_last()))


def ticket_quantiles(silver: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per category: lines and approximate 50th, 90th and 99th percentile line totals.

    ``percentile_approx`` returns values present in the group with a rank error
    of at most n / accuracy.
    """
    q = F.percentile_approx("line_total", [0.5, 0.9, 0.99], accuracy)
    return (silver.groupBy("category")
            .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
            .select("category", "lines",
                    F.col("_q")[0].cast("double").alias("p50"),
                    F.col("_q")[1].cast("double").alias("p90"),
                    F.col("_q")[2].cast("double").alias("p99"))
            .orderBy(F.col("category").asc_nulls_last()))


def stratified_sample(silver: DataFrame, fraction: float = 0.01, seed: int = 7,
                      stratum: str = "country") -> DataFrame:
    """Keep each row independently with probability ``fraction`` inside its stratum.

    The draw is a hash of the seed, the stratum and the row's values, so it
    does not depend on partitioning: the same seed on the same input keeps
    the same rows.
    """
    columns = [F.col(c) for c in silver.columns]
    draw = F.xxhash64(F.lit(seed), F.col(stratum), *columns)
    resolution = 1_000_000_000
    return silver.filter(F.pmod(draw, F.lit(resolution)) < F.lit(int(round(fraction * resolution))))
