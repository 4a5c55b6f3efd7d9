"""Customer segments by recency, frequency and spend (k-means).

Spark ML's KMeans repeats assignment and re-centring until the centres move
less than ``tol``; every round is a distributed aggregation over the
per-customer feature rows, which are checkpointed first.  Frequency and spend are log-scaled and all three features
standardised, so no one feature dominates the distance.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.context import checkpoint_root

SEGMENTS = 4
UNTIL_SETTLED = 2**31 - 1  # centres settle after finitely many rounds, so no limit is needed


def rfm_features(silver: DataFrame) -> DataFrame:
    """Per customer: recency_days, frequency (lines) and monetary (revenue)."""
    latest = silver.agg(F.max("purchase_date")).scalar()
    return (silver.filter(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.max("purchase_date").alias("_last"), F.count(F.lit(1)).alias("frequency"),
                 F.sum("line_total").cast("double").alias("monetary"))
            .select("customer_id", F.datediff(latest, F.col("_last")).cast("int").alias("recency_days"),
                    "frequency", "monetary"))


def customer_segments(silver: DataFrame, k: int = SEGMENTS, seed: int = 17, max_iter: int = UNTIL_SETTLED,
                      tol: float = 1e-4) -> DataFrame:
    """customer_id, its RFM values and the segment (0..k-1) it settles in; no rows where there are no customers."""
    checkpoint_root(silver.sparkSession)
    features = (rfm_features(silver)
                .withColumn("_r", F.col("recency_days").cast("double"))
                .withColumn("_f", F.log1p("frequency"))
                .withColumn("_m", F.log1p(F.greatest(F.col("monetary"), F.lit(0.0)))))
    features = features.checkpoint()
    known = ["customer_id", "recency_days", "frequency", "monetary"]
    if features.isEmpty():
        return features.select(*known, F.lit(0).alias("segment"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="segment", k=k, seed=seed, maxIter=max_iter, tol=tol),
    ])
    model = pipeline.fit(features)
    return model.transform(features).select(*known, F.col("segment").cast("int"))
