"""How likely each customer is to buy again within a month, learned from what earlier customers did.

A logistic regression learns from the sales up to one date which customers
bought in the ``DAYS`` after it, and is applied to the sales up to a later
date.  Scores therefore never use a sale from the period they speak about.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.context import checkpoint_root

DAYS = 30
FEATURES = ["lines", "recent_lines", "idle_days", "monthly_rate"]


def habits(day: Column, cutoff: Column) -> Column:
    """A customer's habits from the lines dated up to ``cutoff``, null without any; ``day`` and ``lines`` are daily counts."""
    seen = day <= cutoff
    lines = F.sum(F.when(seen, F.col("lines")))
    idle = F.datediff(cutoff, F.max(F.when(seen, day)))
    known = F.datediff(cutoff, F.min(F.when(seen, day)))
    recent = F.sum(F.when(seen & (day > F.date_sub(cutoff, 3 * DAYS)), F.col("lines")).otherwise(0))
    return F.when(lines.isNotNull(), F.struct(
        F.log1p(lines).alias("lines"), F.log1p(recent).alias("recent_lines"), F.log1p(idle).alias("idle_days"),
        F.log1p(lines * DAYS / (known + DAYS)).alias("monthly_rate")))


def learned_scores(customers: DataFrame, before: str, bought: str, now: str) -> DataFrame:
    """customer_id and score: learned from the habits ``before`` and whether each customer ``bought`` after, for the habits ``now``.

    Where nobody or everybody bought, there is nothing to learn; the score is
    then the chance of a sale at the customer's own monthly rate.  Only the
    learned weights go to the executors: a fitted model also holds its training
    summary, which need not be serializable.
    """
    lessons = customers.where(F.col(before).isNotNull()).select(F.col(bought).cast("double").alias("label"), f"{before}.*")
    asked = customers.where(F.col(now).isNotNull()).select("customer_id", f"{now}.*")
    if lessons.select("label").distinct().count() < 2:
        score = 1 - F.exp(-F.expm1("monthly_rate"))
    else:
        features = array_to_vector(F.array(*FEATURES)).alias("features")
        model = LogisticRegression(regParam=0.001, maxIter=50).fit(lessons.select("label", features))
        weighted = (F.lit(float(w)) * F.col(c) for w, c in zip(model.coefficients, FEATURES, strict=True))
        score = 1 / (1 + F.exp(-sum(weighted, F.lit(model.intercept))))
    # rounded, as the order in which partitions are summed shows in the last digits
    return asked.select("customer_id", F.round(score, 6).alias("score"))


def repurchase_scores(silver: DataFrame) -> DataFrame:
    """Per customer: whether they bought in the last ``DAYS`` days, the score for that from
    earlier sales only (null without any), and the score for the ``DAYS`` days to come."""
    daily = silver.where("customer_id IS NOT NULL").groupBy("customer_id", "purchase_date").agg(F.count(F.lit(1)).alias("lines"))
    checkpoint_root(silver.sparkSession)
    daily = daily.checkpoint()
    day, latest = F.col("purchase_date"), F.lit(daily.agg(F.max("purchase_date")).first()[0]).cast("date")
    test, earlier = F.date_sub(latest, DAYS), F.date_sub(latest, 2 * DAYS)
    customers = daily.groupBy("customer_id").agg(
        F.max(day > test).alias("bought"), F.max((day > earlier) & (day <= test)).alias("bought_earlier"),
        habits(day, earlier).alias("earlier"), habits(day, test).alias("test"), habits(day, latest).alias("latest")).checkpoint()
    tested = learned_scores(customers, "earlier", "bought_earlier", "test").withColumnRenamed("score", "test_score")
    coming = learned_scores(customers, "test", "bought", "latest").withColumnRenamed("score", "next_score")
    return (customers.select("customer_id", "bought").join(tested, "customer_id", "left").join(coming, "customer_id")
            .select("customer_id", "bought", "test_score", "next_score"))
