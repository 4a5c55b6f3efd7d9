"""Customer analytics over silver: spend, ranking, retention, cohorts, RFM.

Every step aggregates to one row per customer (or per customer and period)
first; hash aggregation with partial aggregation keeps the walk-in account,
which holds a large share of lines, from loading one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.context import checkpoint_root
from tillroll.operators.positions import with_global_position


def customer_spend(silver: DataFrame) -> DataFrame:
    """Per customer: transactions, revenue, first and last purchase, branches visited."""
    return (silver.filter(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count("transaction_id").alias("transactions"),
                 F.sum("line_total").cast("double").alias("revenue"),
                 F.min("purchase_date").alias("first_purchase"),
                 F.max("purchase_date").alias("last_purchase"),
                 F.count_distinct("branch").alias("branches")))


def top_customers(spend: DataFrame, k: int = 100) -> DataFrame:
    """The k customers with the highest revenue, ranked 1..k (ties by id)."""
    top = spend.orderBy(F.col("revenue").desc_nulls_last(), F.col("customer_id").asc()).limit(k)
    rank = Window.orderBy(F.col("revenue").desc_nulls_last(), F.col("customer_id").asc())
    return top.select(F.row_number().over(rank).alias("rank"), "customer_id", "revenue", "transactions")


def _quarter_index(year: str = "year", quarter: str = "quarter"):
    return F.col(year) * 4 + F.col(quarter) - 1


def customer_retention_quarterly(silver: DataFrame) -> DataFrame:
    """Per quarter: active customers and how many of them buy again the next quarter."""
    quarters = silver.select("year", "quarter").distinct().withColumn("q", _quarter_index())
    active = (silver.filter(F.col("customer_id").isNotNull())
              .select("customer_id", _quarter_index().alias("q")).distinct())
    following = active.select("customer_id", (F.col("q") - 1).alias("q"), F.lit(1).alias("_again"))
    stats = (active.join(following, ["customer_id", "q"], "left")
             .groupBy("q").agg(F.count(F.lit(1)).alias("active_customers"),
                               F.count("_again").alias("retained_next")))
    return (quarters.join(stats, "q", "left")
            .select("year", "quarter",
                    F.coalesce("active_customers", F.lit(0)).cast("bigint").alias("active_customers"),
                    F.coalesce("retained_next", F.lit(0)).cast("bigint").alias("retained_next"))
            .withColumn("retention", F.try_divide(F.col("retained_next").cast("double"), F.col("active_customers")))
            .orderBy("year", "quarter"))


def customer_cohorts(silver: DataFrame) -> DataFrame:
    """Distinct customers of each first-purchase month active in each later month."""
    month_index = F.year("purchase_date") * 12 + F.month("purchase_date") - 1
    active = (silver.filter(F.col("customer_id").isNotNull())
              .select("customer_id", month_index.alias("m")).distinct())
    cohort = active.groupBy("customer_id").agg(F.min("m").alias("c"))
    return (active.join(cohort, "customer_id")
            .groupBy("c", (F.col("m") - F.col("c")).alias("months_since"))
            .agg(F.count(F.lit(1)).alias("customers"))
            .select((F.floor(F.col("c") / 12)).cast("int").alias("cohort_year"),
                    (F.col("c") % 12 + 1).cast("int").alias("cohort_month"),
                    F.col("months_since").cast("int"), "customers")
            .orderBy("cohort_year", "cohort_month", "months_since"))


def rfm_scores(silver: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value per customer, each scored 1..5 by quintile.

    A score is 1 + floor(5 (p - 1) / n) for the customer's position p among n
    customers; positions come from exact global sorts of the per-customer rows.
    """
    latest = silver.agg(F.max("purchase_date")).scalar()
    per_customer = (silver.filter(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.max("purchase_date").alias("_last"), F.count(F.lit(1)).alias("frequency"),
                         F.sum("line_total").alias("_monetary"))
                    .withColumn("recency_days", F.datediff(latest, F.col("_last")).cast("int")))
    # One row per customer, checkpointed so the count and the three sorts
    # below do not each clean silver again.
    checkpoint_root(silver.sparkSession)
    per_customer = per_customer.checkpoint(eager=True)
    n = per_customer.agg(F.count(F.lit(1))).scalar()
    scored = per_customer
    for col, score, descending in [("recency_days", "r_score", True), ("frequency", "f_score", False),
                                   ("_monetary", "m_score", False)]:
        key = F.col(col).desc() if descending else F.col(col).asc()
        scored = with_global_position(scored, [key, F.col("customer_id").asc()], "_p")
        scored = scored.withColumn(score, (F.floor(F.lit(5) * (F.col("_p") - 1) / n) + 1).cast("int")).drop("_p")
    return scored.select("customer_id", "recency_days", "frequency",
                         F.col("_monetary").cast("double").alias("monetary"), "r_score", "f_score", "m_score")
