"""Gold marts and other aggregate reports over silver, and a check of marts against each other.

Every mart is one hash aggregation (partial aggregation before the shuffle, so
a hot group costs one row per input partition), followed by a sort of the
small result.  Ties in sorts are broken by the group keys, ascending, NULLs
last, so every result has one fixed order.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators import measures as M

TOP_PRODUCTS_K = 10


def _by_revenue(*keys: str) -> list[Column]:
    return [F.col("_revenue").desc_nulls_last()] + [F.col(k).asc_nulls_last() for k in keys]


def global_kpis(silver: DataFrame) -> DataFrame:
    """One row over all of silver, even when it is empty."""
    return silver.agg(
        M.transactions(), M.revenue_sum(), M.row_count(), *M.units_parts(),
        M.distinct_count("customer_id", "unique_customers"),
        M.distinct_count("product", "distinct_products"),
        M.distinct_count("branch", "active_branches"),
    ).select(
        "transactions", M.revenue(), M.avg_ticket_per_row(), M.avg_units(),
        "unique_customers", "distinct_products", "active_branches",
    )


def sales_by_category(silver: DataFrame) -> DataFrame:
    return (silver.groupBy("category")
            .agg(M.transactions(), M.units_sold(), M.revenue_sum(), M.row_count())
            .orderBy(*_by_revenue("category"))
            .select("category", "transactions", "units_sold", M.revenue(), M.avg_ticket_per_row()))


def sales_by_country(silver: DataFrame) -> DataFrame:
    return (silver.groupBy("country")
            .agg(M.transactions(), M.revenue_sum(), M.distinct_count("customer_id", "unique_customers"))
            .orderBy(*_by_revenue("country"))
            .select("country", "transactions", M.revenue(), "unique_customers"))


def sales_by_quarter(silver: DataFrame) -> DataFrame:
    return (silver.groupBy("year", "quarter")
            .agg(M.transactions(), M.revenue_sum())
            .orderBy(F.col("year").asc_nulls_last(), F.col("quarter").asc_nulls_last())
            .select("year", "quarter", "transactions", M.revenue()))


def top_products(silver: DataFrame, k: int = TOP_PRODUCTS_K) -> DataFrame:
    """The k (product, category) groups with the highest revenue; the sort sits next to
    the limit so Spark plans a top-k (TakeOrderedAndProject), not a full sort."""
    return (silver.groupBy("product", "category")
            .agg(M.units_sold(), M.revenue_sum())
            .orderBy(*_by_revenue("product", "category"))
            .limit(k)
            .select("product", "category", "units_sold", M.revenue()))


def sales_by_channel(silver: DataFrame) -> DataFrame:
    return (silver.groupBy("channel")
            .agg(M.transactions(), M.revenue_sum(), *M.units_parts())
            .orderBy(*_by_revenue("channel"))
            .select("channel", "transactions", M.revenue(), M.avg_units()))


def channel_share(silver: DataFrame) -> DataFrame:
    """Each channel's share of total revenue (unrounded)."""
    groups = silver.groupBy("channel").agg(M.revenue_sum())
    total = silver.agg(F.sum("line_total")).scalar()
    return (groups
            .withColumn("revenue_share", F.try_divide(F.col("_revenue").cast("double"), total.cast("double")))
            .orderBy(*_by_revenue("channel"))
            .select("channel", M.revenue(), "revenue_share"))


def sales_by_month(silver: DataFrame) -> DataFrame:
    return (silver.groupBy("year", "month")
            .agg(M.transactions(), M.units_sold(), M.revenue_sum(),
                 M.distinct_count("customer_id", "unique_customers"))
            .orderBy(F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last())
            .select("year", "month", "transactions", "units_sold", M.revenue(), "unique_customers"))


def sales_by_branch(silver: DataFrame) -> DataFrame:
    return (silver.groupBy("branch")
            .agg(M.transactions(), M.revenue_sum(), M.row_count(),
                 M.distinct_count("customer_id", "unique_customers"))
            .orderBy(*_by_revenue("branch"))
            .select("branch", "transactions", M.revenue(), M.avg_ticket_per_row(), "unique_customers"))


def sales_by_payment_method(silver: DataFrame) -> DataFrame:
    return (silver.groupBy("payment_method")
            .agg(M.transactions(), M.revenue_sum(), M.row_count())
            .orderBy(*_by_revenue("payment_method"))
            .select("payment_method", "transactions", M.revenue(), M.avg_ticket_per_row()))


# Payment methods with their own revenue column, as they are written on
# silver lines (exact, case-sensitive), and the column each one fills.
PAYMENT_METHOD_COLUMNS = [
    ("Contado", "cash_revenue"),
    ("Tarjeta de Débito", "debit_revenue"),
    ("Tarjeta de Crédito", "credit_revenue"),
    ("Billetera Digital", "wallet_revenue"),
    ("Vale de Despensa", "voucher_revenue"),
]


def payment_mix_by_country(silver: DataFrame) -> DataFrame:
    """Revenue per country split into one column per payment method, plus the rest."""
    known = [m for m, _ in PAYMENT_METHOD_COLUMNS]
    sums = []
    for method, name in PAYMENT_METHOD_COLUMNS:
        amount = F.when(F.col("payment_method") == method, F.col("line_total"))
        sums.append(F.coalesce(F.sum(amount), F.lit(0)).cast("double").alias(name))
    other = F.when(F.col("payment_method").isNull() | ~F.col("payment_method").isin(known), F.col("line_total"))
    sums.append(F.coalesce(F.sum(other), F.lit(0)).cast("double").alias("other_revenue"))
    return silver.groupBy("country").agg(*sums).orderBy(F.col("country").asc_nulls_last())


def country_category_rollup(silver: DataFrame) -> DataFrame:
    """(country, category) totals with country subtotals and a grand total.

    ``rollup`` expands each row into its three grouping levels before the
    partial aggregation; ``grouping_id`` tells a subtotal from a NULL value.
    """
    rolled = silver.rollup("country", "category").agg(M.transactions(), M.revenue_sum(), F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    levels = rolled.select("country", "category", level.alias("level"), "transactions", M.revenue())
    # without sales there is nothing to roll up; an empty total keeps the grand total's row
    nothing = silver.sparkSession.createDataFrame([(None, None, 2, 0, None)], levels.schema)
    return (levels.unionByName(nothing).groupBy("country", "category", "level")
            .agg(F.max("transactions").alias("transactions"), F.max("revenue").alias("revenue"))
            .orderBy("level", F.col("country").asc_nulls_last(), F.col("category").asc_nulls_last()))


def category_product_share(silver: DataFrame) -> DataFrame:
    """Each product's revenue share and rank within its category.

    The window runs over the aggregated (category, product) groups, so its
    partitions hold one row per product, not one per sale.
    """
    groups = silver.groupBy("category", "product").agg(M.revenue_sum())
    in_category = Window.partitionBy("category")
    ranked = Window.partitionBy("category").orderBy(F.col("_revenue").desc_nulls_last(),
                                                    F.col("product").asc_nulls_last())
    return (groups
            .withColumn("share_of_category",
                        F.try_divide(F.col("_revenue").cast("double"), F.sum("_revenue").over(in_category).cast("double")))
            .withColumn("rank_in_category", F.row_number().over(ranked))
            .select("category", "product", M.revenue(), "share_of_category", "rank_in_category"))


def top_products_per_country(silver: DataFrame, k: int = 3) -> DataFrame:
    """The k highest-revenue products in each country, ranked 1..k."""
    groups = silver.groupBy("country", "product").agg(M.revenue_sum(), M.units_sold())
    ranked = Window.partitionBy("country").orderBy(F.col("_revenue").desc_nulls_last(),
                                                   F.col("product").asc_nulls_last())
    return (groups.withColumn("rank", F.row_number().over(ranked))
            .filter(F.col("rank") <= k)
            .select("country", "rank", "product", M.revenue(), "units_sold"))


def late_arrivals_by_quarter(silver: DataFrame) -> DataFrame:
    """Per purchase quarter: lines, lines landed after the quarter ended, their revenue,
    and the largest arrival lag in days.  The arrival date is the date in the
    landed file's path (``landing/YYYY-MM-DD/...``)."""
    arrival = F.regexp_extract("source_file", r"(\d{4}-\d{2}-\d{2})", 1).try_cast("date")
    quarter_end = F.last_day(F.add_months(F.trunc("purchase_date", "quarter"), 2))
    late = arrival > quarter_end
    return (silver.withColumn("_arrival", arrival)
            .groupBy("year", "quarter")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(late, 1)).alias("late_lines"),
                 F.coalesce(F.sum(F.when(late, F.col("line_total"))), F.lit(0)).cast("double").alias("late_revenue"),
                 F.max(F.datediff("_arrival", "purchase_date")).cast("int").alias("max_lag_days"))
            .orderBy(F.col("year").asc_nulls_last(), F.col("quarter").asc_nulls_last()))


def reconcile(marts: dict[str, DataFrame]) -> DataFrame:
    """Per mart: rows, revenue, its difference from the overall revenue in ``global_kpis``, and whether the two agree.

    Revenue is summed exactly to cents.  ``top_products`` holds only some
    products, so there a smaller sum agrees as well.  Two sums without any
    revenue agree; one without and one with do not.
    """
    cents = F.col("revenue").cast("decimal(28,2)")
    sums = functools.reduce(DataFrame.unionByName, [
        df.agg(F.lit(name).alias("mart"), F.count(F.lit(1)).alias("rows"), F.sum(cents).alias("_revenue"))
        for name, df in marts.items()])
    overall = marts["global_kpis"].agg(F.sum(cents).alias("_overall"))
    gap = F.col("_revenue") - F.col("_overall")
    equal = F.when(F.col("mart") == "top_products", gap <= 0).otherwise(gap == 0)
    neither = F.col("_revenue").isNull() & F.col("_overall").isNull()
    # one row on the right, so every sum meets exactly one
    return sums.join(F.broadcast(overall), F.lit(True)).select(
        "mart", "rows", M.revenue(), gap.cast("double").alias("revenue_gap"), (neither | F.coalesce(equal, F.lit(False))).alias("agrees"))
