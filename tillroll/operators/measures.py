"""Shared measures, defined once for batch marts and streaming windows.

Sums of money stay exact decimals inside the plan; they become DOUBLE only in
the final projection (:func:`finish`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.money import mean_to_cents, mean_units


def transactions() -> Column:
    """Rows with a non-NULL transaction id (not rows, not distinct ids)."""
    return F.count("transaction_id").alias("transactions")


def revenue_sum(col: str = "line_total") -> Column:
    """Exact decimal sum of line totals; NULL when there are none."""
    return F.sum(col).alias("_revenue")


def units_sold() -> Column:
    """Sum of units as BIGINT."""
    return F.sum(F.col("units").cast("bigint")).alias("units_sold")


def distinct_count(col: str, alias: str) -> Column:
    """Exact number of distinct non-NULL values of ``col``."""
    return F.count_distinct(col).alias(alias)


def revenue() -> Column:
    """Final revenue column (DOUBLE) from the decimal ``_revenue``."""
    return F.col("_revenue").cast("double").alias("revenue")


def avg_ticket_per_row(rows_col: str = "_rows") -> Column:
    """Revenue divided by the group's rows, rounded half-up to cents."""
    return mean_to_cents(F.col("_revenue"), F.col(rows_col)).alias("avg_ticket")


def avg_units(sum_col: str = "_units_sum", count_col: str = "_units_n") -> Column:
    """Mean units, rounded half-up to 2 decimals."""
    return mean_units(F.col(sum_col), F.col(count_col)).alias("avg_units")


def row_count() -> Column:
    return F.count(F.lit(1)).alias("_rows")


def units_parts() -> list[Column]:
    """Pieces of an exact mean of units: sum and count of non-NULL units."""
    return [F.sum(F.col("units").cast("bigint")).alias("_units_sum"), F.count("units").alias("_units_n")]
