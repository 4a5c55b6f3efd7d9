"""Versions of corrected sales, and the landed files between which each one held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VALUE_COLUMNS = [
    "purchase_date", "customer_id", "country", "branch", "product", "category",
    "units", "unit_price", "line_total", "channel", "payment_method",
]


def line_versions(valid: DataFrame) -> DataFrame:
    """One row per version of each transaction id over valid lines; lines without an id are left out.

    Of an id's lines in one file, the one that deduplication would keep counts.
    A version begins at the id's first file and at every later one that
    brings other values, also if they are those of an older version;
    ``valid_to`` is the file that began the next version, or null.

    Lines are dealt by id once and sorted once: the order that picks an id's
    line in each file is also that of its files.
    """
    known = valid.where(F.col("transaction_id").isNotNull()).repartition("transaction_id")
    in_file = Window.partitionBy("transaction_id", "source_file").orderBy(*(F.col(c).asc_nulls_last() for c in VALUE_COLUMNS))
    lines = known.withColumn("_pick", F.row_number().over(in_file)).where("_pick = 1")
    files = Window.partitionBy("transaction_id").orderBy("source_file")
    values = F.struct(*VALUE_COLUMNS)
    changed = (lines.withColumn("_before", F.lag(values).over(files))
               .where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(values)))
    return changed.select(
        "transaction_id", F.row_number().over(files).alias("version"), F.col("source_file").alias("valid_from"),
        F.lead("source_file").over(files).alias("valid_to"), *VALUE_COLUMNS)


def lines_as_of(versions: DataFrame, file: str) -> DataFrame:
    """The sales as they stood once ``file`` and all files before it had landed."""
    return versions.where((F.col("valid_from") <= file) & (F.col("valid_to").isNull() | (F.col("valid_to") > file)))
