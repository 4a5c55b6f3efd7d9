"""Names in sales brought to the spelling that lookup tables list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.context import checkpoint_root
from tillroll.functions.unicode import spelling_key


def other_spellings(df: DataFrame, listed: dict[str, DataFrame]) -> DataFrame:
    """Values in ``df`` that are written otherwise than listed: rows of column, value and listed.

    The key of a spelling is computed once for each distinct value, not for
    each row.  ``listed`` gives, for each column, a table with a column of the
    same name; of several listed spellings with one key the smallest counts.
    """
    values = df.select(F.explode(F.array(*(
        F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in listed))).alias("v")).select("v.*")
    keyed = values.where("value IS NOT NULL").distinct().withColumn("key", spelling_key(F.col("value")))
    names = None
    for column, table in listed.items():
        part = table.select(F.lit(column).alias("column"), F.col(column).alias("listed"))
        names = part if names is None else names.union(part)
    best = names.withColumn("key", spelling_key(F.col("listed"))).groupBy("column", "key").agg(F.min("listed").alias("listed"))
    return keyed.join(best, ["column", "key"]).where("value <> listed").select("column", "value", "listed")


def conform(df: DataFrame, listed: dict[str, DataFrame], values: DataFrame | None = None) -> DataFrame:
    """``df`` with each column of ``listed`` in its listed spelling; values that match none, and nulls, stay.

    Only values written otherwise than listed are looked up.  They are found
    once and written to the checkpoint folder; Spark broadcasts them if they
    are few, and else joins by value, splitting frequent ones.  Where ``df`` is
    costly to compute, ``values`` may give a cheaper table that holds all its values.
    """
    checkpoint_root(df.sparkSession)
    spellings = other_spellings(df if values is None else values, listed).checkpoint()
    for column in listed:
        wanted = spellings.where(F.col("column") == column).select(F.col("value").alias("_value"), F.col("listed").alias("_listed"))
        df = (df.join(wanted, F.col(column) == F.col("_value"), "left")
              .withColumn(column, F.coalesce("_listed", column)).drop("_value", "_listed"))
    return df
