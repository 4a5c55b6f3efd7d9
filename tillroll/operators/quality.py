"""Data-quality reports over raw landed lines."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cleaning import is_valid_line


def layer_counts(typed_std: DataFrame) -> DataFrame:
    """Rows at each cleaning stage, from one scan and one aggregation.

    ``typed_std`` is the standardised, typed lines.  Silver holds one row per
    distinct transaction id among valid lines, NULL ids counting as one id,
    so its size is an exact distinct count: no deduplication shuffle of full
    rows is needed to know it.
    """
    valid = is_valid_line()
    counts = typed_std.agg(
        F.count(F.lit(1)).alias("bronze"),
        F.count(F.when(valid, 1)).alias("valid"),
        F.count_distinct(F.when(valid, F.col("transaction_id"))).alias("_ids"),
        F.max(F.when(valid & F.col("transaction_id").isNull(), 1).otherwise(0)).alias("_null_id"),
    ).withColumn("silver", F.col("_ids") + F.coalesce(F.col("_null_id"), F.lit(0)))
    return counts.select(F.expr(
        "stack(5, 'bronze', bronze, 'valid', valid, 'rejected', bronze - valid, "
        "'duplicates_removed', valid - silver, 'silver', silver) AS (stage, rows)"
    )).select("stage", F.col("rows").cast("bigint"))


def duplicate_conflicts(raw: DataFrame) -> DataFrame:
    """Transaction ids delivered with two or more differing contents.

    A version is a distinct combination of all columns but the id and the
    file, NULLs equal.  Versions are told apart by their SHA-256, so that the
    shuffle need not carry whole lines.  Distinct counts aggregate partially per
    (id, version) before it, so a hot id does not gather its rows in one task.
    """
    texts = [F.col(c).cast("string") for c in raw.columns if c not in ("transaction_id", "source_file")]
    # each text behind its length, so that no two versions give the same bytes
    content = F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))
    return (raw.filter(F.col("transaction_id").isNotNull())
            .groupBy("transaction_id")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.count_distinct(F.unhex(F.sha2(content.cast("binary"), 256))).alias("versions"),
                 F.count_distinct("source_file").alias("files"))
            .filter(F.col("versions") >= 2))


def column_profile(raw: DataFrame, id_columns: tuple[str, ...] = ("transaction_id", "customer_id")) -> DataFrame:
    """Per column: non-null and null rows, blank texts, distinct values, longest text.

    Each column is counted per distinct value on its own, so a task holds the
    values of one column only, and ids as numbers.  Stored by column, the
    table is still read once.
    """
    text = F.col("value").cast("string")

    def profile(name: str, kind: str) -> DataFrame:
        value = F.col(name) if kind == "bigint" else F.col(name).cast("string")
        blank = F.lit(0) if name in id_columns else F.coalesce(F.sum(F.when(text.rlike(r"^\s*$"), F.col("n"))), F.lit(0))
        longest = F.lit(None) if name in id_columns else F.max(F.char_length(text))
        # without keys an aggregation has a row, also without lines
        return raw.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("n")).agg(
            F.lit(name).alias("column_name"),
            F.coalesce(F.sum(F.when(text.isNotNull(), F.col("n"))), F.lit(0)).alias("non_null"),
            F.coalesce(F.sum(F.when(text.isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
            blank.cast("bigint").alias("blank"), F.count("value").alias("distinct_values"), longest.cast("int").alias("max_length"))

    order = F.array_position(F.array(*[F.lit(c) for c in raw.columns]), F.col("column_name"))
    return functools.reduce(DataFrame.unionByName, [profile(*column) for column in raw.dtypes]).orderBy(order)
