"""Exact 1-based positions in a total order, without a one-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned by a global sort, each partition
numbers its own rows, and a tiny table of per-partition offsets (one row per
partition, so its size is bounded by the partition count) is broadcast back.
The sorted rows are checkpointed first so both passes see the same layout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.context import checkpoint_root


def with_global_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """``df`` plus a column ``name`` holding each row's 1-based position in ``order``.

    ``order`` must be a total order (end it with a unique key) for the
    positions to be deterministic.
    """
    checkpoint_root(df.sparkSession)
    numbered = (df.orderBy(*order)
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_seq", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_base"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (numbered.join(F.broadcast(offsets.select("_part", "_base", "_offset")), "_part")
            .withColumn(name, F.col("_offset") + (F.col("_seq") - F.col("_base")) + 1)
            .drop("_part", "_seq", "_base", "_offset"))
