"""Replay-safe table sinks for streaming results, built on ``foreachBatch``.

Each micro-batch is written to a folder named after its epoch with
``overwrite``, so a batch replayed after a failure replaces its own earlier
attempt instead of adding rows twice.

* complete mode: every epoch holds the whole result; readers take the latest
  complete one, and a running query removes its own older epochs.
* append mode: epochs hold disjoint final rows; readers take all of them.
* update mode: epochs hold changed rows; readers keep the latest row per key.
"""

from __future__ import annotations

import contextlib
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.sources.tables import complete_parts, remove_folder

EPOCH = "_epoch"
KEPT_EPOCHS = 10  # complete results that stay for readers who started on them


def _writer(path: str, mode: str, arrange: Callable[[DataFrame], DataFrame] | None,
            after: Callable[[DataFrame], None] | None, kept: int):
    """Writes each batch to its epoch's folder; in complete mode also removes what this run wrote ``kept`` epochs ago."""
    written = []

    def write(batch: DataFrame, epoch: int) -> None:
        spark, folder = batch.sparkSession, f"{path}/{EPOCH}={epoch}"
        table = arrange(batch) if arrange else batch
        table.write.mode("overwrite").parquet(folder)
        if after:
            after(spark.read.schema(table.schema).parquet(folder))
        written.append(folder)
        if mode == "complete" and len(written) > kept:
            remove_folder(spark, written.pop(0))

    return write


@contextlib.contextmanager
def state_partitions(spark: SparkSession, most: int) -> Iterator[None]:
    """Streams started inside keep their state in at most ``most`` partitions.

    Each trigger writes a file for every partition of the state, however few
    rows changed.  A restarted stream keeps the number in its checkpoint.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, min(int(before), most))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def start_table_stream(
    df: DataFrame,
    name: str,
    path: str,
    checkpoint: str,
    mode: str = "complete",
    trigger: dict | None = None,
    arrange: Callable[[DataFrame], DataFrame] | None = None,
    after: Callable[[DataFrame], None] | None = None,
    kept: int = KEPT_EPOCHS,
) -> StreamingQuery:
    """Start the named query ``name`` writing ``df`` to the table folder ``path``.

    ``trigger`` defaults to a 10 s processing-time trigger; pass
    ``{"availableNow": True}`` to process what is available and stop.
    ``arrange`` changes each batch before it is written, and ``after`` gets
    each batch as written.
    """
    writer = (df.writeStream.queryName(name).outputMode(mode)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_writer(path, mode, arrange, after, kept)))
    writer = writer.trigger(**(trigger or {"processingTime": "10 seconds"}))
    return writer.start()


def read_stream_table(spark: SparkSession, path: str, mode: str, keys: Sequence[str] = ()) -> DataFrame:
    """The current content of a table written by :func:`start_table_stream`."""
    if mode == "complete":
        latest = max(complete_parts(spark, path, EPOCH), default=0)
        return spark.read.parquet(f"{path}/{EPOCH}={latest}")
    stored = spark.read.parquet(path)
    if mode == "update":
        newest = Window.partitionBy(*keys).orderBy(F.col(EPOCH).desc())
        return (stored.withColumn("_newest", F.row_number().over(newest))
                .filter(F.col("_newest") == 1).drop("_newest", EPOCH))
    return stored.drop(EPOCH)


def wait_for_queries(spark: SparkSession, queries: Sequence[StreamingQuery], bounded: bool = False) -> None:
    """Block until any query stops, then stop the others; a failure is raised.

    With ``bounded`` input a query stops once it has read everything, and the
    others may finish theirs.
    """
    spark.streams.awaitAnyTermination()
    failed = [q for q in queries if not q.isActive and q.exception() is not None]
    if failed or not bounded:
        for q in queries:
            if q.isActive:
                q.stop()
    if failed:
        raise failed[0].exception()
    for q in queries:
        q.awaitTermination()
