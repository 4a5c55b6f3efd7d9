"""Silver kept up to date file by file, rewriting only the id ranges that new lines belong to.

Layout below a root folder::

    {root}/silver/id_range=<r>/slot=<0|1>   clean lines of one range of transaction ids
    {root}/ranges/version=<n>               ranges that merge n wrote, and the slot of each
    {root}/applied/version=<n>              landed files that merge n applied

A merge writes each range it changes into the slot that is not in force, then
the slots, then the applied files.  Only that last write puts the new slots in
force: a run that fails before leaves silver as it was, and the next one
writes the unfinished merge anew.  A range never takes more than two slots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.context import fresh_dir
from tillroll.operators.cleaning import clean_sales, deduplicate, valid_lines, with_calendar
from tillroll.schemas import RAW_LINE_SCHEMA, SILVER_COLUMNS
from tillroll.sources.tables import path_exists, read_input, read_table, write_table

IDS_PER_RANGE = 1_000_000
NO_ID = -(2**62)  # the range of lines without an id, which no id can reach


def id_range(ids_per_range: int) -> Column:
    """The range that a line's transaction id falls in."""
    return F.coalesce(F.floor(F.col("transaction_id") / F.lit(ids_per_range)), F.lit(NO_ID)).alias("id_range")


def applied_version(spark: SparkSession, root: str) -> int:
    """The last merge whose files are recorded below ``root``; 0 before the first."""
    if not path_exists(spark, f"{root}/applied"):
        return 0
    return read_table(spark, f"{root}/applied").agg(F.max("version")).first()[0] or 0


def slots_in_force(spark: SparkSession, root: str, version: int) -> dict[int, int]:
    """The slot that holds each id range after merge ``version``: one entry for each range, not for each line."""
    if not version:
        return {}
    written = read_table(spark, f"{root}/ranges").where(F.col("version") <= version)
    latest = written.groupBy("id_range").agg(F.max_by("slot", "version").alias("slot"))
    return {r["id_range"]: r["slot"] for r in latest.collect()}


def stored_ranges(spark: SparkSession, root: str, slots: dict[int, int]) -> DataFrame:
    """The stored lines of the ranges in ``slots``; the scan opens no other folder."""
    in_slot = {slot: [r for r, s in slots.items() if s == slot] for slot in (0, 1)}
    wanted = F.lit(False)
    for slot, ranges in in_slot.items():
        wanted = wanted | ((F.col("slot") == slot) & F.col("id_range").isin(ranges))
    return read_table(spark, f"{root}/silver").where(wanted)


def read_silver(spark: SparkSession, root: str) -> DataFrame:
    """Silver as the last complete merge left it."""
    slots = slots_in_force(spark, root, applied_version(spark, root))
    if not slots:
        return clean_sales(spark.createDataFrame([], RAW_LINE_SCHEMA))
    return stored_ranges(spark, root, slots).select(*SILVER_COLUMNS)


def merge_landed(spark: SparkSession, landed: DataFrame, root: str, ids_per_range: int = IDS_PER_RANGE) -> int:
    """Merge landed lines into the silver table below ``root``; returns the number of the last merge.

    Files applied before are skipped, and without other files nothing is
    written.  Valid new lines and the stored lines of their id ranges are
    deduplicated together by the silver rule (latest file wins), so a valid
    line from a later file replaces the stored one and an invalid line changes
    nothing.  ``ids_per_range`` must stay the same for a root.
    """
    version = applied_version(spark, root)
    if version:
        applied = read_table(spark, f"{root}/applied").select(F.col("source_file").alias("_applied"))
        landed = landed.join(applied, F.col("source_file").eqNullSafe(F.col("_applied")), "left_anti")
        if landed.isEmpty():
            return version
    new = with_calendar(valid_lines(landed)).select(*SILVER_COLUMNS)
    slots = slots_in_force(spark, root, version)
    touched = [r[0] for r in new.select(id_range(ids_per_range)).distinct().collect()]
    held = {r: slots[r] for r in touched if r in slots}
    merged = new.unionByName(stored_ranges(spark, root, held).select(*SILVER_COLUMNS)) if held else new
    free = spark.createDataFrame([(r, 1 - slots.get(r, 1)) for r in touched], "id_range bigint, slot int")
    if touched:
        ranged = deduplicate(merged).select(*SILVER_COLUMNS, id_range(ids_per_range)).join(free, "id_range")
        # one range per file where it fits, several files where it does not
        writer = ranged.hint("rebalance", "id_range").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("id_range", "slot").parquet(f"{root}/silver")
    write_table(free.coalesce(1), f"{root}/ranges/version={version + 1}")
    write_table(landed.select("source_file").distinct(), f"{root}/applied/version={version + 1}")
    return version + 1


def incremental_silver_merge(spark: SparkSession, data_dir: str, root: str | None = None,
                             runs: int = 4, ids_per_range: int = IDS_PER_RANGE) -> DataFrame:
    """Merge the landed files into silver in ascending order, in ``runs`` batches of arrival months.

    Batches are half-open ranges of file paths, which the scan can push down;
    lines without a path belong to the first.  Given the ``root`` of an earlier
    run, only files that it has not applied are merged.  Returns the final silver.
    """
    root = root or fresh_dir(spark, "incremental_silver")
    raw, path = read_input(spark, data_dir, "pos_lines"), F.col("source_file")
    months = raw.select(F.substring(path, 1, len("landing/YYYY-MM")).alias("month")).where("month IS NOT NULL").distinct()
    starts = [r[0] for r in months.orderBy("month").collect()]
    edges = starts[::max(1, -(-len(starts) // runs))][1:]
    for low, high in zip([None, *edges], [*edges, None], strict=True):
        batch = raw if low is None else raw.filter(path >= low)
        if high is not None:
            batch = batch.filter((path < high) | path.isNull() if low is None else path < high)
        merge_landed(spark, batch, root, ids_per_range)
    return read_silver(spark, root)
