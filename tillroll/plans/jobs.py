"""Batch jobs that publish tables: bronze, silver, gold, and their helpers.

Layout below a root folder::

    {root}/bronze            raw lines, unchanged
    {root}/silver            clean lines, one per transaction id
    {root}/gold/{mart}       six mart tables
    {root}/export/{mart}     one header CSV file per mart

Every write replaces the earlier content, so rerunning a job on the same
input yields the same tables.  Row counts are taken with ``observe`` during
the write, not by scanning the result again.
"""

from __future__ import annotations

import functools
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.context import fresh_dir, published_dir
from tillroll.operators import marts
from tillroll.operators.cleaning import clean_sales, valid_lines
from tillroll.operators.history import line_versions
from tillroll.schemas import RAW_LINE_COLUMNS, RAW_LINE_SCHEMA, SILVER_COLUMNS
from tillroll.sources.csv_files import export_single_csv, read_csv, write_csv
from tillroll.sources.tables import (
    DEFAULT_FORMAT,
    append_with_new_columns,
    read_input,
    read_merged,
    read_table,
    write_table,
)

log = logging.getLogger(__name__)

MART_BUILDERS = {
    "global_kpis": marts.global_kpis,
    "sales_by_category": marts.sales_by_category,
    "sales_by_country": marts.sales_by_country,
    "sales_by_quarter": marts.sales_by_quarter,
    "top_products": marts.top_products,
    "sales_by_channel": marts.sales_by_channel,
}


def write_counted(df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT, name: str = "rows") -> int:
    """Write ``df`` (replacing ``path``) and return the number of rows written."""
    obs = Observation(name)
    write_table(df.observe(obs, F.count(F.lit(1)).alias("rows")), path, fmt)
    return int(obs.get["rows"])


# -- steps -------------------------------------------------------------------

def ingest_bronze(raw: DataFrame, bronze_path: str, fmt: str = DEFAULT_FORMAT) -> int:
    """Land every raw line unchanged; returns the landed row count."""
    rows = write_counted(raw, bronze_path, fmt, "bronze")
    log.info("bronze: %d rows landed in %s", rows, bronze_path)
    return rows


def build_silver(spark: SparkSession, bronze_path: str, silver_path: str, fmt: str = DEFAULT_FORMAT) -> int:
    """Clean bronze into silver; returns the silver row count."""
    rows = write_counted(clean_sales(read_table(spark, bronze_path, fmt)), silver_path, fmt, "silver")
    log.info("silver: %d rows in %s", rows, silver_path)
    return rows


def build_gold(spark: SparkSession, silver_path: str, gold_root: str, export_root: str,
               fmt: str = DEFAULT_FORMAT) -> dict[str, int]:
    """Build and publish the six marts from the silver table at ``silver_path``; returns the rows of each."""
    return publish_marts(read_table(spark, silver_path, fmt), gold_root, export_root, fmt)


def publish_marts(silver: DataFrame, gold_root: str, export_root: str, fmt: str = DEFAULT_FORMAT) -> dict[str, int]:
    """Write each mart over ``silver`` as a table and export it as one CSV file.

    The CSV copy is made from the written table, so each mart is computed once.
    """
    spark, counts = silver.sparkSession, {}
    for name, build in MART_BUILDERS.items():
        table = f"{gold_root}/{name}"
        counts[name] = write_counted(build(silver), table, fmt, name)
        export_single_csv(read_table(spark, table, fmt), f"{export_root}/{name}")
        log.info("gold: %s has %d rows", name, counts[name])
    return counts


def refresh(spark: SparkSession, raw: DataFrame, root: str, fmt: str = DEFAULT_FORMAT) -> list[tuple[str, int]]:
    """Bronze, then silver, then gold on one session; an exception stops the run
    at the failing step, before any later step writes."""
    bronze = ingest_bronze(raw, f"{root}/bronze", fmt)
    silver = build_silver(spark, f"{root}/bronze", f"{root}/silver", fmt)
    gold = build_gold(spark, f"{root}/silver", f"{root}/gold", f"{root}/export", fmt)
    return [("bronze", bronze), ("silver", silver), ("gold", sum(gold.values()))]


def read_marts(spark: SparkSession, gold_root: str, fmt: str = DEFAULT_FORMAT) -> dict[str, DataFrame]:
    """Load each published mart."""
    return {name: read_table(spark, f"{gold_root}/{name}", fmt) for name in MART_BUILDERS}


def preview_marts(spark: SparkSession, gold_root: str, n: int = 20, fmt: str = DEFAULT_FORMAT) -> None:
    """Show up to ``n`` untruncated rows of each published mart, for a person to check."""
    for name, df in read_marts(spark, gold_root, fmt).items():
        print(f"== {name}")
        df.show(n, truncate=False)


def refresh_from_csv(spark: SparkSession, landed: str, root: str | None = None, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Bronze, silver and the marts from the landed header CSV files in the folder ``landed``; returns silver as written.

    How lines are spread over files does not matter, and a second run on the
    same files gives the same tables.
    """
    root = root or published_dir(spark)
    refresh(spark, read_csv(spark, landed, RAW_LINE_SCHEMA), root, fmt)
    return read_table(spark, f"{root}/silver", fmt).select(*SILVER_COLUMNS)


def mart_reconciliation(spark: SparkSession, gold_root: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Whether the marts published below ``gold_root`` agree with each other, one row per mart; none is computed anew."""
    return marts.reconcile(read_marts(spark, gold_root, fmt))


def mart_readback(spark: SparkSession, gold_root: str, n: int = 20, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Show the first ``n`` rows of each published mart and return them as (mart, row), the row as JSON."""
    preview_marts(spark, gold_root, n, fmt)
    return union_all([df.limit(n).select(F.lit(name).alias("mart"), F.to_json(F.struct(*df.columns)).alias("row"))
                      for name, df in read_marts(spark, gold_root, fmt).items()])


def union_all(parts: list[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, parts)


# -- runnable jobs over a data folder ------------------------------------------

def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "pos_lines")


def bronze_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Land pos_lines as bronze; one row with rows_landed and files_landed."""
    root = root or published_dir(spark)
    rows = ingest_bronze(_raw(spark, data_dir), f"{root}/bronze")
    files = read_table(spark, f"{root}/bronze").agg(F.count_distinct("source_file")).scalar()
    return read_table(spark, f"{root}/bronze").agg(F.lit(rows).cast("bigint").alias("rows_landed"),
                                                    files.cast("bigint").alias("files_landed"))


def silver_clean(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Clean pos_lines into the silver table and return it as written."""
    root = root or published_dir(spark)
    write_counted(clean_sales(_raw(spark, data_dir)), f"{root}/silver")
    return read_table(spark, f"{root}/silver").select(*SILVER_COLUMNS)


def gold_build(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Build and publish the six marts; one row per mart with its row count."""
    root = root or published_dir(spark)
    write_counted(clean_sales(_raw(spark, data_dir)), f"{root}/silver")
    counts = build_gold(spark, f"{root}/silver", f"{root}/gold", f"{root}/export")
    return spark.createDataFrame(list(counts.items()), "mart string, rows bigint")


def full_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Bronze, silver and gold in one application; rows written per layer."""
    root = root or published_dir(spark)
    return spark.createDataFrame(refresh(spark, _raw(spark, data_dir), root), "layer string, rows bigint")


def mart_csv_export(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Export every mart as one header CSV file; per mart: data files, header, data rows."""
    root = root or published_dir(spark)
    gold_build(spark, data_dir, root)
    parts = []
    for name in MART_BUILDERS:
        files = (spark.read.option("wholetext", "true").text(f"{root}/export/{name}")
                 .select(F.input_file_name().alias("_file"), F.col("value")))
        header = F.substring_index(F.col("value"), "\n", 1)
        rows = read_csv(spark, f"{root}/export/{name}",
                        read_table(spark, f"{root}/gold/{name}").schema).count()
        parts.append(files.agg(F.lit(name).alias("mart"), F.count_distinct("_file").alias("data_files"),
                               F.first(header).alias("header"), F.lit(rows).cast("bigint").alias("rows")))
    return union_all(parts)


def raw_csv_roundtrip(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write pos_lines as header CSV files and read them back with the declared schema."""
    folder = folder or fresh_dir(spark, "raw_csv")
    write_csv(_raw(spark, data_dir).select(*RAW_LINE_COLUMNS), folder)
    return read_csv(spark, folder, RAW_LINE_SCHEMA)


def sales_line_history(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write every version of each sale, with the files between which it held, as a table and return it."""
    path = path or fresh_dir(spark, "sales_line_history")
    write_table(line_versions(valid_lines(_raw(spark, data_dir))), path)
    return read_table(spark, path)


def schema_merge_write(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write silver rows outside 2024 without month and source_file, append the 2024
    rows with every column, and read the widened table back."""
    path, cleaned = path or fresh_dir(spark, "schema_merge"), fresh_dir(spark, "schema_merge_silver")
    write_table(clean_sales(_raw(spark, data_dir)), cleaned)  # both writes below read it
    silver = read_table(spark, cleaned)
    narrow = [c for c in SILVER_COLUMNS if c not in ("month", "source_file")]
    write_table(silver.filter(~F.coalesce(F.col("year") == 2024, F.lit(False))).select(*narrow), path)
    append_with_new_columns(spark, silver.filter(F.col("year") == 2024).select(*SILVER_COLUMNS), path)
    return read_merged(spark, path).select(*SILVER_COLUMNS)
