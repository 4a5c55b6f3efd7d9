"""Table scans and writes by path.

The format is a parameter: Parquet by default, any installed format (Delta,
for one) by name.  Writes replace earlier content, so reruns are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DEFAULT_FORMAT = "parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table stored as ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_table(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Latest content of the table stored at ``path``."""
    return spark.read.format(fmt).load(path)


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = DEFAULT_FORMAT,
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
) -> None:
    """Write ``df`` to ``path``, replacing earlier content by default."""
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def append_with_new_columns(spark: SparkSession, df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT) -> None:
    """Append ``df`` to the table at ``path``, letting the table's schema grow.

    Delta merges the schema itself (``mergeSchema``); for Parquet the parts
    simply carry their own schemas and readers merge them (see
    :func:`read_merged`).
    """
    writer = df.write.format(fmt).mode("append")
    if fmt == "delta":
        writer = writer.option("mergeSchema", "true")
    writer.save(path)


def read_merged(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Read a table whose files carry different, compatible schemas."""
    reader = spark.read.format(fmt)
    if fmt == "parquet":
        reader = reader.option("mergeSchema", "true")
    return reader.load(path)


def _file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, in any store that Spark can read, and the path in its terms."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at ``path``."""
    files, hadoop_path = _file_system(spark, path)
    return files.exists(hadoop_path)


def complete_parts(spark: SparkSession, path: str, column: str) -> list[int]:
    """The numbers n of the folders ``{path}/{column}=<n>`` whose write has ended."""
    files, pattern = _file_system(spark, f"{path}/{column}=*/_SUCCESS")
    return [int(found.getPath().getParent().getName().partition("=")[2]) for found in files.globStatus(pattern)]


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself has written in this run."""
    files, hadoop_path = _file_system(spark, path)
    files.delete(hadoop_path, True)
