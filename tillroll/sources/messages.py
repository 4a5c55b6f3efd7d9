"""Message logs: batch and streaming readers, and a message sink.

A message log has the columns (msg_partition, msg_offset, broker_ts,
payload).  Kafka's source gives (partition, offset, timestamp, value), which
:func:`from_kafka` renames; any other stored log (Parquet files, for one)
is read as it is.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType, TimestampType

MESSAGE_SCHEMA = StructType([
    StructField("msg_partition", IntegerType()),
    StructField("msg_offset", LongType()),
    StructField("broker_ts", TimestampType()),
    StructField("payload", BinaryType()),
])


def from_kafka(df: DataFrame) -> DataFrame:
    """Kafka source rows -> message-log columns."""
    return df.select(F.col("partition").alias("msg_partition"), F.col("offset").alias("msg_offset"),
                     F.col("timestamp").alias("broker_ts"), F.col("value").alias("payload"))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names one file, in any file system that Spark can read."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(hadoop_path) and files.getFileStatus(hadoop_path).isFile()


def read_message_stream(
    spark: SparkSession,
    source: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    **options: str,
) -> DataFrame:
    """A streaming DataFrame of messages, from the earliest available data.

    ``fmt="kafka"`` subscribes with ``options`` (``subscribe``,
    ``kafka.bootstrap.servers``) from the earliest offsets; otherwise
    ``source`` is a folder of log files, or one file.
    """
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").option("startingOffsets", "earliest").options(**options)
        return from_kafka(reader.load())
    reader = spark.readStream.format(fmt).schema(MESSAGE_SCHEMA).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, source):
        # a stream watches folders, so one file is its folder filtered to the file's name
        folder, name = posixpath.split(source.rstrip("/"))
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(source)


def write_messages(df: DataFrame, sink: str, fmt: str = "parquet", **options: str) -> None:
    """Publish one unkeyed message per row of ``df`` (a ``value`` text column).

    With ``fmt="kafka"`` the rows go to the topic named in ``options``; other
    formats append (key, value) rows to the folder ``sink``.
    """
    out = df.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
    if fmt == "kafka":
        out.write.format("kafka").options(**options).save()
    else:
        out.write.format(fmt).mode("append").options(**options).save(sink)


def read_published(spark: SparkSession, sink: str, fmt: str = "parquet") -> DataFrame:
    """The messages stored in a file sink, values as text."""
    return spark.read.format(fmt).load(sink).select(F.col("value").cast("string").alias("value"))
