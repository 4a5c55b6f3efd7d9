"""Where jobs write their tables, checkpoints and exports.

On a cluster the shared folder is the one named by ``spark.checkpoint.dir``
(or a folder set with ``SparkContext.setCheckpointDir``); every job writes
below it.  ``tillroll.output.dir`` overrides it for published tables.  A
local session without either gets a fresh local folder, registered as the
checkpoint dir; on a cluster that is an error, as executors could not share it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "tillroll.output.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting a fresh local one only if none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="tillroll-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Root folder for tables written by jobs."""
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    return checkpoint_root(spark).rstrip("/") + "/tillroll"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of the job ``name``."""
    return f"{output_root(spark)}/{name}/{uuid.uuid4().hex}"


def published_dir(spark: SparkSession) -> str:
    """The fixed folder of the published layers, whose tables each run replaces."""
    return f"{output_root(spark)}/published"
