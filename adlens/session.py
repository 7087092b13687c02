"""Session settings and the shared work folder.

Written stages and lineage cuts go under the folder the cluster names in
``spark.checkpoint.dir``; nothing is written to a machine-local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (runtime join choice, skew
# splitting, partition coalescing), UTC wall-clock semantics and Arrow batches.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


# Keep the memory of a task apart from how many events one user or ad has. Joins hash the partitions of a dimension instead of
# sorting the events that meet them, and partitioned writes keep a file open for each value instead of sorting by it.
STEADY_MEMORY_CONF = {
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}


# The JVM never compiles a method above this size. Spark splits the code of long expressions only if it may not build larger ones.
LARGEST_METHOD = ("spark.sql.codegen.hugeMethodLimit", "65535", "8000")


def keep_memory_steady(spark: SparkSession) -> None:
    """Set ``STEADY_MEMORY_CONF`` and ``LARGEST_METHOD`` where the session still has Spark's defaults."""
    key, default, largest = LARGEST_METHOD
    if spark.conf.get(key, default) == default:
        spark.conf.set(key, largest)
    for key, value in STEADY_MEMORY_CONF.items():  # Spark's defaults switch these off
        if spark.conf.get(key).rstrip("b") == "0":
            spark.conf.set(key, value)


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime settings the jobs assume (all are session-level)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session; fails when none is set."""
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            sc.setCheckpointDir(path)
            path = sc.getCheckpointDir()
    if not path and (sc.master == "local" or sc.master.startswith("local[")):
        # A single-machine session: its own scratch folder is shared by all its tasks.
        path = tempfile.mkdtemp(prefix="adlens-checkpoint-")
        spark.conf.set("spark.checkpoint.dir", path)
        sc.setCheckpointDir(path)
        path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return path


def workspace(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder (``adlens.workspace`` or the checkpoint folder)."""
    base = spark.conf.get("adlens.workspace", None)
    if not base:
        base = checkpoint_dir(spark).rstrip("/") + "/adlens"
    return "/".join([base.rstrip("/")] + [p.strip("/") for p in parts if p])


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` once into the shared work folder and return the written copy.

    It is Parquet, not a checkpoint of the session: repeated texts take little room, and later passes read only their own columns.
    """
    path = workspace(df.sparkSession, "steps", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
