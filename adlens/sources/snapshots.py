"""Stamped snapshots of stages and reports, and atomic publication of catalog tables.

A dataset is a folder ``<root>/<name>`` partitioned by ``run_ts``, a stamp
``YYYYMMDD_HHMM``. Writing uses dynamic partition overwrite, so a rerun with the
same stamp replaces exactly that snapshot and leaves the others alone.
"""

from __future__ import annotations

import re
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STAMP_PATTERN = re.compile(r"^\d{8}_\d{4}$")


def parse_stamp(stamp: str) -> datetime | None:
    """The minute a stamp names, or None when it is malformed or not a real time."""
    if not STAMP_PATTERN.match(stamp):
        return None
    try:
        return datetime.strptime(stamp, "%Y%m%d_%H%M")
    except ValueError:
        return None


def snapshot_sink(df: DataFrame, root: str, name: str, run_ts: str, fmt: str = "parquet",
                  partition_by: list[str] | None = None) -> str:
    """Write ``df`` as snapshot ``run_ts`` of dataset ``name``; returns the dataset path.

    Parquet suits stages, CSV (with a header) suits small reports. A rerun with
    the same stamp overwrites only that stamp's partition.
    """
    if parse_stamp(run_ts) is None:
        raise ValueError(f"run_ts {run_ts!r} is not a YYYYMMDD_HHMM stamp")
    path = f"{root.rstrip('/')}/{name}"
    writer = (df.withColumn("run_ts", F.lit(run_ts)).write.mode("overwrite")
              .option("partitionOverwriteMode", "dynamic")
              .partitionBy("run_ts", *(partition_by or [])).format(fmt))
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.save(path)
    return path


def _list_dirs(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]


def snapshot_stamps(spark: SparkSession, root: str, name: str) -> list[str]:
    """Every ``run_ts`` stamp present under a dataset, valid or not."""
    dirs = _list_dirs(spark, f"{root.rstrip('/')}/{name}")
    return [d.split("=", 1)[1] for d in dirs if d.startswith("run_ts=")]


def latest_stamp(stamps: list[str]) -> str:
    """The valid stamp naming the latest minute; malformed stamps are skipped."""
    valid = [(parse_stamp(s), s) for s in stamps]
    valid = [v for v in valid if v[0] is not None]
    if not valid:
        raise FileNotFoundError("no snapshot with a valid YYYYMMDD_HHMM stamp")
    return max(valid)[1]


def latest_snapshot_scan(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Every row of the newest valid snapshot of ``name``, with ``run_ts`` as text.

    Only that snapshot's folder is read (partition pruning by path); fails with
    FileNotFoundError when no valid stamp exists.
    """
    stamp = latest_stamp(snapshot_stamps(spark, root, name))
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("inferSchema", False)
    df = reader.load(f"{root.rstrip('/')}/{name}/run_ts={stamp}")
    return df.withColumn("run_ts", F.lit(stamp))


def snapshot_scan(spark: SparkSession, root: str, name: str, run_ts: str, fmt: str = "parquet") -> DataFrame:
    """Every row of snapshot ``run_ts`` of ``name``."""
    df = spark.read.format(fmt).load(f"{root.rstrip('/')}/{name}/run_ts={run_ts}")
    return df.withColumn("run_ts", F.lit(run_ts))


def table_overwrite_sink(df: DataFrame, table: str, root: str) -> DataFrame:
    """Replace catalog table ``table`` with the rows of ``df``, atomically.

    The rows are written to a new version folder first; only when that write has
    finished is the table pointed at it, in one catalog operation. A failed or
    stopped run therefore leaves the previous contents whole. Returns the
    table's new contents.
    """
    spark = df.sparkSession
    location = f"{root.rstrip('/')}/{table}/version={datetime.now(timezone.utc):%Y%m%d%H%M%S}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(location)
    quoted = ".".join(f"`{p}`" for p in table.split("."))
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {quoted} SET LOCATION '{location}'")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"CREATE TABLE {quoted} USING parquet LOCATION '{location}'")
    return spark.table(table)
