"""Tables kept as versions, so that replacing a table never breaks a reader of its earlier contents.

A write puts its rows into a folder of its own. Only then does a small manifest, written once and never changed, make it the
current version. A failed write leaves no manifest, and results read earlier keep their files. Old versions are left
to the storage's own expiry rules.

``merge_rows`` keeps a table with one row per key in buckets. A merge rewrites only the buckets that hold incoming keys, and its
manifest points to earlier folders for the rest.

``new_part`` and ``commit_part`` keep several tables that grow part by part, such as month by month. The tables of a part become
visible together, and a part written again takes the place of its earlier contents.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFESTS = "_manifests"
BUCKET = "key_bucket"


def _new_version() -> str:
    return f"{datetime.now(timezone.utc):%Y%m%d%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def _file_system(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def _commit(spark: SparkSession, path: str, version: str, content: dict) -> None:
    fs, target = _file_system(spark, f"{path}/{MANIFESTS}/{version}.json")
    out = fs.create(target, False)
    try:
        out.write(bytearray(json.dumps(content).encode()))
    finally:
        out.close()


def current_manifest(spark: SparkSession, path: str) -> dict | None:
    """What the newest manifest of the table at ``path`` says, or None if there is no table."""
    fs, folder = _file_system(spark, f"{path}/{MANIFESTS}")
    if not fs.exists(folder):
        return None
    names = sorted(s.getPath().getName() for s in fs.listStatus(folder) if s.getPath().getName().endswith(".json"))
    if not names:
        return None
    text = "".join(r[0] for r in spark.read.text(f"{path}/{MANIFESTS}/{names[-1]}", wholetext=True).collect())
    return json.loads(text)


def write_version(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Make ``df`` the current version of the table at ``path`` and return what was written."""
    spark, version = df.sparkSession, _new_version()
    df.write.format(fmt).save(f"{path}/version={version}")
    _commit(spark, path, version, {"folder": f"version={version}", "format": fmt})
    return spark.read.schema(df.schema).format(fmt).load(f"{path}/version={version}")


def read_version(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a table that ``write_version`` wrote."""
    found = current_manifest(spark, path)
    if found is None:
        raise FileNotFoundError(f"no table at {path}")
    return spark.read.format(found["format"]).load(f"{path}/{found['folder']}")


def merge_rows(incoming: DataFrame, path: str, key: str, combine: Callable[[DataFrame], DataFrame],
               buckets: int = 64) -> DataFrame:
    """Merge rows into the table at ``path`` and return its new contents.

    ``combine`` turns rows with repeated keys into one row per key with the same columns. If it doesn't depend on the order or grouping of
    its input, merges can come in any order. ``buckets`` counts only for a new table.
    """
    spark, version = incoming.sparkSession, _new_version()
    found = current_manifest(spark, path) or {"buckets": buckets, "folders": {}}
    bucket = F.pmod(F.xxhash64(key), F.lit(found["buckets"])).cast("int")
    rows = combine(incoming)
    touched = {str(r[0]) for r in rows.select(bucket).distinct().collect()}
    old = [f"{path}/{folder}/{BUCKET}={b}" for b, folder in found["folders"].items() if b in touched]
    if old:
        rows = combine(spark.read.schema(rows.schema).parquet(*old).unionByName(rows))
    if touched:
        (rows.withColumn(BUCKET, bucket).hint("rebalance", BUCKET)
         .write.partitionBy(BUCKET).parquet(f"{path}/version={version}"))
        folders = found["folders"] | {b: f"version={version}" for b in touched}
        found = {"buckets": found["buckets"], "folders": folders}
        _commit(spark, path, version, found)
    return read_merged(spark, path, found) if found["folders"] else incoming.sparkSession.createDataFrame([], rows.schema)


def read_merged(spark: SparkSession, path: str, manifest: dict | None = None) -> DataFrame:
    """All rows of a table that ``merge_rows`` keeps."""
    found = manifest or current_manifest(spark, path)
    if found is None:
        raise FileNotFoundError(f"no table at {path}")
    return spark.read.parquet(*[f"{path}/{folder}/{BUCKET}={b}" for b, folder in sorted(found["folders"].items())])


def new_part(path: str) -> str:
    """A new folder for the tables of one part; write each into a subfolder of its name, then call ``commit_part``."""
    return f"{path}/version={_new_version()}"


def commit_part(spark: SparkSession, path: str, part: str, folder: str) -> None:
    """Make the tables in ``folder`` the contents of ``part``."""
    found = current_manifest(spark, path) or {"parts": {}}
    name = folder.rsplit("/", 1)[1]
    _commit(spark, path, _new_version(), {"parts": found["parts"] | {part: name}})


def read_parts(spark: SparkSession, path: str, table: str, schema: str, before: str | None = None) -> DataFrame:
    """The rows of ``table`` in all parts, or in those that sort before ``before``; without parts, no rows."""
    parts = (current_manifest(spark, path) or {"parts": {}})["parts"]
    folders = [f"{path}/{name}/{table}" for part, name in sorted(parts.items()) if before is None or part < before]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
