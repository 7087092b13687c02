"""Starting from files or the catalog: load the source files into catalog tables and describe what arrived."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens import schemas
from adlens.plans.jobs import _out, write_table
from adlens.sources.snapshots import table_overwrite_sink
from adlens.sources.tables import csv_scan


def _as_text(c: str, kind: T.DataType) -> Column:
    """A value as text: times with microseconds, everything else in its plain form."""
    if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return F.col(c).cast("string")


def describe_columns(df: DataFrame, source: str) -> DataFrame:
    """One row per column: rows, non-null and distinct values, smallest and largest value as text.

    Each column is counted by value on its own, so a scan reads that column alone and a shuffle carries each value
    once per task. Text orders by code point.
    """
    def one(c: str) -> DataFrame:
        values = df.groupBy(F.col(c).alias("v")).agg(F.count(F.lit(1)).alias("n"))
        ends = values.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
                          F.coalesce(F.sum(F.when(F.col("v").isNotNull(), F.col("n"))), F.lit(0)).alias("non_null"),
                          F.count("v").alias("distinct"), F.min("v").alias("low"), F.max("v").alias("high"))
        kind = df.schema[c].dataType
        return ends.select(F.lit(source).alias("source"), F.lit(c).alias("column"), "rows", "non_null", "distinct",
                           _as_text("low", kind).alias("smallest"), _as_text("high", kind).alias("largest"))

    return reduce(DataFrame.unionByName, map(one, df.columns))


def load_csv_sources(spark: SparkSession, folder: str, out: str | None = None, prefix: str = "source_") -> DataFrame:
    """Save the four CSV sources of ``folder`` as catalog tables named ``prefix`` + source, and describe their columns.

    Each source is a file or folder <source>.csv with a header. Types are declared, never inferred. Null is an empty field and empty text a quoted
    one. A rerun replaces the tables.
    """
    o = _out(spark, out, folder)
    tables = {name: table_overwrite_sink(csv_scan(spark, f"{folder.rstrip('/')}/{name}.csv", schema), f"{prefix}{name}", f"{o}/tables")
              for name, schema in schemas.INPUTS.items()}
    report = reduce(DataFrame.unionByName, [describe_columns(df, name) for name, df in tables.items()])
    return write_table(report, f"{o}/source_columns")
