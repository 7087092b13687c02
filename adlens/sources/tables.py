"""Declared-schema scans of the input tables (Parquet, CSV or a catalog table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens import schemas


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read input table ``name`` under ``root`` with its declared schema.

    The schema is declared, never inferred, so a file whose columns drift
    fails loudly instead of changing types downstream. Column pruning and
    filters reach the Parquet scan through Catalyst.
    """
    schema = schemas.INPUTS[name]
    path = f"{root.rstrip('/')}/{name}.{fmt}" if fmt == "parquet" else f"{root.rstrip('/')}/{name}"
    if fmt == "csv":
        return csv_scan(spark, path, schema)
    return spark.read.schema(schema).format(fmt).load(path)


NO_FIELD = "\x00 no field \x00"  # stands for an empty unquoted field while a file is read


def csv_scan(spark: SparkSession, path: str, schema: T.StructType, line_breaks: bool = True) -> DataFrame:
    """Read a CSV with a header row; quotes inside quoted fields are doubled.

    An empty field is null, a quoted empty field is empty text, and text keeps its outer white space. Fields may hold line breaks, so
    each file is read by one task; write large sources as many files, or set ``line_breaks`` to False
    where no field holds one, to read a file in ranges.
    """
    return (spark.read.schema(schema).option("header", True).option("enforceSchema", False)
            .option("quote", '"').option("escape", '"').option("nullValue", NO_FIELD).option("emptyValue", "")
            .option("multiLine", line_breaks).option("maxCharsPerColumn", -1)
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").option("mode", "FAILFAST").csv(path))


def table_scan(spark: SparkSession, table: str, columns: list[str] | None = None) -> DataFrame:
    """Read columns of a catalog table; any connector registered in the catalog works."""
    df = spark.table(table)
    return df.select(*columns) if columns else df


def load_inputs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four raw inputs under ``root``, keyed by table name."""
    return {name: read_table(spark, root, name) for name in schemas.INPUTS}


def frame(spark: SparkSession, rows: list, schema: T.StructType | str) -> DataFrame:
    """A small DataFrame from Python rows (for parameters such as centroids)."""
    return spark.createDataFrame(rows, schema)


def lit_frame(spark: SparkSession, **values) -> DataFrame:
    """A one-row DataFrame of literal values."""
    return spark.range(1).select(*[F.lit(v).alias(k) for k, v in values.items()])
