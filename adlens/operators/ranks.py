"""Exact places and running totals within a key, also where one key holds a large part of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.session import cut_lineage


def running_total(df: DataFrame, keys: list[str], order: list[str], amount: str, parts: int | None = None) -> DataFrame:
    """Replace each row's ``amount`` by the sum up to that row among the rows with equal ``keys``, in the same type.

    Rows are dealt to ranges of (keys, order) of about equal size, so a hot key spreads over many tasks. A row's total is the one in its
    range plus the sums of its key in earlier ranges. Only keys that cross a border need those: at most one for each
    border, so it is a small table at any data size. Rows with equal keys and order stay in one range, in any order.
    """
    part, earlier = "range number", "sum before"
    parts = parts or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kind = df.schema[amount].dataType
    # Borders come from a sample of the rows, so they are fixed by writing the dealt rows once.
    dealt = cut_lineage(df.repartitionByRange(parts, *keys, *order).withColumn(part, F.spark_partition_id()))
    before = F.sum("sum").over(Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)).cast(kind)
    crossing = (dealt.groupBy(*keys, part).agg(F.sum(amount).alias("sum")).withColumn(earlier, before).where(F.col(earlier).isNotNull())
                .select(*[F.col(k).alias(f"key {i}") for i, k in enumerate(keys)], F.col(part).alias("of range"), earlier))
    same: Column = F.col(part) == F.col("of range")
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"key {i}"))
    upto = Window.partitionBy(*keys, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = dealt.withColumn(amount, F.sum(amount).over(upto).cast(kind)).join(F.broadcast(crossing), same, "left")
    return summed.withColumn(amount, (F.col(amount) + F.coalesce(F.col(earlier), F.lit(0).cast(kind))).cast(kind)).select(*df.columns)


def rank_within_key(df: DataFrame, keys: list[str], order: list[str], name: str = "place",
                    parts: int | None = None) -> DataFrame:
    """Add each row's place, from 1, among the rows with equal ``keys`` by ``order`` (together unique)."""
    return running_total(df.withColumn(name, F.lit(1).cast("long")), keys, order, name, parts)


def range_totals(rows: DataFrame, ranges: DataFrame, key: str, parts: int | None = None) -> DataFrame:
    """Add to each range the ``total`` of the amounts that its key has after ``after`` and up to ``upto``.

    ``rows`` has the columns key, at and amount; ``ranges`` has key, after, upto and any others, each row once. No pair of a row and a range
    is ever built: a total is the difference of two running totals, so the work grows with rows plus ranges however
    much they overlap. Amounts must add up exactly (long or decimal).
    """
    kind = rows.schema["amount"].dataType
    ends = ranges.select(key, F.struct(*ranges.columns).alias("range"),
                         F.explode(F.array(F.struct(F.col("after").alias("at"), F.lit(-1).alias("side")),
                                           F.struct(F.col("upto").alias("at"), F.lit(1).alias("side")))).alias("end"))
    marks = (rows.select(key, "at", "amount", F.lit(False).alias("is_end"))
             .unionByName(ends.select(key, "end.at", F.lit(0).cast(kind).alias("amount"), F.lit(True).alias("is_end"), "end.side", "range"),
                          allowMissingColumns=True))
    reached = running_total(marks, [key], ["at", "is_end"], "amount", parts).where("is_end")
    signed = F.when(F.col("side") > 0, F.col("amount")).otherwise(-F.col("amount"))
    return (reached.groupBy(*[F.col(f"range.{c}").alias(c) for c in ranges.columns])
            .agg(F.sum(signed).cast(kind).alias("total")))
