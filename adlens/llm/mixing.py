"""Mixing sources to target weights without sorting documents.

Every document gets a hash. Sizes are summed by source and hash bucket, the
running sums show in which bucket a source reaches its budget, and only the
documents of that bucket are summed again, in finer buckets, until one hash
decides. A document is then taken by comparing its hash with its source's threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.scratch import Scratch

WORD = r"[^\x20\x09-\x0D]+"
HASH_BITS = 60
LEVEL_BITS = 12  # 4,096 buckets a source and level
WEIGHTS = (3, 1, 2)


def cycled_weights(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Give the sources, by code point with null last, the weights in turn. One row per source."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))


def share_budget(sources: DataFrame, total_share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Add each source's target: its share of the budget by weight, at most ``most`` times its size.

    ``sources`` has one row per source with source_size and weight. What a full source can't take is shared
    among the others by weight. Full are the sources with the smallest room per weight, so running sums
    over that order give the result in one step.
    """
    room = F.lit(float(most)) * F.col("source_size")
    order = Window.orderBy((room / F.col("weight")).asc(), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    budget = F.lit(float(total_share)) * F.sum("source_size").over(everything)
    filled = F.coalesce(F.sum(room).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (budget - filled) / open_weight
    stepped = sources.withColumn("room", room).withColumn("level", level)
    # The first source that isn't full sets the level for itself and all after it.
    first = F.min(F.when(F.col("room") > F.col("level") * F.col("weight"),
                         F.struct(F.col("room") / F.col("weight"), F.col("level")))).over(everything)
    return (stepped.withColumn("level", first.getField("level"))
            .withColumn("target", F.coalesce(F.least("room", F.col("level") * F.col("weight")), "room"))
            .drop("room", "level"))


def _bucket(level: int) -> Column:
    return F.shiftright("hash", HASH_BITS - LEVEL_BITS * (level + 1))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: DataFrame | None = None, total_share: float = 1.5, most: float = 2.0,
                whole_rows: bool = False) -> DataFrame:
    """Choose how often each document is taken (0, 1 or more times) so that sources reach their targets.

    Returns the id column, source, size (words), source_size, target, taken (words taken, repeats counted) and
    times, for every row. With ``whole_rows``, returns the rows of ``docs`` instead, each as often as it is taken. Null and
    empty texts have size 0 and are taken as others are. A null source is a source of its own. Rows with the same id and text share a hash and are taken alike.
    ``weights`` may hold source and weight; by default weights cycle through 3, 1, 2. The sum of a source
    differs from its target by at most half of the documents that share the deciding hash. The choice depends on ids
    and texts only, so reruns agree.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    hashed = F.shiftrightunsigned(F.xxhash64(id_col, text_col), 64 - HASH_BITS)
    sized = scratch.table(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), hashed.alias("hash"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")

    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    if weights is None:
        weighed = cycled_weights(sources)
    else:
        weighed = sources.join(weights, sources["source"].eqNullSafe(weights["source"]), "left").select(
            sources["source"], "source_size", F.coalesce("weight", F.lit(0)).alias("weight"))
    targets = share_budget(weighed, total_share, most)
    # Every document is taken as often as the target holds the whole source; the rest is a budget for one more time.
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = scratch.table(targets.withColumn("rounds", rounds.cast("long")).withColumn(
        "budget", F.col("target") - F.col("rounds") * F.col("source_size")).withColumn(
        "below", F.lit(0).cast("long")), "plan-0")

    levels = HASH_BITS // LEVEL_BITS
    rows = sized.select("source", "hash", "size").where("size > 0")
    for level in range(levels):
        # below: the prefix of the bucket in which the budget is reached; only its documents are looked at again.
        inside = rows if level == 0 else _with_plan(rows, plan.select("source", "below")).where(
            _bucket(level - 1) == F.col("below")).select("source", "hash", "size")
        sums = inside.groupBy("source", _bucket(level).alias("bucket")).agg(F.sum("size").alias("words"))
        running = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        stepped = _with_plan(sums.withColumn("upto", running), plan.select("source", "budget"))
        over = stepped.where("upto > budget").groupBy("source").agg(
            F.min(F.struct("bucket", "upto", "words")).alias("edge"))
        plan = scratch.table(
            plan.join(over.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left")
            .withColumn("budget", F.col("budget") - F.coalesce(F.col("edge.upto") - F.col("edge.words"), F.lit(0)))
            .withColumn("below", F.coalesce("edge.bucket", F.shiftleft("below", LEVEL_BITS)))
            .withColumn("last", F.coalesce("edge.words", F.lit(0))).drop("of", "edge"), f"plan-{level + 1}")

    # The deciding hash itself is taken if that comes closer to the target.
    limit = F.col("below") + F.when(2 * F.col("budget") >= F.col("last"), 1).otherwise(0)
    plan = plan.withColumn("limit", limit)
    if whole_rows:
        rules = plan.select(F.struct("source", "rounds", "limit").alias("mix rule"))
        ruled = docs.join(rules, docs[source_col].eqNullSafe(F.col("mix rule.source")))
        times = F.col("mix rule.rounds") + (hashed < F.col("mix rule.limit")).cast("long")
        return ruled.withColumn("mix rule", F.explode(F.array_repeat(F.lit(0), times.cast("int")))).drop("mix rule")
    chosen = _with_plan(sized, plan.select("source", "source_size", "target", "rounds", "limit"))
    times = F.col("rounds") + (F.col("hash") < F.col("limit")).cast("long")
    return chosen.select(F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target",
                         (F.col("size") * times).alias("taken"), times.alias("times"))


def _with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add a per-source table's columns to each row; null sources match."""
    plan = plan.withColumnRenamed("source", "of")
    return rows.join(plan, rows["source"].eqNullSafe(plan["of"])).drop("of")
