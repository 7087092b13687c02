"""Connected components of a link table, as DataFrame joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch, name: str = "components") -> DataFrame:
    """Map every linked node to the smallest node of its component.

    ``links`` has the columns a and b (any order, repeats allowed). The result has
    the columns node and root, for nodes other than their root. Each round hangs
    the neighbours of a node under the smallest of them, first the larger ones, then the
    smaller ones, so that even long chains shrink to stars in a few rounds. Every
    round is written to the shared folder.
    """
    edges = scratch.table(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        f"{name}-0")
    state, step = _state(edges), 0
    while state[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lows = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        wide = (both.join(lows, "a").where("b > a and b <> low")
                .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        wide = wide.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        lows = wide.groupBy("a").agg(F.min("b").alias("low"))
        near = (wide.join(lows, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                .unionByName(lows.select("a", F.col("low").alias("b"))).distinct())
        step += 1
        edges = scratch.table(near, f"{name}-{step}")
        scratch.drop(f"{name}-{step - 1}")
        last, state = state, _state(edges)
        if state == last:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _state(edges: DataFrame) -> tuple:
    """Count and order-free checksum of a link table."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
