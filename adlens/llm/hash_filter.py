"""A bit array of fixed size that tells which hashes can be in a set, however large the set is.

It may say yes for a hash that the set lacks, but never no for one that it holds. So tasks drop most rows
that a join would drop, and the join decides about the rest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 25  # 2^25 bits are 4 MB


class HashFilter:
    """The bits of all hashes of a one-column table; nulls are left out."""

    def __init__(self, hashes: DataFrame):
        self.spark = hashes.sparkSession
        (column,) = hashes.columns
        bit = F.shiftrightunsigned(F.col(column), 64 - BITS)
        rows = (hashes.where(F.col(column).isNotNull()).select(bit.alias("bit"))
                .groupBy(F.shiftright("bit", 6).alias("word"))
                .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).toArrow())
        self.words = np.zeros(1 << BITS - 6, np.uint64)
        self.words[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)

    def __getstate__(self) -> dict:
        return {"words": self.words}

    def marked(self, rows: DataFrame, column: Column, name: str) -> DataFrame:
        """Add the boolean column ``name``: whether the set may hold the hash in ``column``. Nothing is shuffled."""
        used = np.flatnonzero(self.words)
        bits = self.spark.createDataFrame(pa.table({f"{name} word": used, f"{name} bits": self.words[used].view(np.int64)}))
        hashed = rows.withColumn(f"{name} bit", F.shiftrightunsigned(column, 64 - BITS))
        return (hashed.join(F.broadcast(bits), F.shiftright(f"{name} bit", 6) == F.col(f"{name} word"), "left")
                .withColumn(name, F.expr(f"coalesce(`{name} bits` & shiftleft(1L, cast(`{name} bit` & 63 as int)), 0) <> 0"))
                .drop(f"{name} word", f"{name} bits", f"{name} bit"))

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        bit = hashes.view(np.uint64) >> np.uint64(64 - BITS)
        return (self.words[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
