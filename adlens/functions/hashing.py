"""Seeded hashes that make splits and samples a function of (purpose, seed, key) only.

The hash is the first 15 hex digits (60 bits) of md5('purpose:seed:key'). It
does not depend on row order or partitioning, and any engine with md5 can
repeat it. The purpose text keeps nested splits independent of each other.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(purpose: str, seed: int, key: str | Column) -> Column:
    """A uniform 60-bit non-negative long from (purpose, seed, key)."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat_ws(":", F.lit(purpose), F.lit(str(seed)), k.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def seeded_hash_sql(purpose: str, seed: int, key_sql: str) -> str:
    """The same hash as DuckDB SQL text, for checking results against an oracle."""
    return (f"('0x' || substr(md5('{purpose}:{seed}:' || CAST({key_sql} AS VARCHAR)), 1, 15))::BIGINT")
