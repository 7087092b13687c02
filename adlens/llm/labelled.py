"""Bounded, repeatable samples of labelled and unlabelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(id_col: str) -> Column:
    """Whether a document is kept from learning: one fifth of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def sample_ids(rows: DataFrame, id_col: str, size: int) -> DataFrame:
    """At most ``size`` ids, those with the smallest hashes."""
    return rows.where(F.col(id_col).isNotNull()).select(id_col).orderBy(F.xxhash64(id_col), id_col).limit(size)


def sampled_texts(docs: DataFrame, samples: dict[str, DataFrame], id_col: str, text_col: str) -> DataFrame:
    """Texts of several id samples with the sample's name; the samples are bounded, so they are broadcast."""
    named = [ids.distinct().withColumn("sample", F.lit(name)) for name, ids in samples.items()]
    wanted = named[0]
    for more in named[1:]:
        wanted = wanted.unionByName(more)
    return docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(wanted), id_col)
