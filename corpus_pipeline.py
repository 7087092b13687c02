"""Raw documents to packed training sequences, in five stages.

Each stage reads all documents that the one before it kept. Its result is written as Parquet to the
shared work folder, so a failure repeats one stage at most. The stage before and all tables in between are removed then.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import mixing, near_dedup, packing, pii, quality_classifier
from adlens.llm.queries import QUALITY_CUT
from adlens.llm.scratch import Scratch, dropped_afterwards


def _hand_over_in_small_batches(spark: SparkSession) -> None:
    """Send at most 1,000 documents or 4 MB to Python at a time, which bounds the memory of executors when texts are long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    _hand_over_in_small_batches(spark)
    model = quality_classifier.learn_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality_classifier.score_quality(docs, model).where(F.col("quality_score") >= QUALITY_CUT).drop("quality_score")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    _hand_over_in_small_batches(spark)
    return near_dedup.drop_near_duplicates(docs, shingle_words=5)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    _hand_over_in_small_batches(spark)
    redacted = pii.find_personal_data(docs, redact=True)
    return redacted.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target shares."""
    return mixing.mix_sources(docs, whole_rows=True)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 1,024 tokens."""
    _hand_over_in_small_batches(spark)
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    scratch, last = Scratch(spark, "corpus"), []
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        with dropped_afterwards():
            docs = scratch.table(stage(spark, docs, sf_dir), table := name.replace(" ", "-"))
        scratch.drop(*last)
        last = [table]
    return docs
