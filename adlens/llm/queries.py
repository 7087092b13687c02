"""The operators applied to the corpus tables of a folder, each as a function of session and folder."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import (
    collocations,
    decontamination,
    embedding_dedup,
    lexical_search,
    mixing,
    near_dedup,
    packing,
    pii,
    quality_classifier,
    quality_rules,
    toxicity,
    url_filters,
    warc,
)
from adlens.llm.labelled import held_out
from adlens.llm.scratch import Scratch

QUALITY_CUT = 0.3  # documents below are rejected


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, Jaccard similarity from 0.8."""
    return near_dedup.near_duplicates(_table(spark, root, "documents"), shingle_words=4).drop("row_hash")


def quality_rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text counts, fixed limits and the outlier verdict of every document."""
    return quality_rules.judge_quality(_table(spark, root, "documents"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of one and a half times the corpus takes."""
    return mixing.mix_sources(_table(spark, root, "documents")).drop("source", "times")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Site and word rules applied to the URL of every page."""
    rules = url_filters.site_rules(spark, url_filters.SITES).unionByName(
        url_filters.word_rules(spark, url_filters.UNWANTED))
    judged = url_filters.filter_urls(_table(spark, root, "pages"), rules, keep=["page_id"])
    named = F.when(F.col("rule").isin(list(url_filters.SITES)), F.col("rule"))
    return judged.withColumn("matched_rule", F.col("rule")).withColumn("rule", named)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens, with a checksum of each piece's ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = packing.pack_documents(_table(spark, root, "documents"), tokenizer)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("tokens")
            ids, ends = lists.values.to_numpy().astype("<u4"), lists.offsets.to_numpy()
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(sums, pa.int64())], names=[*columns, "ids_crc32"])

    columns = [c for c in packed.columns if c != "tokens"]
    fields = ", ".join(f"{c} {packed.schema[c].dataType.simpleString()}" for c in columns)
    return packed.mapInArrow(digest, f"{fields}, ids_crc32 long")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the plain forms and all spans."""
    found = pii.find_personal_data(_table(spark, root, "documents").select("doc_id", "text")).drop("text")
    base = F.filter("spans", lambda s: s["kind"].isin(pii.BASE_KINDS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, pii.BASE_KINDS), F.sha2(pii.span_list(base), 256).alias("base_sha256"),
                        pii.span_list(F.col("spans")).alias("spans"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to WARC archives in the shared folder and list the records read back."""
    path = f"{Scratch(spark, 'warc').root}/archives"
    warc.write_archives(warc.plan_records(_table(spark, root, "pages")), path)
    page = lambda name: F.regexp_extract(name, "<urn:page:(-?[0-9]+)>", 1).try_cast("long")
    digest = F.coalesce(F.sha2("payload", 256), F.regexp_replace("payload_digest", "^sha256:", ""))
    return warc.read_archives(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", digest.alias("payload_digest"), "record_type",
        page("refers_to").alias("refers_to"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document from a classifier that learns on four fifths of the labels."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    model = quality_classifier.learn_quality(docs, _table(spark, root, "labels"))
    scored = quality_classifier.score_quality(docs, model).withColumnRenamed("quality_score", "score")
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= QUALITY_CUT).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document from a grammar whose weights come from four fifths of the labels."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    model = toxicity.learn_toxicity(docs, _table(spark, root, "labels"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all embeddings: same label and a cosine of 0.98 or more."""
    return embedding_dedup.near_vectors(_table(spark, root, "embeddings"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that repeat ten or more consecutive words of a benchmark item, and the items found."""
    found = decontamination.find_benchmark_passages(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, to see what a model could have read about it."""
    return lexical_search.rank_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 most telling phrases of each language, such as names, idioms and boilerplate."""
    return collocations.mine_collocations(_table(spark, root, "documents"))
