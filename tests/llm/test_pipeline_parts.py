"""Parts that the corpus pipeline relies on: scratch tables, hash filters, mixing whole rows."""

import os
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from adlens.llm import mixing
from adlens.llm.hash_filter import HashFilter
from adlens.llm.scratch import Scratch, dropped_afterwards


def test_tables_of_a_step_are_dropped_and_others_stay(spark):
    kept = Scratch(spark, "kept")
    with dropped_afterwards():
        inner = Scratch(spark, "inner")
        result = kept.table(inner.table(spark.range(5), "numbers"), "result")
        path = f"{inner.root}/numbers"
        assert os.path.exists(path.removeprefix("file:"))
    assert not os.path.exists(path.removeprefix("file:")) and result.count() == 5


def test_hash_filter_never_misses_a_hash(spark):
    rows = spark.range(2000).select("id", F.xxhash64("id").alias("hash"))
    found = HashFilter(rows.where("id < 500").select("hash").unionByName(spark.sql("select cast(null as long) hash")))
    marked = {r.id: r.seen for r in found.marked(rows, F.col("hash"), "seen").collect()}
    assert all(marked[i] for i in range(500)) and sum(marked.values()) < 520
    hashes = np.array([r["hash"] for r in rows.orderBy("id").collect()])
    assert found.may_hold(hashes).tolist() == [marked[i] for i in range(2000)]


def test_whole_rows_repeat_as_often_as_their_documents_are_taken(spark):
    rows = [(i, " ".join(["word"] * (i % 50)), ["web", "books", None][i % 3 % 2 + (i % 7 == 0)], i) for i in range(900)] + [(900, None, "web", 1)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    times = {r.doc_id: r.times for r in mixing.mix_sources(docs).collect()}
    mixed = Counter(map(tuple, mixing.mix_sources(docs, whole_rows=True).collect()))
    assert mixed == Counter({row: n * times[row[0]] for row, n in Counter(rows).items() if times[row[0]]})
    assert mixing.mix_sources(docs.limit(0), whole_rows=True).count() == 0
