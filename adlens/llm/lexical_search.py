"""Ranked lexical search over an index whose documents are grouped by length.

A term's share of a score depends on how often it occurs in the document and on the document's length normaliser. Documents
with an equal normaliser form a stratum, and postings are grouped by term and stratum. The highest share of each
term in a stratum bounds every score there, so strata are visited from the highest bound down, and those that can't
reach a query's best documents so far aren't scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.hash_filter import HashFilter
from adlens.llm.scratch import Scratch
from adlens.llm.words import byte_set, expand, slices, text_bytes, word_hashes, word_spans

LETTERS = byte_set((48, 57), (65, 90), (97, 122), (128, 255))  # digits, letters and all that isn't ASCII
QUERY_TERMS = 50_000  # about as many terms of queries are searched for at a time


def _tallied(texts: DataFrame, wanted: HashFilter | None = None) -> DataFrame:
    """Replace the column text by n (its terms with repeats), terms (distinct hashes) and counts; only ``wanted`` terms, if given."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            raw, offsets = text_bytes(batch.column("text"))
            starts, ends, rows = word_spans(raw, offsets, LETTERS)
            words, row = word_hashes(raw, starts, ends), np.repeat(np.arange(batch.num_rows), np.diff(rows))
            if wanted:
                kept = wanted.may_hold(words)
                words, row = words[kept], row[kept]
            order = np.lexsort((words, row))
            words, row = words[order], row[order]
            first = np.flatnonzero(np.concatenate(([True], (words[1:] != words[:-1]) | (row[1:] != row[:-1])))[:len(words)])
            bounds = pa.array(np.searchsorted(row[first], np.arange(batch.num_rows + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(rows), pa.int64()),
                 pa.ListArray.from_arrays(bounds, pa.array(words[first].view(np.int64))),
                 pa.ListArray.from_arrays(bounds, pa.array(np.diff(first, append=len(words))))], names=["id", "n", "terms", "counts"])

    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(tally, f"id {id_type}, n long, terms array<long>, counts array<long>")


class StratifiedIndex:
    """Postings of a batch of documents by term and stratum, with the highest impact of each such group.

    ``terms`` are sorted term hashes; ``size`` and ``total`` are the corpus' documents with terms and its terms.
    """

    def __init__(self, batch: pa.RecordBatch, terms: np.ndarray, size: int, total: int):
        lists = batch.column("terms")
        hashes, tf = lists.flatten().to_numpy(), batch.column("counts").flatten().to_numpy()
        doc = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
        term = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
        known = terms[term] == hashes
        term, doc, tf = term[known], doc[known], tf[known]
        normalisers, self.stratum = np.unique(50 + 50 * batch.column("n").to_numpy() * size // max(1, total), return_inverse=True)
        self.sizes = np.bincount(self.stratum)
        order = np.lexsort((tf, self.stratum[doc], term))
        term, self.doc, tf = term[order], doc[order], tf[order]
        stratum = self.stratum[self.doc]
        new_group = np.concatenate(([True], (term[1:] != term[:-1]) | (stratum[1:] != stratum[:-1])))[:len(term)]
        new_tf = new_group | np.concatenate(([True], tf[1:] != tf[:-1]))[:len(term)]
        once = 1_000_000_000 * tf[new_tf] // (1000 * tf[new_tf] + 20 * normalisers[stratum[new_tf]])
        self.impact = once[np.cumsum(new_tf) - 1] if len(term) else once
        self.first = np.flatnonzero(new_group)
        self.length = np.diff(self.first, append=len(term))
        self.group_stratum = stratum[self.first]
        self.highest = self.impact[self.first + self.length - 1]  # the impact rises with tf
        self.by_term = np.searchsorted(term[self.first], np.arange(len(terms) + 1))

    def search(self, terms: np.ndarray, weights: np.ndarray, most: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of all that can be among the best ``most``, if others already reach ``least``."""
        lengths = self.by_term[terms + 1] - self.by_term[terms]
        groups, weight = expand(self.by_term[terms], lengths), np.repeat(weights, lengths)
        bounds = np.zeros(len(self.sizes), np.int64)
        np.add.at(bounds, self.group_stratum[groups], weight * self.highest[groups])
        order = np.argsort(-bounds, kind="stable")
        docs, scores, at, step = [], [], 0, 1
        while at < len(order) and bounds[order[at]] >= max(1, least):
            visited = np.zeros(len(bounds), bool)
            visited[order[at:at + step]] = True
            visited &= bounds >= max(1, least)
            use = visited[self.group_stratum[groups]]
            chosen, length = groups[use], self.length[groups[use]]
            postings = expand(self.first[chosen], length)
            total = np.zeros(len(self.stratum), np.int64)
            np.add.at(total, self.doc[postings], np.repeat(weight[use], length) * self.impact[postings])
            found = np.flatnonzero(total >= max(1, least))
            docs.append(found)
            scores.append(total[found])
            so_far = np.concatenate(scores)
            if len(so_far) >= most:
                least = max(least, int(np.partition(so_far, -most)[-most]))
            at, step = at + step, 4 * step
        return np.concatenate([*docs, np.zeros(0, np.int64)]), np.concatenate([*scores, np.zeros(0, np.int64)])


def _best(index: DataFrame, queries: pa.Table, most: int, size: int, total: int) -> DataFrame:
    """The best documents of each task for a block of queries with the columns query, terms and weights."""
    lists = queries["terms"].combine_chunks()
    ends, hashes = lists.offsets.to_numpy(), lists.flatten().to_numpy()
    vocabulary, term = np.unique(hashes, return_inverse=True)
    weights, keys = queries["weights"].combine_chunks().flatten().to_numpy(), queries["query"].combine_chunks()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = [None] * len(keys)
        scores = [np.zeros(0, np.int64)] * len(keys)
        for batch in batches:
            if not batch.num_rows:
                continue
            part, names = StratifiedIndex(batch, vocabulary, size, total), batch.column("id")
            for q, (a, b) in enumerate(zip(ends[:-1], ends[1:], strict=True)):
                least = int(scores[q][-1]) if len(scores[q]) >= most else 0
                docs, points = part.search(term[a:b], weights[a:b], most, least)
                if len(docs):
                    both = pa.table({"id": pa.concat_arrays([*([ids[q]] if ids[q] is not None else []), names.take(pa.array(docs))]),
                                     "score": np.concatenate((scores[q], points))})
                    both = both.sort_by([("score", "descending"), ("id", "ascending")]).slice(0, most).combine_chunks()
                    ids[q], scores[q] = both["id"].combine_chunks(), both["score"].to_numpy()
        for q, found in enumerate(ids):
            if found is not None:
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), q)), found, pa.array(scores[q])],
                                                 names=["place", "id", "score"])

    id_type = index.schema["id"].dataType.simpleString()
    found = index.select("id", "n", "terms", "counts").mapInArrow(search, f"place long, id {id_type}, score long")
    names = index.sparkSession.createDataFrame(pa.table({"place": pa.array(range(len(keys)), pa.int64()), "query": keys}))
    return found.join(F.broadcast(names), "place").select("query", "id", "score")


def rank_documents(docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   query_id_col: str = "item_id", query_text_col: str = "text", most: int = 50) -> DataFrame:
    """The ``most`` highest-scoring documents of each query, equal scores by ascending id.

    Returns the query's id, rank (from 1), the document's id and score. A term weighs more the fewer documents hold it. Its share
    grows with its occurrences in a document and shrinks with the document's length against the mean.
    Case is ignored for A-Z. Null and empty texts and queries match nothing. Rows of ``queries`` with the same id are one query with
    the terms of all. Repeated documents are ranked each; documents and queries without an id count in the statistics but aren't ranked.
    An empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "search")
    asked = scratch.table(_tallied(queries.select(F.col(query_id_col).alias("id"), F.col(query_text_col).alias("text"))
                                   .where("id is not null"))
                          .select(F.col("id").alias("query"), F.explode("terms").alias("term")).distinct(), "queries")
    index = scratch.table(_tallied(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")),
                                   HashFilter(asked.select("term"))), "index")
    size, total = index.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()

    holders = index.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(size) + 2) / (2 * F.col("df") + 1)))
    weighed = scratch.table(asked.join(holders, "term").select("query", "term", weight.alias("weight")), "weights")
    blocks = weighed.count() // QUERY_TERMS + 1
    asked = scratch.table(weighed.groupBy("query").agg(F.collect_list(F.struct("term", "weight")).alias("found")).select(
        "query", F.col("found.term").alias("terms"), F.col("found.weight").alias("weights"),
        F.pmod(F.xxhash64("query"), F.lit(blocks)).alias("block")), "blocks")

    best = None
    for block in range(blocks):
        part = asked.where(F.col("block") == block).select("query", "terms", "weights").toArrow()
        found = _best(index.where("id is not null and size(terms) > 0"), part, most, size, total)
        best = found if best is None else best.unionByName(found)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select(F.col("query").alias(query_id_col), "rank", F.col("id").alias(id_col), "score"))
