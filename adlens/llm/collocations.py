"""Phrases whose words occur together far more often than by chance, from a weighted de Bruijn graph.

Nodes are runs of words, and an edge is the longest run that begins at a place of a piece of text. Only edges are
counted in the corpus. A shorter run occurs as often as edges leave its node, and those cut short by the end of a
piece count, too. A run that always continues in the same way lies on an unary path and is merged into the longer one.

The graph is cut beforehand where two neighbouring words are rare together, since no frequent phrase crosses such a place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.hash_filter import HashFilter
from adlens.llm.scratch import Scratch
from adlens.llm.words import U64, byte_set, expand, gram_hashes, mix, slices, text_bytes, word_hashes, word_spans

BLANKS = byte_set((9, 9), (32, 32))
PIECE_ENDS = byte_set((10, 13), (33, 33), (44, 44), (46, 46), (58, 59), (63, 63))  # line ends and ! , . : ; ?
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
TEXTS = 1000  # documents whose words are counted together


class _Words:
    """The words of a batch of texts: place in the bytes, hash, language, and how many words of its piece follow each."""

    def __init__(self, batch: pa.RecordBatch):
        raw, offsets = text_bytes(batch.column("text"))
        self.raw = LOWER[raw]
        self.starts, self.ends, rows = word_spans(self.raw, offsets, ~(BLANKS | PIECE_ENDS))
        self.hashes = word_hashes(self.raw, self.starts, self.ends)
        row = np.repeat(np.arange(batch.num_rows), np.diff(rows))
        names = batch.column("lang").dictionary_encode()
        self.names, self.lang = names.dictionary, names.indices.to_numpy()[row]
        salt = np.array([hash_text(x) for x in self.names.to_pylist()] or [0], U64)
        piece = np.concatenate(([0], np.cumsum(PIECE_ENDS[self.raw])))[self.starts] if len(row) else row
        self.joined = (row[1:] == row[:-1]) & (piece[1:] == piece[:-1])  # whether the next word is in the same piece
        self.pairs = mix(gram_hashes(self.hashes, 2) + salt[self.lang[:len(row) - 1]]) if len(row) > 1 else np.zeros(0, U64)


def hash_text(text: str) -> int:
    data = np.frombuffer(text.encode() or b"\0", np.uint8)
    return int(word_hashes(data, np.array([0]), np.array([len(data)]), fold_case=False)[0])


def _pair_counts(texts: DataFrame) -> DataFrame:
    """Hash and count of the neighbouring words of all pieces, by language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, TEXTS):
            words = _Words(batch)
            pairs, counts = np.unique(words.pairs[words.joined], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(counts)], names=["pair", "n"])

    return texts.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def _edges(texts: DataFrame, frequent: HashFilter, longest: int) -> DataFrame:
    """Per language and longest run from a place: its words and count. Runs end with their piece or before a rare pair."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, TEXTS):
            words = _Words(batch)
            n = len(words.hashes)
            if not n:
                continue
            goes_on = np.concatenate((words.joined & frequent.may_hold(words.pairs), np.zeros(longest, bool)))
            length, open_ = np.ones(n, np.int64), np.ones(n, bool)
            for j in range(longest - 1):
                open_ &= goes_on[j:j + n]
                length += open_
            padded = np.concatenate((words.hashes, np.zeros(longest, U64)))
            key = mix(length.astype(U64) + (words.lang.astype(U64) << U64(8)))
            for j in range(longest):
                key = mix(key + np.where(j < length, padded[j:j + n], U64(0)))
            _, first, counts = np.unique(key, return_index=True, return_counts=True)
            sizes = words.ends[first + length[first] - 1] - words.starts[first]
            data = words.raw[expand(words.starts[first], sizes)]
            bounds = np.concatenate(([0], np.cumsum(sizes))).astype(np.int64)
            runs = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(bounds), pa.py_buffer(data)).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [words.names.take(pa.array(words.lang[first])), pc.replace_substring_regex(runs, "[ \t]+", " "), pa.array(counts)],
                names=["lang", "run", "n"])

    return texts.mapInArrow(cut, "lang string, run string, n long").groupBy("lang", "run").agg(F.sum("n").alias("n"))


def association(a: str, n: str, l: str, r: str) -> Column:
    """1000 * a * n / (l * r), rounded down; the products may need more than 64 bits."""
    a, n, l, r = (f"cast({c} as decimal(16,0))" for c in (a, n, l, r))
    return F.expr(f"(1000 * {a} * {n}) div ({l} * {r})")


def mine_collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = 5,
                      least: int = 100, most: int = 2000) -> DataFrame:
    """The phrases of two to ``longest`` words with the highest association scores, per language.

    Texts fall into pieces at line ends and ``. , ; : ! ?``, and pieces into words at blanks and tabs. A phrase has to occur ``least`` times.
    Its score compares its count a with those of its two parts, l and r, at the cut where they explain it best: 1000 * a * n / (l * r),
    rounded down, where n is the number of words of the language. Phrases that occur only inside one longer phrase are left out.

    Returns lang, rank (from 1), phrase, a, l, r, n and score of the first ``most`` phrases of each language. Ties go to the higher count, then
    to the phrase first in byte order. Null and empty texts have no words, a null language counts as ``und``, repeated rows count each, and an
    empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "collocations")
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    frequent_pairs = HashFilter(_pair_counts(texts).where(F.col("n") >= least).select("pair"))
    edges = scratch.table(_edges(texts, frequent_pairs, longest), "edges")

    totals = edges.groupBy("lang").agg(F.sum("n").alias("n"))
    steps = F.explode(F.sequence(F.lit(1), F.size(F.split("run", " "))))
    flow = (edges.select("lang", "run", "n", steps.alias("words"))
            .groupBy("lang", F.expr("substring_index(run, ' ', words)").alias("phrase"), "words").agg(F.sum("n").alias("a")))
    nodes = scratch.table(flow.where(F.col("a") >= least).join(totals, "lang"), "nodes")

    # What a run's longest continuation by one word holds shows whether the path through it branches.
    without_last = F.expr("substring_index(phrase, ' ', words - 1)")
    without_first = F.expr("substring(phrase, locate(' ', phrase) + 1)")
    inside = (nodes.where("words > 2").select("lang", F.explode(F.array(without_last, without_first)).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("continued")))
    phrases = (nodes.where("words > 1").join(inside, ["lang", "phrase"], "left")
               .where("continued is null or continued < a").drop("continued"))

    cuts = phrases.select("lang", "phrase", "a", "n", "words", F.explode(F.expr("sequence(1, words - 1)")).alias("k")).withColumns({
        "head": F.expr("substring_index(phrase, ' ', k)"), "tail": F.expr("substring_index(phrase, ' ', k - words)")})
    heads = nodes.select("lang", F.col("phrase").alias("head"), F.col("a").alias("l"))
    tails = nodes.select("lang", F.col("phrase").alias("tail"), F.col("a").alias("r"))
    scored = (cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"])
              .withColumn("score", association("a", "n", "l", "r"))
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
