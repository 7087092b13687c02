"""Packing token sequences with minimum bin slack.

Every document is cut into full windows and one remainder. Only the counts of remainder lengths
reach the driver (at most one number per length). There, a subset-sum over bitsets picks the lengths that
fill a window exactly, and the same combination is repeated while its counts last. Each remainder then
finds its window from its length and its rank among equals, both known on the executors.
Remainders that no combination fills are laid end to end and cut at the window borders.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.scratch import Scratch
from adlens.llm.tokens import BatchTokenizer, batch_tokenizer
from adlens.llm.words import slices

END = 0  # id that closes a document
PLAN_SCHEMA = "length long, low long, high long, times long, first long, step long, at long, open boolean"


def best_fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many of each length to take so that their sum comes closest to ``room`` without exceeding it."""
    reach, steps, full = 1, [], (1 << (room + 1)) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, part = min(counts[length], room // length), 1
        while left > 0:
            some = min(part, left)
            steps.append((length, some, reach))
            reach |= (reach << (length * some)) & full
            left, part = left - some, part * 2
        if reach >> room:
            break
    total, taken = reach.bit_length() - 1, {}
    for length, some, before in reversed(steps):
        if not before >> total & 1:
            taken[length] = taken.get(length, 0) + some
            total -= length * some
    return taken


def plan_windows(counts: dict[int, int], window: int) -> tuple[list[tuple], int, int]:
    """Turn counts of lengths into placement rules.

    Returns rules (see ``PLAN_SCHEMA``), the number of full windows, and the tokens left for the open stream. A
    rule says where the remainders of one length with ranks from low up to high lie. Each
    combination uses up a length, or leaves fewer than it takes, so the rules don't grow with the data.
    """
    left, used = {n: c for n, c in counts.items() if c}, dict.fromkeys(counts, 0)
    rules, windows, stream = [], 0, 0
    while left:
        longest = max(left)
        rest = left | {longest: left[longest] - 1}
        taken = best_fill({n: c for n, c in rest.items() if c}, window - longest)
        taken[longest] = taken.get(longest, 0) + 1
        repeats, total = min(left[n] // k for n, k in taken.items()), sum(n * k for n, k in taken.items())
        is_open, at = total < window, 0
        for n, k in taken.items():
            rules.append((n, used[n], used[n] + repeats * k, k, stream if is_open else windows,
                          total if is_open else 1, at, is_open))
            used[n] += repeats * k
            left[n] -= repeats * k
            at += n * k
        if is_open:
            stream += repeats * total
        else:
            windows += repeats
        left = {n: c for n, c in left.items() if c}
    return rules, windows, stream


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                   window: int = 1024) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens.

    Returns one row per piece: the id column, start (its document's ids before it), length, tokens, doc_tokens, sequence_id
    and offset. A document's ids end with ``END``; a null or empty text has that id alone. Every sequence is full but for at most
    one of each power of two, so nothing needs padding if those are batched by size. Repeated rows are packed separately.
    """
    scratch = Scratch(docs.sparkSession, "packing")
    id_type = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part = batch_tokenizer(tokenizer_path), TaskContext.get().partitionId()
        seen = np.zeros(window + 1, np.int64)
        for batch in slices(batches, 250):
            yield from _pieces(batch, tokenizer, part, seen, window)
        pa.default_memory_pool().release_unused()  # the worker idles while the pieces are placed

    pieces = scratch.table(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        cut, f"id {id_type}, start long, length long, doc_tokens long, tokens array<int>, part long, rank long"), "pieces")

    short = pieces.where(f"length < {window}")
    counts = short.groupBy("part", "length").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    firsts = scratch.table(counts.withColumn("before", before), "counts")
    totals = {r["length"]: r["n"] for r in firsts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    rules, windows, stream = plan_windows(totals, window)

    plan = docs.sparkSession.createDataFrame(rules, PLAN_SCHEMA)
    ranked = (short.join(firsts.drop("n"), ["part", "length"]).withColumn("rank", F.col("rank") + F.col("before"))
              .join(F.broadcast(plan), "length").where("rank >= low and rank < high"))
    turn = F.floor((F.col("rank") - F.col("low")) / F.col("times"))
    place = F.col("at") + (F.col("rank") - F.col("low")) % F.col("times") * F.col("length")
    placed = ranked.withColumn("home", F.col("first") + turn * F.col("step")).withColumn("place", place)
    columns = ["id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"]
    closed = placed.where("not open").select("*", F.col("home").alias("sequence_id"), F.col("place").alias("offset"))

    # The stream's last windows halve in size down to one token: the binary digits of what is left.
    whole, borders = stream // window * window, []
    end = whole
    for size in (1 << k for k in reversed(range(window.bit_length()))):
        if (stream - whole) & size:
            borders.append(end)
            end += size
    starts = F.array(*map(F.lit, borders)).cast("array<long>")
    x, over = F.col("home") + F.col("place"), F.col("home") + F.col("place") + F.col("length")
    inner = F.filter(F.array_union(F.array((F.floor(x / window) + 1) * window), starts),
                     lambda b: (b > x) & (b < over) & ((b <= whole) | F.array_contains(starts, b)))
    cuts = placed.where("open").withColumn("x", x).withColumn(
        "cuts", F.array_sort(F.concat(F.array(x), inner, F.array(over))))
    split = cuts.select("*", F.posexplode(F.slice("cuts", 1, F.size("cuts") - 1)).alias("k", "y")).withColumn(
        "size", F.get("cuts", F.col("k") + 1) - F.col("y"))
    tail = F.filter(starts, lambda b: b <= F.col("y"))
    streamed = split.select(
        "id", (F.col("start") + F.col("y") - F.col("x")).alias("start"), F.col("size").alias("length"),
        F.slice("tokens", (F.col("y") - F.col("x") + 1).cast("int"), F.col("size").cast("int")).alias("tokens"), "doc_tokens",
        (windows + F.when(F.col("y") < whole, F.floor(F.col("y") / window)).otherwise(
            whole // window + F.size(tail) - 1)).cast("long").alias("sequence_id"),
        F.when(F.col("y") < whole, F.col("y") % window).otherwise(F.col("y") - F.array_max(tail)).alias("offset"))

    # Full windows are numbered by task, below zero, so that they need no shuffle.
    full = pieces.where(f"length = {window}").withColumn(
        "sequence_id", -1 - (F.shiftleft("part", 40) + F.col("rank"))).withColumn("offset", F.lit(0).cast("long"))
    return (full.select(columns).unionByName(closed.select(columns)).unionByName(streamed.select(columns))
            .withColumnRenamed("id", id_col))


def _pieces(batch: pa.RecordBatch, tokenizer: BatchTokenizer, part: int, seen: np.ndarray, window: int) -> Iterator[pa.RecordBatch]:
    """Cut each document's ids at the window size and rank every piece among those of its length."""
    ids, offsets = tokenizer.encode(batch.column("text"))
    sizes = np.diff(offsets) + 1
    ends = np.cumsum(sizes)
    flat = np.full(ends[-1] if len(ends) else 0, END, np.int32)
    inside = np.ones(len(flat), bool)
    inside[ends - 1] = False
    flat[inside] = ids

    number = -(-sizes // window)
    doc = np.repeat(np.arange(len(sizes)), number)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(number) - number, number)) * window
    length = np.minimum(sizes[doc] - start, window)
    order = np.argsort(length, kind="stable")
    sorted_lengths = length[order]
    rank = np.empty(len(doc), np.int64)
    rank[order] = np.arange(len(doc)) - np.searchsorted(sorted_lengths, sorted_lengths) + seen[sorted_lengths]
    seen += np.bincount(length, minlength=len(seen))
    lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(length))).astype(np.int32)), pa.array(flat))
    yield pa.RecordBatch.from_arrays(
        [batch.column("id").take(pa.array(doc)), pa.array(start), pa.array(length), pa.array(sizes[doc]), lists,
         pa.array(np.full(len(doc), part, np.int64)), pa.array(rank)],
        names=["id", "start", "length", "doc_tokens", "tokens", "part", "rank"])
