"""Find benchmark passages in documents by winnowing.

Of every window of consecutive k-word grams, the smallest hash is kept as a fingerprint. Two texts that share a
passage of ``window`` words share all grams of it, so they keep the same fingerprint there: no such passage is missed.
Documents and benchmark are joined on fingerprints, and each hit is extended word by word in both
directions to see whether a whole window agrees.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.hash_filter import HashFilter
from adlens.llm.scratch import Scratch
from adlens.llm.words import U64, byte_set, gram_hashes, slices, text_bytes, word_hashes, word_spans

LETTERS = byte_set((48, 57), (65, 90), (97, 122), (128, 255))  # digits, letters and all that isn't ASCII
SEEDS = "array<struct<gram: long, start: long, size: long, before: array<long>, after: array<long>>>"


def winnow(grams: np.ndarray, span: int) -> np.ndarray:
    """For each run of ``span`` grams, the place of the smallest one, the last of equals."""
    count = max(0, len(grams) - span + 1)
    least, place = grams[:count].copy(), np.arange(count)
    for j in range(1, span):
        lower = grams[j:j + count] <= least
        least[lower] = grams[j:j + count][lower]
        place[lower] = np.flatnonzero(lower) + j
    return place


def _fingerprints(words: np.ndarray, rows: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Place and hash of the fingerprints of all rows with at least ``window`` words."""
    grams = gram_hashes(words, gram)
    places = winnow(grams, window - gram + 1)
    firsts = np.arange(len(places))
    row = np.searchsorted(rows, firsts, side="right") - 1
    places = np.unique(places[firsts + window <= rows[row + 1]])
    return places, grams[places]


def _neighbours(words: np.ndarray, at: np.ndarray, low: np.ndarray, high: np.ndarray, edge: int) -> np.ndarray:
    """The words at each row of places; ``edge`` stands for places outside the text."""
    inside = (at >= low[:, None]) & (at < high[:, None])
    return np.where(inside, words[np.clip(at, 0, max(0, len(words) - 1))], U64(edge)) if len(words) else at.astype(U64)


def _seeds(words: np.ndarray, rows: np.ndarray, places: np.ndarray, hashes: np.ndarray, sizes: np.ndarray,
           reach: np.ndarray, edge: int) -> pa.ListArray:
    """Fingerprints by row, each with the ``reach`` words before it (nearest first) and after it."""
    order = np.argsort(places, kind="stable")
    places, hashes, sizes, reach = places[order], hashes[order], sizes[order], reach[order]
    row = np.searchsorted(rows, places, side="right") - 1
    most = int(reach.max(initial=0))
    step, ends = np.arange(most), np.concatenate(([0], np.cumsum(reach))).astype(np.int32)
    near = [_neighbours(words, at, rows[row], rows[row + 1], edge)[step < reach[:, None]].view(np.int64) for at in (
        places[:, None] - 1 - step, (places + sizes)[:, None] + step)]
    fields = {"gram": pa.array(hashes.view(np.int64)), "start": pa.array(places - rows[row]), "size": pa.array(sizes),
              "before": pa.ListArray.from_arrays(pa.array(ends), pa.array(near[0])),
              "after": pa.ListArray.from_arrays(pa.array(ends), pa.array(near[1]))}
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(places, rows).astype(np.int32)),
                                    pa.StructArray.from_arrays(list(fields.values()), names=list(fields)))


def _marked(texts: DataFrame, window: int, gram: int, edge: int, wanted: HashFilter | None = None,
            short: tuple[int, ...] = ()) -> DataFrame:
    """Add n_words and the fingerprints to the columns id, row and text, and leave out the text.

    Without ``wanted``, the texts are benchmark items: one shorter than a window is a fingerprint as a whole. With it, only
    fingerprints that the benchmark may hold are kept, and every run of a length in ``short`` is one, too.
    """
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            raw, offsets = text_bytes(batch.column("text"))
            starts, ends, rows = word_spans(raw, offsets, LETTERS)
            words, n = word_hashes(raw, starts, ends), np.diff(rows)
            places, hashes = _fingerprints(words, rows, window, gram)
            found = [(places, hashes, gram, window - gram)]
            for size in short if wanted else np.unique(n[(n > 0) & (n < window)]):
                grams = gram_hashes(words, int(size))
                row = np.searchsorted(rows, np.arange(len(grams)), side="right") - 1
                whole = np.arange(len(grams)) + size <= rows[row + 1]
                if not wanted:
                    whole &= n[row] == size
                found.append((np.flatnonzero(whole), grams[whole], int(size), 0))
            if wanted:
                held = [wanted.may_hold(h) for _, h, _, _ in found]
                found = [(p[k], h[k], size, reach) for (p, h, size, reach), k in zip(found, held, strict=True)]
            sizes, reach = (np.concatenate([np.full(len(f[0]), f[i], np.int64) for f in found]) for i in (2, 3))
            seeds = _seeds(words, rows, np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found]),
                           sizes, reach, edge)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("row"), pa.array(n, pa.int64()), seeds],
                                             names=["id", "row", "n_words", "seeds"])

    id_type = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "row", "text").mapInArrow(mark, f"id {id_type}, row long, n_words long, seeds {SEEDS}")


def _agreeing(one: str, other: str) -> str:
    """SQL for how many leading entries of two equally long arrays are equal."""
    differ = f"array_position(zip_with({one}, {other}, (x, y) -> x <> y), true)"
    return f"if({differ} = 0, size({one}), {differ} - 1)"


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            item_id_col: str = "item_id", item_text_col: str = "text", window: int = 10,
                            gram: int = 5) -> DataFrame:
    """Mark the words of each document that lie in a run of ``window`` words of a benchmark item.

    Returns, per row of ``docs``, the id column, n_words, n_hit (marked words), spans (of marked words, first and end;
    they may overlap) and items (ids of the items found, as sorted strings). Items with fewer words than a window
    count as a whole. Case is ignored for A-Z. Null and empty texts have no words and no hits, items without words or id are never found,
    repeated rows get equal results, and an empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "benchmark-passages")

    def texts(table: DataFrame, key: str, text: str) -> DataFrame:
        return table.select(F.col(key).alias("id"), F.xxhash64(key, text).alias("row"), F.col(text).alias("text"))

    items = scratch.table(_marked(texts(benchmark, item_id_col, item_text_col).where("id is not null"), window, gram, 1)
                          .select(F.col("id").cast("string").alias("item"), F.inline("seeds")).distinct(), "items")
    short = tuple(r[0] for r in items.where("size(before) = 0").select("size").distinct().collect()) if gram < window else ()
    marked = scratch.table(_marked(texts(docs, id_col, text_col), window, gram, 0, HashFilter(items.select("gram")), short), "documents")

    hit = marked.where("size(seeds) > 0")
    seeds = hit.select("row", F.inline("seeds")).alias("d").join(items.alias("i"), F.expr(
        "d.gram = i.gram and d.size = i.size and size(d.before) = size(i.before)"))
    spans = seeds.select("row", "item", "d.start", "d.size", F.expr(_agreeing("d.before", "i.before")).alias("left"),
                         F.expr(_agreeing("d.after", "i.after")).alias("right"), F.size("d.before").alias("reach")).where(
        f"reach = 0 or size + left + right >= {window}")
    found = spans.groupBy("row").agg(
        F.sort_array(F.collect_set(F.struct((F.col("start") - F.col("left")).alias("first"),
                                            (F.col("start") + F.col("size") + F.col("right")).alias("end")))).alias("spans"),
        F.sort_array(F.collect_set("item")).alias("items"))
    covered = F.expr("""aggregate(spans, struct(0L as hit, 0L as upto), (s, x) -> struct(
        s.hit + greatest(0L, x.end - greatest(x.first, s.upto)) as hit, greatest(x.end, s.upto) as upto), s -> s.hit)""")
    columns = [F.col("id").alias(id_col), "n_words", F.coalesce(covered, F.lit(0)).cast("long").alias("n_hit"),
               *(F.coalesce(c, F.expr(f"cast(array() as {kind})")).alias(c) for c, kind in (
                   ("spans", "array<struct<first: long, end: long>>"), ("items", "array<string>")))]
    nothing = marked.where("size(seeds) = 0").withColumns(
        {c: F.lit(None).cast(found.schema[c].dataType) for c in ("spans", "items")})
    return hit.join(found, "row", "left").select(columns).unionByName(nothing.select(columns))
