"""Near-duplicate documents by MinHash with one permutation.

Each document's distinct word shingles are hashed once. The hash range is cut
into bins, each bin keeps its smallest hash, and an empty bin borrows the value
of a bin chosen by a fixed permutation of its own (optimal densification). Groups
of bins form bands, and documents that agree on a band share a bucket.

Every bucket links its members to one hub, the one that shares most buckets, so candidate pairs grow with the
memberships and not with their square. All candidates are confirmed on the full shingle sets.
Neighbours of a hub that are still in different components afterwards are compared in a second
pass, unless their distances to the hub rule a link out (Jaccard distance is a metric).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.components import connected_components
from adlens.llm.hash_filter import HashFilter
from adlens.llm.scratch import Scratch
from adlens.llm.words import U64, mix, shingle_hashes, slices, text_bytes, word_hashes, word_spans

BINS = 128
CELL = 512  # neighbours of a hub on each side of a cell of comparisons


@lru_cache(maxsize=1)
def _donors() -> np.ndarray:
    """For every bin, the order in which it asks the others for a value."""
    order = np.arange(BINS, dtype=U64)
    return np.argsort(mix(order[:, None] * U64(BINS) + order[None, :] + U64(1)), axis=1)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``BINS`` values per sorted, non-empty shingle set."""
    edges = np.arange(BINS, dtype=U64) << U64(64 - 7)
    out, full = np.zeros((len(sets), BINS), U64), np.zeros((len(sets), BINS), bool)
    for i, s in enumerate(sets):
        at = np.searchsorted(s, edges)
        full[i] = np.diff(at, append=len(s)) > 0
        out[i, full[i]] = s[at[full[i]]]
    own, (row, empty) = full.copy(), np.nonzero(~full)
    for k in range(BINS):
        if not len(row):
            break
        donor = _donors()[empty, k]
        found = own[row, donor]
        out[row[found], empty[found]] = out[row[found], donor[found]]
        row, empty = row[~found], empty[~found]
    return out


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    raw, offsets = text_bytes(column)
    starts, ends, rows = word_spans(raw, offsets)
    shingles, bounds = shingle_hashes(word_hashes(raw, starts, ends), rows, size)
    return [np.unique(shingles[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def set_ids(sets: list[np.ndarray]) -> pa.Array:
    """A 64-bit hash of each whole set; null for an empty one."""
    ids = mix(np.array([mix(s).sum(dtype=U64) + U64(len(s)) for s in sets], U64)).view(np.int64)
    return pa.array(ids, mask=np.array([not len(s) for s in sets], bool))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                    percent: int = 80, band_bins: int = 4) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Returns, per row of ``docs``, the id column, n_shingles, component_id (the smallest id
    reachable over links), row_hash (of id and text) and kept (the row's id is that smallest one). Texts are compared without
    ASCII case. Null, empty and blank texts have no shingles, link with nothing and are kept. Repeated
    rows share a component. A null id gets the component's smallest id and is kept only if there is none.
    At a similarity of 0.8 and the default bands a pair shares no bucket with a chance of 5e-8.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("row"),
                        F.col(text_col).alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(batch.column("text"), shingle_words)
            some = [i for i, s in enumerate(sets) if len(s)]
            bins = signatures([sets[i] for i in some])
            keys = np.zeros((len(some), BINS // band_bins), U64)
            for j in range(band_bins):
                keys = mix(keys * U64(31) + bins[:, j::band_bins])
            keys = mix(keys + np.arange(keys.shape[1], dtype=U64)).view(np.int64)
            ends = np.cumsum([0] + [keys.shape[1] * bool(len(s)) for s in sets]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("row"), pa.array([len(s) for s in sets], pa.int64()), set_ids(sets),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel()))],
                names=["id", "row", "n_shingles", "node", "bands"])

    id_type = docs.schema[id_col].dataType.simpleString()
    signed = scratch.table(texts.mapInArrow(
        sign, f"id {id_type}, row long, n_shingles long, node long, bands array<long>"), "signatures")

    members = scratch.table(signed.where("node is not null").dropDuplicates(["node"])
                            .select("node", "n_shingles", "row", F.explode("bands").alias("bucket")), "members")
    sizes = members.groupBy("bucket").agg(F.count("*").alias("others")).where("others > 1")
    crowded = scratch.table(members.join(sizes, "bucket"), "crowded")
    # The original of a group of edited copies shares more buckets with them than they do with each other.
    weight = crowded.groupBy("node").agg(F.sum("others").alias("weight"))
    hubs = crowded.join(weight, "node").groupBy("bucket").agg(F.max(F.struct("weight", "node"))["node"].alias("hub"))
    shared = scratch.table(crowded.drop("others").join(hubs, "bucket"), "shared")
    stars = shared.where("node <> hub").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()

    sets = scratch.table(_sets(texts, HashFilter(shared.select("row")), shingle_words).dropDuplicates(["node"]), "sets")
    near = scratch.table(_similarities(stars, sets), "stars")
    linked = near.where(f"100 * common >= {percent} * total").select("a", "b")
    roots = connected_components(linked, scratch, "stars-joined")

    late = _late_links(near, roots, sets, percent)
    roots = connected_components(late.unionByName(roots.toDF("a", "b")), scratch)

    # Written tables between the joins let Spark split a join partition that holds a large group.
    nodes = scratch.table(signed.where("node is not null").groupBy("node").agg(F.min("id").alias("least"))
                          .join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")), "nodes")
    smallest = scratch.table(nodes.groupBy("root").agg(F.min("least").alias("component")), "roots")
    components = scratch.table(nodes.join(smallest, "root").select("node", "component"), "components-named")
    result = (signed.drop("bands").join(components, "node", "left")
              .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"),
                      F.col("row").alias("row_hash")))
    scratch.drop("members", "crowded", "shared", "sets", "stars", "nodes", "roots")
    return result.withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that ``near_duplicates`` keeps, one for each group, even if an id is repeated."""
    scratch = Scratch(docs.sparkSession, "kept-documents")
    found = near_duplicates(docs, id_col, text_col, **options)
    # Only rows that go or are repeated need a join; all others pass without a shuffle.
    changed = scratch.table(found.groupBy("row_hash").agg(F.count("*").alias("rows"), F.first("kept").alias("kept"))
                            .where("rows > 1 or not kept"), "changed")
    hashed = F.xxhash64(id_col, text_col)
    marked = HashFilter(changed.select("row_hash")).marked(docs, hashed, "may change")
    untouched, rest = marked.where("not `may change`").drop("may change"), marked.where("`may change`").drop("may change")
    repeated = rest.join(changed.where("kept"), hashed == F.col("row_hash"), "left_semi").dropDuplicates([id_col, text_col])
    return untouched.unionByName(rest.join(changed, hashed == F.col("row_hash"), "left_anti")).unionByName(repeated)


def _sets(texts: DataFrame, wanted: HashFilter, size: int) -> DataFrame:
    """The whole shingle set of each text whose row is wanted, by set id; a few others may be among them."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            batch = batch.filter(pa.array(wanted.may_hold(batch.column("row").to_numpy())))
            sets = shingle_sets(batch.column("text"), size)
            ends = np.cumsum([0] + [len(s) for s in sets]).astype(np.int32)
            flat = np.concatenate([*sets, np.zeros(0, U64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [set_ids(sets), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))], names=["node", "shingles"])

    return texts.select("row", "text").mapInArrow(build, "node long, shingles array<long>")


def _similarities(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Shared and total shingle counts of each pair of sets."""
    left = pairs.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b")), "b")
    both = left.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a")), "a")
    common = F.size(F.array_intersect("of_a", "of_b"))
    return (both.select("a", "b", common.alias("common"), (F.size("of_a") + F.size("of_b")).alias("sizes"))
            .select("a", "b", "common", (F.col("sizes") - F.col("common")).alias("total")))


def _late_links(near: DataFrame, roots: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between neighbours of a hub that lie in different components.

    Only neighbours that the hub itself doesn't link can have such links. They are compared with the others
    inside the join, so that nothing but links leaves it; a hub's pairs are dealt to a grid of cells of bounded size.
    """
    known = (near.select(F.col("a").alias("hub"), F.col("b").alias("node"), (F.col("common") / F.col("total")).alias("s"))
             .join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    loose = known.where(f"100 * s < {percent}")
    cells = lambda n: F.floor(n / CELL) + 1
    parts = known.groupBy("hub").agg(F.count_if(F.col("s") * 100 < percent).alias("loose"), F.count("*").alias("all")).where(
        "loose > 0").select("hub", cells(F.col("loose")).alias("rows"), cells(F.col("all")).alias("columns"))
    own = lambda number: F.pmod(F.xxhash64("node"), number)
    every = lambda number: F.explode(F.sequence(F.lit(0).cast("long"), F.col(number) - 1))
    one = (loose.join(parts, "hub").join(sets, "node").withColumn("row", own("rows")).withColumn("column", every("columns")).alias("one"))
    two = (known.join(parts, "hub").join(sets, "node").withColumn("column", own("columns")).withColumn("row", every("rows")).alias("two"))
    return one.join(two, F.expr(f"""
        one.hub = two.hub and one.row = two.row and one.column = two.column and one.root <> two.root
        and abs(one.s - two.s) <= {1 - percent / 100 + 1e-9}
        and 100 * least(size(one.shingles), size(two.shingles)) >= {percent} * greatest(size(one.shingles), size(two.shingles))
        and (100 + {percent}) * size(array_intersect(one.shingles, two.shingles))
            >= {percent} * (size(one.shingles) + size(two.shingles))""")).select(
        F.col("one.node").alias("a"), F.col("two.node").alias("b"))
