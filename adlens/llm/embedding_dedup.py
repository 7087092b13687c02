"""Near-duplicate vectors by a subspace pigeonhole join.

Unit vectors with a cosine of at least c lie within a squared distance of 2 - 2c. After a random rotation each
vector is split into blocks. If every block distance exceeded its proportional share of that budget, so would
their sum, so a near pair is within budget in some block. Each block joins by range: vectors meet in the grid cell
of their midpoint, which lies within half the radius of both.

The join runs twice. First only the block itself travels, one byte for each coordinate, and tells which vectors have a neighbour
there. Then whole vectors follow for these alone, and pairs are verified exactly, each in the first block that admits it, so
it counts once. Pairs never leave a task: it returns link counts and local groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.components import connected_components
from adlens.llm.hash_filter import HashFilter
from adlens.llm.scratch import Scratch

BLOCKS = 8
GRID_DIMS = 2  # leading coordinates of a block that form its grid
CELL_RADII = 2.0  # width of a grid cell in join radii
CELL_ROWS = 4096  # larger cells are compared chunk by chunk in several tasks
SLACK = 1e-4  # for rounding; candidates are verified exactly
TILE = 128
CELL = ["of", "place"]


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", group_col: str = "label",
                 least_cosine: float = 0.98) -> DataFrame:
    """Link vectors of one group whose cosine is ``least_cosine`` or more.

    Returns, per row, the id column, n_links (other rows linked directly), component_id (smallest id reachable) and kept (the
    row's id is that smallest one). Vectors that are null, empty, zero or hold null or non-finite components, and rows without a
    group, link with nothing. Equal vectors count as links of each other but are compared once. Vectors of different sizes don't link.
    A null id gets its component's smallest id and is kept only if there is none.
    """
    scratch = Scratch(vectors.sparkSession, "near-vectors")
    vector = F.col(vector_col).cast("array<double>")
    sound = (F.col(group_col).isNotNull() & (F.size(vector) > 0) & F.exists(vector, lambda x: x != 0)
             & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    kind = "array<float>" if vectors.schema[vector_col].dataType.simpleString() == "array<float>" else "array<double>"
    rows = vectors.select(F.col(id_col).alias("id"), F.when(F.coalesce(sound, F.lit(False)), F.xxhash64(group_col, vector)).alias("node"),
                          F.col(group_col).cast("string").alias("of"), F.col(vector_col).cast(kind).alias("vector"))
    named = scratch.table(rows.select("id", "node"), "ids")
    copies = named.where("node is not null").groupBy("node").agg(F.min("id").alias("least"), F.count("*").alias("n"))

    budget = 2 - 2 * least_cosine
    once = _distinct(rows.drop("id").where("node is not null"), copies)
    close = scratch.table(_in_chunks(_cells(once, budget)).groupBy(*CELL, "one", "two").applyInArrow(
        lambda cell: _with_neighbours(cell, budget), "of string, place long, node long").distinct(), "close")
    wanted = HashFilter(close.select("node")).marked(once, F.col("node"), "wanted").where("wanted").select("node", "vector")
    whole = _in_chunks(close).join(wanted, "node").join(copies.select("node", "n"), "node")
    found = scratch.table(whole.groupBy(*CELL, "one", "two").applyInPandas(
        lambda cell: _verify(cell, least_cosine, budget), "node long, links long, root long"), "found")

    roots = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")), scratch)
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = (copies.join(links, "node", "left").join(roots, "node", "left")
             .withColumn("root", F.coalesce("root", "node")).withColumn("links", F.coalesce("links", F.lit(0)) + F.col("n") - 1))
    lowest = nodes.groupBy("root").agg(F.min("least").alias("lowest"))
    placed = scratch.table(nodes.join(lowest, "root").select("node", "links", "lowest"), "placed")
    result = named.join(placed, "node", "left").select(
        F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("lowest", "id").alias("component_id"))
    scratch.drop("close", "found")
    return result.withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))


def rotation(size: int) -> np.ndarray:
    """A fixed random rotation."""
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


def block_edges(size: int) -> np.ndarray:
    """First coordinate of each block, and the end; small vectors have fewer blocks."""
    return np.linspace(0, size, min(BLOCKS, size) + 1).astype(int)


def _distinct(rows: DataFrame, copies: DataFrame) -> DataFrame:
    """One row for each node. Only vectors that occur more than once are shuffled."""
    marked = HashFilter(copies.where("n > 1").select("node")).marked(rows, F.col("node"), "repeated")
    single, repeated = (marked.where(which).drop("repeated") for which in ("not repeated", "repeated"))
    return single.unionByName(repeated.dropDuplicates(["node"]))


def _in_chunks(cells: DataFrame) -> DataFrame:
    """Deal the rows of large cells to pairs of chunks, so that each chunk meets every other one and itself in a task of its own."""
    large = (cells.groupBy(*CELL).agg(F.count("*").alias("rows")).where(F.col("rows") > CELL_ROWS)
             .select(*CELL, F.ceil(F.col("rows") / CELL_ROWS).alias("chunks")))
    dealt = (cells.join(large, CELL, "left").withColumn("chunks", F.coalesce("chunks", F.lit(1)))
             .withColumn("mine", F.pmod("node", "chunks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), (F.col("chunks") - 1).cast("int")))))
    return (dealt.withColumn("one", F.least("mine", "other")).withColumn("two", F.greatest("mine", "other"))
            .drop("chunks", "other"))


def _cells(rows: DataFrame, budget: float) -> DataFrame:
    """Every grid cell that may hold the midpoint of a vector and a near one, for each block, with the block in bytes."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000).to_pandas()
                for size, same in part.groupby(part["vector"].map(len)):
                    yield from _placed(same, int(size), budget)

    return rows.select("node", "of", "vector").mapInArrow(place, "of string, place long, node long, code binary")


def _unit(vectors: pd.Series) -> np.ndarray:
    whole = np.stack(vectors.to_numpy()).astype(float)
    scaled = whole / np.abs(whole).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _radius(size: int, block: int, budget: float) -> tuple[float, float]:
    """Join radius of a block, and the step between its byte codes: rounding moves a distance by a quarter radius at most."""
    dims = np.diff(block_edges(size))[block]
    radius = np.sqrt(budget * dims / size + SLACK)
    return radius, radius / 4 / np.sqrt(dims)


def _pack(size: int, block: int, cell: np.ndarray) -> np.ndarray:
    """Vector size, block and cell in one number. Cells are at least 0.02 wide, so their numbers fit into 8 bits."""
    place = np.full(len(cell), size * BLOCKS + block, np.int64)
    for number in cell.T:
        place = place * 256 + number.astype(np.int64) + 128
    return place


def _unpack(place: int, dims: int = GRID_DIMS) -> tuple[int, int, np.ndarray]:
    head = place >> 8 * dims
    return head // BLOCKS, head % BLOCKS, np.array([(place >> 8 * k & 255) - 128 for k in reversed(range(dims))])


def _placed(rows: pd.DataFrame, size: int, budget: float) -> Iterator[pa.RecordBatch]:
    turned = _unit(rows["vector"]) @ rotation(size)
    edges = block_edges(size)
    for block, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
        radius, step = _radius(size, block, budget)
        code = np.clip(np.rint(turned[:, a:b] / step), -127, 127).astype(np.int8)
        width, x = CELL_RADII * radius, _grid(turned, a, b)
        home = np.floor(x / width)
        inside = x - home * width
        for move in map(np.array, product((-1, 0, 1), repeat=min(GRID_DIMS, b - a))):
            move = np.pad(move, (0, GRID_DIMS - len(move)))
            gap = np.where(move < 0, inside, np.where(move > 0, width - inside, 0.0))
            near = np.flatnonzero((gap ** 2).sum(1) <= (radius / 2) ** 2 * 1.001)
            if len(near):
                codes = pa.FixedSizeBinaryArray.from_buffers(pa.binary(int(b - a)), len(near), [None, pa.py_buffer(code[near].tobytes())])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows["of"].to_numpy()[near], pa.string()), pa.array(_pack(size, block, home[near] + move)),
                     pa.array(rows["node"].to_numpy()[near]), codes.cast(pa.binary())], names=["of", "place", "node", "code"])


def _grid(turned: np.ndarray, a: int, b: int) -> np.ndarray:
    """The coordinates that place a vector in the grid of a block; short blocks are filled up with zeros."""
    x = turned[:, a:min(a + GRID_DIMS, b)]
    return np.pad(x, ((0, 0), (0, GRID_DIMS - x.shape[1])))


def _with_neighbours(cell: pa.Table, budget: float) -> pa.Table:
    """The vectors of a cell that may have another one within the radius of the block, with the midpoint in this cell."""
    code = np.frombuffer(b"".join(cell["code"].to_pylist()), np.int8).reshape(len(cell), -1).astype(np.float32)
    size, block, number = _unpack(cell["place"][0].as_py())
    radius, step = _radius(size, block, budget)
    width, x = CELL_RADII * radius, _grid(code, 0, code.shape[1]) * step
    cut = (np.abs(code) == 127).any(1)  # codes at the end of the range say nothing about the midpoint
    square, found = (code ** 2).sum(1), np.zeros(len(cell), bool)
    for at in range(0, len(cell), TILE):
        tile = slice(at, at + TILE)
        i, j = np.nonzero(square[tile, None] + square - 2 * code[tile] @ code.T <= 25.1 * code.shape[1])
        i += at
        i, j = i[i < j], j[i < j]
        middle = np.abs((x[i] + x[j]) / 2 - (number + 0.5) * width) <= width / 2 + step
        good = middle.all(1) | cut[i] | cut[j]
        found[i[good]] = found[j[good]] = True
    return cell.select(["of", "place", "node"]).filter(pa.array(found))


def _turned(unit: np.ndarray) -> np.ndarray:
    """Rotated vectors, added up in a fixed order: all tasks that meet a vector must agree to the last bit."""
    total = np.zeros_like(unit)
    for column, row in zip(unit.T, rotation(unit.shape[1]), strict=True):
        total += column[:, None] * row
    return total


def _verify(rows: pd.DataFrame, least_cosine: float, budget: float) -> pd.DataFrame:
    """Links among the vectors of a cell (or between two of its chunks) that this cell has to count."""
    rows = rows.sort_values("node")
    node, copies, mine = (rows[c].to_numpy() for c in ("node", "n", "mine"))
    one, two = int(rows["one"].iloc[0]), int(rows["two"].iloc[0])
    size, block, cell = _unpack(int(rows["place"].iloc[0]))
    unit = _unit(rows["vector"])
    turned, edges = _turned(unit), block_edges(size)
    radii = np.array([_radius(size, k, budget)[0] for k in range(len(edges) - 1)])
    grid = _grid(turned, edges[block], edges[block + 1])
    links, root = np.zeros(len(rows), np.int64), np.arange(len(rows))
    for at in range(0, len(rows), TILE):
        tile = slice(at, at + TILE)
        i, j = np.nonzero(unit[tile] @ unit.T >= least_cosine - 1e-9)
        i += at
        keep = (i < j) & (np.minimum(mine[i], mine[j]) == one) & (np.maximum(mine[i], mine[j]) == two)
        i, j = i[keep], j[keep]
        for k in range(0, len(i), 50_000):
            p, q = i[k:k + 50_000], j[k:k + 50_000]
            apart = np.add.reduceat((turned[p] - turned[q]) ** 2, edges[:-1], axis=1)
            first = np.argmax(apart <= radii ** 2, axis=1)
            middle = np.floor((grid[p] + grid[q]) / 2 / (CELL_RADII * radii[block]))
            good = ((first == block) & (middle == cell).all(1) & ((unit[p] * unit[q]).sum(1) >= least_cosine))
            p, q = p[good], q[good]
            np.add.at(links, p, copies[q])
            np.add.at(links, q, copies[p])
            _union(root, p, q)
    some = links > 0
    return pd.DataFrame({"node": node[some], "links": links[some], "root": node[root[some]]})


def _union(root: np.ndarray, p: np.ndarray, q: np.ndarray) -> None:
    """Lower both ends of every link to the smaller root until nothing changes."""
    while len(p):
        low = np.minimum(root[p], root[q])
        np.minimum.at(root, root[p], low)
        np.minimum.at(root, root[q], low)
        while (root[root] != root).any():
            root[:] = root[root]
        apart = root[p] != root[q]
        p, q = p[apart], q[apart]
