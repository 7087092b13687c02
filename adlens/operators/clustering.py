"""K-means segmentation, nearest-centroid assignment and cluster quality scores.

Fitting is Lloyd's k-means from random starts, written as DataFrame
aggregations: every restart advances in the same pass over the rows, and a
fit stops at an exact fixed point, where every centroid is the mean of its
members. Segments are renumbered by ascending centroid, so the result does
not depend on the order the starts found them in.

Rows that repeat the same feature vector can be collapsed first into one
weighted row (``weight_col``); weighted k-means on the distinct vectors is the
same problem as k-means on all rows, and at event grain it shrinks billions of
rows to the number of distinct feature combinations.

Assignments are SQL expressions over the feature columns with the centroids
as literals, so scoring a table is a projection inside whole-stage codegen.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.operators.splits import sample_exact_rule


def _q(c: str) -> str:
    return f"`{c}`"


def sq_distance_sql(cols: list[str], center) -> str:
    return " + ".join(f"POWER(CAST({_q(c)} AS DOUBLE) - ({float(v)!r}), 2)" for c, v in zip(cols, center))


def _any_null_sql(cols: list[str]) -> str:
    return " OR ".join(f"{_q(c)} IS NULL" for c in cols)


def nearest_sql(cols: list[str], centers) -> str:
    """SQL for named_struct(d2, id) of the nearest center (ties to the lower id); null
    when any feature is null."""
    items = ", ".join(f"named_struct('d2', {sq_distance_sql(cols, c)}, 'id', {i})" for i, c in enumerate(centers))
    return f"CASE WHEN {_any_null_sql(cols)} THEN NULL ELSE array_min(array({items})) END"


def assign_columns(cols: list[str], centers, cluster: str = "cluster_id", distance: str | None = None) -> list[Column]:
    """cluster id of the nearest center by plain Euclidean distance, and optionally the distance."""
    nearest = F.expr(nearest_sql(cols, centers))
    out = [nearest["id"].cast("int").alias(cluster)]
    if distance:
        out.append(F.sqrt(nearest["d2"]).alias(distance))
    return out


@dataclass
class KMeansResult:
    cols: list[str]
    centers: list[list[float]]
    sizes: list[float]
    cost: float
    restarts_costs: list[float]

    @property
    def k(self) -> int:
        return len(self.centers)

    def assign(self, cluster: str = "cluster_id", distance: str | None = None) -> list[Column]:
        return assign_columns(self.cols, self.centers, cluster, distance)

    def centers_frame(self, spark, id_col: str = "cluster_id") -> DataFrame:
        rows = [(i, *[float(v) for v in c], float(s)) for i, (c, s) in enumerate(zip(self.centers, self.sizes))]
        schema = f"{id_col} int, " + ", ".join(f"{_q(c)} double" for c in self.cols) + ", size double"
        return spark.createDataFrame(rows, schema)


def _weighted_means(df: DataFrame, cols: list[str], centers, weight: str | None) -> tuple[dict, float]:
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    nearest = F.expr(nearest_sql(cols, centers))
    a = df.select(nearest.alias("_n"), w.alias("_w"), *[F.col(c).cast("double").alias(c) for c in cols]).where(
        F.col("_n").isNotNull())
    g = a.groupBy(F.col("_n.id").alias("id")).agg(
        F.sum("_w").alias("_sw"), F.sum(F.col("_w") * F.col("_n.d2")).alias("_cost"),
        *[F.sum(F.col("_w") * F.col(c)).alias(c) for c in cols]).collect()
    means = {r["id"]: ([r[c] / r["_sw"] for c in cols], r["_sw"]) for r in g}
    return means, float(sum(r["_cost"] for r in g))


def polish(df: DataFrame, cols: list[str], centers, weight: str | None = None, max_steps: int = 100):
    """Exact Lloyd steps from ``centers`` until each centroid is the mean of its members.

    Returns (centers, sizes, cost). A center that loses all members moves to the
    row farthest from its nearest center, so every id stays in use.
    """
    centers = [list(map(float, c)) for c in centers]
    cost = math.inf
    sizes = [0.0] * len(centers)
    for _ in range(max_steps):
        means, _ = _weighted_means(df, cols, centers, weight)
        new = []
        for i, c in enumerate(centers):
            new.append(means[i][0] if i in means else c)
        missing = [i for i in range(len(centers)) if i not in means]
        if missing:
            far = (df.select(*[F.col(c).cast("double").alias(c) for c in cols],
                             F.expr(nearest_sql(cols, new))["d2"].alias("_d2"))
                   .where(F.col("_d2").isNotNull()).orderBy(F.desc("_d2")).limit(len(missing)).collect())
            for i, r in zip(missing, far):
                new[i] = [r[c] for c in cols]
        moved = max(abs(a - b) for c0, c1 in zip(centers, new) for a, b in zip(c0, c1))
        centers = new
        if moved <= 1e-12 and not missing:
            break
    means, cost = _weighted_means(df, cols, centers, weight)
    sizes = [means[i][1] if i in means else 0.0 for i in range(len(centers))]
    return centers, sizes, cost


def _start_rows(data: DataFrame, cols: list[str], n: int, seed: int, restarts: int) -> dict:
    """For each restart, the ``n`` distinct feature vectors with the smallest seeded hash.

    One job: every task keeps a running ``n`` smallest per restart over its
    Arrow batches (memory bounded by restarts × n, not by the partition), and
    only those restarts × n × tasks rows reach the driver, which merges them.
    """
    distinct = data.select(*cols).distinct()
    hashed = distinct.select(*cols, *[F.xxhash64(F.lit(seed), F.lit(r), *[F.col(c) for c in cols]).alias(f"_h{r}")
                                      for r in range(restarts)])

    def fn(batches):
        kept: dict = {}
        for pdf in batches:
            if pdf.empty:
                continue
            for r in range(restarts):
                top = pdf.nsmallest(n, f"_h{r}", keep="all")
                cand = pd.DataFrame({"_h": top[f"_h{r}"].to_numpy(), **{c: top[c].to_numpy() for c in cols}})
                both = cand if r not in kept else pd.concat([kept[r], cand], ignore_index=True)
                kept[r] = both.nsmallest(n, "_h", keep="all")
        for r, top in kept.items():
            out = top.copy()
            out.insert(0, "r", r)
            yield out

    schema = "r int, _h long, " + ", ".join(f"{_q(c)} double" for c in cols)
    rows = hashed.mapInPandas(fn, schema).collect()
    picked: dict = {r: [] for r in range(restarts)}
    for row in sorted(rows, key=lambda x: (x["r"], x["_h"], tuple(x[c] for c in cols))):
        if len(picked[row["r"]]) < n:
            picked[row["r"]].append([float(row[c]) for c in cols])
    return picked


# Rows that one task assigns in a pass. Small tables still spread over several tasks; on large ones a task
# takes more rows, so the number of tasks grows slower than the table.
TASK_ROWS = (20_000, 250_000)


def _row_blocks(data: DataFrame, cols: list[str], weight: str | None) -> DataFrame:
    """The rows packed as arrays of doubles (``x`` and the weights ``w``), one pair for each Arrow batch.

    A fit passes over the same rows up to some hundred times; packed once, they reach NumPy without being converted again."""
    n, (few, many) = data.count(), TASK_ROWS
    tasks = max(1, min(-(-n // few), max(data.sparkSession.sparkContext.defaultParallelism, -(-n // many))))

    def pack(batches):
        for pdf in batches:
            if len(pdf):
                w = pdf[weight].to_numpy(dtype=float) if weight else np.ones(len(pdf))
                yield pd.DataFrame({"x": [pdf[cols].to_numpy(dtype=float).tobytes()], "w": [w.tobytes()]})

    return data.repartition(tasks).mapInPandas(pack, "x binary, w binary")


def _partial_sums_fn(cols: list[str], runs: dict, weight: str | None, previous: dict | None = None, step: int = 2048):
    """Per task: nearest center of every row under every restart (ties to the
    lower id), and per (restart, cluster) the weight, cost and weighted feature sums,
    and the weight of rows whose nearest center differs from the one under the
    restart's ``previous`` centers (when given)."""
    centers = {r: np.asarray(c, dtype=float) for r, c in runs.items()}
    before = {r: np.asarray(c, dtype=float) for r, c in (previous or {}).items()}
    d = len(cols)

    def members(x, around):
        """For every center, which rows have it as their nearest."""
        far = (around ** 2).sum(axis=1)[:, None] - 2.0 * (around @ x.T)
        hits = far == far.min(axis=0)
        return hits if np.count_nonzero(hits) == len(x) else hits & (hits.cumsum(axis=0) == 1)

    def fn(batches):
        acc = {r: np.zeros((len(c), d + 3)) for r, c in centers.items()}
        for pdf in batches:
            if pdf.empty:
                continue
            every = pdf[cols].to_numpy(dtype=float)
            weights = pdf[weight].to_numpy(dtype=float) if weight else np.ones(len(every))
            # Distances are taken around the middle of the rows, so that large common offsets cost no precision.
            middle = every.mean(axis=0)
            for s in range(0, len(every), step):
                x, w = every[s:s + step] - middle, weights[s:s + step]
                values = np.column_stack([np.ones(len(x)), (x ** 2).sum(axis=1), x])
                for r, c in centers.items():
                    near = c - middle
                    hits = members(x, near)
                    sums = (hits * w) @ values
                    size, inner = sums[:, 0], sums[:, 2:]
                    acc[r][:, 0] += size
                    acc[r][:, 1] += np.maximum(sums[:, 1] - 2 * (near * inner).sum(axis=1) + size * (near ** 2).sum(axis=1), 0)
                    acc[r][:, 2:2 + d] += inner + size[:, None] * middle
                    if r in before:
                        acc[r][:, 2 + d] += (hits & ~members(x, before[r] - middle)) @ w
        rows = [(r, i, *acc[r][i].tolist()) for r in acc for i in range(acc[r].shape[0]) if acc[r][i, 0] > 0]
        yield pd.DataFrame(rows, columns=["r", "id", "_sw", "_cost"] + [f"_s{j}" for j in range(d)] + ["_chg"])
    return fn


def _lloyd_pass(blocks: DataFrame, cols: list[str], runs: dict, previous: dict | None = None) -> tuple[dict, dict]:
    """One assignment-and-mean pass for every active restart at once.

    Each task assigns its packed rows under every restart's centers in NumPy
    and returns only restarts × k partial sums, which are added up in the order of
    the tasks. Returns {restart: {cluster: (mean, weight, cost)}} and,
    per restart with ``previous`` centers, the weight of rows that changed cluster.
    """
    d = len(cols)
    names = [f"_s{j}" for j in range(d)]
    sums_of = _partial_sums_fn(names, runs, "_w", previous)

    def fn(batches):
        return sums_of(pd.DataFrame(np.frombuffer(x).reshape(-1, d), columns=names).assign(_w=np.frombuffer(w))
                       for pdf in batches for x, w in zip(pdf["x"], pdf["w"]))

    schema = "r int, id int, _sw double, _cost double, " + ", ".join(f"{n} double" for n in names) + ", _chg double"
    out: dict = {r: {} for r in runs}
    changed: dict = {r: 0.0 for r in runs}
    added = blocks.mapInPandas(fn, schema).toPandas().groupby(["r", "id"]).sum()
    for (r, i), (size, cost, *sums, chg) in zip(added.index, added.to_numpy().tolist()):
        out[r][i] = [v / size for v in sums], size, cost
        changed[r] += chg
    return out, changed


def kmeans_fit_many(df: DataFrame, cols: list[str], ks: list[int], seed: int = 0, restarts: int = 10,
                    max_iter: int = 300, weight_col: str | None = None, tol: float = 0.0) -> dict:
    """Best of ``restarts`` random-start Lloyd k-means fits for every k in ``ks``
    (lowest within-segment sum of squares), each renumbered by ascending centroid.

    Start r of every k takes the first k of one seeded order of the distinct
    rows. All starts of all k iterate together, one pass over the rows per
    iteration, until the means of the assignment equal the centers (within
    ``tol``): at that fixed point every centroid is the mean of its members
    and every row sits with its nearest centroid. A center left without
    members in a winning start moves to the row farthest from its center, so
    every id is used. Returns {k: KMeansResult}.
    """
    data = df.select(*[F.col(c).cast("double").alias(c) for c in cols],
                     *([F.col(weight_col).cast("double").alias(weight_col)] if weight_col else []))
    data = data.dropna(subset=cols).persist()
    blocks = _row_blocks(data, cols, weight_col).persist()
    try:
        starts = _start_rows(data, cols, max(ks), seed, restarts)
        runs = {(k, r): starts[r][:k] for k in ks for r in range(restarts) if starts[r]}
        if not runs:
            raise ValueError("no rows with complete features to cluster")
        final: dict = {}
        previous: dict = {}
        for _ in range(max_iter):
            if not runs:
                break
            keyed = dict(enumerate(runs))
            res, changed = _lloyd_pass(blocks, cols, {i: runs[key] for i, key in keyed.items()},
                                       {i: previous[key] for i, key in keyed.items() if key in previous})
            nxt = {}
            for i, key in keyed.items():
                centers, got = runs[key], res[i]
                new = [got[j][0] if j in got else c for j, c in enumerate(centers)]
                moved = max(abs(a - b) for c0, c1 in zip(centers, new) for a, b in zip(c0, c1))
                # No row changed cluster since the previous centers: these centers are the
                # means of exactly these members. This holds however the partial sums were
                # ordered, where an exact comparison of the means could miss it by a bit.
                settled = key in previous and changed[i] == 0 and all(j in got for j in range(len(centers)))
                if moved <= tol or settled:
                    final[key] = (centers, sum(v[2] for v in got.values()),
                                  [got[j][1] if j in got else 0.0 for j in range(len(centers))])
                else:
                    nxt[key] = new
                    previous[key] = centers
            runs = nxt
        if runs:
            keyed = dict(enumerate(runs))
            res, _ = _lloyd_pass(blocks, cols, {i: runs[key] for i, key in keyed.items()})
            for i, key in keyed.items():
                got = res[i]
                final[key] = (runs[key], sum(v[2] for v in got.values()),
                              [got[j][1] if j in got else 0.0 for j in range(len(runs[key]))])
        out = {}
        for k in ks:
            mine = {r: final[(k, r)] for r in range(restarts) if (k, r) in final}
            best_r = min(mine, key=lambda r: (mine[r][1], r))
            centers, cost, sizes = mine[best_r]
            centers = [list(c) for c in centers]
            while len(centers) < k:
                centers.append(list(centers[-1]))
                sizes = list(sizes) + [0.0]
            if min(sizes) <= 0:
                centers, sizes, cost = polish(data, cols, centers, weight_col)
            order = sorted(range(len(centers)), key=lambda i: tuple(centers[i]))
            out[k] = KMeansResult(cols, [centers[i] for i in order], [sizes[i] for i in order], cost,
                                  [mine[r][1] for r in sorted(mine)])
        return out
    finally:
        blocks.unpersist()
        data.unpersist()


def kmeans_fit(df: DataFrame, cols: list[str], k: int, seed: int = 0, restarts: int = 10, max_iter: int = 300,
               weight_col: str | None = None, tol: float = 0.0) -> KMeansResult:
    """Best of ``restarts`` random-start k-means fits for one k (see ``kmeans_fit_many``)."""
    return kmeans_fit_many(df, cols, [k], seed, restarts, max_iter, weight_col, tol)[k]


# Scores -----------------------------------------------------------------------------

def _block_sums_fn(cols: list[str], seg: str, k: int, step: int = 512):
    """Distance sums of one block's points to each segment of another block."""
    def fn(points: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        x, ref_x = points[cols].to_numpy(dtype=float), others[cols].to_numpy(dtype=float)
        weights = np.zeros((len(others), k))
        weights[np.arange(len(others)), others[seg].to_numpy(dtype="int64")] = others["_n"]
        sums = np.zeros((len(x), k))
        for s in range(0, len(x), step):
            xb = x[s:s + step]
            d2 = (np.sum(xb * xb, axis=1)[:, None] + np.sum(ref_x * ref_x, axis=1)[None, :]
                  - 2.0 * xb @ ref_x.T)
            sums[s:s + step] = np.sqrt(np.maximum(d2, 0.0)) @ weights
        out = points[[seg, *cols, "_n"]].reset_index(drop=True)
        return out.join(pd.DataFrame(sums, columns=[f"_s{j}" for j in range(k)]))
    return fn


def silhouette(df: DataFrame, cols: list[str], seg: str, key: str, reference_limit: int = 20000) -> float | None:
    """Exact mean silhouette with plain Euclidean distance.

    Equal rows of a segment have equal scores, so they count as one weighted point. Points are dealt to hashed blocks of
    about ``reference_limit`` at most; a task sums the distances of each pair of blocks in numpy, and the sums are added up
    by point. Only segment sizes reach the driver. The cost grows with n², as the exact score must; use
    ``silhouette_sampled`` for big tables.
    """
    rows = df.select(F.col(key), F.col(seg).cast("long").alias(seg), *[F.col(c).cast("double").alias(c) for c in cols]).dropna()
    points = rows.groupBy(seg, *cols).agg(F.count("*").alias("_n")).persist()
    try:
        sizes = sorted((r[0], r[1], r[2]) for r in points.groupBy(seg).agg(F.sum("_n"), F.count("*")).collect())
        k = len(sizes)
        if k < 2:
            return None
        counts = [rows_in for _, rows_in, _ in sizes]
        indexed = points.withColumn(seg, F.expr("CASE " + " ".join(
            f"WHEN {_q(seg)} = {s} THEN {i}L" for i, (s, _, _) in enumerate(sizes)) + " END"))
        blocks = max(4, -(-sum(m for _, _, m in sizes) // reference_limit))
        own, every = F.pmod(F.xxhash64(seg, *cols), F.lit(blocks)), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
        scored = indexed.withColumn("_a", own).withColumn("_b", every)
        others = indexed.withColumn("_b", own).withColumn("_a", every)
        schema = ", ".join([f"{_q(seg)} long", *[f"{_q(c)} double" for c in cols], "_n long", *[f"_s{j} double" for j in range(k)]])
        sums = (scored.groupBy("_a", "_b").cogroup(others.groupBy("_a", "_b")).applyInPandas(_block_sums_fn(cols, seg, k), schema)
                .groupBy(seg, *cols, "_n").agg(*[F.sum(f"_s{j}").alias(f"_s{j}") for j in range(k)]))
        own_n = F.expr("CASE " + " ".join(f"WHEN {_q(seg)} = {j} THEN {counts[j]}" for j in range(k)) + " END")
        own_s = F.expr("CASE " + " ".join(f"WHEN {_q(seg)} = {j} THEN _s{j}" for j in range(k)) + " END")
        means = [F.when(F.col(seg) != j, F.col(f"_s{j}") / F.lit(float(counts[j]))) for j in range(k)]
        a = own_s / (own_n - F.lit(1)).cast("double")
        b = F.least(*means)
        s = (F.when(own_n <= 1, F.lit(0.0))
             .when((a == 0) & (b == 0), F.lit(0.0))
             .otherwise((b - a) / F.greatest(a, b)))
        return sums.agg(F.sum(s * F.col("_n")) / F.sum("_n")).collect()[0][0]
    finally:
        points.unpersist()


def silhouette_sampled(df: DataFrame, cols: list[str], seg: str, key: str, n: int = 10000,
                       seed: int = 42) -> tuple[float | None, int]:
    """Silhouette among a seeded sample of at most n rows (both scored and reference)."""
    rows = df.select(key, seg, *cols).dropna()
    sample = rows.where(sample_exact_rule(rows, key, n, seed))
    m = sample.count()
    return silhouette(sample, cols, seg, key), m


def centroid_scores(df: DataFrame, cols: list[str], seg: str, weight: str | None = None) -> dict:
    """Davies-Bouldin and Calinski-Harabasz indices from two aggregation passes.

    Pass one gives each segment's size and centroid; pass two each segment's
    mean distance and squared distance to its centroid. Only k rows ever
    reach the driver.
    """
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    rows = df.select(F.col(seg).alias("_seg"), w.alias("_w"), *[F.col(c).cast("double").alias(c) for c in cols]).dropna()
    g = rows.groupBy("_seg").agg(F.sum("_w").alias("_n"), *[F.sum(F.col("_w") * F.col(c)).alias(c) for c in cols]).collect()
    if len(g) < 2:
        return {"dbi": None, "ch": None}
    segs = sorted(r["_seg"] for r in g)
    cen = {r["_seg"]: np.array([r[c] / r["_n"] for c in cols]) for r in g}
    size = {r["_seg"]: r["_n"] for r in g}
    d2 = F.expr("CASE " + " ".join(f"WHEN _seg = {s} THEN {sq_distance_sql(cols, cen[s])}" for s in segs) + " END")
    h = rows.groupBy("_seg").agg(F.sum(F.col("_w") * F.sqrt(d2)).alias("_sd"), F.sum(F.col("_w") * d2).alias("_w2")).collect()
    spread = {r["_seg"]: r["_sd"] / size[r["_seg"]] for r in h}
    within = sum(r["_w2"] for r in h)
    return _index_values(segs, cen, size, spread, within)


def _index_values(segs: list, cen: dict, size: dict, spread: dict, within: float) -> dict:
    """Davies-Bouldin and Calinski-Harabasz from per-segment centroids, sizes, mean
    distances to the centroid and the within-segment sum of squares."""
    k = len(segs)
    ratios = []
    for i in segs:
        best = 0.0
        for j in segs:
            if i == j:
                continue
            dist = float(np.linalg.norm(cen[i] - cen[j]))
            best = max(best, 0.0 if dist == 0 else (spread[i] + spread[j]) / dist)
        ratios.append(best)
    n = sum(size.values())
    overall = sum(cen[s] * size[s] for s in segs) / n
    between = sum(size[s] * float(np.sum((cen[s] - overall) ** 2)) for s in segs)
    if n == k:
        ch = None
    elif within == 0:
        ch = 1.0
    else:
        ch = (between / (k - 1)) / (within / (n - k))
    return {"dbi": float(np.mean(ratios)), "ch": ch}


def best_k(scores: DataFrame) -> DataFrame:
    """Three rows: the k of highest sil, of lowest dbi and of highest ch (nulls ignored,
    ties to the smallest k)."""
    pick = [("sil", F.struct(-F.col("sil"), F.col("k")), "sil"), ("dbi", F.struct(F.col("dbi"), F.col("k")), "dbi"),
            ("ch", F.struct(-F.col("ch"), F.col("k")), "ch")]
    parts = []
    for name, order, col in pick:
        r = scores.where(F.col(col).isNotNull()).agg(F.min_by(F.struct(F.col("k"), F.col(col).alias("v")), order).alias("r"))
        parts.append(r.select(F.lit(name).alias("criterion"), F.col("r.k").cast("int").alias("k"),
                              F.col("r.v").cast("double").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _silhouette_many_fn(cols: list[str], labels: dict, ref_x: np.ndarray, ref_labels: dict, block: int = 512):
    """Per task: for every labeling, the sum and count of the rows' silhouette values
    against the broadcast reference rows (the whole scored set, so sums are complete)."""
    index = {k: {v: i for i, v in enumerate(sorted(set(ref_labels[k].tolist())))} for k in labels}
    counts = {k: np.bincount([index[k][v] for v in ref_labels[k]], minlength=len(index[k])).astype(float)
              for k in labels}
    onehot = {}
    for k in labels:
        m = np.zeros((len(ref_x), len(index[k])))
        m[np.arange(len(ref_x)), [index[k][v] for v in ref_labels[k]]] = 1.0
        onehot[k] = m

    def fn(batches):
        acc = {k: [0.0, 0] for k in labels}
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[cols].to_numpy(dtype=float)
            for s in range(0, len(x), block):
                xb = x[s:s + block]
                d2 = (np.sum(xb * xb, axis=1)[:, None] + np.sum(ref_x * ref_x, axis=1)[None, :]
                      - 2.0 * xb @ ref_x.T)
                dist = np.sqrt(np.maximum(d2, 0.0))
                rows = np.arange(len(xb))
                for k, col in labels.items():
                    if len(index[k]) < 2:
                        continue
                    lab = np.array([index[k][v] for v in pdf[col].iloc[s:s + block]])
                    sums = dist @ onehot[k]
                    own_n = counts[k][lab]
                    with np.errstate(divide="ignore", invalid="ignore"):
                        a = sums[rows, lab] / (own_n - 1.0)
                        means = sums / counts[k][None, :]
                    means[rows, lab] = np.inf
                    b = means.min(axis=1)
                    with np.errstate(divide="ignore", invalid="ignore"):
                        value = np.where(own_n <= 1, 0.0,
                                         np.where((a == 0) & (b == 0), 0.0, (b - a) / np.maximum(a, b)))
                    acc[k][0] += float(value.sum())
                    acc[k][1] += len(value)
        yield pd.DataFrame([(k, v[0], v[1]) for k, v in acc.items()], columns=["_k", "_sum", "_n"])
    return fn


def scores_for_labelings(df: DataFrame, cols: list[str], labels: dict, key: str, exact_limit: int = 10000,
                         seed: int = 42) -> dict:
    """sil, dbi and ch of several labelings of the same rows ({name: label column}), in
    a fixed number of passes however many labelings there are.

    Silhouette is exact when there are at most ``exact_limit`` rows, else it is
    taken among the seeded sample of ``exact_limit`` rows (the sample depends on
    the key only, so every labeling sees the same rows). Each pass computes the
    distance blocks once and reduces them under every labeling. Davies-Bouldin
    and Calinski-Harabasz use every row: two aggregations over the rows exploded
    to (labeling, segment), combined map-side, so only labelings × segments rows
    reach the driver. Each value equals that of scoring the labeling alone.
    """
    spark = df.sparkSession
    names = list(labels)
    rows = df.select(key, *cols, *[F.col(labels[k]).cast("long").alias(f"_l{i}") for i, k in enumerate(names)])
    rows = rows.dropna(subset=[*cols, *[f"_l{i}" for i in range(len(names))]]).persist()
    try:
        n = rows.count()
        pairs = F.explode(F.array(*[F.struct(F.lit(i).alias("_k"), F.col(f"_l{i}").alias("_seg"))
                                    for i in range(len(names))])).alias("_p")
        stacked = rows.select(*cols, pairs).select(F.col("_p._k").alias("_k"), F.col("_p._seg").alias("_seg"), *cols)
        g = stacked.groupBy("_k", "_seg").agg(F.count(F.lit(1)).cast("double").alias("_n"),
                                            *[F.sum(F.col(c)).alias(c) for c in cols]).collect()
        cen = {(r["_k"], r["_seg"]): np.array([r[c] / r["_n"] for c in cols]) for r in g}
        size = {(r["_k"], r["_seg"]): r["_n"] for r in g}
        d2 = F.expr("CASE " + " ".join(f"WHEN _k = {kk} AND _seg = {sg} THEN {sq_distance_sql(cols, c)}"
                                       for (kk, sg), c in cen.items()) + " END")
        h = stacked.groupBy("_k", "_seg").agg(F.sum(F.sqrt(d2)).alias("_sd"), F.sum(d2).alias("_w2")).collect()
        out = {}
        for i, k in enumerate(names):
            segs = sorted(sg for (kk, sg) in cen if kk == i)
            if len(segs) < 2:
                out[k] = {"sil": None, "dbi": None, "ch": None}
                continue
            mine = [r for r in h if r["_k"] == i]
            out[k] = _index_values(segs, {sg: cen[(i, sg)] for sg in segs}, {sg: size[(i, sg)] for sg in segs},
                                   {r["_seg"]: r["_sd"] / size[(i, r["_seg"])] for r in mine},
                                   sum(r["_w2"] for r in mine))
        keyed = rows.where(F.col(key).isNotNull())
        scored = keyed if n <= exact_limit else keyed.where(sample_exact_rule(keyed, key, exact_limit, seed))
        label_cols = [f"_l{i}" for i in range(len(names))]
        ref = scored.select(*cols, *label_cols).toPandas()
        fn = _silhouette_many_fn(cols, {i: f"_l{i}" for i in range(len(names))}, ref[cols].to_numpy(dtype=float),
                                 {i: ref[f"_l{i}"].to_numpy() for i in range(len(names))})
        parts = (scored.select(*cols, *label_cols).mapInPandas(fn, "_k long, _sum double, _n long")
                 .groupBy("_k").agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n")).collect())
        got = {r["_k"]: r for r in parts}
        for i, k in enumerate(names):
            r = got.get(i)
            multi = out[k]["dbi"] is not None or out[k]["ch"] is not None
            out[k]["sil"] = r["_sum"] / r["_n"] if (r is not None and r["_n"] and multi
                                                  and ref[f"_l{i}"].nunique() >= 2) else None
        return out
    finally:
        rows.unpersist()
