"""Cluster and classifier scores against the worked examples and brute force."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from adlens.operators import clustering, models

# Two segments of two points each; the expected scores are the worked examples.
TINY = [("a", 0, 0.0, 0.0), ("b", 0, 1.0, 0.0), ("c", 1, 4.0, 1.0), ("d", 1, 7.0, 3.0)]


@pytest.fixture
def tiny(spark):
    return spark.createDataFrame(TINY, "id string, seg int, x double, y double")


def test_silhouette_example(tiny):
    assert clustering.silhouette(tiny, ["x", "y"], "seg", "id") == pytest.approx(0.533442, abs=1e-6)


def test_silhouette_chunked_equals_single_pass(tiny):
    assert clustering.silhouette(tiny, ["x", "y"], "seg", "id", reference_limit=1) == pytest.approx(0.533442, abs=1e-6)


def test_silhouette_of_repeated_ids_stays_in_tasks(tiny, monkeypatch):
    def fail(self):
        raise AssertionError("rows must not pass through the driver")

    monkeypatch.setattr(type(tiny), "toPandas", fail)
    same = tiny.selectExpr("'a' AS id", "seg", "x", "y")
    assert clustering.silhouette(same, ["x", "y"], "seg", "id", reference_limit=1) == pytest.approx(0.533442, abs=1e-6)


def test_davies_bouldin_and_calinski_harabasz_examples(tiny):
    s = clustering.centroid_scores(tiny, ["x", "y"], "seg")
    assert s["dbi"] == pytest.approx(0.427615, abs=1e-6)
    assert s["ch"] == pytest.approx(8.285714, abs=1e-6)


def test_single_segment_scores_are_null(spark):
    df = spark.createDataFrame([("a", 0, 1.0), ("b", 0, 2.0)], "id string, seg int, x double")
    assert clustering.silhouette(df, ["x"], "seg", "id") is None
    assert clustering.centroid_scores(df, ["x"], "seg") == {"dbi": None, "ch": None}


def _brute_silhouette(points, labels):
    s = []
    for i, p in enumerate(points):
        own = [np.linalg.norm(p - q) for j, q in enumerate(points) if labels[j] == labels[i] and j != i]
        if not own:
            s.append(0.0)
            continue
        a = np.mean(own)
        b = min(np.mean([np.linalg.norm(p - q) for j, q in enumerate(points) if labels[j] == l])
                for l in set(labels) if l != labels[i])
        s.append(0.0 if a == b == 0 else (b - a) / max(a, b))
    return float(np.mean(s))


def test_silhouette_matches_brute_force_with_singletons(spark):
    rng = np.random.default_rng(3)
    pts = rng.normal(size=(40, 3))
    labels = [int(v) for v in rng.integers(0, 4, size=40)]
    labels[0] = 9  # a segment of one row
    rows = [(str(i), labels[i], *map(float, pts[i])) for i in range(40)]
    df = spark.createDataFrame(rows, "id string, seg int, a double, b double, c double")
    got = clustering.silhouette(df, ["a", "b", "c"], "seg", "id")
    assert got == pytest.approx(_brute_silhouette(pts, labels), abs=1e-9)


def test_kmeans_recovers_planted_blobs_and_centroids_are_means(spark):
    rng = np.random.default_rng(0)
    centers = np.array([[0.0, 0.0], [10.0, 10.0], [0.0, 10.0]])
    rows = []
    for c, ctr in enumerate(centers):
        for i in range(30):
            p = ctr + rng.normal(scale=0.5, size=2)
            rows.append((f"{c}-{i}", c, float(p[0]), float(p[1])))
    df = spark.createDataFrame(rows, "id string, truth int, x double, y double")
    res = clustering.kmeans_fit(df, ["x", "y"], 3, seed=0, restarts=5)
    out = df.select("id", "truth", "x", "y", *res.assign("seg")).toPandas()
    pairs = set(zip(out["truth"], out["seg"]))
    assert len(pairs) == 3 and len({p[1] for p in pairs}) == 3
    for seg, g in out.groupby("seg"):
        assert res.centers[seg] == pytest.approx([g["x"].mean(), g["y"].mean()], abs=1e-6)
    assert res.centers == sorted(res.centers)


def test_kmeans_every_id_used_with_repeated_rows(spark):
    # Made-up rows: many exact repeats of two points plus two odd ones.
    rows = [(f"r{i}", 0.0, 0.0) for i in range(10)] + [(f"s{i}", 5.0, 5.0) for i in range(10)]
    rows += [("odd1", 5.0, 6.0), ("odd2", 0.0, 1.0)]
    df = spark.createDataFrame(rows, "id string, x double, y double")
    res = clustering.kmeans_fit(df, ["x", "y"], 4, seed=1, restarts=3)
    used = {r[0] for r in df.select(*res.assign("seg")).collect()}
    assert used == {0, 1, 2, 3}


def test_assign_ties_go_to_lower_id_and_nulls_stay_null(spark):
    df = spark.createDataFrame([("m", 1.0), ("n", None)], "id string, x double")
    got = {r["id"]: (r["c"], r["d"]) for r in df.select("id", *clustering.assign_columns(["x"], [[0.0], [2.0]], "c", "d")).collect()}
    assert got["m"] == (0, 1.0)
    assert got["n"] == (None, None)


def test_best_k_ties_and_nulls(spark):
    scores = spark.createDataFrame([(2, 0.5, 1.0, 10.0), (3, 0.5, 0.5, None), (4, None, 0.5, 12.0)],
                                   "k int, sil double, dbi double, ch double")
    got = {r["criterion"]: (r["k"], r["value"]) for r in clustering.best_k(scores).collect()}
    assert got == {"sil": (2, 0.5), "dbi": (3, 0.5), "ch": (4, 12.0)}


def test_auc_example_and_brute_force(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "y int, s double")
    assert models.roc_auc(df, "y", "s") == pytest.approx(0.875)
    rng = np.random.default_rng(5)
    ys = rng.integers(0, 2, 300)
    ss = rng.integers(0, 20, 300) / 10.0
    df = spark.createDataFrame([(int(y), float(s)) for y, s in zip(ys, ss)] + [(None, 1.0), (1, None)],
                               "y int, s double")
    pos = [s for y, s in zip(ys, ss) if y == 1]
    neg = [s for y, s in zip(ys, ss) if y == 0]
    brute = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg)) / (len(pos) * len(neg))
    assert models.roc_auc(df, "y", "s", slices=7) == pytest.approx(brute, abs=1e-12)


def test_auc_one_class_is_null(spark):
    df = spark.createDataFrame([(1, 0.2), (1, 0.3)], "y int, s double")
    assert models.roc_auc(df, "y", "s") is None


def test_log_loss_example_and_clipping(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "y int, p double")
    assert models.log_loss(df, "y", "p") == pytest.approx(0.399254, abs=1e-6)
    df = spark.createDataFrame([(1, 0.0)], "y int, p double")
    assert models.log_loss(df, "y", "p") == pytest.approx(-math.log(1e-15))


def test_sweep_fit_equals_single_k_fit(spark):
    from adlens.plans.segments import sweep_with_fits
    rng = np.random.default_rng(11)
    # made-up rows: three loose blobs plus exact repeats
    pts = np.vstack([rng.normal(c, 0.8, size=(40, 2)) for c in ([0, 0], [4, 1], [1, 5])])
    rows = [(f"u{i}", float(a), float(b)) for i, (a, b) in enumerate(pts)] + [("r1", 0.0, 0.0), ("r2", 0.0, 0.0)]
    df = spark.createDataFrame(rows, "user_id string, x double, y double")
    scores, fits = sweep_with_fits(df, ["x", "y"], "user_id", ks=[2, 3, 4], seed=5, restarts=3)
    assert [s[0] for s in scores] == [2, 3, 4]
    for k in (2, 3, 4):
        alone = clustering.kmeans_fit(df, ["x", "y"], k, seed=5, restarts=3)
        assert fits[k].centers == alone.centers
        assert fits[k].cost == pytest.approx(alone.cost, rel=1e-12)


def test_pass_counts_rows_that_changed_cluster():
    import pandas as pd
    from adlens.operators.clustering import _partial_sums_fn
    # made-up points on a line; moving the second center from 10 to 5 flips x = 3 and x = 4
    pdf = pd.DataFrame({"x": [0.0, 1.0, 2.0, 3.0, 4.0, 10.0], "w": [1.0, 1.0, 2.0, 3.0, 1.0, 1.0]})
    before = {0: [[0.0], [10.0]]}
    now = {0: [[0.0], [5.0]]}
    out = next(_partial_sums_fn(["x"], now, "w", before)(iter([pdf])))
    assert out["_chg"].sum() == pytest.approx(3.0 + 1.0)
    same = next(_partial_sums_fn(["x"], now, "w", now)(iter([pdf])))
    assert same["_chg"].sum() == 0
    assert list(out.sort_values("id")["_sw"]) == [4.0, 5.0]


@pytest.mark.parametrize("exact_limit", [10000, 60])
def test_scores_for_labelings_equal_one_by_one(spark, exact_limit):
    from adlens.plans.segments import fit_scores
    rng = np.random.default_rng(5)
    # made-up rows: blobs, exact repeats, a null key, and one labeling with a single segment
    pts = np.vstack([rng.normal(c, 1.0, size=(40, 2)) for c in ([0, 0], [5, 1], [1, 6])])
    rows = [(f"u{i}", float(a), float(b), i % 2, i % 3, i // 40, 0) for i, (a, b) in enumerate(pts)]
    rows += [("r1", 0.0, 0.0, 0, 1, 0, 0), ("r2", 0.0, 0.0, 1, 1, 0, 0), (None, 2.0, 2.0, 1, 2, 1, 0)]
    df = spark.createDataFrame(rows, "user_id string, x double, y double, a int, b int, c int, one int")
    labels = {"a": "a", "b": "b", "c": "c", "one": "one"}
    many = clustering.scores_for_labelings(df, ["x", "y"], labels, "user_id", exact_limit, 42)
    for name, col in labels.items():
        alone = fit_scores(df.select("user_id", "x", "y", col), ["x", "y"], col, "user_id", exact_limit=exact_limit)
        for score in ("sil", "dbi", "ch"):
            if alone[score] is None:
                assert many[name][score] is None, (name, score)
            else:
                assert many[name][score] == pytest.approx(alone[score], rel=1e-9, abs=1e-12), (name, score)


def test_exact_sample_with_text_keys(spark):
    from adlens.operators.splits import sample_exact_rule
    # made-up text ids
    df = spark.createDataFrame([(f"user-{i:04d}",) for i in range(500)], "user_id string")
    picked = df.where(sample_exact_rule(df, "user_id", 37, 42))
    ids = sorted(r[0] for r in picked.collect())
    assert len(ids) == 37
    again = sorted(r[0] for r in df.repartition(7).where(sample_exact_rule(df, "user_id", 37, 42)).collect())
    assert again == ids


def test_fit_passes_over_few_packed_partitions(spark):
    # made-up rows, scattered over far more partitions than they need
    df = spark.range(3000).select((F.col("id") % 7).cast("double").alias("x"), F.lit(2.0).alias("w")).repartition(40)
    blocks = clustering._row_blocks(df, ["x"], "w")
    assert blocks.rdd.getNumPartitions() == 1
    packed = blocks.collect()
    assert sorted(np.concatenate([np.frombuffer(r["x"]) for r in packed])) == sorted(i % 7 for i in range(3000))
    assert sum(np.frombuffer(r["w"]).sum() for r in packed) == 6000
