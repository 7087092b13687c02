"""Rollups, reports, splits, encoders and the logistic fit on small made-up rows with known results."""

import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from adlens.functions import columns
from adlens.operators import entities, features, models, reports, splits
from adlens.plans.segments import segment_projection_rows

ROWS = [  # event, ad, user, minute, imp, click, purchase, engagement, hour
    (1, 1, "A", 5, 1, 1, 0, 0, 10), (2, 1, "A", 1, 1, 0, 0, 1, 20), (3, 1, "B", 2, 1, 1, 1, 0, 6), (4, 2, "B", 3, 1, 0, 0, 0, 8),
    (5, 3, None, 4, 1, 1, 1, 0, 9), (6, None, "C", 6, 1, 0, 0, 0, 0)]
SCHEMA = "event_id long, ad_id long, user_id string, ts timestamp_ntz, imp int, click int, purchase int, engagement int, hour int"


@pytest.fixture(scope="module")
def events(spark):
    timed = [(e, a, u, datetime(2025, 3, 1, 0, minute), *rest) for e, a, u, minute, *rest in ROWS]
    return spark.createDataFrame(timed, SCHEMA).withColumns({"weekday_sin": F.lit(0.5), "weekday_cos": F.col("hour") / 10})


def _rows(df, *cols):
    return {r[0]: tuple(r)[1:] for r in (df.select(*cols) if cols else df).collect()}


def test_ad_rates_and_their_fallback(spark, events):
    rates = entities.ad_rates(events)
    assert _rows(rates) == {1: (2 / 3, 0.5), 2: (0.0, None), 3: (1.0, 1.0)}
    seen = spark.createDataFrame([(1, 1), (2, 2), (3, 77), (4, None)], "event_id long, ad_id long")
    mean = (pytest.approx(5 / 9), pytest.approx(0.75))
    assert _rows(entities.apply_ad_rates(seen, rates), "event_id", "avg_ctr", "avg_cvr") == {1: (2 / 3, 0.5), 2: (0.0, None), 3: mean, 4: mean}


def test_user_and_ad_rollups(events):
    users = _rows(entities.user_rollup(events), "user_id", "impressions", "clicks", "purchases", "engagements", "mean_hour", "ctr", "cvr", "eng_rate")
    assert users == {"A": (2, 1, 0, 1, 15.0, 0.5, 0.0, 0.5), "B": (2, 1, 1, 0, 7.0, 0.5, 1.0, 0.0), "C": (1, 0, 0, 0, 0.0, 0.0, 0.0, 0.0)}
    assert _rows(entities.ad_rollup(events)) == {1: (3, 2, 1, 1, 2 / 3, 0.5, 1 / 3), 2: (1, 0, 0, 0, 0.0, 0.0, 0.0), 3: (1, 1, 1, 0, 1.0, 1.0, 0.0)}


def test_attributes_come_from_the_first_row(spark, events):
    # The whole first row counts, its nulls included; of equal first rows the smallest wins.
    people = spark.createDataFrame([(2, None, 30, "x"), (1, "Male", 31, "y"), (3, "Male", 9, None), (3, "Female", 8, "z")],
                                   "event_id long, user_gender string, user_age int, interests string")
    found = entities.entity_attributes_first(entities.user_rollup(events), events.join(people, "event_id", "left"))
    assert _rows(found, "user_id", "user_gender", "user_age", "interests") == {"A": (None, 30, "x"), "B": ("Female", 8, "z"), "C": (None, None, None)}


def test_segment_reports(events):
    half = events.withColumn("s", F.when(F.col("event_id") < 5, "x"))
    assert _rows(reports.segment_funnel(half, "s")) == {"x": (4, 2, 1, 0.5, 0.5, 25.0), None: (2, 1, 1, 0.5, 1.0, 50.0)}
    means = _rows(reports.segment_means(half.withColumn("gap", F.when(F.col("event_id") == 1, 3)), "s", ["hour", "gap"]))
    assert means == {"x": (4, 11.0, 3.0), None: (2, 4.5, None)}
    matrix = reports.segment_matrix(half, "s", "ad_id")
    assert {tuple(r) for r in matrix.collect()} == {
        ("x", 1, 3, 2, 1, 2 / 3, 0.5, 1 / 3), ("x", 2, 1, 0, 0, 0.0, None, None), (None, 3, 1, 1, 1, 1.0, 1.0, 1.0), (None, None, 1, 0, 0, 0.0, None, None)}
    assert _rows(reports.pivot_metric(matrix, "user_segment", "ad_segment", "ctr", [1, 2, 9])) == {"x": (2 / 3, 0.0, None), None: (None, None, None)}


def test_weekday_shares_and_segment_times(spark):
    days = spark.createDataFrame([("a", "Monday"), ("a", "Monday"), ("a", "Sunday"), ("a", None), ("b", None)], "s string, day_of_week string")
    assert _rows(reports.weekday_shares(days, "s")) == {"a": (2 / 3, 0, 0, 0, 0, 0, 1 / 3), "b": (None,) * 7}
    hours = spark.createDataFrame([("a", 23, 6), ("a", 1, 0)], "s string, hour int, weekday int")
    timed = hours.select("s", *[c.alias(n) for x, period in (("hour", 24), ("weekday", 7))
                                for c, n in zip(columns.cyclic_encode(x, period), (f"{x}_sin", f"{x}_cos"), strict=True)])
    assert _rows(reports.segment_time_profile(timed, "s"))["a"] == (pytest.approx(12), pytest.approx(3))  # decoded row by row, then averaged


def test_histograms_and_counts_by_label(spark):
    df = spark.createDataFrame([(0.0, "m", 0), (1.0, "m", 0), (4.0, None, 0), (7.0, "f", 1), (None, "f", 1)], "x double, g string, y int")
    bars = {(r.label, r.bin): (r.lo, r.hi, r.n) for r in reports.histogram_by_label(df, ["x"], F.col("y"), 4).collect()}
    assert bars == {(0, 0): (0, 1, 1), (0, 1): (1, 2, 1), (0, 2): (2, 3, 0), (0, 3): (3, 4, 1), (1, 0): (7, 7, 1)}
    assert {tuple(r) for r in reports.category_counts_by_label(df, ["g"], F.col("y")).collect()} == {("g", "m", 0, 2), ("g", None, 0, 1), ("g", "f", 1, 2)}
    bins = spark.createDataFrame([(0, "low"), (1, "high"), (2, "none")], "bin int, label string")
    table = reports.crosstab_counts(df.where("x is not null"), (F.col("x") > 2).cast("int"), "y", [0, 1], bins)
    assert _rows(table) == {0: ("low", 2, 0), 1: ("high", 1, 1), 2: ("none", 0, 0)}


def test_split_and_folds_have_exact_shares(spark):
    rows = spark.range(103).select(F.col("id").alias("event_id"), (F.col("id") % 10 == 0).cast("int").alias("click"))
    rule = splits.stratified_split_rule(rows, F.col("click"), "event_id", 0.2, 0)
    test = rows.withColumn("split", splits.split_column(rule)).where("split = 'test'")
    assert _rows(test.groupBy("click").count()) == {0: (19,), 1: (2,)}  # of 92 and 11, 21 in all
    folds = rows.withColumn("fold", splits.stratified_folds_column(rows, F.col("click"), "event_id", 5, 0))
    sizes = {(r.click, r.fold): r["count"] for r in folds.groupBy("click", "fold").count().collect()}
    assert sorted(sizes[0, f] for f in range(5)) == [18, 18, 18, 19, 19] and sorted(sizes[1, f] for f in range(5)) == [2, 2, 2, 2, 3]
    shuffled = rows.orderBy(F.desc("event_id")).repartition(3)
    again = shuffled.withColumn("fold", splits.stratified_folds_column(shuffled, F.col("click"), "event_id", 5, 0))
    assert _rows(again, "event_id", "fold") == _rows(folds, "event_id", "fold")


def test_encoders(spark):
    df = spark.createDataFrame([(1, "FeedSpace", "a, b,A", 1.0), (2, None, None, 2.0), (3, "Clip Town", "b", 3.0), (4, "x", "", 10.0)],
                               "id int, p string, tags string, x double")
    flags = features.one_hot_values("p", ["FeedSpace", "Clip Town"])
    assert _rows(df.select("id", *flags)) == {1: (1, 0), 2: (0, 0), 3: (0, 1), 4: (0, 0)}
    assert df.select(*flags).columns == ["p_feedspace", "p_clip_town"]
    assert _rows(df.select("id", *features.multi_hot("tags", ["a", "b"], "t_"))) == {1: (2, 1), 2: (0, 0), 3: (0, 1), 4: (0, 0)}
    scaler = features.Standardizer.fit(df, ["x"])
    z = df.select("id", scaler.column("x").alias("z"))
    assert _rows(z)[4] == (pytest.approx(6 / math.sqrt(12.5)),)
    assert _rows(z.select("id", scaler.inverse("x", "z")))[3] == (pytest.approx(3.0),)
    assert _rows(df.select("id", *features.minmax_scale(df, ["x"])))[2] == (pytest.approx(1 / 9),)
    bins = features.QuantileBins.fit(df.withColumn("x", F.col("x").cast("int")), "x", 2)
    assert bins.edges == [1.0, 2.5, 10.0] and _rows(df.select("id", bins.bin("x"))) == {1: (0,), 2: (0,), 3: (1,), 4: (1,)}
    assert [r[3] for r in bins.rows()] == ["0–3", "2–10"]


def test_small_expressions(spark):
    one = lambda c: spark.range(1).select(c).first()[0]
    assert one(columns.interval_label(F.lit(17.9), F.lit(24.1))) == "17–25"
    assert [one(columns.round_half_even(F.lit(x), 0)) for x in (0.5, 1.5, 2.5)] == [0, 2, 2]
    assert one(columns.cyclic_decode(*columns.cyclic_encode(F.lit(23), 24), 24)) == pytest.approx(23)


def test_components_and_projection(spark):
    rng = np.random.default_rng(1)
    t = rng.normal(size=200)
    data = np.column_stack([t * 3 + 5, -t * 4, rng.normal(size=200) * 0.1])
    df = spark.createDataFrame([(str(i), i % 2, *map(float, r)) for i, r in enumerate(data)], "id string, s int, a double, b double, c double")
    pca = features.CentredPCA.fit(df, ["a", "b", "c"], 2)
    assert pca.components[:, 0] == pytest.approx([-0.6, 0.8, 0], abs=0.01) and pca.explained_variance_ratio[0] > 0.99
    found = segment_projection_rows(df, ["a", "b", "c"], "id", "s").collect()
    points = {r.id: (r.segment, r.pc1) for r in found if r.kind == "row"}
    assert [points[str(i)][1] for i in range(200)] == pytest.approx(list((data - data.mean(0)) @ pca.components[:, 0]))
    centres = {r.segment: r.pc1 for r in found if r.kind == "centroid"}
    assert centres == {s: pytest.approx(np.mean([x for g, x in points.values() if g == s]), abs=1e-9) for s in (0, 1)}


def test_leaderboard_order(spark):
    scores = [("b", 0.7), ("a", 0.7), ("c", 0.9), ("d", None)]
    cv = spark.createDataFrame([(m, 0.5, v, 0.1, 0.2, 1.0, 1.0) for m, v in scores], models.CV_SCHEMA)
    assert [(r["rank"], r.model) for r in models.leaderboard(cv).orderBy("rank").collect()] == [(1, "c"), (2, "a"), (3, "b"), (4, "d")]


def test_logistic_fit_is_at_its_optimum_and_bins_come_from_its_rows(spark):
    rng = np.random.default_rng(3)
    x, age = rng.normal(size=600), rng.integers(18, 60, 600)
    y = (rng.random(600) < 1 / (1 + np.exp(-(x + (age > 40))))).astype(int)
    rows = spark.createDataFrame([(i, int(y[i]), float(x[i]), int(age[i]), int(i >= 400)) for i in range(600)],
                                 "event_id long, click int, x double, user_age int, late int")
    fit_rows, names = rows.where("late = 0"), ["x", *models.AGE_BINS]
    spec = models.shallow_models()[0]
    prep, model = models.fit_model(spec, fit_rows, names, models.AGE_BINS)
    assert prep.ages.edges == pytest.approx(np.quantile(age[:400], [0, 0.25, 0.5, 0.75, 1]).tolist())
    z = (x[:400] - x[:400].mean()) / x[:400].std()
    number = np.searchsorted(prep.ages.inner, age[:400], side="left")
    design = np.column_stack([z, *[number == i for i in range(4)]]).astype(float)
    w, b = np.array(model.coefficients.toArray()), model.intercept
    miss = 1 / (1 + np.exp(-(design @ w + b))) - y[:400]
    assert design.T @ miss + w == pytest.approx(np.zeros(5), abs=1e-3) and miss.sum() == pytest.approx(0, abs=1e-3)
