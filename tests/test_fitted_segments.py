"""Segments kept up to date without a new fit, and profiles of fitted segments."""

import pytest
from pyspark.sql import functions as F

from adlens.operators import entities
from adlens.plans import profiles, refresh
from adlens.plans.context import Pipeline


def test_merged_activity_gives_the_features_of_all_events(spark, data_dir):
    p = Pipeline(spark, data_dir)
    events = p.with_time_features(p.clean)
    half = F.col("event_id") % 2 == 0
    merged = entities.merge_activity(entities.user_activity(events.where(half)).unionByName(entities.user_activity(events.where(~half))))
    one = {r.user_id: tuple(r)[1:] for r in entities.behaviour_of_activity(merged).collect()}
    all_ = {r.user_id: tuple(r)[1:] for r in entities.user_behaviour_features(events).collect()}
    assert one.keys() == all_.keys() and all(one[u] == pytest.approx(all_[u], abs=1e-9) for u in one)


def test_refresh_keeps_the_fit_and_moves_only_active_users(spark, data_dir, tmp_path):
    rows = refresh.refresh_user_segments(spark, data_dir, restarts=2, table="refreshed_segments", out=str(tmp_path)).collect()
    p = Pipeline(spark, data_dir)
    users = lambda part: {r[0] for r in p.clean.where((p.chrono_rule == part) & F.col("user_id").isNotNull()).select("user_id").distinct().collect()}
    train, test = users("train"), users("test")
    assert {r.user_id for r in rows} == train | test and len(rows) == len(train | test)
    assert all((r.old_cluster_id is None) == (r.user_id not in train) for r in rows)
    assert all(r.cluster_id in (0, 1, 2) for r in rows)
    assert all(r.old_cluster_id == r.cluster_id for r in rows if r.user_id not in test)
    assert {tuple(r) for r in spark.table("refreshed_segments").collect()} == {(r.user_id, r.cluster_id) for r in rows}


def test_measures_of_small_segments(spark):
    rows = [(0, 10, 4, 1, 2.0, 5.0), (0, 30, 0, 0, 4.0, None), (1, 10, 0, 0, 1.0, 5.0), (2, 5, 1, 1, None, None)]
    members = spark.createDataFrame(rows, "segment int, impressions long, clicks long, purchases long, age double, same double")
    found = {(r.segment, r.measure): (r.value, r.scaled) for r in profiles.segment_measures(members, "user", ["age", "same"]).collect()}
    assert found[0, "rows"] == (2, 1) and found[1, "rows"] == (1, 0)
    assert found[0, "impressions"] == (40, 1) and found[1, "impressions"] == (10, pytest.approx(5 / 35))
    assert found[0, "ctr"] == (0.1, pytest.approx(0.5)) and found[1, "cvr"] == (None, None) and found[2, "cvr"] == (1, 1)
    assert found[0, "ctvr_pct"] == (pytest.approx(2.5), 0)
    assert found[0, "age"] == (3, 1) and found[1, "age"] == (1, 0) and found[2, "age"] == (None, None)
    assert found[0, "same"] == (5, 0) and found[1, "same"] == (5, 0)


def test_profiles_add_up_to_all_fitted_rows(spark, data_dir, tmp_path):
    found = profiles.fitted_segment_profiles(spark, data_dir, restarts=1, run_ts="20250901_0000", out=str(tmp_path)).collect()
    value = {(r.segmentation, r.segment, r.measure): r.value for r in found}
    total = lambda kind, measure: sum(v for (k, _, m), v in value.items() if (k, m) == (kind, measure))
    p = Pipeline(spark, data_dir)
    train = p.train.where("ad_id is not null").agg(F.count("*"), F.sum("click"), F.sum("purchase"), F.avg("duration_days")).first()
    assert (total("ad", "rows"), total("ad", "clicks"), total("ad", "conversions")) == tuple(train)[:3]
    aged = p.entity_attributes.where("user_age is not null")
    assert total("user", "rows") == aged.count()
    mean = sum(value["user", s, "rows"] * value["user", s, "user_age"] for s in range(3)) / total("user", "rows")
    assert mean == pytest.approx(aged.agg(F.avg("user_age")).first()[0])
    flags = [m for k, _, m in value if k == "ad" and m.startswith("ad_type_")]
    assert flags and sum(value["ad", s, f] * value["ad", s, "rows"] for s in range(5) for f in set(flags)) <= total("ad", "rows") + 1e-6
    assert all(r.scaled is None or 0 <= r.scaled <= 1 for r in found)
