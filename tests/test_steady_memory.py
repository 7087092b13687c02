"""Tasks must not need more memory because one user has many events."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from adlens.operators import funnel
from adlens.plans.context import Pipeline
from adlens.session import cut_lineage


@pytest.fixture
def no_broadcasts(spark):
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    yield
    for k, v in before.items():
        spark.conf.set(k, v) if v is not None else spark.conf.unset(k)


def test_events_are_not_sorted_to_meet_their_user(spark, tmp_path, no_broadcasts):
    Pipeline(spark, str(tmp_path))
    clean = spark.createDataFrame([(i, 1, "U1", datetime(2025, 3, 1), "Saturday", "Click") for i in range(50)],
                                  "event_id long, ad_id long, user_id string, ts timestamp_ntz, day_of_week string, event_type string")
    ads = spark.createDataFrame([(1, 1, "p", "Image", "All", "All", "art")],
                                "ad_id long, campaign_id long, ad_platform string, ad_type string, target_gender string, "
                                "target_age_group string, target_interests string")
    campaigns = spark.createDataFrame([(1, date(2025, 3, 1), date(2025, 4, 1), 31, Decimal("5.00"))],
                                      "campaign_id long, start_date date, end_date date, duration_days int, total_budget decimal(18,2)")
    users = spark.createDataFrame([("u1", "Male", 30, "art", "DE", datetime(2025, 1, 1))],
                                  "user_id string, user_gender string, user_age int, interests string, country string, "
                                  "registered_at timestamp_ntz")
    enriched = funnel.enrich_events(clean, ads, campaigns, users)
    plan = enriched._jdf.queryExecution()
    assert plan.executedPlan().execute().count() == 50
    final = plan.executedPlan().toString().split("Initial Plan")[0]
    assert "ShuffledHashJoin" in final and "SortMergeJoin" not in final
    assert {(r.user_age, r.campaign_id) for r in enriched.collect()} == {(30, 1)}


def test_rows_are_not_sorted_to_write_them_by_split(spark, tmp_path):
    Pipeline(spark, str(tmp_path))
    spark.sql(f"CREATE TABLE by_split (event_id LONG, split STRING) USING parquet PARTITIONED BY (split) LOCATION '{tmp_path}/by_split'")
    try:
        plan = spark.sql("EXPLAIN INSERT INTO by_split SELECT id, IF(id % 5 = 0, 'test', 'train') FROM range(100)").first()[0]
        assert "InsertIntoHadoopFsRelation" in plan and "Sort [" not in plan
    finally:
        spark.sql("DROP TABLE by_split")


def test_later_passes_read_only_their_own_columns(spark):
    rows = spark.range(100).selectExpr("id AS event_id", "repeat('a long text', 20) AS text", "map('chess', 1.0D) AS tags")
    kept = cut_lineage(rows)
    assert sorted(map(str, kept.collect())) == sorted(map(str, rows.collect())) and kept.dtypes == rows.dtypes
    plan = kept.groupBy().sum("event_id")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<event_id:bigint>" in plan
