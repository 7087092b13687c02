"""Validation and deduplication on small made-up rows with the odd cases."""

import datetime as dt

from pyspark.sql import functions as F

from adlens import schemas
from adlens.operators import ingest

T = dt.datetime


def raw(spark, rows):
    return spark.createDataFrame(rows, schemas.INPUTS["ad_events"])


def test_ingest_keeps_earliest_arrival_and_drops_invalid(spark):
    # Made-up events: a repeat, a later resend, a bad time, a bad type, odd spellings.
    rows = [
        (1, 10, " u0001\t", "2025-03-01 10:00:00", "Saturday", "Click", T(2025, 3, 1, 10, 5)),
        (1, 10, " u0001\t", "2025-03-01 10:00:00", "Saturday", "Click", T(2025, 3, 1, 10, 5)),
        (1, 10, "U0001", "2025-03-01 10:00:00", "Saturday", " CLICK ", T(2025, 3, 2, 9, 0)),
        (2, None, None, "2025-02-30 10:00:00", None, "Like", T(2025, 3, 1, 11, 0)),
        (3, 11, "", " 2025-03-02 00:00:01 ", None, "impression", T(2025, 3, 2, 0, 1)),
        (4, 12, "U0002", "2025-03-03 12:00:00", None, "View", T(2025, 3, 3, 12, 0)),
        (5, 12, "U0002", None, None, None, T(2025, 3, 3, 12, 0)),
    ]
    df = raw(spark, rows)
    got = {r["event_id"]: r for r in ingest.ingest_ad_events(df).collect()}
    assert sorted(got) == [1, 3]
    assert got[1]["user_id"] == "U0001" and got[1]["ingested_at"] == T(2025, 3, 1, 10, 5)
    assert got[1]["day_of_week"] == "Saturday" and got[1]["event_type"] == "Click"
    assert got[3]["user_id"] is None and got[3]["event_type"] == "Impression"
    rejects = {(r["event_id"], r["reason"]) for r in ingest.ad_event_rejects(df).collect()}
    assert rejects == {(2, "bad_time"), (4, "bad_type"), (5, "bad_time")}


def test_ingest_does_not_depend_on_row_order(spark):
    rows = [(7, 1, "U1", "2025-03-05 01:00:00", None, "Share", T(2025, 3, 5, 1, 0)),
            (7, 2, "U1", "2025-03-05 01:00:00", None, "Share", T(2025, 3, 5, 1, 0))]
    a = ingest.ingest_ad_events(raw(spark, rows)).collect()
    b = ingest.ingest_ad_events(raw(spark, rows[::-1]).repartition(3)).collect()
    assert a == b and a[0]["ad_id"] == 1


def test_users_latest_keeps_newest_registration(spark):
    users = spark.createDataFrame([
        ("U1", "Male", 30, "chess", "JP", T(2025, 1, 1)),
        ("u1 ", "Female", 31, "yoga", "JP", T(2025, 2, 1)),
        ("U1", "Female", 31, "yoga", "JP", T(2025, 2, 1)),
        ("U2", None, None, None, None, T(2025, 1, 1)),
    ], schemas.INPUTS["users"])
    got = {r["user_id"]: r for r in ingest.users_latest(users).collect()}
    assert got["U1"]["user_gender"] == "Female" and got["U1"]["versions"] == 2
    assert got["U2"]["versions"] == 1
    states = ingest.merge_user_states(ingest.user_states(users))
    merged = ingest.latest_of_states(ingest.merge_user_states(states.unionByName(ingest.user_states(users))))
    assert sorted(merged.collect()) == sorted(ingest.users_latest(users).collect())


def test_ingest_sorts_only_dealt_rows(spark):
    raw = spark.createDataFrame([], "event_id long, ad_id long, user_id string, event_time string, event_type string, ingested_at timestamp")
    plan = ingest.ingest_ad_events(raw)._jdf.queryExecution().executedPlan().toString()
    # Below the exchange a task holds all rows that it read from its file, so nothing may sort there.
    assert "Sort" not in plan[plan.rindex("Exchange"):]
