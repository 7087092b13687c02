"""Queries against their reference SQL in DuckDB over the same Parquet tables."""

import datetime as dt
import os

import duckdb
import pandas as pd
import pytest

from adlens.operators import audience, credit, entities, features, funnel, ingest, reports, splits
from adlens.plans import jobs, loads

TABLES = ["ad_events", "ads", "campaigns", "users"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request):
    """The smallest tier, and the small copy with nulls, repeated rows and repeated keys."""
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _value(v):
    if v is None or v is pd.NaT or (not isinstance(v, (str, bytes)) and pd.isna(v)):
        return None
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        v = dt.datetime(v.year, v.month, v.day)
    if isinstance(v, dt.datetime):
        return v
    if hasattr(v, "as_tuple"):
        v = float(v)
    if isinstance(v, (int, float)) or hasattr(v, "dtype"):
        f = round(float(v), 6) + 0.0
        return int(f) if f.is_integer() else f
    return v


def _norm(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_value(v) for v in row) for row in df.astype(object).itertuples(index=False)]
    return sorted(rows, key=lambda t: tuple((x is None, str(x)) for x in t))


def _check(spark_df, duck, sql):
    want = duck.execute(sql).df()
    got = spark_df.toPandas()
    assert list(got.columns) == list(want.columns)
    assert _norm(got) == _norm(want)


def test_ingest_matches_sql(spark, duck, data_dir):
    _check(jobs.ingest_ad_events(spark, data_dir), duck, ingest.CLEAN_EVENTS_SQL)


def test_raw_event_totals_match_sql(spark, duck, data_dir):
    _check(jobs.raw_event_totals(spark, data_dir), duck,
           f"WITH clean AS ({ingest.CLEAN_EVENTS_SQL}) {funnel.RAW_EVENT_TOTALS_SQL}")


def test_daily_funnel_matches_sql(spark, duck, data_dir):
    _check(jobs.daily_funnel(spark, data_dir), duck,
           f"WITH clean AS ({ingest.CLEAN_EVENTS_SQL}) {funnel.DAILY_FUNNEL_SQL}")


def test_campaign_kpis_match_sql(spark, duck, data_dir):
    sql = f"WITH clean AS ({ingest.CLEAN_EVENTS_SQL}), " + funnel.CAMPAIGN_KPIS_SQL.strip()[len("WITH "):]
    _check(jobs.campaign_kpis(spark, data_dir), duck, sql)


def test_rejects_match_sql(spark, duck, data_dir):
    _check(jobs.ad_event_rejects(spark, data_dir), duck, ingest.AD_EVENT_REJECTS_SQL)


def test_users_latest_matches_sql(spark, duck, data_dir):
    _check(jobs.users_latest(spark, data_dir), duck, ingest.USERS_LATEST_SQL)


def test_enrich_matches_sql(spark, duck, data_dir):
    _check(jobs.enrich_events(spark, data_dir), duck,
           f"WITH clean AS ({ingest.CLEAN_EVENTS_SQL}), " + funnel.ENRICH_EVENTS_SQL.strip()[len("WITH "):])


def test_top_active_users_match_sql(spark, duck, data_dir):
    _check(jobs.top_active_users(spark, data_dir), duck,
           f"WITH clean AS ({ingest.CLEAN_EVENTS_SQL}) {funnel.TOP_ACTIVE_USERS_SQL}")


def test_campaign_kpis_by_campaign_match_sql(spark, duck, data_dir):
    _check(jobs.campaign_kpis_by_campaign(spark, data_dir), duck,
           f"WITH clean AS ({ingest.CLEAN_EVENTS_SQL}), "
           + funnel.CAMPAIGN_KPIS_BY_CAMPAIGN_SQL.strip()[len("WITH "):])


def test_dimension_integrity_report_matches_sql(spark, duck, data_dir):
    _check(jobs.dimension_integrity_report(spark, data_dir), duck,
           f"WITH clean AS ({ingest.CLEAN_EVENTS_SQL}), " + ingest.DIMENSION_INTEGRITY_SQL.strip()[len("WITH "):])


def test_tag_counts_match_sql(spark, duck, data_dir):
    _check(jobs.tag_counts(spark, data_dir), duck,
           f"WITH users_latest AS ({ingest.USERS_LATEST_SQL}), " + features.TAG_COUNTS_SQL.strip()[len("WITH "):])


def test_event_preview_matches_sql(spark, duck, data_dir):
    _check(jobs.event_preview(spark, data_dir), duck,
           f"WITH clean AS ({ingest.CLEAN_EVENTS_SQL}) {reports.EVENT_PREVIEW_SQL}")


def _over_enriched(sql):
    return (f"WITH clean AS ({ingest.CLEAN_EVENTS_SQL}), enriched AS ({funnel.ENRICH_EVENTS_SQL}) "
            f"SELECT * FROM ({sql})")


def test_profile_numeric_matches_sql(spark, duck, data_dir):
    _check(jobs.profile_numeric(spark, data_dir), duck, _over_enriched(reports.PROFILE_NUMERIC_SQL))


def test_profile_categorical_matches_sql(spark, duck, data_dir):
    _check(jobs.profile_categorical(spark, data_dir), duck, _over_enriched(reports.PROFILE_CATEGORICAL_SQL))


def _behaviour_sql(sql):
    return (f"WITH clean AS ({ingest.CLEAN_EVENTS_SQL}), timed AS ({features.EVENT_TIME_FEATURES_SQL}), "
            f"chrono AS ({splits.CHRONOLOGICAL_SPLIT_SQL}) {sql}")


def test_event_time_features_match_sql(spark, duck, data_dir):
    _check(jobs.event_time_features(spark, data_dir), duck,
           f"WITH clean AS ({ingest.CLEAN_EVENTS_SQL}) {features.EVENT_TIME_FEATURES_SQL}")


def test_chronological_split_matches_sql(spark, duck, data_dir):
    _check(jobs.chronological_split(spark, data_dir), duck,
           f"WITH clean AS ({ingest.CLEAN_EVENTS_SQL}) {splits.CHRONOLOGICAL_SPLIT_SQL}")


def test_user_behaviour_features_match_sql(spark, duck, data_dir):
    _check(jobs.user_behaviour_features(spark, data_dir), duck, _behaviour_sql(entities.USER_BEHAVIOUR_FEATURES_SQL))


def test_scale_user_counts_match_sql(spark, duck, data_dir):
    behaviour = f"behaviour AS ({entities.USER_BEHAVIOUR_FEATURES_SQL})"
    _check(jobs.scale_user_counts(spark, data_dir), duck,
           _behaviour_sql("").rstrip() + f", {behaviour} {features.SCALE_USER_COUNTS_SQL}")


def test_exposure_frequency_matches_sql(spark, duck, data_dir):
    _check(jobs.exposure_frequency_report(spark, data_dir), duck,
           f"WITH clean AS ({ingest.CLEAN_EVENTS_SQL}), " + audience.EXPOSURE_FREQUENCY_SQL.strip()[len("WITH "):])


def test_targeting_match_matches_sql(spark, duck, data_dir):
    _check(jobs.targeting_match_report(spark, data_dir), duck,
           f"WITH clean AS ({ingest.CLEAN_EVENTS_SQL}), users_latest AS ({ingest.USERS_LATEST_SQL}), "
           + audience.TARGETING_MATCH_SQL.strip()[len("WITH "):])


def test_purchase_attribution_matches_sql(spark, duck, data_dir):
    _check(jobs.purchase_attribution(spark, data_dir), duck,
           f"WITH clean AS ({ingest.CLEAN_EVENTS_SQL}), " + credit.PURCHASE_ATTRIBUTION_SQL.strip()[len("WITH "):])


def test_incremental_load_matches_sql(spark, duck, data_dir):
    _check(loads.incremental_event_load(spark, data_dir), duck,
           f"WITH clean AS ({ingest.CLEAN_EVENTS_SQL}), " + loads.INCREMENTAL_LOAD_SQL.strip()[len("WITH "):])
