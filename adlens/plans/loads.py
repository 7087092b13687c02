"""Loading the event log month by month as it arrives.

A load reads only its month's raw rows and what earlier loads kept. It adds their new events to the clean event table, puts invalid rows
into quarantine and records the figures of each date that gained events. All three become visible at once, so a load
that was stopped has changed nothing, and a repeated one takes the place of its first run.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.columns import is_click, is_purchase
from adlens.operators import ingest
from adlens.plans.jobs import _out
from adlens.sources.tables import read_table
from adlens.sources.versions import commit_part, new_part, read_parts

CLEAN = ("event_id long, ad_id long, user_id string, ts timestamp_ntz, day_of_week string, event_type string, "
         "ingested_at timestamp_ntz")
DAYS = "load_month date, date date, new_events long, impressions long, clicks long, purchases long, restated boolean"


def _restated_days(new: DataFrame, earlier: DataFrame, month: date) -> DataFrame:
    """The dates that gained events, with their totals after this load. Totals only grow, so the largest earlier one is the last."""
    gained = new.groupBy(F.to_date("ts").alias("date")).agg(
        F.count("*").alias("new_events"), F.sum(is_click("event_type")).alias("more_clicks"), F.sum(is_purchase("event_type")).alias("more_purchases"))
    before = earlier.groupBy("date").agg(*[F.max(c).alias(c) for c in ("impressions", "clicks", "purchases")])
    total = lambda c, more: (F.coalesce(c, F.lit(0)) + F.col(more)).cast("long").alias(c)
    return gained.join(before, "date", "left").select(
        F.lit(month).alias("load_month"), "date", "new_events", total("impressions", "new_events"), total("clicks", "more_clicks"),
        total("purchases", "more_purchases"), F.col("impressions").isNotNull().alias("restated"))


def load_month(raw: DataFrame, month: date, store: str) -> None:
    """Load the raw rows that arrived in the month starting on ``month``. Loads go in the order of their months."""
    spark, part = raw.sparkSession, month.isoformat()
    midnight = lambda day: F.lit(day.isoformat()).cast("timestamp_ntz")
    following = (month + timedelta(days=31)).replace(day=1)
    arrived = raw.where((F.col("ingested_at") >= midnight(month)) & (F.col("ingested_at") < midnight(following)))

    folder = new_part(store)
    ingest.ad_event_rejects(arrived).write.parquet(f"{folder}/rejects")
    seen = read_parts(spark, store, "events", CLEAN, before=part).select(F.col("event_id").alias("seen"))
    ingest.ingest_ad_events(arrived).join(seen, F.col("event_id").eqNullSafe(F.col("seen")), "left_anti").write.parquet(f"{folder}/events")
    new = spark.read.schema(CLEAN).parquet(f"{folder}/events")
    _restated_days(new, read_parts(spark, store, "days", DAYS, before=part), month).write.parquet(f"{folder}/days")
    commit_part(spark, store, part, folder)


def incremental_event_load(spark: SparkSession, root: str, since: date | None = None, out: str | None = None) -> DataFrame:
    """Load each month of arrivals in turn, and report which dates' figures each load restated.

    ``since`` is the first month to load; months before it stay as they were loaded and aren't read again.
    """
    store = f"{_out(spark, out, root)}/monthly_events"
    raw = read_table(spark, root, "ad_events")
    if since:
        raw = raw.where(F.col("ingested_at") >= F.lit(since.replace(day=1).isoformat()).cast("timestamp_ntz"))
    months = raw.select(F.to_date(F.date_format("ingested_at", "yyyy-MM-01")).alias("month")).distinct().where("month is not null")
    for month in sorted(r.month for r in months.collect()):
        load_month(raw, month, store)
    return read_parts(spark, store, "days", DAYS)


# Reference SQL over clean, whose ingested_at is each event's first valid arrival.
INCREMENTAL_LOAD_SQL = """
WITH gained AS (
  SELECT CAST(date_trunc('month', ingested_at) AS DATE) AS load_month, CAST(ts AS DATE) AS date, count(*) AS new_events,
         count(*) FILTER (WHERE event_type IN ('Click', 'Purchase')) AS clicks, count(*) FILTER (WHERE event_type = 'Purchase') AS purchases
  FROM clean GROUP BY 1, 2
)
SELECT load_month, date, new_events, CAST(sum(new_events) OVER w AS BIGINT) AS impressions, CAST(sum(clicks) OVER w AS BIGINT) AS clicks,
       CAST(sum(purchases) OVER w AS BIGINT) AS purchases, row_number() OVER w > 1 AS restated
FROM gained WINDOW w AS (PARTITION BY date ORDER BY load_month)
"""
