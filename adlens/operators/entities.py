"""Per-ad and per-user rollups, ad-rate target encoding and first-row attributes.

All rollups are hash aggregations on the entity key with map-side combining,
so a hot user or ad costs one partial row per input partition, never one
task holding all of its events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.columns import is_click, is_purchase, safe_ratio


def ad_rates(train: DataFrame) -> DataFrame:
    """Per ad: avg_ctr = Σclick / Σimp; avg_cvr = Σpurchase / Σclick (null without clicks)."""
    s = (train.where(F.col("ad_id").isNotNull()).groupBy("ad_id")
         .agg(F.sum("imp").alias("_imp"), F.sum("click").alias("_click"), F.sum("purchase").alias("_purchase")))
    return s.select("ad_id", safe_ratio("_click", "_imp").alias("avg_ctr"),
                    safe_ratio("_purchase", "_click").alias("avg_cvr"))


def apply_ad_rates(events: DataFrame, rates: DataFrame) -> DataFrame:
    """Attach training ad rates; an ad with no rates row (unseen, or a null ad_id) gets
    the unweighted mean of the per-ad rates. A null avg_cvr of a seen ad stays null.

    The fallback is a one-row global aggregate, inlined as two literals; the
    rates table has one row per ad and is joined without forcing a broadcast
    (AQE decides from its size).
    """
    f_ctr, f_cvr = rates.agg(F.avg("avg_ctr"), F.avg("avg_cvr")).collect()[0]
    r = rates.select("ad_id", "avg_ctr", "avg_cvr", F.lit(True).alias("_seen"))
    j = events.join(r, "ad_id", "left")
    seen = F.col("_seen").isNotNull()
    cols = [c for c in events.columns]
    return j.select(*cols, F.when(seen, F.col("avg_ctr")).otherwise(F.lit(f_ctr).cast("double")).alias("avg_ctr"),
                    F.when(seen, F.col("avg_cvr")).otherwise(F.lit(f_cvr).cast("double")).alias("avg_cvr"))


def _funnel_sums() -> list:
    return [F.sum("imp").cast("long").alias("impressions"), F.sum("click").cast("long").alias("clicks"),
            F.sum("purchase").cast("long").alias("purchases"), F.sum("engagement").cast("long").alias("engagements")]


def _floored_rates() -> list:
    return [safe_ratio("clicks", "impressions", "floor").alias("ctr"),
            safe_ratio("purchases", "clicks", "floor").alias("cvr"),
            safe_ratio("engagements", "impressions", "floor").alias("eng_rate")]


def user_rollup(train_timed: DataFrame) -> DataFrame:
    """Per user: four funnel counts, mean hour, mean weekday sin and cos, floored rates.

    Input: enriched train rows carrying the event time features.
    """
    s = (train_timed.where(F.col("user_id").isNotNull()).groupBy("user_id")
         .agg(*_funnel_sums(), F.avg("hour").alias("mean_hour"), F.avg("weekday_sin").alias("mean_weekday_sin"),
              F.avg("weekday_cos").alias("mean_weekday_cos")))
    return s.select("user_id", "impressions", "clicks", "purchases", "engagements", "mean_hour",
                    "mean_weekday_sin", "mean_weekday_cos", *_floored_rates())


def ad_rollup(train: DataFrame) -> DataFrame:
    """Per ad with train events: four funnel counts and floored rates."""
    s = train.where(F.col("ad_id").isNotNull()).groupBy("ad_id").agg(*_funnel_sums())
    return s.select("ad_id", "impressions", "clicks", "purchases", "engagements", *_floored_rates())


def user_behaviour_features(events_timed: DataFrame) -> DataFrame:
    """Eight behaviour features per user from clean events (one count per event).

    Input: clean events of the training part with event time features.
    """
    e = events_timed.where(F.col("user_id").isNotNull())
    s = e.groupBy("user_id").agg(
        F.sum(is_click("event_type")).cast("long").alias("click_cnt"),
        F.sum(is_purchase("event_type")).cast("long").alias("purchase_cnt"),
        F.count(F.lit(1)).alias("_events"),
        F.avg("weekday_sin").alias("avg_weekday_sin"), F.avg("weekday_cos").alias("avg_weekday_cos"),
        F.avg("hour_sin").alias("avg_hour_sin"), F.avg("hour_cos").alias("avg_hour_cos"))
    return s.select("user_id", "click_cnt", "purchase_cnt",
                    safe_ratio("click_cnt", "_events", "floor").alias("ctr"),
                    safe_ratio("purchase_cnt", "click_cnt", "floor").alias("cvr"),
                    "avg_weekday_sin", "avg_weekday_cos", "avg_hour_sin", "avg_hour_cos")


ACTIVITY_SUMS = ["events", "click_cnt", "purchase_cnt", "weekday_sin", "weekday_cos", "hour_sin", "hour_cos"]


def user_activity(events_timed: DataFrame) -> DataFrame:
    """Per user the sums behind ``user_behaviour_features``. Sums of two sets of events can be added."""
    rows = events_timed.where(F.col("user_id").isNotNull()).select(
        "user_id", F.lit(1).cast("long").alias("events"), is_click("event_type").cast("long").alias("click_cnt"),
        is_purchase("event_type").cast("long").alias("purchase_cnt"), *ACTIVITY_SUMS[3:])
    return merge_activity(rows)


def merge_activity(activity: DataFrame) -> DataFrame:
    """Add up the activity rows of each user."""
    return activity.groupBy("user_id").agg(*[F.sum(c).alias(c) for c in ACTIVITY_SUMS])


def behaviour_of_activity(activity: DataFrame) -> DataFrame:
    """The eight behaviour features of each user from their summed activity."""
    return activity.select("user_id", "click_cnt", "purchase_cnt", safe_ratio("click_cnt", "events", "floor").alias("ctr"),
                           safe_ratio("purchase_cnt", "click_cnt", "floor").alias("cvr"),
                           *[(F.col(c) / F.col("events")).alias(f"avg_{c}") for c in ACTIVITY_SUMS[3:]])


def first_per_key(df: DataFrame, key: str, order: list[str], cols: list[str]) -> DataFrame:
    """The first whole row of each key by ``order``, ties broken by ``cols`` (nulls first).

    A min over a struct is combined map-side, unlike a window partitioned by the key.
    """
    s = F.struct(*[F.col(c) for c in order + cols])
    agg = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(s).alias("_r"))
    return agg.select(key, *[F.col(f"_r.{c}").alias(c) for c in cols])


def entity_attributes_first(rollup: DataFrame, train: DataFrame) -> DataFrame:
    """Each rolled-up user's gender, age and interests from their first train row
    (by ts, then event_id; a duplicated users row ties and the smallest wins)."""
    attrs = first_per_key(train, "user_id", ["ts", "event_id"], ["user_gender", "user_age", "interests"])
    return rollup.select("user_id", "impressions", "clicks").join(attrs, "user_id", "left")


# Reference SQL over clean plus views timed (event_time_features) and chrono
# (chronological_split): eight behaviour features per user from the train part.
USER_BEHAVIOUR_FEATURES_SQL = """
SELECT c.user_id,
       CAST(sum(CASE WHEN c.event_type IN ('Click', 'Purchase') THEN 1 ELSE 0 END) AS BIGINT) AS click_cnt,
       CAST(sum(CASE WHEN c.event_type = 'Purchase' THEN 1 ELSE 0 END) AS BIGINT) AS purchase_cnt,
       sum(CASE WHEN c.event_type IN ('Click', 'Purchase') THEN 1 ELSE 0 END) / greatest(count(*), 1) AS ctr,
       sum(CASE WHEN c.event_type = 'Purchase' THEN 1 ELSE 0 END)
         / greatest(sum(CASE WHEN c.event_type IN ('Click', 'Purchase') THEN 1 ELSE 0 END), 1) AS cvr,
       avg(t.weekday_sin) AS avg_weekday_sin, avg(t.weekday_cos) AS avg_weekday_cos,
       avg(t.hour_sin) AS avg_hour_sin, avg(t.hour_cos) AS avg_hour_cos
FROM clean c JOIN timed t ON c.event_id = t.event_id JOIN chrono s ON c.event_id = s.event_id
WHERE s.split = 'train' AND c.user_id IS NOT NULL
GROUP BY c.user_id
"""
