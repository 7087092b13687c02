"""Validation and deduplication of the raw event log, and the user dimension upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.columns import (canonical_event_type, normalize_user_id, parse_event_time,
                                      ts_micros, weekday_name)

CLEAN_COLUMNS = ["event_id", "ad_id", "user_id", "ts", "day_of_week", "event_type", "ingested_at"]
USER_COLUMNS = ["user_id", "user_gender", "user_age", "interests", "country", "registered_at"]


def validated_events(raw: DataFrame) -> DataFrame:
    """Raw rows with the parsed time ``_ts`` and canonical type ``_type`` (null when invalid)."""
    return raw.select("*", parse_event_time("event_time").alias("_ts"),
                      canonical_event_type("event_type").alias("_type"))


def ingest_ad_events(raw: DataFrame) -> DataFrame:
    """One clean row per valid event_id.

    A row is valid when its trimmed event_time is a real 'yyyy-MM-dd HH:mm:ss'
    time and its trimmed, case-blind event_type is one of the six types.
    Repeats and later resends collapse to the earliest arrival: one aggregation
    on event_id. Its minimum of a row needs sorted input, so rows are dealt by
    event_id first and each task sorts one shuffle partition, whose size is
    bounded, instead of all that it read from a file. The kept row is the minimum
    of (ingested_at, content), so the result does not depend on row order.
    """
    v = validated_events(raw).where(F.col("_ts").isNotNull() & F.col("_type").isNotNull())
    row = F.struct(F.col("ingested_at"), F.col("ad_id"), normalize_user_id("user_id").alias("user_id"),
                   F.col("_ts").alias("ts"), F.col("_type").alias("event_type"))
    first = v.select("event_id", row.alias("r")).repartition("event_id").groupBy("event_id").agg(F.min("r").alias("r"))
    return first.select(
        "event_id", F.col("r.ad_id").alias("ad_id"), F.col("r.user_id").alias("user_id"),
        F.col("r.ts").alias("ts"), weekday_name(F.col("r.ts")).alias("day_of_week"),
        F.col("r.event_type").alias("event_type"), F.col("r.ingested_at").alias("ingested_at"))


def ad_event_rejects(raw: DataFrame) -> DataFrame:
    """Every invalid raw row, repeats kept, with reason 'bad_time' or else 'bad_type'."""
    v = validated_events(raw)
    reason = (F.when(F.col("_ts").isNull(), F.lit("bad_time"))
              .when(F.col("_type").isNull(), F.lit("bad_type")))
    return (v.select("event_id", "event_time", "event_type", "ingested_at", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def normalized_users(users: DataFrame) -> DataFrame:
    """Users with ids trimmed and upper-cased; rows with empty or null ids dropped."""
    return (users.select(normalize_user_id("user_id").alias("user_id"),
                         *[c for c in USER_COLUMNS if c != "user_id"])
            .where(F.col("user_id").isNotNull()))


def user_versions(users: DataFrame) -> DataFrame:
    """The distinct normalised rows of a user feed (exact copies count once)."""
    return normalized_users(users).dropDuplicates(USER_COLUMNS)


def latest_per_user(versions: DataFrame) -> DataFrame:
    """One row per user_id: the latest registered_at, ties to the smallest
    (user_gender, user_age, interests, country) with nulls first; ``versions``
    counts the distinct rows of that user."""
    order = F.struct((-ts_micros("registered_at")).alias("neg_ts"), "user_gender", "user_age",
                     "interests", "country", "registered_at")
    agg = versions.groupBy("user_id").agg(F.min(order).alias("r"), F.count(F.lit(1)).cast("int").alias("versions"))
    return agg.select("user_id", *[F.col(f"r.{c}").alias(c) for c in USER_COLUMNS if c != "user_id"], "versions")


def users_latest(users: DataFrame) -> DataFrame:
    """The user dimension: each user id keeps its newest registration."""
    return latest_per_user(user_versions(users))


def user_states(users: DataFrame) -> DataFrame:
    """One row per user row: the registration in order of preference, and a hash that tells versions apart."""
    order = F.struct((-ts_micros("registered_at")).alias("neg_ts"), "user_gender", "user_age", "interests", "country",
                     "registered_at")
    return normalized_users(users).select("user_id", order.alias("latest"), F.array(F.xxhash64(F.to_json(F.struct(*USER_COLUMNS)))).alias("seen"))


def merge_user_states(states: DataFrame) -> DataFrame:
    """One state per user: the preferred registration and all versions seen. Order and repeats don't matter."""
    return states.groupBy("user_id").agg(
        F.min("latest").alias("latest"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("seen")))).alias("seen"))


def latest_of_states(states: DataFrame) -> DataFrame:
    """The user dimension that merged states stand for."""
    return states.select("user_id", *[F.col(f"latest.{c}").alias(c) for c in USER_COLUMNS if c != "user_id"],
                         F.size("seen").alias("versions"))


def dimension_integrity_report(clean: DataFrame, ads: DataFrame, campaigns: DataFrame,
                               users: DataFrame) -> DataFrame:
    """Counts of key and reference problems, one row per check (all present, n may be 0).

    The event checks run as one pass: clean events left-joined to the distinct
    ad and user keys (hash joins that AQE may turn into broadcasts and split
    when a key is hot), then one aggregation.
    """
    ad_keys = ads.where(F.col("ad_id").isNotNull()).groupBy("ad_id").agg(F.count(F.lit(1)).alias("_n"))
    camp_keys = campaigns.select("campaign_id").where(F.col("campaign_id").isNotNull()).distinct()
    user_keys = (normalized_users(users).groupBy("user_id").agg(F.count(F.lit(1)).alias("_n")))

    ads_dup = ad_keys.agg(F.count_if(F.col("_n") > 1).alias("n")).select(F.lit("ads_duplicate_key").alias("check"), "n")
    ads_unknown = (ads.where(F.col("campaign_id").isNotNull()).join(camp_keys, "campaign_id", "left_anti")
                   .agg(F.count(F.lit(1)).alias("n")).select(F.lit("ads_unknown_campaign").alias("check"), "n"))
    camp_no_ads = (campaigns.join(ads.select("campaign_id").where(F.col("campaign_id").isNotNull()).distinct(),
                                  "campaign_id", "left_anti")
                   .agg(F.count(F.lit(1)).alias("n")).select(F.lit("campaigns_without_ads").alias("check"), "n"))
    users_dup = user_keys.agg(F.count_if(F.col("_n") > 1).alias("n")).select(F.lit("users_duplicate_key").alias("check"), "n")

    ev = (clean.select("ad_id", "user_id")
          .join(ad_keys.select("ad_id", F.lit(1).alias("_ad_known")), "ad_id", "left")
          .join(user_keys.select("user_id", F.lit(1).alias("_user_known")), "user_id", "left"))
    ev_counts = ev.agg(
        F.count_if(F.col("ad_id").isNull()).alias("events_null_ad"),
        F.count_if(F.col("ad_id").isNotNull() & F.col("_ad_known").isNull()).alias("events_unknown_ad"),
        F.count_if(F.col("user_id").isNull()).alias("events_null_user"),
        F.count_if(F.col("user_id").isNotNull() & F.col("_user_known").isNull()).alias("events_unknown_user"))
    ev_rows = ev_counts.unpivot([], ["events_null_ad", "events_unknown_ad", "events_null_user", "events_unknown_user"],
                                "check", "n")
    out = ads_dup.unionByName(ads_unknown).unionByName(camp_no_ads).unionByName(users_dup).unionByName(ev_rows)
    return out.select("check", F.col("n").cast("long").alias("n"))


# Reference SQL (DuckDB dialect, over a view named ad_events) for the clean event
# table: the same validation and earliest-arrival rule, written as a window.
CLEAN_EVENTS_SQL = r"""
WITH v AS (
  SELECT event_id, ad_id,
         NULLIF(upper(regexp_replace(user_id, '^\s+|\s+$', '', 'g')), '') AS user_id,
         CASE WHEN regexp_full_match(regexp_replace(event_time, '^\s+|\s+$', '', 'g'),
                                     '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(regexp_replace(event_time, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S') END AS ts,
         CASE lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g'))
           WHEN 'impression' THEN 'Impression' WHEN 'click' THEN 'Click' WHEN 'purchase' THEN 'Purchase'
           WHEN 'comment' THEN 'Comment' WHEN 'like' THEN 'Like' WHEN 'share' THEN 'Share' END AS event_type,
         ingested_at
  FROM ad_events
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at, ad_id NULLS FIRST,
                               user_id NULLS FIRST, ts, event_type) AS rn
  FROM v WHERE ts IS NOT NULL AND event_type IS NOT NULL
)
SELECT event_id, ad_id, user_id, ts, dayname(ts) AS day_of_week, event_type, ingested_at
FROM ranked WHERE rn = 1
"""

# Reference SQL (DuckDB dialect, over a view named ad_events) for the quarantine: every
# raw row failing the same validation, repeats kept, time checked before type.
AD_EVENT_REJECTS_SQL = r"""
WITH v AS (
  SELECT event_id, event_time, event_type, ingested_at,
         CASE WHEN regexp_full_match(regexp_replace(event_time, '^\s+|\s+$', '', 'g'),
                                     '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(regexp_replace(event_time, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S') END AS ts,
         coalesce(lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g'))
                  IN ('impression', 'click', 'purchase', 'comment', 'like', 'share'), false) AS type_ok
  FROM ad_events
)
SELECT event_id, event_time, event_type, ingested_at,
       CASE WHEN ts IS NULL THEN 'bad_time' ELSE 'bad_type' END AS reason
FROM v WHERE ts IS NULL OR NOT type_ok
"""

# Reference SQL (DuckDB dialect, over a view named users) for the upserted user
# dimension: distinct normalised rows, the newest registration per id.
USERS_LATEST_SQL = r"""
WITH n AS (
  SELECT DISTINCT NULLIF(upper(regexp_replace(user_id, '^\s+|\s+$', '', 'g')), '') AS user_id,
         user_gender, user_age, interests, country, registered_at
  FROM users
), r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY registered_at DESC, user_gender NULLS FIRST,
                               user_age NULLS FIRST, interests NULLS FIRST, country NULLS FIRST) AS rn,
         count(*) OVER (PARTITION BY user_id) AS versions
  FROM n WHERE user_id IS NOT NULL
)
SELECT user_id, user_gender, user_age, interests, country, registered_at, CAST(versions AS INTEGER) AS versions
FROM r WHERE rn = 1
"""

# Reference SQL over clean plus the ads, campaigns and users views for the integrity
# report: one row per check, each a count over the named table.
DIMENSION_INTEGRITY_SQL = r"""
WITH u AS (
  SELECT NULLIF(upper(regexp_replace(user_id, '^\s+|\s+$', '', 'g')), '') AS user_id FROM users
), checks AS (
  SELECT 'ads_duplicate_key' AS "check",
         (SELECT count(*) FROM (SELECT ad_id FROM ads WHERE ad_id IS NOT NULL GROUP BY ad_id HAVING count(*) > 1)) AS n
  UNION ALL SELECT 'ads_unknown_campaign',
         (SELECT count(*) FROM ads a WHERE a.campaign_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM campaigns k WHERE k.campaign_id = a.campaign_id))
  UNION ALL SELECT 'campaigns_without_ads',
         (SELECT count(*) FROM campaigns k WHERE NOT EXISTS (SELECT 1 FROM ads a WHERE a.campaign_id = k.campaign_id))
  UNION ALL SELECT 'users_duplicate_key',
         (SELECT count(*) FROM (SELECT user_id FROM u WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1))
  UNION ALL SELECT 'events_null_ad', (SELECT count(*) FROM clean WHERE ad_id IS NULL)
  UNION ALL SELECT 'events_unknown_ad',
         (SELECT count(*) FROM clean c WHERE c.ad_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ads a WHERE a.ad_id = c.ad_id))
  UNION ALL SELECT 'events_null_user', (SELECT count(*) FROM clean WHERE user_id IS NULL)
  UNION ALL SELECT 'events_unknown_user',
         (SELECT count(*) FROM clean c WHERE c.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM u WHERE u.user_id = c.user_id))
)
SELECT "check", CAST(n AS BIGINT) AS n FROM checks
"""
