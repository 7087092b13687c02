"""Who sees which ads: how often users meet a campaign, and whether ads reach the audience they target."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.columns import is_click, is_purchase, safe_ratio, split_tags, strip_ws
from adlens.operators.ranks import rank_within_key


def _funnel(events: DataFrame, *by: str) -> DataFrame:
    """Impressions (all events), clicks, purchases and rates per group."""
    sums = events.groupBy(*by).agg(
        F.count(F.lit(1)).alias("impressions"), F.sum(is_click("event_type")).cast("long").alias("clicks"),
        F.sum(is_purchase("event_type")).cast("long").alias("purchases"))
    return sums.select("*", safe_ratio("clicks", "impressions").alias("ctr"), safe_ratio("purchases", "clicks").alias("cvr"))


def exposure_frequency(clean: DataFrame, ads: DataFrame, parts: int | None = None) -> DataFrame:
    """Funnel and rates by how many times the user had met the campaign, this event included.

    Every event of a known user and ad counts as an exposure, in the order of ts and event_id.
    """
    campaigns = ads.select("ad_id", "campaign_id").distinct()
    met = (clean.where(F.col("user_id").isNotNull()).join(campaigns, "ad_id")
           .select("user_id", "campaign_id", "ts", "event_id", "event_type"))
    ranked = rank_within_key(met, ["user_id", "campaign_id"], ["ts", "event_id"], "exposure", parts)
    return _funnel(ranked.withColumn("exposure", F.col("exposure").cast("long")), "exposure")


def _plain(c: str) -> Column:
    """Text without outer white space and case; null if nothing is left."""
    text = F.lower(strip_ws(c))
    return F.when(text != "", text)


def _age_match(group: Column, age: str) -> Column:
    span = r"^([0-9]+)-([0-9]+)$"
    low, high = (F.regexp_extract(group, span, i).try_cast("long") for i in (1, 2))
    return F.when(group.rlike(span), F.col(age).between(low, high))


def _tags(c: str) -> Column:
    """The tags of an interest text; null if it has none."""
    tags = split_tags(c)
    return F.when(F.size(tags) > 0, tags)


def targeting_match(clean: DataFrame, ads: DataFrame, users_latest: DataFrame) -> DataFrame:
    """Funnel and rates of every combination of gender, age and interest match between ads and their viewers.

    A match is true, false or, where the ad's target or the user's value isn't known, null. A target of "All" matches everyone. Texts are read
    once per ad and per user, not once per event.
    """
    everyone = lambda target, match: F.when(F.col(target) == "all", F.lit(True)).otherwise(match)
    targets = ads.select("ad_id", _plain("target_gender").alias("target_gender"),
                         _plain("target_age_group").alias("target_age_group"), _tags("target_interests").alias("target_tags"))
    people = users_latest.select("user_id", _plain("user_gender").alias("user_gender"), "user_age", _tags("interests").alias("tags"))
    seen = (clean.select("ad_id", "user_id", "event_type").join(targets, "ad_id", "left").join(people, "user_id", "left").select(
        everyone("target_gender", F.col("target_gender") == F.col("user_gender")).alias("gender_match"),
        everyone("target_age_group", _age_match(F.col("target_age_group"), "user_age")).alias("age_match"),
        F.arrays_overlap("target_tags", "tags").alias("interest_match"), "event_type"))
    return _funnel(seen, "gender_match", "age_match", "interest_match")


# Reference SQL over clean and the ads view: places by a window over each user and campaign.
EXPOSURE_FREQUENCY_SQL = """
WITH met AS (
  SELECT e.event_type, row_number() OVER (PARTITION BY e.user_id, a.campaign_id ORDER BY e.ts, e.event_id) AS exposure
  FROM clean e JOIN ads a ON e.ad_id = a.ad_id WHERE e.user_id IS NOT NULL
), sums AS (
  SELECT exposure, count(*) AS impressions,
         CAST(sum(CASE WHEN event_type IN ('Click', 'Purchase') THEN 1 ELSE 0 END) AS BIGINT) AS clicks,
         CAST(sum(CASE WHEN event_type = 'Purchase' THEN 1 ELSE 0 END) AS BIGINT) AS purchases
  FROM met GROUP BY exposure
)
SELECT exposure, impressions, clicks, purchases, clicks / impressions AS ctr, purchases / NULLIF(clicks, 0) AS cvr FROM sums
"""

# Reference SQL over clean, users_latest and the ads view: each match with unknown as a third answer.
TARGETING_MATCH_SQL = r"""
WITH tagged_ads AS (
  SELECT ad_id, lower(trim(target_gender, E' \t\r\n')) AS g, lower(trim(target_age_group, E' \t\r\n')) AS a,
         list_filter(list_transform(string_split(coalesce(target_interests, ''), ','), lambda x: lower(trim(x, E' \t\r\n'))), lambda x: x <> '') AS tags
  FROM ads
), tagged_users AS (
  SELECT user_id, NULLIF(lower(trim(user_gender, E' \t\r\n')), '') AS gender, user_age,
         list_filter(list_transform(string_split(coalesce(interests, ''), ','), lambda x: lower(trim(x, E' \t\r\n'))), lambda x: x <> '') AS tags
  FROM users_latest
), matched AS (
  SELECT e.event_type,
         CASE WHEN g = 'all' THEN true ELSE g = gender END AS gender_match,
         CASE WHEN a = 'all' THEN true WHEN regexp_full_match(a, '[0-9]+-[0-9]+')
              THEN user_age BETWEEN CAST(split_part(a, '-', 1) AS INT) AND CAST(split_part(a, '-', 2) AS INT) END AS age_match,
         CASE WHEN len(d.tags) > 0 AND len(u.tags) > 0 THEN list_has_any(d.tags, u.tags) END AS interest_match
  FROM clean e LEFT JOIN tagged_ads d ON e.ad_id = d.ad_id LEFT JOIN tagged_users u ON e.user_id = u.user_id
), sums AS (
  SELECT gender_match, age_match, interest_match, count(*) AS impressions,
         CAST(sum(CASE WHEN event_type IN ('Click', 'Purchase') THEN 1 ELSE 0 END) AS BIGINT) AS clicks,
         CAST(sum(CASE WHEN event_type = 'Purchase' THEN 1 ELSE 0 END) AS BIGINT) AS purchases
  FROM matched GROUP BY ALL
)
SELECT *, clicks / impressions AS ctr, purchases / NULLIF(clicks, 0) AS cvr FROM sums
"""
