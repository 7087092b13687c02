"""The enriched event table and funnel KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.columns import funnel_flags, is_click, is_engagement, is_purchase, safe_ratio
from adlens.operators.ingest import normalized_users

ENRICHED_COLUMNS = [
    "event_id", "ad_id", "user_id", "ts", "day_of_week", "event_type", "campaign_id", "ad_platform",
    "ad_type", "target_gender", "target_age_group", "target_interests", "start_date", "end_date",
    "duration_days", "total_budget", "user_gender", "user_age", "interests",
]


def ad_dimension(ads: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Ads with their campaign's columns (left join on campaign_id)."""
    camp = campaigns.select("campaign_id", "start_date", "end_date", "duration_days", "total_budget")
    return ads.join(camp, "campaign_id", "left")


def enrich_events(clean: DataFrame, ads: DataFrame, campaigns: DataFrame, users: DataFrame) -> DataFrame:
    """Clean events left-joined to ads, campaigns and users, with funnel flags.

    Ads are joined to campaigns first (a dimension-sized join), so the fact
    table is shuffled once per key (ad_id, then user_id). Neither dimension is
    forced into a broadcast: both grow with the data, and AQE broadcasts them
    only when their measured size is under the threshold. Hot users and hot
    ads are split by AQE's skew-join handling. Null keys never match; a user
    id on several users rows multiplies the event.
    """
    user_dim = normalized_users(users).select("user_id", "user_gender", "user_age", "interests")
    e = clean.join(ad_dimension(ads, campaigns), "ad_id", "left").join(user_dim, "user_id", "left")
    return e.select(*ENRICHED_COLUMNS, *funnel_flags("event_type"))


def raw_event_totals(clean: DataFrame) -> DataFrame:
    """Raw Impression and Click counts (purchases not counted as clicks) and all events."""
    return clean.agg(F.count_if(F.col("event_type") == "Impression").cast("long").alias("impressions"),
                     F.count_if(F.col("event_type") == "Click").cast("long").alias("clicks"),
                     F.count(F.lit(1)).cast("long").alias("events"))


def _kpi_ratios(cost: str = "cost") -> list:
    c = F.col(cost).cast("double")
    return [safe_ratio("clicks", "impressions").alias("ctr"),
            safe_ratio("purchases", "clicks").alias("cvr"),
            F.try_divide(c * F.lit(1000.0), F.col("impressions").cast("double")).alias("cpm"),
            F.try_divide(c, F.col("clicks").cast("double")).alias("cpc"),
            F.try_divide(c, F.col("purchases").cast("double")).alias("cpa")]


def campaign_kpis(enriched: DataFrame, campaigns: DataFrame) -> DataFrame:
    """One row of funnel totals, total budget as cost, and CTR, CVR, CPM, CPC, CPA.

    Cost sums total_budget over the whole campaigns table, one term per
    campaign whether or not it has ads. The cost is one global aggregate,
    inlined into the event totals as a literal.
    """
    totals = enriched.agg(F.sum("imp").cast("long").alias("impressions"),
                          F.sum("click").cast("long").alias("clicks"),
                          F.sum("purchase").cast("long").alias("purchases"))
    cost = campaigns.agg(F.sum("total_budget").cast("decimal(18,2)")).collect()[0][0]
    both = totals.withColumn("cost", F.lit(cost).cast("decimal(18,2)"))
    return both.select("impressions", "clicks", "purchases", "cost", *_kpi_ratios())


def campaign_kpis_by_campaign(enriched: DataFrame, campaigns: DataFrame) -> DataFrame:
    """One row per campaign, with or without events; cost is the campaign's budget."""
    per = (enriched.where(F.col("campaign_id").isNotNull()).groupBy("campaign_id")
           .agg(F.sum("imp").alias("impressions"), F.sum("click").alias("clicks"),
                F.sum("purchase").alias("purchases")))
    j = campaigns.select("campaign_id", F.col("total_budget").alias("cost")).join(per, "campaign_id", "left")
    j = j.select("campaign_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                  for c in ("impressions", "clicks", "purchases")], "cost")
    return j.select("campaign_id", "impressions", "clicks", "purchases", "cost", *_kpi_ratios())


def daily_funnel(clean: DataFrame) -> DataFrame:
    """Per calendar date of ts: impressions (all events), clicks, purchases, engagements, rates."""
    d = clean.groupBy(F.to_date("ts").alias("date")).agg(
        F.count(F.lit(1)).cast("long").alias("impressions"),
        F.sum(is_click("event_type")).cast("long").alias("clicks"),
        F.sum(is_purchase("event_type")).cast("long").alias("purchases"),
        F.sum(is_engagement("event_type")).cast("long").alias("engagements"))
    return d.select("*", safe_ratio("clicks", "impressions").alias("ctr"),
                    safe_ratio("purchases", "clicks").alias("cvr"))


def top_active_users(clean: DataFrame, n: int = 20) -> DataFrame:
    """The n users with the most events (ties by user_id), with clicks and a rank.

    The per-user counts are combined map-side, so a hot user costs one row per
    partition; the top n is a TakeOrderedAndProject over those counts.
    """
    per = (clean.where(F.col("user_id").isNotNull()).groupBy("user_id")
           .agg(F.count(F.lit(1)).cast("long").alias("events"),
                F.sum(is_click("event_type")).cast("long").alias("clicks")))
    top = per.orderBy(F.desc("events"), F.asc("user_id")).limit(n)
    w = Window.orderBy(F.desc("events"), F.asc("user_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "user_id", "events", "clicks")


def approx_distinct_users_per_ad(clean: DataFrame, rsd: float = 0.01, exact_below: int = 150) -> DataFrame:
    """Estimated distinct users per ad (HyperLogLog++), exact for small audiences.

    Ads whose estimate is under ``exact_below`` are recounted exactly over their
    own events only (a semi-join, then a distinct aggregation), so small counts
    are exact and large ones stay within the sketch's error.
    """
    ev = clean.where(F.col("ad_id").isNotNull())
    est = ev.groupBy("ad_id").agg(F.approx_count_distinct("user_id", rsd).alias("approx"),
                                  F.count(F.lit(1)).cast("long").alias("events"))
    small = est.where(F.col("approx") < exact_below).select("ad_id")
    exact = (ev.where(F.col("user_id").isNotNull()).join(small, "ad_id", "left_semi")
             .select("ad_id", "user_id").distinct().groupBy("ad_id").agg(F.count(F.lit(1)).alias("exact")))
    j = est.join(exact, "ad_id", "left")
    users = F.when(F.col("approx") < exact_below, F.coalesce(F.col("exact"), F.lit(0))).otherwise(F.col("approx"))
    return j.select("ad_id", users.cast("long").alias("users"), "events")


def approx_age_quartiles(enriched: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of user_age (rank error about 1/accuracy of the rows)."""
    qs = [0.25, 0.5, 0.75]
    a = enriched.agg(F.percentile_approx("user_age", qs, accuracy).alias("v"))
    return a.select(F.posexplode(F.array(*[F.lit(q) for q in qs])).alias("i", "q"), "v").select(
        "q", F.col("v")[F.col("i")].cast("int").alias("value"))


# Reference SQL (DuckDB dialect) over the clean event table, given as a CTE named clean.
RAW_EVENT_TOTALS_SQL = """
SELECT CAST(count(*) FILTER (WHERE event_type = 'Impression') AS BIGINT) AS impressions,
       CAST(count(*) FILTER (WHERE event_type = 'Click') AS BIGINT) AS clicks,
       CAST(count(*) AS BIGINT) AS events
FROM clean
"""

DAILY_FUNNEL_SQL = """
SELECT CAST(ts AS DATE) AS date, CAST(count(*) AS BIGINT) AS impressions,
       CAST(sum(CASE WHEN event_type IN ('Click', 'Purchase') THEN 1 ELSE 0 END) AS BIGINT) AS clicks,
       CAST(sum(CASE WHEN event_type = 'Purchase' THEN 1 ELSE 0 END) AS BIGINT) AS purchases,
       CAST(sum(CASE WHEN event_type IN ('Comment', 'Like', 'Share') THEN 1 ELSE 0 END) AS BIGINT) AS engagements,
       sum(CASE WHEN event_type IN ('Click', 'Purchase') THEN 1 ELSE 0 END) / count(*) AS ctr,
       CASE WHEN sum(CASE WHEN event_type IN ('Click', 'Purchase') THEN 1 ELSE 0 END) = 0 THEN NULL
            ELSE sum(CASE WHEN event_type = 'Purchase' THEN 1 ELSE 0 END)
                 / sum(CASE WHEN event_type IN ('Click', 'Purchase') THEN 1 ELSE 0 END) END AS cvr
FROM clean GROUP BY 1
"""

# Reference SQL over clean plus the ads, campaigns and users views: one row of funnel
# totals over the enriched rows (a users row per matching id), cost = all budgets.
CAMPAIGN_KPIS_SQL = r"""
WITH u AS (
  SELECT NULLIF(upper(regexp_replace(user_id, '^\s+|\s+$', '', 'g')), '') AS user_id FROM users
), e AS (
  SELECT c.event_type FROM clean c
  LEFT JOIN ads a ON c.ad_id = a.ad_id
  LEFT JOIN u ON c.user_id = u.user_id
), t AS (
  SELECT CAST(count(*) AS BIGINT) AS impressions,
         CAST(sum(CASE WHEN event_type IN ('Click', 'Purchase') THEN 1 ELSE 0 END) AS BIGINT) AS clicks,
         CAST(sum(CASE WHEN event_type = 'Purchase' THEN 1 ELSE 0 END) AS BIGINT) AS purchases
  FROM e
), k AS (SELECT CAST(sum(total_budget) AS DECIMAL(18, 2)) AS cost FROM campaigns)
SELECT impressions, clicks, purchases, cost,
       CASE WHEN impressions = 0 THEN NULL ELSE clicks / impressions END AS ctr,
       CASE WHEN clicks = 0 THEN NULL ELSE purchases / clicks END AS cvr,
       CASE WHEN impressions = 0 THEN NULL ELSE CAST(cost AS DOUBLE) * 1000 / impressions END AS cpm,
       CASE WHEN clicks = 0 THEN NULL ELSE CAST(cost AS DOUBLE) / clicks END AS cpc,
       CASE WHEN purchases = 0 THEN NULL ELSE CAST(cost AS DOUBLE) / purchases END AS cpa
FROM t, k
"""

# Reference SQL over clean plus the ads, campaigns and users views: the enriched rows,
# one per matching users row, with the four funnel flags.
ENRICH_EVENTS_SQL = r"""
WITH u AS (
  SELECT NULLIF(upper(regexp_replace(user_id, '^\s+|\s+$', '', 'g')), '') AS user_id, user_gender, user_age, interests
  FROM users
)
SELECT c.event_id, c.ad_id, c.user_id, c.ts, c.day_of_week, c.event_type, a.campaign_id, a.ad_platform, a.ad_type,
       a.target_gender, a.target_age_group, a.target_interests, k.start_date, k.end_date, k.duration_days,
       k.total_budget, u.user_gender, u.user_age, u.interests,
       1 AS imp,
       CASE WHEN c.event_type IN ('Click', 'Purchase') THEN 1 ELSE 0 END AS click,
       CASE WHEN c.event_type = 'Purchase' THEN 1 ELSE 0 END AS purchase,
       CASE WHEN c.event_type IN ('Comment', 'Like', 'Share') THEN 1 ELSE 0 END AS engagement
FROM clean c
LEFT JOIN ads a ON c.ad_id = a.ad_id
LEFT JOIN campaigns k ON a.campaign_id = k.campaign_id
LEFT JOIN u ON c.user_id = u.user_id
"""

# Reference SQL over clean: the 20 users with the most events, ties by id.
TOP_ACTIVE_USERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY events DESC, user_id) AS INTEGER) AS rank, user_id, events, clicks
FROM (
  SELECT user_id, CAST(count(*) AS BIGINT) AS events,
         CAST(sum(CASE WHEN event_type IN ('Click', 'Purchase') THEN 1 ELSE 0 END) AS BIGINT) AS clicks
  FROM clean WHERE user_id IS NOT NULL GROUP BY user_id
) t
ORDER BY rank LIMIT 20
"""

# Reference SQL over clean plus the dimension views: one row per campaign with its
# funnel over the enriched rows (0 when none) and the campaign budget as cost.
CAMPAIGN_KPIS_BY_CAMPAIGN_SQL = r"""
WITH u AS (
  SELECT NULLIF(upper(regexp_replace(user_id, '^\s+|\s+$', '', 'g')), '') AS user_id FROM users
), g AS (
  SELECT a.campaign_id, count(*) AS impressions,
         sum(CASE WHEN c.event_type IN ('Click', 'Purchase') THEN 1 ELSE 0 END) AS clicks,
         sum(CASE WHEN c.event_type = 'Purchase' THEN 1 ELSE 0 END) AS purchases
  FROM clean c JOIN ads a ON c.ad_id = a.ad_id LEFT JOIN u ON c.user_id = u.user_id
  GROUP BY a.campaign_id
), t AS (
  SELECT k.campaign_id, CAST(coalesce(g.impressions, 0) AS BIGINT) AS impressions,
         CAST(coalesce(g.clicks, 0) AS BIGINT) AS clicks, CAST(coalesce(g.purchases, 0) AS BIGINT) AS purchases,
         CAST(k.total_budget AS DECIMAL(18, 2)) AS cost
  FROM campaigns k LEFT JOIN g ON k.campaign_id = g.campaign_id
)
SELECT campaign_id, impressions, clicks, purchases, cost,
       CASE WHEN impressions = 0 THEN NULL ELSE clicks / impressions END AS ctr,
       CASE WHEN clicks = 0 THEN NULL ELSE purchases / clicks END AS cvr,
       CASE WHEN impressions = 0 THEN NULL ELSE CAST(cost AS DOUBLE) * 1000 / impressions END AS cpm,
       CASE WHEN clicks = 0 THEN NULL ELSE CAST(cost AS DOUBLE) / clicks END AS cpc,
       CASE WHEN purchases = 0 THEN NULL ELSE CAST(cost AS DOUBLE) / purchases END AS cpa
FROM t
"""
