"""Credit for purchases, shared among all campaigns that reached the buyer beforehand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.columns import is_purchase, safe_ratio, ts_micros
from adlens.operators.ranks import range_totals
from adlens.session import cut_lineage

DAY = 86_400_000_000  # microseconds
SHARE = "decimal(28,16)"  # adds up exactly, so events that no purchase follows get exactly 0


def purchase_attribution(clean: DataFrame, ads: DataFrame, campaigns: DataFrame, days: int = 30,
                         parts: int | None = None) -> DataFrame:
    """Per campaign, its own purchases, its shared credit, and what each costs.

    A purchase gives a credit of 1 in equal shares to all events of its user in the ``days`` up to it, itself included; one without a user
    gives it to itself. Events whose ad or campaign isn't known count for the row without a campaign_id.

    Purchases never meet their events in a join, which would grow with the square of a busy user's events: the events before
    a purchase are counted, and shares are then summed over the days after each event, both as range totals.
    """
    known = campaigns.select("campaign_id").where(F.col("campaign_id").isNotNull()).distinct()
    of_ad = ads.join(known, "campaign_id").groupBy("ad_id").agg(F.min("campaign_id").alias("campaign_id"))
    events = clean.join(of_ad, "ad_id", "left").select(
        "user_id", "campaign_id", ts_micros("ts").alias("at"), is_purchase("event_type").cast("long").alias("bought"))
    buyers = events.where((F.col("bought") > 0) & F.col("user_id").isNotNull()).select("user_id").distinct()
    touches = cut_lineage(events.join(buyers, "user_id", "left_semi").groupBy("user_id", "at", "campaign_id")
                          .agg(F.count("*").alias("events"), F.sum("bought").alias("bought")))

    moments = touches.groupBy("user_id", "at").agg(F.sum("events").alias("amount"), F.sum("bought").alias("bought"))
    span = F.lit(days * DAY)
    reach = range_totals(moments.drop("bought"), moments.where("bought > 0").select(
        "user_id", (F.col("at") - span).alias("after"), F.col("at").alias("upto"), "bought"), "user_id", parts)
    shares = reach.select("user_id", F.col("upto").alias("at"), (F.col("bought") / F.col("total")).cast(SHARE).alias("amount"))
    earned = range_totals(shares, touches.select(
        "user_id", (F.col("at") - 1).alias("after"), (F.col("at") + span - 1).alias("upto"), "campaign_id", "events"), "user_id", parts)

    none = F.lit(0).cast("long").alias("purchases")
    alone = F.when(F.col("user_id").isNull(), F.col("bought")).otherwise(0).cast("double")
    sums = (events.where("bought > 0").select("campaign_id", F.col("bought").alias("purchases"), alone.alias("credit"))
            .unionByName(earned.select("campaign_id", none, (F.col("events") * F.col("total").cast("double")).alias("credit")))
            .groupBy(F.col("campaign_id").alias("of")).agg(F.sum("purchases").alias("purchases"), F.sum("credit").alias("credit")))
    rows = campaigns.where(F.col("campaign_id").isNotNull()).select("campaign_id", F.col("total_budget").alias("cost")).distinct()
    unknown = clean.sparkSession.range(1).select(*[F.lit(None).cast(kind).alias(c) for c, kind in rows.dtypes])
    rows = rows.unionByName(unknown)
    found = rows.join(sums, F.col("campaign_id").eqNullSafe(F.col("of")), "left").select(
        "campaign_id", F.coalesce("purchases", F.lit(0)).cast("long").alias("purchases"),
        F.coalesce("credit", F.lit(0.0)).alias("credit"), "cost")
    return found.select("*", safe_ratio("cost", "purchases").alias("cpa"), safe_ratio("cost", "credit").alias("cost_per_credit"))


# Reference SQL over clean plus the ads and campaigns views: every purchase joined to its user's events of 30 days.
PURCHASE_ATTRIBUTION_SQL = """
WITH of_ad AS (
  SELECT ad_id, min(campaign_id) AS campaign_id FROM ads WHERE campaign_id IN (SELECT campaign_id FROM campaigns) GROUP BY ad_id
), placed AS (
  SELECT e.event_id, e.user_id, e.ts, e.event_type = 'Purchase' AS bought, a.campaign_id
  FROM clean e LEFT JOIN of_ad a ON e.ad_id = a.ad_id
), touches AS (
  SELECT p.event_id, t.campaign_id FROM placed p JOIN placed t
    ON t.user_id = p.user_id AND t.ts <= p.ts AND t.ts > p.ts - INTERVAL 30 DAY WHERE p.bought
  UNION ALL SELECT event_id, campaign_id FROM placed WHERE bought AND user_id IS NULL
), shares AS (
  SELECT campaign_id, 1 / count(*) OVER (PARTITION BY event_id) AS share FROM touches
), credits AS (SELECT campaign_id, sum(share) AS credit FROM shares GROUP BY campaign_id
), own AS (SELECT campaign_id, count(*) AS purchases FROM placed WHERE bought GROUP BY campaign_id
), listed AS (
  SELECT DISTINCT campaign_id, total_budget AS cost FROM campaigns WHERE campaign_id IS NOT NULL UNION ALL SELECT NULL, NULL
)
SELECT l.campaign_id, coalesce(o.purchases, 0) AS purchases, coalesce(c.credit, 0) AS credit, cost,
       CAST(cost AS DOUBLE) / NULLIF(o.purchases, 0) AS cpa, CAST(cost AS DOUBLE) / NULLIF(c.credit, 0) AS cost_per_credit
FROM listed l LEFT JOIN own o ON l.campaign_id IS NOT DISTINCT FROM o.campaign_id
LEFT JOIN credits c ON l.campaign_id IS NOT DISTINCT FROM c.campaign_id
"""
