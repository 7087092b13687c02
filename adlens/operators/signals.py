"""Whether any attribute, or pair of attributes, tells clicks from other events at all."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.columns import is_click
from adlens.operators.features import tag_counts

AD_ATTRIBUTES = ["ad_platform", "ad_type", "target_gender", "target_age_group"]
USER_ATTRIBUTES = ["user_gender", "user_age"]
ATTRIBUTES = [*AD_ATTRIBUTES, *USER_ATTRIBUTES, "month", "weekday", "hour"]
FEW_CLICKS = 5  # a group with fewer expected clicks says little


def chi_square_tail(statistic: float, degrees: int) -> float:
    """Probability that a chi-square variable with ``degrees`` of freedom is at least ``statistic``.

    For whole degrees it is a finite sum of positive terms, computed from their logarithms.
    """
    if degrees < 1 or statistic <= 0:
        return 1.0
    half = statistic / 2
    first = 0.5 if degrees % 2 else 1.0
    tail = math.erfc(math.sqrt(half)) if degrees % 2 else math.exp(-half)
    powers = np.arange(first, degrees / 2)
    if len(powers):
        start = first * math.log(half) - half - math.lgamma(first + 1)
        tail += float(np.exp(start + np.concatenate([[0.0], np.cumsum(np.log(half / powers[1:]))])).sum())
    return min(tail, 1.0)


def _counted(events: DataFrame, *by: str | Column) -> DataFrame:
    return events.groupBy(*by).agg(F.sum("events").alias("events"), F.sum("clicks").alias("clicks"))


def _attribute_groups(events: DataFrame) -> DataFrame:
    """Events and clicks for each value of each attribute and each pair of values."""
    sets = [(a, None) for a in ATTRIBUTES] + list(combinations(ATTRIBUTES, 2))
    text = lambda c: F.col(c).cast("string") if c else F.lit(None).cast("string")
    entries = F.array(*[F.struct(F.lit(a).alias("feature_a"), F.lit(b).cast("string").alias("feature_b"),
                                 text(a).alias("value_a"), text(b).alias("value_b")) for a, b in sets])
    # Events with equal attributes count once from here on; their number is bounded by the attributes' values.
    distinct = _counted(events, *ATTRIBUTES)
    return _counted(distinct.select(F.explode(entries).alias("g"), "events", "clicks"), "g").select("g.feature_a", "g.feature_b", "events", "clicks")


def _tag_groups(events: DataFrame, tags: DataFrame, source: str, key: str, prefix: str, total: Column, clicked: Column) -> DataFrame:
    """Events and clicks with and without each tag; events are counted per user or ad before they meet its tags."""
    per = _counted(events, F.col(key).cast("string").alias("id"))
    tagged = _counted(tags.where(F.col("source") == source).select("id", "tag").distinct().join(per, "id", "left").fillna(0, ["events", "clicks"]), "tag")
    sides = F.array(F.struct("events", "clicks"), F.struct((total - F.col("events")).alias("events"), (clicked - F.col("clicks")).alias("clicks")))
    return tagged.select(F.concat(F.lit(prefix), "tag").alias("feature_a"), F.lit(None).cast("string").alias("feature_b"),
                         F.explode(sides).alias("g")).select("feature_a", "feature_b", "g.events", "g.clicks").where("events > 0")


def click_signals(clean: DataFrame, ads: DataFrame, users_latest: DataFrame) -> DataFrame:
    """Pearson's chi-square test of every attribute, pair of attributes and interest tag against clicks.

    Null is a value of its own; an event whose user or ad isn't known has none of their tags. With one group, or if all or no events are
    clicks, chi_square is 0 and p_value 1. Without events there are no rows.
    """
    ad = ads.groupBy("ad_id").agg(F.min(F.struct(*AD_ATTRIBUTES)).alias("ad")).select("ad_id", "ad.*")
    people = users_latest.select("user_id", *USER_ATTRIBUTES)
    # One row per ad, user and hour of the week in a month is as fine as any attribute needs.
    events = clean.groupBy("ad_id", "user_id", F.month("ts").alias("month"), F.weekday("ts").alias("weekday"), F.hour("ts").alias("hour")).agg(
        F.count("*").alias("events"), F.sum(is_click("event_type")).alias("clicks"))
    n, c = clean.agg(F.count("*"), F.coalesce(F.sum(is_click("event_type")), F.lit(0))).collect()[0]
    total, clicked = F.lit(n).cast("long"), F.lit(c).cast("long")
    tags = tag_counts(users_latest, ads)
    groups = (_attribute_groups(events.join(ad, "ad_id", "left").join(people, "user_id", "left"))
              .unionByName(_tag_groups(events, tags, "user", "user_id", "u_", total, clicked))
              .unionByName(_tag_groups(events, tags, "ad", "ad_id", "t_", total, clicked)))

    share = c / n if n else 0.0
    spread = share * (1 - share)
    size = F.col("events").cast("double")
    apart = F.pow(F.col("clicks") - size * share, 2) / (size * spread) if spread else F.lit(0.0)
    exact = "decimal(19,0)"
    thin = F.col("events").cast(exact) * clicked.cast(exact) < total.cast(exact) * F.lit(FEW_CLICKS)
    tested = groups.groupBy("feature_a", "feature_b").agg(
        F.count("*").alias("groups"), F.count_if(thin).alias("thin_groups"), F.sum(apart).alias("chi_square"))

    @F.pandas_udf("double")
    def tail(statistic: pd.Series, degrees: pd.Series) -> pd.Series:
        return pd.Series([chi_square_tail(s, d) for s, d in zip(statistic, degrees, strict=True)])

    tested = tested.withColumn("chi_square", F.when(F.col("groups") > 1, F.col("chi_square")).otherwise(0.0))
    return tested.select("feature_a", "feature_b", "groups", "thin_groups", "chi_square",
                         F.round(tail("chi_square", F.col("groups") - 1), 6).alias("p_value"),
                         F.sqrt(F.col("chi_square") / total).alias("effect"))
