"""Profiles of fitted segments: who is in them, how they perform and how they differ."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.functions.columns import flag_name, safe_ratio
from adlens.operators import features
from adlens.plans import segments
from adlens.plans.context import AD_CATEGORICAL_COLUMNS, Pipeline
from adlens.plans.jobs import _out, now_stamp, write_table
from adlens.sources.snapshots import snapshot_sink

USER_MEANS = ["user_age", "mean_hour", "mean_weekday_sin", "mean_weekday_cos", "eng_rate"]
AD_MEANS = ["duration_days", "total_budget", "avg_ctr", "avg_cvr"]


def segment_measures(members: DataFrame, segmentation: str, means: list[str],
                     sums: tuple[str, str, str] = ("impressions", "clicks", "purchases")) -> DataFrame:
    """One row per segment and measure: members, funnel sums and rates, and the mean of each column in ``means``.

    ``scaled`` puts a measure on 0 to 1 across the segments, 0 where all are equal. Nulls stay null and don't count.
    """
    totals = members.groupBy("segment").agg(
        F.count(F.lit(1)).cast("double").alias("rows"),
        *[F.sum(c).cast("double").alias(name) for c, name in zip(sums, ("impressions", "clicks", "conversions"), strict=True)],
        *[F.avg(F.col(f"`{c}`").cast("double")).alias(c) for c in means])
    rated = totals.withColumns({"ctr": safe_ratio("clicks", "impressions"), "cvr": safe_ratio("conversions", "clicks")}).withColumn(
        "ctvr_pct", F.col("ctr") * F.col("cvr") * 100)
    measures = [c for c in rated.columns if c != "segment"]
    long = rated.select("segment", F.explode(F.array(*[
        F.struct(F.lit(c).alias("measure"), F.col(f"`{c}`").alias("value")) for c in measures])).alias("m")).select("segment", "m.*")
    across = Window.partitionBy("measure")
    low, high = F.min("value").over(across), F.max("value").over(across)
    scaled = F.when(F.col("value").isNotNull(), F.when(high == low, F.lit(0.0)).otherwise((F.col("value") - low) / (high - low)))
    return long.select(F.lit(segmentation).alias("segmentation"), F.col("segment").cast("int").alias("segment"), "measure", "value",
                       scaled.alias("scaled"))


def _user_members(p: Pipeline, seed: int, restarts: int) -> tuple[DataFrame, list[str]]:
    rows, cols = segments.user_rollup_features(p)
    assigned = segments._fit_assign(rows, cols, "user_id", 3, seed, restarts).select("user_id", F.col("cluster_id").alias("segment"))
    genders = features.one_hot([("user_gender", g, flag_name("user_gender", g)) for g in segments.GENDERS])
    people = p.entity_attributes.select("user_id", "user_age", *genders)
    flags = [c for c in people.columns if c not in ("user_id", "user_age")]
    return assigned.join(p.user_rollup, "user_id").join(people, "user_id"), USER_MEANS + flags


def _ad_members(p: Pipeline, seed: int, restarts: int) -> tuple[DataFrame, list[str]]:
    """Train events with their ad's segment and features; texts are split once per ad."""
    train = segments.rated_train(p).where(F.col("ad_id").isNotNull())
    fit = segments.EventAdSegments(p, train, 5, seed, restarts)
    placed = fit.features(train).select("event_id", "ad_id", "imp", "click", "purchase", *AD_MEANS, *[f[2] for f in fit.flags],
                                        F.col("tag_pc1").alias("pca_interest_1"), F.col("tag_pc2").alias("pca_interest_2"),
                                        *fit.result.assign("segment"))
    tags = p.ad_tag_vocabulary
    counts = p.ads.select("ad_id", *features.multi_hot("target_interests", tags, "t_"))
    tag_columns = [f"t_{t}" for t in tags]
    members = placed.join(counts, "ad_id", "left").fillna(0, tag_columns)
    return members, AD_MEANS + ["pca_interest_1", "pca_interest_2"] + tag_columns + [f[2] for f in fit.flags]


def fitted_segment_profiles(spark: SparkSession, root: str, seed: int = 0, restarts: int = 10, run_ts: str | None = None,
                            out: str | None = None) -> DataFrame:
    """Fit user and ad segments on the train events and describe them by feature means, funnel and scaled profile.

    The assignments that the profiles describe are written beside them.
    """
    p = Pipeline(spark, root, seed=seed)
    o, stamp = _out(spark, out, root), run_ts or now_stamp()
    users, user_means = _user_members(p, seed, restarts)
    users = write_table(users, f"{o}/user_segment_members")
    ads, ad_means = _ad_members(p, seed, restarts)
    ads = write_table(ads, f"{o}/ad_segment_members")
    both = segment_measures(users, "user", user_means).unionByName(
        segment_measures(ads, "ad", ad_means, ("imp", "click", "purchase")))
    profiles = write_table(both, f"{o}/segment_profiles")
    for name in ("user", "ad"):
        snapshot_sink(profiles.where(F.col("segmentation") == name).coalesce(1), o, f"{name}_segment_measures", stamp, "csv")
    return profiles
