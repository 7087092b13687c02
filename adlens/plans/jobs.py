"""Batch jobs over the raw tables under ``root``: ingest, funnel, splits, features, reports.

Each job takes ``(spark, root)`` and returns a DataFrame; jobs that publish a
table write it under the shared work folder (``out``) first and return what
was written.
"""

from __future__ import annotations

import hashlib
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.columns import flag_name
from adlens.operators import audience, credit, entities, features, funnel, ingest, reports, signals, splits
from adlens.plans.context import CATEGORICAL_COLUMNS, Pipeline
from adlens.session import workspace
from adlens.sources.snapshots import snapshot_sink
from adlens.sources.versions import merge_rows, write_version

NUMERIC_PROFILE_COLUMNS = [c for c, _ in reports.PROFILED_NUMERIC_TYPES]
TEXT_PROFILE_COLUMNS = reports.PROFILED_TEXT_COLUMNS
ROLLUP_MEAN_COLUMNS = ["impressions", "clicks", "purchases", "engagements", "mean_hour", "ctr", "cvr", "eng_rate"]
AD_TYPES = ["Carousel", "Image", "Stories", "Video"]


def now_stamp() -> str:
    return datetime.now(timezone.utc).strftime("%Y%m%d_%H%M")


def _out(spark: SparkSession, out: str | None, root: str) -> str:
    """The folder for a job's outputs: ``out``, or one of its own for every dataset."""
    dataset = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]
    return out or workspace(spark, "out", dataset)


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Replace the table at ``path`` with ``df`` and read it back. Results of earlier runs stay readable."""
    return write_version(df, path, fmt)


# Ingest -----------------------------------------------------------------------

def ingest_ad_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate and deduplicate the raw log; write the clean table and the quarantine."""
    p = Pipeline(spark, root)
    o = _out(spark, out, root)
    write_table(ingest.ad_event_rejects(p.raw_events), f"{o}/ad_event_rejects")
    return write_table(ingest.ingest_ad_events(p.raw_events), f"{o}/clean_events")


def ad_event_rejects(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The quarantine of invalid raw rows, with the reason."""
    p = Pipeline(spark, root)
    return write_table(ingest.ad_event_rejects(p.raw_events), f"{_out(spark, out, root)}/ad_event_rejects")


def users_latest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the users table into the user dimension, which keeps each user's newest registration.

    Feeds can come in parts and in any order; only the parts of the dimension that hold their users are rewritten.
    """
    feed = ingest.user_states(Pipeline(spark, root).users)
    merged = merge_rows(feed, f"{_out(spark, out, root)}/user_dimension", "user_id", ingest.merge_user_states)
    return ingest.latest_of_states(merged)


def dimension_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return ingest.dimension_integrity_report(p.clean, p.ads, p.campaigns, p.users)


def enrich_events(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).enriched


def event_preview(spark: SparkSession, root: str) -> DataFrame:
    return reports.preview(Pipeline(spark, root).clean, ["ts", "event_id"], 100)


# Funnel KPIs ---------------------------------------------------------------------

def raw_event_totals(spark: SparkSession, root: str) -> DataFrame:
    return funnel.raw_event_totals(Pipeline(spark, root).clean)


def campaign_kpis(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return funnel.campaign_kpis(p.enriched, p.campaigns)


def campaign_kpis_by_campaign(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return funnel.campaign_kpis_by_campaign(p.enriched, p.campaigns)


def daily_funnel(spark: SparkSession, root: str) -> DataFrame:
    return funnel.daily_funnel(Pipeline(spark, root).clean)


def top_active_users(spark: SparkSession, root: str) -> DataFrame:
    return funnel.top_active_users(Pipeline(spark, root).clean, 20)


def approx_distinct_users_per_ad(spark: SparkSession, root: str) -> DataFrame:
    return funnel.approx_distinct_users_per_ad(Pipeline(spark, root).clean)


def approx_age_quartiles(spark: SparkSession, root: str) -> DataFrame:
    return funnel.approx_age_quartiles(Pipeline(spark, root).enriched)


# Audience ------------------------------------------------------------------------

def exposure_frequency_report(spark: SparkSession, root: str) -> DataFrame:
    """Click and purchase rates by how often a user has met the campaign, to see where more showing stops paying."""
    p = Pipeline(spark, root)
    return audience.exposure_frequency(p.clean, p.ads)


def targeting_match_report(spark: SparkSession, root: str) -> DataFrame:
    """Whether ads reach the audience they target, and whether that audience clicks and buys more."""
    p = Pipeline(spark, root)
    return audience.targeting_match(p.clean, p.ads, p.users_latest)


def purchase_attribution(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Share each purchase among all campaigns that reached the buyer before, to see which help sales that others close."""
    p = Pipeline(spark, root)
    return credit.purchase_attribution(p.clean, p.ads, p.campaigns, days)


def click_signal_report(spark: SparkSession, root: str) -> DataFrame:
    """Which attributes, pairs and tags tell clicks from other events at all, before more click models are built."""
    p = Pipeline(spark, root)
    return signals.click_signals(p.clean, p.ads, p.users_latest)


# Features ------------------------------------------------------------------------

def event_time_features(spark: SparkSession, root: str) -> DataFrame:
    return features.event_time_features(Pipeline(spark, root).clean)


def tag_counts(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return features.tag_counts(p.users_latest, p.ads)


def categorical_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).vocabulary


def age_quantile_bins_table(p: Pipeline) -> tuple[features.QuantileBins, DataFrame]:
    ages = p.train.where(F.col("user_age").isNotNull())
    bins = features.QuantileBins.fit(ages, "user_age", 4)
    rows = p.spark.createDataFrame(bins.rows(), "bin int, lo double, hi double, label string")
    return bins, rows


def age_quantile_bins(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    bins, rows = age_quantile_bins_table(p)
    counts = p.train.where(F.col("user_age").isNotNull()).groupBy(bins.bin("user_age").alias("bin")).agg(
        F.count(F.lit(1)).alias("n"))
    j = rows.join(counts, "bin", "left")
    return j.select("bin", "lo", "hi", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "label")


def age_click_crosstab(spark: SparkSession, root: str) -> DataFrame:
    return age_click_crosstab_of(Pipeline(spark, root))


def age_click_crosstab_of(p: Pipeline) -> DataFrame:
    """Counts of train-part user-age quartile bin against the click flag."""
    bins, rows = age_quantile_bins_table(p)
    ages = p.train.where(F.col("user_age").isNotNull())
    return reports.crosstab_counts(ages, bins.bin("user_age"), "click", [0, 1], rows.select("bin", "label"))


def ad_rates(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).ad_rates


def ad_rate_encoding(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    ev = p.clean_split.select("event_id", "split", "ad_id")
    return entities.apply_ad_rates(ev, p.ad_rates).select("event_id", "split", "ad_id", "avg_ctr", "avg_cvr")


def tag_pca(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    pca = features.TagPCA.fit(p.ads, "target_interests", p.ad_tag_vocabulary, 2)
    return spark.createDataFrame(pca.loadings(), "component int, tag string, loading double, explained_variance_ratio double")


# Splits ---------------------------------------------------------------------------

def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return p.clean_split.select("event_id", "click", "split")


def chronological_split(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return p.clean.select("event_id", "ts", p.chrono_rule.alias("split"))


def stratified_folds(spark: SparkSession, root: str, k: int = 5, seed: int = 0) -> DataFrame:
    p = Pipeline(spark, root)
    train = p.clean_split.where(F.col("split") == "train")
    fold = splits.stratified_folds_column(train, F.col("click"), "event_id", k, seed)
    return train.select("event_id", "click", fold.alias("fold"))


def sample_exact(spark: SparkSession, root: str, n: int = 10000, seed: int = 42) -> DataFrame:
    p = Pipeline(spark, root)
    train = p.clean_split.where(F.col("split") == "train")
    return train.where(splits.sample_exact_rule(train, "event_id", n, seed)).select("event_id")


# Rollups and user features ---------------------------------------------------------

def user_rollup(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).user_rollup


def ad_rollup(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).ad_rollup


def entity_attributes_first(spark: SparkSession, root: str) -> DataFrame:
    return Pipeline(spark, root).entity_attributes


def user_behaviour_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    p = Pipeline(spark, root)
    return write_table(p.behaviour_features, f"{_out(spark, out, root)}/user_behaviour_features")


def scaled_user_counts(p: Pipeline) -> tuple[features.Standardizer, DataFrame]:
    beh = p.behaviour_features
    st = features.Standardizer.fit(beh, ["click_cnt", "purchase_cnt"])
    return st, beh.select("user_id", st.column("click_cnt").alias("click_cnt_z"),
                          st.column("purchase_cnt").alias("purchase_cnt_z"))


def scale_user_counts(spark: SparkSession, root: str) -> DataFrame:
    return scaled_user_counts(Pipeline(spark, root))[1]


def unstandardize_profile(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    st, z = scaled_user_counts(p)
    seg = z.join(p.users_latest.select("user_id", "user_gender"), "user_id", "left").select(
        "*", F.coalesce("user_gender", F.lit("unknown")).alias("segment"))
    means = seg.groupBy("segment").agg(F.avg("click_cnt_z").alias("zc"), F.avg("purchase_cnt_z").alias("zp"))
    return means.select("segment", st.inverse("click_cnt", "zc").alias("click_cnt"),
                        st.inverse("purchase_cnt", "zp").alias("purchase_cnt"))


# Reports ----------------------------------------------------------------------------

def profile_numeric(spark: SparkSession, root: str) -> DataFrame:
    return reports.profile_numeric(Pipeline(spark, root).enriched, NUMERIC_PROFILE_COLUMNS)


def profile_categorical(spark: SparkSession, root: str) -> DataFrame:
    return reports.profile_categorical(Pipeline(spark, root).enriched, TEXT_PROFILE_COLUMNS)


def histogram_by_label(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return reports.histogram_by_label(p.train, ["user_age", "hour"], reports.raw_click_label())


def category_counts_by_label(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return reports.category_counts_by_label(p.train, ["user_gender", "day_of_week", "ad_platform", "ad_type"],
                                            reports.raw_click_label())


def segment_funnel(spark: SparkSession, root: str) -> DataFrame:
    return reports.segment_funnel(Pipeline(spark, root).train, "ad_type")


def minmax_profile(spark: SparkSession, root: str) -> DataFrame:
    prof = segment_funnel(spark, root)
    cols = ["impressions", "clicks", "conversions", "ctr", "cvr"]
    return prof.select("segment", *features.minmax_scale(prof, cols))


def users_with_gender_segment(p: Pipeline) -> DataFrame:
    attrs = p.entity_attributes.select("user_id", F.col("user_gender").alias("segment"))
    return p.user_rollup.join(attrs, "user_id", "left")


def segment_means(spark: SparkSession, root: str) -> DataFrame:
    p = Pipeline(spark, root)
    return reports.segment_means(users_with_gender_segment(p), "segment", ROLLUP_MEAN_COLUMNS)


def segment_profile_report(spark: SparkSession, root: str, run_ts: str | None = None, out: str | None = None) -> DataFrame:
    p = Pipeline(spark, root)
    rep = reports.segment_profile_report(users_with_gender_segment(p), "segment")
    snapshot_sink(rep.coalesce(1), _out(spark, out, root), "segment_profile_report", run_ts or now_stamp(), "csv")
    return rep


def segment_matrix(spark: SparkSession, root: str) -> DataFrame:
    return reports.segment_matrix(Pipeline(spark, root).train, "user_gender", "ad_type")


def segment_matrix_pivot(spark: SparkSession, root: str) -> DataFrame:
    m = segment_matrix(spark, root)
    return reports.pivot_metric(m, "user_segment", "ad_segment", "ctr", AD_TYPES)


def weekday_shares_by_segment(spark: SparkSession, root: str) -> DataFrame:
    return reports.weekday_shares(Pipeline(spark, root).train, "user_gender")


def segment_time_profile(spark: SparkSession, root: str) -> DataFrame:
    return reports.segment_time_profile(Pipeline(spark, root).train, "ad_type")
