"""Shared stages of one pipeline run: clean events, dimensions, enriched rows, splits.

Each stage is built once per ``Pipeline`` and the expensive ones are cut from
their lineage with a written copy in the shared work folder, so
the later passes (split thresholds, folds, model fits) re-read a compact
table instead of re-running the deduplication and joins, and a lost executor
never forces recomputation from the raw log.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import entities, features, funnel, ingest, splits
from adlens.session import cut_lineage, keep_memory_steady
from adlens.sources.tables import read_table

CATEGORICAL_COLUMNS = ["ad_platform", "ad_type", "target_gender", "target_age_group", "user_gender"]
AD_CATEGORICAL_COLUMNS = ["ad_platform", "ad_type", "target_gender", "target_age_group"]


class Pipeline:
    """Lazily built stages over the four raw tables under ``root``.

    ``prepared`` takes the place of the enriched, split rows when an earlier stage has written them.
    """

    def __init__(self, spark: SparkSession, root: str, seed: int = 0, test_share: float = 0.2,
                 prepared: DataFrame | None = None):
        self.spark = spark
        self.root = root
        self.seed = seed
        self.test_share = test_share
        self.prepared = prepared
        keep_memory_steady(spark)

    # Raw inputs -----------------------------------------------------------
    @cached_property
    def raw_events(self) -> DataFrame:
        return read_table(self.spark, self.root, "ad_events")

    @cached_property
    def ads(self) -> DataFrame:
        return read_table(self.spark, self.root, "ads")

    @cached_property
    def campaigns(self) -> DataFrame:
        return read_table(self.spark, self.root, "campaigns")

    @cached_property
    def users(self) -> DataFrame:
        return read_table(self.spark, self.root, "users")

    # Clean stages ----------------------------------------------------------
    @cached_property
    def clean(self) -> DataFrame:
        return cut_lineage(ingest.ingest_ad_events(self.raw_events))

    @cached_property
    def users_latest(self) -> DataFrame:
        return ingest.users_latest(self.users)

    @cached_property
    def enriched(self) -> DataFrame:
        return funnel.enrich_events(self.clean, self.ads, self.campaigns, self.users)

    @cached_property
    def start_ts(self):
        return self.clean.agg(F.min("ts")).collect()[0][0]

    def with_time_features(self, df: DataFrame) -> DataFrame:
        """Adds month, day, hour, day_from_start, weekday and cyclic encodings to rows with ts."""
        cols = features.time_feature_columns("ts", "_start")[1:]
        return df.withColumn("_start", F.lit(self.start_ts).cast("timestamp_ntz")).select("*", *cols).drop("_start")

    @cached_property
    def time_features(self) -> DataFrame:
        return self.with_time_features(self.clean.select("event_id", "ts")).drop("ts")

    # Splits ------------------------------------------------------------------
    @cached_property
    def split_rule(self) -> splits.ThresholdRule:
        return splits.stratified_split_rule(self.clean, splits.click_label(), "event_id", self.test_share, self.seed)

    def split_col(self) -> F.Column:
        return splits.split_column(self.split_rule)

    @cached_property
    def enriched_split(self) -> DataFrame:
        """Enriched rows with time features and split, written once (the base of every model)."""
        if self.prepared is not None:
            return self.prepared
        e = self.with_time_features(self.enriched)
        return cut_lineage(e.withColumn("split", self.split_col()))

    @cached_property
    def train(self) -> DataFrame:
        return self.enriched_split.where(F.col("split") == "train")

    @cached_property
    def test(self) -> DataFrame:
        return self.enriched_split.where(F.col("split") == "test")

    @cached_property
    def clean_split(self) -> DataFrame:
        return self.clean.withColumn("click", splits.click_label()).withColumn("split", self.split_col())

    @cached_property
    def chrono_rule(self) -> F.Column:
        return splits.chronological_split_rule(self.clean, "ts", "event_id", self.test_share)

    # Fitted on train ----------------------------------------------------------
    @cached_property
    def ad_rates(self) -> DataFrame:
        return entities.ad_rates(self.train)

    @cached_property
    def vocabulary(self) -> DataFrame:
        return features.categorical_vocabulary(self.train, CATEGORICAL_COLUMNS)

    @cached_property
    def vocabulary_rows(self) -> list:
        return self.vocabulary.collect()

    def flags(self, columns: list[str]) -> list[tuple[str, str, str]]:
        return [f for f in features.vocabulary_flags(self.vocabulary_rows) if f[0] in columns]

    @cached_property
    def ad_tag_vocabulary(self) -> list[str]:
        return features.fit_tag_vocabulary(self.ads, "target_interests")

    @cached_property
    def train_user_tags(self) -> list[str]:
        return features.fit_tag_vocabulary(self.train, "interests")

    @cached_property
    def train_ad_tags(self) -> list[str]:
        return features.fit_tag_vocabulary(self.train, "target_interests")

    @cached_property
    def user_rollup(self) -> DataFrame:
        return cut_lineage(entities.user_rollup(self.train))

    @cached_property
    def ad_rollup(self) -> DataFrame:
        return entities.ad_rollup(self.train)

    @cached_property
    def entity_attributes(self) -> DataFrame:
        return entities.entity_attributes_first(self.user_rollup, self.train)

    @cached_property
    def behaviour_features(self) -> DataFrame:
        """user_behaviour_features over the chronologically earlier 80% of clean events."""
        ev = self.with_time_features(self.clean.where(self.chrono_rule == "train"))
        return cut_lineage(entities.user_behaviour_features(ev))
