"""Click-model jobs: the per-event feature table, metric queries, single fits,
cross-validated leaderboards, ablations and scoring of the held-out part.

The feature table is built once over the written
enriched rows; models read it through ``models.Prepared`` so every scaler and
ad-rate table is fitted on the rows a model trains on. Cross-validation
folds are a threshold rule on a seeded hash, and the fold rows are cut from
their lineage once before the fits.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import attributions, entities, features, models, splits
from adlens.operators.trees import TreeModel
from adlens.plans.context import CATEGORICAL_COLUMNS, Pipeline
from adlens.plans.jobs import _out, now_stamp, write_table
from adlens.session import cut_lineage
from adlens.sources.snapshots import snapshot_sink

BASE_FEATURES = ["duration_days", "total_budget", "month", "day", "day_from_start", "user_age",
                 "hour_sin", "hour_cos", "weekday_sin", "weekday_cos", "avg_ctr"]
SEGMENT_FEATURES = ["user_segment", "ad_segment"]


def tag_vocabulary(p: Pipeline) -> list[str]:
    """Every tag seen in the train part, in user interests or in ad targeting."""
    return sorted(set(p.train_user_tags) | set(p.train_ad_tags))


def wide_features(p: Pipeline, base: DataFrame | None = None) -> tuple[DataFrame, list[str], list[str]]:
    """Enriched rows of both parts with every click feature: tag counts in the maps ``u_tags`` and ``t_tags``, all others as columns.

    Returns (rows, feature names, names of the 0/1 flags among them). Rows keep
    event_id, split, click, ad_id, imp and purchase, so ad rates can be refitted.
    """
    base = base if base is not None else p.enriched_split
    # Interest texts are split once for each user and each targeting text, not for each event.
    of_users = p.users_latest.select("user_id", features.tag_map("interests").alias("u_tags"))
    of_ads = base.select("target_interests").distinct().withColumn("t_tags", features.tag_map("target_interests"))
    j = base.join(of_users, "user_id", "left").join(of_ads, "target_interests", "left")
    j = entities.apply_ad_rates(j.drop("avg_ctr", "avg_cvr"), p.ad_rates)
    vocab = tag_vocabulary(p)
    flags = p.flags(CATEGORICAL_COLUMNS)
    no_tags = F.map_from_arrays(F.array().cast("array<string>"), F.array().cast("array<double>"))
    tag_cols = [F.coalesce(c, no_tags).alias(c) for c in ("u_tags", "t_tags")]
    names = BASE_FEATURES + [f"u_{t}" for t in vocab] + [f"t_{t}" for t in vocab] + [f[2] for f in flags]
    extra = [c for c in SEGMENT_FEATURES if c in base.columns]
    rows = j.select("event_id", "split", "click", "ad_id", "imp", "purchase", F.col("user_age").cast("double"),
                    *[F.col(c).cast("double").alias(c) for c in BASE_FEATURES if c != "user_age"],
                    *tag_cols, *features.one_hot(flags), *extra)
    return rows, names, [f[2] for f in flags]


def click_features_no_segments(spark: SparkSession, root: str) -> DataFrame:
    """One row per enriched row: event_id, split, click and a map of unscaled features."""
    rows, names, _ = wide_features(Pipeline(spark, root))
    maps = []
    for tags, run in groupby(names, models.tag_source):
        of = list(run)
        if tags:
            maps.append(F.map_from_arrays(F.array(*[F.lit(n) for n in of]), features.counts_in_order(tags, [n[2:] for n in of])))
        else:
            maps.append(F.create_map(*[x for n in of for x in (F.lit(n), F.col(f"`{n}`").cast("double"))]))
    return rows.select("event_id", "split", F.col("click").cast("int").alias("click"), F.map_concat(*maps).alias("features"))


# Single fits ---------------------------------------------------------------------------------------

def _parts(p: Pipeline) -> tuple[DataFrame, DataFrame, list[str], list[str]]:
    rows, names, flags = wide_features(p)
    rows = cut_lineage(rows)
    return rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test"), names, flags


def fit_logistic_click(spark: SparkSession, root: str) -> DataFrame:
    """Coefficients of the L2 logistic click model, its intercept, and test AUC."""
    p = Pipeline(spark, root)
    train, test, names, flags = _parts(p)
    spec = models.shallow_models()[0]
    prep, model = models.fit_model(spec, train, names, flags)
    coef = [float(v) for v in model.coefficients.toArray()]
    auc = models.roc_auc(models.predict(spec, prep, model, test), "click", "p")
    rows = list(zip(names, coef)) + [("intercept", float(model.intercept)), ("test_auc", auc)]
    return spark.createDataFrame(rows, "name string, value double")


def _fit_and_score(spark: SparkSession, root: str, which: int) -> DataFrame:
    p = Pipeline(spark, root)
    train, test, names, flags = _parts(p)
    spec = models.shallow_models()[which]
    prep, model = models.fit_model(spec, train, names, flags)
    return models.predict(spec, prep, model, test)


def fit_random_forest_click(spark: SparkSession, root: str) -> DataFrame:
    """Test-part click probabilities of a 400-tree depth-4 random forest."""
    return _fit_and_score(spark, root, 1)


def fit_boosted_click(spark: SparkSession, root: str) -> DataFrame:
    """Test-part click probabilities of 600 rounds of gradient boosting."""
    return _fit_and_score(spark, root, 2)


# Cross-validation ------------------------------------------------------------------------------

def fold_rows(p: Pipeline, train: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """The fit part (train part of an inner stratified 80/20 split) with fold 0..k-1."""
    label = F.col("click")
    inner = splits.stratified_split_rule(train, label, "event_id", 0.2, seed, purpose="inner")
    fit_part = train.where(~inner.inside())
    fold = splits.stratified_folds_column(fit_part, label, "event_id", k, seed)
    return cut_lineage(fit_part.withColumn("fold", fold))


def cross_validated(spark: SparkSession, p: Pipeline, train: DataFrame, names: list[str], flags: list[str],
                    specs: list[models.ModelSpec], out: str, report: str, stamp: str) -> DataFrame:
    rows = fold_rows(p, train)
    summary, per_fold = models.cross_validate(rows, "fold", names, flags, specs)
    snapshot_sink(spark.createDataFrame(per_fold, models.FOLD_SCHEMA).coalesce(1), out, f"{report}_folds", stamp, "csv")
    return spark.createDataFrame(summary, models.CV_SCHEMA)


def cross_validate_click(spark: SparkSession, root: str, run_ts: str | None = None,
                         out: str | None = None) -> DataFrame:
    """Five-fold cross-validation of the three click models on the unscaled feature table."""
    p = Pipeline(spark, root)
    train, _, names, flags = _parts(p)
    return cross_validated(spark, p, train, names, flags, models.shallow_models(), _out(spark, out, root),
                           "cross_validate_click", run_ts or now_stamp())


def model_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return models.leaderboard(cross_validate_click(spark, root))


def segmented_rows(p: Pipeline, seed: int = 0, restarts: int = 10) -> DataFrame:
    """Every enriched row with user_segment and ad_segment from train-fitted event-grain segments."""
    from adlens.plans.segments import EventAdSegments, EventUserSegments, rated_train
    users = EventUserSegments(p.train, 6, seed, restarts)
    ads = EventAdSegments(p, rated_train(p).where(F.col("ad_id").isNotNull()), 5, seed, restarts)
    rated = entities.apply_ad_rates(p.enriched_split, p.ad_rates)
    return cut_lineage(ads.assign(users.assign(rated, "user_segment"), "ad_segment"))


def full_feature_rows(p: Pipeline, base: DataFrame) -> tuple[DataFrame, list[str], list[str]]:
    """Features of the run with segments: no avg_ctr or user_age, plus flags of age bins and both
    segment ids as numbers. Each fit sets the bins from its own rows."""
    rows, names, flags = wide_features(p, base)
    names = [n for n in names if n not in ("avg_ctr", "user_age")] + models.AGE_BINS + SEGMENT_FEATURES
    return rows, names, flags + models.AGE_BINS


def click_model_run(spark: SparkSession, root: str, seed: int = 0, restarts: int = 10, run_ts: str | None = None,
                    out: str | None = None, base: DataFrame | None = None) -> DataFrame:
    """Cross-validated leaderboard on every feature with both segment ids.

    ``base`` holds the rows with segment ids of an earlier stage; without it they are built from the raw tables."""
    p = Pipeline(spark, root, seed=seed, prepared=base)
    o = _out(spark, out, root)
    stamp = run_ts or now_stamp()
    seg = base if base is not None else segmented_rows(p, seed, restarts)
    rows, names, flags = full_feature_rows(p, seg)
    rows = cut_lineage(rows)
    train = rows.where(F.col("split") == "train")
    from adlens.plans.jobs import age_click_crosstab_of
    snapshot_sink(age_click_crosstab_of(p).coalesce(1), o, "age_click_crosstab", stamp, "csv")
    cv = cross_validated(spark, p, train, names, flags, models.shallow_models(), o, "click_model_run", stamp)
    board = models.leaderboard(cv)
    snapshot_sink(board.coalesce(1), o, "click_model_leaderboard", stamp, "csv")
    return board


def click_model_segments_only(spark: SparkSession, root: str, seed: int = 0, restarts: int = 10,
                              out: str | None = None) -> DataFrame:
    """Ablation: the two segment ids alone, deep trees."""
    p = Pipeline(spark, root, seed=seed)
    seg = segmented_rows(p, seed, restarts)
    train = seg.where(F.col("split") == "train").select("event_id", "click", "ad_id", "imp", "purchase",
                                                        *SEGMENT_FEATURES)
    cv = cross_validated(spark, p, train, SEGMENT_FEATURES, [], models.deep_models(), _out(spark, out, root),
                         "click_model_segments_only", now_stamp())
    return models.leaderboard(cv)


def click_model_no_segments(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ablation: every feature but the segment ids (scaled age and ad click rate), deep trees."""
    p = Pipeline(spark, root)
    train, _, names, flags = _parts(p)
    cv = cross_validated(spark, p, train, names, flags, models.deep_models(), _out(spark, out, root),
                         "click_model_no_segments", now_stamp())
    return models.leaderboard(cv)


def score_test_events(spark: SparkSession, root: str, run_ts: str | None = None, out: str | None = None) -> DataFrame:
    """The best no-segment model refitted on the whole train part, scoring every test row."""
    p = Pipeline(spark, root)
    o = _out(spark, out, root)
    stamp = run_ts or now_stamp()
    train, test, names, flags = _parts(p)
    cv = cross_validated(spark, p, train, names, flags, models.deep_models(), o, "score_test_events", stamp)
    best = models.leaderboard(cv).where(F.col("rank") == 1).collect()[0]["model"]
    spec = {s.name: s for s in models.deep_models()}[best]
    prep, model = models.fit_model(spec, train, names, flags)
    scored = models.predict(spec, prep, model, test)
    snapshot_sink(scored, o, "test_scores", stamp)
    written = spark.read.parquet(f"{o}/test_scores").where(F.col("run_ts") == stamp).drop("run_ts")
    metrics = [(best, models.roc_auc(written, "click", "p"), models.log_loss(written, "click", "p"))]
    snapshot_sink(spark.createDataFrame(metrics, "model string, auc double, log_loss double").coalesce(1),
                  o, "test_metrics", stamp, "csv")
    return written


# Attributions ---------------------------------------------------------------------------------

def inner_parts(train: DataFrame, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """(fit part, validation part) of the inner stratified 80/20 split of the train part."""
    inner = splits.stratified_split_rule(train, F.col("click"), "event_id", 0.2, seed, purpose="inner")
    return train.where(~inner.inside()), train.where(inner.inside())


def boosted_for_validation(train: DataFrame, names: list[str], flags: list[str]) -> tuple[TreeModel, DataFrame]:
    """The boosted model refitted on the fit part, and every validation row as it takes them."""
    fit, val = inner_parts(train)
    prep, model = models.fit_model(models.shallow_models()[2], fit, names, flags)
    return model, prep.arrays(val)


def feature_attributions(spark: SparkSession, root: str) -> DataFrame:
    """Path-dependent tree Shapley value of every feature on every validation row (log-odds)."""
    train, _, names, flags = _parts(Pipeline(spark, root))
    return attributions.attributions(*boosted_for_validation(train, names, flags), names)


def explained_validation_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per validation row: its log-odds, the expected log-odds and a map of Shapley values."""
    train, _, names, flags = _parts(Pipeline(spark, root))
    return attributions.explained_rows(*boosted_for_validation(train, names, flags), names)


def attribution_summary(spark: SparkSession, root: str) -> DataFrame:
    """The 20 features with the largest mean absolute attribution."""
    return attributions.summary(feature_attributions(spark, root))


def explain_click_model(spark: SparkSession, root: str, seed: int = 0, restarts: int = 10,
                        run_ts: str | None = None, out: str | None = None) -> DataFrame:
    """Cross-validated score of the boosted model on the segmented feature set, then
    per-row attributions on the validation part and their top-20 summary."""
    p = Pipeline(spark, root, seed=seed)
    o = _out(spark, out, root)
    stamp = run_ts or now_stamp()
    rows, names, flags = full_feature_rows(p, segmented_rows(p, seed, restarts))
    train = cut_lineage(rows).where(F.col("split") == "train")
    cv = cross_validated(spark, p, train, names, flags, [models.shallow_models()[2]], o, "explain_click_model", stamp)
    snapshot_sink(cv.coalesce(1), o, "boosted_cv_score", stamp, "csv")
    attr = attributions.attributions(*boosted_for_validation(train, names, flags), names)
    snapshot_sink(attr, o, "feature_attributions", stamp)
    written = spark.read.parquet(f"{o}/feature_attributions").where(F.col("run_ts") == stamp).drop("run_ts")
    top = attributions.summary(written)
    snapshot_sink(top.coalesce(1), o, "attribution_summary", stamp, "csv")
    return top
