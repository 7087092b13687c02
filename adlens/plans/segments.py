"""Segmentation jobs: k-means segments of users, events and ads, their scores,
the sweep over k, projections, and publication of the assignments.

Every fit runs on Spark: Lloyd's k-means with seeded restarts, each pass an
aggregation of partial sums. Event-grain fits first collapse rows that share a feature
vector into one weighted row (an event's features come from a few
categorical and calendar values, or from its ad), so the fit scans a table
whose size is bounded by the number of distinct feature combinations, not by
the event count; assignment of the events is then a projection.

Only scalars, centroids and small score tables reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import clustering, features, reports
from adlens.plans.context import AD_CATEGORICAL_COLUMNS, Pipeline
from adlens.plans.jobs import _out, now_stamp, write_table
from adlens.session import cut_lineage
from adlens.sources.snapshots import snapshot_sink, table_overwrite_sink

USER_FEATURES = ["click_cnt", "purchase_cnt", "ctr", "cvr", "avg_weekday_sin", "avg_weekday_cos",
                 "avg_hour_sin", "avg_hour_cos"]
GENDERS = ["Male", "Female", "Other"]
SAMPLE_SIZE = 10000
SAMPLE_SEED = 42


def _one_row(spark: SparkSession, values: dict, schema: str) -> DataFrame:
    return spark.createDataFrame([tuple(values.values())], schema)


def _gender_flags(col: str = "user_gender") -> list:
    return [F.coalesce((F.col(col) == F.lit(g)).cast("int"), F.lit(0)).alias(f"gender_{g.lower()}") for g in GENDERS]


GENDER_FLAGS = [f"gender_{g.lower()}" for g in GENDERS]


# Scaled user behaviour -------------------------------------------------------------------

def scaled_user_features(p: Pipeline) -> DataFrame:
    """user_behaviour_features with click_cnt and purchase_cnt as population z values."""
    beh = p.behaviour_features
    st = features.Standardizer.fit(beh, ["click_cnt", "purchase_cnt"])
    return beh.select("user_id", st.column("click_cnt").alias("click_cnt"),
                      st.column("purchase_cnt").alias("purchase_cnt"), *USER_FEATURES[2:])


def fit_scores(rows: DataFrame, cols: list[str], seg: str, key: str, weight: str | None = None,
               exact_limit: int = SAMPLE_SIZE) -> dict:
    """sil (exact up to ``exact_limit`` rows, else on a seeded sample), dbi and ch."""
    n = rows.where(F.col(seg).isNotNull()).count()
    if n <= exact_limit:
        sil = clustering.silhouette(rows, cols, seg, key)
    else:
        sil, _ = clustering.silhouette_sampled(rows, cols, seg, key, exact_limit, SAMPLE_SEED)
    cs = clustering.centroid_scores(rows.where(F.col(seg).isNotNull()), cols, seg, weight)
    return {"sil": sil, "dbi": cs["dbi"], "ch": cs["ch"]}


def sweep_with_fits(rows: DataFrame, cols: list[str], key: str, ks=range(2, 11), seed: int = 0,
                    restarts: int = 10, weight: str | None = None) -> tuple[list[tuple], dict]:
    """(k, sil, dbi, ch) of a k-means fit for each k, all on the same persisted rows, and the
    fits by k. Each fit equals ``kmeans_fit`` of that k alone (same seeded starts), so a
    final fit at a chosen k can be taken from here instead of being run again."""
    data = rows.select(key, *cols, *([weight] if weight else [])).dropna(subset=cols).persist()
    try:
        out = []
        fits = clustering.kmeans_fit_many(data, cols, list(ks), seed, restarts, 300, weight_col=weight)
        scored = data.select(key, *cols, *[c for k in ks for c in fits[k].assign(f"_seg{k}")])
        scores = clustering.scores_for_labelings(scored, cols, {k: f"_seg{k}" for k in ks}, key,
                                                 SAMPLE_SIZE, SAMPLE_SEED)
        for k in ks:
            out.append((int(k), scores[k]["sil"], scores[k]["dbi"], scores[k]["ch"]))
        return out, fits
    finally:
        data.unpersist()


def sweep(rows: DataFrame, cols: list[str], key: str, ks=range(2, 11), seed: int = 0, restarts: int = 10,
          weight: str | None = None) -> list[tuple]:
    """(k, sil, dbi, ch) of a k-means fit for each k, all on the same persisted rows."""
    return sweep_with_fits(rows, cols, key, ks, seed, restarts, weight)[0]


def _sweep_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "k int, sil double, dbi double, ch double")


# User segments ------------------------------------------------------------------------------

def fit_user_segments(p: Pipeline, k: int = 3, seed: int = 0, restarts: int = 10) -> tuple[clustering.KMeansResult, DataFrame]:
    feats = scaled_user_features(p)
    res = clustering.kmeans_fit(feats, USER_FEATURES, k, seed, restarts, 300)
    return res, feats


def kmeans_segments(spark: SparkSession, root: str, k: int = 3, seed: int = 0, restarts: int = 10,
                    out: str | None = None) -> DataFrame:
    """Best-of-``restarts`` k-means segments of users over their eight scaled behaviour
    features; writes the centroid table (cluster_id, features, size)."""
    p = Pipeline(spark, root, seed=seed)
    res, feats = fit_user_segments(p, k, seed, restarts)
    write_table(res.centers_frame(spark), f"{_out(spark, out, root)}/kmeans_centroids")
    return feats.select("user_id", *res.assign("cluster_id"))


def k_sweep(spark: SparkSession, root: str, seed: int = 0, restarts: int = 10, run_ts: str | None = None,
            out: str | None = None) -> DataFrame:
    """k-means for k = 2..10 over the scaled user features, each scored by sil, dbi and ch;
    the score table is written under a run stamp."""
    p = Pipeline(spark, root, seed=seed)
    rows = sweep(scaled_user_features(p), USER_FEATURES, "user_id", seed=seed, restarts=restarts)
    df = _sweep_frame(spark, rows)
    snapshot_sink(df.coalesce(1), _out(spark, out, root), "user_k_sweep", run_ts or now_stamp(), "csv")
    return df


def best_k(spark: SparkSession, root: str, restarts: int = 10) -> DataFrame:
    return clustering.best_k(k_sweep(spark, root, restarts=restarts))


def segment_projection_rows(rows: DataFrame, cols: list[str], key: str, seg: str) -> DataFrame:
    """Rows and segment centroids on the first two centred principal components of ``cols``:
    (kind 'row' or 'centroid', id, segment, pc1, pc2). A centroid is the mean of its rows'
    coordinates; rows without a segment are kept as points only."""
    pca = features.CentredPCA.fit(rows, cols, 2)
    proj = rows.select(key, F.col(seg).alias("segment"), *pca.projection(["pc1", "pc2"])).persist()
    pts = proj.select(F.lit("row").alias("kind"), F.col(key).cast("string").alias("id"), "segment", "pc1", "pc2")
    cen = (proj.where(F.col("segment").isNotNull()).groupBy("segment")
           .agg(F.avg("pc1").alias("pc1"), F.avg("pc2").alias("pc2"))
           .select(F.lit("centroid").alias("kind"), F.col("segment").cast("string").alias("id"), "segment", "pc1", "pc2"))
    return pts.unionByName(cen)


def attach_user_segments(events: DataFrame, assignments: DataFrame, name: str = "user_segment") -> DataFrame:
    """Every event (event_id, user_id) with its user's cluster_id from ``assignments``
    (user_id, cluster_id) as ``name``; null when the user has none or user_id is null.
    One hash join on user_id: AQE broadcasts the assignments when they are small and
    splits a hot user's partition when one user holds many events."""
    a = assignments.select("user_id", F.col("cluster_id").alias(name))
    return events.select("event_id", "user_id").join(a, "user_id", "left").select("event_id", "user_id", name)


def user_segment_run(spark: SparkSession, root: str, k: int = 3, seed: int = 0, restarts: int = 10,
                     table: str = "user_segments", run_ts: str | None = None, out: str | None = None) -> DataFrame:
    """Chronological split, behaviour features, sweep over k, final fit and publication."""
    p = Pipeline(spark, root, seed=seed)
    o = _out(spark, out, root)
    stamp = run_ts or now_stamp()
    snapshot_sink(p.behaviour_features, o, "user_behaviour_features", stamp)
    feats = scaled_user_features(p).persist()
    swept, fits = sweep_with_fits(feats, USER_FEATURES, "user_id", seed=seed, restarts=restarts)
    scores = _sweep_frame(spark, swept)
    snapshot_sink(scores.coalesce(1), o, "user_k_sweep", stamp, "csv")
    snapshot_sink(clustering.best_k(scores).coalesce(1), o, "user_best_k", stamp, "csv")
    res = fits[k] if k in fits else clustering.kmeans_fit(feats, USER_FEATURES, k, seed, restarts, 300)
    assigned = feats.select("user_id", *USER_FEATURES, *res.assign("cluster_id"))
    sc = fit_scores(assigned, USER_FEATURES, "cluster_id", "user_id")
    snapshot_sink(_one_row(spark, {"k": k, **sc}, "k int, sil double, dbi double, ch double").coalesce(1),
                  o, "user_fit_scores", stamp, "csv")
    snapshot_sink(res.centers_frame(spark).coalesce(1), o, "user_centroids", stamp, "csv")
    published = table_overwrite_sink(assigned.select("user_id", "cluster_id"), table, f"{o}/tables")
    feats.unpersist()
    return published


# Event-grain segments ----------------------------------------------------------------------

def fit_tag_pca(p: Pipeline) -> features.TagPCA:
    """Two centred components of the per-ad tag counts over every ad (vocabulary of all ad tags)."""
    return features.TagPCA.fit(p.ads, "target_interests", p.ad_tag_vocabulary, 2)


def _collapse(rows: DataFrame, cols: list[str], weight: str = "_w") -> DataFrame:
    """One weighted row per distinct feature vector."""
    return rows.groupBy(*cols).agg(F.count(F.lit(1)).cast("double").alias(weight))


class EventUserSegments:
    """k-means over who acts and when: scaled age, hour and weekday encodings, gender flags."""

    COLS = ["user_age_z", "hour_sin", "hour_cos", "weekday_sin", "weekday_cos"] + GENDER_FLAGS

    def __init__(self, train: DataFrame, k: int = 6, seed: int = 0, restarts: int = 10):
        rows = train.where(F.col("user_age").isNotNull())
        self.age = features.Standardizer.fit(rows, ["user_age"])
        self.k = k
        feats = self.features(rows)
        self.result = clustering.kmeans_fit(_collapse(feats, self.COLS), self.COLS, k, seed, restarts, 300,
                                            weight_col="_w")

    def features(self, rows: DataFrame) -> DataFrame:
        return rows.select("*", self.age.column("user_age").alias("user_age_z"), *_gender_flags())

    def assign(self, rows: DataFrame, name: str = "user_segment") -> DataFrame:
        """Segment of every row; null where age (or time) is missing."""
        return self.features(rows).select("*", *self.result.assign(name)).drop("user_age_z", *GENDER_FLAGS)

    def centroids_original_units(self, spark: SparkSession) -> DataFrame:
        c = self.result.centers_frame(spark)
        return c.select("cluster_id", self.age.inverse("user_age", "user_age_z").alias("user_age"),
                        *[x for x in self.COLS[1:]], "size")


class EventAdSegments:
    """k-means over the ad shown: scaled budget, duration and training rates, tag components,
    categorical flags; rows of one ad share features, so the fit runs on one weighted row per ad."""

    SCALED = ["duration_days", "total_budget", "avg_ctr", "avg_cvr"]

    def __init__(self, p: Pipeline, train_rated: DataFrame, k: int = 5, seed: int = 0, restarts: int = 10):
        self.p = p
        rows = train_rated.where(F.col("ad_id").isNotNull())
        self.scaler = features.Standardizer.fit(rows, self.SCALED)
        self.pca = fit_tag_pca(p)
        self.flags = p.flags(AD_CATEGORICAL_COLUMNS)
        self.cols = [f"{c}_z" for c in self.SCALED] + ["tag_pc1", "tag_pc2"] + [f[2] for f in self.flags]
        sources = [*self.SCALED, "target_interests", *AD_CATEGORICAL_COLUMNS]
        # The seeded starts depend on every digit of the features, so the fit takes the components as they are defined.
        per_ad = self.features(_collapse(rows, ["ad_id", *sources]), self.pca.projection_of)
        self.result = clustering.kmeans_fit(per_ad, self.cols, k, seed, restarts, 300, weight_col="_w")

    def features(self, rows: DataFrame, project: Callable[[str, list[str]], list[Column]] | None = None) -> DataFrame:
        components = (project or self.pca.quick_projection_of)("target_interests", ["tag_pc1", "tag_pc2"])
        return rows.select("*", *[self.scaler.column(c, 0.0).alias(f"{c}_z") for c in self.SCALED], *components, *features.one_hot(self.flags))

    def assign(self, rows: DataFrame, name: str = "ad_segment") -> DataFrame:
        """Segment of every row with an ad id; null for a null ad_id."""
        f = self.features(rows).select("*", *self.result.assign(name)).drop(*self.cols)
        return f.withColumn(name, F.when(F.col("ad_id").isNotNull(), F.col(name)))


def _write_scores(spark: SparkSession, scores: dict, path: str) -> None:
    write_table(_one_row(spark, scores, "sil double, dbi double, ch double"), path)


def _event_scores(assigned: DataFrame, cols: list[str], seg: str) -> dict:
    """sil on a seeded sample of at most 10,000 event rows; dbi and ch over all rows."""
    rows = assigned.where(F.col(seg).isNotNull())
    sil, _ = clustering.silhouette_sampled(rows, cols, seg, "event_id", SAMPLE_SIZE, SAMPLE_SEED)
    cs = clustering.centroid_scores(rows, cols, seg)
    return {"sil": sil, "dbi": cs["dbi"], "ch": cs["ch"]}


def segment_events_by_user(spark: SparkSession, root: str, k: int = 6, seed: int = 0, restarts: int = 10,
                           out: str | None = None) -> DataFrame:
    p = Pipeline(spark, root, seed=seed)
    o = _out(spark, out, root)
    seg = EventUserSegments(p.train, k, seed, restarts)
    rows = p.train.where(F.col("user_age").isNotNull())
    feats = cut_lineage(seg.features(rows).select("event_id", "user_id", *seg.COLS, *seg.result.assign("user_segment")))
    _write_scores(spark, _event_scores(feats, seg.COLS, "user_segment"), f"{o}/event_user_segment_scores")
    write_table(seg.centroids_original_units(spark), f"{o}/event_user_centroids")
    return feats.select("event_id", "user_id", "user_segment")


def rated_train(p: Pipeline) -> DataFrame:
    from adlens.operators import entities
    return entities.apply_ad_rates(p.train, p.ad_rates)


def segment_events_by_ad(spark: SparkSession, root: str, k: int = 5, seed: int = 0, restarts: int = 10,
                         out: str | None = None) -> DataFrame:
    p = Pipeline(spark, root, seed=seed)
    o = _out(spark, out, root)
    train = rated_train(p).where(F.col("ad_id").isNotNull())
    seg = EventAdSegments(p, train, k, seed, restarts)
    feats = cut_lineage(seg.features(train).select("event_id", "ad_id", *seg.cols, *seg.result.assign("ad_segment")))
    _write_scores(spark, _event_scores(feats, seg.cols, "ad_segment"), f"{o}/event_ad_segment_scores")
    write_table(feats.groupBy("ad_id", "ad_segment").agg(F.count(F.lit(1)).alias("events")),
                f"{o}/ad_segments")
    return feats.select("event_id", "ad_id", "ad_segment")


def event_segment_run(spark: SparkSession, root: str, seed: int = 0, restarts: int = 10,
                      run_ts: str | None = None, out: str | None = None, prepared: DataFrame | None = None) -> DataFrame:
    """Event-grain user and ad segments fitted on train, carried to every enriched row of
    both parts, written as snapshots; returns the train-part segment matrix.

    ``prepared`` holds the enriched, split rows of an earlier stage; without it they are built from the raw tables."""
    from adlens.operators import entities
    p = Pipeline(spark, root, seed=seed, prepared=prepared)
    o = _out(spark, out, root)
    stamp = run_ts or now_stamp()
    users = EventUserSegments(p.train, 6, seed, restarts)
    ads = EventAdSegments(p, rated_train(p).where(F.col("ad_id").isNotNull()), 5, seed, restarts)
    rated = entities.apply_ad_rates(p.enriched_split, p.ad_rates)
    both = ads.assign(users.assign(rated, "user_segment"), "ad_segment")
    snapshot_sink(both, o, "events_with_segments", stamp, partition_by=["split"])
    written = spark.read.parquet(f"{o}/events_with_segments").where(F.col("run_ts") == stamp)
    train_rows = written.where(F.col("split") == "train")
    matrix = reports.segment_matrix(train_rows, "user_segment", "ad_segment")
    snapshot_sink(matrix.coalesce(1), o, "segment_matrix", stamp, "csv")
    ad_ids = list(range(5))
    for metric in ("ctr", "cvr", "ctvr"):
        piv = reports.pivot_metric(matrix, "user_segment", "ad_segment", metric, ad_ids,
                                   [f"ad_segment_{i}" for i in ad_ids])
        snapshot_sink(piv.coalesce(1), o, f"segment_matrix_{metric}", stamp, "csv")
    u = cut_lineage(users.features(train_rows.where(F.col("user_segment").isNotNull()))
                    .select("event_id", *users.COLS, "user_segment"))
    user_scores = _event_scores(u, users.COLS, "user_segment")
    a = cut_lineage(ads.features(train_rows.where(F.col("ad_segment").isNotNull()))
                    .select("event_id", *ads.cols, "ad_segment"))
    scores = [("user", *user_scores.values()), ("ad", *_event_scores(a, ads.cols, "ad_segment").values())]
    snapshot_sink(spark.createDataFrame(scores, "segmentation string, sil double, dbi double, ch double").coalesce(1),
                  o, "segment_fit_scores", stamp, "csv")
    return matrix.select(F.col("user_segment").cast("int"), F.col("ad_segment").cast("int"), *matrix.columns[2:])


# Entity (rollup) segments -------------------------------------------------------------------

USER_ROLLUP_SCALED = ["user_age", "impressions", "clicks", "purchases", "engagements", "mean_hour"]
USER_ROLLUP_RAW = ["ctr", "cvr", "eng_rate", "mean_weekday_sin", "mean_weekday_cos"]
AD_ROLLUP_SCALED = ["impressions", "clicks", "purchases", "engagements"]
AD_ROLLUP_RAW = ["ctr", "cvr", "eng_rate"]


def user_rollup_features(p: Pipeline) -> tuple[DataFrame, list[str]]:
    r = p.user_rollup.join(p.entity_attributes.select("user_id", "user_gender", "user_age"), "user_id", "left")
    r = cut_lineage(r.where(F.col("user_age").isNotNull()))
    st = features.Standardizer.fit(r, USER_ROLLUP_SCALED)
    cols = [f"{c}_z" for c in USER_ROLLUP_SCALED] + USER_ROLLUP_RAW + GENDER_FLAGS
    f = r.select("user_id", *[st.column(c).alias(f"{c}_z") for c in USER_ROLLUP_SCALED],
                 *USER_ROLLUP_RAW, *_gender_flags(), *[F.col(c).alias(f"_raw_{c}") for c in USER_ROLLUP_SCALED])
    return f, cols


def ad_rollup_features(p: Pipeline, use_pca: bool = False) -> tuple[DataFrame, list[str]]:
    r = p.ad_rollup.join(p.ads.drop("campaign_id"), "ad_id", "left")
    st = features.Standardizer.fit(r, AD_ROLLUP_SCALED)
    flags = p.flags(AD_CATEGORICAL_COLUMNS)
    if use_pca:
        tag_names = ["tag_pc1", "tag_pc2"]
        tag_exprs = fit_tag_pca(p).projection_of("target_interests", tag_names)
    else:
        tag_names = [f"tag_{t}" for t in p.ad_tag_vocabulary]
        tag_exprs = features.multi_hot("target_interests", p.ad_tag_vocabulary, "tag_")
    cols = [f"{c}_z" for c in AD_ROLLUP_SCALED] + AD_ROLLUP_RAW + [f[2] for f in flags] + tag_names
    f = r.select("ad_id", *[st.column(c).alias(f"{c}_z") for c in AD_ROLLUP_SCALED], *AD_ROLLUP_RAW,
                    *features.one_hot(flags), *tag_exprs)
    return f, cols


def _fit_assign(rows: DataFrame, cols: list[str], key: str, k: int, seed: int, restarts: int) -> DataFrame:
    res = clustering.kmeans_fit(rows, cols, k, seed, restarts, 300)
    return rows.select("*", *res.assign("cluster_id"))


def segment_users(spark: SparkSession, root: str, k: int = 3, seed: int = 0, restarts: int = 10,
                  run_ts: str | None = None, out: str | None = None) -> DataFrame:
    """Users segmented by rollup, age and gender; writes the segment profile report."""
    p = Pipeline(spark, root, seed=seed)
    f, cols = user_rollup_features(p)
    a = _fit_assign(f, cols, "user_id", k, seed, restarts).persist()
    prof = p.user_rollup.join(a.select("user_id", F.col("cluster_id").cast("string").alias("segment")), "user_id")
    snapshot_sink(reports.segment_profile_report(prof, "segment").coalesce(1), _out(spark, out, root),
                  "user_segment_profile", run_ts or now_stamp(), "csv")
    return a.select("user_id", "cluster_id")


def segment_ads(spark: SparkSession, root: str, k: int = 5, seed: int = 0, restarts: int = 10,
                use_pca: bool = False) -> DataFrame:
    """Ads segmented by rollup, targeting and tags (tag counts, or two tag components)."""
    p = Pipeline(spark, root, seed=seed)
    f, cols = ad_rollup_features(p, use_pca)
    return _fit_assign(f, cols, "ad_id", k, seed, restarts).select("ad_id", "cluster_id")


def entity_segment_run(spark: SparkSession, root: str, seed: int = 0, restarts: int = 10,
                       run_ts: str | None = None, out: str | None = None) -> DataFrame:
    """Sweeps and fits of user-rollup (k = 3) and ad-rollup (k = 5) segments on the train
    part, carried onto every train row; writes sweeps, profiles, the user list and rows."""
    p = Pipeline(spark, root, seed=seed)
    o = _out(spark, out, root)
    stamp = run_ts or now_stamp()
    uf, ucols = user_rollup_features(p)
    uf = uf.persist()
    af_pca, acols_pca = ad_rollup_features(p, use_pca=True)
    swept, user_fits = sweep_with_fits(uf, ucols, "user_id", seed=seed, restarts=restarts)
    us = _sweep_frame(spark, swept)
    ads_sweep = _sweep_frame(spark, sweep(af_pca, acols_pca, "ad_id", seed=seed, restarts=restarts))
    for name, df in (("user_rollup_k_sweep", us), ("ad_rollup_k_sweep", ads_sweep),
                     ("user_rollup_best_k", clustering.best_k(us)), ("ad_rollup_best_k", clustering.best_k(ads_sweep))):
        snapshot_sink(df.coalesce(1), o, name, stamp, "csv")
    ua = uf.select("user_id", *user_fits[3].assign("cluster_id")).persist()
    af, acols = ad_rollup_features(p, use_pca=False)
    aa = _fit_assign(af, acols, "ad_id", 5, seed, restarts).select("ad_id", "cluster_id").persist()
    snapshot_sink(ua, o, "user_cluster_list", stamp)
    uprof = p.user_rollup.join(ua.select("user_id", F.col("cluster_id").cast("string").alias("segment")), "user_id")
    snapshot_sink(reports.segment_profile_report(uprof, "segment").coalesce(1), o, "user_segment_profile", stamp, "csv")
    aprof = (p.ad_rollup.join(aa.select("ad_id", F.col("cluster_id").cast("string").alias("segment")), "ad_id")
             .withColumnRenamed("ad_id", "user_id"))
    snapshot_sink(reports.segment_profile_report(aprof, "segment").withColumnRenamed("users", "ads").coalesce(1),
                  o, "ad_segment_profile", stamp, "csv")
    rows = (p.train.select("event_id", "user_id", "ad_id")
            .join(ua.withColumnRenamed("cluster_id", "user_cluster_id"), "user_id", "left")
            .join(aa.withColumnRenamed("cluster_id", "ad_cluster_id"), "ad_id", "left")
            .select("event_id", "user_id", "ad_id", "user_cluster_id", "ad_cluster_id"))
    snapshot_sink(rows, o, "train_with_entity_segments", stamp)
    uf.unpersist()
    return spark.read.parquet(f"{o}/train_with_entity_segments").where(F.col("run_ts") == stamp).drop("run_ts")


def segment_drift(spark: SparkSession, root: str, k: int = 3, seed: int = 0, restarts: int = 10) -> DataFrame:
    """Whether user segments hold steady over the log: the behaviour segments of
    ``kmeans_segments`` carried onto every clean event, then per segment each week's
    share of that segment's events (segment null for users without features)."""
    p = Pipeline(spark, root, seed=seed)
    res, feats = fit_user_segments(p, k, seed, restarts)
    assignments = feats.select("user_id", *res.assign("cluster_id"))
    events = p.clean.select("user_id", "ts").join(assignments, "user_id", "left")
    return reports.weekly_shares(events, "cluster_id", "ts")
