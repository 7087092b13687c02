"""Keep published user segments up to date without fitting them again.

A fit saves its centroids, its scaling and every user's summed activity. When new events arrive, their sums are merged into the
saved ones, and each user goes to the nearest saved centroid. So segment ids keep their meaning, and old events aren't read again.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import clustering, entities, features
from adlens.plans.context import Pipeline
from adlens.plans.jobs import _out, write_table
from adlens.plans.segments import USER_FEATURES
from adlens.sources.snapshots import table_overwrite_sink
from adlens.sources.versions import merge_rows, read_merged, read_version

SCALED = ["click_cnt", "purchase_cnt"]


def _scaled(activity: DataFrame, scaler: features.Standardizer) -> DataFrame:
    found = entities.behaviour_of_activity(activity)
    return found.select("user_id", *[scaler.column(c).alias(c) for c in SCALED], *USER_FEATURES[len(SCALED):])


def fit_saved_segments(events_timed: DataFrame, folder: str, k: int = 3, seed: int = 0, restarts: int = 10) -> DataFrame:
    """Segment users by their behaviour and save in ``folder`` all that later refreshes need.

    Returns (user_id, cluster_id). What an earlier fit saved there is replaced.
    """
    spark = events_timed.sparkSession
    saved = write_table(entities.user_activity(events_timed), f"{folder}/fitted_activity")
    scaler = features.Standardizer.fit(entities.behaviour_of_activity(saved), SCALED)
    rows = _scaled(saved, scaler)
    fit = clustering.kmeans_fit(rows, USER_FEATURES, k, seed, restarts, 300)
    write_table(fit.centers_frame(spark), f"{folder}/centroids")
    write_table(spark.createDataFrame([(c, *scaler.stats[c]) for c in SCALED], "feature string, mean double, deviation double"),
                f"{folder}/scaling")
    return write_table(rows.select("user_id", *fit.assign("cluster_id")), f"{folder}/fitted_segments")


def refresh_saved_segments(new_events_timed: DataFrame, folder: str, activity: str) -> DataFrame:
    """Merge new events into the users' activity and assign every user to the nearest saved centroid.

    ``activity`` names the merged sums under ``folder``; the first refresh starts them from the fit's. New events must not have been merged before.
    Returns (user_id, cluster_id) of all users.
    """
    spark, path = new_events_timed.sparkSession, f"{folder}/{activity}"
    scaler = features.Standardizer({r["feature"]: (r["mean"], r["deviation"]) for r in read_version(spark, f"{folder}/scaling").collect()})
    centers = [[r[c] for c in USER_FEATURES] for r in read_version(spark, f"{folder}/centroids").orderBy("cluster_id").collect()]
    try:
        read_merged(spark, path)
    except FileNotFoundError:
        merge_rows(read_version(spark, f"{folder}/fitted_activity"), path, "user_id", entities.merge_activity)
    merged = merge_rows(entities.user_activity(new_events_timed), path, "user_id", entities.merge_activity)
    return _scaled(merged, scaler).select("user_id", *clustering.assign_columns(USER_FEATURES, centers, "cluster_id"))


def refresh_user_segments(spark: SparkSession, root: str, k: int = 3, seed: int = 0, restarts: int = 10,
                          table: str = "user_segments", out: str | None = None) -> DataFrame:
    """Fit user segments on the earlier four fifths of the log, then refresh them with the rest and publish them.

    Returns every user's segment before (null for a new user) and after.
    """
    p = Pipeline(spark, root, seed=seed)
    o = f"{_out(spark, out, root)}/segment_refresh"
    events = p.with_time_features(p.clean)
    old = fit_saved_segments(events.where(p.chrono_rule == "train"), o, k, seed, restarts)
    now = refresh_saved_segments(events.where(p.chrono_rule == "test"), o, f"activity_{uuid4().hex}")
    both = write_table(now.join(old.withColumnRenamed("cluster_id", "old_cluster_id"), "user_id", "left")
                       .select("user_id", "old_cluster_id", "cluster_id"), f"{o}/refreshed")
    table_overwrite_sink(both.select("user_id", "cluster_id"), table, f"{o}/tables")
    return both
