"""Streaming jobs run to completion over the event log under ``root``.

Each job starts its streams with an available-now trigger (every file that
has arrived is processed, in as many micro-batches as the source options
give, then the query stops) and returns the table the streams wrote. Every
call works in its own folder under the shared work folder, with its own
checkpoints; pointing a later call at the same folders resumes from them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.session import workspace
from adlens.streaming import events


def stream_folder(spark: SparkSession, run: str | None = None) -> str:
    return workspace(spark, "streams", run or uuid.uuid4().hex)


def run_dedup(spark: SparkSession, root: str, folder: str, max_files_per_trigger: int | None = None) -> str:
    """Run the ingest stream over ``root``'s event log to completion; returns the clean path."""
    clean = f"{folder}/clean_events"
    # A glob, so the source may be one Parquet file or a folder that files arrive in.
    q = events.dedup_stream(spark, f"{root.rstrip('/')}/ad_events.parquet*", clean, f"{folder}/ad_event_rejects",
                            f"{folder}/checkpoints/dedup", max_files_per_trigger=max_files_per_trigger)
    q.awaitTermination()
    return clean


def streaming_event_dedup(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """One clean row per valid event id, written by the deduplicating stream."""
    folder = stream_folder(spark, run)
    return events.clean_table(spark, run_dedup(spark, root, folder))


def streaming_hourly_funnel(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    folder = stream_folder(spark, run)
    clean = run_dedup(spark, root, folder)
    out = f"{folder}/hourly_funnel"
    events.hourly_funnel_stream(spark, clean, out, f"{folder}/checkpoints/hourly_funnel").awaitTermination()
    return spark.read.parquet(out)


def streaming_ad_rates(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    folder = stream_folder(spark, run)
    clean = run_dedup(spark, root, folder)
    out = f"{folder}/ad_rates"
    events.ad_rates_stream(spark, clean, out, f"{folder}/checkpoints/ad_rates").awaitTermination()
    return spark.read.parquet(out)


def streaming_event_segments(spark: SparkSession, root: str, assignments: DataFrame,
                             run: str | None = None) -> DataFrame:
    """Arriving events tagged with their user's segment from ``assignments`` (user_id,
    cluster_id), published to a table first; a stream-static join per micro-batch."""
    folder = stream_folder(spark, run)
    clean = run_dedup(spark, root, folder)
    published = f"{folder}/user_segments"
    (assignments.select("user_id", F.col("cluster_id").cast("int").alias("user_segment"))
     .write.mode("overwrite").parquet(published))
    out = f"{folder}/event_segments"
    events.event_segments_stream(spark, clean, spark.read.parquet(published), out,
                                 f"{folder}/checkpoints/event_segments").awaitTermination()
    return spark.read.schema("event_id long, user_id string, user_segment int").parquet(out)
