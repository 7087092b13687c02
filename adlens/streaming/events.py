"""Structured Streaming versions of ingest and the funnel.

``dedup_stream`` validates arriving raw rows and keeps one row per event id
across micro-batches. Each micro-batch is handled by ``foreachBatch``:

- invalid rows go to the quarantine, and valid rows are reduced to the
  earliest arrival of each event id inside the batch (an aggregation
  combined map-side);
- rows whose event id was already written are dropped by an anti join
  against the clean table. Resends arrive at most ``resend_window`` after the
  first copy, so only clean rows ingested inside that window are read (the
  table is partitioned by ingest day, so older days are pruned by path);
- both outputs are written into a ``batch_id`` partition with dynamic
  overwrite. A batch replayed after a failure replaces its own partition and
  ignores it in the anti join, so a restart from the checkpoint neither loses
  nor repeats rows.

Downstream streams read the clean table as a file stream: hourly funnel
counts per ad and running ad rates are streaming aggregations without a
watermark (no event is ever too late; their state is one row per ad and
hour, or per ad), and segment tagging is a stream-static join.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adlens import schemas
from adlens.functions.columns import is_click, is_purchase, safe_ratio
from adlens.operators import ingest

CLEAN_SCHEMA = ("event_id long, ad_id long, user_id string, ts timestamp_ntz, day_of_week string, "
                "event_type string, ingested_at timestamp_ntz, ingest_day date, batch_id long")


def raw_event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw event log as a stream of files under ``path`` (declared schema)."""
    reader = spark.readStream.schema(schemas.INPUTS["ad_events"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _written_rows(spark: SparkSession, clean_path: str) -> DataFrame | None:
    """The clean table, or None before the first batch."""
    try:
        return spark.read.schema(CLEAN_SCHEMA).parquet(clean_path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def dedup_batch_writer(clean_path: str, rejects_path: str, resend_window: timedelta = timedelta(days=2)):
    """The foreachBatch function of ``dedup_stream``."""

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            (ingest.ad_event_rejects(batch).withColumn("batch_id", F.lit(batch_id))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(rejects_path))
            firsts = ingest.ingest_ad_events(batch)
            earliest = batch.agg(F.min("ingested_at")).collect()[0][0]
            if earliest is not None:
                written = _written_rows(spark, clean_path)
                if written is not None:
                    same = F.col("batch_id") == batch_id
                    seen = written.where(~same & (F.col("ingest_day") >= F.lit((earliest - resend_window).date())))
                    firsts = firsts.join(seen.select("event_id"), "event_id", "left_anti")
                    # A replay keeps the days that the batch wrote before it broke off (a day appears whole).
                    # New files for them would reach the streams that read this table a second time.
                    done = [r["ingest_day"] for r in written.where(same).select("ingest_day").distinct().collect()]
                    if done:
                        firsts = firsts.where(~F.to_date("ingested_at").isin(done))
            # A batch may span many ingest days (a backfill does). Rebalancing on the day lets
            # AQE merge small day slices and split a heavy day, so each day gets a few
            # reasonably sized files rather than one per task and day.
            (firsts.withColumn("ingest_day", F.to_date("ingested_at")).withColumn("batch_id", F.lit(batch_id))
             .hint("rebalance", "ingest_day")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("ingest_day", "batch_id").parquet(clean_path))
        finally:
            batch.unpersist()

    return process


def dedup_stream(spark: SparkSession, source: str, clean_path: str, rejects_path: str, checkpoint: str,
                 available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the validating, deduplicating ingest stream (one clean row per event id)."""
    raw = raw_event_stream(spark, source, max_files_per_trigger)
    w = raw.writeStream.foreachBatch(dedup_batch_writer(clean_path, rejects_path)).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def clean_table(spark: SparkSession, clean_path: str) -> DataFrame:
    """The clean event table written by ``dedup_stream``."""
    return spark.read.schema(CLEAN_SCHEMA).parquet(clean_path).select(*ingest.CLEAN_COLUMNS)


def clean_event_stream(spark: SparkSession, clean_path: str) -> DataFrame:
    """New clean rows as a stream (each dedup batch adds files)."""
    return spark.readStream.schema(CLEAN_SCHEMA).parquet(clean_path).select(*ingest.CLEAN_COLUMNS)


def _overwrite_result(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def hourly_funnel_stream(spark: SparkSession, clean_path: str, out_path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Per (ad_id, clock hour of ts): impressions, clicks and purchases, all late events counted.

    Complete mode rewrites the whole table each trigger; its state is one row
    per ad and hour, which the span of the log bounds.
    """
    ev = clean_event_stream(spark, clean_path)
    agg = (ev.groupBy("ad_id", F.window("ts", "1 hour").alias("w"))
           .agg(F.count(F.lit(1)).alias("impressions"), F.sum(is_click("event_type")).cast("long").alias("clicks"),
                F.sum(is_purchase("event_type")).cast("long").alias("purchases")))
    out = agg.select("ad_id", F.col("w.start").alias("window_start"),
                     "impressions", "clicks", "purchases")
    w = (out.writeStream.outputMode("complete").foreachBatch(_overwrite_result(out_path))
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def ad_rates_stream(spark: SparkSession, clean_path: str, out_path: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Running per-ad events, clicks, purchases, ctr and cvr."""
    ev = clean_event_stream(spark, clean_path).where(F.col("ad_id").isNotNull())
    agg = ev.groupBy("ad_id").agg(F.count(F.lit(1)).alias("events"),
                                  F.sum(is_click("event_type")).cast("long").alias("clicks"),
                                  F.sum(is_purchase("event_type")).cast("long").alias("purchases"))
    out = agg.select("ad_id", "events", "clicks", "purchases", safe_ratio("clicks", "events").alias("ctr"),
                     safe_ratio("purchases", "clicks").alias("cvr"))
    w = (out.writeStream.outputMode("complete").foreachBatch(_overwrite_result(out_path))
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def event_segments_stream(spark: SparkSession, clean_path: str, assignments: DataFrame, out_path: str,
                          checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Each new clean event with its user's segment from a fixed assignment table
    (user_id, user_segment); a stream-static left join, appended."""
    ev = clean_event_stream(spark, clean_path).select("event_id", "user_id")
    out = ev.join(assignments.select("user_id", "user_segment"), "user_id", "left").select(
        "event_id", "user_id", "user_segment")
    w = out.writeStream.outputMode("append").format("parquet").option("path", out_path).option(
        "checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()
