"""Segment scores maintained from arriving hourly readings with a stored detector.

Each micro-batch is merged into the current-readings table. The series of the
meters in it are cut into segments anew (a late reading can shift every later
position of its meter) and scored with the stored scaler, components and
forest; the other meters keep their scores. No model is refitted while
streaming.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlens.models.detector import SegmentDetector
from wattlens.operators.segments import assign_segments, segment_features_sliding
from wattlens.operators.series import hourly_series
from wattlens.streaming.merge import merge_interval_batch
from wattlens.streaming.upsert import DEFAULT_BUCKETS, finish_swaps, meter_bucket, table_exists, touched_rows, write_partitions


def score_meters(spark: SparkSession, current: DataFrame, model: SegmentDetector, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Scores of every complete segment of the meters in ``current`` (rows of the current-readings table)."""
    segmented = assign_segments(hourly_series(current))
    features = segment_features_sliding(segmented)
    scored = model.score(spark, features)
    starts = segmented.where(F.col("pos") == 0).select("meter_id", "segment_id", F.col("ts").alias("start_ts"))
    return scored.join(starts, ["meter_id", "segment_id"]).select(
        "meter_id",
        "segment_id",
        "start_ts",
        "raw_score",
        "anomaly_score",
        F.col("anomaly").cast("int").alias("anomaly"),
        meter_bucket(F.col("meter_id"), buckets).alias("bucket"),
    )


def apply_reading_batch(spark: SparkSession, out_dir: str, batch: DataFrame, model: SegmentDetector, buckets: int = DEFAULT_BUCKETS) -> None:
    """Merge one batch of feed rows and rescore the meters in it."""
    current_path = os.path.join(out_dir, "current_readings")
    scores_path = os.path.join(out_dir, "segment_scores")
    batch = batch.checkpoint()
    if batch.isEmpty():
        return
    merge_interval_batch(spark, current_path, batch, buckets)
    meters = batch.select("meter_id", meter_bucket(F.col("meter_id"), buckets).alias("bucket")).distinct()
    current = touched_rows(spark.read.parquet(current_path), meters, ["bucket"]).join(meters.select("meter_id"), "meter_id", "left_semi")
    scores = score_meters(spark, current, model, buckets)
    finish_swaps(spark, scores_path)
    if table_exists(spark, scores_path):
        stored = touched_rows(spark.read.schema(scores.schema).parquet(scores_path), meters, ["bucket"])
        scores = scores.unionByName(stored.join(meters.select("meter_id"), "meter_id", "left_anti"))
    write_partitions(scores, scores_path, ["bucket"])


def start_scoring(spark: SparkSession, source: DataFrame, out_dir: str, model: SegmentDetector, available_now: bool = True):
    """Start scoring the stream ``source`` of feed rows into ``out_dir``."""

    def each(batch: DataFrame, _epoch: int) -> None:
        apply_reading_batch(spark, out_dir, batch, model)

    writer = source.writeStream.foreachBatch(each).option("checkpointLocation", os.path.join(out_dir, "_stream"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "segment_scores")).drop("bucket")
