"""Hourly mean active power per meter, maintained from arriving raw minute readings.

Each micro-batch is merged into a minute state table (latest reading per meter
and instant), and the hourly table is recomputed for exactly the day/meter-bucket
partitions the batch touched. Corrections therefore replace the superseded
reading's contribution, late rows update their hour whatever their delay, and
replaying a batch after a restart changes nothing. Progress lives in the stream
checkpoint; the tables are plain Parquet folders.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlens.functions.parse import hour_start
from wattlens.operators.minutes import typed_minutes
from wattlens.session import checkpoint_dir
from wattlens.streaming.upsert import DEFAULT_BUCKETS, meter_bucket, time_period, touched_rows, upsert_latest, write_partitions

# Kept power of a minute reading in kW: above LOW_KW, at most HIGH_KW.
LOW_KW = 0.0
HIGH_KW = 20.0


def minute_rows(raw: DataFrame, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Typed rows with a valid time in the state table's layout."""
    typed = typed_minutes(raw).where(F.col("reading_time").isNotNull())
    return typed.select(
        "meter_id",
        "reading_time",
        "reading_id",
        F.col("global_active_power").alias("power_kw"),
        "received_at",
        time_period(F.col("reading_time")).alias("period"),
        meter_bucket(F.col("meter_id"), buckets).alias("bucket"),
    )


def hourly_rollup(state: DataFrame) -> DataFrame:
    """Per meter and hour with any state row: kept readings and their mean power.

    Hours whose readings are all out of range keep a row with 0 readings, so a
    rewritten partition always replaces the previous one.
    """
    p = F.col("power_kw")
    kept = p.isNotNull() & (p > LOW_KW) & (p <= HIGH_KW)
    return state.groupBy("meter_id", hour_start(F.col("reading_time")).alias("hour_start"), "period", "bucket").agg(
        F.count_if(kept).cast("long").alias("readings"), F.avg(F.when(kept, p)).alias("mean_power_kw")
    )


def apply_minute_batch(spark: SparkSession, out_dir: str, raw_batch: DataFrame, buckets: int = DEFAULT_BUCKETS) -> None:
    """Merge one batch of raw minute rows and refresh the hourly partitions it touched."""
    state_path = os.path.join(out_dir, "minute_state")
    hourly_path = os.path.join(out_dir, "hourly")
    checkpoint_dir(spark)
    rows = minute_rows(raw_batch, buckets).checkpoint()
    if rows.isEmpty():
        return
    upsert_latest(spark, state_path, rows, ["meter_id", "reading_time"], ["received_at", "reading_id"], ["period", "bucket"])
    touched = rows.select("period", "bucket").distinct()
    state = touched_rows(spark.read.parquet(state_path), touched, ["period", "bucket"])
    write_partitions(hourly_rollup(state), hourly_path, ["period", "bucket"])


def read_hourly(spark: SparkSession, out_dir: str) -> DataFrame:
    """The maintained hourly table: one row per meter and hour with a kept reading."""
    return (
        spark.read.parquet(os.path.join(out_dir, "hourly"))
        .where(F.col("readings") > 0)
        .select("meter_id", "hour_start", "readings", "mean_power_kw")
    )


def start_rollup(spark: SparkSession, source: DataFrame, out_dir: str, buckets: int = DEFAULT_BUCKETS, available_now: bool = True):
    """Start the streaming rollup of ``source`` (a stream of raw minute rows) into ``out_dir``."""

    def each(batch: DataFrame, _epoch: int) -> None:
        apply_minute_batch(spark, out_dir, batch, buckets)

    writer = source.writeStream.foreachBatch(each).option("checkpointLocation", os.path.join(out_dir, "_stream"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
