"""Incremental merge of the hourly feed into a current-readings table.

Resends collapse and later corrections replace earlier values (latest
``received_at``, then highest ``interval_id`` per meter and ``ts``). The last
merged arrival time is kept beside the table, so the next run only reads
newer rows; re-reading rows of that same instant is harmless because the
merge is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlens.functions.parse import clean_double
from wattlens.streaming.upsert import DEFAULT_BUCKETS, meter_bucket, time_period, read_progress, upsert_latest, write_progress

CURRENT_COLUMNS = ["meter_id", "ts", "interval_id", "power_kw", "voltage_v", "received_at"]


def interval_batch(readings: DataFrame, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Feed rows in the target's layout: NaN power as NULL, plus the day and meter-bucket partitions."""
    return readings.select(
        "meter_id",
        "ts",
        "interval_id",
        clean_double(F.col("power_kw")).alias("power_kw"),
        "voltage_v",
        "received_at",
        time_period(F.col("ts")).alias("period"),
        meter_bucket(F.col("meter_id"), buckets).alias("bucket"),
    )


def merge_interval_batch(spark: SparkSession, target: str, readings: DataFrame, buckets: int = DEFAULT_BUCKETS) -> None:
    """Upsert one batch of feed rows into the current-readings table at ``target``."""
    upsert_latest(
        spark,
        target,
        interval_batch(readings, buckets),
        keys=["meter_id", "ts"],
        order=["received_at", "interval_id"],
        partitions=["period", "bucket"],
    )


def merge_new_readings(spark: SparkSession, feed: DataFrame, target: str, buckets: int = DEFAULT_BUCKETS) -> int:
    """Merge feed rows that arrived since the last run; returns the number of rows read."""
    last = read_progress(spark, target).get("received_at")
    new = feed if last is None else feed.where(F.col("received_at") >= F.lit(last).cast("timestamp_ntz"))
    new = new.checkpoint() if spark.sparkContext.getCheckpointDir() else new
    stats = new.agg(F.count(F.lit(1)).alias("n"), F.max("received_at").alias("at")).first()
    if not stats["n"]:
        return 0
    merge_interval_batch(spark, target, new, buckets)
    write_progress(spark, target, {"received_at": stats["at"].isoformat(sep=" ")})
    return int(stats["n"])


def read_current(spark: SparkSession, target: str) -> DataFrame:
    """The merged current-readings table."""
    return spark.read.parquet(target).select(*CURRENT_COLUMNS)
