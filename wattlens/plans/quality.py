"""Feed quality: outage stretches of each meter's hourly feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlens.functions.parse import hour_start
from wattlens.sources.tables import read_table


def outage_gaps(feed: DataFrame) -> DataFrame:
    """Per meter, every stretch of clock hours without any feed row between two hours that have one.

    Hours come from the stored feed (any value, resends counted once), so an
    outage is a missing report, not an implausible value. Consecutive present
    hours are compared with ``lag`` over the meter's distinct hours, which are
    bounded by the time span of the data.
    """
    hours = feed.select("meter_id", hour_start(F.col("ts")).alias("hour")).distinct()
    prev = F.lag("hour").over(Window.partitionBy("meter_id").orderBy("hour"))
    steps = hours.withColumn("_prev", prev).withColumn(
        "_missing", F.timestamp_diff("HOUR", F.col("_prev"), F.col("hour")) - 1
    )
    return steps.where(F.col("_missing") > 0).select(
        "meter_id",
        F.timestamp_add("HOUR", F.lit(1), F.col("_prev")).alias("gap_start"),
        F.timestamp_add("HOUR", F.lit(-1), F.col("hour")).alias("gap_end"),
        F.col("_missing").cast("long").alias("missing_hours"),
    )


def meter_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outage stretches of each meter's hourly feed: first and last missing hour and their count."""
    return outage_gaps(read_table(spark, data_dir, "interval_readings"))


METER_GAP_REPORT_SQL = """
WITH hours AS (SELECT DISTINCT meter_id, date_trunc('hour', ts) AS hour FROM interval_readings),
steps AS (SELECT meter_id, hour, lag(hour) OVER (PARTITION BY meter_id ORDER BY hour) AS prev FROM hours)
SELECT meter_id, prev + INTERVAL 1 HOUR AS gap_start, hour - INTERVAL 1 HOUR AS gap_end,
       CAST(date_diff('hour', prev, hour) - 1 AS BIGINT) AS missing_hours
FROM steps WHERE date_diff('hour', prev, hour) > 1
"""
