"""Preparation of the hourly feed: processed series, calendar profiles, daily means and pivots."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlens.functions.parse import hour_start
from wattlens.operators.resample import calendar_fields, resample_daily, weekday_bucket_profile as bucket_profile, weekday_pivot
from wattlens.operators.windows import trailing_mean
from wattlens.plans.common import SERIES_CTE, meter_series
from wattlens.sources.sinks import write_table


def processed_series(series: DataFrame, w: int = 24) -> DataFrame:
    """Calendar fields, time-of-day bucket, trailing ``w``-row mean, deviation and ratio per row."""
    mean = trailing_mean(F.col("power_kw"), ["meter_id"], ["ts"], w, include_current=True)
    return (
        calendar_fields(series)
        .withColumn("rolling_mean", mean)
        .withColumn("deviation", F.col("power_kw") - F.col("rolling_mean"))
        .withColumn("ratio", F.col("power_kw") / (F.col("rolling_mean") + F.lit(1e-9)))
    )


def process_interval_series(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Default preparation job over the hourly feed.

    Returns the processed series (one row per cleaned reading). With
    ``out_dir`` it also writes the series, the weekday x bucket profile and the
    trend table, each replaced atomically.
    """
    processed = processed_series(meter_series(spark, data_dir)).select(
        "meter_id", "ts", "power_kw", "hour", "weekday", "day", "bucket", "rolling_mean", "deviation", "ratio"
    )
    if out_dir:
        write_table(processed, os.path.join(out_dir, "processed_series"))
        stored = spark.read.parquet(os.path.join(out_dir, "processed_series"))
        write_table(bucket_profile(stored), os.path.join(out_dir, "weekday_bucket_profile"))
        write_table(
            stored.select("meter_id", "ts", "power_kw", "deviation", "ratio", "weekday", "hour"),
            os.path.join(out_dir, "trend_table"),
        )
        return stored
    return processed


def weekday_bucket_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean load per meter, weekday (Monday = 0) and time-of-day bucket that occur."""
    return bucket_profile(meter_series(spark, data_dir))


def hourly_means(series: DataFrame) -> DataFrame:
    """Mean power per meter and clock hour (off-hour rows join their hour)."""
    return series.groupBy("meter_id", hour_start(F.col("ts")).alias("hour_start")).agg(F.avg("power_kw").alias("power_kw"))


def daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean load per meter as the unweighted mean of its hourly means."""
    return resample_daily(hourly_means(meter_series(spark, data_dir)), "power_kw")


def daily_weekday_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter, ISO week by weekday table of mean daily load; incomplete weeks dropped."""
    return weekday_pivot(daily_means(spark, data_dir))


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-meter run summary of the processed series: rows, time range, level and ranges."""
    p = processed_series(meter_series(spark, data_dir))
    return p.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.avg("power_kw").alias("mean"),
        F.stddev_samp("power_kw").alias("sd"),
        F.min("power_kw").alias("min_power"),
        F.max("power_kw").alias("max_power"),
        F.min("deviation").alias("min_deviation"),
        F.max("deviation").alias("max_deviation"),
        F.min("ratio").alias("min_ratio"),
        F.max("ratio").alias("max_ratio"),
    )


_BUCKET_SQL = """CASE WHEN hour(ts) < 6 THEN 'night' WHEN hour(ts) < 9 THEN 'morning'
  WHEN hour(ts) < 12 THEN 'late_morning' WHEN hour(ts) < 14 THEN 'noon'
  WHEN hour(ts) < 18 THEN 'afternoon' WHEN hour(ts) < 21 THEN 'evening' ELSE 'late_evening' END"""

PROCESSED_SERIES_SQL = SERIES_CTE + """,
processed AS (
  SELECT meter_id, ts, power_kw, CAST(hour(ts) AS INTEGER) AS hour, CAST(isodow(ts) - 1 AS INTEGER) AS weekday,
         CAST(ts AS DATE) AS day, """ + _BUCKET_SQL + """ AS bucket,
         avg(power_kw) OVER (PARTITION BY meter_id ORDER BY idx ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS rolling_mean
  FROM series
)
"""

PROCESS_INTERVAL_SERIES_SQL = PROCESSED_SERIES_SQL + """
SELECT meter_id, ts, power_kw, hour, weekday, day, bucket, rolling_mean,
       power_kw - rolling_mean AS deviation, power_kw / (rolling_mean + 1e-9) AS ratio
FROM processed
"""

WEEKDAY_BUCKET_PROFILE_SQL = SERIES_CTE + """
SELECT meter_id, CAST(isodow(ts) - 1 AS INTEGER) AS weekday, """ + _BUCKET_SQL + """ AS bucket,
       avg(power_kw) AS avg_power_kw, count(*) AS readings
FROM series GROUP BY 1, 2, 3
"""

DAILY_MEANS_SQL = SERIES_CTE + """,
hourly AS (SELECT meter_id, date_trunc('hour', ts) AS hour_start, avg(power_kw) AS p FROM series GROUP BY 1, 2)
SELECT meter_id, CAST(hour_start AS DATE) AS day, avg(p) AS daily_mean, count(*) AS hours
FROM hourly GROUP BY 1, 2
"""

DAILY_WEEKDAY_PIVOT_SQL = "WITH daily AS (" + DAILY_MEANS_SQL + """),
cells AS (
  SELECT meter_id, CAST(weekofyear(day) AS INTEGER) AS week, isodow(day) - 1 AS wd, avg(daily_mean) AS v
  FROM daily GROUP BY 1, 2, 3
),
pivoted AS (
  SELECT meter_id, week,
         max(CASE WHEN wd = 0 THEN v END) AS avg_day_0, max(CASE WHEN wd = 1 THEN v END) AS avg_day_1,
         max(CASE WHEN wd = 2 THEN v END) AS avg_day_2, max(CASE WHEN wd = 3 THEN v END) AS avg_day_3,
         max(CASE WHEN wd = 4 THEN v END) AS avg_day_4, max(CASE WHEN wd = 5 THEN v END) AS avg_day_5,
         max(CASE WHEN wd = 6 THEN v END) AS avg_day_6
  FROM cells GROUP BY 1, 2
)
SELECT * FROM pivoted
WHERE avg_day_0 IS NOT NULL AND avg_day_1 IS NOT NULL AND avg_day_2 IS NOT NULL AND avg_day_3 IS NOT NULL
  AND avg_day_4 IS NOT NULL AND avg_day_5 IS NOT NULL AND avg_day_6 IS NOT NULL
"""

SERIES_COVERAGE_SQL = "WITH p AS (" + PROCESS_INTERVAL_SERIES_SQL + """)
SELECT meter_id, count(*) AS rows, min(ts) AS first_ts, max(ts) AS last_ts, avg(power_kw) AS mean,
       stddev_samp(power_kw) AS sd, min(power_kw) AS min_power, max(power_kw) AS max_power,
       min(deviation) AS min_deviation, max(deviation) AS max_deviation, min(ratio) AS min_ratio, max(ratio) AS max_ratio
FROM p GROUP BY meter_id
"""
