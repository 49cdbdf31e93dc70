"""Trend jobs: sustained-drop and sustained-rise indices of the hourly series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlens.operators.blocked import blocked_sliding_trend
from wattlens.operators.windows import max_trend, sliding_trend
from wattlens.plans.common import SERIES_CTE, meter_series


def sliding_trend_indices(spark: SparkSession, data_dir: str, block_rows: int | None = None) -> DataFrame:
    """D and R per hourly reading, comparing the 24 rows before it with the 24 rows from it.

    With ``block_rows`` the series are numbered chunk by chunk and the windows
    run per block of positions with halo rows, so a meter of any length is
    spread over many tasks (same result).
    """
    if block_rows:
        series = meter_series(spark, data_dir, chunked=True)
        trend = blocked_sliding_trend(series, ["meter_id"], w=24, eps=1e-9, block_rows=block_rows)
    else:
        trend = sliding_trend(meter_series(spark, data_dir), w=24, eps=1e-9)
    return trend.select("meter_id", "ts", "power_kw", "d", "r")


def sharpest_drop_hours(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Per meter, the ``top`` hours that begin the sharpest sustained drop (largest D).

    Ties go to the earlier hour. The rank filter plans as a window group limit,
    so each task keeps only its ``top`` candidates per meter.
    """
    trend = sliding_trend(meter_series(spark, data_dir), w=24, eps=1e-9)
    rank = F.row_number().over(Window.partitionBy("meter_id").orderBy(F.col("d").desc(), F.col("ts").asc()))
    return (
        trend.withColumn("rank", rank)
        .where(F.col("rank") <= top)
        .select("meter_id", F.col("rank").cast("int").alias("rank"), "ts", "d")
    )


def max_trend_first_rows(spark: SparkSession, data_dir: str, first: int = 500) -> DataFrame:
    """Largest drop and rise index (w = 7) over each meter's first ``first`` rows."""
    head = meter_series(spark, data_dir).where(F.col("idx") < first)
    return max_trend(head, w=7, eps=1e-6)


SLIDING_TREND_INDICES_SQL = SERIES_CTE + """,
framed AS (
  SELECT meter_id, ts, power_kw, idx,
         count(*) OVER (PARTITION BY meter_id) AS n,
         avg(power_kw) OVER (PARTITION BY meter_id ORDER BY idx ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS a1,
         stddev_pop(power_kw) OVER (PARTITION BY meter_id ORDER BY idx ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS s1,
         avg(power_kw) OVER (PARTITION BY meter_id ORDER BY idx ROWS BETWEEN CURRENT ROW AND 23 FOLLOWING) AS a3,
         stddev_pop(power_kw) OVER (PARTITION BY meter_id ORDER BY idx ROWS BETWEEN CURRENT ROW AND 23 FOLLOWING) AS s3
  FROM series
)
SELECT meter_id, ts, power_kw,
       a1 / (a3 + 0.001) / (s1 + s3 + 2e-9 + 0.001) AS d,
       a3 / (a1 + 0.001) / (s1 + s3 + 2e-9 + 0.001) AS r
FROM framed
WHERE idx >= 24 AND idx < n - 24
"""

SHARPEST_DROP_HOURS_SQL = "WITH trend AS (" + SLIDING_TREND_INDICES_SQL + """)
SELECT meter_id, CAST(rank AS INTEGER) AS rank, ts, d
FROM (SELECT meter_id, ts, d, row_number() OVER (PARTITION BY meter_id ORDER BY d DESC, ts ASC) AS rank FROM trend)
WHERE rank <= 10
"""

MAX_TREND_FIRST_ROWS_SQL = SERIES_CTE + """,
head AS (SELECT * FROM series WHERE idx < 500),
framed AS (
  SELECT meter_id, idx,
         count(*) OVER (PARTITION BY meter_id) AS n,
         avg(power_kw) OVER (PARTITION BY meter_id ORDER BY idx ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS a1,
         stddev_pop(power_kw) OVER (PARTITION BY meter_id ORDER BY idx ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS s1,
         avg(power_kw) OVER (PARTITION BY meter_id ORDER BY idx ROWS BETWEEN CURRENT ROW AND 6 FOLLOWING) AS a3,
         stddev_pop(power_kw) OVER (PARTITION BY meter_id ORDER BY idx ROWS BETWEEN CURRENT ROW AND 6 FOLLOWING) AS s3
  FROM head
)
SELECT meter_id,
       greatest(0.0, coalesce(max(CASE WHEN idx >= 7 AND idx < n - 7 THEN a1 / (a3 + 0.001) / (s1 + s3 + 2e-6 + 0.001) END), 0.0)) AS max_d,
       greatest(0.0, coalesce(max(CASE WHEN idx >= 7 AND idx < n - 7 THEN a3 / (a1 + 0.001) / (s1 + s3 + 2e-6 + 0.001) END), 0.0)) AS max_r
FROM framed
GROUP BY meter_id
"""
