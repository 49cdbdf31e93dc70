"""Inputs shared by the jobs: the cleaned hourly series and its reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from wattlens.operators.blocked import chunked_row_index
from wattlens.operators.series import hourly_series, latest_per_instant, valid_power
from wattlens.sources.tables import read_table


def meter_series(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = (), chunked: bool = False) -> DataFrame:
    """Cleaned hourly series of every meter: ``meter_id, ts, power_kw, idx``.

    With ``chunked`` the positions are numbered day by day (no task holds a
    whole meter), for meters whose series are too long for one task.
    """
    feed = read_table(spark, data_dir, "interval_readings")
    if not chunked:
        return hourly_series(feed, extra=extra)
    current = latest_per_instant(feed).where(valid_power(F.col("power_kw")))
    numbered = chunked_row_index(current, ["meter_id"], "ts", F.to_date("ts"))
    return numbered.select("meter_id", "ts", "power_kw", "idx", *extra)


# Reference SQL (DuckDB) for the cleaned hourly series, as common table
# expressions ending in ``series(meter_id, ts, power_kw, idx)``.
SERIES_CTE = """
WITH latest_feed AS (
  SELECT meter_id, ts, power_kw,
         row_number() OVER (PARTITION BY meter_id, ts ORDER BY received_at DESC, interval_id DESC) AS rn
  FROM interval_readings
),
series AS (
  SELECT meter_id, ts, power_kw,
         row_number() OVER (PARTITION BY meter_id ORDER BY ts) - 1 AS idx
  FROM latest_feed
  WHERE rn = 1 AND power_kw IS NOT NULL AND NOT isnan(power_kw) AND power_kw > 0 AND power_kw <= 20
)
"""
