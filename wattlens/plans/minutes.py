"""Jobs over raw minute uploads: merge corrections, fill gaps, validate, and prepare hourly tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlens.operators.fill import chunked_fill
from wattlens.operators.minutes import MEASURES, latest_minutes, typed_minutes, validate_minutes, validation_counts
from wattlens.operators.resample import resample_daily, resample_hourly, weekday_pivot
from wattlens.operators.series import row_index
from wattlens.operators.windows import sliding_trend
from wattlens.session import checkpoint_dir
from wattlens.sources.sinks import write_table
from wattlens.sources.tables import read_table

# Valid active power of a raw minute reading in kW, both bounds exclusive.
MINUTE_POWER_LO = 0.0
MINUTE_POWER_HI = 20.0


def merged_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed minute table with one row per meter and reading time (later corrections win)."""
    return latest_minutes(typed_minutes(read_table(spark, data_dir, "minute_readings")))


def merge_minute_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed minute table as one merge of every upload (see ``streaming.upsert`` for increments)."""
    return merged_minutes(spark, data_dir).select(
        "meter_id", "reading_time", "reading_id", *MEASURES, "received_at"
    )


def filled_minutes(merged: DataFrame) -> DataFrame:
    """Each measure's gaps filled per meter in time order (previous value, leading gap from the next)."""
    return chunked_fill(merged.select("meter_id", "reading_time", *MEASURES), MEASURES, ["meter_id"], "reading_time")


def merged_minutes_checkpointed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged minute table written once to the shared checkpoint folder.

    The gap fill reads it twice (the rows, and the per-hour carry summary);
    reading a checkpoint avoids parsing and deduplicating the raw text twice
    and cuts the lineage, so a lost executor does not re-run the merge.
    """
    checkpoint_dir(spark)
    return merged_minutes(spark, data_dir).checkpoint()


def fill_minute_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged minute readings with every measure's gaps filled."""
    return filled_minutes(merged_minutes_checkpointed(spark, data_dir))


def hourly_from_minutes(filled: DataFrame) -> DataFrame:
    """Hourly means of every measure over filled rows with ``0 < global_active_power < 20``."""
    p = F.col("global_active_power")
    kept = filled.where((p > MINUTE_POWER_LO) & (p < MINUTE_POWER_HI))
    return resample_hourly(kept, MEASURES, ["meter_id"], ts="reading_time")


def preprocess_raw_minutes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean raw minute text per meter, fill gaps, drop invalid power and average per clock hour.

    Returns the hourly table. With ``out_dir`` it also writes the hourly table,
    the daily means of the hourly active power, the ISO-week by weekday pivot,
    the per-hour drop and rise indices (24-row windows) and the meter, hour and
    active-power series.
    """
    hourly = hourly_from_minutes(filled_minutes(merged_minutes_checkpointed(spark, data_dir)))
    if not out_dir:
        return hourly
    write_table(hourly, os.path.join(out_dir, "hourly"))
    stored = spark.read.parquet(os.path.join(out_dir, "hourly"))
    daily = resample_daily(stored, "global_active_power")
    write_table(daily, os.path.join(out_dir, "daily_means"))
    write_table(weekday_pivot(spark.read.parquet(os.path.join(out_dir, "daily_means"))), os.path.join(out_dir, "weekday_pivot"))
    series = row_index(stored.select("meter_id", F.col("hour_start").alias("ts"), F.col("global_active_power").alias("power_kw")))
    write_table(sliding_trend(series, w=24, eps=1e-9), os.path.join(out_dir, "trend_indices"))
    write_table(series.select("meter_id", F.col("ts").alias("hour_start"), "power_kw"), os.path.join(out_dir, "active_power_series"))
    return stored


def validate_raw_minutes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every raw minute reading with the reason it is accepted (``ok``) or quarantined.

    With ``out_dir`` the ``ok`` rows go to an accepted table and the others,
    with their reason, to a quarantine table.
    """
    checked = validate_minutes(read_table(spark, data_dir, "minute_readings"))
    if out_dir:
        write_table(checked, os.path.join(out_dir, "validated"))
        stored = spark.read.parquet(os.path.join(out_dir, "validated"))
        write_table(stored.where(F.col("reason") == "ok"), os.path.join(out_dir, "accepted"))
        write_table(stored.where(F.col("reason") != "ok"), os.path.join(out_dir, "quarantine"))
        return stored
    return checked


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter and reason: readings and share of the meter's input rows."""
    return validation_counts(validate_raw_minutes(spark, data_dir))


_NUMBER_SQL = """CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND isfinite(TRY_CAST(trim({c}) AS DOUBLE)) THEN TRY_CAST(trim({c}) AS DOUBLE) END"""

TYPED_MINUTES_CTE = """
WITH typed AS (
  SELECT reading_id, upper(trim(meter_id)) AS meter_id,
         try_strptime(date_text || ' ' || time_text, '%d/%m/%Y %H:%M:%S') AS reading_time,
         """ + ",\n         ".join(_NUMBER_SQL.format(c=m) + f" AS {m}" for m in MEASURES) + """,
         received_at
  FROM minute_readings
),
merged AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY meter_id, reading_time ORDER BY received_at DESC, reading_id DESC) AS rn
    FROM typed WHERE reading_time IS NOT NULL
  ) WHERE rn = 1
)
"""

MERGE_MINUTE_CORRECTIONS_SQL = TYPED_MINUTES_CTE + """
SELECT meter_id, reading_time, reading_id, """ + ", ".join(MEASURES) + """, received_at FROM merged
"""

FILLED_MINUTES_CTE = TYPED_MINUTES_CTE + """,
filled AS (
  SELECT meter_id, reading_time,
  """ + ",\n  ".join(
    f"coalesce(last_value({m} IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY reading_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), "
    f"first_value({m} IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY reading_time ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS {m}"
    for m in MEASURES
) + """
  FROM merged
)
"""

FILL_MINUTE_GAPS_SQL = FILLED_MINUTES_CTE + """
SELECT * FROM filled
"""

PREPROCESS_RAW_MINUTES_SQL = FILLED_MINUTES_CTE + """,
hourly AS (
  SELECT meter_id, date_trunc('hour', reading_time) AS hour_start, """ + ", ".join(f"avg({m}) AS {m}" for m in MEASURES) + """
  FROM filled WHERE global_active_power > 0 AND global_active_power < 20
  GROUP BY 1, 2
)
SELECT * FROM hourly WHERE """ + " AND ".join(f"{m} IS NOT NULL" for m in MEASURES) + """
"""

VALIDATE_RAW_MINUTES_SQL = """
WITH rows AS (
  SELECT reading_id, upper(trim(meter_id)) AS meter_id,
         try_strptime(date_text || ' ' || time_text, '%d/%m/%Y %H:%M:%S') AS reading_time,
         global_active_power AS txt, """ + _NUMBER_SQL.format(c="global_active_power") + """ AS power_kw,
         received_at, row_number() OVER (PARTITION BY reading_id) AS copy_no
  FROM minute_readings
),
win AS (
  SELECT meter_id, reading_time, max({'a': received_at, 'b': reading_id}) AS w
  FROM rows WHERE reading_time IS NOT NULL GROUP BY 1, 2
)
SELECT r.reading_id, r.meter_id, r.reading_time, r.power_kw,
  CASE WHEN r.reading_time IS NULL THEN 'bad_time'
       WHEN r.copy_no > 1 THEN 'duplicate'
       WHEN {'a': r.received_at, 'b': r.reading_id} < w.w THEN 'superseded'
       WHEN r.txt IS NULL OR trim(r.txt) = '' OR trim(r.txt) = '?' THEN 'missing_power'
       WHEN r.power_kw IS NULL THEN 'bad_power'
       WHEN r.power_kw <= 0 OR r.power_kw >= 20 THEN 'out_of_range'
       ELSE 'ok' END AS reason
FROM rows r
LEFT JOIN win w ON r.meter_id = w.meter_id AND r.reading_time = w.reading_time
"""

VALIDATION_SUMMARY_SQL = "WITH v AS (" + VALIDATE_RAW_MINUTES_SQL + """),
c AS (SELECT meter_id, reason, count(*) AS rows FROM v GROUP BY 1, 2)
SELECT meter_id, reason, rows, rows / sum(rows) OVER (PARTITION BY meter_id) AS share FROM c
"""
