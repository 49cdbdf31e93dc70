"""Energy jobs: complete hourly series, monthly statements, load shifting and sub-metered circuits."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlens.functions.rules import HIGH_KW
from wattlens.operators.complete import complete_hours, estimate_errors
from wattlens.operators.fill import previous_instant
from wattlens.plans.common import SERIES_CTE, meter_series
from wattlens.plans.minutes import MINUTE_POWER_HI, MINUTE_POWER_LO, TYPED_MINUTES_CTE, merged_minutes_checkpointed
from wattlens.plans.profiles import hourly_means
from wattlens.sources.sinks import write_table

CIRCUITS = ("sub_metering_1", "sub_metering_2", "sub_metering_3")


def month_of(ts: str):
    return F.to_date(F.date_trunc("month", F.to_date(ts)))


def complete_hourly_series(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each meter's hourly load without holes: measured hours as they are, missing ones estimated.

    With ``out_dir`` the table is written there and read back.
    """
    complete = complete_hours(hourly_means(meter_series(spark, data_dir)))
    if out_dir:
        return spark.read.parquet(write_table(complete, os.path.join(out_dir, "complete_hours")))
    return complete


def monthly_energy(hours: DataFrame) -> DataFrame:
    """Per meter and month of a complete hourly series: energy measured and estimated, the peak hour, and the change of the mean load in percent."""
    measured = F.col("measured")
    peak = F.when(measured, F.struct("power_kw", -F.timestamp_diff("HOUR", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("hour_start"))))
    months = hours.groupBy("meter_id", month_of("hour_start").alias("month")).agg(
        F.count_if(measured).alias("measured_hours"),
        F.count_if(~measured).alias("estimated_hours"),
        F.coalesce(F.sum(F.when(measured, F.col("power_kw"))), F.lit(0.0)).alias("measured_kwh"),
        F.coalesce(F.sum(F.when(~measured, F.col("power_kw"))), F.lit(0.0)).alias("estimated_kwh"),
        F.max(F.when(measured, F.col("power_kw"))).alias("peak_kw"),
        F.max_by("hour_start", peak).alias("peak_hour"),
    )
    months = months.withColumn("total_kwh", F.col("measured_kwh") + F.col("estimated_kwh"))
    months = months.withColumn("mean_kw", F.col("total_kwh") / (F.col("measured_hours") + F.col("estimated_hours")))
    before = F.lag("mean_kw").over(Window.partitionBy("meter_id").orderBy("month"))
    return months.withColumn("change_pct", 100 * (F.col("mean_kw") / before - 1)).select(
        "meter_id", "month", "measured_hours", "estimated_hours", "measured_kwh", "estimated_kwh", "total_kwh", "peak_kw", "peak_hour", "mean_kw", "change_pct"
    )


def monthly_energy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly energy statement of each meter, outages included as estimates."""
    return monthly_energy(complete_hourly_series(spark, data_dir))


def estimate_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far estimates of outages of 1 to 72 hours lie from the readings, to say how much a statement's estimated part can be trusted."""
    return estimate_errors(hourly_means(meter_series(spark, data_dir)))


def shifted_load(hourly: DataFrame, high: float = HIGH_KW) -> DataFrame:
    """For days with an hour above ``high``: each hour's load after the excess has moved to the day's lowest hours.

    Hours are cut to ``high`` or the day's mean, whichever is more. The lowest
    hours are filled to one level, which is the least that any number of them,
    counted from the lowest, would reach with the energy that was cut.
    """
    day = ["meter_id", "_day"]
    whole = Window.partitionBy(*day)
    rows = hourly.withColumn("_day", F.to_date("hour_start"))
    rows = rows.withColumns({"_limit": F.greatest(F.lit(high), F.avg("power_kw").over(whole)), "_peak": F.max("power_kw").over(whole)}).where(F.col("_peak") > high)
    rows = rows.withColumn("_cut", F.sum(F.greatest(F.col("power_kw") - F.col("_limit"), F.lit(0.0))).over(whole))
    lowest = Window.partitionBy(*day).orderBy("power_kw", "hour_start")
    filled = (F.col("_cut") + F.sum("power_kw").over(lowest.rowsBetween(Window.unboundedPreceding, 0))) / F.row_number().over(lowest)
    level = F.min("_filled").over(whole)
    rows = rows.withColumn("_filled", filled).withColumn("planned_kw", F.least("_limit", F.greatest(F.col("power_kw"), level)))
    return rows.select("meter_id", "hour_start", "power_kw", "planned_kw", (F.col("planned_kw") - F.col("power_kw")).alias("shift_kwh"))


def plan_load_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which hours of each high-load day should use less, and which quieter ones can take that energy."""
    return shifted_load(hourly_means(meter_series(spark, data_dir)))


def circuit_energy(minutes: DataFrame) -> DataFrame:
    """Per meter and month, the energy of all counted readings, of each sub-metered circuit and of the rest.

    A reading covers the time since the meter's previous one. Meters with very
    many readings are handled hour by hour.
    """
    p = F.col("global_active_power")
    rows = previous_instant(minutes.select("meter_id", "reading_time", "global_active_power", *CIRCUITS), ["meter_id"], "reading_time")
    hours = F.timestamp_diff("MICROSECOND", F.col("previous"), F.col("reading_time")) / 3.6e9
    counted = rows.where(F.col("previous").isNotNull() & (p > MINUTE_POWER_LO) & (p < MINUTE_POWER_HI))
    for circuit in CIRCUITS:
        counted = counted.where(F.col(circuit) >= 0)
    months = counted.withColumn("_hours", hours).groupBy("meter_id", month_of("reading_time").alias("month")).agg(
        F.count("*").alias("readings"),
        F.sum("_hours").alias("hours"),
        F.sum(p * F.col("_hours")).alias("total_kwh"),
        *[(F.sum(c) / 1000).alias(f"sub_{i}_kwh") for i, c in enumerate(CIRCUITS, 1)],
    )
    return months.withColumn("other_kwh", F.col("total_kwh") - F.col("sub_1_kwh") - F.col("sub_2_kwh") - F.col("sub_3_kwh"))


def submeter_energy_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each meter's monthly energy its three sub-metered circuits use, and how much remains."""
    return circuit_energy(merged_minutes_checkpointed(spark, data_dir))


HOURS_CTE = SERIES_CTE + """,
hours AS (SELECT meter_id, date_trunc('hour', ts) AS hour_start, avg(power_kw) AS power_kw FROM series GROUP BY 1, 2)
"""

COMPLETE_HOURS_CTE = HOURS_CTE + """,
spans AS (SELECT meter_id, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM hours GROUP BY meter_id),
joined AS (
  SELECT s.meter_id, s.hour_start, h.power_kw, hour(s.hour_start) AS clock_hour, isodow(s.hour_start) >= 6 AS rest
  FROM spans s LEFT JOIN hours h ON s.meter_id = h.meter_id AND s.hour_start = h.hour_start
),
complete AS (
  SELECT meter_id, hour_start,
         coalesce(power_kw,
                  avg(power_kw) OVER (PARTITION BY meter_id, clock_hour, rest ORDER BY hour_start RANGE BETWEEN INTERVAL 14 DAY PRECEDING AND INTERVAL 14 DAY FOLLOWING),
                  avg(power_kw) OVER (PARTITION BY meter_id, clock_hour), avg(power_kw) OVER (PARTITION BY meter_id)) AS power_kw,
         power_kw IS NOT NULL AS measured
  FROM joined
)
"""

COMPLETE_HOURLY_SERIES_SQL = COMPLETE_HOURS_CTE + """
SELECT * FROM complete
"""

MONTHLY_ENERGY_REPORT_SQL = COMPLETE_HOURS_CTE + """,
months AS (
  SELECT meter_id, CAST(date_trunc('month', hour_start) AS DATE) AS month,
         count(*) FILTER (measured) AS measured_hours, count(*) FILTER (NOT measured) AS estimated_hours,
         coalesce(sum(power_kw) FILTER (measured), 0) AS measured_kwh, coalesce(sum(power_kw) FILTER (NOT measured), 0) AS estimated_kwh,
         sum(power_kw) AS total_kwh, max(power_kw) FILTER (measured) AS peak_kw,
         first(hour_start ORDER BY power_kw DESC, hour_start) FILTER (measured) AS peak_hour, avg(power_kw) AS mean_kw
  FROM complete GROUP BY 1, 2
)
SELECT *, 100 * (mean_kw / lag(mean_kw) OVER (PARTITION BY meter_id ORDER BY month) - 1) AS change_pct FROM months
"""

ESTIMATE_QUALITY_REPORT_SQL = HOURS_CTE + """,
placed AS (
  SELECT *, date_diff('hour', TIMESTAMP '1970-01-01', hour_start) AS n, floor(date_diff('hour', TIMESTAMP '1970-01-01', hour_start) / (17 * gap_hours)) AS gap
  FROM hours, (VALUES (1), (6), (24), (72)) lengths(gap_hours)
),
trials AS (
  SELECT *, hour(hour_start) AS clock_hour, isodow(hour_start) >= 6 AS rest, n - gap * 17 * gap_hours < gap_hours AS left_out,
         CASE WHEN n - gap * 17 * gap_hours >= gap_hours THEN power_kw END AS known
  FROM placed
),
estimated AS (
  SELECT *, coalesce(
      avg(known) OVER (PARTITION BY meter_id, gap_hours, clock_hour, rest ORDER BY hour_start RANGE BETWEEN INTERVAL 14 DAY PRECEDING AND INTERVAL 14 DAY FOLLOWING),
      avg(known) OVER (PARTITION BY meter_id, gap_hours, clock_hour), avg(known) OVER (PARTITION BY meter_id, gap_hours)) - power_kw AS off
  FROM trials
),
gaps AS (
  SELECT meter_id, gap_hours, gap, count(*) AS hours, sum(abs(off)) AS absolute, sum(off) AS off, sum(power_kw) AS kwh
  FROM estimated WHERE left_out AND off IS NOT NULL GROUP BY 1, 2, 3
)
SELECT meter_id, gap_hours, count(*) AS gaps, CAST(sum(hours) AS BIGINT) AS hours, sum(absolute) / sum(hours) AS mae_kw,
       sum(off) / sum(hours) AS bias_kw, 100 * sum(abs(off)) / sum(kwh) AS energy_error_pct
FROM gaps GROUP BY 1, 2
"""

PLAN_LOAD_SHIFT_SQL = HOURS_CTE + """,
days AS (
  SELECT meter_id, CAST(hour_start AS DATE) AS day, greatest(2.5, avg(power_kw)) AS top, list(power_kw ORDER BY power_kw) AS loads
  FROM hours GROUP BY 1, 2 HAVING max(power_kw) > 2.5
),
levels AS (
  SELECT meter_id, day, top,
         list_min([(list_sum([greatest(p - top, 0.0) for p in loads]) + list_sum(loads[1:k])) / k for k in range(1, len(loads) + 1)]) AS level
  FROM days
)
SELECT h.meter_id, h.hour_start, h.power_kw, least(top, greatest(h.power_kw, level)) AS planned_kw,
       least(top, greatest(h.power_kw, level)) - h.power_kw AS shift_kwh
FROM hours h JOIN levels l ON h.meter_id = l.meter_id AND CAST(h.hour_start AS DATE) = l.day
"""

SUBMETER_ENERGY_BREAKDOWN_SQL = TYPED_MINUTES_CTE + """,
timed AS (
  SELECT *, date_diff('microsecond', lag(reading_time) OVER (PARTITION BY meter_id ORDER BY reading_time), reading_time) / 3.6e9 AS h FROM merged
)
SELECT meter_id, CAST(date_trunc('month', reading_time) AS DATE) AS month, count(*) AS readings, sum(h) AS hours,
       sum(global_active_power * h) AS total_kwh, sum(sub_metering_1) / 1000 AS sub_1_kwh, sum(sub_metering_2) / 1000 AS sub_2_kwh,
       sum(sub_metering_3) / 1000 AS sub_3_kwh,
       sum(global_active_power * h) - sum(sub_metering_1 + sub_metering_2 + sub_metering_3) / 1000 AS other_kwh
FROM timed
WHERE h IS NOT NULL AND global_active_power > 0 AND global_active_power < 20
  AND sub_metering_1 >= 0 AND sub_metering_2 >= 0 AND sub_metering_3 >= 0
GROUP BY 1, 2
"""
