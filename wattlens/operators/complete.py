"""Hourly series without holes: missing hours estimated from like hours around them, and how good the estimates are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Days before and after a missing hour whose like hours serve as its estimate.
NEAR_DAYS = 14
# Lengths of the stretches left out to measure the estimates, in hours.
GAP_HOURS = (1, 6, 24, 72)
# One hour in so many is left out; this number moves the stretches over all hours of the day and days of the week.
GAP_EVERY = 17


def is_weekend(ts: Column) -> Column:
    return F.weekday(ts) >= 5


def complete_hours(hourly: DataFrame, near_days: int = NEAR_DAYS) -> DataFrame:
    """Every clock hour from a meter's first to its last, with ``measured`` true where ``hourly`` has it.

    ``hourly`` has one row per ``meter_id`` and ``hour_start`` with a
    ``power_kw``. A missing hour takes the mean of the same hour of the day on
    days of its kind (working day or weekend) at most ``near_days`` away, else
    the meter's mean at that hour of the day, else the meter's mean.
    """
    ordered = Window.partitionBy("meter_id").orderBy("hour_start")
    ahead = F.coalesce(F.timestamp_diff("HOUR", F.col("hour_start"), F.lead("hour_start").over(ordered)), F.lit(1))
    rows = hourly.select("meter_id", "hour_start", "power_kw", ahead.alias("_hours")).withColumn("_after", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_hours") - 1)))
    rows = rows.select(
        "meter_id", F.timestamp_add("HOUR", F.col("_after"), F.col("hour_start")).alias("hour_start"), F.when(F.col("_after") == 0, F.col("power_kw")).alias("_power")
    )
    estimate = like_hours_mean("_power", ["meter_id"], near_days)
    return rows.select("meter_id", "hour_start", F.coalesce("_power", estimate).alias("power_kw"), F.col("_power").isNotNull().alias("measured"))


def like_hours_mean(power: str, keys: list[str], near_days: int = NEAR_DAYS) -> Column:
    """Estimate of an hour from the known ``power`` of like hours; see ``complete_hours``."""
    at, rest = F.hour("hour_start"), is_weekend(F.col("hour_start"))
    near = Window.partitionBy(*keys, at, rest).orderBy(F.unix_date(F.to_date("hour_start"))).rangeBetween(-near_days, near_days)
    return F.coalesce(*[F.avg(power).over(w) for w in (near, Window.partitionBy(*keys, at), Window.partitionBy(*keys))])


def estimate_errors(hourly: DataFrame, gap_hours: tuple[int, ...] = GAP_HOURS, near_days: int = NEAR_DAYS) -> DataFrame:
    """Per meter and gap length, how far estimates lie from measured hours that were left out.

    For each length, stretches of that many clock hours are left out all along
    the series and estimated from the rest. ``mae_kw`` and ``bias_kw`` speak of
    single hours, ``energy_error_pct`` of the energy of whole stretches, which
    is what a statement adds up. Lengths that leave out none or all of a
    meter's hours have no row.
    """
    hour = F.timestamp_diff("HOUR", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("hour_start"))
    trials = hourly.select("meter_id", "hour_start", "power_kw", hour.alias("_hour"), F.explode(F.array(*[F.lit(g) for g in gap_hours])).alias("gap_hours"))
    trials = trials.withColumn("_gap", F.floor(F.col("_hour") / (F.col("gap_hours") * GAP_EVERY)))
    trials = trials.withColumn("_left_out", F.col("_hour") - F.col("_gap") * F.col("gap_hours") * GAP_EVERY < F.col("gap_hours"))
    trials = trials.withColumn("_known", F.when(~F.col("_left_out"), F.col("power_kw")))
    trials = trials.withColumn("_estimate", like_hours_mean("_known", ["meter_id", "gap_hours"], near_days)).where(F.col("_left_out") & F.col("_estimate").isNotNull())
    off = F.col("_estimate") - F.col("power_kw")
    gaps = trials.groupBy("meter_id", "gap_hours", "_gap").agg(
        F.count("*").alias("_hours"), F.sum(F.abs(off)).alias("_absolute"), F.sum(off).alias("_off"), F.sum("power_kw").alias("_kwh")
    )
    return gaps.groupBy("meter_id", "gap_hours").agg(
        F.count("*").alias("gaps"),
        F.sum("_hours").alias("hours"),
        (F.sum("_absolute") / F.sum("_hours")).alias("mae_kw"),
        (F.sum("_off") / F.sum("_hours")).alias("bias_kw"),
        (100 * F.sum(F.abs("_off")) / F.sum("_kwh")).alias("energy_error_pct"),
    )
