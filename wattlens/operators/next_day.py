"""Forecast of the next 24 hours from like hours of the recent past."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlens.functions.parse import hour_start
from wattlens.operators.complete import is_weekend

HORIZON = 24
# Days before a meter's last reading that the forecast learns from.
RECENT_DAYS = 28


def next_day(series: DataFrame, recent_days: int = RECENT_DAYS, horizon: int = HORIZON) -> DataFrame:
    """Per meter and hour ahead: the forecast ``predicted_kw`` and ``baseline_kw``, the mean of the last ``horizon`` rows.

    An hour's forecast is the median of the same hour of the day on recent days
    of its kind (working day or weekend), else on all recent days, else the
    median over the hours of the day. Single abnormal days hardly move a median.
    The recent rows shrink to 24 medians per meter before anything is joined.
    """
    whole = Window.partitionBy("meter_id")
    rows = series.withColumns({"_n": F.count("*").over(whole), "_last": F.max("ts").over(whole)})
    recent = F.timestamp_diff("HOUR", F.col("ts"), F.col("_last")) < 24 * recent_days
    tail = F.when(F.col("idx") >= F.col("_n") - horizon, F.col("power_kw"))
    rows = rows.select("meter_id", "ts", "_last", tail.alias("_tail"), F.when(recent, F.col("power_kw")).alias("_power"))
    rest = is_weekend(F.col("ts"))
    clock = rows.where("_power IS NOT NULL OR _tail IS NOT NULL").groupBy("meter_id", F.hour("ts").alias("_at")).agg(
        F.median(F.when(rest, F.col("_power"))).alias("rest"),
        F.median(F.when(~rest, F.col("_power"))).alias("work"),
        F.median("_power").alias("any"),
        F.max("_last").alias("_last"),
        F.sum("_tail").alias("_sum"),
        F.count("_tail").alias("_count"),
    )
    meters = clock.groupBy("meter_id").agg(
        F.map_from_entries(F.collect_list(F.struct("_at", F.struct("rest", "work", "any")))).alias("_clock"),
        F.max("_last").alias("_last"),
        (F.sum("_sum") / F.sum("_count")).alias("baseline_kw"),
        F.median("any").alias("_level"),
    )
    ahead = meters.withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    ahead = ahead.withColumn("hour_start", F.timestamp_add("HOUR", F.col("horizon"), hour_start(F.col("_last"))))
    like = F.try_element_at("_clock", F.hour("hour_start"))
    own = F.when(is_weekend(F.col("hour_start")), like["rest"]).otherwise(like["work"])
    return ahead.select("meter_id", "horizon", "hour_start", "baseline_kw", F.coalesce(own, like["any"], "_level").alias("predicted_kw"))


def next_day_errors(series: DataFrame, least_rows: int = 360, horizon: int = HORIZON) -> DataFrame:
    """Mean absolute error of the forecast and of its baseline per meter, for the last ``horizon`` rows forecast from those before.

    Covers meters with at least ``least_rows`` rows, and the left-out rows that fall in the hours forecast.
    """
    rows = series.withColumn("_n", F.count("*").over(Window.partitionBy("meter_id"))).where(F.col("_n") >= least_rows)
    known, left_out = F.col("idx") < F.col("_n") - horizon, F.col("idx") >= F.col("_n") - horizon
    truth = rows.where(left_out).select("meter_id", hour_start(F.col("ts")).alias("hour_start"), "power_kw")
    both = truth.join(next_day(rows.where(known).drop("_n"), horizon=horizon), ["meter_id", "hour_start"])
    return both.groupBy("meter_id").agg(
        F.count("*").alias("hours"),
        F.avg(F.abs(F.col("power_kw") - F.col("predicted_kw"))).alias("mae"),
        F.avg(F.abs(F.col("power_kw") - F.col("baseline_kw"))).alias("baseline_mae"),
    )
