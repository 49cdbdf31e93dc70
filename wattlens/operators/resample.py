"""Time resampling and calendar profiles: hourly and daily means, weekday pivots, bucket profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlens.functions.parse import hour_start
from wattlens.functions.rules import time_of_day_bucket
from wattlens.operators.series import DEFAULT_KEYS


def calendar_fields(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Adds ``hour``, ``weekday`` (Monday = 0), ``day`` and ``bucket`` (time of day)."""
    return (
        df.withColumn("hour", F.hour(ts).cast("int"))
        .withColumn("weekday", F.weekday(ts).cast("int"))
        .withColumn("day", F.to_date(ts))
        .withColumn("bucket", time_of_day_bucket(F.hour(ts)))
    )


def resample_hourly(
    df: DataFrame,
    cols: Sequence[str],
    keys: Sequence[str] = DEFAULT_KEYS,
    ts: str = "ts",
    drop_incomplete: bool = True,
) -> DataFrame:
    """Mean of each measure per key and clock hour, labelled by the hour's start.

    Hours without rows get no row; with ``drop_incomplete`` an hour whose mean
    of any measure is NULL is dropped. A partial aggregate runs before the
    shuffle, so a meter with very many readings costs one row per hour per task.
    """
    out = df.groupBy(*keys, hour_start(F.col(ts)).alias("hour_start")).agg(*[F.avg(c).alias(c) for c in cols])
    return out.dropna(subset=list(cols)) if drop_incomplete else out


def resample_daily(hourly: DataFrame, value: str, keys: Sequence[str] = DEFAULT_KEYS, hour: str = "hour_start") -> DataFrame:
    """Daily mean of the hourly means (not weighted by readings) and the number of hours."""
    return hourly.groupBy(*keys, F.to_date(hour).alias("day")).agg(
        F.avg(value).alias("daily_mean"), F.count(F.lit(1)).alias("hours")
    )


def weekday_pivot(daily: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, value: str = "daily_mean", day: str = "day") -> DataFrame:
    """ISO week number by weekday (Monday = 0) table of mean daily values, years merged.

    The seven weekday values are fixed in the pivot, so no extra job is run to
    discover them; weeks missing any weekday are dropped.
    """
    tagged = daily.withColumn("week", F.weekofyear(day).cast("int")).withColumn("_wd", F.weekday(day))
    pivot = tagged.groupBy(*keys, "week").pivot("_wd", list(range(7))).agg(F.avg(value))
    named = pivot.select(*keys, "week", *[F.col(str(j)).alias(f"avg_day_{j}") for j in range(7)])
    return named.dropna(subset=[f"avg_day_{j}" for j in range(7)])


def weekday_bucket_profile(df: DataFrame, value: str = "power_kw", keys: Sequence[str] = DEFAULT_KEYS, ts: str = "ts") -> DataFrame:
    """Mean value and row count per key, weekday and time-of-day bucket that occur."""
    return df.groupBy(
        *keys,
        F.weekday(ts).cast("int").alias("weekday"),
        time_of_day_bucket(F.hour(ts)).alias("bucket"),
    ).agg(F.avg(value).alias("avg_power_kw"), F.count(F.lit(1)).alias("readings"))


def weekday_pivot_by_year(daily: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, value: str = "daily_mean", day: str = "day") -> DataFrame:
    """As ``weekday_pivot`` but keeping ISO weeks of different ISO years apart (adds ``year``)."""
    iso_year = F.year(F.date_add(F.col(day), 3 - F.weekday(F.col(day))))
    tagged = daily.withColumn("year", iso_year.cast("int"))
    return weekday_pivot(tagged, [*keys, "year"], value, day)
