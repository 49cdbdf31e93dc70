"""Cleaning a reading feed into ordered per-meter series.

The hourly feed is deduplicated per meter and hour (the latest arrival wins,
then the highest id), filtered to plausible power and numbered per meter. A
meter's hourly series is bounded by the time span of the data, not by the size
of the fleet, so a window partitioned by meter stays a bounded task however
many meters are added. The plan shuffles once, by meter: the deduplication
window and the numbering window share the same partitioning and sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlens.functions.parse import clean_double

DEFAULT_KEYS = ("meter_id",)

# Plausible active power in kW: strictly above LOWER_KW, at most UPPER_KW.
LOWER_KW = 0.0
UPPER_KW = 20.0


def valid_power(power: Column, lo: float = LOWER_KW, hi: float = UPPER_KW, include_hi: bool = True) -> Column:
    """True for a non-null, non-NaN power inside (lo, hi] (or (lo, hi) when ``include_hi`` is false)."""
    upper = power <= hi if include_hi else power < hi
    return power.isNotNull() & ~F.isnan(power) & (power > lo) & upper


def arrival_order(arrival: Column, tiebreak: Column) -> Column:
    """One sortable number for (arrival time, id): microseconds since 1970 then the id.

    A decimal(38, 0) keeps both exactly and, unlike a struct, can be the
    ordering of ``max_by`` inside a hash aggregate (no sort needed).
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", epoch, arrival).cast("decimal(38,0)")
    shifted_id = tiebreak.cast("decimal(38,0)") + F.lit(str(2**63)).cast("decimal(38,0)")
    return micros * F.lit(str(10**20)).cast("decimal(38,0)") + shifted_id


def latest_per_instant(
    readings: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    ts: str = "ts",
    arrival: str = "received_at",
    tiebreak: str = "interval_id",
    method: str = "aggregate",
) -> DataFrame:
    """One row per key and instant: the latest arrival, ties to the highest ``tiebreak``.

    ``aggregate`` (the default) is a hash aggregate with a partial phase before
    the shuffle, so resent copies collapse where they are read however many
    there are of one instant. ``window`` uses a ``lag`` over the per-key order
    instead, saving a shuffle when copies are known to be few.
    """
    if method == "window":
        order = [F.col(ts), F.col(arrival).desc(), F.col(tiebreak).desc()]
        w = Window.partitionBy(*keys).orderBy(*order)
        prev = F.lag(ts).over(w)
        return (
            readings.withColumn("_prev_instant", prev)
            .where(F.col("_prev_instant").isNull() | (F.col("_prev_instant") != F.col(ts)))
            .drop("_prev_instant")
        )
    rank = arrival_order(F.col(arrival), F.col(tiebreak))
    rest = [c for c in readings.columns if c not in (*keys, ts)]
    return readings.withColumn("_rank", rank).groupBy(*keys, ts).agg(
        *[F.max_by(c, "_rank").alias(c) for c in rest]
    )


def row_index(df: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, order: Sequence[str] = ("ts",), name: str = "idx") -> DataFrame:
    """Dense 0-based position of each row inside its key, by ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, (F.row_number().over(w) - 1).cast("long"))


def hourly_series(
    readings: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    lo: float = LOWER_KW,
    hi: float = UPPER_KW,
    include_hi: bool = True,
    extra: Sequence[str] = (),
) -> DataFrame:
    """The cleaned hourly series of each meter: ``keys, ts, power_kw, idx`` (+ ``extra``).

    Deduplicates the feed per meter and ``ts`` (latest ``received_at``, then
    highest ``interval_id``), keeps rows with ``lo < power_kw <= hi`` (NULL
    and NaN dropped) and numbers the kept rows from 0 in ``ts`` order.
    """
    current = latest_per_instant(readings, keys)
    kept = current.where(valid_power(F.col("power_kw"), lo, hi, include_hi))
    indexed = row_index(kept, keys)
    return indexed.select(*keys, "ts", "power_kw", "idx", *extra)


def current_readings(readings: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Latest value per meter and ``ts`` with NaN power as NULL; nothing else is filtered."""
    current = latest_per_instant(readings, keys)
    return current.select(
        *keys,
        "ts",
        "interval_id",
        clean_double(F.col("power_kw")).alias("power_kw"),
        "voltage_v",
        "received_at",
    )


def series_length(df: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, name: str = "n") -> DataFrame:
    """Adds the number of rows of each series to every row."""
    return df.withColumn(name, F.count(F.lit(1)).over(Window.partitionBy(*keys)))


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Rows with no NULL (and no NaN) in ``subset`` (all columns when omitted)."""
    cols = list(subset) if subset else df.columns
    out = df.dropna(subset=cols)
    for name, dtype in df.dtypes:
        if name in cols and dtype in ("double", "float"):
            out = out.where(~F.isnan(F.col(name)))
    return out


def global_row_index(df: DataFrame, order: str, name: str = "idx") -> DataFrame:
    """0-based position of every row in one global order (``order`` unique), without a one-task window.

    Rows are cut into value ranges, ranked inside their range, and shifted by
    the number of rows in the earlier ranges (the running-sum operator).
    """
    from wattlens.operators.running import running_sums

    ones = df.withColumn("_one", F.lit(1).cast("long"))
    counted = running_sums(ones, order, ["_one"], descending=False)
    return counted.withColumn(name, F.col("cum__one") - 1).drop("_one", "cum__one")


def head_rows(df: DataFrame, n: int, keys: Sequence[str] = DEFAULT_KEYS, order: Sequence[str] = ("ts",)) -> DataFrame:
    """The first ``n`` rows of each key in ``order`` (a per-key top-k; each task keeps ``n`` per key)."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).where(F.col("_rank") <= n).drop("_rank")


def tail_rows(df: DataFrame, n: int, keys: Sequence[str] = DEFAULT_KEYS, order: Sequence[str] = ("ts",)) -> DataFrame:
    """The last ``n`` rows of each key in ``order`` (returned unordered; sort by ``order`` to read them)."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order]))
    return df.withColumn("_rank", rank).where(F.col("_rank") <= n).drop("_rank")


def filter_flagged(df: DataFrame, flag: int = 1, column: str = "anomaly") -> DataFrame:
    """Rows whose anomaly flag equals ``flag`` (1 anomalous, 0 normal)."""
    return df.where(F.col(column) == flag)


def sort_by_time(df: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, ts: str = "ts", within_partitions: bool = True) -> DataFrame:
    """Rows ordered by key and time: a per-partition sort before a write, or a global sort."""
    cols = [*keys, ts]
    return df.sortWithinPartitions(*cols) if within_partitions else df.orderBy(*cols)


def assign_time_axis(df: DataFrame, position: str, start: str = "2023-01-01 00:00:00", unit: str = "HOUR", name: str = "ts") -> DataFrame:
    """Give untimed rows the time ``start + position * 1 unit`` (``unit`` HOUR or MINUTE), zone-free."""
    return df.withColumn(name, F.timestamp_add(unit, F.col(position), F.lit(start).cast("timestamp_ntz")))
