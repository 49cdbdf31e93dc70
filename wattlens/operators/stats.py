"""Distribution statistics per key: moments, quantiles, z-scores, histograms, box plots, densities.

Exact quantiles use ``percentile`` per key; a key's values are bounded by its
series length (the time span of the data), so each group stays a bounded task.
Fleet-wide quantiles use ``percentile_approx`` or ``operators.quantiles``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlens.operators.series import DEFAULT_KEYS


def summary_stats(df: DataFrame, value: str = "power_kw", keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Count, mean, extremes, sample sd and linearly interpolated quartiles per key."""
    q = F.percentile(F.col(value), [0.25, 0.5, 0.75])
    return (
        df.groupBy(*keys)
        .agg(
            F.count(value).alias("n"),
            F.avg(value).alias("mean"),
            F.max(value).alias("max"),
            F.min(value).alias("min"),
            F.stddev_samp(value).alias("sd"),
            q.alias("_q"),
        )
        .withColumn("q1", F.col("_q")[0])
        .withColumn("median", F.col("_q")[1])
        .withColumn("q3", F.col("_q")[2])
        .drop("_q")
    )


def zscores(df: DataFrame, value: str = "power_kw", keys: Sequence[str] = DEFAULT_KEYS, threshold: float = 3.0) -> DataFrame:
    """Adds ``z`` against the key's own mean and sample sd (NULL when sd is NULL or 0) and ``flag``.

    The moments are whole-partition window aggregates, computed once per key
    on data already partitioned by key (no join, no extra shuffle).
    """
    whole = Window.partitionBy(*keys)
    mean = F.avg(value).over(whole)
    sd = F.stddev_samp(value).over(whole)
    z = F.when(sd.isNotNull() & (sd != 0), (F.col(value) - mean) / sd)
    return df.withColumn("z", z).withColumn("flag", F.coalesce(F.abs(F.col("z")) > threshold, F.lit(False)))


def histogram(df: DataFrame, value: str = "power_kw", keys: Sequence[str] = DEFAULT_KEYS, bins: int = 60) -> DataFrame:
    """Equal-width histogram per key from its minimum to maximum, empty bins included.

    The maximum falls in the last bin. A key whose values are all equal gets a
    single bin 0 with ``lower = upper``. Counting is a partial aggregate per
    (key, bin); the bin skeleton has ``bins`` rows per key.
    """
    whole = Window.partitionBy(*keys)
    tagged = (
        df.withColumn("_lo", F.min(value).over(whole))
        .withColumn("_hi", F.max(value).over(whole))
        .withColumn("_width", (F.col("_hi") - F.col("_lo")) / bins)
        .withColumn(
            "bin",
            F.when(F.col("_hi") == F.col("_lo"), F.lit(0)).otherwise(
                F.least(F.lit(bins - 1), F.floor((F.col(value) - F.col("_lo")) / F.col("_width")).cast("int"))
            ),
        )
    )
    counts = tagged.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("count"))
    ranges = df.groupBy(*keys).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    skeleton = ranges.withColumn(
        "bin",
        F.explode(F.when(F.col("_hi") == F.col("_lo"), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.lit(bins - 1)))),
    )
    width = (F.col("_hi") - F.col("_lo")) / bins
    return (
        skeleton.join(counts, [*keys, "bin"], "left")
        .select(
            *keys,
            F.col("bin").cast("int").alias("bin"),
            (F.col("_lo") + F.col("bin") * width).alias("lower"),
            (F.col("_lo") + (F.col("bin") + 1) * width).alias("upper"),
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        )
    )


def boxplot_stats(df: DataFrame, value: str = "power_kw", keys: Sequence[str] = DEFAULT_KEYS, coef: float = 1.5) -> DataFrame:
    """Tukey hinges, median, whiskers and outlier count per key.

    Order statistics come from one sort of each key's values (within the key's
    partition); hinges are picked by rank, whiskers and outliers by a final
    conditional aggregate.
    """
    whole = Window.partitionBy(*keys)
    ranked = df.withColumn("_rk", F.row_number().over(Window.partitionBy(*keys).orderBy(value))).withColumn(
        "_n", F.count(F.lit(1)).over(whole)
    )
    h = F.floor((F.col("_n") + 3) / 2) / 2
    fh, ch = F.floor(h), F.ceil(h)
    m_lo, m_hi = F.floor((F.col("_n") + 1) / 2), F.ceil((F.col("_n") + 1) / 2)

    def at(rank: Column) -> Column:
        return F.max(F.when(F.col("_rk") == rank, F.col(value))).over(whole)

    framed = (
        ranked.withColumn("lower_hinge", (at(fh) + at(ch)) / 2)
        .withColumn("upper_hinge", (at(F.col("_n") + 1 - fh) + at(F.col("_n") + 1 - ch)) / 2)
        .withColumn("median", (at(m_lo) + at(m_hi)) / 2)
    )
    step = coef * (F.col("upper_hinge") - F.col("lower_hinge"))
    lo_fence = F.col("lower_hinge") - step
    hi_fence = F.col("upper_hinge") + step
    x = F.col(value)
    return framed.groupBy(*keys).agg(
        F.first("lower_hinge").alias("lower_hinge"),
        F.first("median").alias("median"),
        F.first("upper_hinge").alias("upper_hinge"),
        F.min(F.when(x >= lo_fence, x)).alias("low_whisker"),
        F.max(F.when(x <= hi_fence, x)).alias("high_whisker"),
        F.count_if((x < lo_fence) | (x > hi_fence)).cast("long").alias("outliers"),
    )


def _density_on_grid(keys: Sequence[str], points: int):
    def density(pdf: pd.DataFrame) -> pd.DataFrame:
        first = pdf.iloc[0]
        v = pdf["_v"].to_numpy(dtype=float)
        c = pdf["_c"].to_numpy(dtype=float)
        n, h, lo, hi = float(first["_n"]), float(first["_h"]), float(first["_lo"]), float(first["_hi"])
        j = np.arange(points, dtype=float)
        x = lo + (j * (hi - lo)) / (points - 1)
        out = np.empty(points)
        step = max(1, 4_000_000 // max(len(v), 1))
        for start in range(0, points, step):
            u = (x[start : start + step, None] - v[None, :]) / h
            out[start : start + step] = (np.exp(-(u * u) / 2.0) * c[None, :]).sum(axis=1)
        frame = pd.DataFrame({"j": np.arange(points, dtype=np.int32), "x": x, "density": out / (n * h * math.sqrt(2 * math.pi))})
        for k in reversed(keys):
            frame.insert(0, k, first[k])
        return frame

    return density


def kernel_density(
    df: DataFrame,
    value: str = "power_kw",
    keys: Sequence[str] = DEFAULT_KEYS,
    order: str = "ts",
    points: int = 512,
) -> DataFrame:
    """Gaussian kernel density per key on ``points`` even grid points from min to max.

    Bandwidth ``0.9 * min(sd, iqr/1.34) * n^-0.2`` (sample sd, interpolated
    quartiles); when that minimum is 0 the first non-zero of sd, |first value|
    and 1 stands in. The bandwidth and range come from Spark aggregates; the
    sum over the key's distinct values (weighted by their counts) is exact and
    runs as one vectorised NumPy evaluation per key in ``applyInPandas``. A
    key's distinct values are bounded by its series length, and grid chunks
    bound the memory of one evaluation. Keys with one row or a zero range give
    no rows.
    """
    distinct = df.groupBy(*keys, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    q = F.percentile(F.col(value), [0.25, 0.75])
    moments = df.groupBy(*keys).agg(
        F.count(value).alias("_n"),
        F.stddev_samp(value).alias("_sd"),
        q.alias("_q"),
        F.min(value).alias("_lo"),
        F.max(value).alias("_hi"),
        F.min_by(F.col(value), F.col(order)).alias("_first"),
    )
    spread = F.least(F.col("_sd"), (F.col("_q")[1] - F.col("_q")[0]) / 1.34)
    fallback = (
        F.when(F.col("_sd") != 0, F.col("_sd")).when(F.abs(F.col("_first")) != 0, F.abs(F.col("_first"))).otherwise(F.lit(1.0))
    )
    base = F.when(spread != 0, spread).otherwise(fallback)
    bandwidth = 0.9 * base * F.pow(F.col("_n").cast("double"), F.lit(-0.2))
    params = moments.where((F.col("_n") >= 2) & (F.col("_hi") > F.col("_lo"))).select(
        *keys, "_n", bandwidth.alias("_h"), "_lo", "_hi"
    )
    support = distinct.join(params, list(keys))
    key_types = ", ".join(f"{k} {t}" for k, t in df.select(*keys).dtypes)
    schema = f"{key_types}, j int, x double, density double"
    return support.groupBy(*keys).applyInPandas(_density_on_grid(list(keys), points), schema)


def downsample_even(series: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, k: int = 5000, position: str = "idx") -> DataFrame:
    """At most ``k`` evenly spaced rows per key: positions ``floor(j*(n-1)/(k'-1))``, ``k' = min(k, n)``.

    A row is kept when the smallest ``j`` reaching its position maps back onto
    it, so the selection is a filter with integer arithmetic and no join.
    """
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    kk = F.least(F.lit(k), F.col("_n")).cast("long")
    i = F.col(position).cast("long")
    j = F.floor((i * (kk - 1) + (F.col("_n") - 2)) / F.greatest(F.col("_n") - 1, F.lit(1)))
    hits = F.floor(j * (F.col("_n") - 1) / F.greatest(kk - 1, F.lit(1))) == i
    keep = F.when(kk == 1, i == 0).otherwise(hits)
    return series.withColumn("_n", n.cast("long")).where(keep).drop("_n")


def label_mix(df: DataFrame, label: Column, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Rows per key and label that occur, and their share of the key's rows."""
    counts = df.groupBy(*keys, label.alias("label")).agg(F.count(F.lit(1)).alias("readings"))
    total = F.sum("readings").over(Window.partitionBy(*keys))
    return counts.withColumn("share", F.col("readings") / total)
