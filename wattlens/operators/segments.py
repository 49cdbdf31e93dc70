"""Tumbling 24-row segments of a series and their feature sets.

A segment is a count window: segment ``s`` covers positions ``24s .. 24s+23``
and exists only when ``24(s+1) < n``, so the last 1 to 24 rows of a series are
never scored. Segment windows are partitioned by (key, segment), which the
per-meter partitioning of the series already satisfies: no extra shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlens.operators.series import DEFAULT_KEYS
from wattlens.operators.windows import trend_indices_columns

SEGMENT_ROWS = 24
STRIDE = 7

# Feature names of the serving (sliding-trend) feature set, in model order.
SLIDING_FEATURES = ["mean", "sd", "min", "max", "s0", "s1", "s2", "s3", "s4", "s5", "s6", "max_d", "max_r"]
# Feature names of the offline (half-split) feature set, in model order.
HALVES_FEATURES = ["mean", "sd", "min", "max", "range", "s0", "s1", "s2", "s3", "s4", "s5", "s6", "d", "r"]


def assign_segments(
    series: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    size: int = SEGMENT_ROWS,
    position: str = "idx",
    keep_last: bool = False,
) -> DataFrame:
    """Adds ``segment_id`` and ``pos`` (NULL outside a segment).

    With ``keep_last`` a complete final segment (``24(s+1) == n``) is kept too.
    """
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    seg = F.floor(F.col(position) / size).cast("long")
    end = (seg + 1) * size
    inside = end <= F.col("_n") if keep_last else end < F.col("_n")
    return (
        series.withColumn("_n", n)
        .withColumn("segment_id", F.when(inside, seg))
        .withColumn("pos", F.when(inside, (F.col(position) - seg * size).cast("int")))
        .drop("_n")
    )


def _stride_means(value: str, stride: int = STRIDE) -> list:
    return [F.avg(F.when(F.col("pos") % stride == j, F.col(value))).alias(f"s{j}") for j in range(stride)]


def segment_features_sliding(
    segmented: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    value: str = "power_kw",
    w: int = 4,
    eps: float = 1e-6,
    size: int = SEGMENT_ROWS,
) -> DataFrame:
    """The 13 serving features per segment.

    mean, population sd + 1e-9, min, max, seven stride means (``pos % 7``), and
    the largest drop and rise index inside the segment (w = 4, positions 4 to
    19), floored at 0.
    """
    rows = segmented.where(F.col("segment_id").isNotNull())
    seg_keys = [*keys, "segment_id"]
    d, r = trend_indices_columns(F.col(value), seg_keys, ["pos"], w, eps)
    inside = (F.col("pos") >= w) & (F.col("pos") < size - w)
    trended = rows.withColumn("_d", F.when(inside, d)).withColumn("_r", F.when(inside, r))
    x = F.col(value)
    return trended.groupBy(*seg_keys).agg(
        F.avg(x).alias("mean"),
        (F.stddev_pop(x) + F.lit(1e-9)).alias("sd"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
        *_stride_means(value),
        F.greatest(F.lit(0.0), F.coalesce(F.max("_d"), F.lit(0.0))).alias("max_d"),
        F.greatest(F.lit(0.0), F.coalesce(F.max("_r"), F.lit(0.0))).alias("max_r"),
    )


def segment_features_halves(
    segmented: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    value: str = "power_kw",
    size: int = SEGMENT_ROWS,
) -> DataFrame:
    """The 14 offline features per segment, with ``start_idx``.

    mean, population sd + 1e-9, min, max, range, seven stride means, and one
    drop and rise index from the first half against the second (no epsilon).
    """
    rows = segmented.where(F.col("segment_id").isNotNull())
    x = F.col(value)
    half = size // 2
    first = F.when(F.col("pos") < half, x)
    second = F.when(F.col("pos") >= half, x)
    agg = rows.groupBy(*keys, "segment_id").agg(
        F.avg(x).alias("mean"),
        (F.stddev_pop(x) + F.lit(1e-9)).alias("sd"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
        (F.max(x) - F.min(x)).alias("range"),
        *_stride_means(value),
        F.avg(first).alias("_a1"),
        F.stddev_pop(first).alias("_s1"),
        F.avg(second).alias("_a3"),
        F.stddev_pop(second).alias("_s3"),
    )
    spread = F.col("_s1") + F.col("_s3") + F.lit(0.001)
    return agg.select(
        *keys,
        "segment_id",
        (F.col("segment_id") * size).cast("long").alias("start_idx"),
        *HALVES_FEATURES[:12],
        (F.col("_a1") / (F.col("_a3") + 0.001) / spread).alias("d"),
        (F.col("_a3") / (F.col("_a1") + 0.001) / spread).alias("r"),
    )
