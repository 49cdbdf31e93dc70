"""Row-counting window operators: trend indices, trailing means, fills, centred means.

All frames are ROWS frames over ``partitionBy(keys).orderBy(order)``; with the
series already partitioned and sorted by meter and time, each operator adds a
Window node to the same stage instead of another shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlens.operators.series import DEFAULT_KEYS

# Offset added to means and to the spread in the trend indices.
TREND_OFFSET = 0.001


def _ordered(keys: Sequence[str], order: Sequence[str]):
    return Window.partitionBy(*keys).orderBy(*order)


def trend_indices_columns(
    value: Column,
    keys: Sequence[str],
    order: Sequence[str],
    w: int,
    eps: float,
) -> tuple[Column, Column]:
    """Drop index D and rise index R at each row, comparing rows i-w..i-1 with i..i+w-1.

    ``spread = s1 + s3 + 2*eps + 0.001``; ``D = a1/(a3 + 0.001)/spread`` and
    ``R = a3/(a1 + 0.001)/spread``, with means ``a`` and population sds ``s``.
    """
    win = _ordered(keys, order)
    before = win.rowsBetween(-w, -1)
    after = win.rowsBetween(0, w - 1)
    a1 = F.avg(value).over(before)
    s1 = F.stddev_pop(value).over(before)
    a3 = F.avg(value).over(after)
    s3 = F.stddev_pop(value).over(after)
    spread = s1 + s3 + F.lit(2 * eps) + F.lit(TREND_OFFSET)
    d = a1 / (a3 + F.lit(TREND_OFFSET)) / spread
    r = a3 / (a1 + F.lit(TREND_OFFSET)) / spread
    return d, r


def sliding_trend(
    series: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    w: int = 24,
    eps: float = 1e-9,
    value: str = "power_kw",
    order: Sequence[str] = ("ts",),
    position: str = "idx",
) -> DataFrame:
    """Per row, D and R for positions ``w <= idx < n - w``; ``n - 2w`` rows per key."""
    d, r = trend_indices_columns(F.col(value), keys, order, w, eps)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    return (
        series.withColumn("d", d)
        .withColumn("r", r)
        .withColumn("_n", n)
        .where((F.col(position) >= w) & (F.col(position) < F.col("_n") - w))
        .drop("_n")
    )


def max_trend(
    series: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    w: int = 7,
    eps: float = 1e-6,
    value: str = "power_kw",
    order: Sequence[str] = ("ts",),
    position: str = "idx",
) -> DataFrame:
    """Largest D and R per key, floored at 0; keys without a qualifying position give 0 and 0."""
    d, r = trend_indices_columns(F.col(value), keys, order, w, eps)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    inside = (F.col(position) >= w) & (F.col(position) < F.col("_n") - w)
    scored = series.withColumn("_n", n).withColumn("_d", F.when(inside, d)).withColumn("_r", F.when(inside, r))
    return scored.groupBy(*keys).agg(
        F.greatest(F.lit(0.0), F.coalesce(F.max("_d"), F.lit(0.0))).alias("max_d"),
        F.greatest(F.lit(0.0), F.coalesce(F.max("_r"), F.lit(0.0))).alias("max_r"),
    )


def trailing_mean(
    value: Column,
    keys: Sequence[str],
    order: Sequence[str],
    w: int,
    include_current: bool = True,
) -> Column:
    """Mean of the previous ``w`` rows (``include_current``: rows idx-w+1..idx), partial at the start."""
    win = _ordered(keys, order)
    frame = win.rowsBetween(1 - w, 0) if include_current else win.rowsBetween(-w, -1)
    return F.avg(value).over(frame)


def forward_fill(df: DataFrame, cols: Sequence[str], keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Each NULL takes the last earlier non-NULL value of its column, without limit."""
    frame = _ordered(keys, order).rowsBetween(Window.unboundedPreceding, 0)
    return df.select(
        *[F.last(c, ignorenulls=True).over(frame).alias(c) if c in cols else F.col(c) for c in df.columns]
    )


def fill_gaps(df: DataFrame, cols: Sequence[str], keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Forward fill, then fill the leading gap from the first non-NULL value of the key.

    After the forward fill only leading NULLs remain, and the next non-NULL value
    of a leading NULL is the key's first non-NULL value, found with one
    whole-partition frame (computed once per partition, not per row).
    """
    ordered = _ordered(keys, order)
    upto = ordered.rowsBetween(Window.unboundedPreceding, 0)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    out = []
    for c in df.columns:
        if c in cols:
            out.append(F.coalesce(F.last(c, True).over(upto), F.first(c, True).over(whole)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def centered_mean(
    series: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    value: str = "power_kw",
    order: Sequence[str] = ("ts",),
    position: str = "idx",
    divisor: int = 200,
) -> DataFrame:
    """Centred moving mean with a per-key window ``w = max(1, n // divisor)``.

    Rows ``idx - (w-1)//2 .. idx + w//2`` must all exist, else the mean is NULL.
    Because ``w`` differs by key, the frame cannot be a literal ROWS frame: the
    mean is the difference of two running sums, looked up by position in the
    array of the key's rows. One pass and linear in rows, for any ``w``.
    """
    running = F.sum(value).over(_ordered(keys, order).rowsBetween(Window.unboundedPreceding, 0))
    rest = [c for c in series.columns if c not in keys]
    row = F.struct(F.col(position).alias("_at"), running.alias("_cum"), *rest)
    rows = series.select(*keys, row.alias("_row")).groupBy(*keys).agg(F.sort_array(F.collect_list("_row")).alias("_rows"))
    n = F.size("_rows")
    w = F.greatest(F.lit(1), F.floor(n / divisor)).cast("int")
    rows = rows.withColumns({"w": w, "_ahead": F.floor(w / 2).cast("int"), "_behind": F.floor((w - 1) / 2).cast("int")})

    def smoothed(r, i):
        upto = F.get("_rows", i + F.col("_ahead"))["_cum"]
        before = F.coalesce(F.get("_rows", i - F.col("_behind") - 1)["_cum"], F.lit(0.0))
        return F.struct(*[r[c].alias(c) for c in rest], F.when(i >= F.col("_behind"), (upto - before) / F.col("w")).alias("smooth"))

    return rows.select(*keys, "w", F.inline(F.transform("_rows", smoothed))).select(*series.columns, "w", "smooth")
