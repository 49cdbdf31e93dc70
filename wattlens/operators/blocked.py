"""Row-counting windows for series too long for one task.

A window partitioned by key holds a whole series in one task. For a key that
carries a large share of all rows (or one single long series), the series is
cut into blocks of ``block_rows`` consecutive positions. Rows within ``behind``
positions of the start of the next block, or within ``ahead`` positions of the
end of the previous block, are copied into that neighbouring block as a halo.
Every bounded ROWS frame of a block's own rows then lies inside the block
partition, so windows run per (key, block) and the halo copies are dropped
afterwards. Each task holds at most ``block_rows + behind + ahead`` rows.

Positions come from ``chunked_row_index``: rows are ranked inside time chunks
and shifted by the row counts of the earlier chunks of the same key, so no
step holds a whole series either.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlens.operators.windows import TREND_OFFSET


def chunked_row_index(df: DataFrame, keys: Sequence[str], order: str, chunk: Column, name: str = "idx") -> DataFrame:
    """0-based position per key in ``order`` (unique per key), computed chunk by chunk.

    ``chunk`` must be monotone in ``order`` (for example the day of a time).
    """
    tagged = df.withColumn("_chunk", chunk)
    ck = [*keys, "_chunk"]
    sizes = tagged.groupBy(*ck).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*ck, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    rank = F.row_number().over(Window.partitionBy(*ck).orderBy(order)) - 1
    ranked = tagged.withColumn("_rank", rank)
    return ranked.join(offsets, ck).withColumn(name, (F.col("_offset") + F.col("_rank")).cast("long")).drop(
        "_chunk", "_rank", "_offset"
    )


def with_halo(df: DataFrame, position: str, block_rows: int, behind: int, ahead: int) -> DataFrame:
    """Adds ``_block`` and ``_home``; rows near a block edge also appear in the neighbouring block."""
    if behind > block_rows or ahead > block_rows:
        raise ValueError("frames must not reach further than one block")
    block = F.floor(F.col(position) / block_rows).cast("long")
    offset = F.col(position) - block * block_rows
    copies = F.array(
        F.struct(block.alias("b"), F.lit(True).alias("home")),
        F.when(offset >= block_rows - behind, F.struct((block + 1).alias("b"), F.lit(False).alias("home"))),
        F.when((offset < ahead) & (block > 0), F.struct((block - 1).alias("b"), F.lit(False).alias("home"))),
    )
    exploded = df.withColumn("_copy", F.explode(F.array_compact(copies)))
    return exploded.withColumn("_block", F.col("_copy.b")).withColumn("_home", F.col("_copy.home")).drop("_copy")


def blocked_sliding_trend(
    series: DataFrame,
    keys: Sequence[str],
    w: int = 24,
    eps: float = 1e-9,
    value: str = "power_kw",
    position: str = "idx",
    block_rows: int = 100_000,
) -> DataFrame:
    """``windows.sliding_trend`` for arbitrarily long series: per (key, block) windows with halos.

    The series length per key comes from an aggregate joined back, not from a
    whole-key window.
    """
    halo = with_halo(series, position, block_rows, behind=w, ahead=w - 1)
    win = Window.partitionBy(*keys, "_block").orderBy(position)
    before = win.rowsBetween(-w, -1)
    after = win.rowsBetween(0, w - 1)
    x = F.col(value)
    a1, s1 = F.avg(x).over(before), F.stddev_pop(x).over(before)
    a3, s3 = F.avg(x).over(after), F.stddev_pop(x).over(after)
    spread = s1 + s3 + F.lit(2 * eps) + F.lit(TREND_OFFSET)
    framed = (
        halo.withColumn("d", a1 / (a3 + F.lit(TREND_OFFSET)) / spread)
        .withColumn("r", a3 / (a1 + F.lit(TREND_OFFSET)) / spread)
        .where(F.col("_home"))
        .drop("_block", "_home")
    )
    if keys:
        lengths = series.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        joined = framed.join(lengths, list(keys))
    else:
        joined = framed.withColumn("_n", F.lit(series.count()))
    return joined.where((F.col(position) >= w) & (F.col(position) < F.col("_n") - w)).drop("_n")


def blocked_trailing_mean(
    series: DataFrame,
    keys: Sequence[str],
    w: int,
    value: str = "power_kw",
    position: str = "idx",
    include_current: bool = True,
    name: str = "trailing_mean",
    block_rows: int = 100_000,
) -> DataFrame:
    """``windows.trailing_mean`` for arbitrarily long series (partial windows at the start)."""
    halo = with_halo(series, position, block_rows, behind=w, ahead=0)
    win = Window.partitionBy(*keys, "_block").orderBy(position)
    frame = win.rowsBetween(1 - w, 0) if include_current else win.rowsBetween(-w, -1)
    return halo.withColumn(name, F.avg(value).over(frame)).where(F.col("_home")).drop("_block", "_home")
