"""Gap filling of long series in bounded chunks.

A forward fill needs the rows of a key in order. For a meter with a very large
share of all rows (a building meter reading many times a minute), one window
per meter would be one huge task. Here each key is cut into chunks (clock
hours by default): rows are filled inside their chunk, each chunk reports its
last and first non-NULL value, a small window over the chunk summaries of each
key carries values across chunks, and a join on (key, chunk) brings the carry
back. The big side keeps its (key, chunk) partitioning, so only the summary
table shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlens.functions.parse import hour_start


def chunked_fill(
    df: DataFrame,
    cols: Sequence[str],
    keys: Sequence[str],
    order: str,
    chunk: Column | None = None,
) -> DataFrame:
    """Forward-fill each of ``cols`` per key in ``order``; leading gaps take the key's first non-NULL value.

    ``order`` must be unique within a key. A column that is NULL for the whole
    key stays NULL. ``chunk`` defaults to the clock hour of ``order``.
    """
    chunk = hour_start(F.col(order)) if chunk is None else chunk
    tagged = df.withColumn("_chunk", chunk)
    ck = [*keys, "_chunk"]
    upto = Window.partitionBy(*ck).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = tagged.select(*df.columns, "_chunk", *[F.last(c, True).over(upto).alias(f"_f_{c}") for c in cols])

    def valued(c: str) -> Column:
        return F.when(F.col(c).isNotNull(), F.col(order))

    # The summary is aggregated from the windowed rows, which are already
    # partitioned by (key, chunk): no second scan and no extra shuffle.
    summary = local.groupBy(*ck).agg(
        *[F.max_by(F.col(f"_f_{c}"), F.col(order)).alias(f"_last_{c}") for c in cols],
        *[F.min_by(F.col(c), valued(c)).alias(f"_first_{c}") for c in cols],
    )
    ordered = Window.partitionBy(*keys).orderBy("_chunk")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carry = summary.select(
        *ck,
        *[F.last(f"_last_{c}", True).over(before).alias(f"_in_{c}") for c in cols],
        *[F.first(f"_first_{c}", True).over(whole).alias(f"_lead_{c}") for c in cols],
    )
    joined = local.join(carry, ck, "left")
    return joined.select(
        *[
            F.coalesce(F.col(f"_f_{c}"), F.col(f"_in_{c}"), F.col(f"_lead_{c}")).alias(c) if c in cols else F.col(c)
            for c in df.columns
        ]
    )


def previous_instant(df: DataFrame, keys: Sequence[str], order: str, name: str = "previous", chunk: Column | None = None) -> DataFrame:
    """Adds the ``order`` value of the row before each row of its key (NULL for the first), chunk by chunk as ``chunked_fill``."""
    chunk = hour_start(F.col(order)) if chunk is None else chunk
    ck = [*keys, "_chunk"]
    local = df.withColumn("_chunk", chunk).withColumn("_inside", F.lag(order).over(Window.partitionBy(*ck).orderBy(order)))
    ends = local.groupBy(*ck).agg(F.max(order).alias("_end"))
    carry = ends.select(*ck, F.lag("_end").over(Window.partitionBy(*keys).orderBy("_chunk")).alias("_before"))
    return local.join(carry, ck, "left").select(*df.columns, F.coalesce("_inside", "_before").alias(name))
