"""Running sums over one global order without a single-task window.

A window with no partition key runs in one task. Here the rows are dealt into
ordered ranges of similar size, each range is summed on its own, and every row
adds the total of the ranges before its own. The ranges are fixed by a
checkpoint, so both passes see the same ones. Exact for any number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlens.session import checkpoint_dir


def running_sums(
    df: DataFrame,
    order: str | Sequence[str],
    cols: Sequence[str],
    descending: bool = True,
    prefix: str = "cum_",
) -> DataFrame:
    """Adds ``cum_<c>``: the sum of ``c`` over all rows up to and including this one in ``order``.

    Rows that tie in ``order`` take some fixed order among themselves. The
    number of ranges is ``spark.sql.shuffle.partitions`` or fewer, which also
    bounds the table of range totals that is broadcast.
    """
    checkpoint_dir(df.sparkSession)
    names = [order] if isinstance(order, str) else list(order)
    keys = [F.col(c).desc() if descending else F.col(c).asc() for c in names]
    ranged = df.repartitionByRange(*keys).withColumn("_range", F.spark_partition_id()).checkpoint()
    totals = ranged.groupBy("_range").agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_range", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in cols])
    inside = Window.partitionBy("_range").orderBy(*keys).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.select("*", *[F.sum(c).over(inside).alias(f"_l_{c}") for c in cols])
    return local.join(F.broadcast(offsets), "_range").select(
        *df.columns, *[(F.col(f"_l_{c}") + F.col(f"_o_{c}")).alias(f"{prefix}{c}") for c in cols]
    )
