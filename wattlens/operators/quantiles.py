"""Exact fleet-wide quantiles without gathering a column in one place.

``percentile`` keeps every value of its group in one task, which is fine per
meter but not for a whole fleet. Here the rows are counted per distinct value,
the counts are summed along the order of values, and only the values at the
wanted ranks reach the caller. The result equals the linearly interpolated
quantile at position ``p*(N-1)``, whatever the number of rows or ties.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlens.operators.running import running_sums


def order_statistics(df: DataFrame, col: str, ranks: list[int]) -> dict[int, float]:
    """Values at 0-based ascending ``ranks`` (ties included) of the non-NULL ``col``."""
    counts = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")).agg(F.count("*").alias("n"))
    summed = running_sums(counts, "value", ["n"], descending=False, prefix="upto_")
    at = F.filter(F.array(*[F.lit(r).cast("long") for r in ranks]), lambda r: (r < F.col("upto_n")) & (r >= F.col("upto_n") - F.col("n")))
    return {r: float(row["value"]) for row in summed.select("value", at.alias("at")).where(F.size("at") > 0).collect() for r in row["at"]}


def exact_quantile(df: DataFrame, col: str, p: float, total: int | None = None) -> float | None:
    """Linearly interpolated quantile of ``col`` at position ``p*(N-1)``; NULL values ignored.

    ``total`` is the number of non-NULL values when the caller already knows it.
    """
    if total is None:
        total = df.where(F.col(col).isNotNull()).count()
    if total == 0:
        return None
    pos = p * (total - 1)
    k = math.floor(pos)
    frac = pos - k
    ranks = [k] + ([k + 1] if frac > 0 and k + 1 < total else [])
    stats = order_statistics(df, col, ranks)
    if len(ranks) == 1:
        return stats[k]
    return stats[k] + frac * (stats[k + 1] - stats[k])


def grouped_quantiles(df: DataFrame, key: str, col: str, shares: dict[str, float]) -> DataFrame:
    """Per ``key`` the exact linearly interpolated quantiles of ``col``, named as in ``shares``, for groups of any size.

    NULL values are ignored; a key with only such has no row.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(key, F.col(col).alias("_value")).agg(F.count("*").alias("_n"))
    summed = running_sums(counts, [key, "_value"], ["_n"], descending=False, prefix="_upto")
    totals = summed.groupBy(key).agg(F.min(F.col("_upto_n") - F.col("_n")).alias("_before"), F.sum("_n").alias("_total")).withColumnRenamed(key, "_key")
    ranked = summed.join(totals, F.col(key).eqNullSafe(F.col("_key"))).withColumn("_end", F.col("_upto_n") - F.col("_before"))

    def at(rank):
        return F.max(F.when((rank < F.col("_end")) & (rank >= F.col("_end") - F.col("_n")), F.col("_value")))

    found = []
    for name, share in shares.items():
        place = F.lit(share) * (F.col("_total") - 1)
        found += [at(F.floor(place)).alias(f"_low_{name}"), at(F.ceil(place)).alias(f"_high_{name}"), F.max(place - F.floor(place)).alias(f"_part_{name}")]
    between = [(F.col(f"_low_{n}") + F.col(f"_part_{n}") * (F.col(f"_high_{n}") - F.col(f"_low_{n}"))).alias(n) for n in shares]
    return ranked.groupBy(key).agg(*found).select(key, *between)
