"""The day from which a meter's load fell and stayed low, and whether it came back."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlens.operators.running import running_sums

# Daily means needed on each side of a change.
LEAST_DAYS = 14
# A drop must take at least this share of the load; the seasons take up to a quarter.
LEAST_DROP = 0.3
# A meter's last days, by which earlier findings are followed up.
LATER_DAYS = 28
DROP = "at int, before_kw double, after_kw double, score double"


def clearest_drop(means: np.ndarray, least_days: int = LEAST_DAYS, least_drop: float = LEAST_DROP) -> tuple[int | None, float | None, float | None, float]:
    """Position of the clearest lasting drop in daily means, the medians before and from it, and its score.

    The change splits the logarithms so that the two sides' means explain most
    of the variance. Days far from the median of their week count as nearly
    that, so single abnormal days neither make nor hide a drop. The score is the
    logarithm of the drop, times the share of the variance it explains.
    """
    many = len(means)
    if many < 2 * least_days:
        return None, None, None, 0.0
    logs = np.log(np.maximum(means, 1e-3))
    usual = pd.Series(logs).rolling(7, center=True, min_periods=1).median().to_numpy()
    logs = np.clip(logs, usual - 0.3, usual + 0.3)
    sums, at = np.cumsum(logs), np.arange(least_days, many - least_days + 1)
    fall = sums[at - 1] / at - (sums[-1] - sums[at - 1]) / (many - at)
    explained = np.where(fall > 0, fall**2 * at * (many - at) / many, 0)
    best = int(at[explained.argmax()])
    before, after = float(np.median(means[:best])), float(np.median(means[best:]))
    if after > (1 - least_drop) * before:
        return None, None, None, 0.0
    return best, before, after, float(np.log(before / max(after, 1e-3)) * explained.max() / max(((logs - logs.mean()) ** 2).sum(), 1e-12))


def drops(means: pd.Series) -> pd.DataFrame:
    found = pd.DataFrame([clearest_drop(np.asarray(m, float)) for m in means], columns=["at", "before_kw", "after_kw", "score"])
    return found.astype({"at": "Int32", "before_kw": "Float64", "after_kw": "Float64"})


def rank_drops(daily: DataFrame) -> DataFrame:
    """Meters by descending score of their clearest lasting drop, ties by ``meter_id``; no change and score 0 without one.

    ``daily`` has one ``daily_mean`` per ``meter_id`` and ``day``; a meter has
    as many as the data has days. The ranks of all meters need no single task.
    """
    meters = daily.groupBy("meter_id").agg(F.sort_array(F.collect_list(F.struct("day", "daily_mean"))).alias("_days"))
    found = meters.withColumn("_drop", F.pandas_udf(drops, DROP)("_days.daily_mean"))

    def where_found(value: Column) -> Column:
        return F.when(F.col("_drop.at").isNotNull(), value)

    found = found.select(
        "meter_id",
        F.size("_days").cast("long").alias("days"),
        where_found(F.get("_days.day", F.col("_drop.at"))).alias("change_day"),
        where_found(F.col("_drop.before_kw")).alias("before_kw"),
        where_found(F.col("_drop.after_kw")).alias("after_kw"),
        F.col("_drop.score").alias("score"),
        (-F.col("_drop.score")).alias("_order"),
        F.lit(1).alias("_one"),
    )
    ranked = running_sums(found, ["_order", "meter_id"], ["_one"], descending=False, prefix="rank")
    return ranked.select(F.col("rank_one").cast("int").alias("rank"), "meter_id", "days", "change_day", "before_kw", "after_kw", "score")


def follow_up(daily: DataFrame, later_days: int = LATER_DAYS) -> DataFrame:
    """Meters with a lasting drop before their last ``later_days`` days, and whether those days are back at the earlier level.

    The load ``returned`` if the median of the later days is nearer to the load
    before the drop than to that after it, and no longer counts as a drop.
    ``last_low_day`` is the last later day below that level, null if none is.
    """
    last = F.max("day").over(Window.partitionBy("meter_id"))
    dated = daily.select("meter_id", "day", "daily_mean", (F.col("day") > F.date_sub(last, later_days)).alias("_later"))
    found = rank_drops(dated.where(~F.col("_later"))).where(F.col("change_day").isNotNull())
    level = F.greatest((1 - LEAST_DROP) * F.col("before_kw"), (F.col("before_kw") + F.col("after_kw")) / 2)
    case = ["rank", "meter_id", "change_day", "before_kw", "after_kw"]
    later = found.select(*case, level.alias("_level")).join(dated.where("_later").drop("_later"), "meter_id")
    cases = later.groupBy(*case, "_level").agg(
        F.count("*").alias("later_days"),
        F.median("daily_mean").alias("later_kw"),
        F.max(F.when(F.col("daily_mean") <= F.col("_level"), F.col("day"))).alias("last_low_day"),
    )
    return cases.select(*case, "later_days", "later_kw", "last_low_day", (F.col("later_kw") > F.col("_level")).alias("returned"))
