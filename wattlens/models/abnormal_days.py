"""What an abnormal day looks like, learnt from days that people have judged.

The model is a ridge regression of the judgment on a day's features. It needs
only sums over the judged days, so leaving out one meter's days takes no new
pass: its sums are subtracted. Every meter is scored by such a model of the
other meters' days, and the scores say how well it does on unknown meters.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Of the log-ratios of a day's readings to the meter's usual load at their hour: mean and its size, spread, fall from morning
# to evening and its size, least and greatest; and the day's spread of power relative to its mean.
FEATURES = ["level", "distance", "spread", "fall", "change", "least", "greatest", "variation"]
RIDGE = 0.1


def day_features(series: DataFrame) -> DataFrame:
    """One row per ``meter_id`` and ``day`` of an hourly series: its ``readings`` and features."""
    usual = F.median("power_kw").over(Window.partitionBy("meter_id", F.hour("ts")))
    rows = series.select("meter_id", "ts", "power_kw", F.ln(F.col("power_kw") / usual).alias("_ratio"))
    ratio, late = F.col("_ratio"), F.hour("ts") >= 12
    days = rows.groupBy("meter_id", F.to_date("ts").alias("day")).agg(
        F.count("*").alias("readings"),
        F.avg(ratio).alias("level"),
        F.stddev_pop(ratio).alias("spread"),
        F.coalesce(F.avg(F.when(~late, ratio)) - F.avg(F.when(late, ratio)), F.lit(0.0)).alias("fall"),
        F.min(ratio).alias("least"),
        F.max(ratio).alias("greatest"),
        (F.stddev_pop("power_kw") / F.avg("power_kw")).alias("variation"),
    )
    return days.withColumns({"distance": F.abs("level"), "change": F.abs("fall")}).select("meter_id", "day", "readings", *FEATURES)


def sums_of(judged: DataFrame) -> DataFrame:
    """Per meter the sums that the regression needs: products of all pairs among 1, the features and ``truth``."""
    values = [F.lit(1.0), *map(F.col, FEATURES), F.col("truth").cast("double")]
    return judged.groupBy("meter_id").agg(F.array(*[F.sum(a * b) for i, a in enumerate(values) for b in values[i:]]).alias("sums"))


def weights_from(sums: np.ndarray) -> list[float] | None:
    """Weights of 1 and the features, or None where the judged days are not of both kinds."""
    size = len(FEATURES) + 2
    products = np.zeros((size, size))
    products[np.triu_indices(size)] = sums
    products = products + np.triu(products, 1).T
    days, abnormal = round(products[0, 0]), round(products[0, -1])
    if not 0 < abnormal < days:
        return None
    return np.linalg.solve(products[:-1, :-1] + RIDGE * np.eye(size - 1), products[:-1, -1]).tolist()


def score_of(weights: Column) -> Column:
    """From 0 to 1, higher for a day that looks more abnormal; rounded, as sums depend on their order in the last digits."""
    linear = sum((F.get(weights, F.lit(i + 1)) * F.col(name) for i, name in enumerate(FEATURES)), F.get(weights, F.lit(0)))
    return F.round(1 / (1 + F.exp(-4 * (linear - 0.5))), 9)


def learn(judged: DataFrame) -> tuple[list[float] | None, DataFrame]:
    """The weights from all ``judged`` days (features and ``truth``), and per judged meter the ``weights`` without its own days."""
    sums = sums_of(judged).checkpoint()
    size = len(FEATURES) + 2
    total = sums.agg(*[F.coalesce(F.sum(F.get("sums", F.lit(i))), F.lit(0.0)) for i in range(size * (size + 1) // 2)]).first()
    whole = np.array(total, float)

    def without(own: pd.Series) -> pd.Series:
        return pd.Series([weights_from(whole - np.asarray(s, float)) for s in own], dtype=object)

    return weights_from(whole), sums.select("meter_id", F.pandas_udf(without, "array<double>")("sums").alias("weights"))


def score_days(days: DataFrame, weights: list[float] | None, others: DataFrame) -> DataFrame:
    """Adds ``score`` to days with features: by the meter's row in ``others`` if it has one, else by ``weights``; null without a model."""
    general = F.array(*map(F.lit, weights)) if weights else F.lit(None).cast("array<double>")
    joined = days.join(others.select("meter_id", "weights", F.lit(True).alias("_judged")), "meter_id", "left")
    return joined.withColumn("score", score_of(F.when(F.col("_judged"), F.col("weights")).otherwise(general))).drop("weights", "_judged")
