"""Trailing-mean forecasts and their error metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlens.operators.series import DEFAULT_KEYS

# Offset that keeps the percentage error finite for near-zero actuals.
MAPE_EPS = 1e-9


def error_metrics(actual: Column, predicted: Column, suffix: str = "") -> list[Column]:
    """RMSE, MAE and MAPE (percent) aggregate expressions of ``actual - predicted``."""
    e = actual - predicted
    return [
        F.sqrt(F.avg(e * e)).alias(f"rmse{suffix}"),
        F.avg(F.abs(e)).alias(f"mae{suffix}"),
        (F.avg(F.abs(e) / (actual + F.lit(MAPE_EPS))) * 100.0).alias(f"mape{suffix}"),
    ]


def residual_columns(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Signed residual ``actual - predicted``, its sign and whether the forecast was too high."""
    res = F.col(actual) - F.col(predicted)
    return (
        df.withColumn("residual", res)
        .withColumn("sign", F.signum(F.col("residual")).cast("int"))
        .withColumn("over_forecast", F.col("residual") < 0)
    )


def stack_windows(df: DataFrame, keys: Sequence[str], windows: Sequence[int], metrics: Sequence[str]) -> DataFrame:
    """Turn per-window metric columns ``{metric}_{w}`` into one row per key and window."""
    entries = F.array(
        *[
            F.struct(F.lit(w).alias("window"), *[F.col(f"{m}_{w}").alias(m) for m in metrics])
            for w in windows
        ]
    )
    return df.select(*keys, "n", F.explode(entries).alias("_e")).select(
        *keys, F.col("_e.window").alias("window"), "n", *[F.col(f"_e.{m}").alias(m) for m in metrics]
    )
