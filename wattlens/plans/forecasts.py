"""Forecast jobs: trailing-mean predictions, back-tests and residuals per meter."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlens.functions.rules import time_of_day_bucket
from wattlens.operators.blocked import blocked_trailing_mean
from wattlens.operators.forecast import error_metrics, residual_columns, stack_windows
from wattlens.operators.next_day import next_day, next_day_errors
from wattlens.operators.windows import trailing_mean
from wattlens.plans.common import SERIES_CTE, meter_series
from wattlens.sources.sinks import write_table

FORECAST_WINDOWS = (24, 48, 168)
KEYS = ["meter_id"]


def _n():
    return F.count(F.lit(1)).over(Window.partitionBy(*KEYS))


def rolling_forecast_next_hour(spark: SparkSession, data_dir: str, block_rows: int | None = None) -> DataFrame:
    """One-step forecasts: the mean of the previous 24, 48 and 168 rows (current row excluded).

    With ``block_rows`` each meter is numbered chunk by chunk and the trailing
    means run per block of positions with halo rows (same result, no task
    holds a whole meter).
    """
    if block_rows:
        out = meter_series(spark, data_dir, chunked=True)
        for w in FORECAST_WINDOWS:
            out = blocked_trailing_mean(out, KEYS, w, include_current=False, name=f"pred_{w}", block_rows=block_rows)
        return out.select("meter_id", "ts", "power_kw", *[f"pred_{w}" for w in FORECAST_WINDOWS])
    series = meter_series(spark, data_dir)
    preds = [
        trailing_mean(F.col("power_kw"), KEYS, ["ts"], w, include_current=False).alias(f"pred_{w}")
        for w in FORECAST_WINDOWS
    ]
    return series.select("meter_id", "ts", "power_kw", *preds)


def _inclusive_predictions(series: DataFrame) -> DataFrame:
    for w in FORECAST_WINDOWS:
        series = series.withColumn(f"pred_{w}", trailing_mean(F.col("power_kw"), KEYS, ["ts"], w, include_current=True))
    return series


def forecast_residual_tail(spark: SparkSession, data_dir: str, tail: int = 500) -> DataFrame:
    """Signed residuals of the 24-row trailing mean (current row included) over each meter's last ``tail`` rows.

    The tail is picked by position against the meter's row count, which
    reuses the series' sort instead of sorting again in descending order.
    """
    series = meter_series(spark, data_dir)
    pred = trailing_mean(F.col("power_kw"), KEYS, ["ts"], 24, include_current=True)
    framed = series.withColumn("prediction", pred).withColumn("_n", _n())
    kept = framed.where(F.col("idx") >= F.col("_n") - tail)
    return residual_columns(kept, "power_kw", "prediction").select(
        "meter_id", "ts", "power_kw", "prediction", "residual", "sign", "over_forecast"
    )


def backtest_rolling_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, block_rows: int | None = None
) -> DataFrame:
    """RMSE, MAE and MAPE per meter of the 24-, 48- and 168-row trailing means (current row included).

    With ``out_dir`` the per-row predictions and the residual tail are written
    too. With ``block_rows`` the trailing means run per block of positions with
    halo rows (same result, no task holds a whole meter).
    """
    if block_rows:
        preds = meter_series(spark, data_dir, chunked=True)
        for w in FORECAST_WINDOWS:
            preds = blocked_trailing_mean(preds, KEYS, w, include_current=True, name=f"pred_{w}", block_rows=block_rows)
    else:
        preds = _inclusive_predictions(meter_series(spark, data_dir))
    aggs = [F.count(F.lit(1)).alias("n")]
    for w in FORECAST_WINDOWS:
        aggs.extend(error_metrics(F.col("power_kw"), F.col(f"pred_{w}"), suffix=f"_{w}"))
    wide = preds.groupBy(*KEYS).agg(*aggs)
    result = stack_windows(wide, KEYS, FORECAST_WINDOWS, ["rmse", "mae", "mape"]).withColumn(
        "window", F.col("window").cast("int")
    )
    if out_dir:
        write_table(
            preds.select("meter_id", "ts", "power_kw", *[f"pred_{w}" for w in FORECAST_WINDOWS]),
            os.path.join(out_dir, "forecast_predictions"),
        )
        write_table(forecast_residual_tail(spark, data_dir), os.path.join(out_dir, "forecast_residual_tail"))
    return result.select("meter_id", "window", "n", "rmse", "mae", "mape")


def recent_forecast(spark: SparkSession, data_dir: str, w: int = 24, last: int = 200) -> DataFrame:
    """Per meter, the last ``last`` rows with a full ``w``-row trailing mean and the RMSE over them."""
    series = meter_series(spark, data_dir)
    pred = trailing_mean(F.col("power_kw"), KEYS, ["ts"], w, include_current=True)
    framed = series.withColumn("predicted", pred).withColumn("_n", _n())
    kept = framed.where((F.col("idx") >= w - 1) & (F.col("idx") >= F.col("_n") - last))
    err = F.col("power_kw") - F.col("predicted")
    rmse = F.sqrt(F.avg(err * err).over(Window.partitionBy(*KEYS)))
    return kept.select("meter_id", "ts", F.col("power_kw").alias("actual"), "predicted", rmse.alias("rmse"))


def forecast_error_by_bucket(spark: SparkSession, data_dir: str, w: int = 24) -> DataFrame:
    """Back-test errors of the ``w``-row trailing mean per meter and time-of-day bucket.

    Shows at which times of day the simple forecast misses most (for example
    the evening peak). Predictions are those of the back-test (current row
    included, partial windows at the start); errors are grouped by the bucket
    of the predicted reading.
    """
    series = meter_series(spark, data_dir)
    pred = trailing_mean(F.col("power_kw"), KEYS, ["ts"], w, include_current=True)
    framed = series.withColumn("prediction", pred).withColumn("bucket", time_of_day_bucket(F.hour("ts")))
    return framed.groupBy("meter_id", "bucket").agg(
        F.count(F.lit(1)).alias("n"), *error_metrics(F.col("power_kw"), F.col("prediction"))
    )


def forecast_next_day(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each meter's load in the 24 hours after its last reading, beside the mean of its last 24 rows.

    With ``out_dir`` the errors of both over each meter's last known day are written too.
    """
    series = meter_series(spark, data_dir)
    if out_dir:
        write_table(next_day_errors(series), os.path.join(out_dir, "next_day_errors"))
    return next_day(series)


ROLLING_FORECAST_NEXT_HOUR_SQL = SERIES_CTE + """
SELECT meter_id, ts, power_kw,
  avg(power_kw) OVER (PARTITION BY meter_id ORDER BY idx ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS pred_24,
  avg(power_kw) OVER (PARTITION BY meter_id ORDER BY idx ROWS BETWEEN 48 PRECEDING AND 1 PRECEDING) AS pred_48,
  avg(power_kw) OVER (PARTITION BY meter_id ORDER BY idx ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING) AS pred_168
FROM series
"""

FORECAST_RESIDUAL_TAIL_SQL = SERIES_CTE + """,
pred AS (
  SELECT meter_id, ts, power_kw, idx, count(*) OVER (PARTITION BY meter_id) AS n,
         avg(power_kw) OVER (PARTITION BY meter_id ORDER BY idx ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS prediction
  FROM series
)
SELECT meter_id, ts, power_kw, prediction, power_kw - prediction AS residual,
       CAST(sign(power_kw - prediction) AS INTEGER) AS sign, (power_kw - prediction) < 0 AS over_forecast
FROM pred WHERE idx >= n - 500
"""

BACKTEST_ROLLING_FORECAST_SQL = SERIES_CTE + """,
pred AS (
  SELECT meter_id, power_kw,
         avg(power_kw) OVER (PARTITION BY meter_id ORDER BY idx ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS p24,
         avg(power_kw) OVER (PARTITION BY meter_id ORDER BY idx ROWS BETWEEN 47 PRECEDING AND CURRENT ROW) AS p48,
         avg(power_kw) OVER (PARTITION BY meter_id ORDER BY idx ROWS BETWEEN 167 PRECEDING AND CURRENT ROW) AS p168
  FROM series
),
long AS (
  SELECT meter_id, power_kw, 24 AS win, p24 AS p FROM pred UNION ALL
  SELECT meter_id, power_kw, 48, p48 FROM pred UNION ALL
  SELECT meter_id, power_kw, 168, p168 FROM pred
)
SELECT meter_id, CAST(win AS INTEGER) AS "window", count(*) AS n,
       sqrt(avg((power_kw - p) * (power_kw - p))) AS rmse, avg(abs(power_kw - p)) AS mae,
       avg(abs(power_kw - p) / (power_kw + 1e-9)) * 100 AS mape
FROM long GROUP BY meter_id, win
"""

RECENT_FORECAST_SQL = SERIES_CTE + """,
pred AS (
  SELECT meter_id, ts, power_kw, idx, count(*) OVER (PARTITION BY meter_id) AS n,
         avg(power_kw) OVER (PARTITION BY meter_id ORDER BY idx ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS predicted
  FROM series
),
kept AS (SELECT * FROM pred WHERE idx >= 23 AND idx >= n - 200)
SELECT meter_id, ts, power_kw AS actual, predicted,
       sqrt(avg((power_kw - predicted) * (power_kw - predicted)) OVER (PARTITION BY meter_id)) AS rmse
FROM kept
"""

FORECAST_ERROR_BY_BUCKET_SQL = SERIES_CTE + """,
pred AS (
  SELECT meter_id, power_kw,
         CASE WHEN hour(ts) < 6 THEN 'night' WHEN hour(ts) < 9 THEN 'morning'
              WHEN hour(ts) < 12 THEN 'late_morning' WHEN hour(ts) < 14 THEN 'noon'
              WHEN hour(ts) < 18 THEN 'afternoon' WHEN hour(ts) < 21 THEN 'evening' ELSE 'late_evening' END AS bucket,
         avg(power_kw) OVER (PARTITION BY meter_id ORDER BY idx ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS p
  FROM series
)
SELECT meter_id, bucket, count(*) AS n, sqrt(avg((power_kw - p) * (power_kw - p))) AS rmse,
       avg(abs(power_kw - p)) AS mae, avg(abs(power_kw - p) / (power_kw + 1e-9)) * 100 AS mape
FROM pred GROUP BY meter_id, bucket
"""

FORECAST_NEXT_DAY_SQL = SERIES_CTE + """,
ends AS (SELECT *, count(*) OVER m AS n, max(ts) OVER m AS last FROM series WINDOW m AS (PARTITION BY meter_id)),
recent AS (SELECT meter_id, power_kw, hour(ts) AS clock_hour, isodow(ts) >= 6 AS rest FROM ends WHERE last - ts < INTERVAL 28 DAY),
kinds AS (SELECT meter_id, clock_hour, rest, median(power_kw) AS m FROM recent GROUP BY ALL),
clocks AS (SELECT meter_id, clock_hour, median(power_kw) AS m FROM recent GROUP BY ALL),
meters AS (SELECT meter_id, date_trunc('hour', max(last)) AS last, avg(power_kw) AS baseline_kw FROM ends WHERE idx >= n - 24 GROUP BY meter_id),
ahead AS (SELECT meter_id, baseline_kw, CAST(h AS INTEGER) AS horizon, last + h * INTERVAL 1 HOUR AS hour_start FROM meters, range(1, 25) t(h))
SELECT a.meter_id, a.horizon, a.hour_start, a.baseline_kw,
       coalesce(k.m, c.m, (SELECT median(m) FROM clocks WHERE meter_id = a.meter_id)) AS predicted_kw
FROM ahead a
LEFT JOIN kinds k ON k.meter_id = a.meter_id AND k.clock_hour = hour(a.hour_start) AND k.rest = (isodow(a.hour_start) >= 6)
LEFT JOIN clocks c ON c.meter_id = a.meter_id AND c.clock_hour = hour(a.hour_start)
"""
