"""One record per meter with everything that its page on a dashboard shows."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlens.functions.rules import load_action
from wattlens.plans.anomalies import meter_anomaly_summary, meter_insights, recent_anomalies
from wattlens.plans.forecasts import recent_forecast
from wattlens.plans.rules import latest_load_decision
from wattlens.sources.sinks import write_json_report

# A sentence for each kind of finding; the value stands where the number format is.
SENTENCES = {
    "ok": "No problems were found.",
    "warning": "The load peaked at %.2f kW.",
    "alert": "The mean load is high at %.2f kW.",
    "critical": "The model finds %.0f readings abnormal.",
    "info": "The load varies widely, with a standard deviation of %.2f kW.",
    "model": "The model's first two components explain %.1f%% of the variance.",
}


def sentence(kind: Column, value: Column) -> Column:
    """A finding as readable text."""
    text = F.lit(None).cast("string")
    for name, form in SENTENCES.items():
        text = F.when(kind == name, F.format_string(form, value) if "%" in form else F.lit(form)).otherwise(text)
    return text


def build_dashboard_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Statistics, anomalies, forecast error, latest load decision with its action, and findings in words, per meter.

    With ``out_dir`` one JSON record per meter is written that also holds the
    points of the recent forecast and the recent anomalies, both in time order.
    """
    stats = meter_anomaly_summary(spark, data_dir).drop("anomaly_pct").withColumnRenamed("n", "readings")
    latest = latest_load_decision(spark, data_dir).withColumnRenamed("ts", "latest_ts").withColumn("action", load_action(F.col("label")))
    forecast = recent_forecast(spark, data_dir)
    said = F.struct("position", sentence(F.col("kind"), F.col("value")).alias("text"))
    findings = meter_insights(spark, data_dir).groupBy("meter_id").agg(F.sort_array(F.collect_list(said))["text"].alias("findings"))
    records = (
        stats.join(latest, "meter_id")
        .join(forecast.groupBy("meter_id").agg(F.max("rmse").alias("forecast_rmse")), "meter_id", "left")
        .join(findings, "meter_id")
        .select("meter_id", "readings", "mean", "max", "min", "sd", "median", "iqr", "anomalies", "latest_ts", "power", "label", "priority", "confidence", "action", "forecast_rmse", "findings")
    )
    if out_dir:
        points = forecast.groupBy("meter_id").agg(F.sort_array(F.collect_list(F.struct("ts", "actual", "predicted"))).alias("recent_forecast"))
        abnormal = recent_anomalies(spark, data_dir).groupBy("meter_id").agg(F.sort_array(F.collect_list(F.struct("ts", "power_kw", "anomaly_score", "severity"))).alias("recent_anomalies"))
        write_json_report(records.join(points, "meter_id", "left").join(abnormal, "meter_id", "left"), os.path.join(out_dir, "dashboard_records"))
    return records
