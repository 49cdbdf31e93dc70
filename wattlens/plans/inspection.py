"""Jobs that choose meters and days for inspection."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlens.models.abnormal_days import FEATURES, day_features, learn, score_days
from wattlens.operators.lasting_drop import follow_up, rank_drops
from wattlens.plans.common import meter_series
from wattlens.plans.evaluation import day_truth
from wattlens.plans.profiles import daily_means
from wattlens.session import checkpoint_dir
from wattlens.sources.sinks import write_table


def rank_theft_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """All meters, first those whose load fell most clearly and stayed low: the mark of theft or a faulty meter."""
    return rank_drops(daily_means(spark, data_dir))


def drop_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meters whose load had fallen four weeks before their last reading, and whether it has come back since, so that cases can be closed."""
    return follow_up(daily_means(spark, data_dir))


def retrain_with_expert_labels(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every day of every meter with a score of how abnormal it looks, learnt from the days that reviewers have judged.

    A meter's own labels have no part in its scores. With ``out_dir`` the
    judged days with their features, the model's weights (from all of them)
    and the meters by descending score of their worst day are written too.
    """
    checkpoint_dir(spark)
    days = day_features(meter_series(spark, data_dir)).join(day_truth(spark, data_dir).select("meter_id", "day", "truth"), ["meter_id", "day"], "left").checkpoint()
    judged = days.where(F.col("truth").isNotNull())
    weights, others = learn(judged)
    scored = score_days(days, weights, others).select("meter_id", "day", "readings", F.col("truth").cast("int").alias("truth"), "score")
    if out_dir:
        write_table(judged, os.path.join(out_dir, "expert_samples"))
        model = [(name, float(w)) for name, w in zip(["constant", *FEATURES], weights or [])]
        write_table(spark.createDataFrame(model, "feature string, weight double"), os.path.join(out_dir, "day_model"))
        write_table(scored, os.path.join(out_dir, "scored_days"))
        scored = spark.read.parquet(os.path.join(out_dir, "scored_days"))
        meters = scored.groupBy("meter_id").agg(F.max("score").alias("score"), F.max_by("day", "score").alias("worst_day"), F.count("*").alias("days"))
        write_table(meters.orderBy(F.desc("score"), "meter_id"), os.path.join(out_dir, "meters_by_score"))
    return scored
