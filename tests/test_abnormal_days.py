"""The model of judged days: how well it does on unknown meters, and what has no part in a score."""

import os

import pytest
from pyspark.sql import functions as F

from wattlens.operators.evaluate import roc_auc
from wattlens.plans.inspection import retrain_with_expert_labels


def copy_with(spark, source, target, labels=lambda df: df, readings=lambda df: df):
    for name, change in {"anomaly_labels": labels, "interval_readings": readings}.items():
        change(spark.read.parquet(f"{source}/{name}.parquet")).write.parquet(f"{target}/{name}.parquet")
    return str(target)


def scores(df):
    return {(r.meter_id, r.day): r.score for r in df.collect()}


def test_scores_tell_abnormal_days(spark, data_root, tmp_path):
    days = retrain_with_expert_labels(spark, os.path.join(data_root, "sf0.1"), str(tmp_path))
    judged = days.where("truth IS NOT NULL")
    assert judged.where("truth = 1").count() >= 40
    assert roc_auc(judged).first()["auc"] >= 0.75
    assert days.where("score IS NULL OR score < 0 OR score > 1").count() == 0
    assert spark.read.parquet(f"{tmp_path}/expert_samples").count() == judged.count()
    assert spark.read.parquet(f"{tmp_path}/day_model").count() == 9
    meters = [r.score for r in spark.read.parquet(f"{tmp_path}/meters_by_score").collect()]
    assert len(meters) == days.select("meter_id").distinct().count()


def test_own_labels_and_order_do_not_matter(spark, medium_dir, tmp_path):
    before = scores(retrain_with_expert_labels(spark, medium_dir))
    meter = sorted(before)[0][0]
    turned = F.when(F.col("meter_id") == meter, 1 - F.col("is_anomaly")).otherwise(F.col("is_anomaly"))
    after = scores(retrain_with_expert_labels(spark, copy_with(spark, medium_dir, tmp_path / "turned", labels=lambda df: df.withColumn("is_anomaly", turned.cast("int")))))
    assert {k: v for k, v in before.items() if k[0] == meter} == pytest.approx({k: v for k, v in after.items() if k[0] == meter}, abs=1e-8)
    assert before != after
    mixed = scores(retrain_with_expert_labels(spark, copy_with(spark, medium_dir, tmp_path / "mixed", readings=lambda df: df.repartition(7, "voltage_v"))))
    assert mixed == pytest.approx(before, abs=1e-8)


def test_labels_of_one_kind_give_no_score(spark, small_dir, tmp_path):
    source = copy_with(spark, small_dir, tmp_path / "normal", labels=lambda df: df.withColumn("is_anomaly", F.lit(0)))
    assert set(scores(retrain_with_expert_labels(spark, source)).values()) == {None}
