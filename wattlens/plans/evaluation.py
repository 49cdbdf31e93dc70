"""Evaluation of the z-score detector against reviewers' labels of meter-days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlens.operators.evaluate import confusion_counts, majority_day_labels, roc_auc, roc_points
from wattlens.operators.stats import zscores
from wattlens.plans.common import SERIES_CTE, meter_series
from wattlens.sources.tables import read_table


def day_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Majority label per labelled (meter_id, day); ties and all-unsure days left out."""
    return majority_day_labels(read_table(spark, data_dir, "anomaly_labels"))


def zscore_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled days with the z-score detector's prediction and score.

    ``pred`` is 1 when any reading of the meter that day is flagged; ``score``
    is the day's largest |z| (0 when the day has no readings or no z).
    """
    flagged = zscores(meter_series(spark, data_dir))
    per_day = flagged.groupBy("meter_id", F.to_date("ts").alias("day")).agg(
        F.max(F.col("flag").cast("int")).alias("_pred"), F.max(F.abs(F.col("z"))).alias("_score")
    )
    return day_truth(spark, data_dir).join(per_day, ["meter_id", "day"], "left").select(
        "meter_id",
        "day",
        "truth",
        F.coalesce(F.col("_pred"), F.lit(0)).alias("pred"),
        F.coalesce(F.col("_score"), F.lit(0.0)).alias("score"),
    )


def zscore_day_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, precision, recall and F1 of z-score day flags against the labels."""
    return confusion_counts(zscore_days(spark, data_dir))


def zscore_day_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve of the day's largest |z| as a detector of labelled abnormal days."""
    return roc_points(zscore_days(spark, data_dir))


def zscore_day_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve of the day's largest |z| with the class sizes."""
    return roc_auc(zscore_days(spark, data_dir))


ZSCORE_DAYS_CTE = SERIES_CTE + """,
m AS (SELECT meter_id, avg(power_kw) AS mu, stddev_samp(power_kw) AS sd FROM series GROUP BY meter_id),
z AS (
  SELECT s.meter_id, CAST(s.ts AS DATE) AS day,
         CASE WHEN m.sd IS NOT NULL AND m.sd <> 0 THEN (s.power_kw - m.mu) / m.sd END AS z
  FROM series s JOIN m USING (meter_id)
),
per_day AS (
  SELECT meter_id, day, max(CASE WHEN abs(z) > 3 THEN 1 ELSE 0 END) AS pred, max(abs(z)) AS score
  FROM z GROUP BY 1, 2
),
votes AS (
  SELECT meter_id, day, sum(CASE WHEN is_anomaly = 1 THEN 1 ELSE 0 END) AS yes,
         sum(CASE WHEN is_anomaly = 0 THEN 1 ELSE 0 END) AS no
  FROM anomaly_labels GROUP BY 1, 2
),
days AS (
  SELECT v.meter_id, v.day, CASE WHEN v.yes > v.no THEN 1 ELSE 0 END AS truth,
         coalesce(p.pred, 0) AS pred, coalesce(p.score, 0.0) AS score
  FROM votes v LEFT JOIN per_day p USING (meter_id, day)
  WHERE v.yes <> v.no
)
"""

ZSCORE_DAY_CONFUSION_SQL = ZSCORE_DAYS_CTE + """,
c AS (
  SELECT sum(CASE WHEN truth = 1 AND pred = 1 THEN 1 ELSE 0 END)::BIGINT AS tp,
         sum(CASE WHEN truth = 0 AND pred = 1 THEN 1 ELSE 0 END)::BIGINT AS fp,
         sum(CASE WHEN truth = 1 AND pred = 0 THEN 1 ELSE 0 END)::BIGINT AS fn,
         sum(CASE WHEN truth = 0 AND pred = 0 THEN 1 ELSE 0 END)::BIGINT AS tn
  FROM days
),
pr AS (SELECT *, tp / (tp + fp + 1e-9) AS precision, tp / (tp + fn + 1e-9) AS recall FROM c)
SELECT tp, fp, fn, tn, precision, recall, 2 * precision * recall / (precision + recall + 1e-9) AS f1 FROM pr
"""

ZSCORE_DAY_ROC_SQL = ZSCORE_DAYS_CTE + """,
tot AS (SELECT sum(truth) AS p, count(*) - sum(truth) AS n FROM days),
by_score AS (SELECT score, sum(truth) AS pos, count(*) - sum(truth) AS neg FROM days GROUP BY score),
cum AS (
  SELECT score, row_number() OVER (ORDER BY score DESC) AS point,
         sum(pos) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cp,
         sum(neg) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cn
  FROM by_score
)
SELECT 0 AS point, NULL::DOUBLE AS threshold, 0.0 AS fpr, 0.0 AS tpr FROM tot WHERE p > 0 AND n > 0
UNION ALL
SELECT CAST(point AS INTEGER), score, cn / n, cp / p FROM cum, tot WHERE p > 0 AND n > 0
"""

ZSCORE_DAY_AUC_SQL = "WITH roc AS (" + ZSCORE_DAY_ROC_SQL + "), " + ZSCORE_DAYS_CTE.strip()[len("WITH "):] + """,
tot AS (SELECT sum(truth)::BIGINT AS p, (count(*) - sum(truth))::BIGINT AS n FROM days),
seg AS (SELECT (fpr - lag(fpr) OVER (ORDER BY point)) * (tpr + lag(tpr) OVER (ORDER BY point)) / 2 AS a FROM roc)
SELECT CASE WHEN p > 0 AND n > 0 THEN (SELECT sum(a) FROM seg) END AS auc, coalesce(p, 0) AS positives, coalesce(n, 0) AS negatives
FROM tot
"""
