"""Segment jobs: tumbling 24-row segments, their feature sets and contamination flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlens.operators.quantiles import exact_quantile
from wattlens.operators.segments import (
    assign_segments as cut_segments,
    segment_features_halves as halves_features,
    segment_features_sliding as sliding_features,
)
from wattlens.plans.common import SERIES_CTE, meter_series
from wattlens.session import checkpoint_dir

# Share of segments flagged as anomalous.
CONTAMINATION = 0.01


def segmented_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned series with ``segment_id`` and ``pos`` (NULL outside a segment)."""
    return cut_segments(meter_series(spark, data_dir))


def assign_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each meter's hourly series cut into tumbling 24-row segments, unfinished tail dropped."""
    return segmented_series(spark, data_dir).select("meter_id", "ts", "idx", "segment_id", "pos")


def segment_features_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 13 serving features per meter and segment."""
    return sliding_features(segmented_series(spark, data_dir))


def segment_features_halves(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 14 offline features per meter and segment, with the segment's start row."""
    return halves_features(segmented_series(spark, data_dir))


def swing_scores(segmented: DataFrame) -> DataFrame:
    """Stand-in segment score: minus the segment's power swing (a wider swing scores lower)."""
    rows = segmented.where(F.col("segment_id").isNotNull())
    return rows.groupBy("meter_id", "segment_id").agg((-(F.max("power_kw") - F.min("power_kw"))).alias("score"))


def contamination_threshold(scores: DataFrame, contamination: float = CONTAMINATION, score: str = "score") -> float:
    """Exact linearly interpolated ``contamination`` quantile of all segment scores.

    ``scores`` is checkpointed to the shared checkpoint folder by the caller;
    the selection scans it a few times without gathering it in one task.
    """
    return exact_quantile(scores, score, contamination)


def flag_scores(scores: DataFrame, threshold: float, score: str = "score") -> DataFrame:
    """``anomaly_score = score - threshold`` and ``flag = 1`` when it is below 0."""
    rel = F.col(score) - F.lit(threshold)
    return scores.withColumn("anomaly_score", rel).withColumn("flag", F.when(rel < 0, 1).otherwise(0))


def _checkpointed_swing_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_dir(spark)
    return swing_scores(segmented_series(spark, data_dir)).checkpoint()


def flag_by_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag segments whose stand-in score lies below the 1st percentile of all segment scores."""
    scores = _checkpointed_swing_scores(spark, data_dir)
    threshold = contamination_threshold(scores)
    return flag_scores(scores, threshold).select("meter_id", "segment_id", "score", "anomaly_score", "flag")


def approx_contamination_threshold(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 1st-percentile score threshold (rank error at most N / accuracy) with flag counts.

    One pass finds the threshold with ``percentile_approx``, whose state is
    bounded by ``accuracy`` however many segments there are; a second pass
    counts the segments below it.
    """
    scores = swing_scores(segmented_series(spark, data_dir))
    threshold = scores.agg(F.percentile_approx("score", CONTAMINATION, accuracy).alias("t")).first()["t"]
    return scores.agg(
        F.lit(threshold).cast("double").alias("threshold"),
        F.count_if(F.col("score") < F.lit(threshold)).cast("long").alias("flagged"),
        F.count(F.lit(1)).alias("segments"),
    )


def attach_scores(segmented: DataFrame, segment_scores: DataFrame, score: str = "anomaly_score", flag: str = "flag") -> DataFrame:
    """Copy each segment's score and flag onto its rows; rows outside segments get 0, 0.0 and ``scored`` false.

    An equi-join on (meter, segment): both sides are keyed by meter, so
    adaptive execution can keep it a co-partitioned or broadcast join.
    """
    joined = segmented.join(
        segment_scores.select("meter_id", "segment_id", F.col(score).alias("_score"), F.col(flag).alias("_flag")),
        ["meter_id", "segment_id"],
        "left",
    )
    scored = F.col("segment_id").isNotNull()
    return (
        joined.withColumn("scored", scored)
        .withColumn("anomaly", F.when(scored, F.col("_flag")).otherwise(F.lit(0)).cast("int"))
        .withColumn("anomaly_score", F.when(scored, F.col("_score")).otherwise(F.lit(0.0)).cast("double"))
        .drop("_score", "_flag")
    )


def attach_segment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stand-in segment scores and flags copied back onto each hourly reading."""
    segmented = segmented_series(spark, data_dir)
    scores = _checkpointed_swing_scores(spark, data_dir)
    flags = flag_scores(scores, contamination_threshold(scores))
    return attach_scores(segmented, flags).select("meter_id", "ts", "power_kw", "scored", "anomaly", "anomaly_score")


SEGMENTS_CTE = SERIES_CTE + """,
counted AS (SELECT *, count(*) OVER (PARTITION BY meter_id) AS n FROM series),
segmented AS (
  SELECT meter_id, ts, power_kw, idx,
         CASE WHEN 24 * (idx // 24 + 1) < n THEN idx // 24 END AS segment_id,
         CASE WHEN 24 * (idx // 24 + 1) < n THEN CAST(idx - 24 * (idx // 24) AS INTEGER) END AS pos
  FROM counted
)
"""

ASSIGN_SEGMENTS_SQL = SEGMENTS_CTE + """
SELECT meter_id, ts, idx, segment_id, pos FROM segmented
"""

SEGMENT_FEATURES_SLIDING_SQL = SEGMENTS_CTE + """,
framed AS (
  SELECT meter_id, segment_id, pos, power_kw,
    avg(power_kw) OVER w1 AS a1, stddev_pop(power_kw) OVER w1 AS s1,
    avg(power_kw) OVER w3 AS a3, stddev_pop(power_kw) OVER w3 AS s3
  FROM segmented WHERE segment_id IS NOT NULL
  WINDOW w1 AS (PARTITION BY meter_id, segment_id ORDER BY pos ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING),
         w3 AS (PARTITION BY meter_id, segment_id ORDER BY pos ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
)
SELECT meter_id, segment_id, avg(power_kw) AS mean, stddev_pop(power_kw) + 1e-9 AS sd,
  min(power_kw) AS min, max(power_kw) AS max,
  avg(CASE WHEN pos % 7 = 0 THEN power_kw END) AS s0, avg(CASE WHEN pos % 7 = 1 THEN power_kw END) AS s1,
  avg(CASE WHEN pos % 7 = 2 THEN power_kw END) AS s2, avg(CASE WHEN pos % 7 = 3 THEN power_kw END) AS s3,
  avg(CASE WHEN pos % 7 = 4 THEN power_kw END) AS s4, avg(CASE WHEN pos % 7 = 5 THEN power_kw END) AS s5,
  avg(CASE WHEN pos % 7 = 6 THEN power_kw END) AS s6,
  greatest(0.0, coalesce(max(CASE WHEN pos >= 4 AND pos < 20 THEN a1 / (a3 + 0.001) / (s1 + s3 + 2e-6 + 0.001) END), 0.0)) AS max_d,
  greatest(0.0, coalesce(max(CASE WHEN pos >= 4 AND pos < 20 THEN a3 / (a1 + 0.001) / (s1 + s3 + 2e-6 + 0.001) END), 0.0)) AS max_r
FROM framed GROUP BY meter_id, segment_id
"""

SEGMENT_FEATURES_HALVES_SQL = SEGMENTS_CTE + """,
agg AS (
  SELECT meter_id, segment_id, avg(power_kw) AS mean, stddev_pop(power_kw) + 1e-9 AS sd,
    min(power_kw) AS min, max(power_kw) AS max, max(power_kw) - min(power_kw) AS range,
    avg(CASE WHEN pos % 7 = 0 THEN power_kw END) AS s0, avg(CASE WHEN pos % 7 = 1 THEN power_kw END) AS s1,
    avg(CASE WHEN pos % 7 = 2 THEN power_kw END) AS s2, avg(CASE WHEN pos % 7 = 3 THEN power_kw END) AS s3,
    avg(CASE WHEN pos % 7 = 4 THEN power_kw END) AS s4, avg(CASE WHEN pos % 7 = 5 THEN power_kw END) AS s5,
    avg(CASE WHEN pos % 7 = 6 THEN power_kw END) AS s6,
    avg(CASE WHEN pos < 12 THEN power_kw END) AS a1, stddev_pop(CASE WHEN pos < 12 THEN power_kw END) AS sd1,
    avg(CASE WHEN pos >= 12 THEN power_kw END) AS a3, stddev_pop(CASE WHEN pos >= 12 THEN power_kw END) AS sd3
  FROM segmented WHERE segment_id IS NOT NULL GROUP BY meter_id, segment_id
)
SELECT meter_id, segment_id, 24 * segment_id AS start_idx, mean, sd, min, max, range, s0, s1, s2, s3, s4, s5, s6,
  a1 / (a3 + 0.001) / (sd1 + sd3 + 0.001) AS d, a3 / (a1 + 0.001) / (sd1 + sd3 + 0.001) AS r
FROM agg
"""

SWING_SCORES_CTE = SEGMENTS_CTE + """,
scores AS (
  SELECT meter_id, segment_id, -(max(power_kw) - min(power_kw)) AS score
  FROM segmented WHERE segment_id IS NOT NULL GROUP BY meter_id, segment_id
),
thr AS (SELECT quantile_cont(score, 0.01) AS t FROM scores)
"""

FLAG_BY_CONTAMINATION_SQL = SWING_SCORES_CTE + """
SELECT meter_id, segment_id, score, score - t AS anomaly_score, CASE WHEN score - t < 0 THEN 1 ELSE 0 END AS flag
FROM scores, thr
"""

ATTACH_SEGMENT_SCORES_SQL = SWING_SCORES_CTE + """
SELECT s.meter_id, s.ts, s.power_kw, s.segment_id IS NOT NULL AS scored,
       CASE WHEN s.segment_id IS NULL THEN 0 WHEN c.score - thr.t < 0 THEN 1 ELSE 0 END AS anomaly,
       CASE WHEN s.segment_id IS NULL THEN 0.0 ELSE c.score - thr.t END AS anomaly_score
FROM segmented s LEFT JOIN scores c ON s.meter_id = c.meter_id AND s.segment_id = c.segment_id, thr
"""
