"""Evaluating detectors against reviewers' day labels: confusion counts, ROC curve and its area."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlens.operators.running import running_sums
from wattlens.session import checkpoint_dir

# Added to denominators so empty classes give 0 instead of an error.
RATIO_EPS = 1e-9


def majority_day_labels(labels: DataFrame) -> DataFrame:
    """One truth per (meter_id, day): the majority of non-NULL judgments; ties and all-NULL days left out."""
    votes = labels.groupBy("meter_id", "day").agg(
        F.count_if(F.col("is_anomaly") == 1).alias("_yes"),
        F.count_if(F.col("is_anomaly") == 0).alias("_no"),
    )
    return votes.where(F.col("_yes") != F.col("_no")).select(
        "meter_id", "day", (F.col("_yes") > F.col("_no")).cast("int").alias("truth")
    )


def confusion_counts(df: DataFrame, truth: str = "truth", pred: str = "pred") -> DataFrame:
    """One row: tp, fp, fn, tn with precision, recall and F1 (guarded denominators)."""
    t, p = F.col(truth) == 1, F.col(pred) == 1
    counts = df.agg(
        F.count_if(t & p).cast("long").alias("tp"),
        F.count_if(~t & p).cast("long").alias("fp"),
        F.count_if(t & ~p).cast("long").alias("fn"),
        F.count_if(~t & ~p).cast("long").alias("tn"),
    )
    precision = F.col("tp") / (F.col("tp") + F.col("fp") + F.lit(RATIO_EPS))
    recall = F.col("tp") / (F.col("tp") + F.col("fn") + F.lit(RATIO_EPS))
    return (
        counts.withColumn("precision", precision)
        .withColumn("recall", recall)
        .withColumn(
            "f1", 2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall") + F.lit(RATIO_EPS))
        )
    )


def _score_counts(df: DataFrame, truth: str, score: str) -> DataFrame:
    """Positives and negatives per distinct score, checkpointed: the curve and area read it several times."""
    checkpoint_dir(df.sparkSession)
    counts = df.groupBy(F.col(score).alias("threshold")).agg(
        F.count_if(F.col(truth) == 1).cast("long").alias("pos"),
        F.count_if(F.col(truth) == 0).cast("long").alias("neg"),
    )
    return counts.checkpoint()


ROC_SCHEMA = "point int, threshold double, fpr double, tpr double"


def _class_totals(counts: DataFrame) -> tuple[int, int]:
    row = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    return int(row["P"] or 0), int(row["N"] or 0)


def roc_points(df: DataFrame, truth: str = "truth", score: str = "score") -> DataFrame:
    """ROC points: point 0 at (0, 0), then one per distinct score in descending order.

    ``fpr``/``tpr`` are the shares of negatives/positives scoring at least the
    threshold. No rows when either class is empty. The cumulative counts use
    the bucketed running sum, so no step runs the whole curve in one task.
    """
    spark = df.sparkSession
    counts = _score_counts(df, truth, score).withColumn("one", F.lit(1).cast("long"))
    positives, negatives = _class_totals(counts)
    if positives == 0 or negatives == 0:
        return spark.createDataFrame([], ROC_SCHEMA)
    cum = running_sums(counts, "threshold", ["pos", "neg", "one"], descending=True)
    curve = cum.select(
        F.col("cum_one").cast("int").alias("point"),
        F.col("threshold").cast("double").alias("threshold"),
        (F.col("cum_neg") / F.lit(float(negatives))).alias("fpr"),
        (F.col("cum_pos") / F.lit(float(positives))).alias("tpr"),
    )
    origin = spark.createDataFrame([(0, None, 0.0, 0.0)], ROC_SCHEMA)
    return origin.unionByName(curve)


def roc_auc(df: DataFrame, truth: str = "truth", score: str = "score") -> DataFrame:
    """One row: area under the ROC curve (ties count half), positives and negatives.

    Uses the rank form of the trapezoid area: for each distinct score, its
    positives times (negatives scoring lower + half the negatives tied with it).
    """
    spark = df.sparkSession
    counts = _score_counts(df, truth, score)
    positives, negatives = _class_totals(counts)
    schema = "auc double, positives bigint, negatives bigint"
    if positives == 0 or negatives == 0:
        return spark.createDataFrame([(None, positives, negatives)], schema)
    cum = running_sums(counts, "threshold", ["neg"], descending=True)
    below = F.lit(float(negatives)) - F.col("cum_neg")
    area = cum.agg(F.sum(F.col("pos") * (below + F.col("neg") / 2.0)).alias("_s"))
    return area.select(
        (F.col("_s") / F.lit(float(positives) * float(negatives))).alias("auc"),
        F.lit(positives).cast("long").alias("positives"),
        F.lit(negatives).cast("long").alias("negatives"),
    )
