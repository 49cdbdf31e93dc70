"""Anomaly-model jobs: the serving (13-feature) and offline (14-feature) segment detectors and their reports.

Both detectors score 24-row segments of every meter's cleaned hourly series
with one model fitted over the whole fleet. Within a session a fitted model is
reused by every report that needs it, until the feed's files change;
its inputs live in the shared checkpoint folder, so a lost executor costs a
recomputation of one partition, not a refit.
"""

from __future__ import annotations

import os
import zlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlens.functions.rules import severity
from wattlens.models.detector import COMPONENTS, SEED, SegmentDetector, fit_detector
from wattlens.models.pca import fit_pca
from wattlens.models.scaling import fit_standardizer
from wattlens.operators.evaluate import confusion_counts, majority_day_labels, roc_auc
from wattlens.operators.quantiles import grouped_quantiles
from wattlens.operators.segments import (
    HALVES_FEATURES,
    SLIDING_FEATURES,
    segment_features_halves,
    segment_features_sliding,
)
from wattlens.plans.segments import SEGMENT_FEATURES_SLIDING_SQL, attach_scores, segmented_series
from wattlens.session import checkpoint_dir, scratch_path
from wattlens.sources.sinks import table_version, write_table
from wattlens.sources.tables import read_table

FEATURE_SETS = {"sliding": SLIDING_FEATURES, "halves": HALVES_FEATURES}
SCORE_BINS = 30
REVIEW_SIZE = 20

_FITTED: dict[tuple, tuple] = {}


def segment_features(spark: SparkSession, data_dir: str, kind: str = "sliding") -> DataFrame:
    """Feature table of every segment of every meter, checkpointed for the fitting passes."""
    checkpoint_dir(spark)
    segmented = segmented_series(spark, data_dir)
    if kind == "sliding":
        feats = segment_features_sliding(segmented)
    else:
        feats = segment_features_halves(segmented).drop("start_idx")
    return feats.checkpoint()


def fitted_detector(spark: SparkSession, data_dir: str, kind: str = "sliding") -> tuple[DataFrame, SegmentDetector, DataFrame]:
    """(feature table, fitted detector, scored segments) for ``data_dir``, fitted once per session and version of the feed."""
    version = table_version(spark, f"{data_dir.rstrip('/')}/interval_readings.parquet")
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), kind, version)
    if key not in _FITTED:
        features = segment_features(spark, data_dir, kind)
        model, scored = fit_detector(spark, features, FEATURE_SETS[kind])
        _FITTED[key] = (features, model, scored)
    return _FITTED[key]


def scored_series(spark: SparkSession, data_dir: str, kind: str = "sliding") -> DataFrame:
    """Every cleaned reading with its segment's ``anomaly`` and ``anomaly_score`` (0 and 0.0 outside segments)."""
    _, _, scored = fitted_detector(spark, data_dir, kind)
    return attach_scores(segmented_series(spark, data_dir), scored, flag="anomaly").select(
        "meter_id", "ts", "power_kw", "idx", "segment_id", "scored", "anomaly", "anomaly_score"
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 13 serving features of all segments standardised across the fleet (population sd)."""
    checkpoint_dir(spark)
    features = segment_features_sliding(segmented_series(spark, data_dir)).checkpoint()
    return fit_standardizer(features, SLIDING_FEATURES).transform(features, ["meter_id", "segment_id"])


def _components(spark: SparkSession, data_dir: str):
    _, model, _ = fitted_detector(spark, data_dir, "sliding")
    return model


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised serving features projected on their five principal components."""
    features, model, _ = fitted_detector(spark, data_dir, "sliding")
    return model.project(features)


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loading of each serving feature on each of the five components, with the component's variance."""
    model = _components(spark, data_dir)
    comps = model.components
    rows = [
        (j + 1, name, float(vec[i]), float(comps.eigenvalues[j]))
        for j, vec in enumerate(comps.vectors)
        for i, name in enumerate(comps.features)
    ]
    return spark.createDataFrame(rows, "component int, feature string, loading double, eigenvalue double")


def pca_variance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of variance of each of the five components, running total and whether it reaches 80%."""
    checkpoint_dir(spark)
    features = segment_features_sliding(segmented_series(spark, data_dir)).checkpoint()
    scaled = fit_standardizer(features, SLIDING_FEATURES).transform(features, ["meter_id", "segment_id"])
    comps = fit_pca(scaled, SLIDING_FEATURES, k=COMPONENTS)
    ratios = comps.explained_ratio()
    rows, total = [], 0.0
    for j, r in enumerate(ratios):
        total += r
        rows.append((j + 1, float(r), float(total), bool(total >= 0.8)))
    return spark.createDataFrame(rows, "component int, ratio double, cumulative double, above_80 boolean")


def fit_isolation_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted 100-tree forest of the serving model as a node table (kept for scoring)."""
    _, model, _ = fitted_detector(spark, data_dir, "sliding")
    return spark.createDataFrame(model.forest.nodes)


def isolation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw isolation score of every segment of every meter (lower is more isolated)."""
    _, _, scored = fitted_detector(spark, data_dir, "sliding")
    return scored.select("meter_id", "segment_id", "raw_score")


def _detect(spark: SparkSession, data_dir: str, kind: str, out_dir: str | None) -> DataFrame:
    series = scored_series(spark, data_dir, kind).select(
        "meter_id", "ts", "power_kw", "segment_id", "scored", "anomaly", "anomaly_score"
    )
    if out_dir:
        features, model, _ = fitted_detector(spark, data_dir, kind)
        write_table(features, os.path.join(out_dir, f"segment_features_{kind}"))
        model.save(spark, os.path.join(out_dir, f"detector_{kind}"))
        write_table(series, os.path.join(out_dir, f"scored_series_{kind}"))
        return spark.read.parquet(os.path.join(out_dir, f"scored_series_{kind}"))
    return series


def detect_segment_anomalies(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Serving model: score every reading by its 24-row segment (13 features, PCA, isolation forest)."""
    return _detect(spark, data_dir, "sliding", out_dir)


def detect_anomalies_halves(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Offline model: as the serving model with the 14 half-split features."""
    return _detect(spark, data_dir, "halves", out_dir)


def score_histogram(scores: DataFrame, score: str = "anomaly_score", cls: str = "class_name", bins: int = SCORE_BINS) -> DataFrame:
    """Density histogram per class over its own range; a single-valued class spans value +- 0.5."""
    ranges = scores.groupBy(cls).agg(F.min(score).alias("_lo"), F.max(score).alias("_hi"), F.count(F.lit(1)).alias("_n"))
    lo = F.when(F.col("_hi") == F.col("_lo"), F.col("_lo") - 0.5).otherwise(F.col("_lo"))
    hi = F.when(F.col("_hi") == F.col("_lo"), F.col("_hi") + 0.5).otherwise(F.col("_hi"))
    bounds = ranges.select(cls, lo.alias("lo"), hi.alias("hi"), "_n").withColumn("width", (F.col("hi") - F.col("lo")) / bins)
    binned = scores.join(F.broadcast(bounds), cls).withColumn(
        "bin", F.least(F.lit(bins - 1), F.floor((F.col(score) - F.col("lo")) / F.col("width")).cast("int"))
    )
    counts = binned.groupBy(cls, "bin").agg(F.count(F.lit(1)).alias("count"))
    skeleton = bounds.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    return skeleton.join(counts, [cls, "bin"], "left").select(
        cls,
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + F.col("bin") * F.col("width")).alias("lower"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("width")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        (F.coalesce(F.col("count"), F.lit(0)) / (F.col("_n") * F.col("width"))).alias("density"),
    )


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density histograms (30 bins) of segment scores for flagged and normal segments."""
    _, _, scored = fitted_detector(spark, data_dir, "sliding")
    classes = scored.select(
        F.when(F.col("anomaly") == 1, "flagged").otherwise("normal").alias("class_name"), "anomaly_score"
    )
    # The bounds table has one row per class (two rows), so broadcasting it is safe.
    return score_histogram(classes)


def review_sample(spark: SparkSession, data_dir: str, n: int = REVIEW_SIZE, seed: int = SEED) -> DataFrame:
    """Up to ``n`` flagged segments drawn uniformly without replacement for a person to label.

    The draw orders flagged segments by a seeded hash of their key, so it does
    not depend on partitioning; the limit is a top-k (each task keeps ``n``).
    """
    _, _, scored = fitted_detector(spark, data_dir, "sliding")
    flagged = scored.where(F.col("anomaly") == 1)
    draw = F.xxhash64(F.lit(seed), F.col("meter_id"), F.col("segment_id"))
    picked = flagged.withColumn("_h", draw).orderBy("_h", "meter_id", "segment_id").limit(n)
    starts = segmented_series(spark, data_dir).where(F.col("pos") == 0).select("meter_id", "segment_id", F.col("ts").alias("start_ts"))
    return picked.join(starts, ["meter_id", "segment_id"]).select("meter_id", "segment_id", "start_ts", "anomaly_score")


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row describing the fitted serving model and its anomaly counts."""
    _, model, scored = fitted_detector(spark, data_dir, "sliding")
    seg = scored.agg(F.count(F.lit(1)).alias("n"), F.sum("anomaly").alias("k")).first()
    series = scored_series(spark, data_dir, "sliding")
    return series.agg(
        F.lit(model.forest.trees).cast("int").alias("trees"),
        F.lit(model.forest.sample_size).cast("int").alias("sample_size"),
        F.lit(model.contamination).cast("double").alias("contamination"),
        F.lit(len(model.scaler.features)).cast("int").alias("features"),
        F.lit(model.components.k).cast("int").alias("components"),
        F.lit(int(seg["n"])).cast("long").alias("segments"),
        F.lit(int(seg["k"] or 0)).cast("long").alias("flagged_segments"),
        F.count(F.lit(1)).alias("total_rows"),
        F.sum("anomaly").cast("long").alias("anomalous_rows"),
        (F.sum("anomaly") * 100.0 / F.count(F.lit(1))).alias("anomaly_pct"),
    )


def anomaly_rate_by_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter: readings, anomalous and normal readings, and the anomalous share in percent."""
    series = scored_series(spark, data_dir, "sliding")
    return (
        series.groupBy("meter_id")
        .agg(F.count(F.lit(1)).alias("readings"), F.sum("anomaly").cast("long").alias("anomalous"))
        .withColumn("normal", F.col("readings") - F.col("anomalous"))
        .withColumn("anomaly_pct", F.col("anomalous") * 100.0 / F.col("readings"))
        .select("meter_id", "readings", "anomalous", "normal", "anomaly_pct")
    )


def meter_anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter, the summary statistics of hourly power with the serving model's anomaly count and rate.

    One report for a meter's overview page: n, mean, extremes, sample sd,
    median and interquartile range, plus flagged readings and their share.
    """
    series = scored_series(spark, data_dir, "sliding")
    q = F.percentile(F.col("power_kw"), [0.25, 0.5, 0.75])
    return (
        series.groupBy("meter_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("power_kw").alias("mean"),
            F.max("power_kw").alias("max"),
            F.min("power_kw").alias("min"),
            F.stddev_samp("power_kw").alias("sd"),
            q.alias("_q"),
            F.sum("anomaly").cast("long").alias("anomalies"),
        )
        .select(
            "meter_id", "n", "mean", "max", "min", "sd",
            F.col("_q")[1].alias("median"),
            (F.col("_q")[2] - F.col("_q")[0]).alias("iqr"),
            "anomalies",
            (F.col("anomalies") * 100.0 / F.col("n")).alias("anomaly_pct"),
        )
    )


def recent_anomalies(spark: SparkSession, data_dir: str, last: int = 200) -> DataFrame:
    """Per meter, the latest ``last`` flagged readings with score, position and severity grade."""
    flagged = scored_series(spark, data_dir, "sliding").where(F.col("anomaly") == 1)
    latest = F.row_number().over(Window.partitionBy("meter_id").orderBy(F.col("ts").desc()))
    kept = flagged.withColumn("_r", latest).where(F.col("_r") <= last)
    count = F.count(F.lit(1)).over(Window.partitionBy("meter_id"))
    return kept.select(
        "meter_id",
        "ts",
        "idx",
        "power_kw",
        "anomaly_score",
        severity(F.col("power_kw")).alias("severity"),
        count.cast("long").alias("flagged_count"),
    )


def anomaly_severity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter and severity grade: flagged readings and their largest power."""
    flagged = scored_series(spark, data_dir, "sliding").where(F.col("anomaly") == 1)
    return flagged.groupBy("meter_id", severity(F.col("power_kw")).alias("severity")).agg(
        F.count(F.lit(1)).alias("rows"), F.max("power_kw").alias("max_power")
    )


def flagged_days(series: DataFrame) -> DataFrame:
    """Per meter and day: 1 when any reading that day is flagged, and the day's lowest score."""
    return series.groupBy("meter_id", F.to_date("ts").alias("day")).agg(
        F.max("anomaly").alias("_pred"), F.min(F.when(F.col("scored"), F.col("anomaly_score"))).alias("_low")
    )


def _labelled_days(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    truth = majority_day_labels(read_table(spark, data_dir, "anomaly_labels"))
    days = flagged_days(scored_series(spark, data_dir, kind))
    return truth.join(days, ["meter_id", "day"], "left").select(
        "meter_id",
        "day",
        "truth",
        F.coalesce(F.col("_pred"), F.lit(0)).alias("pred"),
        F.coalesce(-F.col("_low"), F.lit(0.0)).alias("score"),
    )


def forest_day_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the serving model's flagged days against reviewers' day labels."""
    days = _labelled_days(spark, data_dir, "sliding")
    return confusion_counts(days).withColumn("positives", F.col("tp") + F.col("fn")).withColumn(
        "negatives", F.col("fp") + F.col("tn")
    )


def evaluate_anomaly_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and ROC area of both segment detectors against labelled meter-days.

    The day score is the negated lowest segment score of the day (higher is
    more anomalous); days without scored readings score 0.
    """
    out = None
    for kind in ("sliding", "halves"):
        days = _labelled_days(spark, data_dir, kind)
        auc = roc_auc(days).first()["auc"]
        row = confusion_counts(days).select(
            F.lit(kind).alias("model"), "tp", "fp", "fn", "tn", "precision", "recall", "f1",
            F.lit(auc).cast("double").alias("auc"),
        )
        out = row if out is None else out.unionByName(row)
    return out


def flagged_segment_explanations(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Per flagged segment, the ``top`` serving features furthest from the fleet (by |standardised value|).

    Tells a reviewer why a segment was isolated: for example a very low mean
    (a flat day) or a large drop index (a collapse). Features are unpivoted into
    13 rows per flagged segment and ranked inside the segment, ties to the
    earlier feature in model order.
    """
    features, model, scored = fitted_detector(spark, data_dir, "sliding")
    flagged = scored.where(F.col("anomaly") == 1).select("meter_id", "segment_id", "anomaly_score")
    z = model.standardize(features).withColumnsRenamed({c: f"z_{c}" for c in SLIDING_FEATURES})
    rows = features.join(z, ["meter_id", "segment_id"]).join(flagged, ["meter_id", "segment_id"])
    entries = F.array(
        *[
            F.struct(F.lit(i).alias("order"), F.lit(c).alias("feature"), F.col(c).alias("value"), F.col(f"z_{c}").alias("z"))
            for i, c in enumerate(SLIDING_FEATURES)
        ]
    )
    long = rows.select("meter_id", "segment_id", "anomaly_score", F.explode(entries).alias("e")).select(
        "meter_id", "segment_id", "anomaly_score", "e.*"
    )
    rank = F.row_number().over(Window.partitionBy("meter_id", "segment_id").orderBy(F.abs(F.col("z")).desc(), "order"))
    return (
        long.withColumn("rank", rank.cast("int"))
        .where(F.col("rank") <= top)
        .select("meter_id", "segment_id", "anomaly_score", "rank", "feature", "value", "z")
    )


def meter_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered findings per meter: peak, high mean, many anomalies, variability, then the model's variance share."""
    _, model, _ = fitted_detector(spark, data_dir, "sliding")
    model_share = 100.0 * sum(model.components.explained_ratio()[:2])
    series = scored_series(spark, data_dir, "sliding")
    stats = series.groupBy("meter_id").agg(
        F.max("power_kw").alias("peak"),
        F.avg("power_kw").alias("mean"),
        F.stddev_samp("power_kw").alias("sd"),
        F.sum("anomaly").cast("double").alias("anomalies"),
    )
    checks = [
        ("warning", F.col("peak") > 5, F.col("peak")),
        ("alert", F.col("mean") > 2, F.col("mean")),
        ("critical", F.col("anomalies") > 100, F.col("anomalies")),
        ("info", F.coalesce(F.col("sd") > 1.5, F.lit(False)), F.col("sd")),
    ]
    fired = [F.when(cond, F.struct(F.lit(kind).alias("kind"), val.cast("double").alias("value"))) for kind, cond, val in checks]
    any_fired = F.lit(False)
    for _, cond, _ in checks:
        any_fired = any_fired | F.coalesce(cond, F.lit(False))
    ok = F.when(~any_fired, F.struct(F.lit("ok").alias("kind"), F.lit(None).cast("double").alias("value")))
    model = F.struct(F.lit("model").alias("kind"), F.lit(float(model_share)).alias("value"))
    findings = F.array_compact(F.array(ok, *fired, model))
    return stats.select("meter_id", F.posexplode(findings).alias("_p", "_f")).select(
        "meter_id", (F.col("_p") + 1).cast("int").alias("position"), F.col("_f.kind").alias("kind"), F.col("_f.value").alias("value")
    )


def stored_detector(spark: SparkSession, data_dir: str, path: str) -> SegmentDetector:
    """The serving model kept at ``path``; if there is none, one is fitted on ``data_dir`` and kept there."""
    if not SegmentDetector.exists(spark, path):
        _, model, _ = fitted_detector(spark, data_dir, "sliding")
        model.save(spark, path)
    return SegmentDetector.load(spark, path)


def score_drift(scored: DataFrame) -> DataFrame:
    """Per ``month``: segments, those flagged, and the spread of ``anomaly_score``. Quantiles are exact for any number of segments."""
    flagged = F.count_if(F.col("anomaly_score") < 0)
    months = scored.groupBy("month").agg(
        F.count("*").alias("segments"),
        flagged.alias("flagged"),
        (flagged / F.count("*")).alias("flagged_share"),
        F.avg("anomaly_score").alias("mean_score"),
        F.min("anomaly_score").alias("min_score"),
        F.max("anomaly_score").alias("max_score"),
    )
    spread = grouped_quantiles(scored, "month", "anomaly_score", {"q1_score": 0.25, "median_score": 0.5, "q3_score": 0.75})
    return months.join(spread, "month").select("month", "segments", "flagged", "flagged_share", "mean_score", "min_score", "q1_score", "median_score", "q3_score", "max_score")


def segment_score_drift(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """How segment scores under one stored model change from month to month.

    ``model_path`` is a model saved by ``detect_segment_anomalies`` (its folder
    ``detector_sliding``); newer readings are scored without fitting it again.
    Without a path the model is kept in the shared scratch folder, one for each ``data_dir``.
    """
    path = model_path or scratch_path(spark, f"serving-model-{zlib.crc32(data_dir.rstrip('/').encode()):08x}")
    model = stored_detector(spark, data_dir, path)
    rows = segmented_series(spark, data_dir).where(F.col("segment_id").isNotNull())
    starts = rows.where(F.col("pos") == 0).select("meter_id", "segment_id", F.to_date(F.date_trunc("month", F.to_date("ts"))).alias("month"))
    scores = model.score(spark, segment_features_sliding(rows)).select("meter_id", "segment_id", "anomaly_score")
    return score_drift(scores.join(starts, ["meter_id", "segment_id"]).select("month", "anomaly_score").checkpoint())


STANDARDIZE_FEATURES_SQL = "WITH f AS (" + SEGMENT_FEATURES_SLIDING_SQL + """)
SELECT meter_id, segment_id,
""" + ",\n".join(
    f"  CASE WHEN stddev_pop({c}) OVER () = 0 THEN 0.0 ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END AS {c}"
    for c in SLIDING_FEATURES
) + """
FROM f
"""
