"""Jobs without a SQL form, checked against laws, NumPy/pandas recomputation and each other."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from wattlens.models.detector import SegmentDetector
from wattlens.operators.segments import SLIDING_FEATURES
from wattlens.plans import anomalies, dashboard, distribution, segments, streams
from wattlens.plans.common import meter_series
from wattlens.sources.tables import read_table


@pytest.fixture(scope="module")
def scored(spark, small_dir):
    return anomalies.detect_segment_anomalies(spark, small_dir).toPandas()


@pytest.fixture(scope="module")
def segment_scores(spark, small_dir):
    _, model, seg = anomalies.fitted_detector(spark, small_dir, "sliding")
    return model, seg.toPandas()


def test_detected_series_laws(scored, segment_scores):
    model, seg = segment_scores
    n = len(seg)
    if seg["raw_score"].is_unique:
        assert seg["anomaly"].sum() == math.ceil(0.01 * (n - 1))
    unscored = scored[~scored["scored"]]
    assert (unscored["anomaly"] == 0).all() and (unscored["anomaly_score"] == 0.0).all()
    assert unscored["segment_id"].isna().all()
    per_segment = scored[scored["scored"]].groupby(["meter_id", "segment_id"])
    assert (per_segment["anomaly_score"].nunique() == 1).all() and (per_segment.size() == 24).all()
    assert scored["anomaly"].sum() == 24 * seg["anomaly"].sum()
    assert seg["raw_score"].between(-1, 0).all()


def test_model_summary_and_rates(spark, small_dir, scored, segment_scores):
    _, seg = segment_scores
    row = anomalies.model_summary(spark, small_dir).first()
    assert (row["trees"], row["features"], row["components"], row["contamination"]) == (100, 13, 5, 0.01)
    assert row["sample_size"] == min(256, len(seg)) and row["segments"] == len(seg)
    assert row["anomalous_rows"] == 24 * row["flagged_segments"] == scored["anomaly"].sum()
    assert row["total_rows"] == len(scored)
    assert row["anomaly_pct"] == pytest.approx(100 * row["anomalous_rows"] / row["total_rows"])
    rates = anomalies.anomaly_rate_by_meter(spark, small_dir).toPandas().set_index("meter_id")
    want = scored.groupby("meter_id").agg(readings=("anomaly", "size"), anomalous=("anomaly", "sum"))
    assert (rates["readings"] == want["readings"]).all() and (rates["anomalous"] == want["anomalous"]).all()
    assert (rates["anomalous"] % 24 == 0).all()


def _severity(p):
    return "CRITICAL" if p > 4 else "HIGH" if p > 2 else "MODERATE"


def test_recent_anomalies_and_severity_counts(spark, small_dir, scored):
    flagged = scored[scored["anomaly"] == 1].copy()
    flagged["severity"] = flagged["power_kw"].map(_severity)
    counts = anomalies.anomaly_severity_counts(spark, small_dir).toPandas()
    want = flagged.groupby(["meter_id", "severity"]).agg(rows=("power_kw", "size"), max_power=("power_kw", "max")).reset_index()
    merged = counts.merge(want, on=["meter_id", "severity"], suffixes=("", "_w"))
    assert len(merged) == len(counts) == len(want)
    assert (merged["rows"] == merged["rows_w"]).all() and (merged["max_power"] == merged["max_power_w"]).all()
    recent = anomalies.recent_anomalies(spark, small_dir).toPandas()
    latest = flagged.sort_values("ts").groupby("meter_id").tail(200)
    assert sorted(map(tuple, recent[["meter_id", "ts"]].astype(str).values)) == sorted(map(tuple, latest[["meter_id", "ts"]].astype(str).values))
    assert (recent["flagged_count"] == recent.groupby("meter_id")["ts"].transform("size")).all()


def test_score_distribution_laws(spark, small_dir):
    hist = anomalies.score_distribution(spark, small_dir).toPandas()
    for _, g in hist.groupby("class_name"):
        assert list(g.sort_values("bin")["bin"]) == list(range(30))
        width = (g["upper"] - g["lower"]).iloc[0]
        assert (g["density"] * width).sum() == pytest.approx(1.0)


def test_review_sample_is_flagged_and_partition_free(spark, small_dir, segment_scores):
    _, seg = segment_scores
    sample = anomalies.review_sample(spark, small_dir).toPandas()
    flagged = seg[seg["anomaly"] == 1]
    assert len(sample) == min(20, len(flagged))
    keys = set(map(tuple, flagged[["meter_id", "segment_id"]].values))
    assert set(map(tuple, sample[["meter_id", "segment_id"]].values)) <= keys


def test_pca_jobs_match_numpy(spark, small_dir):
    z = anomalies.standardize_features(spark, small_dir).toPandas().sort_values(["meter_id", "segment_id"])
    x = z[SLIDING_FEATURES].to_numpy()
    values, vectors = np.linalg.eigh(np.cov(x, rowvar=False, bias=True))
    order = np.argsort(values)[::-1]
    comps = []
    for j in order[:5]:
        v = vectors[:, j]
        comps.append(v if v[np.argmax(np.abs(v))] > 0 else -v)
    report = anomalies.pca_variance_report(spark, small_dir).toPandas().sort_values("component")
    ratios = values[order][:5] / values.sum()
    assert report["ratio"].to_numpy() == pytest.approx(ratios, rel=1e-8)
    assert report["cumulative"].to_numpy() == pytest.approx(np.cumsum(ratios), rel=1e-8)
    proj = anomalies.pca_projection(spark, small_dir).toPandas().sort_values(["meter_id", "segment_id"])
    want = x @ np.array(comps).T
    assert proj[[f"pc{j}" for j in range(1, 6)]].to_numpy() == pytest.approx(want, abs=1e-8)
    loads = anomalies.pca_loadings(spark, small_dir).toPandas()
    first = loads[loads["component"] == 1].set_index("feature").loc[SLIDING_FEATURES, "loading"].to_numpy()
    assert first == pytest.approx(comps[0], abs=1e-8)


def test_forest_node_table(spark, small_dir, segment_scores):
    _, seg = segment_scores
    nodes = anomalies.fit_isolation_forest(spark, small_dir).toPandas()
    psi = min(256, len(seg))
    assert nodes["tree"].nunique() == 100
    leaves = nodes[nodes["feature"] < 0]
    assert (leaves.groupby("tree")["size"].sum() == psi).all()
    assert nodes["depth"].max() <= math.ceil(math.log2(psi))


def test_forest_day_confusion_by_pandas(spark, small_dir, scored):
    labels = read_table(spark, small_dir, "anomaly_labels").toPandas()
    votes = labels.groupby(["meter_id", "day"])["is_anomaly"].agg(yes=lambda s: (s == 1).sum(), no=lambda s: (s == 0).sum()).reset_index()
    votes = votes[votes["yes"] != votes["no"]]
    votes["truth"] = (votes["yes"] > votes["no"]).astype(int)
    scored = scored.assign(day=pd.to_datetime(scored["ts"]).dt.date)
    flagged_days = set(map(tuple, scored[scored["anomaly"] == 1][["meter_id", "day"]].values))
    votes["pred"] = [int((m, d) in flagged_days) for m, d in zip(votes["meter_id"], votes["day"])]
    row = anomalies.forest_day_confusion(spark, small_dir).first()
    tp = int(((votes["truth"] == 1) & (votes["pred"] == 1)).sum())
    fn = int(((votes["truth"] == 1) & (votes["pred"] == 0)).sum())
    assert (row["tp"], row["fn"], row["positives"], row["negatives"]) == (tp, fn, int(votes["truth"].sum()), int((votes["truth"] == 0).sum()))
    both = anomalies.evaluate_anomaly_detector(spark, small_dir).toPandas().set_index("model")
    assert both.loc["sliding", "tp"] == tp


def test_meter_insights_by_pandas(spark, small_dir, scored):
    got = anomalies.meter_insights(spark, small_dir).toPandas()
    _, model, _ = anomalies.fitted_detector(spark, small_dir, "sliding")
    share = 100 * sum(model.components.explained_ratio()[:2])
    for meter, g in scored.groupby("meter_id"):
        p = g["power_kw"]
        kinds = [k for k, hit in [("warning", p.max() > 5), ("alert", p.mean() > 2), ("critical", g["anomaly"].sum() > 100), ("info", p.std() > 1.5)] if hit]
        kinds = (kinds or ["ok"]) + ["model"]
        mine = got[got["meter_id"] == meter].sort_values("position")
        assert list(mine["kind"]) == kinds and list(mine["position"]) == list(range(1, len(kinds) + 1))
        assert mine["value"].iloc[-1] == pytest.approx(share)


def test_stream_scoring_equals_batch_scores(spark, small_dir, segment_scores):
    _, seg = segment_scores
    streamed = streams.stream_segment_scoring(spark, small_dir).toPandas()
    a = seg.set_index(["meter_id", "segment_id"])["raw_score"].sort_index()
    b = streamed.set_index(["meter_id", "segment_id"])["raw_score"].sort_index()
    assert list(a.index) == list(b.index)
    assert b.to_numpy() == pytest.approx(a.to_numpy(), abs=1e-12)


def test_approximate_quantiles_within_rank_bounds(spark, small_dir):
    values = np.sort(meter_series(spark, small_dir).select("power_kw").toPandas()["power_kw"].to_numpy())
    n = len(values)
    for row in distribution.approx_fleet_quantiles(spark, small_dir).collect():
        below = np.searchsorted(values, row["value"], side="left") / n
        upto = np.searchsorted(values, row["value"], side="right") / n
        assert row["value"] in values
        assert below <= row["p"] + 0.005 and upto >= row["p"] - 0.005
    scores = segments.swing_scores(segments.segmented_series(spark, small_dir)).toPandas()["score"].sort_values().to_numpy()
    t = segments.approx_contamination_threshold(spark, small_dir).first()
    pos = 0.01 * (len(scores) - 1)
    ranks = np.flatnonzero(scores == t["threshold"])
    assert len(ranks) and np.min(np.abs(ranks - pos)) <= 0.001 * len(scores) + 1
    assert t["flagged"] == int((scores < t["threshold"]).sum()) and t["segments"] == len(scores)


def test_flagged_segment_explanations_by_pandas(spark, small_dir, segment_scores):
    _, seg = segment_scores
    got = anomalies.flagged_segment_explanations(spark, small_dir).toPandas()
    z = anomalies.standardize_features(spark, small_dir).toPandas()
    flagged = seg[seg["anomaly"] == 1][["meter_id", "segment_id"]]
    assert len(got) == 3 * len(flagged)
    for (m, s_id), g in got.groupby(["meter_id", "segment_id"]):
        row = z[(z["meter_id"] == m) & (z["segment_id"] == s_id)].iloc[0]
        order = sorted(SLIDING_FEATURES, key=lambda c: (-abs(row[c]), SLIDING_FEATURES.index(c)))[:3]
        assert list(g.sort_values("rank")["feature"]) == order
        assert g.sort_values("rank")["z"].to_numpy() == pytest.approx([row[c] for c in order], abs=1e-9)


def test_meter_anomaly_summary_combines_stats_and_rates(spark, small_dir):
    got = anomalies.meter_anomaly_summary(spark, small_dir).toPandas().set_index("meter_id").sort_index()
    stats = distribution.meter_stats(spark, small_dir).toPandas().set_index("meter_id").sort_index()
    rates = anomalies.anomaly_rate_by_meter(spark, small_dir).toPandas().set_index("meter_id").sort_index()
    for c in ["n", "mean", "max", "min", "sd", "median", "iqr"]:
        assert got[c].to_numpy() == pytest.approx(stats[c].to_numpy(), rel=1e-12, nan_ok=True)
    assert (got["anomalies"] == rates["anomalous"]).all()
    assert got["anomaly_pct"].to_numpy() == pytest.approx(rates["anomaly_pct"].to_numpy())


def test_score_drift_by_pandas(spark, small_dir, scored, segment_scores):
    _, seg = segment_scores
    got = anomalies.segment_score_drift(spark, small_dir).toPandas().set_index("month").sort_index()
    first = scored[scored["scored"]].groupby(["meter_id", "segment_id"]).agg(ts=("ts", "min"), score=("anomaly_score", "first"))
    months = first.groupby(first["ts"].dt.to_period("M").dt.start_time.dt.date)["score"]
    assert list(got.index) == sorted(months.groups) and got["segments"].sum() == len(seg) and got["flagged"].sum() == seg["anomaly"].sum()
    for name, value in {"mean_score": months.mean(), "min_score": months.min(), "max_score": months.max(), "q1_score": months.quantile(0.25), "median_score": months.median(), "q3_score": months.quantile(0.75)}.items():
        assert got[name].to_numpy() == pytest.approx(value.sort_index().to_numpy(), abs=1e-9)
    assert ((got["flagged"] > 0) == (got["min_score"] < 0)).all()


def test_score_drift_keeps_a_stored_model(spark, small_dir, medium_dir, tmp_path):
    anomalies.detect_segment_anomalies(spark, small_dir, str(tmp_path))
    path = f"{tmp_path}/detector_sliding"
    threshold = SegmentDetector.load(spark, path).threshold
    later = anomalies.segment_score_drift(spark, medium_dir, path)
    assert later.agg(F.sum("segments")).first()[0] > anomalies.segment_score_drift(spark, small_dir, path).agg(F.sum("segments")).first()[0]
    assert SegmentDetector.load(spark, path).threshold == threshold


def test_dashboard_records(spark, small_dir, scored, tmp_path):
    got = dashboard.build_dashboard_records(spark, small_dir, str(tmp_path)).toPandas().set_index("meter_id")
    assert set(got.index) == set(scored["meter_id"])
    assert (got["anomalies"] == scored.groupby("meter_id")["anomaly"].sum()).all()
    insights = anomalies.meter_insights(spark, small_dir).toPandas().sort_values("position").groupby("meter_id")
    forms = {"warning": "{:.2f}", "alert": "{:.2f}", "critical": "{:.0f}", "info": "{:.2f}", "model": "{:.1f}%", "ok": ""}
    for meter, rows in insights:
        texts = got.loc[meter, "findings"]
        assert len(texts) == len(rows)
        assert all(forms[kind].format(value) in text for text, kind, value in zip(texts, rows["kind"], rows["value"]))
    assert got["findings"].map(lambda f: f[-1]).nunique() == 1
    assert set(got["action"]) <= {"shed load now", "reduce load", "none"}
    records = spark.read.json(f"{tmp_path}/dashboard_records").toPandas().set_index("meter_id")
    recent = scored.sort_values("ts").groupby("meter_id")["power_kw"].apply(lambda p: p.tail(min(200, max(0, len(p) - 23))).tolist())
    for meter, points in records["recent_forecast"].items():
        assert [p["actual"] for p in points or []] == recent[meter]
