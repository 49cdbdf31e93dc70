"""Small worked cases of the series operators (values follow from the formulas)."""

from datetime import date, datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import col_list, one, series_frame
from wattlens.functions.rules import load_confidence, load_label, severity, time_of_day_bucket
from wattlens.operators import stats
from wattlens.operators.evaluate import confusion_counts, roc_auc, roc_points
from wattlens.operators.forecast import error_metrics
from wattlens.operators.segments import assign_segments, segment_features_halves, segment_features_sliding
from wattlens.operators.series import hourly_series
from wattlens.operators.windows import centered_mean, max_trend, sliding_trend, trailing_mean

STEP_DOWN = [2, 2, 2, 2, 1, 1, 1, 1, 1]


def test_sliding_trend_step_down(spark):
    out = sliding_trend(series_frame(spark, STEP_DOWN), w=4, eps=1e-9).collect()
    assert [r["idx"] for r in out] == [4]
    assert out[0]["d"] == pytest.approx(1997.998002, rel=1e-9)
    assert out[0]["r"] == pytest.approx(499.749125, rel=1e-8)


def test_max_trend_step_down_and_short_series(spark):
    row = one(max_trend(series_frame(spark, STEP_DOWN), w=4, eps=1e-6))
    assert row["max_d"] == pytest.approx(1994.013970, rel=1e-8)
    assert row["max_r"] == pytest.approx(498.752620, rel=1e-8)
    short = one(max_trend(series_frame(spark, [3, 1, 4, 1, 5, 9, 2, 6]), w=4, eps=1e-6))
    assert (short["max_d"], short["max_r"]) == (0.0, 0.0)
    assert sliding_trend(series_frame(spark, [3, 1, 4, 1, 5, 9, 2, 6]), w=4).count() == 0


@pytest.mark.parametrize("n,segments", [(24, 0), (25, 1), (48, 1), (49, 2), (34589, 1441)])
def test_segment_counts(spark, n, segments):
    seg = assign_segments(series_frame(spark, [1.0] * n))
    assert seg.where(F.col("segment_id").isNotNull()).select("segment_id").distinct().count() == segments


def test_segment_features_on_ramp(spark):
    ramp = assign_segments(series_frame(spark, list(range(1, 26))))
    sliding = one(segment_features_sliding(ramp))
    assert sliding["mean"] == pytest.approx(12.5)
    assert sliding["sd"] == pytest.approx(6.922187, rel=1e-6)
    assert (sliding["min"], sliding["max"]) == (1.0, 24.0)
    stride = [sliding[f"s{j}"] for j in range(7)]
    assert stride == pytest.approx([11.5, 12.5, 13.5, 11, 12, 13, 14])
    assert sliding["max_d"] == pytest.approx(0.363831, rel=1e-5)
    assert sliding["max_r"] == pytest.approx(1.161770, rel=1e-5)
    halves = one(segment_features_halves(ramp))
    assert halves["range"] == 23.0
    assert halves["start_idx"] == 0
    assert halves["d"] == pytest.approx(0.050880, rel=1e-4)
    assert halves["r"] == pytest.approx(0.412118, rel=1e-5)


def test_trailing_mean_and_metrics(spark):
    s = series_frame(spark, [1, 2, 3, 4])
    pred = s.withColumn("p", trailing_mean(F.col("power_kw"), ["meter_id"], ["ts"], 2))
    assert col_list(pred, "p") == pytest.approx([1, 1.5, 2.5, 3.5])
    m = one(pred.agg(*error_metrics(F.col("power_kw"), F.col("p"))))
    assert m["rmse"] == pytest.approx(0.433013, rel=1e-6)
    assert m["mae"] == pytest.approx(0.375)
    assert m["mape"] == pytest.approx(13.541667, rel=1e-6)
    nxt = s.withColumn("p", trailing_mean(F.col("power_kw"), ["meter_id"], ["ts"], 2, include_current=False))
    assert col_list(nxt, "p") == [None, 1.0, 1.5, 2.5]


def test_centered_mean_window_of_four(spark):
    # n = 6 rows with divisor 1.5 gives a window of 4 rows.
    out = centered_mean(series_frame(spark, [1, 2, 3, 4, 5, 6]), divisor=1.5)
    assert col_list(out, "w") == [4] * 6
    assert col_list(out, "smooth") == [None, pytest.approx(2.5), pytest.approx(3.5), pytest.approx(4.5), None, None]


def test_summary_and_box_plot(spark):
    s = one(stats.summary_stats(series_frame(spark, [1, 2, 3, 4])))
    assert (s["mean"], s["median"]) == (2.5, 2.5)
    assert s["sd"] == pytest.approx(1.290994, rel=1e-6)
    assert s["q3"] - s["q1"] == pytest.approx(1.5)
    box = one(stats.boxplot_stats(series_frame(spark, [1, 2, 3, 4, 100])))
    assert (box["lower_hinge"], box["median"], box["upper_hinge"]) == (2.0, 3.0, 4.0)
    assert (box["low_whisker"], box["high_whisker"], box["outliers"]) == (1.0, 4.0, 1)


def test_downsample_even_picks_spread_positions(spark):
    out = stats.downsample_even(series_frame(spark, list(range(9))), k=4)
    assert col_list(out, "idx") == [0, 2, 5, 8]
    single = stats.downsample_even(series_frame(spark, list(range(9))), k=1)
    assert col_list(single, "idx") == [0]
    assert stats.downsample_even(series_frame(spark, list(range(3))), k=10).count() == 3


def test_histogram_closes_last_bin_and_handles_flat_series(spark):
    h = stats.histogram(series_frame(spark, [0, 1, 2, 3, 4]), bins=4).orderBy("bin").collect()
    assert [r["count"] for r in h] == [1, 1, 1, 2]
    flat = stats.histogram(series_frame(spark, [2, 2, 2]), bins=60).collect()
    assert [(r["bin"], r["lower"], r["upper"], r["count"]) for r in flat] == [(0, 2.0, 2.0, 3)]


def test_kernel_density_matches_direct_sum(spark):
    import math

    values = [0.5, 1.0, 1.0, 2.5, 4.0, 0.7]
    dens = stats.kernel_density(series_frame(spark, values), points=5).orderBy("j").collect()
    n = len(values)
    mean = sum(values) / n
    sd = math.sqrt(sum((v - mean) ** 2 for v in values) / (n - 1))
    srt = sorted(values)

    def q(p):
        pos = p * (n - 1)
        lo = math.floor(pos)
        return srt[lo] + (pos - lo) * (srt[min(lo + 1, n - 1)] - srt[lo])

    h = 0.9 * min(sd, (q(0.75) - q(0.25)) / 1.34) * n ** -0.2
    for r in dens:
        x = 0.5 + r["j"] * (4.0 - 0.5) / 4
        want = sum(math.exp(-(((x - v) / h) ** 2) / 2) for v in values) / (n * h * math.sqrt(2 * math.pi))
        assert r["x"] == pytest.approx(x)
        assert r["density"] == pytest.approx(want, rel=1e-9)


def test_calendar_and_buckets(spark):
    df = spark.createDataFrame([(datetime(2010, 1, 3, h),) for h in (5, 6, 13, 14, 23)], "ts timestamp_ntz")
    out = df.select(F.weekday("ts").alias("wd"), F.weekofyear("ts").alias("wk"), time_of_day_bucket(F.hour("ts")).alias("b")).collect()
    assert {(r["wd"], r["wk"]) for r in out} == {(6, 53)}
    assert [r["b"] for r in out] == ["night", "morning", "noon", "afternoon", "late_evening"]


def test_load_bands_and_severity(spark):
    kw = [-0.3, 0.0, 0.15, 0.3, 2.0, 2.5, 3.5, 4.0, 6.0, 7.2, None]
    df = spark.createDataFrame([(v,) for v in kw], "p double")
    out = df.select(load_label(F.col("p")).alias("l"), load_confidence(F.col("p")).alias("c"), severity(F.col("p")).alias("s")).collect()
    assert [r["l"] for r in out] == ["LOW", "LOW", "LOW", "LOW", "NORMAL", "HIGH", "HIGH", "CRITICAL", "CRITICAL", "CRITICAL", None]
    assert [r["c"] for r in out] == [200, 100, 50, 0, 90, 0, 66, 66, 100, 100, None]
    assert [r["s"] for r in out][:10] == ["MODERATE"] * 5 + ["HIGH", "HIGH", "HIGH", "CRITICAL", "CRITICAL"]


def test_confusion_roc_and_auc(spark):
    df = spark.createDataFrame(
        [(1, 1, 0.9), (1, 1, 0.8), (0, 1, 0.8), (0, 0, 0.3), (0, 0, 0.1)], "truth int, pred int, score double"
    )
    c = one(confusion_counts(df))
    assert (c["tp"], c["fp"], c["fn"], c["tn"]) == (2, 1, 0, 2)
    assert c["precision"] == pytest.approx(2 / 3, rel=1e-6)
    assert c["recall"] == pytest.approx(1.0, rel=1e-6)
    assert c["f1"] == pytest.approx(0.8, rel=1e-6)
    assert one(roc_auc(df))["auc"] == pytest.approx(0.916667, rel=1e-6)
    pts = roc_points(df).orderBy("point").collect()
    assert [(r["fpr"], r["tpr"]) for r in pts] == [(0.0, 0.0), (0.0, 0.5), (pytest.approx(1 / 3), 1.0), (pytest.approx(2 / 3), 1.0), (1.0, 1.0)]


def test_hourly_series_dedupes_and_filters(spark):
    # Made-up feed rows: a resend, a correction, NaN, an out-of-range value and a sentinel at the cap.
    rows = [
        (1, "M1", datetime(2024, 1, 1, 0), 1.0, 230.0, datetime(2024, 1, 1, 1)),
        (2, "M1", datetime(2024, 1, 1, 0), 1.0, 230.0, datetime(2024, 1, 2, 1)),
        (3, "M1", datetime(2024, 1, 1, 1), 2.0, 230.0, datetime(2024, 1, 1, 2)),
        (4, "M1", datetime(2024, 1, 1, 1), 3.0, 230.0, datetime(2024, 1, 3, 2)),
        (5, "M1", datetime(2024, 1, 1, 2), float("nan"), 230.0, datetime(2024, 1, 1, 3)),
        (6, "M1", datetime(2024, 1, 1, 3), -1.0, None, datetime(2024, 1, 1, 4)),
        (7, "M1", datetime(2024, 1, 1, 4), 20.0, None, datetime(2024, 1, 1, 5)),
        (8, "M1", datetime(2024, 1, 1, 5), None, None, datetime(2024, 1, 1, 6)),
    ]
    feed = spark.createDataFrame(rows, "interval_id long, meter_id string, ts timestamp_ntz, power_kw double, voltage_v double, received_at timestamp_ntz")
    out = hourly_series(feed).orderBy("idx").collect()
    assert [(r["idx"], r["power_kw"]) for r in out] == [(0, 1.0), (1, 3.0), (2, 20.0)]


def test_results_do_not_depend_on_partitioning(spark):
    s = series_frame(spark, [((i * 37) % 11) + 0.5 for i in range(200)])
    a = sliding_trend(s, w=24).orderBy("idx").collect()
    b = sliding_trend(s.repartition(7), w=24).orderBy("idx").collect()
    assert a == b


def test_day_labels_majority(spark):
    from wattlens.operators.evaluate import majority_day_labels

    rows = [
        ("M1", date(2024, 1, 1), 1), ("M1", date(2024, 1, 1), 1), ("M1", date(2024, 1, 1), 0),
        ("M1", date(2024, 1, 2), 1), ("M1", date(2024, 1, 2), 0),
        ("M1", date(2024, 1, 3), None),
        ("M1", date(2024, 1, 4), 0), ("M1", date(2024, 1, 4), None),
    ]
    df = spark.createDataFrame(rows, "meter_id string, day date, is_anomaly int")
    out = {(r["day"].day, r["truth"]) for r in majority_day_labels(df).collect()}
    assert out == {(1, 1), (4, 0)}


def test_head_and_tail_rows_per_key(spark):
    from tests.helpers import multi_series
    from wattlens.operators.series import filter_flagged, head_rows, tail_rows

    df = multi_series(spark, {"A": [1, 2, 3, 4, 5], "B": [9, 8]})
    heads = sorted((r["meter_id"], r["idx"]) for r in head_rows(df, 2).collect())
    tails = sorted((r["meter_id"], r["idx"]) for r in tail_rows(df, 2).collect())
    assert heads == [("A", 0), ("A", 1), ("B", 0), ("B", 1)]
    assert tails == [("A", 3), ("A", 4), ("B", 0), ("B", 1)]
    flagged = df.withColumn("anomaly", (F.col("power_kw") > 4).cast("int"))
    assert filter_flagged(flagged).count() == 3 and filter_flagged(flagged, 0).count() == 4


def _long_series(spark):
    from tests.helpers import multi_series

    vals_a = [((i * 37) % 11) * 0.3 + 0.5 + (i % 24) * 0.05 for i in range(700)]
    vals_b = [((i * 13) % 7) * 0.2 + 0.2 for i in range(130)]
    return multi_series(spark, {"A": vals_a, "B": vals_b, "C": [1.0] * 30})


def test_blocked_trend_equals_per_key_windows(spark):
    from wattlens.operators.blocked import blocked_sliding_trend

    s = _long_series(spark)
    want = sorted((r["meter_id"], r["idx"], r["d"], r["r"]) for r in sliding_trend(s, w=24).collect())
    got = sorted((r["meter_id"], r["idx"], r["d"], r["r"]) for r in blocked_sliding_trend(s, ["meter_id"], w=24, block_rows=50).collect())
    assert [g[:2] for g in got] == [x[:2] for x in want]
    for g, x in zip(got, want):
        assert g[2] == pytest.approx(x[2], rel=1e-12) and g[3] == pytest.approx(x[3], rel=1e-12)
    single = blocked_sliding_trend(s.where(F.col("meter_id") == "A"), [], w=24, block_rows=64).count()
    assert single == 700 - 48


def test_blocked_trailing_mean_equals_per_key_windows(spark):
    from wattlens.operators.blocked import blocked_trailing_mean

    s = _long_series(spark)
    for current in (True, False):
        want = s.withColumn("m", trailing_mean(F.col("power_kw"), ["meter_id"], ["ts"], 168, include_current=current))
        got = blocked_trailing_mean(s, ["meter_id"], 168, include_current=current, name="m", block_rows=200)
        a = sorted((r["meter_id"], r["idx"], r["m"]) for r in want.collect())
        b = sorted((r["meter_id"], r["idx"], r["m"]) for r in got.collect())
        assert [x[:2] for x in a] == [x[:2] for x in b]
        for x, y in zip(a, b):
            assert (x[2] is None and y[2] is None) or x[2] == pytest.approx(y[2], rel=1e-12)


def test_chunked_row_index_equals_row_number(spark):
    from wattlens.operators.blocked import chunked_row_index

    s = _long_series(spark).drop("idx")
    got = chunked_row_index(s, ["meter_id"], "ts", F.to_date("ts"))
    want = s.withColumn("idx", F.row_number().over(Window.partitionBy("meter_id").orderBy("ts")) - 1)
    assert sorted(got.select("meter_id", "ts", "idx").collect()) == sorted(want.select("meter_id", "ts", "idx").collect())


def test_small_helpers(spark):
    from wattlens.operators.resample import resample_daily, weekday_pivot, weekday_pivot_by_year
    from wattlens.operators.series import assign_time_axis, drop_incomplete, sort_by_time

    df = spark.createDataFrame([(1, 1.0), (2, float("nan")), (3, None), (None, 4.0)], "a int, b double")
    assert sorted(r["a"] for r in drop_incomplete(df).collect()) == [1]
    assert drop_incomplete(df, ["a"]).count() == 3
    axis = assign_time_axis(spark.createDataFrame([(0,), (25,)], "i long"), "i")
    assert [r["ts"] for r in axis.orderBy("i").collect()] == [datetime(2023, 1, 1, 0), datetime(2023, 1, 2, 1)]
    s = series_frame(spark, [3, 1, 2])
    assert [r["idx"] for r in sort_by_time(s.repartition(1).orderBy(F.col("idx").desc())).collect()] == [0, 1, 2]
    # Two ISO years share week 1 only when merged.
    hours = spark.createDataFrame(
        [("M1", datetime(y, m, d, 12), 1.0 + i) for i, (y, m, d) in enumerate([(2024, 1, 1), (2024, 1, 2), (2024, 1, 3), (2024, 1, 4), (2024, 1, 5), (2024, 1, 6), (2024, 1, 7), (2025, 1, 1)])],
        "meter_id string, hour_start timestamp_ntz, power_kw double",
    )
    daily = resample_daily(hours, "power_kw")
    merged = weekday_pivot(daily).collect()
    assert [(r["week"], r["avg_day_2"]) for r in merged] == [(1, (3.0 + 8.0) / 2)]
    by_year = {(r["year"], r["week"]) for r in weekday_pivot_by_year(daily).collect()}
    assert by_year == {(2024, 1)}
