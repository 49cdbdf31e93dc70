"""Models: PCA against NumPy, the exact quantile selection and the isolation forest on planted days."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import series_frame
from wattlens.models.detector import fit_detector
from wattlens.models.iforest import average_path_length, fit_isolation_forest, isolation_score
from wattlens.models.pca import fit_pca
from wattlens.models.scaling import fit_standardizer
from wattlens.operators.quantiles import exact_quantile
from wattlens.operators.running import running_sums
from wattlens.operators.segments import SLIDING_FEATURES, assign_segments, segment_features_sliding


def _points(spark, n=300, dims=4, seed=3):
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(n, dims)) @ rng.normal(size=(dims, dims))
    rows = [(f"m{i % 7}", i, *map(float, r)) for i, r in enumerate(base)]
    cols = [f"f{j}" for j in range(dims)]
    df = spark.createDataFrame(rows, "meter_id string, segment_id long, " + ", ".join(f"{c} double" for c in cols))
    return df, base, cols


def test_pca_matches_numpy(spark):
    df, base, cols = _points(spark)
    scaler = fit_standardizer(df, cols)
    z = (base - base.mean(axis=0)) / base.std(axis=0)
    comps = fit_pca(scaler.transform(df, ["meter_id", "segment_id"]), cols, k=3)
    values, vectors = np.linalg.eigh(np.cov(z, rowvar=False, bias=True))
    order = np.argsort(values)[::-1]
    assert comps.eigenvalues == pytest.approx(list(values[order]), rel=1e-9, abs=1e-12)
    for j in range(3):
        v = vectors[:, order[j]]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        assert comps.vectors[j] == pytest.approx(list(v), abs=1e-8)


def test_pca_needs_enough_rows(spark):
    df, _, cols = _points(spark, n=4)
    with pytest.raises(ValueError):
        fit_pca(df, cols, k=5)


def test_constant_feature_standardises_to_zero(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    out = fit_standardizer(df, ["a", "b"]).transform(df, []).collect()
    assert [r["b"] for r in out] == [0.0, 0.0, 0.0]


@pytest.mark.parametrize("p", [0.0, 0.01, 0.37, 0.5, 1.0])
def test_exact_quantile_matches_numpy(spark, p):
    rnd = random.Random(5)
    values = [rnd.choice([rnd.gauss(0, 1), 0.25, 0.25, -3.0]) for _ in range(5000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = exact_quantile(df, "x", p)
    assert got == pytest.approx(float(np.quantile(values, p)), abs=1e-12)


def test_contamination_flags_law(spark):
    n = 1441
    df = spark.createDataFrame([(float(i) * 0.37 - 5,) for i in range(n)], "s double")
    t = exact_quantile(df, "s", 0.01)
    assert df.where(F.col("s") < t).count() == math.ceil(0.01 * (n - 1)) == 15


def test_running_sums_across_ranges(spark):
    rows = [(float(i), i % 3) for i in range(1000)]
    df = spark.createDataFrame(rows, "t double, v long")
    out = running_sums(df, "t", ["v"], descending=True).orderBy(F.col("t").desc()).collect()
    want = np.cumsum([r[1] for r in sorted(rows, reverse=True)])
    assert [r["cum_v"] for r in out] == list(want)


def test_average_path_length():
    assert list(average_path_length([0, 1, 2])) == [0.0, 0.0, 1.0]
    assert average_path_length([256])[0] == pytest.approx(2 * (math.log(255) + 0.5772156649) - 2 * 255 / 256)


def test_forest_sample_and_scores_do_not_depend_on_partitioning(spark):
    df, _, cols = _points(spark, n=600)
    a = fit_isolation_forest(df, cols, ["meter_id", "segment_id"], trees=10, sample=64)
    b = fit_isolation_forest(df.repartition(5), cols, ["meter_id", "segment_id"], trees=10, sample=64)
    pd_a = a.nodes.sort_values(["tree", "node"]).reset_index(drop=True)
    pd_b = b.nodes.sort_values(["tree", "node"]).reset_index(drop=True)
    assert pd_a.equals(pd_b)
    assert a.sample_size == 64 and a.trees == 10
    assert pd_a.groupby("tree")["depth"].max().max() <= 6
    sa = isolation_score(spark, df, a).orderBy("segment_id").select("raw_score").collect()
    sb = isolation_score(spark, df.repartition(3), a).orderBy("segment_id").select("raw_score").collect()
    assert sa == sb


def _planted_days(seed=11):
    rng = random.Random(seed)
    values = []
    for day in range(400):
        for hour in range(24):
            level = 1.0 + 0.8 * math.sin((hour - 6) / 24 * 2 * math.pi) + (0.3 if day % 7 >= 5 else 0.0)
            values.append(max(0.05, level + rng.gauss(0, 0.08)))
    values.append(1.0)
    flat, high, collapse = 50, 150, 300
    for h in range(24):
        values[flat * 24 + h] = 0.01 + rng.random() * 0.002
        values[high * 24 + h] *= 5
        if h >= 12:
            values[collapse * 24 + h] = 0.02
    return values, {flat, high, collapse}


def test_planted_days_rank_among_most_isolated(spark):
    from wattlens.session import checkpoint_dir

    checkpoint_dir(spark)
    values, planted = _planted_days()
    segmented = assign_segments(series_frame(spark, values))
    features = segment_features_sliding(segmented).checkpoint()
    model, scored = fit_detector(spark, features, SLIDING_FEATURES)
    lowest = [r["segment_id"] for r in scored.orderBy("raw_score").limit(6).collect()]
    assert planted <= set(lowest)
    assert scored.where(F.col("anomaly") == 1).count() == math.ceil(0.01 * (model.segments - 1))
    again = model.score(spark, features.repartition(4)).orderBy("segment_id").select("raw_score").collect()
    assert again == scored.orderBy("segment_id").select("raw_score").collect()


def test_global_row_index_across_ranges(spark):
    from wattlens.operators.series import global_row_index

    df = spark.createDataFrame([(float((i * 7919) % 1000),) for i in range(1000)], "t double")
    out = global_row_index(df, "t").orderBy("t").collect()
    assert [r["idx"] for r in out] == list(range(1000))


def test_column_resolution(spark):
    from wattlens.sources.columns import detect_numeric_column, resolve_value_column

    df = spark.createDataFrame([("a", "1.5", 2.0), ("b", "?", 3.0), ("c", "2", 4.0)], "name string, txt string, v double")
    assert detect_numeric_column(df) == "txt"
    assert resolve_value_column(df).columns == ["name", "txt", "power_kw"]
    named = spark.createDataFrame([(1.0,)], "Global_active_power double")
    assert resolve_value_column(named).columns == ["power_kw"]
