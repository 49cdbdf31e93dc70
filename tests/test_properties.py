"""Properties: results do not depend on partitioning or row order, and a keyed run equals runs per key."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import multi_series
from wattlens.operators.segments import assign_segments, segment_features_sliding
from wattlens.operators.stats import summary_stats, zscores
from wattlens.operators.windows import sliding_trend

values = st.lists(st.floats(min_value=0.01, max_value=19.9, allow_nan=False), min_size=0, max_size=80)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _rows(df, cols):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in (r[c] for c in cols)) for r in df.collect())


@SETTINGS
@given(a=values, b=values)
def test_keyed_trend_equals_per_key_and_ignores_partitioning(spark, a, b):
    both = multi_series(spark, {"A": a or [1.0], "B": b or [2.0]})
    cols = ["meter_id", "idx", "d", "r"]
    keyed = _rows(sliding_trend(both, w=4, eps=1e-6), cols)
    per_key = sorted(
        _rows(sliding_trend(both.where(F.col("meter_id") == "A"), w=4, eps=1e-6), cols)
        + _rows(sliding_trend(both.where(F.col("meter_id") == "B"), w=4, eps=1e-6), cols)
    )
    shuffled = _rows(sliding_trend(both.orderBy(F.rand(7)).repartition(5), w=4, eps=1e-6), cols)
    assert keyed == per_key == shuffled


@SETTINGS
@given(a=values)
def test_segment_features_and_stats_ignore_partitioning(spark, a):
    s = multi_series(spark, {"A": a or [1.0], "B": [0.5, 1.5] * 30})
    feats = ["meter_id", "segment_id", "mean", "sd", "s3", "max_d", "max_r"]
    base = _rows(segment_features_sliding(assign_segments(s)), feats)
    moved = _rows(segment_features_sliding(assign_segments(s.repartition(3, "idx"))), feats)
    assert base == moved
    stats = ["meter_id", "n", "mean", "median", "q1", "q3"]
    assert _rows(summary_stats(s), stats) == _rows(summary_stats(s.repartition(4)), stats)
    z = ["meter_id", "idx", "z", "flag"]
    assert _rows(zscores(s), z) == _rows(zscores(s.repartition(2)), z)


NUMBER_TEXT = st.one_of(
    st.floats(allow_nan=True, allow_infinity=True).map(repr),
    st.integers(min_value=-(10**6), max_value=10**6).map(str),
    st.from_regex(r"\A[ ]?[+-]?[0-9]{0,3}(\.[0-9]{0,3})?([eE][+-]?[0-9]{1,3})?[ ]?\Z"),
    st.sampled_from(["?", "", "NaN", "Infinity", "-Infinity", "err", "1,406", "1e999", "1d", "0x10", " 2.5 ", "."]),
)


def _python_number(text):
    import math
    import re

    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    value = float(t)
    return value if math.isfinite(value) else None


@SETTINGS
@given(texts=st.lists(NUMBER_TEXT, min_size=1, max_size=40))
def test_number_parsing_matches_a_direct_reading(spark, texts):
    from wattlens.functions.parse import parse_number

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(parse_number(F.col("t"))).collect()]
    assert got == [_python_number(t) for t in texts]
