"""Estimates of missing, coming and lost load, held against readings that were left out or altered."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from wattlens.operators.complete import complete_hours, estimate_errors
from wattlens.operators.lasting_drop import clearest_drop, follow_up, rank_drops
from wattlens.operators.next_day import next_day, next_day_errors
from wattlens.plans.common import meter_series
from wattlens.plans.energy import shifted_load
from wattlens.plans.profiles import daily_means, hourly_means


@pytest.fixture(scope="module")
def large_dir(data_root):
    return os.path.join(data_root, "sf0.1")


def hourly(spark, values, start="2024-01-01 00:00:00"):
    hours = pd.date_range(start, periods=len(values), freq="h")
    rows = [("M1", t.to_pydatetime(), float(v)) for t, v in zip(hours, values) if v is not None]
    return spark.createDataFrame(rows, "meter_id string, hour_start timestamp_ntz, power_kw double")


def test_missing_hours_are_estimated_well(spark, large_dir):
    truth = hourly_means(meter_series(spark, large_dir)).toPandas().sort_values(["meter_id", "hour_start"], ignore_index=True)
    rng, hidden = np.random.default_rng(7), []
    truth["last"] = np.nan
    for _, rows in truth.groupby("meter_id"):
        at = rows.index[0] + 30
        while at + 70 < rows.index[-1]:
            length = int(rng.integers(6, 41))
            hidden += range(at, at + length)
            truth.loc[at : at + length - 1, "last"] = truth.loc[at - 1, "power_kw"]
            at += length + int(rng.integers(200, 700))
    left = spark.createDataFrame(truth.drop(index=hidden)[["meter_id", "hour_start", "power_kw"]]).withColumn("hour_start", F.col("hour_start").cast("timestamp_ntz"))
    found = complete_hours(left).toPandas().merge(truth.loc[hidden], on=["meter_id", "hour_start"], suffixes=("", "_true"))
    assert len(found) == len(hidden) and not found["measured"].any()
    assert (found["power_kw"] - found["power_kw_true"]).abs().mean() < 0.6 * (found["last"] - found["power_kw_true"]).abs().mean()


def test_complete_hours_of_short_series(spark):
    got = complete_hours(hourly(spark, [1.0, None, None, 4.0])).orderBy("hour_start").collect()
    assert [(r.power_kw, r.measured) for r in got] == [(1.0, True), (2.5, False), (2.5, False), (4.0, True)]


def test_errors_of_estimates(spark):
    steady = estimate_errors(hourly(spark, [2.0] * 24 * 60)).toPandas().set_index("gap_hours")
    assert sorted(steady.index) == [1, 6, 24, 72] and (steady["mae_kw"] < 1e-9).all() and (steady["energy_error_pct"] < 1e-9).all()
    assert (steady["hours"] <= steady["gaps"] * steady.index).all() and steady.loc[1, "hours"] == steady.loc[1, "gaps"]
    # The one hour that differs is the first of 1970, where a stretch of every length begins.
    spike = estimate_errors(hourly(spark, [5.0] + [1.0] * 47, start="1970-01-01 00:00:00"), gap_hours=(1, 6)).toPandas().set_index("gap_hours")
    assert spike.loc[1, "hours"] == 3 and np.isclose(spike.loc[1, "mae_kw"], 4 / 3) and np.isclose(spike.loc[1, "bias_kw"], -4 / 3)
    assert spike.loc[6, "gaps"] == 1 and np.isclose(spike.loc[6, "energy_error_pct"], 40)
    assert estimate_errors(hourly(spark, [1.0], start="1970-01-01 00:00:00")).count() == 0


def test_next_day_beats_the_trailing_mean(spark, large_dir):
    errors = next_day_errors(meter_series(spark, large_dir)).toPandas()
    assert len(errors) >= 10
    assert (errors["mae"] * errors["hours"]).sum() < 0.9 * (errors["baseline_mae"] * errors["hours"]).sum()


def test_next_day_of_one_reading(spark):
    series = hourly(spark, [3.0]).withColumnRenamed("hour_start", "ts").withColumn("idx", F.lit(0).cast("long"))
    got = next_day(series).collect()
    assert sorted(r.horizon for r in got) == list(range(1, 25)) and {(r.baseline_kw, r.predicted_kw) for r in got} == {(3.0, 3.0)}


def test_planted_drops_rank_first(spark, large_dir):
    daily = daily_means(spark, large_dir).select("meter_id", "day", "daily_mean").toPandas().sort_values(["meter_id", "day"])
    known = {m: clearest_drop(g["daily_mean"].to_numpy())[3] for m, g in daily.groupby("meter_id")}
    rng, tried = np.random.default_rng(8), 0
    for meter, rows in daily.groupby("meter_id"):
        means = rows["daily_mean"].to_numpy(copy=True)
        if len(means) < 56:
            continue
        begin = int(rng.integers(28, len(means) - 27))
        means[begin:] *= 0.3
        at, before, after, score = clearest_drop(means)
        assert abs(at - begin) <= 3 and after < before and score > max(v for m, v in known.items() if m != meter)
        tried += 1
    assert tried > 10


def test_ranks_of_meters_without_a_drop(spark):
    days = pd.date_range("2024-01-01", periods=40)
    rows = [(m, d.date(), v) for m in ("B", "A", "C") for i, d in enumerate(days) for v in [0.2 if m == "C" and i >= 20 else 1.0]] + [("D", days[0].date(), 1.0)]
    got = rank_drops(spark.createDataFrame(rows, "meter_id string, day date, daily_mean double")).orderBy("rank").collect()
    assert [(r["rank"], r.meter_id, r.days, r.change_day, r.before_kw, r.after_kw, r.score > 0) for r in got] == [
        (1, "C", 40, days[20].date(), 1.0, 0.2, True), (2, "A", 40, None, None, None, False), (3, "B", 40, None, None, None, False), (4, "D", 1, None, None, None, False)
    ]


def test_follow_up_of_drops(spark):
    days = pd.date_range("2024-01-01", periods=88)
    # Made-up loads: all but the steady meter fall on day 30; from day 60 on they stay low, come back, or come back after ten days.
    later = {"low": [0.4] * 28, "back": [1.0] * 28, "late": [0.4] * 10 + [0.9] * 18}
    loads = {m: [1.0] * 30 + [0.4] * 30 + rest for m, rest in later.items()} | {"steady": [1.0] * 88, "short": [1.0]}
    rows = [(m, d.date(), v) for m, values in loads.items() for d, v in zip(days, values)]
    got = {r.meter_id: r for r in follow_up(spark.createDataFrame(rows, "meter_id string, day date, daily_mean double")).collect()}
    assert {m: (r.returned, r.last_low_day) for m, r in got.items()} == {"low": (False, days[87].date()), "back": (True, None), "late": (True, days[69].date())}
    assert {(r.change_day, r.before_kw, r.after_kw, r.later_days) for r in got.values()} == {(days[30].date(), 1.0, 0.4, 28)}


def test_shifted_load(spark):
    got = shifted_load(hourly(spark, [1.0, 2.0, 4.0])).orderBy("hour_start").collect()
    assert [r.planned_kw for r in got] == [2.25, 2.25, 2.5]
    got = shifted_load(hourly(spark, [5.0, 3.0, 4.0])).collect()
    assert [r.planned_kw for r in got] == [4.0] * 3 and sum(r.shift_kwh for r in got) == 0
    assert shifted_load(hourly(spark, [2.5, 0.1])).count() == 0
