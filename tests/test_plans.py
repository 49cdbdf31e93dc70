"""Physical plan checks: one shuffle for the cleaned series, pruned scans, Python only in the forest."""

import ast
import pathlib

import pytest

from wattlens.plans import distribution, minutes, rules, trends

PACKAGE = pathlib.Path(__file__).resolve().parents[1] / "wattlens"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_series_dedupes_before_shuffle_and_windows_share_one_partitioning(spark, small_dir):
    plan = _plan(trends.sharpest_drop_hours(spark, small_dir))
    # Copies collapse in a partial hash aggregate before the (meter, hour) shuffle;
    # every later window reuses the single shuffle by meter.
    assert "partial_max_by" in plan and "SortAggregate" not in plan
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 2
    assert any("hashpartitioning(meter_id#" in line and "ts#" not in line for line in exchanges)
    assert "WindowGroupLimit" in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(distribution.meter_stats(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "voltage_v" not in scan


@pytest.mark.parametrize("job", [minutes.validate_raw_minutes, minutes.validation_summary])
def test_validation_broadcasts_no_table_as_long_as_its_input(spark, small_dir, job):
    checked = job(spark, small_dir)
    checked.collect()  # adaptive execution has settled its joins by then
    plan = _plan(checked)
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_room_requests_are_dealt_out_before_their_bodies_are_read(spark, small_dir):
    plan = _plan(rules.room_totals(spark, small_dir))
    scans = plan.split("FileScan parquet")[:-1]
    for above in scans:  # what runs between a scan and the next shuffle above it
        assert "from_json" not in above[above.rindex("Exchange") :] and "json_object_keys" not in above[above.rindex("Exchange") :]


def test_python_on_meter_data_only_in_models_and_the_density_sum():
    users = set()
    for path in PACKAGE.rglob("*.py"):
        if path.is_relative_to(PACKAGE / "llm"):
            continue  # text corpora
        tree = ast.parse(path.read_text())
        for node in ast.walk(tree):
            if isinstance(node, ast.Attribute) and node.attr in {"pandas_udf", "udf", "applyInPandas", "mapInPandas"}:
                users.add(path.name)
    assert users == {"iforest.py", "abnormal_days.py", "lasting_drop.py", "stats.py"}


@pytest.mark.parametrize(
    "job",
    [
        "sliding_trend_indices",
        "process_interval_series",
        "backtest_rolling_forecast",
        "meter_stats",
        "boxplot_stats",
        "segment_features_sliding",
        "fill_minute_gaps",
        "validate_raw_minutes",
        "ingest_text_dumps",
    ],
)
def test_no_single_partition_exchange_over_readings(spark, small_dir, job):
    from wattlens.plans import distribution as d
    from wattlens.plans import dumps, forecasts, minutes, profiles, segments

    jobs = {
        "sliding_trend_indices": trends.sliding_trend_indices,
        "process_interval_series": profiles.process_interval_series,
        "backtest_rolling_forecast": forecasts.backtest_rolling_forecast,
        "meter_stats": d.meter_stats,
        "boxplot_stats": d.boxplot_stats,
        "segment_features_sliding": segments.segment_features_sliding,
        "fill_minute_gaps": minutes.fill_minute_gaps,
        "validate_raw_minutes": minutes.validate_raw_minutes,
        "ingest_text_dumps": dumps.ingest_text_dumps,
    }
    plan = _plan(jobs[job](spark, small_dir))
    assert "SinglePartition" not in plan


def test_command_line_finds_jobs():
    from wattlens.__main__ import find_job

    assert find_job("meter_stats") is distribution.meter_stats
    assert find_job("sharpest_drop_hours") is trends.sharpest_drop_hours
    with pytest.raises(SystemExit):
        find_job("no_such_job")
    with pytest.raises(SystemExit):
        find_job("SERIES_CTE")
