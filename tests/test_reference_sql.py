"""Each job equals its reference SQL (run by DuckDB over the same Parquet tables)."""

import os

import pytest

from tests.oracle import assert_same
from wattlens.plans import anomalies, distribution, dumps, energy, evaluation, forecasts, minutes, profiles, quality, rules, segments, streams, trends

PAIRS = {
    "sliding_trend_indices": (trends.sliding_trend_indices, trends.SLIDING_TREND_INDICES_SQL),
    "sharpest_drop_hours": (trends.sharpest_drop_hours, trends.SHARPEST_DROP_HOURS_SQL),
    "max_trend_first_rows": (trends.max_trend_first_rows, trends.MAX_TREND_FIRST_ROWS_SQL),
    "process_interval_series": (profiles.process_interval_series, profiles.PROCESS_INTERVAL_SERIES_SQL),
    "weekday_bucket_profile": (profiles.weekday_bucket_profile, profiles.WEEKDAY_BUCKET_PROFILE_SQL),
    "daily_means": (profiles.daily_means, profiles.DAILY_MEANS_SQL),
    "daily_weekday_pivot": (profiles.daily_weekday_pivot, profiles.DAILY_WEEKDAY_PIVOT_SQL),
    "series_coverage": (profiles.series_coverage, profiles.SERIES_COVERAGE_SQL),
    "rolling_forecast_next_hour": (forecasts.rolling_forecast_next_hour, forecasts.ROLLING_FORECAST_NEXT_HOUR_SQL),
    "forecast_residual_tail": (forecasts.forecast_residual_tail, forecasts.FORECAST_RESIDUAL_TAIL_SQL),
    "backtest_rolling_forecast": (forecasts.backtest_rolling_forecast, forecasts.BACKTEST_ROLLING_FORECAST_SQL),
    "recent_forecast": (forecasts.recent_forecast, forecasts.RECENT_FORECAST_SQL),
    "meter_stats": (distribution.meter_stats, distribution.METER_STATS_SQL),
    "zscore_flags": (distribution.zscore_flags, distribution.ZSCORE_FLAGS_SQL),
    "distribution_report": (distribution.distribution_report, distribution.DISTRIBUTION_REPORT_SQL),
    "power_histogram": (distribution.power_histogram, distribution.POWER_HISTOGRAM_SQL),
    "boxplot_stats": (distribution.boxplot_stats, distribution.BOXPLOT_STATS_SQL),
    "kernel_density": (distribution.kernel_density, distribution.KERNEL_DENSITY_SQL),
    "load_band_mix": (distribution.load_band_mix, distribution.LOAD_BAND_MIX_SQL),
    "centered_moving_mean": (distribution.centered_moving_mean, distribution.CENTERED_MOVING_MEAN_SQL),
    "downsample_even": (distribution.downsample_even, distribution.DOWNSAMPLE_EVEN_SQL),
    "table_stats": (distribution.table_stats, distribution.TABLE_STATS_SQL),
    "latest_load_decision": (rules.latest_load_decision, rules.LATEST_LOAD_DECISION_SQL),
    "analyze_probes": (rules.analyze_probes, rules.ANALYZE_PROBES_SQL),
    "analyze_rooms": (rules.analyze_rooms, rules.ANALYZE_ROOMS_SQL),
    "room_totals": (rules.room_totals, rules.ROOM_TOTALS_SQL),
    "assign_segments": (segments.assign_segments, segments.ASSIGN_SEGMENTS_SQL),
    "segment_features_sliding": (segments.segment_features_sliding, segments.SEGMENT_FEATURES_SLIDING_SQL),
    "segment_features_halves": (segments.segment_features_halves, segments.SEGMENT_FEATURES_HALVES_SQL),
    "flag_by_contamination": (segments.flag_by_contamination, segments.FLAG_BY_CONTAMINATION_SQL),
    "attach_segment_scores": (segments.attach_segment_scores, segments.ATTACH_SEGMENT_SCORES_SQL),
    "zscore_day_confusion": (evaluation.zscore_day_confusion, evaluation.ZSCORE_DAY_CONFUSION_SQL),
    "zscore_day_roc": (evaluation.zscore_day_roc, evaluation.ZSCORE_DAY_ROC_SQL),
    "zscore_day_auc": (evaluation.zscore_day_auc, evaluation.ZSCORE_DAY_AUC_SQL),
    "standardize_features": (anomalies.standardize_features, anomalies.STANDARDIZE_FEATURES_SQL),
    "merge_minute_corrections": (minutes.merge_minute_corrections, minutes.MERGE_MINUTE_CORRECTIONS_SQL),
    "fill_minute_gaps": (minutes.fill_minute_gaps, minutes.FILL_MINUTE_GAPS_SQL),
    "preprocess_raw_minutes": (minutes.preprocess_raw_minutes, minutes.PREPROCESS_RAW_MINUTES_SQL),
    "validate_raw_minutes": (minutes.validate_raw_minutes, minutes.VALIDATE_RAW_MINUTES_SQL),
    "validation_summary": (minutes.validation_summary, minutes.VALIDATION_SUMMARY_SQL),
    "ingest_text_dumps": (dumps.ingest_text_dumps, dumps.INGEST_TEXT_DUMPS_SQL),
    "detect_power_column": (dumps.detect_power_column, dumps.DETECT_POWER_COLUMN_SQL),
    "merge_interval_corrections": (streams.merge_interval_corrections, streams.MERGE_INTERVAL_CORRECTIONS_SQL),
    "incremental_hourly_rollup": (streams.incremental_hourly_rollup, streams.INCREMENTAL_HOURLY_ROLLUP_SQL),
    "stream_load_decisions": (streams.stream_load_decisions, streams.STREAM_LOAD_DECISIONS_SQL),
    "stream_probe_alerts": (streams.stream_probe_alerts, streams.STREAM_PROBE_ALERTS_SQL),
    "stream_room_alerts": (streams.stream_room_alerts, streams.STREAM_ROOM_ALERTS_SQL),
    "meter_gap_report": (quality.meter_gap_report, quality.METER_GAP_REPORT_SQL),
    "high_load_episodes": (rules.high_load_episodes, rules.HIGH_LOAD_EPISODES_SQL),
    "complete_hourly_series": (energy.complete_hourly_series, energy.COMPLETE_HOURLY_SERIES_SQL),
    "monthly_energy_report": (energy.monthly_energy_report, energy.MONTHLY_ENERGY_REPORT_SQL),
    "estimate_quality_report": (energy.estimate_quality_report, energy.ESTIMATE_QUALITY_REPORT_SQL),
    "plan_load_shift": (energy.plan_load_shift, energy.PLAN_LOAD_SHIFT_SQL),
    "submeter_energy_breakdown": (energy.submeter_energy_breakdown, energy.SUBMETER_ENERGY_BREAKDOWN_SQL),
    "forecast_next_day": (forecasts.forecast_next_day, forecasts.FORECAST_NEXT_DAY_SQL),
    "forecast_error_by_bucket": (forecasts.forecast_error_by_bucket, forecasts.FORECAST_ERROR_BY_BUCKET_SQL),
}

# Jobs whose input cleaning is most exposed to NULLs, repeated rows and junk text.
DIRTY_INPUT_JOBS = [
    "sliding_trend_indices",
    "meter_stats",
    "table_stats",
    "analyze_probes",
    "analyze_rooms",
    "room_totals",
    "merge_minute_corrections",
    "fill_minute_gaps",
    "preprocess_raw_minutes",
    "validate_raw_minutes",
    "ingest_text_dumps",
    "detect_power_column",
    "zscore_day_auc",
    "merge_interval_corrections",
    "high_load_episodes",
    "complete_hourly_series",
    "monthly_energy_report",
    "estimate_quality_report",
    "plan_load_shift",
    "submeter_energy_breakdown",
    "forecast_next_day",
]


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_reference_sql(spark, small_dir, name):
    job, sql = PAIRS[name]
    assert_same(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("name", DIRTY_INPUT_JOBS)
def test_job_matches_reference_sql_on_dirty_tables(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no dirty copy of the tables")
    job, sql = PAIRS[name]
    assert_same(job(spark, odd), odd, sql)


def test_blocked_trend_job_matches_reference_sql(spark, small_dir):
    job = trends.sliding_trend_indices
    assert_same(job(spark, small_dir, block_rows=100), small_dir, trends.SLIDING_TREND_INDICES_SQL)


def test_blocked_forecast_job_matches_reference_sql(spark, small_dir):
    job = forecasts.rolling_forecast_next_hour
    assert_same(job(spark, small_dir, block_rows=200), small_dir, forecasts.ROLLING_FORECAST_NEXT_HOUR_SQL)


def test_blocked_backtest_matches_reference_sql(spark, small_dir):
    job = forecasts.backtest_rolling_forecast
    assert_same(job(spark, small_dir, block_rows=200), small_dir, forecasts.BACKTEST_ROLLING_FORECAST_SQL)
