"""Incremental and streaming jobs as functions of ``(spark, data_dir)``.

Each job writes to ``out_dir`` (by default a new folder in the shared
checkpoint location) and returns the resulting table. Running a job again
with the same ``out_dir`` resumes from its stream checkpoint or progress note.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from wattlens.models.detector import SegmentDetector
from wattlens.plans.anomalies import fitted_detector
from wattlens.plans.common import meter_series
from wattlens.plans.minutes import TYPED_MINUTES_CTE
from wattlens.plans.rules import ANALYZE_PROBES_SQL, ANALYZE_ROOMS_SQL, decision_sql, meter_baseline
from wattlens.session import checkpoint_dir, scratch_path
from wattlens.sources.sinks import write_table
from wattlens.sources.tables import read_table
from wattlens.streaming import alerts, merge, rollup, scoring
from wattlens.streaming.sources import table_stream

# How much of a table one micro-batch reads, whatever the number of its files.
BATCH_BYTES = 16 << 30


def _out(spark: SparkSession, name: str, out_dir: str | None) -> str:
    checkpoint_dir(spark)
    return out_dir or scratch_path(spark, f"{name}-{uuid.uuid4().hex}")


def stored_baseline(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """The meters' baselines as a table below ``out``, so that micro-batches don't compute them from the whole history."""
    return spark.read.parquet(write_table(meter_baseline(meter_series(spark, data_dir)), f"{out}/baseline"))


def merge_interval_corrections(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the hourly feed into a current-readings table (resends vanish, later corrections win).

    The table lives in ``out_dir/current_readings``; its progress note records
    the last merged arrival time, so a rerun reads only newer rows.
    """
    target = f"{_out(spark, 'current_readings', out_dir)}/current_readings"
    merge.merge_new_readings(spark, read_table(spark, data_dir, "interval_readings"), target)
    return merge.read_current(spark, target)


def incremental_hourly_rollup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly mean active power per meter maintained from the stream of raw minute uploads."""
    out = _out(spark, "hourly_rollup", out_dir)
    source = table_stream(spark, data_dir, "minute_readings", max_bytes_per_trigger=BATCH_BYTES)
    rollup.start_rollup(spark, source, out).awaitTermination()
    return rollup.read_hourly(spark, out)


def stream_load_decisions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load decision of every arriving hourly reading, appended once per arrival."""
    out = _out(spark, "load_decisions", out_dir)
    stream = table_stream(spark, data_dir, "interval_readings", max_bytes_per_trigger=BATCH_BYTES)
    alerts.append_stream(alerts.load_decisions(stream), out).awaitTermination()
    return spark.read.parquet(f"{out}/data")


def stream_probe_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Alerts for arriving power probes that are anomalous or critical against the meter's history."""
    out = _out(spark, "probe_alerts", out_dir)
    baseline = stored_baseline(spark, data_dir, out)
    stream = table_stream(spark, data_dir, "power_probes", max_bytes_per_trigger=BATCH_BYTES)
    alerts.append_stream(alerts.probe_alerts(stream, baseline), out).awaitTermination()
    return spark.read.parquet(f"{out}/data")


def stream_room_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Room-level alerts (anomalous, high or critical) from arriving room requests."""
    out = _out(spark, "room_alerts", out_dir)
    baseline = stored_baseline(spark, data_dir, out)
    stream = table_stream(spark, data_dir, "room_requests", max_bytes_per_trigger=BATCH_BYTES)
    alerts.append_stream(alerts.room_alerts(stream, baseline), out).awaitTermination()
    return spark.read.parquet(f"{out}/data")


def stream_segment_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Segment scores kept current as hourly readings stream in, using the stored serving detector.

    The detector is fitted once on the stored feed and saved under
    ``out_dir/model``; a rerun with the same ``out_dir`` loads it instead.
    """
    out = _out(spark, "segment_scoring", out_dir)
    model_dir = f"{out}/model"
    if SegmentDetector.exists(spark, model_dir):
        model = SegmentDetector.load(spark, model_dir)
    else:
        _, model, _ = fitted_detector(spark, data_dir, "sliding")
        model.save(spark, model_dir)
    stream = table_stream(spark, data_dir, "interval_readings", max_bytes_per_trigger=BATCH_BYTES)
    scoring.start_scoring(spark, stream, out, model).awaitTermination()
    return scoring.read_scores(spark, out)


MERGE_INTERVAL_CORRECTIONS_SQL = """
SELECT meter_id, ts, interval_id, CASE WHEN isnan(power_kw) THEN NULL ELSE power_kw END AS power_kw, voltage_v, received_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY meter_id, ts ORDER BY received_at DESC, interval_id DESC) AS rn
  FROM interval_readings
) WHERE rn = 1
"""

INCREMENTAL_HOURLY_ROLLUP_SQL = TYPED_MINUTES_CTE + """
SELECT meter_id, date_trunc('hour', reading_time) AS hour_start, count(*) AS readings, avg(global_active_power) AS mean_power_kw
FROM merged WHERE global_active_power > 0 AND global_active_power <= 20
GROUP BY 1, 2
"""

STREAM_LOAD_DECISIONS_SQL = """
SELECT interval_id, meter_id, ts, power_kw AS power, """ + decision_sql("power_kw") + """
FROM interval_readings WHERE power_kw IS NOT NULL AND NOT isnan(power_kw)
"""

STREAM_PROBE_ALERTS_SQL = "WITH judged AS (" + ANALYZE_PROBES_SQL + """)
SELECT j.probe_id, j.meter_id, p.probed_at, j.power, j.z, j.label
FROM judged j JOIN power_probes p USING (probe_id)
WHERE coalesce(j.anomaly, false) OR j.label = 'CRITICAL'
"""

STREAM_ROOM_ALERTS_SQL = "WITH judged AS (" + ANALYZE_ROOMS_SQL + """)
SELECT request_id, position, name, power, label, anomaly
FROM judged WHERE coalesce(anomaly, false) OR label IN ('HIGH', 'CRITICAL')
"""
