"""Daily refresh: rebuild every prepared table, model output and report in dependency order.

Every job writes its outputs to its own folder under ``out_dir``, each table
replaced atomically (readers never see a half-written table). After a step
succeeds a small note records it for this run. Running again with the same
``out_dir`` continues an unfinished run at its first missing step, and starts a
new run of all steps otherwise. A failing step raises, leaving earlier outputs
in place and later steps unrun.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wattlens.plans import anomalies, distribution, forecasts, minutes, profiles, rules, streams
from wattlens.session import checkpoint_dir, scratch_path
from wattlens.sources.sinks import write_table
from wattlens.streaming.upsert import read_progress, write_progress


def _with_outputs(job: Callable) -> Callable[[SparkSession, str, str], DataFrame]:
    return lambda spark, data_dir, out: job(spark, data_dir, out)


def _main_only(job: Callable) -> Callable[[SparkSession, str, str], DataFrame]:
    return lambda spark, data_dir, out: job(spark, data_dir)


# The refresh steps in dependency order: (job name, job writing its side outputs under a folder).
STEPS: list[tuple[str, Callable[[SparkSession, str, str], DataFrame]]] = [
    ("preprocess_raw_minutes", _with_outputs(minutes.preprocess_raw_minutes)),
    ("merge_interval_corrections", _with_outputs(streams.merge_interval_corrections)),
    ("process_interval_series", _with_outputs(profiles.process_interval_series)),
    ("distribution_report", _with_outputs(distribution.distribution_report)),
    ("detect_segment_anomalies", _with_outputs(anomalies.detect_segment_anomalies)),
    ("backtest_rolling_forecast", _with_outputs(forecasts.backtest_rolling_forecast)),
    ("meter_stats", _main_only(distribution.meter_stats)),
    ("analyze_probes", _main_only(rules.analyze_probes)),
    ("analyze_rooms", _with_outputs(rules.analyze_rooms)),
]


def run_refresh(spark: SparkSession, data_dir: str, out_dir: str) -> list[tuple[int, str, int]]:
    """Run (or resume) the refresh into ``out_dir``; returns (step, job, rows) per step."""
    done = []
    runs = os.path.join(out_dir, "_steps", "runs")
    run = read_progress(spark, runs)
    if run.get("finished", True):
        run = {"id": uuid.uuid4().hex, "finished": False}
        write_progress(spark, runs, run)
    for step, (name, job) in enumerate(STEPS, start=1):
        note_path = os.path.join(out_dir, "_steps", run["id"], f"{step:02d}_{name}")
        note = read_progress(spark, note_path)
        if note.get("job") == name:
            done.append((step, name, int(note["rows"])))
            continue
        job_dir = os.path.join(out_dir, name)
        main = job(spark, data_dir, job_dir)
        main_path = os.path.join(job_dir, "main")
        write_table(main, main_path)
        rows = spark.read.parquet(main_path).count()
        write_progress(spark, note_path, {"job": name, "rows": rows})
        done.append((step, name, rows))
    write_progress(spark, runs, run | {"finished": True})
    return done


def run_daily_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Entry point: rebuild everything and report one row per job (step, job, rows of its main output)."""
    checkpoint_dir(spark)
    out = out_dir or scratch_path(spark, f"daily_refresh-{uuid.uuid4().hex}")
    done = run_refresh(spark, data_dir, out)
    return spark.createDataFrame(done, "step int, job string, rows bigint")
