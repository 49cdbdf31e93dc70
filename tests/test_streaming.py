"""Incremental jobs: split and replayed merges, restartable streams and the resumable refresh."""

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from wattlens.operators.minutes import latest_minutes, typed_minutes
from wattlens.plans import refresh
from wattlens.plans.anomalies import fitted_detector
from wattlens.sources.tables import read_table
from wattlens.streaming import alerts, merge, rollup, scoring, upsert
from wattlens.streaming.sources import table_stream


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def _batches(df, n):
    """Split a table into ``n`` arrival-ordered batches (by received_at rank)."""
    ranked = df.withColumn("_b", F.ntile(n).over(Window.orderBy("received_at", F.monotonically_increasing_id())))
    return [ranked.where(F.col("_b") == i + 1).drop("_b") for i in range(n)]


def test_interval_merge_split_and_replay_equal_one_merge(spark, small_dir):
    feed = read_table(spark, small_dir, "interval_readings")
    once = tempfile.mkdtemp(prefix="wattlens-test-")
    merge.merge_interval_batch(spark, f"{once}/t", feed)
    split = tempfile.mkdtemp(prefix="wattlens-test-")
    parts = _batches(feed, 3)
    for part in [parts[0], parts[1], parts[1], parts[2], parts[0]]:
        merge.merge_interval_batch(spark, f"{split}/t", part)
    cols = merge.CURRENT_COLUMNS
    a = merge.read_current(spark, f"{once}/t")
    b = merge.read_current(spark, f"{split}/t")
    assert a.count() == b.count() == feed.select("meter_id", "ts").distinct().count()
    assert _rows(a, cols) == _rows(b, cols)


def test_merge_new_readings_keeps_progress(spark, small_dir):
    feed = read_table(spark, small_dir, "interval_readings")
    target = f"{tempfile.mkdtemp(prefix='wattlens-test-')}/t"
    first_half = _batches(feed, 2)[0]
    assert merge.merge_new_readings(spark, first_half, target) == first_half.count()
    read_again = merge.merge_new_readings(spark, feed, target)
    assert 0 < read_again < feed.count()
    assert merge.read_current(spark, target).count() == feed.select("meter_id", "ts").distinct().count()


def _split_minutes(spark, small_dir, folder, n):
    raw = read_table(spark, small_dir, "minute_readings")
    for i, part in enumerate(_batches(raw, n)):
        part.coalesce(1).write.parquet(os.path.join(folder, f"stage_{i}"))
    return raw


def test_minute_rollup_resumes_after_restart(spark, small_dir):
    staged = tempfile.mkdtemp(prefix="wattlens-test-")
    raw = _split_minutes(spark, small_dir, staged, 3)
    source_dir = tempfile.mkdtemp(prefix="wattlens-test-")
    out = tempfile.mkdtemp(prefix="wattlens-test-")

    def publish(i):
        src = os.path.join(staged, f"stage_{i}")
        name = [f for f in os.listdir(src) if f.endswith(".parquet")][0]
        os.link(os.path.join(src, name), os.path.join(source_dir, f"minute_readings_{i}.parquet"))

    def run():
        stream = table_stream(spark, source_dir, "minute_readings", max_files_per_trigger=1)
        rollup.start_rollup(spark, stream, out).awaitTermination()

    publish(0)
    publish(1)
    run()
    run()  # a restart with nothing new changes nothing
    publish(2)
    run()
    got = rollup.read_hourly(spark, out)
    merged = latest_minutes(typed_minutes(raw))
    p = F.col("global_active_power")
    want = (
        merged.where((p > 0) & (p <= 20))
        .groupBy("meter_id", F.date_trunc("hour", "reading_time").cast("timestamp_ntz").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("readings"), F.avg(p).alias("mean_power_kw"))
    )
    cols = ["meter_id", "hour_start", "readings"]
    assert _rows(got, cols) == _rows(want, cols)
    g = {(r[0], r[1]): r[2] for r in got.select("meter_id", "hour_start", "mean_power_kw").collect()}
    for r in want.collect():
        assert abs(g[(r["meter_id"], r["hour_start"])] - r["mean_power_kw"]) < 1e-9


def test_load_decision_stream_restart_adds_no_duplicates(spark, small_dir):
    out = tempfile.mkdtemp(prefix="wattlens-test-")
    for _ in range(2):
        stream = table_stream(spark, small_dir, "interval_readings", max_files_per_trigger=1)
        alerts.append_stream(alerts.load_decisions(stream), out).awaitTermination()
    got = spark.read.parquet(f"{out}/data")
    feed = read_table(spark, small_dir, "interval_readings")
    usable = feed.where(F.col("power_kw").isNotNull() & ~F.isnan("power_kw"))
    assert got.count() == usable.count()
    assert got.select("interval_id").distinct().count() == got.count()


def test_daily_refresh_resumes_and_reports_rows(spark, small_dir, monkeypatch):
    out = tempfile.mkdtemp(prefix="wattlens-test-")
    steps = refresh.STEPS

    def stopped(*_):
        raise InterruptedError

    monkeypatch.setattr(refresh, "STEPS", [*steps[:8], (steps[8][0], stopped)])
    with pytest.raises(InterruptedError):
        refresh.run_refresh(spark, small_dir, out)
    calls = []
    counted = [(name, (lambda job: lambda *a: calls.append(1) or job(*a))(job)) for name, job in steps]
    monkeypatch.setattr(refresh, "STEPS", counted)
    first = refresh.run_refresh(spark, small_dir, out)
    assert len(calls) == 1  # only the step that was missing
    assert [s for s, _, _ in first] == list(range(1, 10))
    assert first[0][1] == "preprocess_raw_minutes" and first[-1][1] == "analyze_rooms"
    monkeypatch.setattr(refresh, "STEPS", counted[6:])
    assert [job for _, job, _ in refresh.run_refresh(spark, small_dir, out)] == [name for name, _ in steps[6:]]
    assert len(calls) == 4  # a finished run is followed by a new one
    from wattlens.plans import distribution

    assert dict((j, r) for _, j, r in first)["meter_stats"] == distribution.meter_stats(spark, small_dir).count()
    for _, job, rows in first:
        assert spark.read.parquet(os.path.join(out, job, "main")).count() == rows
    assert spark.read.parquet(os.path.join(out, "merge_interval_corrections", "current_readings")).count() == first[1][2]
    assert spark.read.json(os.path.join(out, "analyze_rooms", "room_reports")).count() > 0


@pytest.mark.parametrize("stop_at", [0, 1, 2])
def test_merge_stopped_between_renames_loses_nothing(spark, small_dir, monkeypatch, stop_at):
    """A merge that stops at any rename is completed by the next one."""
    feed = read_table(spark, small_dir, "interval_readings")
    first, second = _batches(feed, 2)
    once, split = (f"{tempfile.mkdtemp(prefix='wattlens-test-')}/t" for _ in range(2))
    merge.merge_interval_batch(spark, once, feed)
    real = upsert._jvm_fs

    class Stopping:
        left = stop_at

        def __init__(self, fs):
            self.fs = fs

        def __getattr__(self, name):
            return getattr(self.fs, name)

        def rename(self, a, b):
            if Stopping.left == 0:
                raise InterruptedError
            Stopping.left -= 1
            return self.fs.rename(a, b)

    def stopping(spark, path):
        jvm, fs, p = real(spark, path)
        return jvm, Stopping(fs), p

    for batch in (first, second):
        Stopping.left = stop_at
        monkeypatch.setattr(upsert, "_jvm_fs", stopping)
        with pytest.raises(InterruptedError):
            merge.merge_interval_batch(spark, split, batch)
        monkeypatch.setattr(upsert, "_jvm_fs", real)
        merge.merge_interval_batch(spark, split, batch)
    cols = merge.CURRENT_COLUMNS
    assert _rows(merge.read_current(spark, split), cols) == _rows(merge.read_current(spark, once), cols)


def test_stream_reads_a_table_stored_as_a_folder(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="wattlens-test-")
    feed = read_table(spark, small_dir, "interval_readings")
    feed.repartition(3).write.parquet(f"{folder}/interval_readings.parquet")
    out = tempfile.mkdtemp(prefix="wattlens-test-")
    alerts.append_stream(alerts.load_decisions(table_stream(spark, folder, "interval_readings")), out).awaitTermination()
    assert spark.read.parquet(f"{out}/data").count() == feed.where("power_kw is not null and not isnan(power_kw)").count()


def test_only_touched_partitions_are_read(spark, small_dir):
    target = f"{tempfile.mkdtemp(prefix='wattlens-test-')}/t"
    merge.merge_interval_batch(spark, target, read_table(spark, small_dir, "interval_readings"))
    stored = spark.read.parquet(target)
    batch = stored.limit(1)
    plan = upsert.touched_rows(stored, batch, ["bucket"])._jdf.queryExecution().executedPlan().toString()
    assert f"bucket IN ({batch.first().bucket})" in plan or f"= {batch.first().bucket})" in plan.split("PartitionFilters")[1][:200]


def test_scores_of_meters_outside_a_batch_stay(spark, small_dir, tmp_path):
    _, model, _ = fitted_detector(spark, small_dir)
    feed = read_table(spark, small_dir, "interval_readings")
    late = F.xxhash64("meter_id", "ts") % 10 == 0
    first = sorted(r.meter_id for r in feed.select("meter_id").distinct().collect())[0]
    scoring.apply_reading_batch(spark, str(tmp_path / "whole"), feed, model, buckets=1)
    for batch in (feed.where(~late), feed.where(late & (F.col("meter_id") == first)), feed.where(late & (F.col("meter_id") != first))):
        scoring.apply_reading_batch(spark, str(tmp_path / "parts"), batch, model, buckets=1)
    rows = [sorted(map(tuple, scoring.read_scores(spark, str(tmp_path / name)).collect())) for name in ("whole", "parts")]
    assert rows[0] == rows[1] and len({r[0] for r in rows[0]}) > 1


def test_merging_holds_no_unsorted_split_in_memory(spark):
    # Readings made up for this test: a correction and a resend of one minute, and another meter's reading.
    rows = spark.createDataFrame([("m1", 1, 5, 1.0), ("m1", 2, 4, 2.0), ("m1", 2, 6, 3.0), (None, 1, 1, 4.0)], "meter string, at int, id int, kw double")
    latest = upsert.latest_by_key(rows, ["meter"], ["at", "id"])
    assert sorted(map(tuple, latest.collect()), key=str) == [("m1", 2, 6, 3.0), (None, 1, 1, 4.0)]
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan
