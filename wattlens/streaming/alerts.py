"""Streaming load decisions and alerts, appended exactly once to Parquet folders.

The file sink records each micro-batch in its own log beside the stream
checkpoint, so a restart neither loses nor repeats output rows. Baselines come
from the cleaned hourly history as a static table joined to the stream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlens.functions.parse import clean_double
from wattlens.functions.rules import load_confidence, load_label, load_priority
from wattlens.plans.rules import judge_rooms
from wattlens.sources.requests import explode_rooms, parse_requests


def load_decisions(readings: DataFrame) -> DataFrame:
    """Every arriving feed row with a usable power and its four-band decision (no deduplication)."""
    power = clean_double(F.col("power_kw"))
    rows = readings.select("interval_id", "meter_id", "ts", power.alias("power")).where(F.col("power").isNotNull())
    p = F.col("power")
    return rows.select(
        "interval_id", "meter_id", "ts", "power",
        load_label(p).alias("label"), load_priority(p).alias("priority"), load_confidence(p).alias("confidence"),
    )


def probe_alerts(probes: DataFrame, baseline: DataFrame) -> DataFrame:
    """Probes that are anomalous against their meter's history (|z| > 2) or in the critical band.

    Works on a stream or a batch of probes; the baseline is a static table.
    """
    usable = probes.select("probe_id", "meter_id", "probed_at", clean_double(F.col("power_kw")).alias("power"))
    usable = usable.where(F.col("power").isNotNull())
    joined = usable.join(baseline, "meter_id", "left")
    ok = F.col("sd").isNotNull() & (F.col("sd") != 0)
    raw_z = F.when(ok, (F.col("power") - F.col("mean")) / F.col("sd"))
    label = load_label(F.col("power"))
    anomalous = F.coalesce(F.abs(raw_z) > 2.0, F.lit(False))
    return joined.where(anomalous | (label == "CRITICAL")).select(
        "probe_id", "meter_id", "probed_at", "power", F.round(raw_z, 3).alias("z"), label.alias("label")
    )


def room_alerts(requests: DataFrame, baseline: DataFrame) -> DataFrame:
    """Rooms that are anomalous against the home meter or in the high or critical band."""
    rooms = explode_rooms(parse_requests(requests), ["request_id", "meter_id"])
    judged = judge_rooms(rooms, baseline)
    alert = F.coalesce(F.col("anomaly"), F.lit(False)) | F.col("label").isin("HIGH", "CRITICAL")
    return judged.where(alert).select("request_id", "position", "name", "power", "label", "anomaly")


def append_stream(df: DataFrame, out_dir: str, available_now: bool = True):
    """Start appending a streaming DataFrame to ``out_dir/data`` with its checkpoint in ``out_dir/_stream``."""
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", os.path.join(out_dir, "_stream"))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(os.path.join(out_dir, "data"))
