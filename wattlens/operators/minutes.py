"""Typing, merging and validating raw minute readings uploaded as text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlens.functions.parse import normalize_meter_id, parse_number, parse_reading_time
from wattlens.operators.series import arrival_order

# The measures of a raw minute reading, in upload order.
MEASURES = [
    "global_active_power",
    "global_reactive_power",
    "voltage",
    "global_intensity",
    "sub_metering_1",
    "sub_metering_2",
    "sub_metering_3",
]

# Validation reasons, in the order they are tested.
REASONS = ["bad_time", "duplicate", "superseded", "missing_power", "bad_power", "out_of_range", "ok"]


def typed_minutes(raw: DataFrame) -> DataFrame:
    """Canonical meter id, parsed reading time (NULL when invalid) and numeric measures (NULL for junk)."""
    return raw.select(
        "reading_id",
        normalize_meter_id(F.col("meter_id")).alias("meter_id"),
        parse_reading_time(F.col("date_text"), F.col("time_text")).alias("reading_time"),
        *[parse_number(F.col(m)).alias(m) for m in MEASURES],
        "received_at",
    )


def latest_minutes(typed: DataFrame) -> DataFrame:
    """One row per meter and reading time: the latest ``received_at``, then the highest ``reading_id``.

    One aggregate over whole rows with a partial phase before the shuffle, so a
    batch repeated many times collapses to one row per task before it moves.
    Rows without a valid time are left out.
    """
    valid = typed.where(F.col("reading_time").isNotNull())
    latest = valid.groupBy("meter_id", "reading_time").agg(F.max(F.struct("received_at", "reading_id", *MEASURES)).alias("_latest"))
    return latest.select("meter_id", "reading_time", *[F.col(f"_latest.{c}").alias(c) for c in ("reading_id", *MEASURES, "received_at")])


def _missing_text(text: Column) -> Column:
    t = F.trim(text)
    return text.isNull() | (t == "") | (t == "?")


def validate_minutes(raw: DataFrame, row_id: Column | None = None) -> DataFrame:
    """One row per input row with the first failed check as ``reason`` (``ok`` when none).

    Copies share a ``reading_id``; the copy with the smallest ``row_id`` (its
    position in the stored files by default) is the one kept, the others are
    ``duplicate``. A reading is ``superseded`` when another reading of the same
    meter and time arrived later (or at the same time with a higher id).

    Both facts come from aggregates with one row per ``reading_id`` and per
    (meter, time), joined back on ``reading_id``; adaptive execution splits a
    ``reading_id`` that carries a large share of the rows. Both are as long as
    the input, so they are merged, never broadcast: a well-compressed table
    looks small to Spark's size estimate but not to the driver's memory.
    """
    if row_id is None:
        row_id = F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    rows = raw.select(
        "reading_id",
        normalize_meter_id(F.col("meter_id")).alias("meter_id"),
        parse_reading_time(F.col("date_text"), F.col("time_text")).alias("reading_time"),
        F.col("global_active_power").alias("_power_text"),
        parse_number(F.col("global_active_power")).alias("power_kw"),
        "received_at",
        row_id.alias("_row"),
    )
    per_reading = rows.groupBy("reading_id").agg(
        F.min("_row").alias("_keeper"),
        F.first("meter_id").alias("_m"),
        F.first("reading_time").alias("_t"),
        F.first("received_at").alias("_at"),
    )
    latest = (
        per_reading.where(F.col("_t").isNotNull())
        .groupBy("_m", "_t")
        .agg(F.max(F.struct(F.col("_at"), F.col("reading_id"))).alias("_win"))
    )
    verdict = per_reading.join(latest.hint("merge"), ["_m", "_t"], "left").select(
        "reading_id",
        "_keeper",
        F.coalesce(F.struct(F.col("_at"), F.col("reading_id")) < F.col("_win"), F.lit(False)).alias("_superseded"),
    )
    checked = rows.join(verdict.hint("merge"), "reading_id", "left")
    p = F.col("power_kw")
    reason = (
        F.when(F.col("reading_time").isNull(), "bad_time")
        .when(F.col("_row") != F.col("_keeper"), "duplicate")
        .when(F.col("_superseded"), "superseded")
        .when(_missing_text(F.col("_power_text")), "missing_power")
        .when(p.isNull(), "bad_power")
        .when((p <= 0) | (p >= 20), "out_of_range")
        .otherwise("ok")
    )
    return checked.select("reading_id", "meter_id", "reading_time", "power_kw", reason.alias("reason"))


def validation_counts(validated: DataFrame) -> DataFrame:
    """Per meter and reason that occurs: rows and their share of the meter's input rows."""
    counts = validated.groupBy("meter_id", "reason").agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy("meter_id")))
