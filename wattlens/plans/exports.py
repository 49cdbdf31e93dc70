"""Import of meter export files: delimited text with a header, one folder per meter."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlens.functions.parse import normalize_meter_id, parse_number, parse_reading_time
from wattlens.operators.minutes import MEASURES
from wattlens.plans.minutes import filled_minutes, hourly_from_minutes
from wattlens.session import checkpoint_dir
from wattlens.sources.sinks import write_table
from wattlens.sources.text import RAW_TEXT_COLUMNS


def read_export_lines(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Every line but the headers of the files in ``path/meter_id=<id>/``, typed, with the ``reason`` it is rejected for (null if it isn't).

    A line has too many fields or no valid time, or it is a reading; missing
    fields and values that are no numbers are null.
    """
    lines = spark.read.schema("value string, meter_id string").text(path)
    parts = F.split("value", sep.replace("|", r"\|"), -1)
    rows = lines.where(F.col("value") != sep.join(RAW_TEXT_COLUMNS)).select(
        F.col("_metadata.file_path").alias("source_file"), F.col("value").alias("line"), normalize_meter_id(F.col("meter_id")).alias("meter_id"), parts.alias("_parts")
    )
    time = parse_reading_time(F.get("_parts", F.lit(0)), F.get("_parts", F.lit(1)))
    typed = rows.select(
        "source_file", "line", "meter_id", F.size("_parts").alias("_fields"), time.alias("reading_time"), *[parse_number(F.get("_parts", F.lit(i))).alias(m) for i, m in enumerate(MEASURES, 2)]
    )
    reason = F.when(F.col("_fields") > len(RAW_TEXT_COLUMNS), "too many fields").when(F.col("reading_time").isNull(), "invalid time")
    return typed.withColumn("reason", reason).drop("_fields")


def import_meter_exports(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Import export files into the table ``readings`` below ``out_dir`` and return it.

    Repeated lines and corrections all stay. Rejected lines go to
    ``rejected_lines`` with their file and reason. ``hourly_means`` holds the
    hourly means after filling gaps and dropping implausible power; where
    readings share a time, the greatest counts, as the files don't say which is newest.
    """
    checkpoint_dir(spark)
    lines = read_export_lines(spark, path)
    rejected = F.col("reason").isNotNull()
    write_table(lines.where(rejected).select("source_file", "line", "reason"), os.path.join(out_dir, "rejected_lines"))
    readings = spark.read.parquet(write_table(lines.where(~rejected).select("meter_id", "reading_time", *MEASURES), os.path.join(out_dir, "readings")))
    single = readings.groupBy("meter_id", "reading_time").agg(F.max(F.struct(*MEASURES)).alias("_row")).select("meter_id", "reading_time", "_row.*")
    write_table(hourly_from_minutes(filled_minutes(single.checkpoint())), os.path.join(out_dir, "hourly_means"))
    return readings
