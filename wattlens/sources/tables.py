"""Typed access to the meter tables stored as Parquet under one folder.

Each table is read with its declared columns only, so Catalyst prunes the
scan to what a job needs and filters reach the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Declared layout of each stored table (name -> DDL schema).
TABLE_SCHEMAS = {
    "minute_readings": (
        "reading_id bigint, meter_id string, date_text string, time_text string, "
        "global_active_power string, global_reactive_power string, voltage string, "
        "global_intensity string, sub_metering_1 string, sub_metering_2 string, "
        "sub_metering_3 string, received_at timestamp_ntz"
    ),
    "interval_readings": (
        "interval_id bigint, meter_id string, ts timestamp_ntz, power_kw double, "
        "voltage_v double, received_at timestamp_ntz"
    ),
    "anomaly_labels": (
        "label_id bigint, meter_id string, day date, is_anomaly int, reviewer string, "
        "labeled_at timestamp_ntz"
    ),
    "room_requests": "request_id bigint, meter_id string, submitted_at timestamp_ntz, body string",
    "power_probes": "probe_id bigint, meter_id string, probed_at timestamp_ntz, power_kw double",
    "text_dumps": "line_id bigint, source_file string, line_no bigint, line string",
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (a folder or a ``.parquet`` file)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))
