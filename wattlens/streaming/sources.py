"""Stream readers over stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattlens.sources.sinks import is_folder
from wattlens.sources.tables import TABLE_SCHEMAS


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """A file stream over table ``name`` (``<name>.parquet`` files or a folder of them) in ``data_dir``."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    table = f"{data_dir.rstrip('/')}/{name}.parquet"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if is_folder(spark, table):
        return reader.parquet(table)
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(data_dir)
