"""Readers for delimited meter text and headerless whitespace exports.

Raw uploads keep every field as text (a declared all-string schema) so that
no value is lost to type inference; parsing happens in ``functions.parse``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from wattlens.session import checkpoint_dir

# Column names of the raw semicolon-separated household text, in file order.
RAW_TEXT_COLUMNS = [
    "Date",
    "Time",
    "Global_active_power",
    "Global_reactive_power",
    "Voltage",
    "Global_intensity",
    "Sub_metering_1",
    "Sub_metering_2",
    "Sub_metering_3",
]


def read_meter_text(
    spark: SparkSession,
    path: str,
    sep: str = ";",
    null_value: str | None = None,
    columns: Sequence[str] = RAW_TEXT_COLUMNS,
    drop_malformed: bool = False,
) -> DataFrame:
    """Delimited text with a header read with a declared all-string schema.

    ``null_value`` (``"?"`` in the raw household files) is read as NULL when
    given; ``drop_malformed`` skips lines with the wrong number of fields.
    """
    schema = ", ".join(f"`{c}` string" for c in columns)
    reader = spark.read.schema(schema).option("header", "true").option("sep", sep)
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if drop_malformed:
        reader = reader.option("mode", "DROPMALFORMED")
    return reader.csv(path)


def read_series_csv(spark: SparkSession, *paths: str, schema: str | None = None) -> DataFrame:
    """The first of ``paths`` that exists, read as comma CSV with a header."""
    last_error: Exception | None = None
    for path in paths:
        reader = spark.read.option("header", "true")
        reader = reader.schema(schema) if schema else reader.option("inferSchema", "false")
        try:
            df = reader.csv(path)
            df.schema  # resolves the path
            return df
        except AnalysisException as exc:
            last_error = exc
    raise FileNotFoundError(f"none of {list(paths)} could be read") from last_error


def read_text_exports(spark: SparkSession, path: str) -> DataFrame:
    """Headerless text files as ``source_file, line_no, line`` with 1-based line numbers per file.

    Line numbers come from each line's position inside its file block (read
    order) plus the number of lines in the earlier blocks of the same file, so
    large files are numbered in parallel, block by block, without a per-file sort.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("line"),
    )
    # Materialise the read order once in the shared checkpoint folder, so the
    # ids cannot change between the two uses below even if a task is retried.
    checkpoint_dir(spark)
    lines = lines.checkpoint(eager=True)
    blocks = lines.groupBy("source_file", "_block").agg(F.count(F.lit(1)).alias("_lines"))
    before = Window.partitionBy("source_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("source_file", "_block", F.coalesce(F.sum("_lines").over(before), F.lit(0)).alias("_offset"))
    within = F.row_number().over(Window.partitionBy("source_file", "_block").orderBy("_seq"))
    numbered = lines.withColumn("_pos", within).join(offsets, ["source_file", "_block"])
    return numbered.select("source_file", (F.col("_offset") + F.col("_pos")).cast("long").alias("line_no"), "line")
