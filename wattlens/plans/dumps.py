"""Jobs over headerless whitespace text exports: pick each file's power column and give lines a time axis."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlens.operators.columns import power_columns, power_readings
from wattlens.operators.series import assign_time_axis
from wattlens.sources.sinks import write_table
from wattlens.sources.tables import read_table

# Start of the synthetic hourly axis given to untimed export lines.
AXIS_START = "2023-01-01 00:00:00"


def detect_power_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: lines, chosen power column (or NULL), numeric lines in it and the widest line."""
    return power_columns(read_table(spark, data_dir, "text_dumps"))


def ingest_text_dumps(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Power readings of every export line whose chosen column holds a number, on an hourly axis.

    With ``out_dir`` each file's chosen column, or its rejection, is recorded.
    """
    # Positions count from 0 and the axis is assigned before any line is dropped.
    numbered = read_table(spark, data_dir, "text_dumps").withColumn("_idx", F.col("line_no") - 1)
    lines = assign_time_axis(numbered, "_idx", AXIS_START, "HOUR").drop("_idx")
    choice = power_columns(lines)
    if out_dir:
        write_table(choice.withColumn("accepted", F.col("column").isNotNull()), os.path.join(out_dir, "column_choice"))
        choice = spark.read.parquet(os.path.join(out_dir, "column_choice"))
    return power_readings(lines, choice).select("source_file", "line_no", "ts", "power_kw")


_TOKENS_CTE = """
WITH lines AS (
  SELECT source_file, line_no, CASE WHEN regexp_replace(line, '^\\s+|\\s+$', '', 'g') = '' THEN []::VARCHAR[]
         ELSE regexp_split_to_array(regexp_replace(line, '^\\s+|\\s+$', '', 'g'), '\\s+') END AS t
  FROM text_dumps
),
per_file AS (SELECT source_file, count(*) AS lines, CAST(max(len(t)) AS INTEGER) AS max_tokens FROM lines GROUP BY 1),
toks AS (
  SELECT source_file, line_no, c, t[c + 1] AS tok
  FROM lines, range(0, 100000) r(c) WHERE c < len(t)
),
numeric AS (
  SELECT source_file, c, count(*) AS k FROM toks
  WHERE regexp_full_match(tok, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(tok AS DOUBLE))
  GROUP BY 1, 2
),
choice AS (
  SELECT p.source_file, p.lines, p.max_tokens, min(n.c) AS col
  FROM per_file p LEFT JOIN numeric n ON n.source_file = p.source_file AND n.k * 2 > p.lines
  GROUP BY 1, 2, 3
)
"""

DETECT_POWER_COLUMN_SQL = _TOKENS_CTE + """
SELECT c.source_file, c.lines, CAST(c.col AS INTEGER) AS column, coalesce(n.k, 0)::BIGINT AS numeric_lines, c.max_tokens
FROM choice c LEFT JOIN numeric n ON n.source_file = c.source_file AND n.c = c.col
"""

INGEST_TEXT_DUMPS_SQL = _TOKENS_CTE + """
SELECT l.source_file, l.line_no, TIMESTAMP '2023-01-01 00:00:00' + to_hours(CAST(l.line_no - 1 AS BIGINT)) AS ts,
       TRY_CAST(l.t[c.col + 1] AS DOUBLE) AS power_kw
FROM lines l JOIN choice c USING (source_file)
WHERE c.col IS NOT NULL AND len(l.t) > c.col
  AND regexp_full_match(l.t[c.col + 1], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND isfinite(TRY_CAST(l.t[c.col + 1] AS DOUBLE))
"""
