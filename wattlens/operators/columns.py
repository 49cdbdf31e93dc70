"""Choosing the power column of whitespace-separated text exports.

Each line is split into tokens on runs of white space. Per file, column ``c``
holds each line's ``c+1``-th token; the power column is the smallest ``c`` in
which more than half of the file's lines hold a finite number. Counting is a
partial aggregate per (file, column), so a very large file costs one row per
column per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlens.functions.parse import is_number_token, parse_number


def tokens(line: Column) -> Column:
    """Tokens of a line split on runs of white space; empty for a blank line."""
    trimmed = F.regexp_replace(line, r"^\s+|\s+$", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"\s+"))


def power_columns(lines: DataFrame, file_col: str = "source_file", line_col: str = "line") -> DataFrame:
    """Per file: ``lines``, chosen ``column`` (NULL if none), ``numeric_lines`` in it and ``max_tokens``."""
    tok = lines.select(file_col, tokens(F.col(line_col)).alias("_t"))
    per_file = tok.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("lines"), F.max(F.size("_t")).cast("int").alias("max_tokens")
    )
    numeric = (
        tok.select(file_col, F.posexplode("_t").alias("_c", "_tok"))
        .where(is_number_token(F.col("_tok")))
        .groupBy(file_col, "_c")
        .agg(F.count(F.lit(1)).alias("_numeric"))
    )
    joined = numeric.join(per_file, file_col)
    chosen = (
        joined.where(F.col("_numeric") * 2 > F.col("lines"))
        .groupBy(file_col)
        .agg(F.min(F.struct("_c", "_numeric")).alias("_best"))
    )
    return per_file.join(chosen, file_col, "left").select(
        file_col,
        "lines",
        F.col("_best._c").cast("int").alias("column"),
        F.coalesce(F.col("_best._numeric"), F.lit(0)).cast("long").alias("numeric_lines"),
        "max_tokens",
    )


def power_readings(lines: DataFrame, choice: DataFrame, file_col: str = "source_file", line_col: str = "line") -> DataFrame:
    """Lines with their chosen column's value as ``power_kw``; lines without a number there are dropped."""
    joined = lines.join(choice.select(file_col, "column").where(F.col("column").isNotNull()), file_col)
    value = parse_number(F.try_element_at(tokens(F.col(line_col)), (F.col("column") + 1).cast("int")))
    return joined.withColumn("power_kw", value).where(F.col("power_kw").isNotNull())
