"""Finding the measure column of loosely shaped inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from wattlens.functions.parse import parse_number

# Known names of the active-power measure, in order of preference.
POWER_ALIASES = ["power_kw", "Global_active_power", "global_active_power"]


def resolve_value_column(df: DataFrame, aliases: Sequence[str] = POWER_ALIASES, name: str = "power_kw") -> DataFrame:
    """Rename the measure to ``name``: the first known alias present, else the first numeric column.

    Raises ``ValueError`` when neither exists.
    """
    for alias in aliases:
        if alias in df.columns:
            return df if alias == name else df.withColumnRenamed(alias, name)
    for field in df.schema.fields:
        if isinstance(field.dataType, NumericType):
            return df.withColumnRenamed(field.name, name)
    raise ValueError(f"no measure column among {df.columns}")


def detect_numeric_column(df: DataFrame, min_share: float = 0.5) -> str | None:
    """The first column in which more than ``min_share`` of the rows read as finite numbers.

    One aggregate counts parseable values of every column at once.
    """
    cols = df.columns
    row = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(parse_number(F.col(c).cast("string"))).alias(f"_n{i}") for i, c in enumerate(cols)],
    ).first()
    total = row["_rows"]
    for i, c in enumerate(cols):
        if total and row[f"_n{i}"] > min_share * total:
            return c
    return None
