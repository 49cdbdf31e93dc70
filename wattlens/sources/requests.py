"""Unnesting room-analysis requests posted as JSON bodies.

A body looks like ``{"rooms": [{"name": ..., "power": ...}, ...]}``. Parsing is
total: an invalid body never fails the job; it is marked not valid and gives
no rooms. Each room element is kept as JSON text first, so a scalar or null
element still yields its row, with defaults.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlens.functions.parse import parse_number

# Defaults for a room without a usable name or power.
UNKNOWN_ROOM = "Unknown"
DEFAULT_POWER = 0.0
POWER_DECIMALS = 4


def body_rooms(body: Column) -> Column:
    """The ``rooms`` list of a body as an array of element texts; NULL unless it is a list.

    A string element keeps its quotes, so JSON inside a string stays a string.
    """
    rooms = F.from_json(body, "struct<rooms: array<variant>>").getField("rooms")
    return F.transform(rooms, lambda room: F.coalesce(F.to_json(room), F.lit("null")))


def body_is_valid(body: Column, rooms: Column) -> Column:
    """Just one JSON object whose ``rooms`` is a list or absent (absent counts as an empty list); ``rooms`` is its ``body_rooms``."""
    alone = F.size(F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>")) == 1
    keys = F.when(alone, F.json_object_keys(body))
    has_rooms = F.array_contains(keys, "rooms")
    return F.coalesce(keys.isNotNull() & (~has_rooms | rooms.isNotNull()), F.lit(False))


def parse_requests(requests: DataFrame, body: str = "body") -> DataFrame:
    """Adds ``valid`` and ``rooms`` (array of element texts, empty when absent or invalid)."""
    read = requests.withColumn("rooms", body_rooms(F.col(body)))
    read = read.withColumn("valid", body_is_valid(F.col(body), F.col("rooms")))
    listed = F.coalesce(F.when(F.col("valid"), F.col("rooms")), F.array().cast("array<string>"))
    return read.select(*requests.columns, "valid", listed.alias("rooms"))


def explode_rooms(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """One row per room element: ``position`` from 0, ``name`` and rounded ``power`` with defaults.

    ``name`` is the string as given (case and spaces kept), ``Unknown`` when
    missing or null; ``power`` is the number (a quoted number counts), 0 when
    missing, null or not numeric, rounded to 4 places.
    """
    # Without "outer" Spark would look for empty lists, and so read every body, before an earlier shuffle.
    rows = parsed.select(*keep, F.posexplode_outer("rooms").alias("position", "_elem")).where("position is not null")
    elem = F.from_json(F.col("_elem"), "struct<name: string, power: string>")
    power = F.coalesce(parse_number(elem.getField("power")), F.lit(DEFAULT_POWER))
    return rows.select(
        *keep,
        F.col("position").cast("int").alias("position"),
        F.coalesce(elem.getField("name"), F.lit(UNKNOWN_ROOM)).alias("name"),
        F.round(power, POWER_DECIMALS).alias("power"),
    )
