"""Parsing raw text into typed values.

All parsers are total: junk becomes NULL instead of raising, so one bad field
never fails a job over billions of rows (ANSI mode stays on for everything else).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number in plain or exponent form: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent. Rejects 'NaN', 'Infinity',
# '1,406', hexadecimal and type suffixes such as '1d'.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Day-first reading time as uploaded: date 'd/M/yyyy' and time 'H:mm:ss'.
READING_TIME_FORMAT = "d/M/yyyy H:mm:ss"

POS_INF = float("inf")


def finite_or_null(value: Column) -> Column:
    """NULL for NaN and infinities, the value otherwise."""
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(POS_INF)), value)


def parse_number(text: Column) -> Column:
    """Trimmed text read as a finite double in plain or exponent form, else NULL."""
    trimmed = F.trim(text)
    value = F.when(trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast("double"))
    return finite_or_null(value)


def is_number_token(token: Column) -> Column:
    """True when an already split token reads as a finite number."""
    return F.coalesce(parse_number(token).isNotNull(), F.lit(False))


def clean_double(value: Column) -> Column:
    """A stored double with NaN turned into NULL (infinities kept)."""
    return F.when(~F.isnan(value), value)


def normalize_meter_id(meter_id: Column) -> Column:
    """The canonical meter id: surrounding spaces removed, upper case."""
    return F.upper(F.trim(meter_id))


def parse_time_text(text: Column, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """One text column read as a zone-less time in ``fmt``; invalid or missing gives NULL."""
    valid = F.try_to_timestamp(text, F.lit(fmt)).isNotNull()
    return F.when(valid, F.to_timestamp_ntz(text, F.lit(fmt)))


def parse_reading_time(date_text: Column, time_text: Column, fmt: str = READING_TIME_FORMAT) -> Column:
    """Join a day-first date and a time and parse them; invalid or missing gives NULL.

    The result has no time zone (``timestamp_ntz``) and does not depend on the
    session time zone: a lenient parse only decides validity, and valid text is
    then read directly as a zone-less time (so a wall-clock time inside a
    daylight-saving gap stays as written).
    """
    return parse_time_text(F.concat(date_text, F.lit(" "), time_text), fmt)


def hour_start(ts: Column) -> Column:
    """``ts`` truncated to its clock hour, computed on the wall-clock fields (no time zone)."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
