"""Rule expressions: load bands, advice, severity grades and time-of-day buckets.

Every rule tests NULL first, so a missing value never falls through to the
last branch of a ``when`` chain.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Load-band thresholds in kW: at or below LOW_KW is low, from HIGH_KW high,
# from CRITICAL_KW critical.
LOW_KW = 0.3
HIGH_KW = 2.5
CRITICAL_KW = 4.0

# Severity grades of flagged readings by power in kW (strictly above).
SEVERITY_HIGH_KW = 2.0
SEVERITY_CRITICAL_KW = 4.0

# Time-of-day buckets: label and the first hour of the bucket, in order.
TIME_OF_DAY_BUCKETS = [
    ("night", 0),
    ("morning", 6),
    ("late_morning", 9),
    ("noon", 12),
    ("afternoon", 14),
    ("evening", 18),
    ("late_evening", 21),
]


def load_label(power: Column, low: float = LOW_KW, high: float = HIGH_KW, critical: float = CRITICAL_KW) -> Column:
    """Four-band load label, tested from the top band down."""
    return (
        F.when(power.isNull(), F.lit(None).cast("string"))
        .when(power >= critical, "CRITICAL")
        .when(power >= high, "HIGH")
        .when(power <= low, "LOW")
        .otherwise("NORMAL")
    )


def load_priority(power: Column, low: float = LOW_KW, high: float = HIGH_KW, critical: float = CRITICAL_KW) -> Column:
    """Priority of the load band: 3 critical, 2 high, 0 low, 1 normal."""
    return (
        F.when(power.isNull(), F.lit(None).cast("int"))
        .when(power >= critical, 3)
        .when(power >= high, 2)
        .when(power <= low, 0)
        .otherwise(1)
    )


# Confidence of hugely negative readings stops here.
LARGEST_INT = float(2**31 - 1)


def _trunc_int(value: Column) -> Column:
    """Cut toward zero and make an int (double to int casts truncate)."""
    return value.cast("int")


def load_confidence(power: Column, low: float = LOW_KW, high: float = HIGH_KW, critical: float = CRITICAL_KW) -> Column:
    """Confidence (0-100, above 100 for negative power) of the load band."""
    return (
        F.when(power.isNull(), F.lit(None).cast("int"))
        .when(power >= critical, _trunc_int(F.least(F.lit(100.0), power / 6.0 * 100.0)))
        .when(power >= high, _trunc_int((power - high) / (critical - high) * 100.0))
        .when(power <= low, _trunc_int(F.least(F.lit(LARGEST_INT), (1.0 - power / low) * 100.0)))
        .otherwise(F.lit(90))
    )


def load_action(label: Column) -> Column:
    """What to do about a load band: shed load when critical, reduce it when high."""
    return F.when(label == "CRITICAL", "shed load now").when(label == "HIGH", "reduce load").when(label.isNotNull(), "none")


def load_decision(power: Column) -> Column:
    """The full load decision as a struct of label, priority and confidence."""
    return F.struct(
        load_label(power).alias("label"),
        load_priority(power).alias("priority"),
        load_confidence(power).alias("confidence"),
    )


def reading_advice(power: Column, low: float = LOW_KW, high: float = HIGH_KW) -> Column:
    """Advice for a single reading: shed heavy loads above ``high``, check standby below ``low``."""
    return (
        F.when(power.isNull(), F.lit(None).cast("string"))
        .when(power > high, "reduce_heavy_loads")
        .when(power < low, "check_standby")
        .otherwise("optimal")
    )


def room_advice(power: Column, low: float = LOW_KW, high: float = HIGH_KW) -> Column:
    """Advice for one room: reduce above ``high``, nothing to do at or below ``low``."""
    return (
        F.when(power.isNull(), F.lit(None).cast("string"))
        .when(power > high, "reduce_load")
        .when(power <= low, "no_action")
        .otherwise("maintain")
    )


def severity(power: Column, high: float = SEVERITY_HIGH_KW, critical: float = SEVERITY_CRITICAL_KW) -> Column:
    """Severity of a flagged reading by its power (not the load bands)."""
    return (
        F.when(power.isNull(), F.lit(None).cast("string"))
        .when(power > critical, "CRITICAL")
        .when(power > high, "HIGH")
        .otherwise("MODERATE")
    )


def time_of_day_bucket(hour: Column) -> Column:
    """Left-closed hour bins labelled night ... late_evening."""
    expr = F.when(hour.isNull(), F.lit(None).cast("string"))
    bounds = TIME_OF_DAY_BUCKETS[1:] + [(None, 24)]
    for (label, _), (_, upper) in zip(TIME_OF_DAY_BUCKETS, bounds):
        expr = expr.when(hour < upper, label)
    return expr


def monday_weekday(ts: Column) -> Column:
    """Weekday with Monday = 0 ... Sunday = 6."""
    return F.weekday(ts)
