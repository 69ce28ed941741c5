"""Scalar column helpers: time conversion, bounds and text tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Microseconds per scene time unit; a day is exactly 24 hours.
UNIT_MICROS = {"second": 1_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}

# Timestamps hold microseconds in 64 bits.
MAX_MILLIS = 2**63 // 1000


def epoch_millis_to_ts(col: Column | str) -> Column:
    """Epoch milliseconds (BIGINT) to a TIMESTAMP instant; null beyond what a timestamp holds."""
    millis = F.col(col) if isinstance(col, str) else col
    return F.timestamp_millis(F.when(F.abs(millis.cast("double")) < MAX_MILLIS, millis))


def ts_micros(col: Column | str) -> Column:
    """A TIMESTAMP as microseconds since the epoch."""
    return F.unix_micros(F.col(col) if isinstance(col, str) else col)


def time_bucket(col: Column | str, seconds: int) -> Column:
    """Epoch-aligned bucket number of a timestamp, `seconds` wide."""
    return F.floor(ts_micros(col) / F.lit(seconds * 1_000_000)).cast("long")


def bound_micros(unit: Column | str, value: Column | str) -> Column:
    """Length of a (unit, value) bound in microseconds; null for no or unknown unit."""
    unit = F.col(unit) if isinstance(unit, str) else unit
    value = F.col(value) if isinstance(value, str) else value
    expr = None
    for name, micros in UNIT_MICROS.items():
        expr = (F.when(unit == name, value * F.lit(micros)) if expr is None
                else expr.when(unit == name, value * F.lit(micros)))
    return expr


def is_decimal_integer(col: Column | str) -> Column:
    """True when the text, with surrounding spaces removed, is a decimal integer."""
    col = F.col(col) if isinstance(col, str) else col
    return F.trim(col).rlike(r"^[+-]?[0-9]+\z")
