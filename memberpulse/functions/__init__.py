"""Column expressions shared by the operators (all JVM-side built-ins)."""

from memberpulse.functions.columns import (
    UNIT_MICROS,
    bound_micros,
    epoch_millis_to_ts,
    is_decimal_integer,
    time_bucket,
    ts_micros,
)

__all__ = [
    "UNIT_MICROS",
    "bound_micros",
    "epoch_millis_to_ts",
    "is_decimal_integer",
    "time_bucket",
    "ts_micros",
]
