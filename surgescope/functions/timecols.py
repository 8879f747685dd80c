"""Column expressions for event time, kept inside Spark's generated code."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DAY_MS = 86_400_000
HOUR_MS = 3_600_000
MINUTE_MS = 60_000

_UNITS_MS = {
    "millisecond": 1,
    "second": 1000,
    "minute": MINUTE_MS,
    "hour": HOUR_MS,
    "day": DAY_MS,
}


def duration_ms(size, allow_zero: bool = False) -> int:
    """Duration in milliseconds from an int or a text like ``'1 hour'``.

    Window sizes must be positive; ``allow_zero`` accepts 0 (a watermark
    delay may be zero).
    """
    if isinstance(size, int):
        ms = size
    else:
        amount, unit = str(size).strip().split()
        unit = unit.lower().rstrip("s")
        if unit not in _UNITS_MS:
            raise ValueError(f"unknown time unit in {size!r}")
        ms = int(amount) * _UNITS_MS[unit]
    if ms < 0 or (ms == 0 and not allow_zero):
        raise ValueError(f"duration must be positive, got {size!r}")
    return ms


def epoch_millis(df: DataFrame, column: str) -> Column:
    """Epoch milliseconds of ``column`` (long ms, timestamp or timestamp_ntz).

    A ``timestamp_ntz`` is read as UTC wall time, independent of the session
    time zone.
    """
    dtype = df.schema[column].dataType
    col = F.col(column)
    if isinstance(dtype, T.TimestampNTZType):
        origin = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        return F.timestamp_diff("MILLISECOND", origin, col)
    if isinstance(dtype, T.TimestampType):
        return F.unix_millis(col)
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType)):
        return col.cast("long")
    raise TypeError(f"column {column!r} of type {dtype} is not a time")


def floor_to(ms: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned period of ``size_ms`` holding ``ms``.

    Integer arithmetic, exact for every long including negative times.
    """
    return ms - F.pmod(ms, F.lit(size_ms).cast("long"))
