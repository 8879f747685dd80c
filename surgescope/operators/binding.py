"""Bind an arbitrary event table to the detector's key and event time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surgescope.functions.timecols import epoch_millis


def bind_events(df: DataFrame, key: str | Column = "target_ip", time: str = "timestamp_ms") -> DataFrame:
    """Project events to ``(key string, ts_ms long)`` and drop unusable rows.

    ``key`` is a column name or expression; it is compared exactly as stored
    (case, spaces and Unicode distinguish keys) and non-string keys are written
    as text. ``time`` may hold epoch milliseconds, a timestamp or a
    timestamp_ntz (read as UTC). Rows whose key or time is null are dropped:
    they cannot be placed in any series.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    return df.select(
        key_col.cast("string").alias("key"),
        epoch_millis(df, time).alias("ts_ms"),
    ).where(F.col("key").isNotNull() & F.col("ts_ms").isNotNull())
