"""Resolve per-minute counts reported by several collectors.

A collector may resend a row (an exact copy) or correct it (same collector,
address and minute, later ``emitted_ms``, new count); a minute may be split
between collectors. The count of an address and minute is the sum over
collectors of each collector's latest report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgescope.operators.validation import OK, count_row_reason

SLOT = ["ip", "window_start_ms"]


def usable_count_rows(rows: DataFrame) -> DataFrame:
    """Rows with an address and a count of at least 1."""
    return rows.where(count_row_reason() == OK)


def merge_counts(rows: DataFrame) -> DataFrame:
    """``(key, window_start_ms, window_count, collectors, last_emitted_ms)``.

    Two hash aggregations, each combined map-side before its shuffle: each
    collector's latest report per address and minute (resent copies collapse
    where they are read), then the sum over collectors.
    """
    latest = (
        usable_count_rows(rows)
        .groupBy("collector", *SLOT)
        .agg(
            F.max("emitted_ms").alias("emitted_ms"),
            F.max_by("window_count", "emitted_ms").alias("window_count"),
        )
    )
    return latest.groupBy(*SLOT).agg(
        F.sum("window_count").alias("window_count"),
        F.count(F.lit(1)).alias("collectors"),
        F.max("emitted_ms").alias("last_emitted_ms"),
    ).select(
        F.col("ip").alias("key"), "window_start_ms", "window_count", "collectors", "last_emitted_ms"
    )
