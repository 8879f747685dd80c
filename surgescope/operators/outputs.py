"""The detector's three published outputs, as projections of the scored frame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def counts_output(scored: DataFrame) -> DataFrame:
    """``(key, window_start_ms, window_count)`` for every non-empty window."""
    return scored.select("key", "window_start_ms", "window_count")


def predictions(scored: DataFrame) -> DataFrame:
    """``(key, window_start_ms, prediction)`` for every window, warm-up included.

    The prediction is the truncated mean after the window was learned, so it
    is the expected count of the key's next window.
    """
    return scored.select("key", "window_start_ms", "prediction")


def alerts(scored: DataFrame) -> DataFrame:
    """``(key, window_start_ms, window_count)`` for windows that raise an alert."""
    return scored.where(F.col("is_alert")).select("key", "window_start_ms", "window_count")
