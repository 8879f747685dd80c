"""The published output table: current view, change lists and upserts.

The table holds ``(series, key, window_start_ms, value)`` rows tagged with
the ``batch_id`` that wrote them; retried batches repeat rows, and later
batches restate some. Every operation here is one aggregation or one join on
the ``(series, key, window_start_ms)`` triple.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRIPLE = ["series", "key", "window_start_ms"]
SERIES_COUNT, SERIES_PREDICTION, SERIES_ALERT = "count", "prediction", "alert"


def current_published(published: DataFrame) -> DataFrame:
    """The latest batch's row for every triple; retried copies count once.

    One ``max_by`` per column keeps every aggregation buffer fixed-width, so
    Spark plans a hash aggregate with map-side combining (rows sharing the
    largest ``batch_id`` are copies, so the columns stay consistent).
    """
    return published.groupBy(*TRIPLE).agg(
        F.max_by("value", "batch_id").alias("value"),
        F.max("batch_id").alias("batch_id"),
        F.max_by("written_ms", "batch_id").alias("written_ms"),
    )


def as_published_rows(scored: DataFrame) -> DataFrame:
    """Scored windows as published rows: a count and a prediction for every
    window, and an alert (valued at the count) where one was raised."""
    rows = scored.select(
        "key",
        "window_start_ms",
        F.expr(
            f"stack(3, '{SERIES_COUNT}', window_count, '{SERIES_PREDICTION}', prediction, "
            f"'{SERIES_ALERT}', CASE WHEN is_alert THEN window_count END) AS (series, value)"
        ),
    )
    return rows.where(F.col("value").isNotNull()).select(*TRIPLE, "value")


def alert_changes(published_alerts: DataFrame, fresh_alerts: DataFrame) -> DataFrame:
    """Alerts that are ``new``, ``retracted`` or ``changed`` between two sets.

    Both inputs hold ``(key, window_start_ms, window_count)``; equal pairs
    are left out.
    """
    k = ["key", "window_start_ms"]
    pub = published_alerts.select(*k, F.col("window_count").alias("published_count"))
    fresh = fresh_alerts.select(*k, F.col("window_count").alias("fresh_count"))
    both = pub.join(fresh, k, "full_outer")
    change = (
        F.when(F.col("published_count").isNull(), "new")
        .when(F.col("fresh_count").isNull(), "retracted")
        .when(F.col("published_count") != F.col("fresh_count"), "changed")
    )
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        *k, "change", "published_count", "fresh_count"
    )


def upsert_outputs(current: DataFrame, fresh: DataFrame) -> DataFrame:
    """Merge ``fresh`` rows into ``current``: fresh values win, nothing is deleted.

    Idempotent: merging the same fresh rows into the result again returns the
    same table.
    """
    cur = current.select(*TRIPLE, F.col("value").alias("old"))
    new = fresh.select(*TRIPLE, F.col("value").alias("new"))
    return cur.join(new, TRIPLE, "full_outer").select(
        *TRIPLE, F.coalesce("new", "old").alias("value")
    )
