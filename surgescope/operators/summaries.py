"""Per-key and per-day summaries of scored windows.

All are aggregations over the scored frame: each shuffles one partial
aggregate per key (or day) and map task, never the windows themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surgescope.config import DEFAULT_CONFIG, DetectorConfig
from surgescope.functions.timecols import DAY_MS, floor_to


def _flag_count(col: str):
    return F.count(F.when(F.col(col), True))


def key_summary(scored: DataFrame, config: DetectorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per key: windows, events, anomalies, alerts, first alert and whether tested."""
    return scored.groupBy("key").agg(
        F.count(F.lit(1)).alias("windows"),
        F.sum("window_count").alias("events"),
        _flag_count("is_anomaly").alias("anomalies"),
        _flag_count("is_alert").alias("alerts"),
        F.min(F.when(F.col("is_alert"), F.col("window_start_ms"))).alias("first_alert_ms"),
        (F.count(F.lit(1)) >= config.warmup_limit).alias("tested"),
    )


def top_alerting(summary: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` keys with most alerts, then most anomalies, then key bytes.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of
    at most ``k`` rows per partition; ranks are numbered on those ``k`` rows.
    """
    order = [F.col("alerts").desc(), F.col("anomalies").desc(), F.col("key").asc()]
    top = summary.where(F.col("alerts") > 0).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "key",
        "alerts",
        "anomalies",
    )


def daily_totals(scored: DataFrame) -> DataFrame:
    """Per UTC day: windows scored, anomalies, alerts and keys that alerted.

    Two hash aggregations, per day and key and then per day, instead of a
    distinct count beside the other sums (which would expand every row).
    """
    per_key = scored.groupBy(
        floor_to(F.col("window_start_ms"), DAY_MS).alias("day_start_ms"), "key"
    ).agg(
        F.count(F.lit(1)).alias("windows"),
        _flag_count("is_anomaly").alias("anomalies"),
        _flag_count("is_alert").alias("alerts"),
    )
    return per_key.groupBy("day_start_ms").agg(
        F.sum("windows").alias("windows"),
        F.sum("anomalies").alias("anomalies"),
        F.sum("alerts").alias("alerts"),
        F.count(F.when(F.col("alerts") > 0, True)).alias("keys_alerted"),
    )


def latest_windows(scored: DataFrame) -> DataFrame:
    """Each key's latest window with its count, position, prediction and flags.

    One ``max_by`` per column on the (unique) window start keeps the
    aggregation hash-based and combined map-side.
    """
    fields = ["window_count", "n", "prediction", "is_warmup", "is_anomaly"]
    return scored.groupBy("key").agg(
        F.max("window_start_ms").alias("window_start_ms"),
        *[F.max_by(c, "window_start_ms").alias(c) for c in fields],
    )


def untested_keys(counts: DataFrame, config: DetectorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Keys with fewer non-empty windows than the warm-up limit: never tested."""
    per_key = counts.groupBy("key").agg(
        F.count(F.lit(1)).alias("windows"),
        F.sum("window_count").alias("events"),
        F.min("window_start_ms").alias("first_window_ms"),
        F.max("window_start_ms").alias("last_window_ms"),
    )
    return per_key.where(F.col("windows") < config.warmup_limit)


def anomaly_episodes(scored: DataFrame) -> DataFrame:
    """One row per unbroken run of anomalous windows of a key.

    ``scored`` carries ``episode_start_ms``, which the detector's scan notes for
    every anomalous window. Windows are combined map-side into one row per run
    and one for a key's normal windows; only those rows are compared to see
    which run reaches the key's last window and is still ``ongoing``.
    """
    runs = scored.groupBy("key", F.col("episode_start_ms").alias("start_ms")).agg(
        F.max("window_start_ms").alias("end_ms"),
        F.count(F.lit(1)).alias("windows"),
        F.max("window_count").alias("peak_count"),
        F.min("window_count").alias("low_count"),
    )
    ongoing = F.col("end_ms") == F.max("end_ms").over(Window.partitionBy("key"))
    return runs.withColumn("ongoing", ongoing).where("start_ms is not null")
