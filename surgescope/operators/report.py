"""Chart-ready report tables: points, per-key series, timelines and JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surgescope.functions.timecols import DAY_MS, floor_to

POINT = T.StructType([T.StructField("xaxis", T.LongType()), T.StructField("yaxis", T.LongType())])
POINTS = T.ArrayType(POINT)

REPORT = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("counts", POINTS),
        T.StructField("predictions", POINTS),
        T.StructField("alerts", POINTS),
    ]
)


def report_points(scored: DataFrame) -> DataFrame:
    """``(key, series, xaxis, yaxis)``: one point per count, prediction and alert."""
    long_form = scored.select(
        "key",
        F.col("window_start_ms").alias("xaxis"),
        F.expr(
            "stack(3, 'count', window_count, 'prediction', prediction, "
            "'alert', CASE WHEN is_alert THEN window_count END) AS (series, yaxis)"
        ),
    )
    return long_form.where(F.col("yaxis").isNotNull()).select("key", "series", "xaxis", "yaxis")


def _point(y: str):
    return F.struct(F.col("window_start_ms").alias("xaxis"), F.col(y).cast("long").alias("yaxis"))


def report_series(scored: DataFrame, period_ms: int | None = None) -> DataFrame:
    """Each key's counts, predictions and alerts as time-sorted point arrays.

    Without ``period_ms`` a key's whole history forms one row, whose size grows
    with the key's number of windows. With ``period_ms`` (for example one day)
    the arrays are cut into one row per key and period (``day_start_ms``),
    bounding every row; the detector still ran over the whole history, only the
    grouping changes.
    """
    groups = ["key"]
    if period_ms:
        groups.append(floor_to(F.col("window_start_ms"), period_ms).alias("day_start_ms"))
    alert_point = F.when(F.col("is_alert"), _point("window_count"))
    series = scored.groupBy(*groups).agg(
        F.sort_array(F.collect_list(_point("window_count"))).alias("counts"),
        F.sort_array(F.collect_list(_point("prediction"))).alias("predictions"),
        F.sort_array(F.collect_list(alert_point)).alias("alerts"),
    )
    cols = ["key"] + (["day_start_ms"] if period_ms else []) + ["counts", "predictions", "alerts"]
    return series.select(*cols)


def report_series_daily(scored: DataFrame) -> DataFrame:
    """:func:`report_series` cut into one row per key and UTC day."""
    return report_series(scored, DAY_MS)


def timeline(scored: DataFrame) -> DataFrame:
    """One row per key and window: count, prediction and the alert's count or null."""
    return scored.select(
        "key",
        "window_start_ms",
        "window_count",
        "prediction",
        F.when(F.col("is_alert"), F.col("window_count")).alias("alert_count"),
    )


def align_outputs(counts: DataFrame, predictions: DataFrame, alerts: DataFrame) -> DataFrame:
    """:func:`timeline` rebuilt from three separately stored output tables.

    Predictions and alerts are matched to counts on key and window start, never
    by position; a window without an alert gets a null ``alert_count``.
    """
    k = ["key", "window_start_ms"]
    return (
        counts.select(*k, "window_count")
        .join(predictions.select(*k, "prediction"), k, "left")
        .join(alerts.select(*k, F.col("window_count").alias("alert_count")), k, "left")
    )


def write_report(series: DataFrame, path: str) -> None:
    """Write one JSON document per key (JSON lines) with lower-case point fields.

    ``path`` must not exist yet; nothing existing is replaced.
    """
    series.write.json(path)


def read_report(spark, path: str) -> DataFrame:
    """Read documents written by :func:`write_report` with the report schema."""
    return spark.read.schema(REPORT).json(path)
