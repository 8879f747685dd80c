"""Which events a zero-delay stream would have dropped as late.

In arrival order, a shared watermark is the largest event time among rows that
arrived strictly earlier. A row is late when its window ends at or before that
watermark. The running maximum over arrival time is a global prefix scan; it is
built here from a hierarchy of window functions so that no step needs one task
to see all rows:

1. one row per distinct arrival time with the largest event time (an ordinary
   aggregation, combined map-side);
2. exclusive running maxima inside each second, each second's maxima inside
   its day (at most 86,400 rows per partition), and finally over days. Each
   level is a window partitioned by the level above; only the last one is
   global, and it has one row per day of arrivals;
3. the watermark seen by an arrival time is the largest of its three prefixes.

Raw rows are pre-aggregated to ``(key, arrival, window)`` before they are
joined to the per-arrival watermark, and the join runs with adaptive skew
handling, so a hot arrival time is split rather than sent to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surgescope.config import DEFAULT_WINDOW_MS
from surgescope.functions.timecols import DAY_MS, duration_ms, floor_to
from surgescope.session import run_dir

_PREV = Window.unboundedPreceding


def _exclusive_prefix_max(df: DataFrame, part: str | None, order: str, value: str, out: str):
    w = Window.orderBy(order) if part is None else Window.partitionBy(part).orderBy(order)
    return df.withColumn(out, F.max(value).over(w.rowsBetween(_PREV, -1)))


def arrival_watermarks(events: DataFrame, arrival: str = "received_ms", time: str = "ts_ms") -> DataFrame:
    """``(arrival, watermark)``: max event time over strictly earlier arrivals.

    ``watermark`` is null for the earliest arrival time.
    """
    per_ms = events.groupBy(F.col(arrival).alias("arrival")).agg(F.max(time).alias("g"))
    per_ms = per_ms.withColumn("sec", floor_to(F.col("arrival"), 1000))
    # Written once: all levels build on it, and none goes back to the events.
    path = run_dir(events.sparkSession, "arrival-maxima")
    _exclusive_prefix_max(per_ms, "sec", "arrival", "g", "p_ms").write.parquet(path)
    in_sec = events.sparkSession.read.parquet(path)
    secs = in_sec.groupBy("sec").agg(F.max("g").alias("g")).withColumn(
        "day", floor_to(F.col("sec"), DAY_MS)
    )
    in_day = _exclusive_prefix_max(secs, "day", "sec", "g", "p_sec")

    days = in_day.groupBy("day").agg(F.max("g").alias("g"))
    over_days = _exclusive_prefix_max(days, None, "day", "g", "p_day")

    return (
        in_sec.join(in_day.select("sec", "day", "p_sec"), "sec")
        .join(over_days.select("day", "p_day"), "day")
        .select("arrival", F.greatest("p_ms", "p_sec", "p_day").alias("watermark"))
    )


def late_event_audit(
    events: DataFrame, size=DEFAULT_WINDOW_MS, arrival: str = "received_ms"
) -> DataFrame:
    """Per key: rows that arrived after the shared watermark passed their window.

    ``events`` holds ``key``, ``ts_ms`` and the ``arrival`` column (rows with a
    null key or time already removed). Returns ``(key, late_rows,
    max_lateness_ms)`` for keys with at least one late row.
    """
    size_ms = duration_ms(size)
    marks = arrival_watermarks(events, arrival)
    grouped = events.groupBy(
        "key",
        F.col(arrival).alias("arrival"),
        (floor_to(F.col("ts_ms"), size_ms) + size_ms).alias("window_end"),
    ).agg(F.count(F.lit(1)).alias("rows"), F.min("ts_ms").alias("min_ts"))
    late = grouped.join(marks, "arrival").where(F.col("window_end") <= F.col("watermark"))
    return late.groupBy("key").agg(
        F.sum("rows").alias("late_rows"),
        F.max(F.col("watermark") - F.col("min_ts")).alias("max_lateness_ms"),
    )
