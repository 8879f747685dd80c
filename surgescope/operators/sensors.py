"""Events that sensors number: double sends, gaps in the numbering and what they mean for alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surgescope.config import DEFAULT_WINDOW_MS

#: Numbers of one sensor that are put in order in one task.
BLOCK = 1 << 20


def events_once(rows: DataFrame) -> DataFrame:
    """``(sensor_id, seq, key, ts_ms)``, one row for each number of a sensor; of copies that differ the smallest counts."""
    event = F.min(F.struct("target_ip", "timestamp_ms")).alias("event")
    return rows.groupBy("sensor_id", "seq").agg(event).select(
        "sensor_id", "seq", F.col("event.target_ip").alias("key"), F.col("event.timestamp_ms").alias("ts_ms")
    )


def numbering_gaps(events: DataFrame, block: int = BLOCK) -> DataFrame:
    """``(sensor_id, from_ms, to_ms, lost)`` for every gap in a sensor's numbers.

    A gap spans the times of the events on both sides, whichever is earlier.
    Numbers are ordered in blocks, so that a busy sensor fills many tasks; the
    blocks' first and last events are then compared with each other.
    """
    rows = events.select(
        "sensor_id", F.floor(F.col("seq") / block).alias("block"), F.struct("seq", "ts_ms").alias("event")
    )
    inside = rows.select("sensor_id", F.lag("event").over(Window.partitionBy("sensor_id", "block").orderBy("event")).alias("last"), "event")
    edges = rows.groupBy("sensor_id", "block").agg(F.min("event").alias("event"), F.max("event").alias("end"))
    between = edges.select("sensor_id", F.lag("end").over(Window.partitionBy("sensor_id").orderBy("block")).alias("last"), "event")
    return inside.unionByName(between).where("event.seq - last.seq > 1").select(
        "sensor_id",
        F.least("last.ts_ms", "event.ts_ms").alias("from_ms"),
        F.greatest("last.ts_ms", "event.ts_ms").alias("to_ms"),
        (F.col("event.seq") - F.col("last.seq") - 1).alias("lost"),
    )


def lost_around(alerts: DataFrame, events: DataFrame, gaps: DataFrame, size_ms: int = DEFAULT_WINDOW_MS) -> DataFrame:
    """``alerts`` with ``lost_events``: what the gaps that touch the window lost, of sensors that ever saw the key.

    Gaps that touch a window are those begun before its end, less those over
    before its start. Both are running totals along a sensor's time, so no gap
    is paired with a window.
    """
    alert = [F.col(name) for name in ("key", "window_start_ms", "window_count", "expected")]
    none, start = F.lit(0).cast("long"), F.col("window_start_ms")
    marks = gaps.select(
        "sensor_id",
        F.inline(
            F.array(
                F.struct(F.col("from_ms").alias("at_ms"), F.col("lost").alias("begun"), none.alias("over")),
                F.struct(F.col("to_ms").alias("at_ms"), none.alias("begun"), F.col("lost").alias("over")),
            )
        ),
    )
    watched = alerts.select(*alert).join(events.select("key", "sensor_id").distinct(), "key")
    edges = F.array(
        F.struct((start + size_ms).alias("at_ms"), F.lit(True).alias("is_end")), F.struct(start.alias("at_ms"), F.lit(False).alias("is_end"))
    )
    asked = watched.select("sensor_id", *alert, F.inline(edges))
    # At equal times the alert's edges come first: they ask for what lies strictly before them.
    before = Window.partitionBy("sensor_id").orderBy("at_ms", F.asc_nulls_last("is_end")).rowsBetween(Window.unboundedPreceding, 0)
    along = asked.unionByName(marks, allowMissingColumns=True).select(
        *alert, F.when(F.col("is_end"), F.sum("begun").over(before)).otherwise(-F.sum("over").over(before)).alias("lost"), "is_end"
    )
    return along.where("is_end is not null").groupBy(*alert).agg(F.coalesce(F.sum("lost"), none).alias("lost_events"))
