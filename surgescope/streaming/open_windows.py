"""Window counts of a stream, kept in tables until the watermark closes their windows.

Spark's watermark decides which windows are closed and which events are late.
For that its streaming state holds one row for each window, however many keys
the window has. The counts by key are plain tables: a micro-batch writes those
of its own events once, and reads what earlier ones left open.

A micro-batch reads only tables of the one before and replaces its own when it
is replayed. Tables of earlier micro-batches are not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgescope.functions.timecols import duration_ms, floor_to
from surgescope.operators.windows import StreamClock
from surgescope.sources.storage import exists
from surgescope.streaming.sinks import Writer, batch_folder

_OPEN = "key string, clock_ms long, outside long, window_count long"
_WINDOW = ["clock_ms", "outside"]


def arrivals(bound: DataFrame, clock: StreamClock, delay=0) -> DataFrame:
    """The window of every event of the stream ``bound``, and a row without a key for each window that closes.

    A window closes once, when the watermark ``delay`` behind the largest event
    time passes its end. Events that come later close nothing.
    """
    timed = bound.select("key", *[c.alias(name) for name, c in clock.columns(F.col("ts_ms")).items()])
    start = F.unix_millis("w.start").alias("clock_ms")
    # The same start by whole numbers, which costs less for every event than a window does.
    events = timed.select("key", floor_to(F.unix_millis("event_time"), clock.size_ms).alias("clock_ms"), "outside")
    closed = (
        timed.withWatermark("event_time", f"{duration_ms(delay, allow_zero=True)} milliseconds")
        .groupBy(*clock.group())
        .agg(F.count(F.lit(1)).alias("events"))
        .select(F.lit(None).cast("string").alias("key"), start, "outside")
    )
    return events.unionByName(closed)


def close_windows(write: Writer, folder: str, clock: StreamClock) -> Writer:
    """A ``foreachBatch`` function for :func:`arrivals` that gives ``write`` the counts of the windows that close.

    ``write`` gets ``(key, window_start_ms, window_count)`` rows, one for each
    key and window. Counts of open windows are kept under ``folder``.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def table(name: str, of: int = batch_id) -> str:
            return batch_folder(folder, name, of)

        def counts(path: str) -> DataFrame:
            return spark.read.schema(_OPEN).parquet(path)

        def closings(of: int) -> tuple[DataFrame | None, int | None]:
            """The windows that closed in a micro-batch, and the last of them."""
            if not exists(spark, table("closed", of)):
                return None, None
            rows = spark.read.schema("clock_ms long, outside long").parquet(table("closed", of))
            return rows, rows.agg(F.max("clock_ms")).first()[0]

        counted = batch.groupBy("key", *_WINDOW).agg(F.count(F.lit(1)).alias("window_count"))
        counted.write.mode("overwrite").parquet(table("arrived"))
        arrived = counts(table("arrived"))
        # A table of their own, so that Spark knows how few they are when it joins them.
        arrived.where("key is null").select(*_WINDOW).write.mode("overwrite").parquet(table("closed"))
        closed, last = closings(batch_id)

        # Up to the last closed window, all have closed; events that are still there came too late.
        _, ended = closings(batch_id - 1)
        paths = [p for p in (table("arrived", batch_id - 1), table("left", batch_id - 1)) if exists(spark, p)]
        before = [counts(p).where("key is not null") for p in paths]
        before = [part if ended is None else part.where(F.col("clock_ms") > ended) for part in before]
        before = [part for part in before if not part.isEmpty()]
        if before:
            left = before[0] if len(before) == 1 else before[0].unionByName(before[1])
            left = left if last is None else left.where(F.col("clock_ms") > last)
            left.write.mode("overwrite").parquet(table("left"))

        now = arrived.where("key is not null")
        if last is None:
            write(now.where(F.lit(False)).select("key", clock.start(F.col("clock_ms")), "window_count"), batch_id)
            return
        parts = before if before and now.isEmpty() else [*before, now]
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
        same = [rows[name].eqNullSafe(closed[name]) for name in _WINDOW]
        rows = rows.join(closed, same, "left_semi")
        if len(parts) > 1:
            rows = rows.groupBy("key", *_WINDOW).agg(F.sum("window_count").alias("window_count"))
        write(rows.select("key", clock.start(F.col("clock_ms")), "window_count"), batch_id)

    return write_batch
