"""Count events per key and tumbling event-time window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surgescope.config import DEFAULT_WINDOW_MS
from surgescope.functions.timecols import DAY_MS, duration_ms, floor_to

#: Streams count on times moved about 2,000 years ahead: a watermark starts at 1970, so earlier times would be late.
AHEAD_MS = 730_000 * DAY_MS
#: The last time a stream's clock follows, about the year 255,000; a Spark timestamp can hold it.
LAST_MS = 8_000_000_000_000_000


class StreamClock:
    """Event times of a stream, and the windows of ``size_ms`` they fall into.

    Times outside Spark's timestamps, such as nanoseconds taken for
    milliseconds, must neither stop the stream nor close every window before
    them. They get the first window of all, with their true start as part of
    the group: counted like any other time until the watermark first moves, and
    dropped as late from then on. Closing first, they are also scored before
    windows that are still open.
    """

    def __init__(self, size_ms: int) -> None:
        self.size_ms = size_ms
        self.ahead_ms = -(-AHEAD_MS // size_ms) * size_ms

    def columns(self, ms: Column) -> dict[str, Column]:
        """``event_time``, on which a watermark is set, and ``outside``, the start of windows the clock can't reach."""
        reached = ms.between(-self.ahead_ms, LAST_MS)
        return {
            "event_time": F.timestamp_millis(F.when(reached, ms + self.ahead_ms).otherwise(0)),
            "outside": F.when(~reached, floor_to(ms, self.size_ms)),
        }

    def group(self) -> list[Column]:
        """What to group by, beside the key, to count per window."""
        return [F.window("event_time", f"{self.size_ms} milliseconds").alias("w"), F.col("outside")]

    def start(self, clock_ms: Column | None = None) -> Column:
        """The start of a group's window in epoch milliseconds; ``clock_ms`` is its start on this clock, if not in ``w``."""
        clock_ms = F.unix_millis("w.start") if clock_ms is None else clock_ms
        return F.coalesce("outside", clock_ms - self.ahead_ms).alias("window_start_ms")


def window_counts(bound: DataFrame, size=DEFAULT_WINDOW_MS, delay=0) -> DataFrame:
    """``(key, window_start_ms, window_count)`` for every non-empty window.

    ``bound`` comes from :func:`bind_events`. Windows are ``[start, start +
    size)`` aligned to the epoch; every row counts, repeats included.

    In batch this is one aggregation: Spark combines counts inside each input
    partition before the shuffle, so only per-window partial counts cross the
    network however hot a key is. On a stream a watermark ``delay`` behind the
    largest event time seen closes windows; each window is emitted once, in
    append mode, when the watermark passes its end, and rows for windows
    already closed are dropped. :class:`StreamClock` tells what happens to
    times that no timestamp can hold.
    """
    size_ms = duration_ms(size)
    if not bound.isStreaming:
        return bound.groupBy(
            "key", floor_to(F.col("ts_ms"), size_ms).alias("window_start_ms")
        ).agg(F.count(F.lit(1)).alias("window_count"))
    clock = StreamClock(size_ms)
    return (
        bound.select("key", *[c.alias(name) for name, c in clock.columns(F.col("ts_ms")).items()])
        .withWatermark("event_time", f"{duration_ms(delay, allow_zero=True)} milliseconds")
        .groupBy("key", *clock.group())
        .agg(F.count(F.lit(1)).alias("window_count"))
        .select("key", clock.start(), "window_count")
    )
