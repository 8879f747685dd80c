"""Streaming detection jobs and their bounded replays over stored tables.

Every job is one streaming query: source, bind, watermark, window counts that
are given out once as windows close, and a ``foreachBatch`` function that scores
the closed windows from saved state and writes the sinks. The query functions here replay a stored table through that query
(``availableNow``), flush the last open windows with the end-of-input marker,
and return what the sinks hold.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgescope.config import DEFAULT_CONFIG, DEFAULT_WINDOW_MS, DetectorConfig
from surgescope.functions.timecols import MINUTE_MS, duration_ms
from surgescope.operators import messages as msg
from surgescope.operators.binding import bind_events
from surgescope.operators.count_feed import usable_count_rows
from surgescope.operators.windows import StreamClock, window_counts
from surgescope.session import run_dir, ship_package
from surgescope.sources.readers import read_table
from surgescope.sources.schemas import TABLE_SCHEMAS, TRAFFIC_COUNTS
from surgescope.sources.storage import join, list_names
from surgescope.streaming.detector import detector_sinks
from surgescope.streaming.open_windows import arrivals, close_windows
from surgescope.streaming.replay import (
    MARKER_KEY,
    MARKER_MS,
    drop_marker,
    marker_stream,
    replay_bounds,
    replay_glob,
    run_available,
    stage_replay,
    with_marker,
)
from surgescope.streaming.sinks import COUNT_SINKS, Writer, batch_folder, fanout, read_sink


@dataclass
class StreamRun:
    """Folders of one streaming job: sinks, detector state, open windows, checkpoint and marker source."""

    root: str

    @property
    def sinks(self) -> str:
        return join(self.root, "sinks")

    @property
    def state(self) -> str:
        return join(self.root, "state")

    @property
    def windows(self) -> str:
        return join(self.root, "windows")

    @property
    def checkpoint(self) -> str:
        return join(self.root, "checkpoint")

    @property
    def marker(self) -> str:
        return join(self.root, "marker")


def table_stream(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stored table of ``data_dir``, one file or a folder of part files, read as a file stream with its schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A file stream wants a folder or a pattern; this pattern matches the table's path alone.
    return reader.parquet(join(data_dir, f"{name}.parque[t]"))


def staged_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """The staged pieces of table ``name``; each run takes all pieces that are new to it, or so many files at a time."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(replay_glob(folder))


def sink_query(
    counts: DataFrame,
    run: StreamRun,
    config: DetectorConfig = DEFAULT_CONFIG,
    detect: bool = True,
    writers: Mapping[str, Writer] | None = None,
    clock: StreamClock | None = None,
):
    """Writer sending every micro-batch of closed windows to the sinks, scored first if ``detect``.

    With ``clock``, ``counts`` are the events of :func:`arrivals` on it, and are counted here.
    """
    ship_package(counts.sparkSession)
    write = detector_sinks(run.sinks, run.state, config, writers) if detect else fanout(run.sinks, COUNT_SINKS, writers)
    write = close_windows(write, run.windows, clock) if clock else write
    return counts.writeStream.foreachBatch(write).option("checkpointLocation", run.checkpoint).outputMode("append")


def detection_query(
    spark: SparkSession,
    bound: DataFrame,
    run: StreamRun,
    size=DEFAULT_WINDOW_MS,
    delay=0,
    config: DetectorConfig = DEFAULT_CONFIG,
    detect: bool = True,
    writers: Mapping[str, Writer] | None = None,
):
    """The stream writer: marker-extended bound events to sinks.

    ``bound`` is a stream of ``(key, ts_ms)``. With ``detect`` the closed
    window counts are scored and written to the scored, counts, predictions
    and alerts sinks; without it only counts are written. ``writers`` replaces
    the Parquet tables of the sinks it names. The session that starts the
    query must keep streaming state in RocksDB, as ``build_session`` sets up
    and :func:`run_available` sees to.
    """
    clock = StreamClock(duration_ms(size))
    events = arrivals(with_marker(spark, bound, run.marker), clock, delay)
    return sink_query(events, run, config, detect, writers, clock)


def replay(spark: SparkSession, writer, run: StreamRun, flush: bool = True, marker=None) -> int:
    """Run ``writer`` on all available input, then flush with the marker.

    ``marker`` is ``(row, schema)`` for queries whose marker source is not
    bound events. Returns the last micro-batch id before the flush (-1 when
    none ran).
    """
    run_available(spark, writer)
    before = last_batch(spark, run)
    if flush:
        if marker is None:
            drop_marker(spark, run.marker)
        else:
            drop_marker(spark, run.marker, *marker)
        run_available(spark, writer)
    return before


def last_batch(spark: SparkSession, run: StreamRun) -> int:
    """Id of the last committed micro-batch of ``run`` (-1 when none)."""
    ids = [int(f) for f in list_names(spark, join(run.checkpoint, "commits")) if f.isdigit()]
    return max(ids) if ids else -1


def sink_rows(spark: SparkSession, run: StreamRun, sink: str) -> DataFrame:
    """Every row a sink of ``run`` holds."""
    return read_sink(spark, run.sinks, sink).drop("batch_id")


def _traffic_bound(stream: DataFrame) -> DataFrame:
    return bind_events(stream, "target_ip", "timestamp_ms")


def _traffic_replay(
    spark: SparkSession, data_dir: str, job: str, detect: bool, flush: bool = True, delay=0
) -> tuple[StreamRun, int]:
    run = StreamRun(run_dir(spark, job))
    bound = _traffic_bound(table_stream(spark, data_dir, "traffic"))
    writer = detection_query(spark, bound, run, delay=delay, detect=detect)
    before = replay(spark, writer, run, flush)
    return run, before


def stream_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-window counts emitted once each, as windows close, then flushed."""
    run, _ = _traffic_replay(spark, data_dir, "stream-window-counts", detect=False)
    return sink_rows(spark, run, "counts")


def stream_watermark(spark: SparkSession, data_dir: str, delay=0) -> DataFrame:
    """Only the windows the shared watermark (``delay`` behind the largest
    event time) closed; no end-of-input flush."""
    run, _ = _traffic_replay(spark, data_dir, "stream-watermark", detect=False, flush=False, delay=delay)
    return sink_rows(spark, run, "counts")


def stream_flush(spark: SparkSession, data_dir: str) -> DataFrame:
    """The windows released only by the end-of-input flush."""
    run, before = _traffic_replay(spark, data_dir, "stream-flush", detect=False)
    return read_sink(spark, run.sinks, "counts").where(F.col("batch_id") > before).drop("batch_id")


def stream_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored windows of the streaming detector."""
    run, _ = _traffic_replay(spark, data_dir, "stream-detector", detect=True)
    return sink_rows(spark, run, "scored").select(
        "key", "window_start_ms", "window_count", "n", "expected", "prediction", "is_anomaly", "is_alert"
    )


def traffic_anomaly_stream(spark: SparkSession, data_dir: str, delay=0) -> DataFrame:
    """The streaming detection job with a watermark ``delay`` behind the
    largest event time; returns the alerts sink after the flush."""
    run, _ = _traffic_replay(spark, data_dir, "traffic-stream", detect=True, delay=delay)
    return sink_rows(spark, run, "alerts")


def stream_sink_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows held by each of the three sinks after one run."""
    run, _ = _traffic_replay(spark, data_dir, "stream-fanout", detect=True)
    parts = [
        sink_rows(spark, run, name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("sink"), "rows"
        )
        for name in ("counts", "predictions", "alerts")
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def events_stream_hourly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly event-type alerts computed by the streaming job."""
    run = StreamRun(run_dir(spark, "events-stream"))
    bound = bind_events(table_stream(spark, data_dir, "events"), "event_type", "ts")
    replay(spark, detection_query(spark, bound, run, size="1 hour"), run)
    return sink_rows(spark, run, "alerts")


def replay_pieces(spark: SparkSession, data_dir: str, job: str, pieces: int, detect: bool = True) -> StreamRun:
    """Replay traffic in arrival order as ``pieces`` micro-batches, stopping after each.

    Every micro-batch is a run of its own: a new query picks up the checkpoint
    of the one before, consumes the piece staged since, and stops. The last
    run also flushes the open windows. Returns the run's folders.
    """
    run = StreamRun(run_dir(spark, job))
    staged = join(run.root, "input")
    # Each piece is cut from the whole table, so only columns that the job reads are copied.
    table = read_table(spark, data_dir, "traffic").select("target_ip", "timestamp_ms", "received_ms")
    bounds = replay_bounds(table, "received_ms", pieces)

    def query():
        bound = bind_events(staged_stream(spark, staged, "traffic"), "target_ip", "timestamp_ms")
        return detection_query(spark, bound, run, detect=detect)

    for piece in range(pieces):
        stage_replay(table, staged, "received_ms", pieces, only=[piece], bounds=bounds)
        if piece < pieces - 1:
            run_available(spark, query(), continued=True)
    replay(spark, query(), run)
    return run


def stream_restart(spark: SparkSession, data_dir: str, pieces: int = 4) -> DataFrame:
    """Alerts of a streaming run stopped and restarted from its checkpoint
    after every piece; they equal those of one uninterrupted run over the same
    micro-batches."""
    return sink_rows(spark, replay_pieces(spark, data_dir, "stream-restart", pieces), "alerts")


def stream_caller_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """What three sinks supplied by the caller hold after the streaming job.

    The sinks here keep each micro-batch as an ORC table under its id, so a
    replayed micro-batch replaces itself. Returns ``(sink, key,
    window_start_ms, value)``.
    """
    run = StreamRun(run_dir(spark, "stream-caller-sinks"))
    kept = join(run.root, "kept")

    def keeper(name: str) -> Writer:
        return lambda rows, batch_id: rows.write.mode("overwrite").orc(batch_folder(kept, name, batch_id))

    values = {"counts": "window_count", "predictions": "prediction", "alerts": "window_count"}
    bound = _traffic_bound(table_stream(spark, data_dir, "traffic"))
    replay(spark, detection_query(spark, bound, run, writers={name: keeper(name) for name in values}), run)
    parts = [
        spark.read.schema(f"key string, window_start_ms long, {value} long")
        .orc(join(kept, name))
        .select(F.lit(name).alias("sink"), "key", "window_start_ms", F.col(value).alias("value"))
        for name, value in values.items()
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def stream_late_drop(spark: SparkSession, data_dir: str, pieces: int = 8) -> DataFrame:
    """Windows that lost rows because they arrived after the watermark closed them.

    The table is replayed in arrival order as ``pieces`` micro-batches with a
    zero-delay watermark and flushed at the end. Each window's streamed count
    is compared with its count over the whole table: ``(key,
    window_start_ms, window_count, emitted_count, dropped_rows)`` for every
    window with ``dropped_rows > 0`` (``emitted_count`` 0 when the stream
    emitted nothing for it).
    """
    run = replay_pieces(spark, data_dir, "stream-late-drop", pieces, detect=False)
    emitted = sink_rows(spark, run, "counts").withColumnRenamed("window_count", "emitted_count")
    full = window_counts(bind_events(read_table(spark, data_dir, "traffic")))
    k = ["key", "window_start_ms"]
    return (
        full.join(emitted, k, "left")
        .select(*k, "window_count", F.coalesce("emitted_count", F.lit(0)).alias("emitted_count"))
        .withColumn("dropped_rows", F.col("window_count") - F.col("emitted_count"))
        .where(F.col("dropped_rows") > 0)
    )


def stream_message_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming detection over the raw JSON message feed.

    Payloads are parsed with the event schema; invalid messages go, once per
    log position, to a quarantine sink written by a second query; valid
    messages are deduplicated on their log position across micro-batches
    before they are counted and scored. Returns the alerts sink.
    """
    run = StreamRun(run_dir(spark, "message-stream"))
    parsed = msg.parse_messages(table_stream(spark, data_dir, "traffic_messages"))
    quarantine = (
        msg.quarantine(parsed)
        .writeStream.format("parquet")
        .option("path", join(run.root, "quarantine"))
        .option("checkpointLocation", join(run.root, "quarantine-checkpoint"))
    )
    run_available(spark, quarantine)
    valid = parsed.where(F.col("reason").isNull()).dropDuplicates(msg.POSITION)
    bound = bind_events(valid, "target_ip", "timestamp_ms")
    # Counted in streaming state, so that the positions seen are kept only once.
    replay(spark, sink_query(window_counts(with_marker(spark, bound, run.marker)), run), run)
    return sink_rows(spark, run, "alerts")


# Allowed lateness of collector reports, on the window start (10 minutes).
COUNT_FEED_DELAY_MS = 600_000


def stream_count_feed_detection(
    spark: SparkSession, data_dir: str, delay_ms: int = COUNT_FEED_DELAY_MS
) -> DataFrame:
    """Streaming detection on the collectors' per-minute count feed.

    Rows are resolved per collector (latest ``emitted_ms`` wins) and summed
    over collectors inside event-time windows that close ``delay_ms`` after
    their end; each closed minute is then scored once, in time order per
    address. Returns the scored rows.
    """
    run = StreamRun(run_dir(spark, "count-stream"))
    rows = usable_count_rows(table_stream(spark, data_dir, "traffic_counts"))
    rows = rows.unionByName(marker_stream(spark, run.marker, TRAFFIC_COUNTS))
    clock = StreamClock(MINUTE_MS)
    latest = (
        rows.withColumns(clock.columns(F.col("window_start_ms")))
        .withWatermark("event_time", f"{delay_ms} milliseconds")
        .groupBy("collector", "ip", *clock.group())
        .agg(F.max_by("window_count", "emitted_ms").alias("window_count"))
    )
    merged = latest.groupBy("ip", "w", "outside").agg(F.sum("window_count").alias("window_count"))
    writer = sink_query(merged.select(F.col("ip").alias("key"), clock.start(), "window_count"), run)
    marker = ((MARKER_KEY, MARKER_KEY, MARKER_MS, 1, MARKER_MS), TRAFFIC_COUNTS)
    replay(spark, writer, run, marker=marker)
    return sink_rows(spark, run, "scored").select(
        "key", "window_start_ms", "window_count", "prediction", "is_anomaly", "is_alert"
    )
