"""Streaming jobs: watermark timing, flush, restart, idempotent sinks, and
equality with the batch jobs on the same tables."""

import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows
from surgescope.operators.binding import bind_events
from surgescope.operators.detector import score, state_after
from surgescope.operators.windows import StreamClock, window_counts
from surgescope.plans import count_feed, messages, traffic
from surgescope.session import run_dir
from surgescope.sources.readers import read_table
from surgescope.sources.schemas import TRAFFIC, TRAFFIC_COUNTS
from surgescope.sources.storage import join
from surgescope.streaming import detector, jobs
from surgescope.streaming.open_windows import arrivals
from surgescope.streaming.replay import drop_marker, run_available, stage_replay
from surgescope.streaming.sinks import fanout, read_sink

BASE = 1704067200000


def test_late_rows_and_last_window(spark):
    run = jobs.StreamRun(run_dir(spark, "test-late"))
    staged = join(run.root, "input")
    # made-up event times, one file per micro-batch
    files = [[100, 2500], [200], [300, 2100], [3500]]
    for i, times in enumerate(files):
        rows = [("s", "k", BASE + t, BASE + t) for t in times]
        spark.createDataFrame(rows, TRAFFIC).coalesce(1).write.parquet(join(staged, f"piece-{i:05d}"))
    bound = bind_events(jobs.staged_stream(spark, staged, "traffic", 1))
    writer = jobs.detection_query(spark, bound, run, detect=False)
    run_available(spark, writer)
    counts = {(r.window_start_ms - BASE, r.window_count) for r in jobs.sink_rows(spark, run, "counts").collect()}
    assert counts == {(0, 2), (2000, 2)}
    drop_marker(spark, run.marker)
    run_available(spark, writer)
    counts = {(r.window_start_ms - BASE, r.window_count) for r in jobs.sink_rows(spark, run, "counts").collect()}
    assert counts == {(0, 2), (2000, 2), (3000, 1)}


def test_replayed_micro_batch_overwrites_its_own_output(spark):
    out = run_dir(spark, "test-fanout")
    batch = spark.createDataFrame([("k", 0, 3)], "key string, window_start_ms long, window_count long")
    write = fanout(out, {"counts": lambda df: df})
    write(batch, 4)
    write(batch, 4)
    write(batch.limit(0), 5)
    assert [tuple(r) for r in read_sink(spark, out, "counts").collect()] == [("k", 0, 3, 4)]


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return f"{data_root}/odd"


def test_stream_equals_batch_on_dirty_traffic(spark, odd_dir):
    assert_same_rows(
        jobs.stream_detector(spark, odd_dir).toPandas(),
        traffic.scored_windows(spark, odd_dir)
        .select("key", "window_start_ms", "window_count", "n", "expected", "prediction", "is_anomaly", "is_alert")
        .toPandas(),
    )


def test_watermark_and_flush_split_the_counts(spark, data_root):
    d = f"{data_root}/sf0.001"
    closed = jobs.stream_watermark(spark, d)
    flushed = jobs.stream_flush(spark, d)
    assert closed.join(flushed, ["key", "window_start_ms"]).count() == 0
    assert_same_rows(closed.unionByName(flushed).toPandas(), traffic.window_counts(spark, d).toPandas())
    last = traffic.traffic(spark, d).agg(F.max("timestamp_ms")).first()[0]
    assert all(r.window_start_ms + 1000 > last for r in flushed.collect())


def test_restart_equals_uninterrupted_run(spark, data_root):
    d = f"{data_root}/sf0.001"
    restarted = jobs.replay_pieces(spark, d, "test-restart", 4)
    whole = jobs.StreamRun(run_dir(spark, "test-whole"))
    staged = join(whole.root, "input")
    stage_replay(read_table(spark, d, "traffic"), staged, "received_ms", 4)
    bound = bind_events(jobs.staged_stream(spark, staged, "traffic", 1))
    jobs.replay(spark, jobs.detection_query(spark, bound, whole), whole)
    assert "source_ip" not in spark.read.parquet(join(restarted.root, "input", "piece-00000")).columns
    for sink in ("counts", "predictions", "alerts", "scored"):
        a = jobs.sink_rows(spark, restarted, sink)
        b = jobs.sink_rows(spark, whole, sink)
        assert a.count() == a.dropDuplicates(["key", "window_start_ms"]).count()
        assert sorted(a.collect()) == sorted(b.collect()), sink


def test_times_before_1970_are_counted(spark):
    run = jobs.StreamRun(run_dir(spark, "test-early"))
    staged = join(run.root, "input")
    rows = [("s", "k", t, 0) for t in (-1500, -1001, 5, 2500)]
    early = spark.createDataFrame(rows, TRAFFIC)
    early.write.parquet(join(staged, "piece-00000"))
    bound = bind_events(jobs.staged_stream(spark, staged, "traffic"))
    jobs.replay(spark, jobs.detection_query(spark, bound, run, detect=False), run)
    assert sorted(jobs.sink_rows(spark, run, "counts").collect()) == sorted(window_counts(bind_events(early)).collect())


def test_times_no_timestamp_can_hold(spark):
    """Nanoseconds taken for milliseconds: counted like other times at first, late after that, and never in the way."""
    run = jobs.StreamRun(run_dir(spark, "test-nanoseconds"))
    staged = join(run.root, "input")
    wild = [BASE * 1_000_000 + 5, BASE * 1_000_000 + 7, -BASE * 1_000_000]
    pieces = [[("s", "k", t, 0) for t in times] for times in ([*wild, BASE], [BASE + 5000], [BASE + 7000, *wild])]
    for i, rows in enumerate(pieces):
        spark.createDataFrame(rows, TRAFFIC).coalesce(1).write.parquet(join(staged, f"piece-{i:05d}"))
    bound = bind_events(jobs.staged_stream(spark, staged, "traffic", 1))
    jobs.replay(spark, jobs.detection_query(spark, bound, run), run)
    used = spark.createDataFrame([*pieces[0], *pieces[1], pieces[2][0]], TRAFFIC)
    assert sorted(jobs.sink_rows(spark, run, "counts").collect()) == sorted(window_counts(bind_events(used)).collect())


def test_count_feed_before_1970(spark, tmp_path):
    """Made-up reports of a clock that starts before 1970."""
    minutes = [-180_000, -60_000, 0, 60_000]
    rows = [("c", "k", t, 5 + i, t // 1000) for i, t in enumerate(minutes)]
    spark.createDataFrame(rows, TRAFFIC_COUNTS).write.parquet(f"{tmp_path}/traffic_counts.parquet")
    streamed = jobs.stream_count_feed_detection(spark, str(tmp_path))
    assert_same_rows(streamed.toPandas(), count_feed.count_feed_detection(spark, str(tmp_path)).toPandas())
    assert streamed.count() == 4


def test_state_is_read_from_the_micro_batches_before(spark, monkeypatch):
    """Scoring in micro-batches equals one scan, also when some are replayed and some keys pause."""
    monkeypatch.setattr(detector, "WHOLE_STATE_EVERY", 3)
    root = run_dir(spark, "test-state")
    write = detector.detector_sinks(join(root, "sinks"), join(root, "state"))
    schema = "key string, window_start_ms long, window_count long"
    rows = [(k, t * 1000, 10 + (t * 7 + ord(k)) % 23) for t in range(64) for k in "abc" if k != "b" or t // 8 in (0, 6)]
    for batch_id in range(8):
        part = spark.createDataFrame([r for r in rows if r[1] // 8000 == batch_id], schema)
        for _ in range(2 if batch_id in (3, 4) else 1):
            write(part, batch_id)
    write(spark.createDataFrame([], schema), 8)
    streamed = read_sink(spark, join(root, "sinks"), "scored").drop("batch_id")
    whole = score(spark.createDataFrame(rows, schema))
    assert sorted(streamed.collect()) == sorted(whole.collect())
    assert sorted(detector.saved_state(spark, join(root, "state"), 9).collect()) == sorted(state_after(whole).collect())


def test_an_idle_micro_batch_saves_no_state(spark):
    """The first windows then go through the scan without a column for state."""
    root = run_dir(spark, "test-idle")
    write = detector.detector_sinks(join(root, "sinks"), join(root, "state"))
    rows = spark.createDataFrame([("k", 0, 3)], "key string, window_start_ms long, window_count long")
    write(rows.limit(0), 0)
    assert detector.saved_state(spark, join(root, "state"), 1) is None
    write(rows, 1)
    write(rows.limit(0), 2)
    assert [r.windows_seen for r in detector.saved_state(spark, join(root, "state"), 3).collect()] == [1]


def test_events_get_their_window_without_a_window_expression(spark):
    """Only the rows that close windows need one; events are too many for it."""
    root = run_dir(spark, "test-arrivals")
    spark.createDataFrame([("k", BASE)], "key string, ts_ms long").write.parquet(root)
    bound = spark.readStream.schema("key string, ts_ms long").parquet(root)
    plan = arrivals(bound, StreamClock(1000))._jdf.queryExecution().analyzed().toString()
    assert plan.count("named_struct(start") == 1


def test_caller_sinks_hold_what_the_tables_would(spark, data_root):
    d = f"{data_root}/sf0.001"
    kept = jobs.stream_caller_sinks(spark, d)
    scored = traffic.scored_windows(spark, d)
    want = scored.selectExpr("key", "window_start_ms", "stack(3, 'counts', window_count, 'predictions', prediction, 'alerts', if(is_alert, window_count, null)) as (sink, value)")
    assert_same_rows(kept.toPandas(), want.where("value is not null").toPandas())


def test_feed_streams_equal_batch(spark, data_root):
    d = f"{data_root}/sf0.001"
    assert jobs.events_stream_hourly_alerts(spark, d).count() == 103
    assert_same_rows(
        jobs.stream_count_feed_detection(spark, d).toPandas(),
        count_feed.count_feed_detection(spark, d).toPandas(),
    )


def test_message_stream_raises_the_batch_alerts(spark, data_root):
    d = f"{data_root}/sf0.01"
    want = messages.message_anomaly_detection(spark, d).toPandas()
    assert len(want)
    assert_same_rows(jobs.stream_message_detection(spark, d).toPandas(), want)


def test_sink_fanout_counts(spark, data_root):
    d = f"{data_root}/sf0.001"
    rows = {r.sink: r.rows for r in jobs.stream_sink_fanout(spark, d).collect()}
    assert rows["counts"] == rows["predictions"] == traffic.window_counts(spark, d).count()
    assert rows["alerts"] == traffic.traffic_anomaly_detection(spark, d).count()


def test_watermark_delay_holds_windows_open(spark):
    run = jobs.StreamRun(run_dir(spark, "test-delay"))
    staged = join(run.root, "input")
    rows = [("s", "k", BASE + t, BASE + t) for t in (100, 1500, 2600, 5200)]
    spark.createDataFrame(rows, TRAFFIC).coalesce(1).write.parquet(join(staged, "piece-00000"))
    bound = bind_events(jobs.staged_stream(spark, staged, "traffic", 1))
    writer = jobs.detection_query(spark, bound, run, delay="2500 milliseconds", detect=False)
    run_available(spark, writer)
    closed = sorted(r.window_start_ms - BASE for r in jobs.sink_rows(spark, run, "counts").collect())
    assert closed == [0, 1000]
    drop_marker(spark, run.marker)
    run_available(spark, writer)
    closed = sorted(r.window_start_ms - BASE for r in jobs.sink_rows(spark, run, "counts").collect())
    assert closed == [0, 1000, 2000, 5000]


def test_late_drop_report_accounts_for_every_row(spark, odd_dir):
    report = jobs.stream_late_drop(spark, odd_dir, pieces=4).cache()
    full = traffic.window_counts(spark, odd_dir)
    kept = full.agg(F.sum("window_count")).first()[0]
    dropped = report.agg(F.sum("dropped_rows")).first()[0] or 0
    emitted_in_report = report.agg(F.sum("emitted_count")).first()[0] or 0
    untouched = full.join(report, ["key", "window_start_ms"], "left_anti").agg(F.sum("window_count")).first()[0] or 0
    assert dropped > 0
    assert untouched + emitted_in_report + dropped == kept
    assert report.where("emitted_count > window_count or dropped_rows <= 0").count() == 0


def test_stream_state_carries_across_small_arrow_batches(spark, data_root):
    d = f"{data_root}/sf0.001"
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    previous = spark.conf.get(key)
    spark.conf.set(key, "50")
    try:
        streamed = jobs.stream_detector(spark, d).toPandas()
    finally:
        spark.conf.set(key, previous)
    batch = traffic.scored_windows(spark, d).select(
        "key", "window_start_ms", "window_count", "n", "expected", "prediction", "is_anomaly", "is_alert"
    )
    assert_same_rows(streamed, batch.toPandas())


def test_stream_reads_a_table_stored_as_part_files(spark, data_root, tmp_path):
    small = f"{data_root}/sf0.001"
    spark.read.parquet(f"{small}/traffic.parquet").repartition(3).write.parquet(f"{tmp_path}/traffic.parquet")
    parts = jobs.stream_window_counts(spark, str(tmp_path))
    assert parts.count() == jobs.stream_window_counts(spark, small).count() > 0


def test_streams_write_their_state_without_counting_its_rows(spark):
    name = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
    before, seen = spark.conf.get(name, None), []
    spark.conf.set(name, "true")
    try:
        run = jobs.StreamRun(run_dir(spark, "test-state-rows"))
        spark.createDataFrame([("k", BASE)], "key string, ts_ms long").write.parquet(join(run.root, "input"))
        rows = spark.readStream.schema("key string, ts_ms long").parquet(join(run.root, "input"))
        writer = window_counts(rows).writeStream.option("checkpointLocation", run.checkpoint)
        run_available(spark, writer.foreachBatch(lambda batch, _: seen.append((batch.count(), batch.sparkSession.conf.get(name)))))
        assert {setting for _, setting in seen} == {"false"}
        assert spark.conf.get(name) == "true"
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)
