"""The detector through Spark: binding, counting and the ordered scan."""

import random
from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from surgescope.config import DEFAULT_CONFIG
from surgescope.functions.model import score_series
from surgescope.operators.binding import bind_events
from surgescope.operators.detector import carry_state, score, state_after
from surgescope.operators.windows import window_counts
from test_model import VECTORS


def counts_frame(spark, rows):
    return spark.createDataFrame(rows, "key string, window_start_ms long, window_count long")


def collect_by_key(df):
    out = {}
    for r in df.orderBy("key", "window_start_ms").collect():
        out.setdefault(r["key"], []).append(r)
    return out


def vector_rows(gap_every=0):
    rows = []
    for k, (counts, *_rest) in enumerate(VECTORS):
        t = 0
        for i, c in enumerate(counts):
            t += 1000 * (1 + (7 if gap_every and i % gap_every == 0 else 0))
            rows.append((f"key-{k}", t, c))
    return rows


def test_vectors_interleaved_with_gaps_in_any_order(spark):
    rows = vector_rows(gap_every=3)
    random.Random(7).shuffle(rows)
    got = collect_by_key(score(counts_frame(spark, rows), partitions=3))
    for k, (counts, preds, anomalies, alerts) in enumerate(VECTORS):
        series = got[f"key-{k}"]
        assert [r.window_count for r in series] == counts
        assert [r.prediction for r in series] == preds
        assert [r.n for r in series if r.is_anomaly] == anomalies
        assert [r.n for r in series if r.is_alert] == alerts


def test_scan_equals_step_function_across_small_arrow_batches(spark):
    rng = random.Random(3)
    rows = [(f"k{k}", 1000 * i, rng.choice([1, 2, 5, 50, 51, 80, 400])) for k in range(5) for i in range(60)]
    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = collect_by_key(score(counts_frame(spark, rows), partitions=2))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)
    for k in range(5):
        counts = [c for key, _, c in rows if key == f"k{k}"]
        _, cols = score_series(counts, None, DEFAULT_CONFIG)
        series = got[f"k{k}"]
        for name in ("n", "expected", "weight", "mean", "mean_sq", "prediction", "is_anomaly", "is_alert"):
            assert [r[name] for r in series] == cols[name], name


def test_resuming_from_saved_state_equals_whole_history(spark):
    rows = vector_rows()
    cut = 9000
    frame = counts_frame(spark, rows)
    whole = score(frame).where(F.col("window_start_ms") >= cut)
    saved = state_after(score(frame.where(F.col("window_start_ms") < cut)))
    resumed = score(frame.where(F.col("window_start_ms") >= cut), initial_state=saved)
    # a key that only appears after the cut starts fresh
    late_key = counts_frame(spark, [("late", 50_000, 3), ("late", 51_000, 4)])
    assert sorted(resumed.collect()) == sorted(whole.collect())
    fresh = score(late_key, initial_state=saved).collect()
    assert [r.n for r in sorted(fresh)] == [1, 2]


def test_saved_state_reaches_the_scan_without_arrays(spark):
    # With an array column, the cost of handing a batch to Python grows with the square of its rows.
    frame = counts_frame(spark, [("a", 1000, 3), ("a", 2000, 4)])
    resumed = score(frame, initial_state=state_after(score(frame)))
    given = resumed._jdf.queryExecution().analyzed().children().head().schema().simpleString()
    assert "seed:struct<" in given and "array<" not in given


def test_windows_come_with_the_one_before(spark):
    rows = [(f"k{k}", 1000 * i, 1 + (i * 7 + k) % 40) for k in range(4) for i in range(30)] + [("once", 0, 5), (None, 0, 2), (None, 1000, 3)]
    frame = counts_frame(spark, rows)
    columns = ["key", "n", "window_count", "expected", "previous_count", "previous_expected"]
    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = score(frame, partitions=2, columns=columns).collect()
        early = frame.where("window_start_ms < 9000")
        resumed = score(frame.where("window_start_ms >= 9000"), initial_state=state_after(score(early)), columns=columns).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)
    windows = {(r.key, r.n): (r.window_count, r.expected) for r in got}
    assert len(windows) == len(rows)
    assert all((r.previous_count, r.previous_expected) == windows.get((r.key, r.n - 1), (None, None)) for r in got)
    # Saved state does not hold the window before.
    assert len(resumed) == 4 * 21
    assert all((r.previous_count, r.previous_expected) == (windows[r.key, r.n - 1] if r.n > 10 else (None, None)) for r in resumed)


def test_empty_input_keeps_schema(spark):
    out = score(counts_frame(spark, []))
    assert out.count() == 0
    assert "is_alert" in out.columns


def test_binding_keeps_keys_exact_and_drops_nulls(spark):
    # made-up addresses: case, padding and an empty string are distinct keys
    rows = [
        ("s", "10.0.0.1", 999, 1),
        ("s", "10.0.0.1", 1000, 1),
        ("s", "10.0.0.1", 1000, 1),
        ("s", "10.0.0.1 ", 1000, 1),
        ("s", "FE80::1", 5, 1),
        ("s", "fe80::1", 5, 1),
        ("s", "", 0, 1),
        ("s", None, 5, 1),
        ("s", "10.0.0.2", None, 1),
    ]
    df = spark.createDataFrame(rows, "source_ip string, target_ip string, timestamp_ms long, received_ms long")
    got = {(r.key, r.window_start_ms): r.window_count for r in window_counts(bind_events(df)).collect()}
    assert got == {
        ("10.0.0.1", 0): 1,
        ("10.0.0.1", 1000): 2,
        ("10.0.0.1 ", 1000): 1,
        ("FE80::1", 0): 1,
        ("fe80::1", 0): 1,
        ("", 0): 1,
    }


def test_timestamp_ntz_is_read_as_utc(spark):
    df = spark.createDataFrame(
        [(datetime(2024, 1, 1, 0, 59, 59, 999000), "a"), (datetime(2024, 1, 1, 1, 0), "a")],
        "ts timestamp_ntz, event_type string",
    )
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = sorted(r.window_start_ms for r in window_counts(bind_events(df, "event_type", "ts"), "1 hour").collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [1704067200000, 1704070800000]


def test_negative_times_floor_to_their_window(spark):
    df = spark.createDataFrame([("k", -1), ("k", -1000), ("k", -1001)], "target_ip string, timestamp_ms long")
    got = sorted((r.window_start_ms, r.window_count) for r in window_counts(bind_events(df)).collect())
    assert got == [(-2000, 1), (-1000, 2)]


def test_chained_periods_equal_one_pass(spark):
    rows = vector_rows(gap_every=2) + [("late", 40_000, 5), ("late", 41_000, 6)]
    frame = counts_frame(spark, rows)
    cuts = [(None, 8000), (8000, 16000), (16000, None)]
    state, parts = None, []
    for lo, hi in cuts:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("window_start_ms") >= lo)
        if hi is not None:
            cond = cond & (F.col("window_start_ms") < hi)
        scored = score(frame.where(cond), initial_state=state).cache()
        parts.append(scored)
        state = carry_state(state, scored).cache()
    chained = sorted(r for p in parts for r in p.collect())
    assert chained == sorted(score(frame).collect())
    assert sorted(state.collect()) == sorted(state_after(score(frame)).collect())


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.dictionaries(
        st.text(min_size=0, max_size=3),
        st.lists(st.integers(min_value=1, max_value=300), min_size=1, max_size=25),
        min_size=1,
        max_size=4,
    ),
    st.randoms(use_true_random=False),
)
def test_scores_ignore_row_order_and_other_keys(spark, series, rnd):
    rows = [(k, 1000 * i * 3, c) for k, counts in series.items() for i, c in enumerate(counts)]
    rnd.shuffle(rows)
    got = collect_by_key(score(counts_frame(spark, rows), partitions=3))
    for key, counts in series.items():
        _, cols = score_series(counts, None, DEFAULT_CONFIG)
        assert [r.window_count for r in got[key]] == counts
        for name in ("n", "expected", "prediction", "is_anomaly", "is_alert", "mean"):
            assert [r[name] for r in got[key]] == cols[name], name


def test_scan_follows_the_session_shuffle_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    try:
        counts = spark.createDataFrame([("a", 0, 1)], "key string, window_start_ms long, window_count long")
        assert score(counts).rdd.getNumPartitions() == 37
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_only_flagged_windows_may_be_none(spark):
    counts = spark.createDataFrame([(k, w, 5) for k in "abcdefgh" for w in range(3)], "key string, window_start_ms long, window_count long")
    assert score(counts, only="is_alert").collect() == []


def test_carried_state_reads_the_scored_windows_once(spark):
    names = "key string, last_window_start_ms long, windows_seen long, mean double, mean_sq double, in_anomaly boolean"
    previous = spark.createDataFrame([("kept", 1000, 2, 3.0, 9.0, True), ("again", 1000, 2, 3.0, 9.0, False), (None, 1000, 1, 7.0, 49.0, False)], names)
    scored = score(counts_frame(spark, [("again", 5000, 4), ("new", 5000, 6), ("new", 6000, 6), (None, 5000, 8)])).cache()
    carried = carry_state(previous, scored)
    # A null key is no key's continuation, so both of its states stay.
    assert carried.columns == previous.columns
    assert sorted(carried.collect(), key=str) == sorted(state_after(scored).collect() + previous.where("key is null or key = 'kept'").collect(), key=str)
    assert carried._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 2
