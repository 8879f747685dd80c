"""Second looks at alerts, against brute force over collected rows."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from surgescope.config import DetectorConfig
from surgescope.functions.model import step
from surgescope.operators import review
from surgescope.operators.detector import score
from surgescope.plans import review as jobs
from surgescope.plans import traffic


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_alert_senders(spark, data_dir):
    rows = traffic.traffic(spark, data_dir).where("target_ip is not null and timestamp_ms is not null").collect()
    parts, first = defaultdict(Counter), {}
    for r in rows:
        parts[r.target_ip, r.timestamp_ms // 1000 * 1000][r.source_ip] += 1
        pair = (r.target_ip, r.source_ip)
        first[pair] = min(first.get(pair, r.timestamp_ms), r.timestamp_ms)
    want = [
        (a.key, a.window_start_ms, s, n, n / a.window_count, None if s is None else first[a.key, s] >= a.window_start_ms)
        for a in traffic.traffic_anomaly_detection(spark, data_dir).collect()
        for s, n in parts[a.key, a.window_start_ms].items()
    ]
    got = [tuple(r) for r in jobs.alert_source_breakdown(spark, data_dir).collect()]
    assert sorted(got, key=str) == sorted(want, key=str) and want


def test_backtest_agrees_with_the_detector(spark, data_dir):
    got = {(r.window_ms, r.threshold_pct): r for r in jobs.detector_backtest(spark, data_dir).collect()}
    assert len(got) == 12
    for size in (1000, 60_000):
        for threshold in (30, 100):
            scored = traffic.detect(traffic.traffic(spark, data_dir), size=size, config=DetectorConfig(threshold_pct=threshold))
            want = scored.agg(
                F.count_if(F.col("n") >= 10), F.count_if("is_anomaly"), F.count_if("is_alert"), F.count_distinct(F.when(F.col("is_alert"), F.col("key")))
            ).first()
            assert tuple(got[size, threshold])[2:] == tuple(want)


def test_backtest_shuffles_sums_instead_of_windows(spark):
    # The first key is abnormal twice in a row, the second ends normal; a null key and an empty table count too.
    series = {"a": [10] * 12 + [20, 40, 10], "b": [10] * 12 + [14, 10], None: [10] * 9 + [30]}
    rows = [(k, 1000 * i, c) for k, counts in series.items() for i, c in enumerate(counts)]
    counts = spark.createDataFrame(rows, "key string, window_start_ms long, window_count long")
    columns = ["key", "n", "window_count", "expected", "previous_count", "previous_expected"]
    found = review.backtest(score(counts, columns=columns), [30, 100])
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan and plan.count("Aggregate") == 2
    for row, threshold in zip(found.collect(), [30, 100]):
        scored = score(counts, DetectorConfig(threshold_pct=threshold))
        alerting = scored.where("is_alert").select("key").distinct().count()
        want = scored.agg(F.count_if(F.col("n") >= 10), F.count_if("is_anomaly"), F.count_if("is_alert")).first()
        assert tuple(row) == (threshold, *want, alerting)
    assert [tuple(r) for r in review.backtest(score(counts.limit(0), columns=columns), [30]).collect()] == [(30, 0, 0, 0, 0)]


def test_restatement_compares_both_sides(spark, data_dir):
    cut, table = jobs.PUBLISHED_MS, traffic.traffic(spark, data_dir)

    def outputs(events):
        found = {}
        for r in traffic.detect(events).where(F.col("window_start_ms") + 1000 <= cut).collect():
            at = (r.key, r.window_start_ms)
            found["count", *at], found["prediction", *at] = r.window_count, r.prediction
            if r.is_alert:
                found["alert", *at] = r.window_count
        return found

    old, new = outputs(table.where(F.col("received_ms") < cut)), outputs(table)
    want = {(*k, old.get(k), new.get(k)) for k in old.keys() | new.keys() if old.get(k) != new.get(k)}
    got = [tuple(r) for r in jobs.late_arrival_restatement(spark, data_dir).collect()]
    assert set(got) == want and len(got) == len(want)


def test_outages(spark):
    minute = 60_000
    # made-up series: "a" falls silent twice, "b" for good, "c" is too young to be tested
    series = {"a": [20] * 12 + [0] * 3 + [20] * 9 + [0] * 40 + [20], "b": [5] * 15, "c": [9, 0, 9]}
    rows = [(k, i * minute, n) for k, counts in series.items() for i, n in enumerate(counts) if n]
    want = []
    for key, counts in series.items():
        state, run = None, None
        for i, n in enumerate(counts + [0] * (65 - len(counts))):
            state, fields = step(state, n, DetectorConfig(least_count=0))
            if n and run:
                want.append((*run, i * minute))
            run = None if n else run or ((key, i * minute, fields[2]) if fields[8] else None)
        if run:
            want.append((*run, None))
    got = review.outages(spark.createDataFrame(rows, "key string, window_start_ms long, window_count long"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str) and len(want) >= 3
    assert review.outages(got.selectExpr("key", "window_start_ms", "expected as window_count").limit(0)).count() == 0


def test_aliases(spark):
    # made-up addresses
    keys = ["FE80::1", "fe80::1", " fe80::1\u00a0", "fe\u200b80::1", "10.0.0.1", "", " ", "a b", "ab"]
    counts = spark.createDataFrame([(k, w, 2) for k in keys for w in (0, 1000)], "key string, window_start_ms long, window_count long")
    got = {r.key: (r.address, r.windows, r.events) for r in review.key_aliases(counts).collect()}
    assert got == {**{k: ("fe80::1", 2, 4) for k in keys[:4]}, "": ("", 2, 4), " ": ("", 2, 4)}


def test_alias_report_covers_both_feeds(spark, data_dir):
    rows = jobs.key_alias_report(spark, data_dir).collect()
    assert {r.feed for r in rows} <= {"traffic", "messages"}
    assert min(Counter((r.feed, r.address) for r in rows).values(), default=2) >= 2


def test_no_step_of_alert_senders_gathers_a_key(spark):
    alerts = spark.createDataFrame([("busy", 0, 3)], "key string, window_start_ms long, window_count long")
    events = spark.createDataFrame([("busy", "a", 1), ("busy", "a", 2), ("busy", None, 3), ("busy", "a", 5000)], "key string, source_ip string, ts_ms long")
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        found = review.alert_senders(alerts, events)
        plan = found._jdf.queryExecution().executedPlan().toString()
        rows = sorted(tuple(r) for r in found.select("source_ip", "events", "first_contact").fillna("", ["source_ip"]).collect())
    finally:
        spark.conf.set(name, before)
    assert rows == [("", 1, None), ("a", 2, True)]
    assert "hashpartitioning(key" in plan
    assert not re.search(r"hashpartitioning\(key#\d+, \d+\)", plan)
