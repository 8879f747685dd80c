"""Message feed, collector count feed, scenario catalogue and published table."""

import json

from pyspark.sql import functions as F

from surgescope.operators import messages as msg
from surgescope.operators import published as pub
from surgescope.operators.binding import bind_events
from surgescope.operators.count_feed import merge_counts
from surgescope.operators.detector import score
from surgescope.operators.scenarios import expand_scenarios, scenario_counts, scenario_events, to_epochs
from surgescope.operators.windows import window_counts
from surgescope.sources.schemas import SCENARIO_SEGMENTS, TRAFFIC_COUNTS, TRAFFIC_MESSAGES


def message_rows(spark, payloads):
    rows = [(p % 3, o, 1000 + o, text) for o, (p, text) in enumerate(payloads)]
    return spark.createDataFrame(rows, TRAFFIC_MESSAGES)


def test_parse_reasons(spark):
    # made-up payloads, including deliberately broken ones
    payloads = [
        (0, '{"sourceIP":"a","targetIP":"t1","timestampInMilliseconds":1500}'),
        (0, '{"timestampInMilliseconds":1600,"extra":"' + "x" * 500 + '","targetIP":"t1"}'),
        (0, '{"sourceIP":7,"targetIP":"\\u200bt1","timestampInMilliseconds":1700}'),
        (0, '{"sourceIP":"a","targetIP":5,"timestampInMilliseconds":1}'),
        (0, '{"sourceIP":"a","timestampInMilliseconds":1}'),
        (0, '{"sourceIP":"a","targetIP":null,"timestampInMilliseconds":1}'),
        (0, '{"targetIP":"t","timestampInMilliseconds":null}'),
        (0, '{"targetIP":"t"}'),
        (0, '{"targetIP":"t","timestampInMilliseconds":"12"}'),
        (0, '{"targetIP":"t","timestampInMilliseconds":12.5}'),
        (0, '{"targetIP":"t","timestampInMilliseconds":1e3}'),
        (0, '{"targetIP":"t","timestampInMil'),
        (0, ""),
        (0, "[1, 2]"),
        (0, "not json"),
        (0, '{"TargetIP":"t","timestampInMilliseconds":1}'),
        *[(0, '{"targetIP":"t","timestampInMilliseconds":1}' + rest) for rest in (" trailing", "}", "]", '{"a":1}', ",{}")],
        (0, "{'targetIP':'t','timestampInMilliseconds':1}"),
        (0, '{"a":bad,"targetIP":"t","timestampInMilliseconds":1}'),
        (0, ' {"a":1,"a":{"b":1,"b":2},"targetIP":"t","timestampInMilliseconds":1} '),
    ]
    got = msg.parse_messages(message_rows(spark, payloads)).orderBy("msg_offset").collect()
    assert [r.reason for r in got] == [
        None, None, None,
        "missing_target", "missing_target", "missing_target",
        "missing_time", "missing_time",
        "bad_time", "bad_time", "bad_time",
        "malformed", "malformed", "malformed", "malformed",
        "missing_target",
        *["malformed"] * 7,
        None,
    ]
    assert (got[0].source_ip, got[0].target_ip, got[0].timestamp_ms) == ("a", "t1", 1500)
    assert got[1].source_ip is None and got[1].target_ip == "t1"
    assert got[2].source_ip is None and got[2].target_ip == "​t1"
    assert all(r.target_ip is None and r.timestamp_ms is None for r in got[3:-1])


def test_redelivered_messages_count_once(spark):
    payload = json.dumps({"sourceIP": "s", "targetIP": "t", "timestampInMilliseconds": 2500})
    rows = [(1, 10, 5, payload), (1, 10, 5, payload), (1, 11, 6, payload), (2, 10, 7, "oops"), (2, 10, 7, "oops")]
    df = spark.createDataFrame(rows, TRAFFIC_MESSAGES)
    dedup = {(r.msg_partition, r.msg_offset): r.copies for r in msg.dedup_messages(df).collect()}
    assert dedup == {(1, 10): 2, (1, 11): 1, (2, 10): 2}
    parsed = msg.parse_messages(df)
    counts = [tuple(r) for r in msg.message_window_counts(parsed).collect()]
    assert counts == [("t", 2000, 2)]
    assert msg.quarantine(parsed).count() == 1


def test_count_feed_merge_resolves_resends_and_corrections(spark):
    # made-up collector reports, including broken rows
    rows = [
        ("c1", "ip", 60000, 5, 100),
        ("c1", "ip", 60000, 5, 100),  # resend
        ("c1", "ip", 60000, 7, 200),  # correction
        ("c2", "ip", 60000, 3, 150),
        ("c2", "ip", 120000, 4, 150),
        ("c1", None, 60000, 4, 150),
        ("c1", "ip", 180000, None, 150),
        ("c1", "ip", 180000, 0, 150),
        ("c1", "ip", 240000, -2, 150),
    ]
    df = spark.createDataFrame(rows, TRAFFIC_COUNTS)
    got = sorted(tuple(r) for r in merge_counts(df).collect())
    assert got == [("ip", 60000, 10, 2, 200), ("ip", 120000, 4, 1, 150)]
    doubled = df.unionByName(df.limit(3))
    assert sorted(tuple(r) for r in merge_counts(doubled).collect()) == got


def scenario_segments_512(spark):
    def steady(s, r):
        return ("steady", s, r)

    segments = (
        [steady(50, 15)] * 15
        + [("increase", 50, 15), ("decrease", 750, 15)]
        + [steady(50, 15)] * 15
        + [("increase", 50, 5)]
        + [steady(250, 5)] * 5
        + [("decrease", 250, 5)]
        + [steady(50, 15)] * 15
    )
    rows = [(1, i, k, s, r) for i, (k, s, r) in enumerate(segments)]
    return spark.createDataFrame(rows, SCENARIO_SEGMENTS)


def test_512_epoch_scenario(spark):
    expanded = expand_scenarios(scenario_segments_512(spark)).cache()
    assert expanded.count() == 512
    assert expanded.agg(F.sum("event_count")).first()[0] == 38878
    scored = to_epochs(score(scenario_counts(expanded))).cache()
    assert scored.count() == 512
    assert scored.agg(F.sum("prediction")).first()[0] == 37298
    anomalous = [r.epoch for r in scored.where("is_anomaly").orderBy("epoch").collect()]
    assert anomalous == list(range(151, 161)) + list(range(307, 311)) + list(range(361, 365))
    alerts = [(r.epoch, r.window_count) for r in scored.where("is_alert").orderBy("epoch").collect()]
    assert alerts == [(151, 610), (307, 210), (361, 50)]
    from_events = window_counts(scenario_events(expanded).select("key", "ts_ms"))
    assert sorted(from_events.collect()) == sorted(scenario_counts(expanded).collect())


def test_published_current_changes_and_upsert(spark):
    # made-up published rows with a retried copy and a backfill
    published = spark.createDataFrame(
        [
            ("alert", "k", 1000, 5, 1, 10),
            ("alert", "k", 1000, 5, 1, 10),  # retried copy
            ("alert", "k", 1000, 6, 2, 20),  # backfill
            ("alert", "k", 2000, 9, 1, 10),
            ("count", "k", 1000, 6, 2, 20),
        ],
        "series string, key string, window_start_ms long, value long, batch_id long, written_ms long",
    )
    current = pub.current_published(published)
    assert sorted(tuple(r) for r in current.collect()) == [
        ("alert", "k", 1000, 6, 2, 20),
        ("alert", "k", 2000, 9, 1, 10),
        ("count", "k", 1000, 6, 2, 20),
    ]
    fresh = spark.createDataFrame([("k", 1000, 7), ("k", 3000, 4)], "key string, window_start_ms long, window_count long")
    pub_alerts = current.where("series = 'alert'").select("key", "window_start_ms", F.col("value").alias("window_count"))
    changes = sorted(tuple(r) for r in pub.alert_changes(pub_alerts, fresh).collect())
    assert changes == [("k", 1000, "changed", 6, 7), ("k", 2000, "retracted", 9, None), ("k", 3000, "new", None, 4)]
    fresh_rows = fresh.select(F.lit("alert").alias("series"), "key", "window_start_ms", F.col("window_count").alias("value"))
    merged = pub.upsert_outputs(current, fresh_rows).cache()
    assert sorted(tuple(r) for r in merged.collect()) == [
        ("alert", "k", 1000, 7), ("alert", "k", 2000, 9), ("alert", "k", 3000, 4), ("count", "k", 1000, 6)
    ]
    again = pub.upsert_outputs(merged, fresh_rows)
    assert sorted(again.collect()) == sorted(merged.collect())


def test_message_events_bind_like_traffic(spark):
    payload = json.dumps({"sourceIP": "s", "targetIP": "T ", "timestampInMilliseconds": 999})
    parsed = msg.parse_messages(spark.createDataFrame([(0, 1, 1, payload)], TRAFFIC_MESSAGES))
    assert [tuple(r) for r in window_counts(bind_events(parsed)).collect()] == [("T ", 0, 1)]
