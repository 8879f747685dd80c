"""Network alerts, numbering gaps and daily runs, against brute force over collected rows."""

import re
import socket
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from surgescope.functions.model import score_series
from surgescope.config import DEFAULT_CONFIG
from surgescope.operators import networks, reruns, review, sensors
from surgescope.operators.detector import score, state_after
from surgescope.plans import monitoring, traffic


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def packed(text):
    """The address as bytes, by the system's own parser."""
    for family in (socket.AF_INET, socket.AF_INET6):
        try:
            return socket.inet_pton(family, text.strip(" "))
        except (OSError, ValueError):
            pass
    return None


def brute_force(rows):
    """Network alerts of (key, time) events, as {(network bytes, window): (count, expected, addresses)}."""
    single, whole = defaultdict(Counter), defaultdict(Counter)
    for key, ms in rows:
        address = packed(key)
        if address is not None:
            single[address][ms // 1000 * 1000] += 1
            whole[address[: 3 if len(address) == 4 else 6], len(address)][ms // 1000 * 1000] += 1

    def scored(counts):
        windows = sorted(counts)
        return windows, score_series([counts[w] for w in windows], None, DEFAULT_CONFIG)[1]

    abnormal, present = set(), Counter()
    for address, counts in single.items():
        network = (address[: 3 if len(address) == 4 else 6], len(address))
        windows, fields = scored(counts)
        present.update((network, w) for w in windows)
        abnormal.update((network, w) for w, bad in zip(windows, fields["is_anomaly"]) if bad)
    found = {}
    for network, counts in whole.items():
        windows, fields = scored(counts)
        for w, alert, expected in zip(windows, fields["is_alert"], fields["expected"]):
            if alert and (network, w) not in abnormal:
                found[network, w] = (counts[w], expected, present[network, w])
    return found


def named(rows):
    """Result rows under the same keys as :func:`brute_force`."""
    found = {}
    for r in rows:
        address, bits = r.network.split("/")
        data = packed(address)
        assert bits == ("24" if len(data) == 4 else "48")
        found[(data[: 3 if len(data) == 4 else 6], len(data)), r.window_start_ms] = (r.window_count, r.expected, r.addresses)
    return found


def test_network_alerts_on_the_traffic_table(spark, data_dir):
    events = traffic.traffic(spark, data_dir).where("target_ip is not null and timestamp_ms is not null").collect()
    got = monitoring.network_alerts(spark, data_dir).collect()
    assert named(got) == brute_force([(r.target_ip, r.timestamp_ms) for r in events]) and len(named(got)) == len(got)


def test_a_surge_spread_over_a_network(spark):
    # made-up traffic: each address is seen every third second, until all are seen at once
    spellings = ["2001:DB8:5::1", " 2001:db8:5:0::2", "2001:db8:5::0.0.0.3"]
    rows = [(spellings[s % 3], s * 1000) for s in range(60)] + [(a, 60_000) for a in spellings] + [("not an address", 0), ("1.2.3.04", 0)]
    counts = Counter(rows)
    frame = spark.createDataFrame([(k, w, n) for (k, w), n in counts.items()], "key string, window_start_ms long, window_count long")
    got = networks.network_alerts(networks.address_counts(frame)).collect()
    assert [tuple(r) for r in got] == [("2001:db8:5::/48", 60_000, 3, 1, 3)]
    assert named(got) == brute_force(rows)


@pytest.mark.parametrize("text", ["", " ", "1.2.3", "1.2.3.256", "01.2.3.4", "fe80::1%eth0", "::1/64", "1::2::3", "١.2.3.4", "\t1.2.3.4", "x" * 4000])
def test_other_text_is_no_address(text):
    assert networks.place(text) is None


def test_gaps_do_not_depend_on_the_blocks(spark):
    numbers = [(1, n, "a", 100 * n) for n in (3, 4, 9, 10, 25, 26)] + [(2, 7, None, 5), (2, 9, "b", 1)]
    events = spark.createDataFrame(numbers, "sensor_id long, seq long, key string, ts_ms long")
    want = {(1, 400, 900, 4), (1, 1000, 2500, 14), (2, 1, 5, 1)}
    for block in (1, 4, 10, 1000):
        got = [tuple(r) for r in sensors.numbering_gaps(events, block).collect()]
        assert set(got) == want and len(got) == 3


def test_calibration_without_a_budget(spark):
    # made-up windows: levels 99, 49 and 199 percent, the last two side by side
    rows = [("a", n, c, 100) for n, c in [(9, 900), (10, 200), (11, 100), (12, 150), (13, 300), (14, 100)]]
    scored = spark.createDataFrame(rows, "key string, n long, window_count long, expected long")
    for budget, want in [(0, (5, 2, 200, 0)), (1, (5, 2, 100, 1)), (2, (5, 2, 30, 2))]:
        assert tuple(review.calibrate(scored, budget).first())[1:] == want
    assert review.calibrate(scored.where("n < 10")).count() == 0


def test_the_change_log_leads_to_the_published_outputs(spark, data_dir):
    alerts, log = {}, monitoring.daily_detection_runs(spark, data_dir).collect()
    for r in sorted(log, key=lambda r: r.run_day_ms):
        assert r.change != "withdrawn" or r.series == "alert"
        if r.series == "alert":
            alerts[r.key, r.window_start_ms] = r.value
    want = {(r.key, r.window_start_ms): r.window_count for r in traffic.traffic_anomaly_detection(spark, data_dir).collect()}
    assert {k: v for k, v in alerts.items() if v is not None} == want


def test_only_keys_with_late_events_need_saved_windows(spark):
    # made-up counts: "on time" goes on where it stopped, "late" gets an old window changed and one added, "new" begins
    counts = "key string, window_start_ms long, window_count long"
    earlier = [(key, 1000 * i, 5 + i % 3) for key in ("on time", "late") for i in range(0, 30, 2)]
    arrived = [("on time", 29_000, 90), ("late", 20_000, 40), ("late", 21_000, 7), ("late", 50_000, 8), ("new", 0, 3)]
    names = [part.split()[0] for part in reruns.SAVED.split(", ")]
    first = score(spark.createDataFrame(earlier, counts), columns=names)
    state = state_after(first)
    # an outdated version of every window, and none of the key that is on time
    outdated = first.withColumns({"window_count": F.lit(1).cast("long"), "mean": F.lit(1.0), "run_day_ms": F.lit(0).cast("long")})
    saved = outdated.unionByName(first.withColumn("run_day_ms", F.lit(1).cast("long"))).where("key = 'late'")

    new = spark.createDataFrame(arrived, counts)
    keys = reruns.arrived_keys(new, state)
    late = reruns.late_keys(keys)
    assert [tuple(r) for r in late.collect()] == [("late", 20_000, 28_000)]
    latest = reruns.latest_windows(saved, late)
    fresh = reruns.rescore(new, keys, late, latest, reruns.state_before(saved, late))

    total = Counter({(key, start): n for key, start, n in earlier}) + Counter({(key, start): n for key, start, n in arrived})
    whole = score(spark.createDataFrame([(*place, n) for place, n in total.items()], counts), columns=names)
    want = whole.where("key = 'new' or window_start_ms >= if(key = 'late', 20000, 29000)")
    assert sorted(map(tuple, fresh.collect())) == sorted(map(tuple, want.collect()))
    log = {(r.key, r.window_start_ms): (r.change, r.value) for r in reruns.changes(latest, fresh, late).collect() if r.series == "count"}
    assert log == {(key, start): ("changed" if (key, start) == ("late", 20_000) else "added", total[key, start]) for key, start, _ in arrived}


def test_saved_windows_before_the_first_late_event_are_not_read(spark):
    # made-up windows of two runs; only the second run's reach past the late event
    names = [part.split()[0] for part in reruns.SAVED.split(", ")]
    rows = [(key, start, 5, 1, 5.0, 25.0, 5, False, False, start // 10_000) for key in ("a", "b") for start in (1000, 2000, 11_000, 12_000)]
    saved = spark.createDataFrame(rows, f"{reruns.SAVED}, run_day_ms long")
    late = spark.createDataFrame([("a", 12_000, 12_000), ("b", 11_000, 12_000)], "key string, since_ms long, last_window_start_ms long")
    latest = reruns.latest_windows(saved, late)
    assert latest.columns == names
    assert sorted((r.key, r.window_start_ms) for r in latest.collect()) == [("a", 12_000), ("b", 11_000), ("b", 12_000)]
    assert reruns.latest_windows(saved, late.limit(0)).isEmpty()
    # The first late event's time stands beside the saved windows alone, where a file's smallest and largest times are known.
    assert re.search(r"window_start_ms#\d+L? >= scalar-subquery", latest._jdf.queryExecution().optimizedPlan().toString())
