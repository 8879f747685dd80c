"""The late-event audit against a direct evaluation of its definition."""

import random

from surgescope.operators.lateness import arrival_watermarks, late_event_audit


def brute_force(rows, size=1000):
    out = {}
    for key, ts, arrival in rows:
        earlier = [t for _, t, a in rows if a < arrival]
        if not earlier:
            continue
        mark = max(earlier)
        if ts - ts % size + size <= mark:
            late, worst = out.get(key, (0, None))
            out[key] = (late + 1, max(worst or 0, mark - ts) if worst is not None else mark - ts)
    return out


def test_audit_matches_definition(spark):
    rng = random.Random(11)
    base = 1_700_000_000_000
    rows = []
    for i in range(400):
        arrival = base + rng.choice([0, 1, 999, 1000, 3_599_999, 3_600_000, 86_399_999, 86_400_000, 90_000_000]) + rng.randrange(0, 5000)
        ts = arrival - rng.choice([0, 5, 800, 2000, 1_800_000, 7_200_000])
        rows.append((rng.choice(["a", "b", "c "]), ts, arrival))
    rows += rows[:20]  # repeated rows each count
    rows.append(("future", base + 400 * 86_400_000, base + 50_000))
    df = spark.createDataFrame(rows, "key string, ts_ms long, received_ms long")
    got = {r.key: (r.late_rows, r.max_lateness_ms) for r in late_event_audit(df).collect()}
    assert got == brute_force(rows)


def test_equal_arrivals_do_not_make_each_other_late(spark):
    df = spark.createDataFrame([("k", 10_000, 5), ("k", 100, 5)], "key string, ts_ms long, received_ms long")
    assert late_event_audit(df).count() == 0
    marks = {r.arrival: r.watermark for r in arrival_watermarks(df).collect()}
    assert marks == {5: None}
