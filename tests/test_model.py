"""The detector's arithmetic on hand-worked series."""

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from surgescope.config import DEFAULT_CONFIG, DetectorConfig
from surgescope.functions.model import FLOAT_EXACT, DetectorState, score_parts, score_series, step


def run(counts):
    _, cols = score_series(counts, None, DEFAULT_CONFIG)
    return cols


def flagged(cols, name):
    return [i + 1 for i, v in enumerate(cols[name]) if v]


VECTORS = [
    # counts, predictions, anomalous windows, alert windows (windows from 1)
    ([5, 500] * 4 + [5], [5] * 9, [], []),
    (list(range(10, 101, 10)), [10] * 9 + [23], [10], [10]),
    ([100] * 9 + [130], [100] * 9 + [114], [], []),
    ([100] * 9 + [131], [100] * 9 + [114], [10], [10]),
    ([100] * 9 + [70], [100] * 9 + [85], [], []),
    ([100] * 9 + [69], [100] * 9 + [85], [10], [10]),
    ([100] * 9 + [140, 110, 170, 175, 120], [100] * 9 + [118, 114, 139, 156, 138], [10, 12], [10, 12]),
    (
        [50] * 9 + [52, 610, 750, 750, 610] + [50] * 4,
        [50] * 10 + [134, 227, 318, 426, 283, 192, 134, 98],
        list(range(11, 19)),
        [11],
    ),
    ([50] * 9 + [250] * 8 + [50], [50] * 9 + [80, 111, 154, 195, 221, 235, 242, 246, 168], [10, 11, 12, 13, 18], [10, 18]),
]


@pytest.mark.parametrize("counts, preds, anomalies, alerts", VECTORS)
def test_vectors(counts, preds, anomalies, alerts):
    cols = run(counts)
    assert cols["prediction"] == preds
    assert flagged(cols, "is_anomaly") == anomalies
    assert flagged(cols, "is_alert") == alerts


def test_rearming_case_in_full():
    cols = run([100] * 9 + [140, 110, 170, 175, 120])
    expected = [
        (100, 0.536970396, 118.521184168, 397.813103735),
        (118, 0.511774354, 114.360923520, 221.733122550),
        (114, 0.548748321, 139.468150217, 888.245752623),
        (139, 0.521727282, 156.462064572, 778.454129659),
        (156, 0.519983143, 138.959658933, 736.622666368),
    ]
    for i, (e, a, m, var) in enumerate(expected, start=9):
        assert cols["expected"][i] == e
        assert math.isclose(cols["weight"][i], a, abs_tol=1e-9)
        assert math.isclose(cols["mean"][i], m, abs_tol=1e-9)
        assert math.isclose(cols["stddev"][i] ** 2, var, abs_tol=1e-6)


def test_warmup_and_first_window():
    cols = run([7, 3, 9])
    assert cols["n"] == [1, 2, 3]
    assert cols["expected"] == [None, 7, 7]
    assert cols["weight"] == [0.0, 1.0, 1.0]
    assert cols["mean"] == [7.0, 7.0, 7.0]
    assert cols["stddev"] == [0.0, 0.0, 0.0]
    assert all(cols["is_warmup"])


def test_weight_bounds_after_warmup():
    cols = run([100] * 9 + [100, 1, 10_000, 100, 37])
    lowest = DEFAULT_CONFIG.alpha * (1 - 1 / math.sqrt(2 * math.pi))
    for w in cols["weight"][9:]:
        assert lowest <= w <= DEFAULT_CONFIG.alpha
    assert cols["weight"][9] == min(cols["weight"][9:])


def test_state_continuation_matches_one_pass():
    counts = [50] * 9 + [250] * 8 + [50, 51, 300]
    _, whole = score_series(counts, None, DEFAULT_CONFIG)
    state, _ = score_series(counts[:12], None, DEFAULT_CONFIG)
    _, rest = score_series(counts[12:], state, DEFAULT_CONFIG)
    for name, values in rest.items():
        assert whole[name][12:] == values


def test_rejects_counts_below_one():
    with pytest.raises(ValueError):
        step(None, 0, DEFAULT_CONFIG)


def test_config_validation():
    with pytest.raises(ValueError):
        DetectorConfig(warmup_limit=1)
    cols = score_series([10] * 4 + [20], None, DetectorConfig(warmup_limit=5))[1]
    assert cols["is_anomaly"] == [False] * 4 + [True]


def test_series_loop_equals_step_by_step():
    rng = random.Random(5)
    for trial in range(50):
        counts = [rng.choice([1, 2, 3, 9, 10, 11, 70, 99, 100, 131, 5000]) for _ in range(rng.randrange(1, 40))]
        cfg = DetectorConfig(warmup_limit=rng.choice([2, 3, 10]))
        state = None
        expected = {name: [] for name in run([1])}
        for x in counts:
            state, fields = step(state, x, cfg)
            for name, value in zip(expected, fields):
                expected[name].append(value)
        final, cols = score_series(counts, None, cfg)
        assert cols == expected
        assert final == state


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(min_value=1, max_value=100_000), min_size=1, max_size=60))
def test_detector_laws(counts):
    _, cols = score_series(counts, None, DEFAULT_CONFIG)
    limit = DEFAULT_CONFIG.warmup_limit
    for i, x in enumerate(counts):
        seen = counts[: i + 1]
        assert min(seen) - 1e-9 <= cols["mean"][i] <= max(seen) + 1e-9
        assert cols["stddev"][i] >= 0
        assert cols["prediction"][i] >= 1
        if i + 1 < limit:
            assert not cols["is_anomaly"][i]
            assert cols["prediction"][i] == counts[0]
        if cols["is_alert"][i]:
            assert cols["is_anomaly"][i]
            assert i == 0 or not cols["is_anomaly"][i - 1]
    runs = sum(1 for i, a in enumerate(cols["is_anomaly"]) if a and (i == 0 or not cols["is_anomaly"][i - 1]))
    assert sum(cols["is_alert"]) == runs


def test_parts_of_many_series_are_scored_in_one_call():
    rng = random.Random(8)
    parts = [[rng.choice([1, 2, 9, 70, 100, 5000]) for _ in range(rng.randrange(1, 30))] for _ in range(40)]
    states = [rng.choice([None, DetectorState(4, 7.0, 49.0, False), DetectorState(30, 80.5, 7000.0, True)]) for _ in parts]
    heads = [sum(map(len, parts[:i])) for i in range(len(parts))]
    final, columns = score_parts(sum(parts, []), heads, states, DEFAULT_CONFIG)
    singly = [score_series(part, state, DEFAULT_CONFIG) for part, state in zip(parts, states)]
    assert final == singly[-1][0]
    for name, values in columns.items():
        want = [-1 if v is None else v for _, one in singly for v in one[name]]
        assert values.tolist() == want, name


def test_counts_too_large_for_floats_are_scored_exactly():
    """Made-up counts on both sides of the limit, with differences that floats would round away."""
    for base in (FLOAT_EXACT - 2, FLOAT_EXACT, 2**60 + 1):
        counts = [base] * 10 + [base * 13 // 10, base * 13 // 10 + 1, base // 2]
        state, alerts = None, []
        for x in counts:
            state, fields = step(state, x, DEFAULT_CONFIG)
            alerts.append(fields[-1])
        final, cols = score_series(counts, None, DEFAULT_CONFIG)
        assert final == state
        assert cols["is_alert"] == alerts
