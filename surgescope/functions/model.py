"""The detector's arithmetic, shared by the batch scan and the stream processor.

For one key, windows are taken in time order. Each window is first tested
against the state left by the windows before it, then learned from:

* ``n`` numbers the key's non-empty windows from 1.
* ``expected`` is the truncated mean before the window (none for ``n = 1``).
* The weight on history is 0 for the first window and 1 for the rest of the
  warm-up (``n < warmup_limit``), so the mean stays at the first count. From
  ``n = warmup_limit`` on it is ``alpha * (1 - beta * p)`` with ``p`` the
  standard normal density of the relative error ``z = (x - m) / m``.
* The mean and the second moment are exponentially weighted with that weight;
  the prediction is the truncated mean after learning the window.
* A window is anomalous when ``n >= warmup_limit`` and the count differs from
  ``expected`` by strictly more than ``threshold_pct`` percent; an alert marks
  the first window of each unbroken run of anomalies.

Plain Python floats and ``math.exp`` are used on purpose: the truncations make
results sensitive to the last bit, and this form is bit-for-bit reproducible.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from surgescope.config import DetectorConfig

SQRT_TWO_PI = math.sqrt(2.0 * math.pi)

#: Below this count floats give the same results as whole numbers, 100 times a difference of counts included, and sooner.
FLOAT_EXACT = 2**46


class DetectorState(NamedTuple):
    """What the detector keeps per key between windows."""

    n: int
    mean: float
    mean_sq: float
    in_anomaly: bool


# Output fields of one scored window, in this order.
SCORE_FIELDS = (
    "n",
    "is_warmup",
    "expected",
    "weight",
    "mean",
    "mean_sq",
    "stddev",
    "prediction",
    "is_anomaly",
    "is_alert",
)


def history_weight(n: int, x: int, prev_mean: float, cfg: DetectorConfig) -> float:
    """Weight on the previous mean when window ``n`` with count ``x`` arrives."""
    if n < cfg.warmup_limit:
        return 0.0 if n == 1 else 1.0
    z = (x - prev_mean) / prev_mean if prev_mean else math.inf
    density = math.exp(z * z / -2) / SQRT_TWO_PI
    return cfg.alpha * (1 - cfg.beta * density)


def step(state: DetectorState | None, x: int, cfg: DetectorConfig):
    """Score one window of count ``x`` and return ``(new_state, fields)``.

    ``fields`` follows :data:`SCORE_FIELDS`.
    """
    if x < cfg.least_count:
        raise ValueError(f"window counts must be at least {cfg.least_count}, got {x}")
    if state is None:
        n = 1
        expected = None
        prev_mean = float(x)
        prev_sq = float(x * x)
        prev_anomaly = False
    else:
        n = state.n + 1
        prev_mean = state.mean
        prev_sq = state.mean_sq
        expected = int(prev_mean)
        prev_anomaly = state.in_anomaly
    a = history_weight(n, x, prev_mean, cfg)
    anomaly = (
        n >= cfg.warmup_limit
        and expected is not None
        and abs(x - expected) * 100 > cfg.threshold_pct * expected
    )
    mean = a * prev_mean + (1 - a) * x
    mean_sq = a * prev_sq + (1 - a) * (x * x)
    variance = mean_sq - mean * mean
    stddev = math.sqrt(variance) if variance > 0 else 0.0
    fields = (
        n,
        n < cfg.warmup_limit,
        expected,
        a,
        mean,
        mean_sq,
        stddev,
        int(mean),
        anomaly,
        anomaly and not prev_anomaly,
    )
    return DetectorState(n, mean, mean_sq, anomaly), fields


def score_parts(counts: Sequence[int], heads: Sequence[int], states: Sequence[DetectorState | None], cfg: DetectorConfig):
    """Score parts of several keys' series that stand one after another in ``counts``.

    Part ``i`` begins at position ``heads[i]`` and continues from ``states[i]``,
    None for a new key. Returns the last part's state and an array for each
    name of :data:`SCORE_FIELDS`, in which a value below 0 stands for no
    expected count. This is :func:`step` applied along each part: one loop with
    the same expressions for what depends on the window before (the tests hold
    the two to identical results), and whole-array arithmetic for the rest,
    because it is the engine's hot path.
    """
    counts = np.asarray(counts)
    if (least := counts.min()) < cfg.least_count:
        raise ValueError(f"window counts must be at least {cfg.least_count}, got {least}")
    alpha, beta, scale, exp = cfg.alpha, cfg.beta, SQRT_TWO_PI, math.exp
    small = counts.max() < FLOAT_EXACT
    numbers = counts.astype(float if small else object)
    xs = numbers.tolist()
    weights: list[float] = []
    means: list[float] = []
    squares: list[float] = []
    for head, end, state in zip(heads, [*heads[1:], len(xs)], states):
        n, m, q, _ = state or (0, float(xs[head]), float(xs[head] * xs[head]), False)
        # Warm-up keeps the first count, whatever follows.
        warm = min(end - head, max(cfg.warmup_limit - 1 - n, 0))
        if warm:
            weights += [1.0] * warm
            means += [m] * warm
            squares += [q] * warm
        for x in xs[head + warm : end]:
            z = (x - m) / m if m else math.inf
            a = alpha * (1.0 - beta * (exp(z * z / -2.0) / scale))
            b = 1.0 - a
            m = a * m + b * x
            q = a * q + b * (x * x)
            weights.append(a)
            means.append(m)
            squares.append(q)

    first = np.array(heads)
    seen, mean_before, _, anomaly_before = (np.array(v) for v in zip(*[s or (0, -1.0, 0.0, False) for s in states]))
    n = np.arange(1, len(counts) + 1) - np.repeat(first - seen, np.diff(first, append=len(counts)))
    weight, mean, mean_sq = np.array(weights), np.array(means), np.array(squares)
    weight[first[seen == 0]] = 0.0
    before = np.roll(mean, 1)
    before[first] = mean_before
    expected = np.trunc(before) if small else np.frompyfunc(int, 1, 1)(before)
    strays = (np.abs(numbers - expected) * 100 > cfg.threshold_pct * expected).astype(bool)
    is_anomaly = strays & (n >= cfg.warmup_limit)
    was_anomaly = np.roll(is_anomaly, 1)
    was_anomaly[first] = anomaly_before
    variance = mean_sq - mean * mean
    columns = (
        n,
        n < cfg.warmup_limit,
        before.astype("int64"),
        weight,
        mean,
        mean_sq,
        np.sqrt(np.where(variance > 0, variance, 0.0)),
        mean.astype("int64"),
        is_anomaly,
        is_anomaly & ~was_anomaly,
    )
    return DetectorState(int(n[-1]), means[-1], squares[-1], bool(is_anomaly[-1])), dict(zip(SCORE_FIELDS, columns))


def score_series(counts: Sequence[int], state: DetectorState | None, cfg: DetectorConfig):
    """Score one key's counts, already in time order, from ``state``.

    Returns ``(final_state, columns)`` where ``columns`` maps each name of
    :data:`SCORE_FIELDS` to a list with one value per count.
    """
    if not counts:
        return state, {name: [] for name in SCORE_FIELDS}
    final, columns = score_parts(counts, [0], [state], cfg)
    lists = {name: values.tolist() for name, values in columns.items()}
    lists["expected"] = [None if value < 0 else value for value in lists["expected"]]
    return final, lists
