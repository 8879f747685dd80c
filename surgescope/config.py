"""Detector settings.

The defaults are the detector's standard settings, which every result in this
package is defined against; each one is a plain parameter so that a caller
can study other settings without touching the algorithm.
"""

from __future__ import annotations

from dataclasses import dataclass

# Detector constants: warm-up limit 10 windows, history weight 0.85 (stored as
# a 32-bit float, hence its widened double value below), density scale 1 and a
# 30 percent deviation threshold.
WARMUP_LIMIT = 10
ALPHA = 0.8500000238418579
BETA = 1.0
THRESHOLD_PCT = 30.0

# Default tumbling window: one second, in milliseconds.
DEFAULT_WINDOW_MS = 1000


@dataclass(frozen=True)
class DetectorConfig:
    """Parameters of the adaptive moving-average detector.

    warmup_limit
        The first ``warmup_limit - 1`` non-empty windows of a key only train
        the detector; window ``warmup_limit`` is the first one tested.
    alpha
        Largest weight the moving average gives to its history.
    beta
        Scale of the Gaussian density that lowers the history weight.
    threshold_pct
        A window is anomalous when its count differs from the truncated
        previous mean by strictly more than this percentage.
    least_count
        The smallest count a window may have; 0 for series whose empty windows
        are filled in.
    """

    warmup_limit: int = WARMUP_LIMIT
    alpha: float = ALPHA
    beta: float = BETA
    threshold_pct: float = THRESHOLD_PCT
    least_count: int = 1

    def __post_init__(self) -> None:
        if self.warmup_limit < 2:
            raise ValueError("warmup_limit must be at least 2")
        if not 0.0 <= self.alpha <= 1.0:
            raise ValueError("alpha must lie in [0, 1]")
        if self.threshold_pct < 0:
            raise ValueError("threshold_pct must not be negative")


DEFAULT_CONFIG = DetectorConfig()
