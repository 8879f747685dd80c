"""Whole detection jobs: from raw events to the three published outputs."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from surgescope.config import DEFAULT_CONFIG, DEFAULT_WINDOW_MS, DetectorConfig
from surgescope.operators.binding import bind_events
from surgescope.operators.detector import score
from surgescope.operators.outputs import alerts, counts_output, predictions
from surgescope.operators.windows import window_counts
from surgescope.sources.storage import join

OUTPUTS = ("counts", "predictions", "alerts")


def detect(
    events: DataFrame,
    key="target_ip",
    time: str = "timestamp_ms",
    size=DEFAULT_WINDOW_MS,
    config: DetectorConfig = DEFAULT_CONFIG,
    delay=0,
    columns: Sequence[str] | None = None,
    only: str | None = None,
) -> DataFrame:
    """Bind, count and score: the scored frame of any event table or stream.

    ``columns`` and ``only`` narrow what the detector returns, as in :func:`score`.
    """
    return score(window_counts(bind_events(events, key, time), size, delay), config, columns=columns, only=only)


def write_outputs(
    spark: SparkSession,
    scored: DataFrame,
    out_dir: str,
    writers: Mapping[str, Callable[[DataFrame, int], None]] | None = None,
) -> dict[str, str]:
    """Write the scored frame once, then counts, predictions and alerts from it.

    Writing ``scored`` first cuts the lineage: the three outputs are read back
    from shared storage, so the detector's scan runs once and a lost executor
    costs a re-read, not a re-run. Returns the path of each written table.
    ``out_dir`` must not hold these tables yet: nothing existing is replaced.
    ``writers`` may name a function for any of the three outputs that takes
    its rows and a batch id, here always 0, and writes them elsewhere.
    """
    scored_path = join(out_dir, "scored")
    scored.write.parquet(scored_path)
    stored = spark.read.parquet(scored_path)
    paths = {"scored": scored_path}
    for name, build in zip(OUTPUTS, (counts_output, predictions, alerts)):
        if writers and name in writers:
            writers[name](build(stored), 0)
            continue
        paths[name] = join(out_dir, name)
        build(stored).write.parquet(paths[name])
    return paths
