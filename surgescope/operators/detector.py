"""The adaptive moving-average detector over per-window counts.

The recurrence is non-linear (each weight depends on the previous mean), so no
window frame can express it. In batch it runs as one ordered scan: counts are
hash-partitioned by key, sorted by key and window inside each partition (the
sort spills to disk when needed), and a ``mapInArrow`` function folds each
key's series while Arrow batches stream through it, carrying state across
batch boundaries. A key's series is never materialised as one group, and the
work a key can bring is bounded by its number of non-empty windows, not by its
number of events, because counting happens first.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surgescope.config import DEFAULT_CONFIG, DetectorConfig
from surgescope.functions.model import DetectorState, score_parts
from surgescope.session import ship_package
from surgescope.sources.schemas import SCORED

SCORED_COLUMNS = [f.name for f in SCORED.fields]

# The scored frame as most reports present it (without the second moment).
PUBLIC_SCORED_COLUMNS = [c for c in SCORED_COLUMNS if c != "mean_sq"]

#: On request: where the unbroken run of anomalies that a window belongs to began; null for normal windows.
EPISODE = T.StructField("episode_start_ms", T.LongType())
#: On request: count and expected count of the key's window before; null for the first window scored.
PREVIOUS = [T.StructField("previous_count", T.LongType()), T.StructField("previous_expected", T.LongType())]
_FIELDS = {f.name: f for f in [*SCORED.fields, EPISODE, *PREVIOUS]}
_NEVER = -(2**63)

#: Where saved state keeps the fields of :class:`DetectorState`.
_STATE = ["windows_seen", "mean", "mean_sq", "in_anomaly"]


def _episodes(starts: np.ndarray, heads: list[int], alerts: np.ndarray, carried: int) -> np.ndarray:
    """For each window the latest alert of its series up to there; ``carried`` is that of the first series before this batch."""
    latest = np.maximum.accumulate(np.where(alerts, np.arange(len(starts)), -1))
    head = np.repeat(heads, np.diff(heads, append=len(starts)))
    return np.where(latest >= head, starts[latest], np.where(head == 0, carried, _NEVER))


def _previous(values: np.ndarray, heads: list[int], carried: int) -> np.ndarray:
    """For each window the value before it in its series, or -1; ``carried`` is that of the first series before this batch."""
    before = np.roll(values, 1)
    before[heads] = -1
    before[0] = carried
    return before


def _ordered_scan(cfg: DetectorConfig, columns: list[str], only: str | None):
    """Fold sorted ``(key, seed?, window)`` rows into scored windows.

    Each Arrow batch is cut into runs of one key; a run continues from the
    state carried over (from the previous batch when the key goes on, or from
    a seed row when one leads the run). Keys and windows pass through as they
    are, and only counts become Python numbers.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, episode, last = None, None, _NEVER, [-1, -1]
        for batch in batches:
            runs = pc.run_end_encode(batch.column("key"))
            seeds = {}
            if "seed" in batch.schema.names:
                seed = batch.column("seed")
                saved = [DetectorState(int(n), m, q, bool(a)) for n, m, q, a in map(dict.values, seed.drop_null().to_pylist())]
                seeds = dict(zip(np.flatnonzero(seed.is_valid()).tolist(), saved))
                batch = batch.filter(seed.is_null())
            heads, states, rows, start = [], [], 0, 0
            for key, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                if key != current:
                    current, state = key, None
                    if not rows:
                        episode, last = _NEVER, [-1, -1]
                while start < end and start in seeds:
                    state = seeds[start]
                    start += 1
                if has_windows := start < end:
                    heads.append(rows)
                    states.append(state)
                    rows += end - start
                    start = end
            if not rows:
                continue
            final, scored = score_parts(batch.column("window_count").to_numpy(), heads, states, cfg)
            # A key's seed may end this batch, with its windows in the next.
            state = final if has_windows else state
            data = {name: batch.column(name) for name in ("key", "window_start_ms", "window_count")} | scored
            data["expected"] = pa.array(scored["expected"], mask=scored["expected"] < 0)
            if EPISODE.name in columns:
                episodes = _episodes(np.array(batch.column("window_start_ms")), heads, scored["is_alert"], episode)
                episode = episodes[-1] if has_windows else _NEVER
                data[EPISODE.name] = pa.array(episodes, mask=~scored["is_anomaly"] | (episodes == _NEVER))
            if any(field.name in columns for field in PREVIOUS):
                values = [np.array(batch.column("window_count")), scored["expected"]]
                for field, value, carried in zip(PREVIOUS, values, last):
                    before = _previous(value, heads, carried)
                    data[field.name] = pa.array(before, mask=before < 0)
                last = [value[-1] for value in values] if has_windows else [-1, -1]
            result = pa.RecordBatch.from_arrays([pa.array(data[name]) for name in columns], names=columns)
            yield result.filter(pa.array(scored[only])) if only else result

    return scan


def score(
    counts: DataFrame,
    config: DetectorConfig = DEFAULT_CONFIG,
    initial_state: DataFrame | None = None,
    partitions: int | None = None,
    columns: Sequence[str] | None = None,
    only: str | None = None,
) -> DataFrame:
    """Score ``(key, window_start_ms, window_count)`` rows, one per key and window.

    Returns one row per input row with the columns of ``SCORED``: ``n``,
    ``is_warmup``, ``expected``, ``weight``, ``mean``, ``mean_sq``,
    ``stddev``, ``prediction``, ``is_anomaly`` and ``is_alert``.

    The input must hold one row per key and window with a count of at least
    1 (window counts always do); a smaller count fails the job rather than
    being dropped.

    ``partitions`` sets how many tasks run the scan (default: the session's
    shuffle partitions). ``columns`` names the columns to return (default:
    those of ``SCORED``; batch jobs can also ask for ``episode_start_ms``,
    ``previous_count`` and ``previous_expected``), and ``only`` a flag,
    ``is_anomaly`` or ``is_alert``, to return just the windows that have it;
    what is left out never leaves the Python workers. ``initial_state``
    (columns of ``DETECTOR_STATE``, one row per key) continues keys from a
    saved state instead of starting them fresh, as a daily incremental run
    does. Streams are scored one micro-batch at a time, see
    :mod:`surgescope.streaming.detector`.
    """
    if counts.isStreaming:
        raise ValueError("a stream is scored in its micro-batches; start it with streaming.jobs.detection_query")
    ship_package(counts.sparkSession)
    rows = counts.select(
        F.col("key").cast("string"),
        F.col("window_start_ms").cast("long"),
        F.col("window_count").cast("long"),
    )
    order = ["key", "window_start_ms"]
    if initial_state is not None:
        # One column for the whole state, since every window carries it empty through the sort. It is no array: for
        # each row it adds to an Arrow batch, Spark asks for the batch's size, which takes a pass over all empty arrays.
        seeds = initial_state.select(
            F.col("key").cast("string"),
            F.col("last_window_start_ms").cast("long").alias("window_start_ms"),
            F.lit(None).cast("long").alias("window_count"),
            F.struct(*[F.col(c).cast("double").alias(c) for c in _STATE]).alias("seed"),
        )
        rows = rows.withColumn("seed", F.lit(None).cast(seeds.schema["seed"].dataType)).unionByName(seeds)
        order = ["key", F.col("seed").isNull(), "window_start_ms"]
    # An explicit partition count: adaptive execution must not coalesce this
    # exchange, because the scan behind it is CPU-bound, not I/O-bound.
    partitions = partitions or int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_key = rows.repartition(partitions, "key")
    ordered = by_key.sortWithinPartitions(*order)
    columns = list(columns or SCORED_COLUMNS)
    return ordered.mapInArrow(_ordered_scan(config, columns, only), T.StructType([_FIELDS[name] for name in columns]))


def state_after(scored: DataFrame, *by: str) -> DataFrame:
    """Each key's detector state after its last scored window; ``by`` names other columns to group by.

    One hash aggregation with a ``max_by`` per field on the window start: no
    sort of a key's history and no second pass.
    """
    return scored.groupBy(*(by or ["key"])).agg(
        F.max("window_start_ms").alias("last_window_start_ms"),
        F.max_by("n", "window_start_ms").alias("windows_seen"),
        F.max_by("mean", "window_start_ms").alias("mean"),
        F.max_by("mean_sq", "window_start_ms").alias("mean_sq"),
        F.max_by("is_anomaly", "window_start_ms").alias("in_anomaly"),
    )


def carry_state(previous: DataFrame | None, scored: DataFrame) -> DataFrame:
    """The state to save after a run: new state for keys scored in it, the
    previous state for keys that had no window this time.

    One join on key between two one-row-per-key tables, for which ``scored`` is
    read once; chaining runs with it scores every period exactly as one pass
    over the whole history would.
    """
    fresh = state_after(scored)
    if previous is None:
        return fresh
    names = [name for name in fresh.columns if name != "key"]
    sides = [state.select("key", F.struct(*names).alias(side)) for state, side in ((fresh, "after"), (previous, "before"))]
    return sides[0].join(sides[1], "key", "full").select("key", F.coalesce("after", "before").alias("state")).select("key", "state.*")
