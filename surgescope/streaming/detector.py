"""The detector on a stream: every micro-batch is one sorted scan that continues from saved state.

The windows that a micro-batch closes are scored by the same scan as in batch,
seeded with each key's state. Spark sorts the windows and spills if it must, so
a key may bring any backlog, and the keys of a task share one pass instead of
each waiting for a call of its own.

State is a table with a folder for each micro-batch that scored windows. It
holds the keys scored in that micro-batch, and every few micro-batches all keys,
so little is written and few folders are read. A micro-batch reads only folders before its own and
replaces its own when it is replayed. State has no expiry, because a key
without it would start its warm-up again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgescope.config import DEFAULT_CONFIG, DetectorConfig
from surgescope.operators.detector import carry_state, score, state_after
from surgescope.sources.schemas import COUNTS, DETECTOR_STATE, SCORED
from surgescope.sources.storage import exists, join
from surgescope.streaming.sinks import DETECTION_SINKS, Writer, batch_folder, write_sinks

#: Every so many micro-batches the state of all keys is written, in between only that of the keys scored.
WHOLE_STATE_EVERY = 20


def saved_state(spark: SparkSession, state_dir: str, batch_id: int) -> DataFrame | None:
    """Each key's state before micro-batch ``batch_id``; None if there is none yet."""
    first = (batch_id - 1) // WHOLE_STATE_EVERY * WHOLE_STATE_EVERY
    folders = [(i, join(state_dir, f"batch_id={i}")) for i in range(max(first, 0), batch_id)]
    parts = [spark.read.schema(DETECTOR_STATE).parquet(path).withColumn("batch_id", F.lit(i)) for i, path in folders if exists(spark, path)]
    if not parts:
        return None
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    names = DETECTOR_STATE.fieldNames()
    latest = every.groupBy("key").agg(F.max_by(F.struct(*names[1:]), "batch_id").alias("state"))
    return latest.select("key", "state.*")


def detector_sinks(
    sinks_dir: str, state_dir: str, config: DetectorConfig = DEFAULT_CONFIG, writers: Mapping[str, Writer] | None = None
):
    """A ``foreachBatch`` function that scores closed ``(key, window_start_ms, window_count)`` rows and writes every sink.

    The closed windows are written first and read back, so the stream's own
    aggregation runs once, and everything after it can be repeated from files
    if an executor is lost.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        closed = batch_folder(sinks_dir, "closed" if "counts" in (writers or {}) else "counts", batch_id)
        batch.write.mode("overwrite").parquet(closed)
        rows = spark.read.schema(COUNTS).parquet(closed)
        before = saved_state(spark, state_dir, batch_id)
        if idle := rows.isEmpty():
            scored = spark.createDataFrame([], SCORED)
        else:
            # Only keys with new windows need their state.
            seeds = before.join(rows.select("key").distinct(), "key", "left_semi") if before else None
            path = batch_folder(sinks_dir, "scored", batch_id)
            score(rows, config, initial_state=seeds).write.mode("overwrite").parquet(path)
            scored = spark.read.schema(SCORED).parquet(path)
        done = {"counts"} - set(writers or {}) | (set() if idle else {"scored"})
        write_sinks(scored, batch_id, sinks_dir, {n: p for n, p in DETECTION_SINKS.items() if n not in done}, writers)
        whole = before is not None and batch_id % WHOLE_STATE_EVERY == 0
        if idle and not whole:
            return
        after = carry_state(before, scored) if whole else state_after(scored)
        after.write.mode("overwrite").parquet(join(state_dir, f"batch_id={batch_id}"))

    return write_batch
