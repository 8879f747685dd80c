"""Idempotent fan-out of one streaming result to several sinks.

One ``foreachBatch`` function writes every sink from the same micro-batch, so
the stream is read and its state kept once. Each sink's rows of micro-batch
``N`` go to their own ``batch_id=N`` folder in overwrite mode: a micro-batch
replayed after a failure replaces exactly its own earlier output (the only
thing ever overwritten), so every sink holds each row once. A caller can
supply its own writer for any sink; it gets the micro-batch's id with the rows
and can replace a replayed micro-batch in the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from surgescope.operators.outputs import alerts, counts_output, predictions
from surgescope.sources.storage import join

Projection = Callable[[DataFrame], DataFrame]
#: Writes the rows of one micro-batch, given with its id; batch jobs write everything as batch 0.
Writer = Callable[[DataFrame, int], None]

DETECTION_SINKS: dict[str, Projection] = {
    "scored": lambda df: df,
    "counts": counts_output,
    "predictions": predictions,
    "alerts": alerts,
}

COUNT_SINKS: dict[str, Projection] = {"counts": lambda df: df}


def batch_folder(out_dir: str, sink: str, batch_id: int) -> str:
    return join(out_dir, sink, f"batch_id={batch_id}")


def write_sinks(
    rows: DataFrame, batch_id: int, out_dir: str, sinks: Mapping[str, Projection], writers: Mapping[str, Writer] | None = None
) -> None:
    """Write every projection of one micro-batch's ``rows``.

    Sinks named in ``writers`` are written by the caller's function, the others
    as Parquet under ``out_dir``.
    """
    for name, project in sinks.items():
        if name in (writers or {}):
            writers[name](project(rows), batch_id)
        else:
            project(rows).write.mode("overwrite").parquet(batch_folder(out_dir, name, batch_id))


def fanout(out_dir: str, sinks: Mapping[str, Projection], writers: Mapping[str, Writer] | None = None):
    """A ``foreachBatch`` function that writes every projection of a micro-batch with :func:`write_sinks`."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_sinks(batch, batch_id, out_dir, sinks, writers)
        finally:
            batch.unpersist()

    return write_batch


def read_sink(spark: SparkSession, out_dir: str, sink: str) -> DataFrame:
    """All rows a sink holds, with the ``batch_id`` that wrote them."""
    return spark.read.parquet(join(out_dir, sink))
