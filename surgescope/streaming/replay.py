"""Bounded replays of stored tables through a streaming query.

A file-source stream run with ``trigger(availableNow=True)`` processes what
is present and stops, but the watermark never passes the windows still open
at the end. To close them, a marker row far in the future arrives through a
second, initially empty file source once the data is consumed; the following
batch evicts every window the watermark now passes. The marker's own window
never closes, so it is never emitted and never adds to a count. Because the
marker moves the checkpoint's watermark for good, it is only for replays of
bounded input.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surgescope.operators.windows import LAST_MS
from surgescope.session import STREAM_STATE
from surgescope.sources.storage import join, make_dirs

# Event time of the end-of-input marker: the last one a stream's clock follows.
MARKER_MS = LAST_MS
MARKER_KEY = "end-of-input"

BOUND_MARKER = T.StructType([T.StructField("key", T.StringType()), T.StructField("ts_ms", T.LongType())])


def marker_stream(spark: SparkSession, marker_dir: str, schema: T.StructType = BOUND_MARKER) -> DataFrame:
    """Marker rows of ``schema`` read from ``marker_dir`` as a stream."""
    make_dirs(spark, marker_dir)
    return spark.readStream.schema(schema).parquet(marker_dir)


def with_marker(spark: SparkSession, bound: DataFrame, marker_dir: str) -> DataFrame:
    """``bound`` events ``(key, ts_ms)`` with the marker source added."""
    return bound.unionByName(marker_stream(spark, marker_dir).select(*bound.columns))


def drop_marker(
    spark: SparkSession, marker_dir: str, row: tuple | None = None, schema: T.StructType = BOUND_MARKER
) -> None:
    """Write the end-of-input marker row into ``marker_dir``."""
    row = row or (MARKER_KEY, MARKER_MS)
    spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(marker_dir)


def run_available(spark: SparkSession, writer, continued: bool = False, partitions: int | None = None) -> None:
    """Start a query on everything available now and wait for it to finish.

    State is kept in RocksDB, in ``partitions`` state partitions (default: the
    session's shuffle partitions; a restarted query keeps the number its
    checkpoint recorded). With ``continued`` the run will be resumed later, so
    it stops right after its last data batch: Spark filters late rows against
    the watermark of the batch before, and a trailing empty batch would make
    the resumed run stricter than one uninterrupted run over the same batches.
    The session's own settings are restored once the query has taken its copy.
    """
    settings = dict(STREAM_STATE)
    if partitions:
        settings["spark.sql.shuffle.partitions"] = str(partitions)
    if continued:
        settings["spark.sql.streaming.noDataMicroBatches.enabled"] = "false"
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        query = writer.trigger(availableNow=True).start()
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise query.exception()


def replay_bounds(df: DataFrame, order: str, pieces: int) -> list[float]:
    """Approximate quantiles of ``order`` that cut ``df`` into ``pieces``."""
    return df.approxQuantile(order, [i / pieces for i in range(1, pieces)], 0.001)


def stage_replay(
    df: DataFrame, folder: str, order: str, pieces: int, only=None, bounds=None
) -> list[str]:
    """Write ``df`` as ``pieces`` folders in ascending ``order``, one after another.

    Each piece is its own folder ``piece-NNNNN``, written in parallel. A query
    over :func:`replay_glob` that runs once after each piece replays the table
    in ``pieces`` micro-batches following ``order`` (for example the arrival
    time). A piece's bounds reach the scan, so of a table stored in that order
    each piece reads its own part only. Bounds are approximate quantiles of
    ``order``; rows with a null ``order`` go into the first piece. ``only``
    restricts the write to some piece numbers, so that a replay can be staged
    in several steps with the same ``bounds``.
    """
    if bounds is None:
        bounds = replay_bounds(df, order, pieces)
    edges = [None, *bounds, None]
    paths = []
    col = F.col(order)
    for i in range(pieces) if only is None else only:
        lo, hi = edges[i], edges[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (col > lo)
        if hi is not None:
            cond = cond & (col <= hi)
        if i == 0:
            cond = cond | col.isNull()
        path = join(folder, f"piece-{i:05d}")
        df.where(cond).write.parquet(path)
        paths.append(path)
    return paths


def replay_glob(folder: str) -> str:
    """The path pattern a stream reads staged pieces of ``folder`` through."""
    return join(folder, "piece-*")
