"""Remove passages that repeat across documents, found by recompression.

Texts are compressed in rounds that follow the same rule everywhere: runs of a
word, then pairs of neighbouring symbols, are replaced by one symbol whose name
is a hash of what it stands for. Equal passages therefore get equal symbols
inside, wherever they stand, and a passage whose symbols are unique cannot
repeat. Spark counts the symbols of all documents; only windows made of shared
symbols are named in full and compared, which finds the first place of each.

Documents travel in chunks of a few megabytes. A chunk tells each bucket of
names once which names it holds, so a passage that stands in a third of all
documents costs one entry for each chunk and overloads no task.
"""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surgescope.llm.common import ODD, SPREAD, mix, stored
from surgescope.session import run_dir, ship_package

ROUNDS = 4
CHUNK_BYTES = 2_000_000
#: Chunks whose entries one bucket of names takes in.
CHUNKS_IN_BUCKET = 32


def symbols(words: np.ndarray, doc: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of the symbols that ``words`` compress to, each with the span [low, high) of words that decides it.

    A symbol's span holds its own words and those beside it that kept it from
    merging further. Any passage that covers the span has the same symbol.
    """
    if not len(words):
        return words, np.zeros(0, np.int64), np.zeros(0, np.int64)
    new = np.append(True, (words[1:] != words[:-1]) | (doc[1:] != doc[:-1]))
    low = np.flatnonzero(new)
    high = np.append(low[1:], len(words))
    length = (high - low).astype(np.uint64)
    name, doc = np.where(length > 1, mix(words[low] + length * ODD), words[low]), doc[low]
    low, high = low - 1, high + 1
    for step in range(rounds):
        left = mix(name + np.full(1, step, np.uint64) * ODD) >> np.uint64(63) == 1
        pair = left[:-1] & ~left[1:] & (doc[1:] == doc[:-1])
        opens, closes = np.append(pair, False), np.append(False, pair)
        after = np.minimum(np.arange(1, len(name) + 1), len(name) - 1)
        before = np.maximum(np.arange(-1, len(name) - 1), 0)
        outer_low, outer_high = low[before], high[after]
        outer_low[0], outer_high[-1] = -1, high[-1] + 1
        name, low, high = (
            np.where(opens, mix(name * SPREAD + name[after]), name)[~closes],
            np.where(left, low, outer_low)[~closes],
            np.where(left, outer_high, high)[~closes],
        )
        doc = doc[~closes]
    return name, low, high


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split()


def _tie(words: list[bytes]) -> int:
    return xxhash.xxh32_intdigest(b" ".join(words))


class Chunk:
    """The words of one stored chunk of documents."""

    def __init__(self, rows: bytes, id_column: str, text_column: str):
        table = pa.ipc.open_stream(rows).read_all()
        self.row = table["row"].chunk(0)
        self.ids = _order_ids(self.row.field(id_column))
        texts = self.row.field(text_column).to_pylist()
        self.words = [_words(t) for t in texts]
        self.sizes = np.fromiter(map(len, self.words), np.int64, len(self.words))
        self.ends = np.cumsum(self.sizes)
        self.doc = np.repeat(np.arange(len(self.words)), self.sizes)

    def names(self) -> np.ndarray:
        flat = [xxhash.xxh64_intdigest(w) for words in self.words for w in words]
        return np.array(flat, dtype=np.uint64)

    def ties(self) -> np.ndarray:
        """Tells documents apart that share an id."""
        return np.array([_tie(w) for w in self.words], dtype=np.int64)


def _order_ids(ids: pa.Array) -> np.ndarray:
    """Ids as numbers; null ones come last."""
    return ids.cast(pa.int64()).fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)


def _bucket(names: np.ndarray, buckets: int) -> np.ndarray:
    return ((names >> np.uint64(40)) * np.uint64(buckets) >> np.uint64(24)).astype(np.int64)


def _dealt(names: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """The places in ``names`` that belong to each bucket, in order."""
    of = _bucket(names, buckets)
    order = np.argsort(of, kind="stable")
    cuts = np.flatnonzero(np.diff(of[order])) + 1
    for at in np.split(order, cuts) if len(order) else []:
        yield int(of[at[0]]), at


def _told(names: np.ndarray, low: np.ndarray, high: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct names that a window can hold whole, and how often each occurs in the chunk."""
    return np.unique(names[high - low <= window], return_counts=True)


def _pack(*columns: np.ndarray) -> bytes:
    deltas = b"".join(np.diff(c, prepend=0).astype("<i8").tobytes() for c in columns)
    return zstandard.compress(deltas, 1)


def _unpack(data: bytes, columns: int) -> np.ndarray:
    flat = np.frombuffer(zstandard.decompress(data), "<i8")
    return np.cumsum(flat.reshape(columns, -1), axis=1)


def _chunks(docs: DataFrame, id_column: str, text_column: str, chunk_bytes: int) -> DataFrame:
    """``docs`` as a table of chunks, stored by chunk number so that joining on it moves no text."""
    spark = docs.sparkSession

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column(0)
            sizes = pa.compute.fill_null(pa.compute.binary_length(row.field(text_column)), 0).to_numpy(zero_copy_only=False)
            start, held = 0, 0
            for i, size in enumerate([*sizes.tolist(), chunk_bytes + 1]):
                if i > start and (held + size > chunk_bytes or i == len(sizes)):
                    part = batch.slice(start, i - start)
                    tie = [_tie(_words(t)) for t in part.column(0).field(text_column).to_pylist()]
                    part = part.take(pa.array(np.lexsort((tie, _order_ids(part.column(0).field(id_column))))))
                    sink = pa.BufferOutputStream()
                    with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                        out.write_batch(part)
                    number = pa.array([uuid4().int >> 65], pa.int64())
                    yield pa.RecordBatch.from_arrays([number, pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["chunk", "rows"])
                    start, held = i, 0
                held += size

    name = f"chunks_{uuid4().hex}"
    packed = docs.select(F.struct("*").alias("row")).mapInArrow(pack, "chunk long, rows binary")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = run_dir(spark, "chunks")
    # Dealt out as the buckets are, each bucket becomes one file.
    packed.repartition(parts, "chunk").write.bucketBy(parts, "chunk").option("path", path).option("compression", "none").saveAsTable(name)
    chunks = spark.table(name)
    # Only the name goes from the catalog; the files stay where ``chunks`` reads them.
    spark.sql(f"DROP TABLE {name}")
    return chunks


def remove_repeats(
    docs: DataFrame,
    window: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Take out of every text the words of passages that stand earlier in the corpus.

    A window is ``window`` consecutive words of one document, words being runs
    between ASCII white space. Every word is removed that a window covers whose
    words also stand at an earlier start: in a document with a smaller id, or
    further up in the same one. All windows are judged on the texts as given.

    Returns one row for each row of ``docs``: ``row`` (all its columns, in a
    struct, so no name can clash), ``n_words``, ``n_removed`` and ``kept`` (the
    words left, joined by one space). Null texts have no words. Null ids come
    last. Of rows that share an id, the order is by text, and of equal rows one
    keeps its words. Windows are compared by 64-bit names.
    """
    spark = docs.sparkSession
    ship_package(spark)
    chunks = _chunks(docs, id_column, text_column, chunk_bytes)
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), chunks.count() // CHUNKS_IN_BUCKET)

    def tell_symbols(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for number, rows in zip(frame["chunk"], frame["rows"], strict=True):
                chunk = Chunk(rows, id_column, text_column)
                names, _ = _told(*symbols(chunk.names(), chunk.doc), window)
                told = [(b, number, names[at].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()) for b, at in _dealt(names, buckets)]
                yield pd.DataFrame(told, columns=["bucket", "chunk", "names"])

    def find_shared(frame: pd.DataFrame) -> pd.DataFrame:
        low = [np.frombuffer(x, np.uint8).reshape(-1, 6) for x in frame["names"]]
        wide = np.zeros((sum(map(len, low)), 8), np.uint8)
        wide[:, :6] = np.concatenate(low)
        _, place, count = np.unique(wide.view("<u8").ravel(), return_inverse=True, return_counts=True)
        shared = np.split(count[place] > 1, np.cumsum([len(x) for x in low])[:-1])
        return pd.DataFrame({"chunk": frame["chunk"], "bucket": frame["bucket"], "bits": [np.packbits(x).tobytes() for x in shared]})

    told = chunks.mapInPandas(tell_symbols, "bucket long, chunk long, names binary")
    shared = stored(told.groupBy("bucket").applyInPandas(find_shared, "chunk long, bucket long, bits binary"), "shared-symbols")

    def tell_windows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for number, rows, answers in zip(frame["chunk"], frame["rows"], frame["answers"], strict=True):
                chunk = Chunk(rows, id_column, text_column)
                words = chunk.names()
                start = _candidates(chunk, words, {x["bucket"]: x["bits"] for x in answers} if answers is not None else {}, window, buckets)
                name = np.zeros(len(start), np.uint64)
                for i in range(window):
                    name = name * ODD + words[start + i]
                name = mix(name)
                _, first = np.unique(name, return_index=True)
                first.sort()
                again = np.ones(len(start), bool)
                again[first] = False
                name, start, own = name[first], start[first], _pack(start[again])
                ties, told = chunk.ties(), []
                for b, at in _dealt(name, buckets):
                    doc = chunk.doc[start[at]]
                    told.append((b, number, name[at].astype("<u8").tobytes(), _pack(chunk.ids[doc], ties[doc], start[at]), own))
                    own = None
                yield pd.DataFrame(told, columns=["bucket", "chunk", "names", "places", "own"])

    def find_later(frame: pd.DataFrame) -> pd.DataFrame:
        names = [np.frombuffer(x, "<u8") for x in frame["names"]]
        ids, ties, starts = np.concatenate([_unpack(x, 3) for x in frame["places"]], axis=1)
        number = np.repeat(frame["chunk"].to_numpy(), [len(x) for x in names])
        name = np.concatenate(names)
        order = np.lexsort((number, ties, ids, name))
        later = np.zeros(len(name), bool)
        later[order[1:]] = name[order[1:]] == name[order[:-1]]
        cuts = np.cumsum([len(x) for x in names])[:-1]
        found = [_pack(s[x]) for s, x in zip(np.split(starts, cuts), np.split(later, cuts), strict=True)]
        local = frame[["chunk", "own"]].dropna().rename(columns={"own": "starts"})
        return pd.concat([pd.DataFrame({"chunk": frame["chunk"], "starts": found}), local])

    answers = shared.groupBy("chunk").agg(F.collect_list(F.struct("bucket", "bits")).alias("answers"))
    told = chunks.join(answers, "chunk", "left").mapInPandas(
        tell_windows, "bucket long, chunk long, names binary, places binary, own binary"
    )
    later = stored(told.groupBy("bucket").applyInPandas(find_later, "chunk long, starts binary"), "later-windows")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, found in zip(batch.column("rows"), batch.column("found").to_pylist(), strict=True):
                chunk = Chunk(rows.as_py(), id_column, text_column)
                total = int(chunk.sizes.sum())
                starts = np.concatenate([_unpack(x, 1)[0] for x in found or []] or [np.zeros(0, np.int64)])
                cover = np.bincount(starts, minlength=total + 1) - np.bincount(starts + window, minlength=total + 1)[: total + 1]
                gone = np.cumsum(cover)[:total] > 0
                kept, removed = [], []
                for words, end in zip(chunk.words, chunk.ends.tolist(), strict=True):
                    away = gone[end - len(words) : end]
                    removed.append(int(away.sum()))
                    left = [w for w, x in zip(words, away.tolist(), strict=True) if not x] if removed[-1] else words
                    kept.append(b" ".join(left).decode("utf-8", "surrogatepass"))
                columns = [chunk.row, pa.array(chunk.sizes), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["row", "n_words", "n_removed", "kept"])

    row = T.StructType([T.StructField(f.name, f.dataType, True) for f in docs.schema.fields])
    schema = T.StructType().add("row", row).add("n_words", "long").add("n_removed", "long").add("kept", "string")
    found = later.groupBy("chunk").agg(F.collect_list("starts").alias("found"))
    return chunks.join(found, "chunk", "left").select("rows", "found").mapInArrow(cut, schema)


def _candidates(chunk: Chunk, words: np.ndarray, answers: dict[int, bytes], window: int, buckets: int) -> np.ndarray:
    """Starts of the windows in which every whole symbol is shared."""
    name, low, high = symbols(words, chunk.doc)
    told, count = _told(name, low, high, window)
    shared = count > 1
    for b, at in _dealt(told, buckets):
        shared[at] |= np.unpackbits(np.frombuffer(answers[b], np.uint8), count=len(at)).astype(bool)
    whole = high - low <= window
    low, high = low[whole], high[whole]
    alone = ~shared[np.searchsorted(told, name[whole])]
    size = len(words) + window + 2
    opened = np.bincount(np.maximum(high[alone] - window, 0), minlength=size)
    closed = np.bincount(low[alone] + 1, minlength=size)
    fits = np.flatnonzero(chunk.doc[: max(len(words) - window + 1, 0)] == chunk.doc[window - 1 :])
    return fits[np.cumsum(opened - closed)[fits] == 0]
