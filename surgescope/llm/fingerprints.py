"""Document fingerprints by one-permutation MinHash.

Each word shingle is hashed once. The hash's first bits choose a bin and the
smallest hash of each bin counts. An empty bin takes the value of another,
found by a fixed sequence of tries that is the same for all documents, so two
documents' bins still agree as often as their shingles overlap. Only a few low
bits of each bin are kept, and likeness is corrected for chance agreement.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgescope.llm.common import ODD, mix, stored, text_batches
from surgescope.session import ship_package

BIN_BITS = 7
BINS = 1 << BIN_BITS
KEPT_BITS = 4
SHINGLE_WORDS = 5


def fingerprint(text: str) -> str:
    """Packed bins of a text as hex digits; empty if the text has no word."""
    words = text.encode("utf-8", "surrogatepass").split()
    if not words:
        return ""
    names = np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64)
    k = min(SHINGLE_WORDS, len(words))
    shingles = np.zeros(len(words) - k + 1, np.uint64)
    for i in range(k):
        shingles = shingles * ODD + names[i : i + len(shingles)]
    hashes = np.sort(mix(shingles))
    of = (hashes >> np.uint64(64 - BIN_BITS)).astype(np.int64)
    first = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
    least, full = np.zeros(BINS, np.uint64), np.zeros(BINS, bool)
    least[of[first]] = hashes[first]
    full[of[first]] = True
    empty, step = np.flatnonzero(~full), 0
    while len(empty):
        step += 1
        other = (mix(empty.astype(np.uint64) * ODD + np.full(1, step, np.uint64)) >> np.uint64(64 - BIN_BITS)).astype(np.int64)
        found = full[other]
        least[empty[found]] = least[other[found]]
        empty = empty[~found]
    # The bin's number is mixed in, so that bins with the same source agree by chance one by one.
    bins = (mix(least + np.arange(BINS, dtype=np.uint64) * ODD) >> np.uint64(64 - KEPT_BITS)).astype(np.uint8)
    return (bins[::2] << KEPT_BITS | bins[1::2]).tobytes().hex()


def likeness(one: str, other: str) -> float:
    """The estimated share of shingles that two fingerprinted texts have in common, 0 to 1."""
    if not one or not other:
        return float(one == other)
    if one == other:
        return 1.0
    same = sum(a == b for a, b in zip(one, other, strict=True)) / BINS
    chance = 1 / (1 << KEPT_BITS)
    return max(0.0, (same - chance) / (1 - chance))


def edited(text: str, following: str) -> str:
    """``text`` with its second half replaced by as much of the start of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def _row(text: str, mark: str, following: str, next_mark: str) -> tuple:
    changed = edited(text, following)
    changed_mark = fingerprint(changed)
    digest = hashlib.sha256(changed.encode("utf-8", "surrogatepass")).hexdigest()
    return digest, changed_mark, likeness(mark, changed_mark), likeness(mark, next_mark)


def compare_fingerprints(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Every document's fingerprint, compared with that of an edited text and of the next document.

    The next document is the one with the next smaller id, and the one with
    the largest id after the last. Returns one row for each row of ``docs``:
    the id, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``. Null texts are
    empty. Null ids come last, and rows that share an id follow by text. Other
    columns are ignored; a single document is its own next.

    Documents are sorted in ranges, and each range is read in order. Only the
    first and last document of a range wait for their neighbours, which are
    then matched in one small step.
    """
    ship_package(docs.sparkSession)
    result = ["edited_sha256", "edited_fingerprint", "near_edited", "near_next"]

    def follow(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, at = None, 0
        for frame in text_batches(frames, "text", 2_000_000):
            rows = []
            for number, text in zip(frame["id"], frame["text"], strict=True):
                mark = fingerprint(text)
                if held is not None:
                    rows.append((*held[:2], len(held[2]), held[3], held[2] if held[1] == 0 else None, *_row(held[2], held[3], text, mark)))
                held, at = (number, at, text, mark), at + 1
            yield pd.DataFrame(rows, columns=columns)
        if held is not None:
            yield pd.DataFrame([(*held[:2], len(held[2]), held[3], held[2], None, None, None, None)], columns=columns)

    def close(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        start = held = None
        for frame in frames:
            rows = []
            for row in frame.itertuples(index=False):
                start = start or row
                if held is not None and row.at == 0:
                    rows.append((held.id, held.n_chars, held.fingerprint, *_row(held.text, held.fingerprint, row.text, row.fingerprint)))
                    held = None
                held = row if row.edited_sha256 is None else held
            yield pd.DataFrame(rows, columns=["id", "n_chars", "fingerprint", *result])
        if held is not None:
            end = (held.id, held.n_chars, held.fingerprint, *_row(held.text, held.fingerprint, start.text, start.fingerprint))
            yield pd.DataFrame([end], columns=["id", "n_chars", "fingerprint", *result])

    columns = ["id", "at", "n_chars", "fingerprint", "text", *result]
    order = [F.col("id").desc_nulls_last(), F.col("text")]
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    values = "edited_sha256 string, edited_fingerprint string, near_edited double, near_next double"
    ranges = rows.repartitionByRange(F.col("id").desc_nulls_last()).sortWithinPartitions(*order)
    ranges = stored(ranges.mapInPandas(follow, f"id {kind}, at long, n_chars long, fingerprint string, text string, {values}"), "fingerprint-ranges")
    ends = ranges.where("text is not null").repartition(1).sortWithinPartitions(*order, "at")
    closed = ends.mapInPandas(close, f"id {kind}, n_chars long, fingerprint string, {values}")
    whole = ranges.where("edited_sha256 is not null").select(closed.columns).union(closed)
    return whole.select(F.col("id").alias(id_column), "n_chars", "edited_sha256", "fingerprint", *result[1:])
