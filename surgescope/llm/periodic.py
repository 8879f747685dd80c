"""Find stretches of words that repeat with a fixed period, by block convolution.

A run is a stretch in which every word equals the one a period before. Texts
are cut into blocks at dyadic scales. The sum of squared differences between a
block and the words after it is a convolution, computed exactly in integers
for all distances at once by a number-theoretic transform. Where it is zero the
block occurs again; the distance seeds an extension to both sides up to the
first mismatch.

At a block length of L, distances from L/2 to L are searched, and blocks start
every L/2 words. A run of at least four periods then has a whole block in it that
occurs again one period later and at no smaller distance, so one distance for
each block suffices, and the work of a scale grows with the text's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgescope.llm.common import text_batches
from surgescope.session import ship_package

#: A prime with roots of unity for transforms of up to 2**27 numbers, and a generator of its units.
PRIME, GENERATOR = 2_013_265_921, 31
#: Numbers transformed at a time.
SLICE = 1 << 19
SLICE_CHARS = 2_000_000

RUN = "struct<start: bigint, length: bigint, period: bigint>"


def _roots(size: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a root of unity of order ``size``."""
    root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    powers = np.ones(1, np.uint64)
    while len(powers) < size // 2:
        powers = np.concatenate([powers, powers * np.uint64(pow(root, len(powers), PRIME)) % np.uint64(PRIME)])
    return powers


def _reduced(x: np.ndarray) -> np.ndarray:
    """``x``, below twice the prime, modulo the prime; what would fall below zero wraps to a large number."""
    return np.minimum(x, x - np.uint64(PRIME))


def transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row, in bit-reversed order."""
    count, size = rows.shape
    p = np.uint64(PRIME)
    while size > 1:
        x = rows.reshape(-1, 2, size // 2)
        rows = np.stack([_reduced(x[:, 0] + x[:, 1]), (x[:, 0] + p - x[:, 1]) * _roots(size, False) % p], axis=1)
        size //= 2
    return rows.reshape(count, -1)


def inverse(rows: np.ndarray) -> np.ndarray:
    """The rows whose ``transform`` is given."""
    count, whole = rows.shape
    p, size = np.uint64(PRIME), 2
    while size <= whole:
        x = rows.reshape(-1, 2, size // 2)
        odd = x[:, 1] * _roots(size, True) % p
        rows = np.stack([_reduced(x[:, 0] + odd), _reduced(x[:, 0] + p - odd)], axis=1)
        size *= 2
    return rows.reshape(count, whole) * np.uint64(pow(whole, -1, PRIME)) % p


def recurrences(words: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """For blocks of ``length`` words starting ``at``, the least distance over half of it, up to ``length``, at which each recurs, or 0.

    Differences are summed modulo a prime. Zero there is necessary for a
    match, and each candidate is compared word by word, so none is wrong.
    """
    first = length // 2 + 1
    wide = np.arange(2 * length - first)
    own = words[at[:, None] + np.arange(length)]
    next_ = words[np.minimum(at[:, None] + first + wide, len(words) - 1)]
    p, size = np.uint64(PRIME), 2 * length
    a, b = np.zeros((2, len(at), size), np.uint64)
    a[:, :length], b[:, : len(wide)] = own[:, ::-1], next_
    product = inverse(transform(a) * transform(b) % p)[:, length - 1 : len(wide)]
    squares = np.cumsum(b * b % p, axis=1, dtype=np.uint64)
    squares = np.concatenate([np.zeros((len(at), 1), np.uint64), squares[:, : len(wide)]], axis=1)
    later = squares[:, length:] - squares[:, :-length]
    same = (later + (own * own % p).sum(axis=1)[:, None]) % p == 2 * product % p
    found = np.zeros(len(at), np.int64)
    rows = np.flatnonzero(same.any(axis=1))
    while len(rows):
        shift = same[rows].argmax(axis=1)
        right = (next_[rows[:, None], shift[:, None] + np.arange(length)] == own[rows]).all(axis=1)
        found[rows[right]] = shift[right] + first
        same[rows, shift] = False
        rows = rows[~right]
        rows = rows[same[rows].any(axis=1)]
    return found


def find_runs(words: np.ndarray, sizes: np.ndarray, periods: int = 4, least: int = 6) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of every run in documents that lie one after another in ``words``.

    Each document is followed by a number that occurs nowhere else; ``sizes``
    counts it in. A run has at least ``periods`` periods, which must be four or
    more, and ``least`` words, and no neighbouring word continues it.
    """
    begins = np.cumsum(sizes) - sizes
    order = np.argsort(words, kind="stable")
    again = np.full(len(words), len(words))
    equal = words[order[1:]] == words[order[:-1]]
    again[order[:-1][equal]] = (order[1:] - order[:-1])[equal]
    found = []
    length = 1
    while periods * (length // 2 + 1) < sizes.max(initial=0):
        step = max(length // 2, 1)
        long = sizes > periods * (length // 2 + 1)
        counts = (sizes[long] - 1 - length) // step + 1
        at = np.repeat(begins[long] - (np.cumsum(counts) - counts) * step, counts) + np.arange(counts.sum()) * step
        # A block can only recur within reach if each of its words does.
        alone = np.append(0, np.cumsum(again > length))
        at = at[alone[at + length] == alone[at]]
        rows = max(SLICE // (2 * length), 1)
        parts = [recurrences(words, at[i : i + rows], length) for i in range(0, len(at), rows)]
        period = np.concatenate([*parts, np.zeros(0, np.int64)])
        at, period = at[period > 0], period[period > 0]
        order = np.lexsort((at, period))
        at, period = at[order], period[order]
        opens = np.append(True, (at[1:] != at[:-1] + step) | (period[1:] != period[:-1]))[: len(at)]
        closes = np.append(opens[1:], True)[: len(at)]
        for i in range(0, int(opens.sum()), rows):
            found.append(_extend(words, at[opens][i : i + rows], at[closes][i : i + rows] + length, period[opens][i : i + rows], step))
        length *= 2
    start, end, period = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
    enough = end - start >= np.maximum(periods * period, least)
    start, end, period = start[enough], end[enough], period[enough]
    # A stretch is also found with multiples of its period; the smallest one names it.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.append(True, (start[1:] != start[:-1]) | (end[1:] != end[:-1]))[: len(start)]
    return start[new], end[new], period[new]


def _extend(words: np.ndarray, low: np.ndarray, high: np.ndarray, period: np.ndarray, reach: int) -> np.ndarray:
    """Stretches around [low, high) in which each word equals the one ``period`` later, up to the first mismatch.

    A run's outermost blocks lie within ``reach`` of its ends. Where equality
    goes on beyond that, the period is a multiple of a smaller one, which is
    found at its own scale, and the stretch is left out.
    """
    back = low[:, None] - 1 - np.arange(reach)
    ahead = high[:, None] + np.arange(reach)
    differs = np.where(back >= 0, words[back] != words[back + period[:, None]], True)
    last = len(words) - 1
    beyond = ahead + period[:, None] > last
    parts = beyond | (words[np.minimum(ahead, last)] != words[np.minimum(ahead + period[:, None], last)])
    whole = differs.any(axis=1) & parts.any(axis=1)
    start, end = low - differs.argmax(axis=1), high + parts.argmax(axis=1) + period
    return np.stack([start, end, period])[:, whole]


def _judge(texts: list[str | None]) -> tuple[list[list[dict]], list[str], np.ndarray]:
    """The runs, the collapsed text and the number of words of each text."""
    split = [(t or "").encode("utf-8", "surrogatepass").split() for t in texts]
    sizes = np.array([len(w) + 1 for w in split], np.int64)
    flat = [w for words in split for w in (*words, None)]
    names, _ = pd.factorize(np.array(flat, object))
    gap = names < 0
    names = np.where(gap, names.max(initial=-1) + np.cumsum(gap), names).astype(np.uint64)
    start, end, period = find_runs(names, sizes)
    dropped = np.zeros(len(flat) + 1, np.int64)
    np.add.at(dropped, start + period, 1)
    np.add.at(dropped, end, -1)
    kept = np.cumsum(dropped)[:-1] == 0
    begins = np.cumsum(sizes) - sizes
    of = np.searchsorted(begins, start, side="right") - 1
    runs: list[list[dict]] = [[] for _ in texts]
    for d, s, n, q in zip(of.tolist(), (start - begins[of]).tolist(), (end - start).tolist(), period.tolist(), strict=True):
        runs[d].append({"start": s, "length": n, "period": q})
    short = [
        b" ".join(w for w, k in zip(words, kept[b : b + len(words)].tolist(), strict=True) if k).decode("utf-8", "surrogatepass")
        for words, b in zip(split, begins.tolist(), strict=True)
    ]
    return [sorted(r, key=lambda x: (x["start"], x["period"])) for r in runs], short, sizes - 1


def periodic_runs(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The runs of repeated words in every document.

    Returns one row for each row of ``docs``: the id, ``n_words``, ``runs``
    (start, length and period in words, ordered by start and period),
    ``strongest`` (the run with most periods; of equal ones the first, then
    the one with the smaller period; null without runs) and ``collapsed``, the
    text's words joined by one space with every run cut to its first period.
    Words are runs between ASCII white space. Null and blank texts have no
    words. Other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in text_batches(frames, "text", SLICE_CHARS):
            runs, short, sizes = _judge(list(frame["text"]))
            yield pd.DataFrame({"id": frame["id"].array, "n_words": sizes, "runs": runs, "collapsed": short})

    kind = f"id {docs.schema[id_column].dataType.simpleString()}, n_words long, runs array<{RUN}>, collapsed string"
    found = docs.select(F.col(id_column).alias("id"), "text").mapInPandas(search, kind)

    def stronger(best, run):
        # Lengths and periods are compared crosswise, which is exact.
        more = best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
        return F.when(more, run).otherwise(best)

    strongest = F.aggregate("runs", F.lit(None).cast(RUN), stronger)
    return found.select(F.col("id").alias(id_column), "n_words", "runs", strongest.alias("strongest"), "collapsed")
