"""Score documents for toxicity with a factorization machine over hashed terms.

A text is the set of its words and word beginnings, each hashed to a bucket.
The machine adds a weight for every term and, for every pair of terms, the
product of their factor vectors. A pair can so count for more or less than its
parts: an insult beside the mention of a group weighs more than each alone,
which a sum of single weights cannot express.

Only terms that are clearly more frequent in one class than in the other take
part. Ordinary words are left out, so a long clean text gathers no score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surgescope.llm.common import stored, text_batches
from surgescope.session import ship_package

#: Terms are hashed to this many bits.
TERM_BITS = 18
#: Bytes of a word that make its beginning; inflected forms of a word share it.
STEM_BYTES = 4
FACTORS = 4
SLICE_CHARS = 4_000_000
#: A term takes part if its log-odds between the classes reach this value, with so many documents added to each class.
LEAST_ODDS, SMOOTHING = 0.7, 3

IN_WORD = np.array([b > 127 or chr(b).isalnum() for b in range(256)])
FACTOR = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(FACTOR), -1, 1 << 64))
SPREAD = np.uint64(0xC2B2AE3D27D4EB4F)


@dataclass(frozen=True)
class ToxicityModel:
    """The terms that take part (ascending), with a weight and a factor vector for each, and the base score."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray


def _pieces(texts: list[str | None]) -> Iterator[tuple[np.ndarray, bytes]]:
    """The lower-case texts as bytes, with where each starts; a single very long text is cut between words."""
    data = [(t or "").lower().encode("utf-8", "surrogatepass") + b" " for t in texts]
    if len(data) > 1 or sum(map(len, data)) <= 2 * SLICE_CHARS:
        yield np.cumsum([0, *map(len, data)])[:-1], b"".join(data)
        return
    text, at = data[0], 0
    while at < len(text):
        cut = text.find(b" ", at + SLICE_CHARS) + 1 or len(text)
        yield np.zeros(1, np.int64), text[at:cut]
        at = cut


def text_terms(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Terms of all ``texts``, repeats included, and for each which text it is in."""
    for begins, data in _pieces(texts):
        x = np.frombuffer(b" " + data + b" ", np.uint8)
        inside = IN_WORD[x]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        start, end = edges[::2], edges[1::2]
        # A word's hash is the sum of its bytes times powers of a factor, shifted to the word's start.
        powers, back = np.full(len(x), FACTOR), np.full(len(x), INVERSE)
        powers[0] = back[0] = 1
        sums = np.append(np.uint64(0), np.cumsum(x * np.cumprod(powers)))
        back = np.cumprod(back)[start]
        of = np.searchsorted(begins, start - 1, side="right") - 1
        for kind, stop in enumerate((end, np.minimum(end, start + STEM_BYTES))):
            name = (sums[stop] - sums[start]) * back + np.uint64(kind)
            name = (name ^ (name >> np.uint64(32))) * SPREAD
            yield (name >> np.uint64(64 - TERM_BITS)).astype(np.int64), of


def distinct_terms(texts: list[str | None], terms: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each text's different terms and which text they are in, in that order; with ``terms``, their places in it."""
    place = np.arange(1 << TERM_BITS)
    if terms is not None:
        place[:] = -1
        place[terms] = np.arange(len(terms))
    found = []
    for term, of in text_terms(texts):
        at = place[term]
        found.append(np.unique(of[at >= 0] << TERM_BITS | at[at >= 0]))
    both = np.unique(np.concatenate(found))
    return both & ((1 << TERM_BITS) - 1), both >> TERM_BITS


def raw_scores(model: ToxicityModel, term: np.ndarray, of: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of ``count`` texts from their ``term`` places, and the sum of each text's factor vectors."""
    v = model.factors[term]
    total = np.stack([np.bincount(of, v[:, i], count) for i in range(v.shape[1])], axis=1)
    own = np.bincount(of, (v * v).sum(axis=1), count)
    single = np.bincount(of, model.weights[term], count)
    # All pairs of terms: half of the squared sum without each term's product with itself.
    return model.bias + single + ((total * total).sum(axis=1) - own) / 2, total


def fit(
    terms: np.ndarray, rows: list[np.ndarray], toxic: np.ndarray, epochs: int = 5, rate: float = 0.3, decay: float = 1e-4, seed: int = 0
) -> ToxicityModel:
    """Learn a machine from ``rows`` of term places and their classes, by gradient steps on 32 rows at a time."""
    random = np.random.default_rng(seed)
    ones = float(toxic.sum())
    weights, factors = np.zeros(len(terms)), random.normal(0, 0.01, (len(terms), FACTORS))
    model = ToxicityModel(terms, float(np.log((ones + 0.5) / (len(toxic) - ones + 0.5))), weights, factors)
    # Squared gradients so far; each weight's steps shrink with them.
    seen_bias, seen, seen_factors = 1e-2, np.full(len(terms), 1e-6), np.full(len(terms), 1e-6)
    for _ in range(epochs):
        order = random.permutation(len(rows))
        for at in range(0, len(order), 32):
            picked = order[at : at + 32]
            of = np.repeat(np.arange(len(picked)), [len(rows[i]) for i in picked])
            term = np.concatenate([rows[i] for i in picked])
            odds, total = raw_scores(model, term, of, len(picked))
            error = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - toxic[picked]
            used, which = np.unique(term, return_inverse=True)
            step = np.bincount(which, error[of], len(used)) / len(picked) + decay * weights[used]
            pull = error[of, None] * (total[of] - factors[term])
            bend = np.stack([np.bincount(which, pull[:, i], len(used)) for i in range(FACTORS)], axis=1) / len(picked) + decay * factors[used]
            seen[used] += step**2
            weights[used] -= rate * step / np.sqrt(seen[used])
            seen_factors[used] += (bend**2).mean(axis=1)
            factors[used] -= rate / 10 * bend / np.sqrt(seen_factors[used])[:, None]
            seen_bias += error.mean() ** 2
            model = ToxicityModel(terms, model.bias - 0.1 * error.mean() / np.sqrt(seen_bias), weights, factors)
    return model


def train_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 10_000, id_column: str = "doc_id") -> ToxicityModel:
    """Learn from ``docs`` that ``labels`` (id and toxic, 0 or 1) marks.

    About ``per_class`` labelled documents of each class are used, chosen by a
    hash of their id, or all if there are fewer. Only counts of terms and the
    terms that take part reach the driver. Labels without a document, with a
    null id or with another value teach nothing. If no document is marked
    toxic, every score will be 0.
    """
    ship_package(docs.sparkSession)
    marked = labels.where(F.col(id_column).isNotNull() & F.col("toxic").isin(0, 1)).select(id_column, F.col("toxic").cast("int")).distinct()
    share = marked.groupBy("toxic").agg((F.lit(per_class) / F.count(F.lit(1))).alias("share"))
    draw = F.pmod(F.xxhash64(id_column), F.lit(1_000_000)) / 1_000_000
    # Written first, so that Spark knows it is small and need not move the texts to join it.
    drawn = stored(marked.join(share, "toxic").where(draw < F.col("share")).select(id_column, "toxic"), "toxicity-labels")
    known = docs.select(id_column, "text").join(drawn, id_column)
    sample = stored(known.select(F.col(id_column).cast("string").alias("id"), "text", "toxic"), "toxicity-sample")

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((2, (1 << TERM_BITS) + 1), np.int64)
        for frame in text_batches(frames, "text", SLICE_CHARS):
            term, of = distinct_terms(list(frame["text"]))
            toxic = frame["toxic"].to_numpy()
            for c in (0, 1):
                sums[c] += np.bincount(term[toxic[of] == c], minlength=sums.shape[1])
                sums[c, -1] += (toxic == c).sum()
        for c in (0, 1):
            term = np.flatnonzero(sums[c])
            yield pd.DataFrame({"toxic": c, "term": term, "n": sums[c, term]})

    rows = sample.mapInPandas(count, "toxic int, term int, n long").groupBy("toxic", "term").agg(F.sum("n").alias("n")).toPandas()
    held = np.zeros((2, (1 << TERM_BITS) + 1))
    held[rows["toxic"], rows["term"]] = rows["n"]
    size = held[:, -1:]
    if not size[1, 0]:
        return ToxicityModel(np.zeros(0, np.int64), -np.inf, np.zeros(0), np.zeros((0, FACTORS)))
    rate = held[:, :-1] / np.maximum(size, 1) + SMOOTHING / max(size.min(), 1)
    terms = np.flatnonzero(np.abs(np.log(rate[1] / rate[0])) >= LEAST_ODDS)

    def narrow(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in text_batches(frames, "text", SLICE_CHARS):
            term, of = distinct_terms(list(frame["text"]), terms)
            parts = np.split(term, np.searchsorted(of, np.arange(1, len(frame))))
            yield pd.DataFrame({"id": frame["id"], "toxic": frame["toxic"], "terms": parts})

    learned = sample.mapInPandas(narrow, "id string, toxic int, terms array<int>").toPandas().sort_values("id", kind="stable")
    return fit(terms, [np.asarray(t, np.int64) for t in learned["terms"]], learned["toxic"].to_numpy(float))


def toxicity_column(text: Column, model: ToxicityModel) -> Column:
    """The score of ``text``, 0 to 1."""

    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            scores = [
                raw_scores(model, *distinct_terms(list(frame["text"]), model.terms), len(frame))[0]
                for frame in text_batches(iter([batch.to_frame("text")]), "text", SLICE_CHARS)
            ]
            odds = np.concatenate([*scores, np.zeros(0)])
            yield pd.Series(np.exp(-np.logaddexp(0, -odds)))

    return F.pandas_udf(judge, "double").asNondeterministic()(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id") -> DataFrame:
    """How likely each document is toxic, judged from its whole text alone.

    Returns one row for each row of ``docs``: the id, ``score`` (0 to 1) and
    ``predicted`` (1 from a score of 0.5 on). Null and empty texts have no
    terms and get the base score. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    scored = docs.select(id_column, toxicity_column(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
