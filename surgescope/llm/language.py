"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. For each bit a binary classifier on
letter trigrams separates the languages that have the bit from those that do
not. A text's bits are compared with all codewords; each disagreement costs
its logistic loss, weighted by how well that bit's classifier separates, and
the nearest codeword wins. Wrong single bits are outvoted by the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from math import ceil, log2

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surgescope.llm.common import stored, text_batches
from surgescope.session import ship_package

#: Trigrams are counted in this many hash buckets.
BUCKETS = 1 << 16
#: The answer for texts without a letter.
UNKNOWN = "und"
SLICE_CHARS = 1_000_000
#: Log-odds of a bit are scaled down, because neighbouring trigrams repeat evidence, and held within a limit.
EVIDENCE, LIMIT = 0.2, 12.0

LETTER = regex.compile(r"\p{L}")
ONLY_LETTERS = bytes(b if chr(b).isalpha() or b > 127 else 32 for b in range(256))


@dataclass(frozen=True)
class LanguageModel:
    """Codewords (+1 or -1, a row for each language), trigram weights and the trust in each bit."""

    languages: tuple[str, ...]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray


def trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of the lower-case letter trigrams of all ``texts``, and for each which text it is in."""
    data = [b" " + (t or "").lower().encode("utf-8", "surrogatepass").translate(ONLY_LETTERS) + b"  " for t in texts]
    sizes = np.fromiter(map(len, data), np.int64, len(data))
    x = np.frombuffer(b"".join(data) + b"  ", np.uint8).astype(np.uint32)
    blank = x == 32
    real = ~(blank[1:-1] & (blank[:-2] | blank[2:]))
    grams = ((x[:-2] << 16 | x[1:-1] << 8 | x[2:]) * np.uint32(0x9E3779B1)) >> np.uint32(16)
    return grams[real], np.repeat(np.arange(len(texts)), sizes)[real]


def codewords(count: int, seed: int = 1) -> np.ndarray:
    """A codeword for each of ``count`` languages, as far apart as the number of bits allows.

    Up to five languages use every way to split them in two. More take the
    best of a few random codes, since all splits would be too many. A bit that
    all languages share tells nothing, so one of them gets the other value.
    """
    if count <= 5:
        splits = [(1, *rest) for rest in product((1, -1), repeat=max(count - 1, 0)) if -1 in rest]
        return np.array(splits, np.int8).reshape(-1, count).T
    random, bits = np.random.default_rng(seed), ceil(10 * log2(count))
    tries = [random.choice(np.array([1, -1], np.int8), (count, bits)) for _ in range(50)]
    for code in tries:
        same = np.flatnonzero(np.abs(code.sum(axis=0, dtype=int)) == count)
        code[random.integers(count, size=len(same)), same] *= -1
    return max(tries, key=lambda c: ((bits - c.astype(int) @ c.T.astype(int)) / 2 + bits * np.eye(count)).min())


def train_languages(labelled: DataFrame, per_language: int = 10_000, most_languages: int = 250) -> LanguageModel:
    """Fit the classifiers on columns text and lang of ``labelled``.

    About ``per_language`` distinct texts of each language are used, chosen by a
    hash of the text, or all if there are fewer; copies count once. Only trigram counts, one row of fixed
    size for each language, reach the driver. Of more than ``most_languages``
    values of lang, those with most texts are learned, so that a column full
    of stray values can't fill its memory.
    """
    ship_package(labelled.sparkSession)
    known = labelled.where("text is not null and lang is not null").select("text", "lang", F.xxhash64("text").alias("name"))
    # Written first, so that Spark knows it is small and need not move the texts to join it.
    texts = known.groupBy("lang").agg(F.count_distinct("name").alias("n")).orderBy(F.desc("n"), "lang").limit(most_languages)
    share = stored(texts.select("lang", (F.lit(per_language) / F.col("n")).alias("share")), "language-shares")
    draw = F.pmod("name", F.lit(1_000_000)) / 1_000_000
    drawn = known.join(share, "lang").where(draw < F.col("share")).dropDuplicates(["lang", "name"])
    sample = drawn.select("text", "lang").repartition(16)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for frame in text_batches(frames, "text", SLICE_CHARS):
            for lang, texts in frame.groupby("lang")["text"]:
                sums[lang] = sums.get(lang, 0) + np.bincount(trigrams(list(texts))[0], minlength=BUCKETS)
        for lang, n in sums.items():
            gram = np.flatnonzero(n)
            yield pd.DataFrame({"lang": lang, "gram": gram, "n": n[gram]})

    rows = sample.mapInPandas(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    table = rows.toPandas()
    languages = tuple(sorted(table["lang"].unique()))
    if not languages:
        return LanguageModel((), np.zeros((0, 0), np.int8), np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    counts = np.zeros((len(languages), BUCKETS))
    counts[np.searchsorted(languages, table["lang"]), table["gram"].astype(int)] = table["n"]
    rate = (counts + 0.1) / (counts + 0.1).sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    has, lacks = (codes > 0).T.astype(float), (codes < 0).T.astype(float)
    odds = np.log((has @ rate) / has.sum(axis=1, keepdims=True)) - np.log((lacks @ rate) / lacks.sum(axis=1, keepdims=True))
    margin = (codes * (rate @ odds.T)).min(axis=0) if codes.size else np.zeros(0)
    trust = np.maximum(margin, 1e-3)
    return LanguageModel(languages, codes, odds.T.astype(np.float32), trust / trust.sum() if len(trust) else trust)


def decode(model: LanguageModel, bits: np.ndarray) -> np.ndarray:
    """For each row of ``bits`` (log-odds), the share of every language, from the weighted loss of its codeword."""
    # One language at a time, so that memory doesn't grow with their number.
    loss = np.stack([(np.logaddexp(0, -bits * code) * model.trust).sum(axis=1) for code in model.codes], axis=1)
    share = np.exp(loss.min(axis=1, keepdims=True) - loss)
    return share / share.sum(axis=1, keepdims=True)


def has_letter(texts: list[str | None]) -> np.ndarray:
    """Whether each text holds a letter of any script."""
    return np.array([t is not None and LETTER.search(t) is not None for t in texts], bool)


def identify(texts: list[str | None], model: LanguageModel) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The language of each text, its share, and the lead over the next language."""
    grams, of = trigrams(texts)
    bits = np.zeros((len(texts), model.codes.shape[1]))
    if len(grams):
        first = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
        bits[of[first]] = np.add.reduceat(model.weights[grams], first, axis=0, dtype=np.float64)
    share = decode(model, np.clip(bits * EVIDENCE, -LIMIT, LIMIT))
    ranked = np.sort(share, axis=1)
    lead = ranked[:, -1] - (ranked[:, -2] if len(model.languages) > 1 else 0)
    letters = has_letter(texts)
    names = [model.languages[i] if x else UNKNOWN for i, x in zip(share.argmax(axis=1), letters, strict=True)]
    return names, np.where(letters, ranked[:, -1], 0.0), np.where(letters, lead, 0.0)


def language_column(text: Column, model: LanguageModel, ambiguous_lead: float = 0.2) -> Column:
    """What ``predict_languages`` finds for ``text``, as a struct that also tells if the text ``has_letter``.

    Being a column, it stays with its row, whatever the row's id.
    """

    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # Every trigram brings a weight for each bit, so more bits mean shorter slices.
            for frame in text_batches(iter([batch.to_frame("text")]), "text", SLICE_CHARS * 16 // max(model.codes.shape[1], 16)):
                texts = list(frame["text"])
                if model.languages:
                    names, score, lead = identify(texts, model)
                else:
                    names, score, lead = UNKNOWN, 0.0, 0.0
                yield pd.DataFrame({"lang_pred": names, "score": score, "ambiguous": lead < ambiguous_lead, "has_letter": has_letter(texts)})

    kind = "lang_pred string, score double, ambiguous boolean, has_letter boolean"
    # Spark repeats deterministic functions wherever their result is used; this one should read each text once.
    return F.pandas_udf(judge, kind).asNondeterministic()(text)


def predict_languages(docs: DataFrame, model: LanguageModel, ambiguous_lead: float = 0.2, id_column: str = "doc_id") -> DataFrame:
    """The language of every document, judged from its whole text alone.

    Returns one row for each row of ``docs``: the id, ``lang_pred``, ``score``
    (the language's share, 0 to 1) and ``ambiguous`` (its lead over the next
    language is under ``ambiguous_lead``). Texts that are null or hold no
    letter are ``und`` with score 0; so is every text if no language was
    learned. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    found = docs.select(id_column, language_column(F.col("text"), model, ambiguous_lead).alias("found"))
    return found.select(id_column, "found.lang_pred", "found.score", "found.ambiguous")


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a document is kept from training: one in five, by a checksum of its id; null ids never are."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0, F.lit(False))
