"""Group spelling variants of words with k-d trees over letter counts.

Replacing a letter raises one letter's count by one and lowers another's;
inserting a letter raises one. Words one edit apart are therefore close in the
space of letter counts. Words of each length form a k-d tree there. A word is
looked up among the words of its own length and of the next one; branches whose
box cannot be reached with the allowed changes are skipped, and the words left
over are compared letter by letter.

The upper part of a large tree is fitted on a sample and deals the words out to
shards; a word near a shard's border is looked up in the neighbouring shard as
well, so no pair is missed wherever the borders lie.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgescope.llm.common import stored
from surgescope.session import ship_package

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A word is a run of these letters, all of them single bytes in Latin-1.
WORD = "[a-zÀ-ÿ]+"
LETTERS = 26 + 64
PLACE = np.array([b - 97 if 97 <= b <= 122 else max(b - 192 + 26, 0) for b in range(256)])

#: What may change between a word and one found for it: letters gained, letters lost.
REPLACED, INSERTED = (1, 1), (1, 0)
#: Words of a shard, words of a tree's sample, and words in the last branches of a shard's own tree.
SHARD_WORDS, SAMPLE_WORDS, TWIG_WORDS = 50_000, 50_000, 32
#: Letters compared at a time.
SLICE = 1 << 24


class Node(NamedTuple):
    """A box of letter counts, with its two halves, or with the words in it and a number if it is not divided."""

    low: np.ndarray
    high: np.ndarray
    halves: tuple[Node, ...]
    members: np.ndarray
    number: int


def letters(words: list[str]) -> np.ndarray:
    """Words of one length as rows of Latin-1 bytes."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def letter_counts(spelled: np.ndarray) -> np.ndarray:
    """How often each letter stands in each row of ``letters``."""
    row = np.arange(len(spelled))[:, None] * LETTERS
    return np.bincount((row + PLACE[spelled]).ravel(), minlength=len(spelled) * LETTERS).reshape(-1, LETTERS).astype(np.int32)


def grow(counts: np.ndarray, size: int, tight: bool) -> Node:
    """A tree over the rows of ``counts`` with up to ``size`` in each undivided box, or more where they are equal.

    Boxes end at the cuts, so that every possible word has exactly one; if
    ``tight``, they end at the outermost rows in them.
    """
    last = [0]

    def divide(members: np.ndarray, low: np.ndarray, high: np.ndarray) -> Node:
        part = counts[members]
        spread = part.var(axis=0) if len(part) else np.zeros(LETTERS)
        box = (part.min(axis=0), part.max(axis=0)) if tight else (low, high)
        if len(members) <= size or not spread.any():
            last[0] += 1
            return Node(*box, (), members, last[0] - 1)
        letter = spread.argmax()
        cut = int(np.median(part[:, letter]))
        cut -= cut == part[:, letter].max()
        below, above = high.copy(), low.copy()
        below[letter], above[letter] = cut, cut + 1
        left = part[:, letter] <= cut
        return Node(*box, (divide(members[left], low, below), divide(members[~left], above, high)), members[:0], -1)

    everywhere = np.full(LETTERS, np.iinfo(np.int32).max, np.int32)
    return divide(np.arange(len(counts)), 0 * everywhere, everywhere)


def reached(node: Node, counts: np.ndarray, rows: np.ndarray, gained: int, lost: int) -> Iterator[tuple[Node, np.ndarray]]:
    """Undivided boxes, and the ``rows`` of ``counts`` that get there by gaining and losing so many letters."""
    own = counts[rows]
    near = (np.maximum(node.low - own, 0).sum(axis=1) <= gained) & (np.maximum(own - node.high, 0).sum(axis=1) <= lost)
    rows = rows[near]
    if len(rows) and not node.halves:
        yield node, rows
    elif len(rows):
        for half in node.halves:
            yield from reached(half, counts, rows, gained, lost)


def one_edit(longer: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Whether rows of letters differ by one replaced letter or, if ``longer`` has one more, by that letter."""
    if longer.shape[-1] == word.shape[-1]:
        return (longer != word).sum(axis=-1) == 1
    before = np.logical_and.accumulate(longer[..., :-1] == word, axis=-1).sum(axis=-1)
    after = np.logical_and.accumulate((longer[..., 1:] == word)[..., ::-1], axis=-1).sum(axis=-1)
    return before + after >= word.shape[-1]


def _near(tree: Node, points: np.ndarray, words: np.ndarray, change: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``words`` and of ``points`` that are one edit apart."""
    found = [np.zeros((2, 0), np.int64)]
    for twig, rows in reached(tree, letter_counts(words), np.arange(len(words)), *change):
        at_once = max(SLICE // (len(twig.members) * points.shape[1]), 1)
        for i in range(0, len(rows), at_once):
            part = rows[i : i + at_once]
            a, b = np.nonzero(one_edit(points[twig.members][None], words[part][:, None]))
            found.append(np.stack([part[a], twig.members[b]]))
    return tuple(np.concatenate(found, axis=1))


def _upper_trees(words: DataFrame) -> dict[int, Node]:
    """For each length with more words than a shard takes, a tree with a box for each shard."""
    sizes = words.groupBy("length").count().where(F.col("count") > SHARD_WORDS)
    trees = {}
    for length, count in sizes.collect():
        share = min(SAMPLE_WORDS / count, 1)
        draw = F.pmod(F.xxhash64("word"), F.lit(1_000_000)) < int(share * 1_000_000)
        sample = words.where((F.col("length") == length) & draw).select("word").toPandas()["word"]
        trees[length] = grow(letter_counts(letters(list(sample))), max(int(SHARD_WORDS * share), 1), tight=False)
    return trees


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (word, n) that are one edit apart, in both directions, as (word, other, other_n)."""
    ship_package(words.sparkSession)
    words = words.select("word", "n", F.char_length("word").alias("length"))
    trees = _upper_trees(words)

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Every word to the shard that holds it (part 0) and to those it is looked up in."""
        for frame in frames:
            for length, group in frame.groupby("length"):
                for part, (of, change) in enumerate([(length, (0, 0)), (length, REPLACED), (length + 1, INSERTED)]):
                    if of not in trees:
                        yield pd.DataFrame({"length": of, "shard": 0, "part": part, "word": group["word"], "n": group["n"]})
                        continue
                    counts = letter_counts(letters(list(group["word"])))
                    for box, rows in reached(trees[of], counts, np.arange(len(group)), *change):
                        some = group.iloc[rows]
                        yield pd.DataFrame({"length": of, "shard": box.number, "part": part, "word": some["word"], "n": some["n"]})

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, held, tree = None, [], None
        for frame in frames:
            for (length, shard, part), group in frame.groupby(["length", "shard", "part"], sort=False):
                if (length, shard) != current:
                    current, held, tree = (length, shard), [], None
                if part == 0:
                    held.append(group)
                    continue
                if not held:
                    continue
                if tree is None:
                    stock = pd.concat(held, ignore_index=True)
                    points = letters(list(stock["word"]))
                    tree = grow(letter_counts(points), TWIG_WORDS, tight=True)
                a, b = _near(tree, points, letters(list(group["word"])), REPLACED if part == 1 else INSERTED)
                one, other = group.iloc[a], stock.iloc[b]
                yield pd.DataFrame({"word": one["word"].array, "other": other["word"].array, "other_n": other["n"].array})
                if part == 2:
                    yield pd.DataFrame({"word": other["word"].array, "other": one["word"].array, "other_n": one["n"].array})

    dealt = words.mapInPandas(deal, "length int, shard int, part int, word string, n long")
    ordered = dealt.repartition("length", "shard").sortWithinPartitions("length", "shard", "part")
    return ordered.mapInPandas(search, "word string, other string, other_n long")


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where following ``forms`` (word, form) from each word ends; each round doubles the steps taken."""
    links = stored(forms.select("word", F.coalesce("form", "word").alias("root"), F.col("form").isNotNull().alias("moved")), "spelling-roots")
    while not links.where("moved").isEmpty():
        next_ = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(next_, "root").select("word", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved")), "spelling-roots")
    return links.select("word", "root")


def word_counts(docs: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """(word, n): words of enough letters that occur often enough in the whole texts of ``docs``; only A-Z change case."""
    words = docs.select(F.explode(F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(WORD), F.lit(0))).alias("word"))
    counted = words.where(F.char_length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counted.where(F.col("n") >= least_count)


def spelling_variants(docs: DataFrame, least_letters: int = 5, least_count: int = 3, times: int = 2) -> DataFrame:
    """The words of all documents, each with the more frequent word it is probably a variant of.

    Returns one row for each word: ``word``, ``n`` (its occurrences),
    ``n_near`` (words one inserted, deleted or replaced letter away), ``form``
    (the most frequent of these, of equally frequent ones the first in order
    of code points) and ``form_n`` (its occurrences), both null unless it is
    at least ``times`` as frequent, and ``root``, where following the forms
    ends: the word itself if it has none. Null texts have no words, and no
    column but ``text`` is read.
    """
    words = stored(word_counts(docs, least_letters, least_count), "spelling-words")
    best = F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("word")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    found = words.join(near, "word", "left")
    enough = -F.col("best.n") >= times * F.col("n")
    judged = stored(
        found.select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(enough, F.col("best.word")).alias("form"),
            F.when(enough, -F.col("best.n")).alias("form_n"),
        ),
        "spelling-forms",
    )
    return judged.join(last_forms(judged), "word")
