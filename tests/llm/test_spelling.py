"""Spelling variants against brute force. All words are made up for the tests."""

import random
from collections import Counter

import pytest
from surgescope.llm import spelling
from surgescope.llm.spelling import spelling_variants

SCHEMA = "text string, word string, n string, length string"


def is_near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(counts):
    forms, near = {}, {w: [v for v in counts if is_near(w, v)] for w in counts}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= 2 * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while forms[root]:
            root = forms[root]
        rows.add((w, counts[w], len(near[w]), forms[w], counts.get(forms[w]), root))
    return rows


@pytest.mark.parametrize("shard_words", [50_000, 20])
def test_variants_equal_brute_force(spark, monkeypatch, shard_words):
    """With small shards, words near a border must still find those beyond it."""
    monkeypatch.setattr(spelling, "SHARD_WORDS", shard_words)
    rng = random.Random(2)
    words = ["".join(rng.choice("abcé") for _ in range(rng.randrange(4, 8))) for _ in range(300)] + ["abcde", "edcba", "straßen", "Éabca"]
    texts = [None, "", "... 12 ?"] + [" ".join([w] * rng.choice([1, 3, 4, 9, 30])) for w in words]
    counts = Counter(w for t in texts if t for w in t.split() if len(w) >= 5 and w[0].isalpha())
    expected = brute_force({w: n for w, n in counts.items() if n >= 3})
    docs = spark.createDataFrame([(t, "x", "y", "z") for t in texts], SCHEMA)
    found = spelling_variants(docs).select("word", "n", "n_near", "form", "form_n", "root").collect()
    assert len(found) == len(expected)
    assert {tuple(r) for r in found} == expected


def test_only_plain_capitals_change(spark):
    docs = spark.createDataFrame([("ÉCOLE École école HOUSE house House", "", "", "")] * 3, SCHEMA)
    assert {(r.word, r.n) for r in spelling_variants(docs).collect()} == {("École", 6), ("école", 3), ("house", 9)}


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], SCHEMA)).count() == 0
