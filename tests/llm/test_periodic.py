"""Periodic runs against brute force. All texts are made up for the tests."""

import random

import numpy as np
from surgescope.llm.periodic import inverse, periodic_runs, transform

SCHEMA = "doc_id long, text string, runs string, id string, n_words string"


def brute_force(words):
    """Every run (start, length, period) of at least four periods and six words."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted((s, e - s, q) for (s, e), q in found.items())


def some_text(rng):
    size, kinds = rng.choice([0, 1, 5, 6, 7, 25, 90, 400]), rng.choice([1, 2, 4, 60])
    words = [f"w{rng.randrange(kinds)}" for _ in range(size)]
    for _ in range(rng.randrange(3)):
        if size > 8:
            start, period = rng.randrange(size - 1), rng.randrange(1, size // 4 + 1)
            for i in range(start + period, rng.randrange(start, size + 1)):
                words[i] = words[i - period]
    return " ".join(words)


def test_transform_is_reversible():
    rows = np.random.default_rng(1).integers(0, 1 << 30, (3, 64)).astype(np.uint64)
    assert (inverse(transform(rows)) == rows).all()


def test_runs_equal_brute_force(spark):
    rng = random.Random(4)
    texts = [some_text(rng) for _ in range(300)] + [None, "", " \n\t ", "a " * 5000 + "b", "x y z ! " * 40]
    rows = [(i if i % 50 else None, t, "x", "y", "z") for i, t in enumerate(texts)]
    found = periodic_runs(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(texts)
    by_id = {r.doc_id: r for r in found if r.doc_id is not None}
    for i, text in enumerate(texts):
        if i % 50 == 0:
            continue
        words = [w.decode() for w in (text or "").encode().split()]
        runs = brute_force(words)
        kept = [True] * len(words)
        for start, length, period in runs:
            kept[start + period : start + length] = [False] * (length - period)
        row = by_id[i]
        assert [tuple(r) for r in row.runs] == sorted(runs, key=lambda r: (r[0], r[2]))
        assert row.collapsed == " ".join(w for w, k in zip(words, kept) if k)
        assert row.n_words == len(words)
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        assert (tuple(row.strongest) if row.strongest else None) == best


def test_no_documents(spark):
    assert periodic_runs(spark.createDataFrame([], SCHEMA)).count() == 0
