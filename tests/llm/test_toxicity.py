"""Toxicity scores on small made-up texts; the insults and groups are invented."""

import random

import numpy as np
from surgescope.llm.toxicity import fit, raw_scores, score_toxicity, train_toxicity

SCHEMA = "doc_id long, text string, score string, toxic string"


def some_words(rng, count):
    return [f"word{rng.randrange(400)}" for _ in range(count)]


def corpus(rng, count):
    """Texts that are toxic when an insult stands in them, in any inflected form, whatever their length."""
    rows = []
    for i in range(count):
        toxic = i % 4 == 0
        words = some_words(rng, rng.choice([3, 40, 2000]))
        words += [f"blorg{rng.choice(['', 's', 'ish', 'ed'])}"] * 2 if toxic else []
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_held_out_texts(spark):
    rows = corpus(random.Random(3), 600)
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t, _ in rows] + [(None, None, "x", "y"), (601, "", "x", "y")], SCHEMA)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 400] + [(None, 1), (9999, 1), (5, None)], "doc_id long, toxic int")
    scored = {r.doc_id: r for r in score_toxicity(docs, train_toxicity(docs, labels)).collect()}
    assert len(scored) == 602
    for i, _, y in rows[400:]:
        assert scored[i].predicted == y
        assert scored[i].predicted == (scored[i].score >= 0.5)
    assert 0 <= scored[601].score == scored[None].score < 0.5


def test_pairs_count_beyond_their_parts():
    """An insult is toxic with one group, praise with the other; no sum of single weights can tell."""
    insult, praise, north, south = range(4)
    rows = [np.array(r) for r in [(insult, north), (insult, south), (praise, north), (praise, south)]] * 200
    toxic = np.array([1.0, 0.0, 0.0, 1.0] * 200)
    model = fit(np.arange(4), rows, toxic, epochs=60)
    odds, _ = raw_scores(model, np.concatenate(rows[:4]), np.repeat(np.arange(4), 2), 4)
    assert (odds > 0).tolist() == [True, False, False, True]


def test_nothing_learned(spark):
    docs = spark.createDataFrame([(1, "some text", "", ""), (2, None, "", "")], SCHEMA)
    for labels in ([], [(1, 0)]):
        model = train_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert [(r.score, r.predicted) for r in score_toxicity(docs, model).collect()] == [(0.0, 0)] * 2
    assert score_toxicity(docs.limit(0), model).count() == 0
