"""Toxicity model: accuracy on documents it has not seen, and its parts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from gridsentry.llm.toxicity import isotonic, score_toxicity, train_toxicity_model

# Made up for the test: rude words and the disguises they come in.
RUDE = ["blockhead", "nitwit", "bl0ckhe@d", "N1TWIT", "dunderhead", "dunderheads"]


def _document(rng: random.Random, toxic: bool) -> str:
    words = [f"{rng.choice('bcdfgklm')}{rng.choice('aeiou')}{rng.randrange(300)}" for _ in range(rng.randrange(20, 90))]
    if toxic:
        for _ in range(3):
            words.insert(rng.randrange(len(words)), f"you {rng.choice(RUDE)}!")
    return " ".join(words)


@pytest.fixture(scope="module")
def made(spark):
    rng = random.Random(8)
    rows = [(i, _document(rng, i % 5 == 0), int(i % 5 == 0)) for i in range(1200)]
    docs = spark.createDataFrame([(i, t, "x", 3) for i, t, _ in rows] + [(5000, None, None, None), (5001, "", "", 0)],
                                 "doc_id long, text string, score string, fold int").repartition(3).cache()
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 4] + [(1, None), (2, 7), (None, 1)],
                                   "doc_id long, toxic int")
    return docs, labels, {i: y for i, _, y in rows if i % 4 == 0}


def test_unseen_documents_are_told_apart(made):
    docs, labels, unseen = made
    model = train_toxicity_model(docs, labels)
    got = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    assert len(got) == docs.count() and all(0 <= s <= 1 for s in got.values())
    assert np.mean([(got[i] >= 0.3) == y for i, y in unseen.items()]) > 0.98
    assert got[5000] == got[5001] < 0.3
    again = {r.doc_id: r.score for r in score_toxicity(docs.repartition(5), train_toxicity_model(docs, labels)).collect()}
    assert again == got


def test_without_enough_labels_there_is_no_model(made):
    docs, labels, _ = made
    assert train_toxicity_model(docs, labels.filter("toxic = 0")) is None
    assert train_toxicity_model(docs.limit(0), labels) is None
    found = score_toxicity(docs, None, ["doc_id"])
    assert found.columns == ["doc_id", "score"] and found.filter("score != 0").count() == 0


def test_isotonic_levels_are_the_closest_rising_ones():
    rng = np.random.default_rng(1)
    x, y = rng.integers(0, 30, 200).astype(float), rng.random(200)
    knots, levels = isotonic(x, y)
    assert (np.diff(knots) > 0).all() and (np.diff(levels) >= 0).all()
    # The level of a knot is the largest of the smallest means of stretches around it.
    mean = [[y[(x >= a) & (x <= b)].mean() if a <= b else None for b in knots] for a in knots]
    for i in range(len(knots)):
        expected = max(min(mean[a][b] for b in range(i, len(knots))) for a in range(i + 1))
        assert levels[i] == pytest.approx(expected)
