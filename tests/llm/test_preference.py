"""Quality scores from preference pairs, on texts that are made up for the tests."""

import random

import numpy as np
import pytest

from plumbline.llm import preference


def prose(i, n=60):
    rnd = random.Random(i)
    return " ".join("".join(rnd.choice("abcdefgh") for _ in range(rnd.choice([2, 3, 6, 8]))) for _ in range(n)).capitalize() + "."


def junk(i):
    if i % 2:
        return " | ".join(prose(i).split())
    word = prose(i).split()
    return " ".join(w for w in word[:15] for _ in range(6))


def test_held_out_texts_are_ranked_right(spark, docs):
    rows = [(i, junk(i) if i % 5 == 0 else prose(i)) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 5 > 0), "x") for i in range(250)], "doc_id long, quality int, text string")
    found = {r["doc_id"]: r["score"] for r in preference.score(docs(*rows), labels).collect()}
    held = range(250, 400)
    good, bad = [found[i] for i in held if i % 5], [found[i] for i in held if i % 5 == 0]
    assert np.mean([g > b for g in good for b in bad]) > 0.99
    assert np.mean([g >= preference.CUTOFF for g in good]) > 0.95 and np.mean([b < preference.CUTOFF for b in bad]) > 0.95


def test_weights_fit_the_known_strengths():
    rng = np.random.default_rng(4)
    first, second, true = rng.normal(size=(20_000, 3)), rng.normal(size=(20_000, 3)), np.array([1.0, -2.0, 0.0])
    wins = rng.random(20_000) < 1 / (1 + np.exp(-(first - second) @ true))
    apart = np.where(wins[:, None], first - second, second - first)
    # Each pair's difference against a zero row is the pair itself.
    assert preference.learn_weights(apart, np.zeros((1, 3)), opponents=1, penalty=0) == pytest.approx(true, abs=0.1)


def test_odd_texts_have_scores(spark, docs):
    table = docs((1, None), (2, ""), (3, " \n"), (None, "x" * 2_000_000), (5, "a b"), (5, "a b"), (6, "| " * 100_000))
    labels = spark.createDataFrame([(1, 1), (1, 0), (5, None), (6, 0), (None, 1)], "doc_id long, quality int")
    assert [r["score"] for r in preference.score(table, labels).collect()] == [0.5] * 7
    labels = spark.createDataFrame([(5, 1), (6, 0)], "doc_id long, quality int")
    scores = preference.score(table, labels).collect()
    assert len(scores) == 7 and all(0 <= r["score"] <= 1 for r in scores)
    assert preference.score(table.limit(0), labels).collect() == []


def test_all_labelled_texts_are_learned_from(spark, docs):
    rows = [(i, junk(i) if i % 50 == 0 else prose(i)) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 50 > 0)) for i in range(600)], "doc_id long, quality int")
    described = preference.text_features(docs(*rows), "doc_id", "text").join(labels.toDF("_key", "_label"), "_key")
    packed = preference._blocks(described, 588, 12, 100).collect()
    seen = {kind: {row.tobytes() for r in packed for row in np.frombuffer(r[kind], "f8").reshape(-1, 13)} for kind in ("better", "worse")}
    text = dict(rows)
    for kind, label in (("better", 1), ("worse", 0)):
        assert seen[kind] == {np.array(preference.features(text[i])).tobytes() for i in range(600) if int(i % 50 > 0) == label}
    assert len(packed) == 6 and all(r["worse"] for r in packed)
    found = {r["doc_id"]: r["score"] for r in preference.score(docs(*rows), labels, block=100).collect()}
    assert max(found[i] for i in range(0, 600, 50)) < preference.CUTOFF <= min(found[i] for i in range(600) if i % 50)
