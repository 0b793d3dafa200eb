"""Benchmark passages in documents against plain alignments. All texts are made up for the tests."""

import random

import numpy as np
import pytest

from plumbline.llm import decontamination


def words(n, seed):
    rnd = random.Random(seed)
    return ["".join(rnd.choice("abcdefgh") for _ in range(5)) for _ in range(n)]


def edited(item, rate, rnd):
    """The item's words, a share `rate` of them changed, left out or followed by another word."""
    out = []
    for word in item:
        change = rnd.randrange(3) if rnd.random() < rate else None
        out += {0: ["changed"], 1: [], 2: [word, "added"]}.get(change, [word])
    return out


def benchmark(spark, *rows):
    return spark.createDataFrame([(*row, "other", 1) for row in rows], "item_id long, text string, gram string, place int")


def test_edited_test_item_is_found(spark, docs):
    item = words(30, 1)
    edited = [w for i, w in enumerate(item) if i != 7]
    edited[15] = "changed"
    edited.insert(20, "added")
    rows = [(1, " ".join(words(50, 2) + item + words(9, 3))), (2, " ".join(words(50, 4) + edited)), (3, " ".join(words(90, 5))),
            (4, " ".join(item[:5])), (5, None)]
    tests = spark.createDataFrame([(10, " ".join(item).upper()), (11, None), (12, "a b"), (10, " ".join(item).upper())], "item_id long, text string")
    found = {r["doc_id"]: r for r in decontamination.contaminated(docs(*rows), tests).collect()}
    assert set(found) == {1, 2} and found[1]["score"] == 1 and found[1]["last_word"] == 80 and 0.8 < found[2]["score"] < 1
    assert decontamination.contaminated(docs(*rows), tests.limit(0)).collect() == []


def test_alignment_equals_plain_smith_waterman():
    rnd = np.random.default_rng(1)
    for _ in range(50):
        a, b = rnd.integers(1, 5, 9), rnd.integers(0, 5, 14)
        table = np.zeros((len(a) + 1, len(b) + 1))
        for i, x in enumerate(a, 1):
            for j, y in enumerate(b, 1):
                table[i, j] = max(0, table[i - 1, j - 1] + (1 if x == y else -0.5), table[i - 1, j] - 0.5, table[i, j - 1] - 0.5)
        assert decontamination.align(a, b)[0] == pytest.approx(table.max())


def plain_score(item, text):
    """Best local alignment of all words of both, by the item's length."""
    table = np.zeros((len(item) + 1, len(text) + 1))
    for i, x in enumerate(item, 1):
        for j, y in enumerate(text, 1):
            table[i, j] = max(0, table[i - 1, j - 1] + (1 if x == y else -0.5), table[i - 1, j] - 0.5, table[i, j - 1] - 0.5)
    return table.max() / len(item)


def test_matches_equal_brute_force(spark, docs):
    rnd = random.Random(11)
    items = {i: words(rnd.randrange(8, 30), f"item {i}") for i in range(8)}
    texts = {i: words(20, f"a {i}") + (edited(items[i % 8], 0.1 * (i % 3), rnd) if i % 4 else []) + words(15, f"b {i}") for i in range(32)}
    expected = {(d, i): plain_score(item, text) for d, text in texts.items() for i, item in items.items()}
    found = decontamination.contaminated(docs(*((d, " ".join(t)) for d, t in texts.items())), benchmark(spark, *((i, " ".join(t)) for i, t in items.items())))
    assert {(r["doc_id"], r["item_id"]): r["score"] for r in found.collect()} == pytest.approx({k: v for k, v in expected.items() if v >= 0.5})


def test_recall_by_edit_rate(spark, docs):
    rnd, rates = random.Random(12), {0.0: 1.0, 0.05: 1.0, 0.1: 0.98, 0.2: 0.9}
    items = {i: words(30, f"item {i}") for i in range(60)}
    rows = [(60 * k + i, " ".join([*words(40, f"c {k} {i}"), *edited(item, rate, rnd), *words(9, f"d {k} {i}")]))
            for k, rate in enumerate(rates) for i, item in items.items()]
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.contaminated(
        docs(*rows), benchmark(spark, *((i, " ".join(t)) for i, t in items.items()))).collect()}
    assert all(d % 60 == i for d, i in found)
    for k, (rate, least) in enumerate(rates.items()):
        assert sum((60 * k + i, i) in found for i in items) >= least * len(items), rate


def test_short_items_are_found_as_phrases(spark, docs):
    table = docs((1, "It is Forty two."), (2, "two forty, forty and two"), (3, "yes"), (None, "oh, yes"), (3, "yes"), (4, None), (5, ""),
                 (6, "x " * 500_000 + "forty two"))
    found = decontamination.contaminated(table, benchmark(spark, (1, "forty two"), (2, "YES!"), (3, "..."), (4, None), (5, "")))
    rows = sorted((r["doc_id"] or 0, r["item_id"], r["score"], r["last_word"]) for r in found.collect())
    assert rows == [(0, 2, 1.0, 2), (1, 1, 1.0, 4), (3, 2, 1.0, 1), (3, 2, 1.0, 1), (6, 1, 1.0, 500_002)]
    assert decontamination.contaminated(table.limit(0), benchmark(spark, (1, "forty two"))).collect() == []


def test_bitmap_has_the_bits_of_all_ngrams(spark):
    codes = [random.Random(13).randrange(-2**63, 2**63) for _ in range(5000)]
    bitmap = decontamination.ngram_bitmap(spark.createDataFrame([(c,) for c in codes], "gram long"))
    bits = np.unpackbits(bitmap, bitorder="little")
    assert len(bits) >= 2**17 and set(np.flatnonzero(bits).tolist()) == {c % len(bits) for c in codes}
