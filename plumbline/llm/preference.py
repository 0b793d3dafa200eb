"""Quality scores of texts, learned from pairs of which one text is better (Bradley-Terry model).

A text's strength is a weighted sum of its features; the chance that one text is preferred to another is the logistic
function of the difference. So the weights follow by logistic loss on feature differences, and no other property of
the labelled texts, such as how many are good, enters them. The cutoff is the quantile of the strengths that splits
the labelled texts in the proportion of their labels. All labelled texts take part: they are dealt into blocks, whose pairs
are summed up by separate tasks in each step of the fit.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.operators.joins import materialize

BLOCK = 20_000          # labelled texts whose pairs one task draws
LEAST_OF_KIND = 100     # texts of the rarer label in each block, for which they are in several blocks
OPPONENTS = 10          # worse texts that each better one meets
PENALTY = 1e-3
CUTOFF = 0.3            # score at the quantile
FEATURES = ("log_words", "word_length", "repeats", "log_repeats", "distinct_words", "distinct_lines", "digits", "symbols",
            "log_symbols", "marks", "plain_words", "short_words", "log_line_words")
SYMBOLS = re.compile(r"[^\w\s.,]")
DIGITS = re.compile(r"\d")


def features(text: str) -> list[float]:
    """The text's FEATURES: shares and logarithms that any language has; all 0 without words."""
    words = text.lower().split()
    n = len(words)
    if not n:
        return [0.0] * len(FEATURES)
    lines = [line for line in text.split("\n") if line.strip()]
    repeats = sum(map(str.__eq__, words, words[1:]))
    symbols = len(SYMBOLS.findall(text)) / n
    return [math.log1p(n), len(text) / n, repeats / n, math.log1p(repeats), len(set(words)) / n, len(set(lines)) / len(lines),
            len(DIGITS.findall(text)) / len(text), symbols, math.log1p(100 * symbols), (text.count(".") + text.count(",")) / n,
            sum(map(str.isalpha, words)) / n, sum(len(w) <= 3 for w in words) / n, math.log1p(n / len(lines))]


def text_features(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(_key, features) of every row."""
    kind = docs.schema[key].dataType.simpleString()

    def task(batches):
        for batch in batches:
            found = [features(t or "") for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.float64()))], ["_key", "features"])

    return docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).mapInArrow(task, f"_key {kind}, features array<double>")


def pairs_apart(better: np.ndarray, worse: np.ndarray, opponents: int) -> np.ndarray:
    """Differences of better rows and the worse ones drawn for them, the same ones in every call."""
    rng = np.random.default_rng(1)
    return np.repeat(better, opponents, axis=0) - worse[rng.integers(0, len(worse), len(better) * opponents)]


def pair_sums(apart: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Number of pairs, slope and curvature of their logistic loss, in one row that can be added up."""
    lost = 1 / (1 + np.exp(np.clip(apart @ weights, -500, 500)))
    return np.concatenate([[len(apart)], apart.T @ lost, ((apart * (lost * (1 - lost))[:, None]).T @ apart).ravel()])


def fit(sums: Callable[[np.ndarray], np.ndarray], size: int, penalty: float = PENALTY) -> np.ndarray:
    """Weights with the least mean loss by Newton's method; `sums` gives the `pair_sums` of all pairs at some weights."""
    weights = np.zeros(size)
    for _ in range(50):
        total = sums(weights)
        slope = total[1:size + 1] / total[0] - penalty * weights
        curve = total[size + 1:].reshape(size, size) / total[0] + penalty * np.eye(size)
        step = np.linalg.solve(curve, slope)
        weights += step
        if abs(step).max() < 1e-8:
            break
    return weights


def learn_weights(better: np.ndarray, worse: np.ndarray, opponents: int = OPPONENTS, penalty: float = PENALTY) -> np.ndarray:
    """Weights under which better rows beat worse ones, of rows in memory."""
    apart = pairs_apart(better, worse, opponents)
    return fit(lambda weights: pair_sums(apart, weights), better.shape[1], penalty)


def _blocks(labelled: DataFrame, good: int, bad: int, block: int) -> DataFrame:
    """(better, worse): features of the labelled texts, dealt into blocks of about `block` texts."""
    n = -(-(good + bad) // block)
    copies = [min(n, max(1, -(-LEAST_OF_KIND * n // kind))) for kind in (bad, good)]
    dealt = labelled.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.when(F.col("_label") == 1, copies[1]).otherwise(copies[0]))))
    dealt = dealt.select("features", "_label", F.pmod(F.xxhash64("_key", "features") + F.col("_copy"), F.lit(n)).alias("_block"))

    def pack(rows: pa.Table) -> pa.Table:
        values = np.array(rows["features"].to_pylist(), "f8")
        better = rows["_label"].to_numpy() == 1
        return pa.table({"better": pa.array([values[better].tobytes()], pa.binary()),
                         "worse": pa.array([values[~better].tobytes()], pa.binary())})

    return materialize(dealt.groupBy("_block").applyInArrow(pack, "better binary, worse binary"))


def strength(labelled: DataFrame, block: int = BLOCK) -> tuple[np.ndarray, float] | None:
    """Weights of the raw features and the shift that puts the quantile at 0; None without labels of both kinds.

    `labelled` has _key, features and _label.
    """
    size = len(FEATURES)
    found = labelled.agg(F.count_if(F.col("_label") == 1), F.count("*"), *[F.stddev_pop(F.col("features")[i]) for i in range(size)]).first()
    good, n, spread = found[0], found[1], np.array(found[2:], float)
    if good in (0, n):
        return None
    blocks = _blocks(labelled, good, n - good, block)

    def sums(weights: np.ndarray) -> np.ndarray:
        def task(batches):
            total = np.zeros(1 + size + size * size)
            for batch in batches:
                for better, worse in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    if better and worse:
                        rows = [np.frombuffer(side, "f8").reshape(-1, size) for side in (better, worse)]
                        apart = pairs_apart(*rows, OPPONENTS)
                        total += pair_sums(np.divide(apart, spread, out=np.zeros_like(apart), where=spread > 0), weights)
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.float64()))], ["total"])

        return np.sum([r["total"] for r in blocks.mapInArrow(task, "total array<double>").collect()], axis=0)

    weights = fit(sums, size)
    raw = np.divide(weights, spread, out=np.zeros_like(weights), where=spread > 0)
    # The quantile lies between two neighbours in the order of all strengths.
    place = (n - good) / n * (n - 1)
    around = [(int(place) + 0.5) / n, min(int(place) + 1.5, n - 0.5) / n]
    low, high = labelled.agg(F.percentile_approx(_total(raw, 0.0), around, 100_000)).first()[0]
    return raw, -(low + (place - int(place)) * (high - low))


def score(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
          cutoff: float = CUTOFF, block: int = BLOCK) -> DataFrame:
    """Key and score (0 to 1, higher for better texts) of every row of `docs`.

    `labels` has the key and the label (1 better, 0 worse; null: not used; of several for a key the smallest). The
    weights are learned from all labelled rows, in blocks of about `block` rows. At the
    quantile the score is `cutoff`. Null and empty texts are scored like any other. Without labels of both kinds
    every score is 0.5. Rows that share a key are scored one by one; further columns are ignored.
    """
    described = materialize(text_features(docs, key, text))
    marks = labels.where(F.col(label).isNotNull()).groupBy(F.col(key).alias("_key")).agg(F.min(label).alias("_label"))
    model = strength(materialize(described.join(marks, "_key")), block)
    return described.select(F.col("_key").alias(key), _score(model, cutoff).alias("score"))


def _score(model: tuple[np.ndarray, float] | None, cutoff: float) -> Column:
    if model is None:
        return F.lit(0.5)
    weights, shift = model
    return 1 / (1 + F.exp(-F.greatest(F.lit(-700.0), _total(weights, shift + math.log(cutoff / (1 - cutoff))))))


def _total(weights: np.ndarray, start: float) -> Column:
    return sum((F.col("features")[i] * float(w) for i, w in enumerate(weights)), F.lit(float(start)))
