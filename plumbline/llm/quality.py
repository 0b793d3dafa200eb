"""Quality rules whose cutoffs come with a guarantee on how many good documents they reject.

Every rule rejects documents whose measure exceeds a cutoff. Cutoffs are chosen per stratum
(by default the language) on labelled documents: candidates are tried from the mildest to the
strictest, and a candidate is certified while the exact binomial test excludes, at the corrected
level, that it rejects more than the allowed share of good documents. Testing in a fixed order
and stopping at the first failure needs no correction for the number of candidates; the number
of rules and strata is corrected for (Bonferroni). Of the certified cutoffs the one that separates
bad from good documents best is used. A stratum with too few labels gets no cutoff and so loses
no document.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.operators.joins import materialize

SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

# Candidate cutoffs of each rule, from the mildest to the strictest.
CUTOFFS: dict[str, tuple[float, ...]] = {
    "symbol_share": (3.0, 2.0, 1.5, 1.0, 0.7, 0.5, 0.35, 0.25, 0.15, 0.1),
    "exclamation_share": (3.0, 2.0, 1.5, 1.0, 0.7, 0.5, 0.35, 0.25, 0.15, 0.1),
    "repeat_share": (0.28, 0.25, 0.22, 0.2, 0.17, 0.15, 0.12, 0.1),
    "dup_line_share": (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2),
}


def let(value: Column, body) -> Column:
    """`body(value)` with `value` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """Words that lie in windows of `window` words found twice or more, the first included."""

    def covered(hashes: Column) -> Column:
        ranked = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(ranked, lambda s: F.filter(s, lambda e, j: (
            (j > 0) & (F.get(s, j - 1)["h"] == e["h"])) | F.coalesce(F.get(s, j + 1)["h"] == e["h"], F.lit(False))))
        starts = F.array_sort(F.transform(twice, lambda e: e["i"]))
        return let(starts, lambda p: F.aggregate(
            F.transform(p, lambda x, j: F.least(F.lit(window), F.coalesce(F.get(p, j + 1) - x, F.lit(window)))),
            F.lit(0), lambda total, x: total + x))

    def count(w: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(w) - window + 1)
        hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(w, i, window)))
        return F.when(F.size(w) <= window, 0).otherwise(let(hashes, lambda h: F.when(
            F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h))))

    return let(words, count)


def measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of `docs` with the counts that the rules use; null text counts as empty.

    Adds n_words, word_chars, n_symbols, n_exclamations, n_lines, n_dup_lines and n_repeat_words
    (all long). Words are runs of characters other than ASCII white space.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(body, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    without = lambda chars: F.length(body) - F.length(F.translate(body, chars, ""))
    lines = F.filter(F.split(body, "\n"), lambda x: F.translate(x, SPACE, "") != "")
    counted = F.struct(F.size("_words").alias("n_words"), repeated_words(F.col("_words")).alias("n_repeat_words"))
    return (
        docs.withColumn("_lines", let(lines, lambda x: F.struct(
            F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup"))))
        .withColumn("_words", words)
        .withColumn("_counted", counted)
        .withColumns({
            "n_words": F.col("_counted.n_words").cast("long"),
            "word_chars": F.length(F.translate(body, SPACE, "")).cast("long"),
            "n_symbols": without(SYMBOLS).cast("long"),
            "n_exclamations": without("!").cast("long"),
            "n_lines": F.col("_lines.n").cast("long"),
            "n_dup_lines": F.col("_lines.dup").cast("long"),
            "n_repeat_words": F.col("_counted.n_repeat_words").cast("long"),
        })
        .drop("_words", "_counted", "_lines")
    )


def rule_values() -> dict[str, Column]:
    """Each rule's measure, as a share that does not depend on the text's length."""
    share = lambda a, b: F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0))
    return {
        "symbol_share": share("n_symbols", "n_words"),
        "exclamation_share": share("n_exclamations", "n_words"),
        "repeat_share": share("n_repeat_words", "n_words"),
        "dup_line_share": share("n_dup_lines", "n_lines"),
    }


def binomial_tail(k: int, n: int, p: float) -> float:
    """P(X <= k) for X ~ Binomial(n, p), summed from its largest term; 1 when k >= n * p."""
    if k >= n * p:
        return 1.0
    log_term = (math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
                + k * math.log(p) + (n - k) * math.log1p(-p))
    term = total = math.exp(log_term)
    for i in range(k, 0, -1):
        term *= i * (1 - p) / ((n - i + 1) * p)
        total += term
        if term < total * 1e-12:
            break
    return min(1.0, total)


def certified_cutoffs(labelled: DataFrame, stratum: str, good: Column, max_false_rejection: float,
                      error_rate: float, cutoffs: Mapping[str, Sequence[float]] = CUTOFFS) -> DataFrame:
    """One row per stratum with the chosen cutoff of each rule (null: none certified).

    `labelled` holds measured documents with labels. With probability 1 - error_rate, no stratum
    loses more than `max_false_rejection` of its good documents to all rules together. Only one
    row of counts per stratum comes to the driver.
    """
    values = rule_values()
    counts = [F.count_if(good).alias("good"), F.count_if(~good).alias("bad")]
    for rule, candidates in cutoffs.items():
        for i, c in enumerate(candidates):
            counts += [F.count_if(good & (values[rule] > c)).alias(f"{rule}_good_{i}"),
                       F.count_if(~good & (values[rule] > c)).alias(f"{rule}_bad_{i}")]
    strata = labelled.where(good.isNotNull()).groupBy(F.col(stratum).alias("_stratum")).agg(*counts).collect()
    allowed = max_false_rejection / len(cutoffs)
    level = error_rate / max(1, len(cutoffs) * len(strata))
    rows = []
    for s in strata:
        chosen = []
        for rule, candidates in cutoffs.items():
            best, best_gain = None, 0.0
            for i, c in enumerate(candidates):
                lost = s[f"{rule}_good_{i}"]
                if binomial_tail(lost, s["good"], allowed) > level:
                    break
                gain = s[f"{rule}_bad_{i}"] / max(1, s["bad"]) - lost / max(1, s["good"])
                if gain > best_gain:
                    best, best_gain = float(c), gain
            chosen.append(best)
        rows.append((s["_stratum"], *chosen))
    kind = labelled.schema[stratum].dataType.simpleString()
    schema = f"_stratum {kind}, " + ", ".join(f"{rule}_cutoff double" for rule in cutoffs)
    return labelled.sparkSession.createDataFrame(rows, schema)


def judge(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", stratum: str = "lang",
          max_false_rejection: float = 0.05, error_rate: float = 0.05) -> DataFrame:
    """Measure every document and decide whether it is kept.

    `labels` has the key and `quality` (1 good, 0 bad; null or unmatched: not used). Returns key,
    the counts of `measures`, base_failed (fewer than 20 words, or over 30 % of the words in
    repeated windows), kept, and `failed_rules` (names, comma-joined). Null text is empty and so
    fails; rows that share a key are judged one by one; further columns of `docs` are ignored.
    """
    columns = docs.select(F.col(key).alias("_key"), F.col(stratum).alias("_stratum"), F.col(text).alias("_text"))
    measured = materialize(measures(columns, "_text").drop("_text"))
    marks = labels.select(F.col(key).alias("_key"), F.col("quality").alias("_quality")).where(
        F.col("_quality").isNotNull()).groupBy("_key").agg(F.min("_quality").alias("_quality"))
    cut = certified_cutoffs(measured.join(marks, "_key"), "_stratum", F.col("_quality") == 1,
                            max_false_rejection, error_rate)
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    failed = F.concat_ws(",", *[F.when(value > F.col(f"{rule}_cutoff"), rule) for rule, value in rule_values().items()])
    joined = measured.alias("m").join(
        F.broadcast(cut.withColumnRenamed("_stratum", "_s")), F.col("_stratum").eqNullSafe(F.col("_s")), "left")
    return joined.select(
        F.col("_key").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"), (~base & (failed == "")).alias("kept"), failed.alias("failed_rules"),
        "n_exclamations", "n_lines")
