"""Benchmark passages in training text, edited copies included.

The word n-grams of all test items form a table. A bitmap of bounded size lets the documents drop nearly all of their
n-grams before they are joined with it. Of each item the n-grams that are rarest among the documents are its seeds. Where
seeds of an item occur in a document, the words around them are aligned with the item by Smith-Waterman, which allows
for changed, missing and added words. The score is the share of the best possible one.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumbline.llm.words import WordTable, groups
from plumbline.operators.joins import materialize, small_side

NGRAM = 3
SEEDS = 24           # rarest n-grams of each item
MIN_SEEDS = 2        # seeds of an item that must meet near one place
MIN_SCORE = 0.5
MOST_BITS = 2**27    # of the bitmap: 16 MB
PAGE_BITS = 2**15    # of the parts in which Spark builds bitmaps
GAP, MISMATCH = 0.5, 0.5
WORDS = re.compile(r"\w+").findall

_words = WordTable(lambda words: [xxhash.xxh64_digest(w) for w in words])


def word_codes(texts: Iterable[str | None]) -> list[np.ndarray]:
    """The words of each text, in lower case, as 64-bit hashes."""
    return [np.frombuffer(coded, "i8") for coded in _words.texts(WORDS((t or "").lower()) for t in texts)]


def ngram_codes(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of the `n` words from each place on."""
    codes = np.full(max(0, len(words) - n + 1), n, "i8")
    for k in range(n):
        codes = (codes ^ codes >> 29) * 0x1E3779B97F4A7C15 + words[k:k + len(codes)]
    return codes ^ codes >> 32


def item_ngrams(items: DataFrame) -> DataFrame:
    """(_no, gram, place, size, n_grams) of every item with words; items of fewer than NGRAM words are one n-gram."""
    def task(batches):
        for batch in batches:
            for no, words in zip(batch.column(0).to_pylist(), word_codes(batch.column(1).to_pylist()), strict=True):
                if len(words):
                    size = min(NGRAM, len(words))
                    codes = ngram_codes(words, size)
                    yield pa.RecordBatch.from_pydict({
                        "_no": np.full(len(codes), no), "gram": codes, "place": np.arange(len(codes)),
                        "size": np.full(len(codes), size, "i4"), "n_grams": np.full(len(codes), len(codes))})

    return items.select("_no", "_item_text").mapInArrow(task, "_no long, gram long, place long, size int, n_grams long")


def ngram_bitmap(grams: DataFrame) -> np.ndarray:
    """A bitmap with the bit of every n-gram set; about 32 bits for each, up to MOST_BITS."""
    bits = min(MOST_BITS, max(PAGE_BITS, 1 << (32 * grams.count()).bit_length()))
    bit = F.pmod("gram", F.lit(bits))
    pages = grams.groupBy(F.floor(bit / PAGE_BITS).alias("page")).agg(
        F.bitmap_construct_agg((bit % PAGE_BITS)).alias("bits")).collect()
    bitmap = np.zeros(bits // 8, "u1")
    for page in pages:
        part = np.frombuffer(bytes(page["bits"]), "u1")
        bitmap[page["page"] * PAGE_BITS // 8:][:len(part)] = part
    return bitmap


def shared_ngrams(docs: DataFrame, sizes: list[int], bitmap) -> DataFrame:
    """(_key, _hash, gram, at): the documents' n-grams whose bit is set, with their places."""
    def task(batches):
        for batch in batches:
            texts = [t or "" for t in batch.column("_text").to_pylist()]
            for part in groups(texts):
                words = word_codes(texts[part])
                ends = np.cumsum([len(w) for w in words])
                joined = np.concatenate(words)
                for size in sizes:
                    codes = ngram_codes(joined, size)
                    bit = codes & (len(bitmap.value) * 8 - 1)
                    at = np.flatnonzero(bitmap.value[bit >> 3] >> (bit & 7).astype("u1") & 1)
                    row = np.searchsorted(ends, at, side="right")
                    inside = at + size <= ends[row]
                    at, row = at[inside], row[inside]
                    place = pa.array(row + part.start)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("_key").take(place), batch.column("_hash").take(place), pa.array(codes[at]),
                         pa.array(at - np.concatenate([[0], ends])[row])], ["_key", "_hash", "gram", "at"])

    return docs.mapInArrow(task, f"_key {docs.schema['_key'].dataType.simpleString()}, _hash long, gram long, at long")


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """Best local alignment score (1 for each equal word) and the passage place where it ends."""
    best, end = 0.0, 0
    row = np.zeros(len(passage) + 1)
    slope = GAP * np.arange(len(passage) + 1)
    for word in item:
        new = np.zeros_like(row)
        np.maximum(row[:-1] + np.where(passage == word, 1.0, -MISMATCH), row[1:] - GAP, out=new[1:])
        np.maximum(new, 0.0, out=new)
        row = np.maximum.accumulate(new + slope) - slope  # gaps in the item, any length
        at = int(row.argmax())
        if row[at] > best:
            best, end = float(row[at]), at
    return best, end


def best_match(item: np.ndarray, words: np.ndarray, starts: list[int]) -> tuple[float, int]:
    """Score and end of the item's best copy, where seeds agree on about one of the `starts` of the item."""
    starts = sorted(starts)
    slack, best, first = len(item) // 2, (0.0, 0), 0
    while first < len(starts):
        last = first
        while last + 1 < len(starts) and starts[last + 1] - starts[first] <= slack:
            last += 1
        if last - first + 1 >= min(MIN_SEEDS, max(1, len(item) - NGRAM + 1)):
            low = max(0, starts[first] - slack)
            score, end = align(item, words[low:starts[last] + len(item) + slack])
            best = max(best, (score / len(item), low + end))
        first = last + 1
    return best


def _aligned(candidates: DataFrame, min_score: float, schema: str) -> DataFrame:
    """Rows (_key, _item, score, last_word) of the candidates (_key, _text, items) that are copies."""
    def task(batches):
        for batch in batches:
            for row, (text, items) in enumerate(zip(batch.column("_text"), batch.column("items").to_pylist(), strict=True)):
                words, *codes = word_codes([text.as_py(), *(i["text"] for i in items)])
                found = [(i["item"], *best_match(item, words, i["starts"])) for i, item in zip(items, codes, strict=True)]
                found = [f for f in found if f[1] >= min_score]
                if found:
                    names, scores, ends = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("_key").take(pa.array([row] * len(found))), pa.array(names), pa.array(scores), pa.array(ends, pa.int64())],
                        ["_key", "_item", "score", "last_word"])

    return candidates.mapInArrow(task, schema)


def contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
                 item_text: str = "text", min_score: float = MIN_SCORE) -> DataFrame:
    """(key, item, score, last_word) for every document that holds a test item or an edited copy.

    `score` is the alignment score by the item's length in words (1: word for word); `last_word` is the
    word count up to the copy's end. Items of one or two words are found word for word only. Null texts and texts
    without words match nothing; an empty benchmark gives no rows. Repeated documents are each reported, repeated items once.
    """
    kinds = docs.schema[key].dataType.simpleString(), benchmark.schema[item].dataType.simpleString()
    schema = "_key {}, _item {}, score double, last_word long".format(*kinds)
    items = materialize(benchmark.select(F.col(item).alias("_item"), F.col(item_text).alias("_item_text")).where(
        "_item_text is not null").distinct().withColumn("_no", F.monotonically_increasing_id()))
    grams = materialize(item_ngrams(items))
    texts = docs.select(F.col(key).alias("_key"), F.xxhash64(text).alias("_hash"), F.col(text).alias("_text"))
    sizes = [r["size"] for r in grams.select("size").distinct().collect()]
    bitmap = docs.sparkSession.sparkContext.broadcast(ngram_bitmap(grams.select("gram").distinct()))
    hits = materialize(shared_ngrams(texts, sizes, bitmap))

    counts = hits.groupBy("gram").agg(F.count("*").alias("n"))
    rarest = Window.partitionBy("_no").orderBy("n", "place")
    seeds = materialize(grams.join(counts, "gram").withColumn("_rank", F.row_number().over(rarest)).where(F.col("_rank") <= SEEDS).select(
        "gram", "_no", "place", "n_grams"))
    met = hits.join(small_side(seeds), "gram").groupBy("_key", "_hash", "_no").agg(
        F.collect_set(F.struct("at", "place")).alias("seeds"), F.first("n_grams").alias("n_grams"))
    near = met.where(F.size("seeds") >= F.least(F.lit(MIN_SEEDS), F.col("n_grams"))).join(small_side(items), "_no")
    of_doc = materialize(near.groupBy(F.col("_key").alias("_k"), F.col("_hash").alias("_h")).agg(F.collect_list(F.struct(
        F.col("_item").alias("item"), F.col("_item_text").alias("text"),
        F.transform("seeds", lambda s: s["at"] - s["place"]).alias("starts"))).alias("items")))
    candidates = texts.join(small_side(of_doc), F.col("_key").eqNullSafe(F.col("_k")) & (F.col("_hash") == F.col("_h")))
    return _aligned(candidates.select("_key", "_text", "items"), min_score, schema).withColumnsRenamed({"_key": key, "_item": item})
