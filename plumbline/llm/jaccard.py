"""Similarity join of texts on their word n-grams: MinHash bands find candidates, full sets decide.

Texts with the same n-gram set form one variant. Variants that share a band of MinHash values are
candidates; the connected groups of candidates are then compared on their full sets. Each text moves once, to
meet one text of its group; from then on the n-grams in which it differs from that one stand for it, few among near
copies. A group of any size is cut into blocks, and a task compares two blocks and returns counts and one edge per
variant, never pairs. So the work on a large group is spread out, and its result grows with its size only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.llm.components import components
from plumbline.llm.decontamination import WORDS
from plumbline.llm.words import WordTable, groups
from plumbline.operators.joins import materialize, small_side

NGRAM = 5
THRESHOLD = 0.8
RECALL = 0.999
MOST_HASHES = 160
BLOCK_TEXTS = 2_000
BLOCK_NGRAMS = 2_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)


def band_shape(threshold: float = THRESHOLD, recall: float = RECALL, most_hashes: int = MOST_HASHES) -> tuple[int, int]:
    """(bands, rows): the most selective bands that find pairs at `threshold` with probability `recall`."""
    best = None
    for rows in range(1, most_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-threshold ** rows)) if threshold < 1 else 1
        if bands * rows > most_hashes:
            break
        best = bands, rows
    if best is None:
        raise ValueError("the recall needs more hashes")
    return best


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MIX
    return x ^ (x >> np.uint64(29))


_words = WordTable(lambda words: [xxhash.xxh64_digest(w) for w in words])


def ngram_sets(texts: list[str], n: int = NGRAM) -> list[np.ndarray]:
    """Sorted distinct n-gram hashes of each text; a shorter text is one n-gram, one without words none."""
    found = []
    for coded in _words.texts(WORDS(t.lower()) for t in texts):
        words = np.frombuffer(coded, "u8")
        size = min(n, len(words))
        grams = np.zeros(max(0, len(words) - size + 1) if size else 0, "u8")
        for k in range(size):
            grams = _mixed(grams + words[k:k + len(grams)])
        found.append(np.unique(grams))
    return found


@lru_cache(maxsize=4)
def _hash_functions(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Odd factors and shifts of `n` hash functions, the same in every process."""
    rng = np.random.default_rng(7)
    return rng.integers(0, 2**63, n, "u8") * np.uint64(2) + np.uint64(1), rng.integers(0, 2**63, n, "u8")


def signature(grams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash per band of MinHash values."""
    factors, shifts = _hash_functions(bands * rows)
    least = np.full(bands * rows, np.iinfo("u8").max, "u8")
    for at in range(0, len(grams), 1024):
        part = grams[at:at + 1024, None] * factors
        part += shifts
        np.minimum(least, part.min(axis=0), out=least)
    banded, out = least.reshape(bands, rows), np.arange(bands, dtype="u8")
    for k in range(rows):
        out = _mixed(out + banded[:, k])
    return out.view("i8")


def signatures(docs: DataFrame, bands: int, rows: int, n: int) -> DataFrame:
    """(_key, _text_id, variant, n_grams, bands) of every text; variant is null without words."""
    def task(batches):
        for batch in batches:
            texts = [t or "" for t in batch.column(2).to_pylist()]
            for part in groups(texts):
                sets = ngram_sets(texts[part], n)
                variant = [int(np.frombuffer(xxhash.xxh64_digest(s.tobytes()), "i8")[0]) if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part.start:part.stop], batch.column(1)[part.start:part.stop], pa.array(variant, pa.int64()),
                     pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([signature(s, bands, rows) if len(s) else None for s in sets], pa.list_(pa.int64()))],
                    ["_key", "_text_id", "variant", "n_grams", "bands"])

    kind = docs.schema["_key"].dataType.simpleString()
    return docs.select("_key", "_text_id", "_text").mapInArrow(
        task, f"_key {kind}, _text_id string, variant long, n_grams long, bands array<long>")


def common_ngrams(sets: list[np.ndarray]) -> np.ndarray:
    """Matrix of intersection sizes. Frequent n-grams go through a matrix product, others pair by pair."""
    n = len(sets)
    common = np.zeros(n * n, "f4")
    if n < 2:
        return common.reshape(n, n)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    grams = np.concatenate(sets)
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    starts = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    sizes = np.diff(np.append(starts, len(grams)))
    frequent = sizes > max(16, n // 12)
    for first in range(0, int(frequent.sum()), 1024):
        chosen = np.flatnonzero(frequent)[first:first + 1024]
        held = np.zeros((n, len(chosen)), "f4")
        for column, (start, size) in enumerate(zip(starts[chosen], sizes[chosen], strict=True)):
            held[owner[start:start + size], column] = 1
        common += (held @ held.T).reshape(-1)
    for size in np.unique(sizes[~frequent & (sizes > 1)]):
        at = starts[~frequent & (sizes == size)]
        step = max(1, 2_000_000 // int(size) ** 2)
        for first in range(0, len(at), step):
            members = owner[at[first:first + step, None] + np.arange(size)]
            pairs = (members[:, :, None] * n + members[:, None, :]).reshape(-1)
            if len(pairs) * 8 < n * n:
                np.add.at(common, pairs, 1)
            else:
                common += np.bincount(pairs, minlength=n * n)
    return common.reshape(n, n)


def compare(ids: list[int], sides: list[int], copies: list[int], sizes: np.ndarray, common: np.ndarray, threshold: float,
            across: bool) -> Iterator[tuple]:
    """(variant, another of its class or itself, texts linked to it) within a pair of blocks.

    `sizes` are those of the n-gram sets and `common` those of their intersections. `sides` tells the blocks apart. Between two blocks (`across`) only pairs across count, since each block
    is compared with itself elsewhere; one of the two can be empty.
    """
    linked = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-3
    np.fill_diagonal(linked, False)
    if across:
        side = np.array(sides)
        linked &= side[:, None] != side[None, :]
    n_links = linked @ np.array(copies, "i8")
    root = np.arange(len(ids))
    while True:  # smallest place within reach, with short cuts
        nearest = np.where(linked, root[None, :], len(ids)).min(axis=1, initial=len(ids))
        new = np.minimum(root, nearest)
        new = new[new]
        if (new == root).all():
            break
        root = new
    yield from zip(ids, (ids[r] for r in root.tolist()), n_links.tolist(), strict=True)


def differences(members: DataFrame, n: int) -> DataFrame:
    """`members` with `more` and `less`, the n-grams that a text has and its group's first text lacks, and the other way
    round, and `first_n`, the size of the first text's set, in place of the texts `_text` and `_first`."""
    kept = [c for c in members.columns if c not in ("_text", "_first")]

    def task(batches):
        first, known = None, np.zeros(0, "u8")
        for batch in batches:
            texts, firsts = batch.column("_text").to_pylist(), batch.column("_first").to_pylist()
            for part in groups(texts):
                found = []
                for grams, text in zip(ngram_sets(texts[part], n), firsts[part], strict=True):
                    if text != first:
                        first, known = text, ngram_sets([text], n)[0]
                    found.append((np.setdiff1d(grams, known, assume_unique=True).view("i8"),
                                  np.setdiff1d(known, grams, assume_unique=True).view("i8"), len(known)))
                more, less, sizes = zip(*found, strict=True)
                own = batch.select(kept).slice(part.start, part.stop - part.start)
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, pa.array(more, pa.list_(pa.int64())), pa.array(less, pa.list_(pa.int64())), pa.array(sizes, pa.int64())],
                    [*kept, "more", "less", "first_n"])

    schema = ", ".join(f"{c} {members.schema[c].dataType.simpleString()}" for c in kept)
    return members.select(*kept, "_text", "_first").mapInArrow(task, f"{schema}, more array<long>, less array<long>, first_n long")


def _verified(members: DataFrame, threshold: float) -> DataFrame:
    """Runs `compare` on the rows of each (component, low, high), which lie together in order."""
    def rows(batches):
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)

    def task(batches):
        found = []
        for (_, low, high), block in groupby(rows(batches), key=lambda r: r[:3]):
            *_, ids, sides, copies, first_n, more, less = zip(*block, strict=True)
            more, less = ([np.array(grams, "i8") for grams in side] for side in (more, less))
            lacking, added = np.array([len(g) for g in less], "f8"), np.array([len(g) for g in more], "f8")
            # What both have of the first text's set, and what both have besides.
            common = first_n[0] - lacking[:, None] - lacking[None, :] + common_ngrams(less) + common_ngrams(more)
            found += compare(ids, sides, copies, first_n[0] - lacking + added, common, threshold, low != high)
            if len(found) >= 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["a", "b", "n_links"])
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["a", "b", "n_links"])

    ordered = members.select("component", "low", "high", "variant", "side", "copies", "first_n", "more", "less").repartition(
        "component", "low", "high").sortWithinPartitions("component", "low", "high")
    return ordered.mapInArrow(task, "a long, b long, n_links long")


def similar_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = THRESHOLD, n: int = NGRAM,
                  recall: float = RECALL, block_texts: int = BLOCK_TEXTS) -> DataFrame:
    """Key, class_id, n_links and n_copies of every row of `docs`.

    Two texts are linked when the Jaccard similarity of their word n-gram sets is at least `threshold`.
    `n_links` counts the rows linked to a row, those with an equal set included; `n_copies` counts only
    the latter. `class_id` is the smallest key among all rows that links connect. A row without words
    (null or empty text) has no links and its own key as class. Rows with a null key take part, and
    their class is the smallest other key, or null. Bands miss a pair at the threshold with probability
    1 - recall at most, fewer above it.
    """
    bands, rows = band_shape(threshold, recall)
    source = docs.select(F.col(key).alias("_key"), F.md5(text).alias("_text_id"), F.col(text).alias("_text"))
    signed = materialize(signatures(source, bands, rows, n))
    variants = signed.where("variant is not null").groupBy("variant").agg(
        F.count("*").alias("copies"), F.min(F.struct("_text_id", "n_grams", "bands")).alias("one"))
    variants = materialize(variants.select("variant", "copies", "one.*"))

    banded = variants.select("variant", F.posexplode("bands").alias("band", "hash"))
    least = banded.groupBy("band", "hash").agg(F.min("variant").alias("a"), F.max("variant").alias("b")).where("a <> b")
    stars = banded.join(least.select("band", "hash", "a"), ["band", "hash"]).select("a", F.col("variant").alias("b"))
    grouped = materialize(components(stars).withColumnRenamed("node", "variant").join(
        variants.select("variant", "copies", "_text_id", "n_grams"), "variant"))

    sizes = grouped.groupBy("component").agg(F.count("*").alias("n"), F.sum("n_grams").alias("grams"))
    blocks = sizes.select("component", F.ceil(F.greatest(
        F.col("n") / block_texts, F.col("grams") / BLOCK_NGRAMS)).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("variant"), F.col("blocks")).cast("int")
    placed = materialize(grouped.join(blocks, "component").select(
        "component", "variant", "copies", "_text_id", "blocks", block.alias("side")))
    # The text of one row per variant is read again; that is less to move than all sets.
    texts = source.join(small_side(placed.select("_text_id")), "_text_id", "left_semi").groupBy("_text_id").agg(
        F.min("_text").alias("_text"))
    members = materialize(texts.join(placed, "_text_id").drop("_text_id"))
    # The smallest variant gives its group the number.
    firsts = small_side(members.where("variant = component").select("component", F.col("_text").alias("_first")))
    differing = materialize(differences(members.join(firsts, "component"), n))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    pairs = differing.select("*", others).select(
        "component", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"),
        "variant", "side", "copies", "first_n", "more", "less")
    found = materialize(_verified(pairs, threshold))

    links = found.groupBy("a").agg(F.sum("n_links").alias("n_links"))
    classes = components(found.select("a", "b")).join(links.withColumnRenamed("a", "node"), "node")
    of_variant = variants.select("variant", "copies").join(
        classes.withColumnRenamed("node", "variant"), "variant", "left").select(
        "variant", "copies", F.coalesce("component", "variant").alias("class"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    members = materialize(signed.select("_key", "variant").join(of_variant, "variant", "left"))
    names = members.where("class is not null").groupBy("class").agg(F.min("_key").alias("_first"))
    copies = F.coalesce(F.col("copies") - 1, F.lit(0))
    return members.join(names, "class", "left").select(
        F.col("_key").alias(key), F.when(F.col("class").isNull(), F.col("_key")).otherwise(F.col("_first")).alias("class_id"),
        (F.coalesce("n_links", F.lit(0)) + copies).cast("long").alias("n_links"), copies.cast("long").alias("n_copies"))
