"""Token ids in files of frequency-ranked, byte-aligned variable-length codes.

A file holds documents in key order. Its ids are replaced by their rank of frequency in the file, so
that the common ones take one byte. Control bytes with the lengths of four codes each stand apart
from the code bytes; a 256-row table turns them into lengths, and numpy decodes all codes at once.

Layout, little-endian: the magic bytes, then the counts of documents, ranks and tokens (u64 each),
keys (i64), key-is-null flags (u8), tokens per document (u64), ids by rank (u32), control bytes,
code bytes.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumbline.llm.files import create, open_file, read_files
from plumbline.llm.words import WordTable, groups
from plumbline.operators.joins import materialize
from plumbline.session import fresh_dir

MAGIC = b"RANKVB01"
# A file is closed after the document that brings it to so many tokens.
FILE_TOKENS = 4_000_000
# Row c: the byte lengths of the four codes that control byte c describes.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype("u1") + 1


def pack(ids: np.ndarray) -> tuple[np.ndarray, bytes, bytes]:
    """Ids by rank, control bytes and code bytes of `ids`."""
    counts = np.bincount(ids) if len(ids) else np.zeros(0, "i8")
    by_rank = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)].astype("<u4")
    rank = np.zeros(len(counts), "<u4")
    rank[by_rank] = np.arange(len(by_rank), dtype="<u4")
    codes = rank[ids] if len(ids) else np.zeros(0, "<u4")
    lengths = 1 + (codes > 0xFF).astype("u1") + (codes > 0xFFFF) + (codes > 0xFFFFFF)
    four = np.zeros(-len(codes) % 4 + len(codes), "u1")
    four[:len(codes)] = lengths - 1
    control = (four.reshape(-1, 4) << np.array([0, 2, 4, 6], "u1")).sum(axis=1, dtype="u1")
    used = np.arange(4, dtype="u1") < lengths[:, None]
    return by_rank, control.tobytes(), codes.view("u1").reshape(-1, 4)[used].tobytes()


def unpack(by_rank: np.ndarray, control: np.ndarray, data: np.ndarray, n: int) -> np.ndarray:
    """The `n` ids behind `pack`'s parts."""
    lengths = LENGTHS[control].reshape(-1)[:n]
    starts = np.cumsum(lengths, dtype="i8") - lengths
    codes = data[starts].astype("<u4")
    for k in range(1, 4):
        longer = np.flatnonzero(lengths > k)
        codes[longer] |= data[starts[longer] + k].astype("<u4") << (8 * k)
    return by_rank[codes]


def write_file(folder: str, keys: list[int | None], documents: list[bytes]) -> tuple[str, int]:
    sizes = np.array([len(d) // 4 for d in documents], "<u8")
    ids = np.frombuffer(b"".join(documents), "<u4")
    by_rank, control, data = pack(ids)
    path, out = create(folder, ".tokens")
    with out:
        for part in (MAGIC, np.array([len(keys), len(by_rank), len(ids)], "<u8"), np.array([k or 0 for k in keys], "<i8"),
                     np.array([k is None for k in keys], "u1"), sizes, by_rank, control, data):
            out.write(part if isinstance(part, bytes) else part.tobytes())
    return path, len(ids)


def read_file(path: str) -> Iterator[tuple[int | None, np.ndarray]]:
    """(key, ids) of every document of a file, in the file's order."""
    with open_file(path) as f:
        if f.read(8) != MAGIC:
            raise ValueError(f"{path} is no token file")
        take = lambda kind, n: np.frombuffer(f.read(int(n) * np.dtype(kind).itemsize), kind)
        documents, ranks, tokens = take("<u8", 3)
        keys, missing, sizes = take("<i8", documents), take("u1", documents), take("<u8", documents)
        by_rank, control = take("<u4", ranks), take("u1", (int(tokens) + 3) // 4)
        ids = unpack(by_rank, control, np.frombuffer(f.read(), "u1"), int(tokens))
    ends = np.cumsum(sizes, dtype="i8")
    for key, null, end, size in zip(keys.tolist(), missing, ends.tolist(), sizes.tolist(), strict=True):
        yield None if null else key, ids[end - size:end]


class TokenEncoder:
    """Texts to ids with a tokenizer file whose pre-tokenizer never joins text across white space."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.table = WordTable(self.whole)
        # str.split() takes these as white space, the tokenizer doesn't.
        self.separators = re.compile("[\x1c-\x1f]").search

    def whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def encode(self, texts: list[str]) -> list[bytes]:
        coded = self.table.texts([] if self.separators(t) else t.split() for t in texts)
        return [self.whole([t])[0] if self.separators(t) else c for t, c in zip(texts, coded, strict=True)]


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str) -> TokenEncoder:
    return TokenEncoder(tokenizer_file)


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str, key: str = "doc_id",
                      text: str = "text", file_tokens: int = FILE_TOKENS) -> DataFrame:
    """Encode every text, add `end_id`, and write files in ascending key order.

    Returns the written list of files: path, part and number (their order) and n_tokens. Null text is
    empty; null keys come first; rows with equal keys are ordered by their text.
    """
    def task(batches):
        from pyspark import TaskContext

        part, number, keys, documents, size = TaskContext.get().partitionId(), 0, [], [], 0
        end, model = np.array([end_id], "<u4").tobytes(), encoder(tokenizer_file)

        def close():
            path, n = write_file(folder, keys, documents)
            return pa.RecordBatch.from_pylist([{"path": path, "part": part, "number": number, "n_tokens": n}])

        for batch in batches:
            names, texts = batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()]
            for some in groups(texts):
                for name, ids in zip(names[some], model.encode(texts[some]), strict=True):
                    keys.append(name)
                    documents.append(ids + end)
                    size += len(ids) // 4 + 1
                    if size >= file_tokens:
                        yield close()
                        number, keys, documents, size = number + 1, [], [], 0
        if keys:
            yield close()

    ordered = docs.select(F.col(key).cast("long").alias("_key"), F.col(text).alias("_text")).repartitionByRange(
        "_key").sortWithinPartitions("_key", "_text")
    return materialize(ordered.mapInArrow(task, "path string, part long, number long, n_tokens long"))


def read_token_files(files: DataFrame, key: str = "doc_id") -> DataFrame:
    """Key, start, n_tokens and ids_crc32 of every document, as the files hold them.

    `start` counts the ids of all documents before it; ids_crc32 is the checksum of the document's ids
    as little-endian unsigned 32-bit integers.
    """
    def read(path):
        rows = {"path": [], "_key": [], "_in_file": [], "n_tokens": [], "ids_crc32": []}
        at = 0
        for name, ids in read_file(path):
            for column, value in zip(rows.values(), (path, name, at, len(ids), zlib.crc32(ids.tobytes())), strict=True):
                column.append(value)
            at += len(ids)
        yield pa.RecordBatch.from_pydict(rows, pa.schema([
            ("path", pa.string()), *((c, pa.int64()) for c in ("_key", "_in_file", "n_tokens", "ids_crc32"))]))

    # One row per file, not per document, goes to the running sum.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("_before"))
    rows = read_files(files, read, "path string, _key long, _in_file long, n_tokens long, ids_crc32 long")
    return rows.join(starts, "path").select(
        F.col("_key").alias(key), (F.col("_before") + F.col("_in_file")).alias("start"), "n_tokens", "ids_crc32")


def token_round_trip(docs: DataFrame, tokenizer_file: str, end_id: int = 1, key: str = "doc_id", text: str = "text",
                     folder: str | None = None) -> DataFrame:
    """Write token files for all documents and report what reading them back gives."""
    folder = folder or fresh_dir(docs.sparkSession, "tokens")
    return read_token_files(write_token_files(docs, tokenizer_file, end_id, folder, key, text), key)
