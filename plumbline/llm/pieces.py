"""Subword pieces as a weighted finite-state transducer.

The model file of a byte-pair piece model is compiled into the arcs of a transducer: the normaliser
(a leading word mark, spaces to word marks), one arc per piece, and byte arcs for characters without
a piece. A state is a position in the text and the last piece. An arc weighs 0 if the model's merge
order keeps the two pieces apart and infinity otherwise. Over the tropical semiring (min, +) the
shortest path through text and transducer is then the model's own segmentation. No piece has a
word mark after other characters, so the shortest path of a text is that of its words in a row.
"""

from __future__ import annotations

import math
import re
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.llm.words import WordTable, groups

MARK = "▁"
NORMAL, USER, BYTE = 1, 4, 6
# Most merges, word stems and words that a worker keeps at hand; rare words fill them, so larger ones take memory and save little.
MOST_WEIGHTS, MOST_STEMS, MOST_WORDS = 131_072, 65_536, 500_000
SCHEMA = "_key {kind}, ids array<int>, n_pieces long, decoded string"


class PieceTransducer:
    """Encoder and decoder for the piece model in `model_file` (byte-pair type, byte fallback)."""

    def __init__(self, model_file: str):
        from sentencepiece import sentencepiece_model_pb2 as model_format

        model = model_format.ModelProto()
        with open(model_file, "rb") as f:
            model.ParseFromString(f.read())
        rules = model.normalizer_spec
        if model.trainer_spec.model_type != model_format.TrainerSpec.BPE or rules.precompiled_charsmap \
                or rules.remove_extra_whitespaces or not rules.escape_whitespaces or not rules.add_dummy_prefix:
            raise ValueError("only byte-pair models with the identity normaliser are supported")
        self.arcs = {p.piece: i for i, p in enumerate(model.pieces) if p.type in (NORMAL, USER)}
        self.score = {p.piece: p.score for p in model.pieces if p.type in (NORMAL, USER)}
        self.byte_arcs = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == BYTE}
        if len(self.byte_arcs) != 256 or any(MARK in p.lstrip(MARK) or "\n" in p for p in self.arcs):
            raise ValueError("the model lacks byte pieces or has pieces across words")
        self.beginnings = {p[:i] for p in self.arcs for i in range(1, len(p) + 1)}
        self.output = [b"" if p.type not in (NORMAL, USER, BYTE) else bytes([int(p.piece[3:5], 16)]) if p.type == BYTE
                       else p.piece.replace(MARK, " ").encode() for p in model.pieces]
        self.edges = lru_cache(maxsize=None)(self._edges)  # one entry for each piece at most
        self.weight = lru_cache(maxsize=MOST_WEIGHTS)(self._weight)
        # Characters that stand next to each other in some piece; between others no piece can span.
        self.pairs = {p[i:i + 2] for p in self.arcs for i in range(len(p) - 1)}
        self.stem = lru_cache(maxsize=MOST_STEMS)(self.path)
        self.words = WordTable(lambda words: [pack(f"<{len(x)}i", *x) for x in map(self.word, words)], MOST_WORDS)
        self.runs = WordTable(lambda runs: [pack(f"<{len(x)}i", *x) for x in map(self.path, runs)], MOST_WORDS)

    def merged(self, text: str, least: int = 1) -> list[str]:
        """`text` after merging, best score first and the leftmost of equals, down to `least` parts."""
        parts = list(text)
        while len(parts) > least:
            best = max(((self.score[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:]))
                        if a + b in self.score), default=None)
            if best is None:
                break
            i = -best[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _edges(self, piece: str) -> tuple[list[tuple[str, float]], list[tuple[str, float]]]:
        """The parts that stand at the piece's left and right edge while it is merged.

        Each comes with the score of the merge that ends it; nothing ends the piece itself.
        """
        sides = []
        for side in (0, -1):
            part, ends, found = piece, -math.inf, []
            while True:
                found.append((part, ends))
                if len(part) == 1:
                    break
                part, ends = self.merged(part, 2)[side], self.score[part]
            sides.append(found)
        return sides[0], sides[1]

    def _weight(self, left: str, right: str) -> float:
        """Infinite if some merge across the border comes before those that end its two parts."""
        for a, a_ends in self.edges(left)[1]:
            for b, b_ends in self.edges(right)[0]:
                score = self.score.get(a + b)
                if score is not None and score > a_ends and score >= b_ends:
                    return math.inf
        return 0.0

    def path(self, word: str) -> list[int]:
        """Piece ids on the shortest path of one normalised word.

        All weights are 0 or infinite, so any path of finite weight is a shortest one. The search goes
        forward by the longest piece; a place from which no arc leads on is not entered again.
        """
        if word[:2] == MARK * 2:  # merges within a run of equal marks are tied, so the run is merged as such
            return [x for p in self.merged(word) for x in self._ids(p)]
        arcs, beginnings, weight, n = self.arcs, self.beginnings, self.weight, len(word)
        found, at, dead = [], 0, set()
        while at < n:
            piece, end = word[at], at + 1
            onward = [] if piece in arcs else [piece]  # byte arcs
            while piece in beginnings:
                if piece in arcs:
                    onward.append(piece)
                end += 1
                if end > n:
                    break
                piece = word[at:end]
            last = found[-1] if found and found[-1] in arcs else None
            for piece in reversed(onward):
                if at + len(piece) not in dead and (last is None or piece not in arcs or not weight(last, piece)):
                    found.append(piece)
                    at += len(piece)
                    break
            else:
                dead.add(at)
                at -= len(found.pop())
        return [x for p in found for x in self._ids(p)]

    def _ids(self, piece: str) -> list[int]:
        return [self.arcs[piece]] if piece in self.arcs else [self.byte_arcs[b] for b in piece.encode("utf-8", "replace")]

    def word(self, word: str) -> list[int]:
        """Ids of a word that follows a space, or of a line break and the word that follows it."""
        before, rest = ([self.byte_arcs[10]], word[1:]) if word[:1] == "\n" else ([], MARK + word)
        if len(rest) > 2 and rest[-2:] not in self.pairs:  # such as a full stop after a word seen before
            return [*before, *self.stem(rest[:-1]), *self.path(rest[-1])]
        return [*before, *self.stem(rest)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Piece ids of each text as little-endian 32-bit integers."""
        runs = re.compile(f"\n|{MARK}+[^{MARK}\n]*|[^{MARK}\n]+").findall
        plain = [t[:1] != " " and "  " not in t and MARK not in t for t in texts]
        by_word = self.words.texts(t.replace("\n", " \n").split(" ") if t and p else [] for t, p in zip(texts, plain))
        by_run = self.runs.texts([] if p else runs((MARK + t).replace(" ", MARK)) for t, p in zip(texts, plain))
        return [w if p else r for w, r, p in zip(by_word, by_run, plain)]

    def decode(self, ids) -> str:
        return b"".join(map(self.output.__getitem__, ids)).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=2)
def transducer(model_file: str) -> PieceTransducer:
    return PieceTransducer(model_file)


def encode_and_decode(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key, `ids`, `n_pieces`, and `decoded`, the text that the ids give back, for every row.

    `decoded` equals the text, except that a literal word mark comes back as a space. Null and empty
    texts have no ids and decode to the empty text. `model_file` must be readable on every executor.
    """
    def task(batches):
        model = transducer(model_file)
        for batch in batches:
            keys, texts = batch.column(0), [t or "" for t in batch.column(1).to_pylist()]
            for part in groups(texts):
                codes = [np.frombuffer(x, "<i4") for x in model.encode(texts[part])]
                sizes = np.array([len(x) for x in codes], "i8")
                ids = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(np.concatenate(codes), pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [keys[part.start:part.stop], ids, pa.array(sizes), pa.array([model.decode(x.tolist()) for x in codes])],
                    ["_key", "ids", "n_pieces", "decoded"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).mapInArrow(
        task, SCHEMA.format(kind=kind)).withColumnRenamed("_key", key)
