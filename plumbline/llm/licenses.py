"""Licence notices found through a positional index of their rarest words.

Templates of licence notices are indexed as word -> (template, position). A text is scanned for the
index words that are rarest in the corpus. Each hit says where its template would have to start;
hits of one template that agree on that start, give or take a few inserted or missing words,
support each other. A place with enough support counts if the template's key phrases stand there word
for word. Short phrases are templates too: their key phrase is the whole phrase, found through its
rarest word, so every place of a phrase is found.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@dataclass(frozen=True)
class Template:
    """A notice and the phrases that must stand in it; a phrase template has itself as key phrase."""

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()

    @property
    def is_phrase(self) -> bool:
        return not self.key_phrases


PHRASES = (
    Template("mit", "under the mit license"),
    Template("apache-2", "apache license version 2"),
    Template("cc-by-nc", "cc by nc"),
)

# Standard notices, as their licences recommend or contain them.
NOTICES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
             "associated documentation files the software to deal in the software without restriction including "
             "without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies",
             ("permission is hereby granted free of charge", "deal in the software without restriction")),
    Template("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in "
             "compliance with the license you may obtain a copy of the license at",
             ("apache license version 2", "except in compliance with the license")),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
             "provided that the following conditions are met redistributions of source code must retain the above "
             "copyright notice this list of conditions and the following disclaimer",
             ("redistribution and use in source and binary forms", "following conditions are met")),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
             "general public license as published by the free software foundation either version",
             ("gnu general public license", "free software foundation")),
    Template("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of "
             "the mpl was not distributed with this file you can obtain one at",
             ("mozilla public license", "source code form is subject to the terms")),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee "
             "is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
             ("permission to use copy modify and", "with or without fee is hereby granted")),
    Template("cc-by", "this work is licensed under a creative commons attribution 4 0 international license",
             ("licensed under a creative commons attribution", "international license")),
    Template("all-rights-reserved", "all rights reserved"),
)


class PositionalIndex:
    """Templates by their rarest words, under the given inverse document frequencies.

    `seeds` is the number of word places of a notice that are indexed; a phrase has one. A notice
    needs half of them, within `slack` words of a common start.
    """

    def __init__(self, templates: Sequence[Template], idf: Mapping[str, float], seeds: int = 12, slack: int = 8):
        self.templates, self.slack = templates, slack
        self.words = [WORD.findall(t.text) for t in templates]
        self.keys = [[(k := WORD.findall(p), self._at(w, k)) for p in t.key_phrases]
                     for t, w in zip(templates, self.words, strict=True)]
        self.postings: dict[str, list[tuple[int, int]]] = defaultdict(list)
        self.needed = []
        for i, (t, w) in enumerate(zip(templates, self.words, strict=True)):
            rarest = sorted(range(len(w)), key=lambda k: (-idf.get(w[k], math.inf), w[k], k))[:1 if t.is_phrase else seeds]
            self.needed.append((len(rarest) + 1) // 2)
            for k in rarest:
                self.postings[w[k]].append((i, k))

    @staticmethod
    def _at(words: list[str], phrase: list[str]) -> int:
        return next(i for i in range(len(words)) if words[i:i + len(phrase)] == phrase)

    def find(self, words: list[str]) -> list[tuple[int, int, float]]:
        """(template, first word, share of the template's words that stand there) of every place."""
        starts: dict[int, list[int]] = defaultdict(list)
        get = self.postings.get
        for at, word in enumerate(words):
            for template, place in get(word, ()):
                starts[template].append(at - place)
        found = []
        for template, hits in starts.items():
            own = self.words[template]
            if self.templates[template].is_phrase:
                found += [(template, s, 1.0) for s in hits if s >= 0 and words[s:s + len(own)] == own]
                continue
            hits.sort()
            first = 0
            while first < len(hits):
                last = first
                while last + 1 < len(hits) and hits[last + 1] - hits[first] <= self.slack:
                    last += 1
                if last - first + 1 < self.needed[template]:
                    first += 1
                    continue
                start = max(0, hits[(first + last) // 2])
                if all(self._near(words, phrase, start + at) for phrase, at in self.keys[template]):
                    there = Counter(words[max(0, start - self.slack):start + len(own) + self.slack])
                    found.append((template, start, (there & Counter(own)).total() / len(own)))
                first = last + 1
        return found

    def _near(self, words: list[str], phrase: list[str], at: int) -> bool:
        return any(words[i:i + len(phrase)] == phrase for i in range(max(0, at - self.slack), at + self.slack + 1))


def word_weights(docs: DataFrame, words: Sequence[str], text: str) -> dict[str, float]:
    """Inverse document frequency of the templates' words (a list of fixed length) over all documents."""
    wanted = frozenset(words)

    def task(batches):
        seen: Counter = Counter()
        for batch in batches:
            for t in batch.column(0).to_pylist():
                seen.update(wanted.intersection(WORD.findall((t or "").translate(LOWER))))
        yield pa.RecordBatch.from_pydict({"word": list(seen), "n": list(seen.values())},
                                         pa.schema([("word", pa.string()), ("n", pa.int64())]))

    counts = docs.select(text).mapInArrow(task, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {r["word"]: -math.log(r["n"]) for r in counts.collect()}


def scan(docs: DataFrame, phrases: Sequence[Template] = PHRASES, notices: Sequence[Template] = NOTICES,
         key: str = "doc_id", text: str = "text") -> DataFrame:
    """Licences named in every text.

    Returns key, n_words, n_base (places of `phrases`), first_word and last_word (smallest and largest
    start of those, null without any), base_labels, labels (with the notices' too; both distinct,
    sorted, comma-joined), score (best share of a template's words in place; 0 without any) and
    `places`, (label, first word) of every find. Null and empty texts have no words and no labels.
    """
    templates = [*phrases, *notices]
    vocabulary = sorted({w for t in templates for w in WORD.findall(t.text)})
    index = PositionalIndex(templates, word_weights(docs, vocabulary, text))
    n_phrases = len(phrases)
    kind = docs.schema[key].dataType.simpleString()
    schema = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
              "score double, places array<struct<label: string, first_word: long>>")
    place = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64())]))
    types = pa.schema([*((c, pa.int64()) for c in ("n_words", "n_base", "first_word", "last_word")),
                       ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()), ("places", place)])

    def row(t: str | None) -> dict:
        words = WORD.findall((t or "").translate(LOWER))
        found = index.find(words)
        base = [(i, s) for i, s, _ in found if i < n_phrases]
        return {
            "n_words": len(words), "n_base": len(base),
            "first_word": min((s for _, s in base), default=None), "last_word": max((s for _, s in base), default=None),
            "base_labels": ",".join(sorted({templates[i].label for i, _ in base})),
            "labels": ",".join(sorted({templates[i].label for i, _, _ in found})),
            "score": max((share for _, _, share in found), default=0.0),
            "places": [{"label": templates[i].label, "first_word": s} for i, s, _ in sorted(found, key=lambda x: x[1])],
        }

    def task(batches):
        for batch in batches:
            found = pa.RecordBatch.from_pylist([row(t) for t in batch.column(1).to_pylist()], types)
            yield pa.RecordBatch.from_arrays([batch.column(0), *found.columns], ["_key", *types.names])

    return docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).mapInArrow(
        task, f"_key {kind}, {schema}").withColumnRenamed("_key", key)
