"""Finds licence notices in texts: named phrases, and notices matched word by word through their rarest words."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallysheet.llm.texts import plain_words, utf8

# Phrases that name a licence, and its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


@dataclass(frozen=True)
class Notice:
    """Words that a licence's notice is made of, and phrases that it must hold."""

    label: str
    text: str
    required: tuple[str, ...]


# The public wording of common licence notices.
NOTICES = [
    Notice("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to
        use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software""", ("free of charge", "without restriction")),
    Notice("apache", """you may not use this file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0""", ("in compliance with the license", "apache org")),
    Notice("gpl", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation""", ("free software", "gnu general public license")),
    Notice("bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met""", ("source and binary forms", "following conditions are met")),
    Notice("mpl", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.""", ("mozilla public license",)),
    Notice("cc-by", "licensed under a Creative Commons Attribution 4.0 International License", ("creative commons attribution",)),
    Notice("cc-by-nc", "licensed under CC BY-NC 4.0", ("cc by nc",)),
    Notice("cc-by-sa", "licensed under CC BY-SA 4.0", ("cc by sa",)),
]


def places(words: bytes, phrase: bytes) -> list[int]:
    """Word positions at which a phrase starts; ``words`` and ``phrase`` have a space round each word."""
    found, at = [], words.find(phrase)
    seen = count = 0
    while at >= 0:
        count += words.count(b" ", seen, at)
        seen = at
        found.append(count)
        at = words.find(phrase, at + 1)
    return found


class NoticeIndex:
    """Where each notice has its rarest words.

    ``documents`` is the number of documents that hold each licence word.
    """

    def __init__(self, notices: list[Notice], documents: dict[bytes, int], total: int, rarest: int = 8, slack: int = 3, share: float = 0.6):
        self.notices = [(n.label, plain_words(n.text.encode()), [b" %s " % p.encode() for p in n.required]) for n in notices]
        self.slack, self.share = slack, share
        self.idf = {w: log((1 + total) / (1 + documents.get(w, 0))) for _, words, _ in self.notices for w in words}
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for i, (_, words, _) in enumerate(self.notices):
            for word in sorted(set(words), key=lambda w: (-self.idf[w], w))[:rarest]:
                self.postings[word] += [(i, at) for at, w in enumerate(words) if w == word]

    def match(self, words: list[bytes]) -> dict[str, float]:
        """The labels of the notices found, with the largest share of a notice's words that stand in place.

        Each rare word of the file votes for where a notice would start; starts
        with votes from half of its rare words (two at least) are compared word by word.
        """
        rare = self.postings.keys() & set(words)
        if not rare:
            return {}
        votes: Counter[tuple[int, int]] = Counter()
        for at, word in enumerate(words):
            if word in rare:
                votes.update((i, at - place) for i, place in self.postings[word])
        found: dict[str, float] = {}
        for (i, start), n in votes.items():
            label, notice, required = self.notices[i]
            near = sum(votes.get((i, start + d), 0) for d in range(-self.slack, self.slack + 1))
            if near < max(2, min(8, len(notice)) // 2) or n < max(votes.get((i, start + d), 0) for d in range(-self.slack, self.slack + 1)):
                continue
            first = max(0, start - self.slack)
            text = words[first : start + len(notice) + self.slack]
            here = sum(w in text[max(0, start + j - self.slack - first) : start + j + self.slack + 1 - first] for j, w in enumerate(notice)) / len(notice)
            if here >= self.share and all(p in b" %s " % b" ".join(text) for p in required):
                found[label] = max(found.get(label, 0.0), here)
        return found


def _frequencies(docs: DataFrame, text: str, vocabulary: frozenset[bytes]) -> tuple[dict[bytes, int], int]:
    """In how many documents each licence word occurs, and the number of documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            seen[b""] += len(batch)
            for value in utf8(batch.column(0)):
                seen.update(vocabulary.intersection(plain_words(value or b"")))
        yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], ["word", "n"])

    counted = docs.select(text).mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    found = {bytes(r["word"]): r["n"] for r in counted}
    return found, found.pop(b"", 0)


def scan_licences(docs: DataFrame, id: str = "doc_id", text: str = "text", notices: list[Notice] = NOTICES) -> DataFrame:
    """``(id, n_words, n_base, first_word, last_word, base_labels, labels, score)`` for every row, from its whole text.

    ``n_base`` counts the places where a phrase of ``PHRASES`` stands, from
    word ``first_word`` to ``last_word`` (null without one), and ``base_labels``
    names them.  ``labels`` adds those of the notices whose words stand in
    place, around their rarest ones.  Labels are sorted and comma-joined.  The
    score is 1 with a phrase, else the best notice's share of words in place, or 0.
    Null texts are empty.
    """
    vocabulary = frozenset(w for n in notices for w in plain_words(n.text.encode()))
    index = docs.sparkSession.sparkContext.broadcast(NoticeIndex(notices, *_frequencies(docs, text, vocabulary)))
    phrases = [(b" %s " % p.encode(), label) for p, label in PHRASES.items()]
    names = "n_words n_base first_word last_word base_labels labels score".split()
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in utf8(batch.column(1)):
                words = plain_words(value or b"")
                found = index.value.match(words)
                joined = b" %s " % b" ".join(words) if b"license" in words else b""
                by = {label: at for p, label in phrases if joined and (at := places(joined, p))}
                at = [x for xs in by.values() for x in xs]
                rows.append((len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted(by)), ",".join(sorted({*by, *found})), 1.0 if at else max(found.values(), default=0.0)))
            columns = zip(*rows, strict=True) if rows else [[]] * 7
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], [id, *names])

    schema = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return docs.select(id, text).mapInArrow(run, f"`{id}` {docs.schema[id].dataType.simpleString()}, {schema}")
