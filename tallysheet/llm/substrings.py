"""Removes long word sequences that an earlier document already has."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallysheet.llm.repeats import Passages, covered, spans
from tallysheet.llm.texts import utf8


def word_ids(text: bytes) -> np.ndarray:
    words = text.split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def remove_repeated_words(docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = 50) -> DataFrame:
    """``(id, n_words, n_removed, kept)``, one row per document; ``kept`` joins the words left by single spaces.

    A word goes if it lies in ``words`` consecutive words that also start in a
    document with a smaller id.  :mod:`tallysheet.llm.repeats` finds them.
    Everything is judged on the texts given.
    Null texts have no words.  Rows without an id are returned unchanged and
    take nothing from others.  ``id`` must be an integer column.
    """
    sought = Passages(window=words, part=max(1, words // 2), symbols=word_ids, unit=1, earlier=True)
    found = spans(docs.select(F.col(id).cast("long").alias("doc"), F.col(text).alias("text")), sought)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for value, where in zip(utf8(batch.column(1)), batch.column(2).to_pylist(), strict=True):
                cut = (value or b"").split()
                sizes.append(len(cut))
                gone = covered(len(cut), where, words)
                removed.append(int(gone.sum()))
                kept.append(b" ".join(w for w, g in zip(cut, gone.tolist(), strict=True) if not g) if removed[-1] else b" ".join(cut))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], [id, "n_words", "n_removed", "kept"])

    return found.mapInArrow(run, f"`{id}` long, n_words long, n_removed long, kept string")
