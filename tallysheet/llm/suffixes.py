"""Removes long byte strings that occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallysheet.llm.repeats import Passages, covered, spans
from tallysheet.llm.texts import utf8

_GRAM = 8


def byte_grams(text: bytes) -> np.ndarray:
    """Every 8 consecutive bytes as one number."""
    return np.ndarray(max(0, len(text) - _GRAM + 1), "<u8", text, strides=(1,)) if len(text) >= _GRAM else np.zeros(0, np.uint64)


def remove_repeated_bytes(docs: DataFrame, id: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """``(id, n_bytes, n_removed, n_spans, kept)``, one row per document; ``kept`` is binary.

    A byte goes if it lies in a string of ``length`` bytes that also starts
    anywhere else, in the same document too.  :mod:`tallysheet.llm.repeats` finds them.
    Matches never cross documents, and strings are judged on the texts given.
    Null texts are empty.  Rows without an id are returned unchanged and take
    nothing from others.  ``id`` must be an integer column and ``length`` 32 or more.
    """
    if length < 4 * _GRAM:
        raise ValueError(f"length must be {4 * _GRAM} or more")
    sought = Passages(window=length, part=length // 4, symbols=byte_grams, unit=_GRAM, earlier=False)
    found = spans(docs.select(F.col(id).cast("long").alias("doc"), F.col(text).alias("text")), sought)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value, where in zip(utf8(batch.column(1)), batch.column(2).to_pylist(), strict=True):
                value = value or b""
                if where:
                    gone = covered(len(value), where, length)
                    rows.append((len(value), int(gone.sum()), int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)), np.frombuffer(value, np.uint8)[~gone].tobytes()))
                else:
                    rows.append((len(value), 0, 0, value))
            n, removed, runs, kept = zip(*rows, strict=True) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, pa.int64()) for x in (n, removed, runs)), pa.array(kept, pa.binary())], [id, "n_bytes", "n_removed", "n_spans", "kept"])

    return found.mapInArrow(run, f"`{id}` long, n_bytes long, n_removed long, n_spans long, kept binary")
