"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"

_NOT_LETTERS = re.compile(r"[\W\d_]+")
# Odd multipliers that spread 1-, 2- and 3-grams of code points over the buckets.
_SPREAD = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of each bucket (rows) in each language (columns)."""

    languages: list[str]
    weights: np.ndarray
    priors: np.ndarray


def _buckets(text: str, bits: int) -> np.ndarray | None:
    """The buckets of a text's character 1- to 3-grams; None for a text without a letter."""
    cleaned = _NOT_LETTERS.sub(" ", text.lower())
    if not any(map(str.isalpha, cleaned)):
        return None
    points = np.frombuffer(f" {cleaned.strip()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    gram, found = np.zeros(len(points), np.uint32), []
    for n, factor in enumerate(_SPREAD):
        gram = (gram[: len(points) - n] + points[n:]) * factor
        found.append((gram ^ (gram >> np.uint32(15))) * _SPREAD[0] >> np.uint32(32 - bits))
        gram = gram[:-1] if n < 2 else gram
    return np.concatenate(found)


def _totals(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """N-gram counts of each language in one task, one row per bucket that occurs."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if (found := _buckets(text, bits)) is not None:
                sums.setdefault(lang, np.zeros(1 << bits, np.int64))
                sums[lang] += np.bincount(found, minlength=1 << bits)
    for lang, counts in sums.items():
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at)), pa.array(at), pa.array(counts[at])], ["lang", "bucket", "n"])


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 5_000, bits: int = 15) -> LanguageModel:
    """A model of the languages in ``labelled``.

    Each language is learned from about ``per_language`` of its texts (all, if
    it has fewer), picked by a hash of the text, so the work doesn't grow with
    the corpus; the shares of the languages are counted over all rows.  Rows
    without a text or a language are ignored.  The model takes ``2 ** bits``
    numbers for each language, 256 kB at 15 bits.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((1 << bits, 0)), np.zeros(0))
    share = F.lit(0.0)
    for name in languages:
        share = F.when(F.col("lang") == name, F.lit(min(1.0, per_language / sizes[name]))).otherwise(share)
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    counted = (
        sample.mapInArrow(lambda batches: _totals(batches, bits), "lang string, bucket long, n long")
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
        .toArrow()
    )
    at = {name: i for i, name in enumerate(languages)}
    counts = np.ones((1 << bits, len(languages)))
    counts[counted["bucket"].to_numpy(), [at[x] for x in counted["lang"].to_pylist()]] += counted["n"].to_numpy()
    total = np.array([sizes[x] for x in languages], float)
    return LanguageModel(languages, np.log(counts / counts.sum(0)), np.log(total / total.sum()))


def _predict(texts: list[str | None], model: LanguageModel) -> tuple[list[str], list[float]]:
    """The likeliest language of each text and its probability."""
    bits = len(model.weights).bit_length() - 1
    names, scores = [], []
    for text in texts:
        found = _buckets(text, bits) if text and model.languages else None
        if found is None:
            names.append(UNKNOWN)
            scores.append(0.0)
            continue
        counts = np.bincount(found)
        at = np.flatnonzero(counts)
        odds = counts[at] @ model.weights[at] + model.priors
        best = int(odds.argmax())
        names.append(model.languages[best])
        scores.append(float(1 / np.exp(odds - odds[best]).sum()))
    return names, scores


def identify(docs: DataFrame, model: LanguageModel, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, lang_pred, score)`` for every row, from its whole text.

    The score is the language's probability among those learned.  A text that
    is null or has no letter, and any text if no language was learned, gets
    ``und`` and 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = _predict(batch.column(1).to_pylist(), shared.value)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], [id, "lang_pred", "score"])

    kind = docs.schema[id].dataType.simpleString()
    return docs.select(id, text).mapInArrow(run, f"`{id}` {kind}, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: LanguageModel, text: str = "text", languages: list[str] | None = None) -> DataFrame:
    """The rows of ``docs`` written in one of ``languages`` (default: any language learned), with all their columns.

    If no language was learned, nothing can be told apart, and every text with a letter stays.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at).to_pylist()
            if shared.value.languages:
                stay = [x != UNKNOWN and (languages is None or x in languages) for x in _predict(texts, shared.value)[0]]
            else:
                stay = [any(map(str.isalpha, x or "")) for x in texts]
            yield batch.filter(pa.array(stay, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
