"""Phrases whose words occur together more often than apart, mined in shards and then counted exactly."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallysheet.llm.texts import stored, utf8

_HASH = xxhash.xxh64_intdigest

# Shards of the corpus.  A phrase with the wanted support has at least a fourth of it, rounded up, in some shard.
SHARDS = 4
# Bits of the filter that holds the candidates of all shards: 16 MB at any size of the corpus.  Phrases that it lets
# through by chance are counted too and dropped by their count, so a filter that fills up costs time, never a result.
FILTER_BITS = 27
# Word occurrences that a task counts at once.
CHUNK = 1 << 20

# Ends of pieces, which no phrase crosses: . , ; : ! ? and line breaks all become a line feed.
_PIECES = bytes(10 if b in b".,;:!?\n\v\f\r" else b for b in range(256))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def pieces(text: bytes | None) -> list[list[bytes]]:
    """The lower-cased words of each piece of a text; words are cut at spaces and tabs."""
    return [words for piece in (text or b"").lower().translate(_PIECES).split(b"\n") if (words := piece.split())]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, list[list[bytes]]]]:
    """``(lang, shard, pieces)`` of many texts at once; a text longer than a chunk makes a chunk of its own."""
    held: dict[tuple[str, int], list[list[bytes]]] = defaultdict(list)
    sizes: Counter = Counter()
    for batch in batches:
        for text, *key in zip(utf8(batch.column(0)), batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            found = pieces(text)
            held[*key] += found
            sizes[*key] += sum(map(len, found))
            if sizes.total() > CHUNK:
                yield from ((*k, v) for k, v in held.items())
                held.clear()
                sizes.clear()
    yield from ((*k, v) for k, v in held.items())


def _phrase_keys(lang: str, words: list[list[bytes]], longest: int) -> list[np.ndarray]:
    """For each length, a 64-bit key of the phrase that starts at each word, 0 where its piece ends before it."""
    count = sum(map(len, words))
    hashes = np.fromiter((_HASH(w) for piece in words for w in piece), np.uint64, count) + np.uint64(_HASH(lang.encode()))
    left = np.concatenate([np.arange(len(piece), 0, -1) for piece in words]) if words else np.zeros(0, int)
    keys = [_mixed(hashes)]
    for size in range(1, longest):
        longer = _mixed(_mixed(keys[-1][:-1]) + hashes[size:]) if count > size else np.zeros(0, np.uint64)
        keys.append(np.where(left[: len(longer)] > size, longer, np.uint64(0)))
    return keys


def _in_filter(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys >> np.uint64(64 - FILTER_BITS)
    return (keys != 0) & ((bits[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1)).astype(bool)


def _filter(keys: DataFrame) -> np.ndarray:
    """A bit for each key, set by Spark word by word, so the driver gets at most the size of the filter."""
    place = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    words = keys.select(F.shiftright(place, 6).alias("word"), F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - FILTER_BITS}) & 63 as int))").alias("bit"))
    found = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bits[found["word"].to_numpy()] = found["bits"].to_numpy()
    return bits.view(np.uint64)


def shard_candidates(texts: DataFrame, support: int, longest: int) -> list[np.ndarray]:
    """A filter for each phrase length that passes every phrase that is frequent in some shard and can be in all.

    ``texts`` has ``text``, ``lang`` and ``shard``.  Each shard is mined whole at
    its part of ``support``, length by length: a phrase is only
    counted where both the phrase without its last word and that without its
    first one are candidates.
    """
    least = -(-support // SHARDS)
    filters: list[np.ndarray] = []
    for size in range(1, longest + 1):
        known = texts.sparkSession.sparkContext.broadcast(filters[-1]) if filters else None

        def run(batches: Iterator[pa.RecordBatch], size: int = size, known=known) -> Iterator[pa.RecordBatch]:
            for lang, shard, words in _chunks(batches):
                keys = _phrase_keys(lang, words, size)
                wanted = keys[-1]
                if known is not None:
                    part = _in_filter(known.value, keys[-2])
                    wanted = wanted[part[: len(wanted)] & part[1 : len(wanted) + 1]]
                found, counts = np.unique(wanted[wanted != 0], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), shard, np.int32)), pa.array(found.view(np.int64)), pa.array(counts.astype(np.int64))], ["shard", "key", "n"],
                )

        counted = texts.mapInArrow(run, "shard int, key long, n long").groupBy("shard", "key").agg(F.sum("n").alias("n"))
        # A shard where the phrase isn't frequent adds least - 1 occurrences at most.
        most = F.sum("n") + (SHARDS - F.count("*")) * (least - 1)
        frequent = counted.where(F.col("n") >= least).groupBy("key").agg(most.alias("most"))
        filters.append(_filter(frequent.where(F.col("most") >= support).select("key")))
    return filters


def phrase_counts(texts: DataFrame, support: int, longest: int) -> DataFrame:
    """``(lang, phrase, size, f)``: exact counts of all phrases of up to ``longest`` words that occur ``support`` times.

    ``f`` counts occurrences within pieces, overlaps included.  The empty phrase counts all words of a language.
    Tasks tell the phrases of a chunk apart by 64-bit keys; chunks are added up by the phrases themselves.
    """
    filters = texts.sparkSession.sparkContext.broadcast(shard_candidates(texts, support, longest))

    def rows(lang: str, phrases: list[bytes], size: int, counts: np.ndarray) -> pa.RecordBatch:
        langs, sizes = pa.array([lang] * len(phrases), pa.string()), pa.array([size] * len(phrases), pa.int32())
        return pa.RecordBatch.from_arrays([langs, pa.array(phrases, pa.binary()).cast(pa.string()), sizes, pa.array(counts, pa.int64())], ["lang", "phrase", "size", "f"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, _, words in _chunks(batches):
            flat = [w for piece in words for w in piece]
            yield rows(lang, [b""], 0, np.array([len(flat)]))
            for size, (keys, bits) in enumerate(zip(_phrase_keys(lang, words, longest), filters.value, strict=True), 1):
                starts = np.flatnonzero(_in_filter(bits, keys))
                _, first, counts = np.unique(keys[starts], return_index=True, return_counts=True)
                yield rows(lang, [b" ".join(flat[i : i + size]) for i in starts[first].tolist()], size, counts)

    counted = texts.mapInArrow(run, "lang string, phrase string, size int, f long")
    return counted.groupBy("lang", "phrase", "size").agg(F.sum("f").alias("f")).where(F.col("f") >= support)


def _part(first: str, length: str):
    return F.array_join(F.slice("words", F.expr(first), F.expr(length)), " ")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", support: int = 10, longest: int = 3,
                 inside: int = 50, top: int = 2000) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: each language's ``top`` phrases of 2 to ``longest`` words.

    ``a`` counts the phrase, ``l`` and ``r`` its first and second part at the cut
    that scores lowest (the first of equal ones), and ``n`` all words of the
    language.  The score is ``floor(1000000 * a * a / (l * r))``, computed in
    whole numbers.  A phrase that a longer one holds in at least ``inside`` % of
    its occurrences is left out.  Equal scores are ordered by ``a``, then by phrase.

    Null texts have no words, and a null language is ``und``.  Repeated rows
    count each time.  An empty table gives an empty result.
    """
    texts = docs.select(
        F.col(text).alias("text"), F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"),
        F.pmod(F.spark_partition_id(), F.lit(SHARDS)).alias("shard"),
    ).where(F.col("text").isNotNull())
    counts = stored(phrase_counts(texts, support, longest), "phrase-counts")
    totals = counts.where("size = 0").select("lang", F.col("f").alias("n"))

    phrases = counts.where("size > 1").withColumn("words", F.split("phrase", " "))
    cuts = phrases.withColumn("k", F.explode(F.expr("sequence(1, size - 1)"))).select(
        "lang", "phrase", F.col("f").alias("a"), "k", _part("1", "k").alias("first"), _part("k + 1", "size - k").alias("rest"),
    )
    parts = cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"])
    parts = parts.join(counts.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"])
    whole = "cast({} as decimal(15,0))"
    score = F.expr(f"(1000000BD * ({whole.format('a')} * {whole.format('a')})) div ({whole.format('l')} * {whole.format('r')})")
    scored = parts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    # Every shorter phrase inside a candidate, with the count of the most frequent candidate that holds it.
    held = phrases.where("size > 2").withColumn("k", F.explode(F.expr("sequence(2, size - 1)"))).withColumn("i", F.explode(F.expr("sequence(1, size - k + 1)")))
    longer = held.select("lang", _part("i", "k").alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < inside * F.col("a"), F.lit(True)))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").cast("long").alias("score"),
    )
