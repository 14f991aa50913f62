"""Near-duplicate documents by SimHash, found through an index of fingerprint bytes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallysheet.llm.texts import stored, utf8
from tallysheet.operators.graph import components

_HASH = partial(xxhash.xxh64_intdigest, seed=42)

# Fingerprints at most 3 bits apart share at least 5 of their 8 bytes, so some quadruple of these 14 is shared in full:
# every 3 positions lie in one quadruple whose positions XOR to 0, and the 4 positions outside it are another such one.
QUADRUPLES = [q for q in combinations(range(8), 4) if q[0] ^ q[1] ^ q[2] ^ q[3] == 0]
MAX_BITS = 3


def fingerprint(text: bytes | None, shingle: int) -> int:
    """64-bit SimHash of the word shingles of a text, as a signed integer; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False)) if len(words) > shingle else [b" ".join(words)]
    n = max(1, len(words) - shingle + 1)
    hashes = np.fromiter(map(_HASH, grams), np.uint64, n).view(np.uint8)
    ones = sum(np.unpackbits(hashes[i : i + (1 << 19)].reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64) for i in range(0, 8 * n, 1 << 19))
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """``(id, fingerprint)`` of every whole text: a bit is 1 if it is set in over half the hashes of the shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint(x, shingle) for x in utf8(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks, pa.int64())], [id, "fingerprint"])

    return docs.select(id, text).mapInArrow(run, f"`{id}` {docs.schema[id].dataType.simpleString()}, fingerprint long")


def _forest(marks: np.ndarray, bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect whatever is connected by pairs at most ``bits`` apart, one for each fingerprint at most."""
    left = np.arange(len(marks))
    while len(left) > 1:
        root, front, left = left[0], left[:1], left[1:]
        while len(front) and len(left):
            apart = marks[front[:64], None] ^ marks[left]
            shared = (apart.view(np.uint8).reshape(*apart.shape, 8) == 0).sum(2)
            near = ((shared >= 8 - bits) & (np.bitwise_count(apart) <= bits)).any(0)
            front = np.concatenate([front[64:], left[near]])
            yield from ((root, x) for x in left[near])
            left = left[~near]


def _links(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Links within each index entry; rows come sorted by entry, so an entry ends where the next begins."""
    rest = np.zeros((4, 0), np.int64)

    def out(rows: np.ndarray) -> pa.RecordBatch:
        table, key, marks, nodes = rows
        starts = np.flatnonzero(np.r_[True, (table[1:] != table[:-1]) | (key[1:] != key[:-1])]) if len(key) else np.zeros(0, int)
        ends = np.r_[starts[1:], len(key)]
        pairs = [(nodes[s + i], nodes[s + j]) for s, e in zip(starts[ends - starts > 1], ends[ends - starts > 1], strict=True) for i, j in _forest(marks[s:e].view(np.uint64), bits)]
        a, b = np.array(pairs, np.int64).reshape(-1, 2).T
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    for batch in batches:
        rest = np.concatenate([rest, [c.to_numpy(zero_copy_only=False) for c in batch.columns]], axis=1)
        last = np.flatnonzero((rest[0] != rest[0, -1]) | (rest[1] != rest[1, -1])) if rest.shape[1] else []
        if len(last):
            yield out(rest[:, : last[-1] + 1])
            rest = rest[:, last[-1] + 1 :]
    yield out(rest)


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3, bits: int = MAX_BITS) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row with an id: the smallest id reachable over near fingerprints.

    Two texts are linked if their fingerprints differ in at most ``bits`` (up
    to 3) bits.  Equal fingerprints become one node first, so copies cost one
    aggregate row each.  Nodes enter an inverted index under the bytes at each
    quadruple of positions; within an entry, pairs that share enough bytes are
    verified bit by bit, and only as many links leave it as it has nodes.
    Texts without words have fingerprint 0 and are linked like any others.
    ``id`` must be an integer column.
    """
    if bits > MAX_BITS:
        raise ValueError(f"the index guarantees matches up to {MAX_BITS} differing bits")
    marked = stored(fingerprints(docs.where(F.col(id).isNotNull()), id, text, shingle), "simhash")
    nodes = marked.groupBy("fingerprint").agg(F.min(id).cast("long").alias("node"))
    masks = [sum(0xFF << 8 * i for i in q) for q in QUADRUPLES]
    entries = nodes.select(
        F.explode(F.array(*(
            F.struct(F.lit(t).cast("long").alias("table"), F.col("fingerprint").bitwiseAND(F.lit(m - (m >> 63 << 64))).alias("key"))
            for t, m in enumerate(masks)
        ))).alias("entry"), "fingerprint", "node",
    ).select("entry.*", "fingerprint", "node")
    links = entries.repartition("table", "key").sortWithinPartitions("table", "key").mapInArrow(lambda rows: _links(rows, bits), "a long, b long")
    groups = components(links)
    named = nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marked.join(named, "fingerprint").select(id, "fingerprint", "component_id")


def keep_one(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3, bits: int = MAX_BITS) -> DataFrame:
    """``docs`` without the rows that a row with a smaller id nearly repeats; rows without an id stay."""
    found = near_duplicates(docs, id, text, shingle, bits)
    return docs.join(found.where(F.col(id) != F.col("component_id")).select(id), id, "left_anti").select(docs.columns)
