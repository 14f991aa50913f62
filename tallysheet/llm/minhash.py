"""Near-duplicate documents by HyperMinHash: compressed minimum hashes, banded, estimated, then confirmed on full sets."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallysheet.llm.texts import stored, utf8
from tallysheet.operators.graph import components

_HASH = partial(xxhash.xxh64_intdigest, seed=42)

# A sketch has 2**9 buckets.  Each register holds the leading zeros of its bucket's least hash and the 10 bits after them.
BUCKET_BITS, MANTISSA = 9, 10
BUCKETS = 1 << BUCKET_BITS
# Registers of a band.  Sets that share 80 % of their shingles agree in one of the 64 bands but for 8 pairs in a million.
BAND = 8
# Pairs whose estimate is this much under the wanted similarity, over five standard errors, are still confirmed.
SLACK = 0.1
# Distinct sets that one task compares with as many others.
BLOCK = 512
# The order in which an empty bucket looks for a filled one to copy.
_TURNS = np.random.default_rng(42).random((BUCKETS, BUCKETS), np.float32)


def _mixed(x: np.ndarray) -> np.ndarray:
    """64-bit integers spread evenly; distinct ones stay distinct."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word shingles of a text; of all its words as one, if they are fewer."""
    words = (text or b"").lower().split()
    hashes = np.fromiter(map(_HASH, words), np.uint64, len(words))
    size = min(size, len(words))
    if not size:
        return hashes
    whole = hashes[: len(words) - size + 1]
    for i in range(1, size):
        whole = _mixed(whole) + hashes[i : len(words) - size + 1 + i]
    return np.unique(_mixed(whole))


def registers(hashes: np.ndarray) -> np.ndarray:
    """The sketch of a set that isn't empty.

    The highest bits of a hash name its bucket, so in a sorted set the first
    hash of each bucket is its least.  An empty bucket copies a filled one, the
    same in every sketch that has it, so registers of two sets agree as often as
    the sets do, however small they are.
    """
    bucket = (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
    least = (hashes[first] << np.uint64(BUCKET_BITS)) >> np.uint64(11)
    fraction, length = np.frexp(least.astype(np.float64))
    mantissa = np.where(least > 0, (2 * fraction - 1) * (1 << MANTISSA), 0)
    marks = np.zeros(BUCKETS, np.uint16)
    marks[bucket[first]] = ((53 - length) << MANTISSA) + mantissa.astype(np.int64)
    empty = np.setdiff1d(np.arange(BUCKETS), bucket[first], assume_unique=True)
    if len(empty):
        marks[empty] = marks[bucket[first][_TURNS[np.ix_(empty, bucket[first])].argmin(1)]]
    return marks


def band_keys(marks: np.ndarray) -> np.ndarray:
    """One integer for each band of a sketch, equal where two sketches agree in the whole band."""
    halves = marks.view(np.uint64).reshape(-1, BAND // 4)
    keys = np.arange(len(halves), dtype=np.uint64)
    for half in halves.T:
        keys = _mixed(keys + half)
    return keys.view(np.int64)


def estimate(marks: np.ndarray, others: np.ndarray, size: int, sizes: np.ndarray) -> np.ndarray:
    """Estimated similarity of a sketch and others, without the registers that agree by chance.

    Registers of unrelated sets of n and m shingles agree with probability
    0.72 nm / (n + m)**2 / 2**MANTISSA, since the leading zeros tell large and small minimums apart.
    """
    chance = 0.72 * size * sizes / (size + sizes) ** 2 / (1 << MANTISSA)
    return ((others == marks).mean(1) - chance) / (1 - chance)


def _digest(hashes: np.ndarray) -> int:
    return _HASH(hashes.tobytes()) - (1 << 63)


def _sketches(docs: DataFrame, id: str, text: str, size: int) -> DataFrame:
    """``(id, n_shingles, node, keys)`` per row: ``node`` is one digest for all equal sets, ``keys`` are the bands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(x, size) for x in utf8(batch.column(1))]
            keys = [band_keys(registers(s)) if len(s) else s.view(np.int64) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, sets), pa.int64()), pa.array(map(_digest, sets), pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                ["id", "n_shingles", "node", "keys"],
            )

    return docs.select(id, text).mapInArrow(run, f"id {docs.schema[id].dataType.simpleString()}, n_shingles long, node long, keys array<long>")


def _sets(texts: DataFrame, size: int) -> DataFrame:
    """``(node, marks, hashes)``: digest, sketch and full set of each text with words, the last two as bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for s in (shingles(x, size) for x in utf8(batch.column(0))) if len(s)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(map(_digest, sets), pa.int64()), pa.array([registers(s).tobytes() for s in sets], pa.binary()),
                    pa.array([s.tobytes() for s in sets], pa.binary()),
                ],
                ["node", "marks", "hashes"],
            )

    return texts.mapInArrow(run, "node long, marks binary, hashes binary")


def _confirmed(rows: pa.Table, percent: int) -> pa.Table:
    """Links between rows marked ``left`` and rows marked ``right`` that join what ``part`` and earlier links don't."""
    nodes, parts, left, right = (rows[c].to_numpy() for c in ("node", "part", "left", "right"))
    hashes = [np.frombuffer(x, np.uint64) for x in rows["hashes"].to_pylist()]
    marks = np.frombuffer(b"".join(rows["marks"].to_pylist()), np.uint16).reshape(-1, BUCKETS)
    sizes = np.array([len(x) for x in hashes])
    group = np.unique(parts, return_inverse=True)[1]
    right, links = np.flatnonzero(right), []
    for i in np.flatnonzero(left):
        others = right[(group[right] != group[i]) & (100 * np.minimum(sizes[right], sizes[i]) >= percent * np.maximum(sizes[right], sizes[i]))]
        likely = estimate(marks[i], marks[others], sizes[i], sizes[others])
        for j in others[likely >= percent / 100 - SLACK][np.argsort(-likely[likely >= percent / 100 - SLACK])]:
            if group[j] != group[i]:
                both = len(np.intersect1d(hashes[i], hashes[j], assume_unique=True))
                if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                    links.append((nodes[i], nodes[j]))
                    group[group == group[j]] = group[i]
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def _links(rows: DataFrame, percent: int) -> DataFrame:
    """The links found within each ``(cluster, block, other)``."""
    return rows.groupBy("cluster", "block", "other").applyInArrow(lambda table: _confirmed(table, percent), "a long, b long")


def _blocks(count: str):
    return F.ceil(F.col(count) / F.lit(BLOCK)).cast("long")


def set_links(members: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect the sets of each ``cluster`` just as all pairs of the wanted similarity would.

    Sets are first compared within blocks, each with a few sets that all blocks
    of the cluster have in common.  That connects most near copies.  Only sets
    outside the cluster's largest part are then compared with all its blocks.
    """
    sized = members.join(members.groupBy("cluster").agg(F.count("*").alias("n")), "cluster").withColumn("blocks", _blocks("n"))
    home = F.pmod("node", F.col("blocks"))
    common = F.pmod(F.xxhash64("node"), F.col("blocks") * (BLOCK // 16)) == 0
    within = sized.withColumns({
        "block": F.explode(F.when(common, F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array(home))),
        "other": F.lit(0).cast("long"), "part": F.col("node"), "left": F.lit(True), "right": F.lit(True),
    })
    near = stored(_links(within.drop("n", "blocks"), percent), "minhash-near")

    parts = components(near)
    placed = sized.join(parts, "node", "left").withColumn("part", F.coalesce("component", "node")).drop("component")
    counts = placed.groupBy("cluster", "part").agg(F.count("*").alias("size"))
    largest = counts.groupBy("cluster").agg(F.max(F.struct("size", "part")).alias("top"), F.sum("size").alias("all"))
    open_ = largest.where("top.size < all").select("cluster", F.col("top.part").alias("main"), (F.col("all") - F.col("top.size")).alias("rest"))
    placed = placed.join(open_, "cluster").withColumn("shares", _blocks("rest"))
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    outside = placed.where("part != main").withColumns({
        "block": F.pmod("node", F.col("shares")), "other": F.explode(every), "left": F.lit(True), "right": F.lit(False),
    })
    inside = placed.withColumns({
        "block": F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)), "other": home, "left": F.lit(False), "right": F.lit(True),
    })
    columns = ["cluster", "block", "other", "node", "part", "left", "right", "marks", "hashes"]
    return near.union(_links(outside.select(columns).union(inside.select(columns)), percent))


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """``(id, n_shingles, component_id, kept)`` for every row: the smallest id reachable over near-duplicate texts.

    Two texts are linked if their sets of distinct word shingles share at least
    ``percent`` % of all shingles in either.  Rows with equal sets become one
    node first, so copies cost an aggregate row each.  Nodes that agree in a
    band of their sketches form clusters; within these, pairs with a sufficient
    estimate are confirmed on the full sets, compared as 64-bit hashes.

    A text of fewer words than a shingle has one shingle of them all.  Null
    texts and texts without words have no shingles and are linked with nothing.
    Rows without an id are linked with nothing either: they have no component
    and are kept.  Rows that share an id but not a text keep their own groups.
    ``id`` may be of any type that sorts.
    """
    marked = stored(_sketches(docs, id, text, shingle), "minhash-sketches")
    named = marked.where("id is not null and n_shingles > 0")
    nodes = named.groupBy("node").agg(F.min("id").alias("least"), F.first("keys").alias("keys"))
    entries = nodes.select("node", F.explode("keys").alias("key"))
    linked = entries.select("node", F.min("node").over(Window.partitionBy("key")).alias("hub")).where("node != hub")
    clusters = stored(components(linked.distinct(), "node", "hub").withColumnRenamed("component", "cluster"), "minhash-clusters")

    # One text of each clustered node: the sets are taken from the texts again instead of being kept for all.
    # The ids are written first, so Spark knows how few they are and can leave the texts where they lie.
    chosen = stored(nodes.join(clusters, "node").select(F.col("least").alias("id")).distinct(), "minhash-chosen")
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).join(chosen, "id", "left_semi").select("text")
    members = stored(_sets(texts, shingle).join(clusters, "node").dropDuplicates(["node"]), "minhash-sets")
    groups = components(set_links(members, percent))

    least = nodes.select("node", "least")
    roots = groups.join(least, "node").groupBy("component").agg(F.min("least").alias("root"))
    labels = least.join(groups.join(roots, "component").select("node", "root"), "node", "left").select("node", F.coalesce("root", "least").alias("label"))
    component = F.when(F.col("n_shingles") > 0, F.col("label")).otherwise(F.col("id"))
    return (
        marked.drop("keys").join(labels, "node", "left")
        .withColumn("component_id", F.when(F.col("id").isNotNull(), component))
        .select(F.col("id").alias(id), "n_shingles", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))
    )
