"""Approximate nearest neighbours by multiprobe p-stable hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallysheet.llm.texts import stored

# Queries and vectors that one group compares at most, on average.
QUERY_BLOCK = 20_000
VECTOR_BLOCK = 1_000_000
# The same for queries that are compared with all vectors: smaller, as such queries are few.
WHOLE_BLOCK = 10_000


class Buckets:
    """Random projections, cut into cells: vectors that lie close together mostly share a cell or a neighbouring one."""

    def __init__(self, dim: int, width: float, tables: int, functions: int, seed: int = 42):
        rng = np.random.default_rng(seed)
        self.lines = rng.normal(size=(dim, tables * functions)) / width
        self.shifts = rng.random(tables * functions)
        self.shape = tables, functions
        self.steps = np.array(list(product((0, -1, 1), repeat=functions)))

    def cells(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cell numbers, and the places inside the cells, by vector, table and function."""
        at = (vectors @ self.lines + self.shifts).reshape(-1, *self.shape)
        return np.floor(at).astype(np.int64), at - np.floor(at)

    def own(self, vectors: np.ndarray) -> np.ndarray:
        return self.named(self.cells(vectors)[0])

    def probes(self, vectors: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` cells of each table likeliest to hold near vectors: those whose walls are nearest, taken together."""
        cells, at = self.cells(vectors)
        walls = np.stack([np.zeros_like(at), at**2, (1 - at) ** 2])
        costs = sum(walls[self.steps[:, f], :, :, f] for f in range(self.shape[1]))
        best = np.argsort(costs, axis=0, kind="stable")[:n]
        return self.named(cells + self.steps[best]).transpose(1, 2, 0)

    @staticmethod
    def named(cells: np.ndarray) -> np.ndarray:
        """One number for the cells of a table's functions."""
        name = np.zeros(cells.shape[:-1], np.int64)
        for f in range(cells.shape[-1]):
            name = name * 1_000_003 + cells[..., f]
        return name


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _entries(batches: Iterator[pa.RecordBatch], shared, probes: int) -> Iterator[pa.RecordBatch]:
    """``bin, bucket, id, vector``: under its own buckets, or with ``probes``, under those to search."""
    for batch in batches:
        for at in range(0, len(batch), 256):
            part = batch.slice(at, 256)
            if not len(part):
                continue
            vectors = _matrix(part.column(1))
            names = shared.value.probes(vectors, probes) if probes else shared.value.own(vectors)[:, :, None]
            rows, tables, per = names.shape
            packed = pa.array([v.tobytes() for v in vectors]).take(pa.array(np.repeat(np.arange(rows), tables * per)))
            yield pa.RecordBatch.from_arrays([
                pa.array(np.tile(np.repeat(np.arange(tables), per), rows)), pa.array(names.ravel()),
                part.column(0).take(pa.array(np.repeat(np.arange(rows), tables * per))), packed,
            ], ["bin", "bucket", "id", "vector"])


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([v.tobytes() for v in _matrix(batch.column(1))])], ["id", "vector"])


def _nearest(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` nearest to each query among the vectors of each group; a group's queries come before its vectors."""
    key, ids, asked = None, [], []
    for batch in batches:
        columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(5)]
        keys = np.stack(columns, 1)
        cuts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(1), True]) if len(keys) else []
        for s, e in zip(cuts[:-1], cuts[1:], strict=True):
            if key != tuple(keys[s, :4]):
                key, ids, asked = tuple(keys[s, :4]), [], []
            own = batch.column(5)[s:e].to_numpy(zero_copy_only=False)
            vectors = np.frombuffer(b"".join(batch.column(6)[s:e].to_pylist())).reshape(e - s, -1)
            if keys[s, 4] == 0:
                ids.append(own)
                asked.append(vectors)
            elif ids:
                ids, asked = [np.concatenate(ids)], [np.concatenate(asked)]
                for q in range(0, len(asked[0]), 1024):
                    yield _closest(ids[0][q : q + 1024], asked[0][q : q + 1024], own, vectors, k)


def _closest(ids: np.ndarray, queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, k: int) -> pa.RecordBatch:
    far = (queries**2).sum(1)[:, None] + (vectors**2).sum(1) - 2 * queries @ vectors.T
    # What products round off must not decide: all within the k-th distance and a margin are measured exactly.
    limit = np.partition(far, k - 1, axis=1)[:, k - 1 : k] if len(own) > k else far.max(1, keepdims=True)
    q, v = np.nonzero(far <= limit + 1e-9 * (1 + np.abs(limit)))
    score = np.sqrt(((queries[q] - vectors[v]) ** 2).sum(1))
    return pa.RecordBatch.from_arrays([pa.array(ids[q]), pa.array(own[v]), pa.array(score)], ["ask", "id", "score"])


def _usable(vector: str) -> Column:
    """Holds finite numbers only, and not zeros alone."""
    return F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)


def nearest(vectors: DataFrame, asked: Column, id: str = "vec_id", vector: str = "embedding", k: int = 10,
            tables: int = 10, functions: int = 4, probes: int = 40, width: float = 1.5) -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` nearest found to each row where ``asked`` holds, among all other rows.

    Each table hashes a vector to a cell of ``functions`` random projections,
    ``width`` root-mean-square norms wide.  A query visits the ``probes`` cells
    of each table likeliest to hold near vectors; the candidates of all tables
    are merged and ranked by exact Euclidean distance, ties by smaller id.
    Queries whose cells hold fewer than ``k`` others, such as outliers, are
    compared with all vectors.

    Equal vectors are hashed once: of each, the ``k + 1`` smallest ids stay,
    which are all that any list can hold.  Rows whose id or vector is null, and
    vectors that are zero, hold nulls or non-finite numbers, or differ in
    length from most, take no part.  ``id`` must be an integer column.
    """
    rows = vectors.select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), asked.alias("asked")).where(F.col("id").isNotNull() & _usable("v"))
    norm = F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)
    shape = rows.groupBy(F.size("v").alias("dim")).agg(F.count("*").alias("n"), F.avg(norm).alias("norm"), F.count_if("asked").alias("asks")).orderBy(F.desc("n"), "dim").first()
    answer = f"query_id long, rank int, `{id}` long, score double"
    if shape is None:
        return vectors.sparkSession.createDataFrame([], answer)
    rows = rows.where(F.size("v") == shape["dim"])
    same = Window.partitionBy("v").orderBy("id")
    once = rows.withColumn("nth", F.row_number().over(same)).where(F.col("nth") <= k + 1).select("id", "v")
    members = stored(rows.where("asked").select("id", "v", F.first("id").over(same).alias("ask")), "asked-vectors")

    shared = vectors.sparkSession.sparkContext.broadcast(Buckets(shape["dim"], width * shape["norm"] ** 0.5, tables, functions))
    entry = "bin long, bucket long, id long, vector binary"
    blocks, parts = -(-shape["asks"] // QUERY_BLOCK), -(-shape["n"] // VECTOR_BLOCK)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(0, n - 1)).cast("long")))
    spread = lambda n: F.pmod(F.xxhash64("id"), F.lit(max(1, n)))
    asks = members.where("id = ask").select("id", "v").mapInArrow(lambda b: _entries(b, shared, probes), entry)
    asks = asks.select("bin", "bucket", spread(blocks).alias("block"), every(parts).alias("part"), F.lit(0).cast("long").alias("kind"), "id", "vector")
    held = once.mapInArrow(lambda b: _entries(b, shared, 0), entry)
    held = held.select("bin", "bucket", every(blocks).alias("block"), spread(parts).alias("part"), F.lit(1).cast("long").alias("kind"), "id", "vector")
    key = ["bin", "bucket", "block", "part"]
    compared = lambda rows: rows.repartition(*key).sortWithinPartitions(*key, "kind").mapInArrow(lambda b: _nearest(b, k + 1), "ask long, id long, score double")
    found = stored(compared(asks.union(held)).dropDuplicates(["ask", "id"]), "near-vectors")

    enough = found.groupBy("ask").count().where(F.col("count") > k)
    lone = stored(members.where("id = ask").join(enough, "ask", "left_anti").select("id", "v"), "lone-vectors")
    if alone := lone.count():
        blocks, parts = -(-alone // QUERY_BLOCK), -(-shape["n"] // WHOLE_BLOCK)
        none = [F.lit(0).cast("long").alias(x) for x in ("bin", "bucket")]
        asks = lone.mapInArrow(_packed, "id long, vector binary").select(*none, spread(blocks).alias("block"), every(parts).alias("part"), F.lit(0).cast("long").alias("kind"), "id", "vector")
        held = once.mapInArrow(_packed, "id long, vector binary").select(*none, every(blocks).alias("block"), spread(parts).alias("part"), F.lit(1).cast("long").alias("kind"), "id", "vector")
        found = found.join(lone.select(F.col("id").alias("ask")), "ask", "left_anti").union(compared(asks.union(held)))
    best = found.withColumn("nth", F.row_number().over(Window.partitionBy("ask").orderBy("score", "id"))).where(F.col("nth") <= k + 1).drop("nth")
    ranked = (
        members.select(F.col("id").alias("query_id"), "ask").join(best, "ask").where("id != query_id")
        .withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))).where(F.col("rank") <= k)
    )
    return ranked.select("query_id", "rank", F.col("id").alias(id), "score")
