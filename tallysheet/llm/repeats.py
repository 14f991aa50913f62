"""Passages that occur more than once, found through runs of windows that share an anchor.

A window is a fixed number of consecutive symbols (words or bytes) of one
document.  Its identifier is built by doubling: the identifier of a string is
mixed from those of its two halves, and each length reuses the one before.

The anchor of a window is its smallest part of a given length, so equal windows
have equal anchors, and neighbouring windows mostly share theirs.  Such runs
are the unit of work: about one row for every ``(window - part) / 2`` symbols.

1. Runs are brought together by anchor.  An anchor that occurs in one run alone
   can't lie in a repeated window, so the run is dropped.  Equal runs are
   settled as a whole, and only the first of them goes on.
2. Where an anchor has different runs, as at both ends of a copied passage,
   their windows are compared one by one at full length.  What is found in a
   run holds at every place where its document has the same run.

A very common anchor with many different runs is dealt out by window
identifier, so no task has to hold more than a bounded share of it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallysheet.llm.texts import stored, utf8

# Windows that are taken at once: bounds the memory that a long text needs.
BLOCK = 1 << 16
# Different runs of one anchor that are compared in one group.
GROUP = 1 << 14
# Windows that a task compares at once, unless one group has more.
CHUNK = 1 << 20

_U = np.uint64


@dataclass(frozen=True)
class Passages:
    """What counts as a repeated passage.

    ``symbols`` turns a text into an array of identifiers of strings of
    ``unit`` symbols each, one for each start.  With ``earlier``, only windows
    that also start in a document with a smaller id count; else those that
    start anywhere else, in the same document too.
    """

    window: int
    part: int
    symbols: Callable[[bytes], np.ndarray]
    unit: int
    earlier: bool


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Identifiers of strings made of two pieces each."""
    x = (a ^ (a >> _U(32))) * _U(0x9E3779B97F4A7C15) + b
    x ^= x >> _U(29)
    return x * _U(0xBF58476D1CE4E5B9)


def lengthen(ids: np.ndarray, has: int, length: int) -> np.ndarray:
    """Identifiers of strings of ``length`` symbols from those of ``has`` symbols, at most doubling at each step."""
    if length <= has:
        return ids
    half = max(has, (length + 1) // 2)
    ids = lengthen(ids, has, half)
    n = max(0, len(ids) - (length - half))
    return mix(ids[:n], ids[length - half :][:n])


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    if width == 1:
        return x
    half = (width + 1) // 2
    x = _sliding_min(x, half)
    n = len(x) - (width - half)
    return np.minimum(x[:n], x[width - half :])


def runs(symbols: np.ndarray, p: Passages) -> Iterator[tuple[np.ndarray, ...]]:
    """``(start, length, anchor, content)`` of the runs of windows of one text, in blocks."""
    total = len(symbols) + p.unit - p.window
    for at in range(0, total, BLOCK):
        parts = lengthen(symbols[at : at + BLOCK + p.window - p.unit], p.unit, p.part)
        windows = lengthen(parts, p.part, p.window)
        # The position in the low bits parts equal anchors at different places.
        least = _sliding_min((parts & ~_U(0x3FFFF)) | np.arange(len(parts), dtype=_U), p.window - p.part + 1)
        starts = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
        ends = np.r_[starts[1:], len(least)]
        content = mix(windows[starts], windows[ends - 1]) + (ends - starts).astype(_U)
        yield starts + at, ends - starts, (least[starts] >> _U(18)).view(np.int64), content.view(np.int64)


def _batch(names: str, *columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names.split())


def _once(doc: int, start: np.ndarray, length: np.ndarray, anchor: np.ndarray, content: np.ndarray) -> tuple[np.ndarray, ...]:
    """Equal runs of a text as one row with all their starts: texts that repeat themselves have many."""
    order = np.argsort(content, kind="stable")
    content = content[order]
    first = np.flatnonzero(np.r_[True, content[1:] != content[:-1]])
    rows = order[first]
    return np.full(len(rows), doc, np.int64), start[order], np.diff(np.r_[first, len(order)]), length[rows], anchor[rows], content[first]


def _run_rows(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    doc, start, count, length, anchor, content = map(np.concatenate, zip(*found, strict=True))
    starts = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(count)], pa.int32()), pa.array(start))
    return _batch("doc starts length anchor content", doc, starts, length, anchor, content)


def _all_runs(batches: Iterator[pa.RecordBatch], p: Passages) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, size = [], 0
        for doc, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True):
            for x in runs(p.symbols(text or b""), p):
                found.append(_once(doc, *x))
                size += len(x[0])
                if size > CHUNK:
                    yield _run_rows(found)
                    found, size = [], 0
        if found:
            yield _run_rows(found)


def _windows(batches: Iterator[pa.RecordBatch], p: Passages) -> Iterator[pa.RecordBatch]:
    """The windows of the runs that are still open, a row for each run and group."""
    for batch in batches:
        lists = batch.column(2)
        flat = lists.flatten()
        columns = [flat.field(i).to_numpy(zero_copy_only=False) for i in range(4)]
        sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes)
        rows = []
        for k in np.flatnonzero(sizes):
            doc, symbols = batch.column(0)[k].as_py(), p.symbols(utf8(batch.column(1).slice(k, 1))[0])
            for start, length, anchor, groups in zip(*(c[ends[k] - sizes[k] : ends[k]] for c in columns), strict=True):
                ids = lengthen(symbols[start : start + length + p.window - p.unit], p.unit, p.window)
                group = ids % _U(groups)
                for g in np.unique(group) if groups > 1 else (0,):
                    at = np.flatnonzero(group == g)
                    rows.append((anchor, int(g), doc, int(start), (at + start).astype(np.int64).tobytes() if groups > 1 else start.tobytes(), ids[at].tobytes()))
            if len(rows) > 20_000:
                yield _batch("anchor part doc run at ids", *_columns(rows))
                rows = []
        yield _batch("anchor part doc run at ids", *_columns(rows))


def _columns(rows: list[tuple]) -> list[pa.Array]:
    kinds = (*[pa.int64()] * 4, pa.binary(), pa.binary())
    return [pa.array(x, k) for x, k in zip(zip(*rows, strict=True) if rows else [[]] * 6, kinds, strict=True)]


def _compare(rows: list[tuple], earlier: bool) -> pa.RecordBatch:
    """Spans of consecutive repeated windows of each run, among whole groups."""
    ids = [np.frombuffer(r[3], _U) for r in rows]
    sizes = [len(x) for x in ids]
    docs = np.repeat(np.array([r[0] for r in rows], np.int64), sizes)
    run = np.repeat(np.array([r[1] for r in rows], np.int64), sizes)
    at = [np.frombuffer(r[2], np.int64) for r in rows]
    at = np.concatenate([x if len(x) == n else x[0] + np.arange(n) for x, n in zip(at, sizes, strict=True)] or [np.zeros(0, np.int64)])
    ids = np.concatenate(ids or [np.zeros(0, _U)])
    order = np.lexsort((docs, ids)) if earlier else np.argsort(ids)
    ids, docs, run, at = ids[order], docs[order], run[order], at[order]
    new = np.r_[True, ids[1:] != ids[:-1]][: len(ids)]
    if earlier:
        hit = docs > docs[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(ids) else new
    else:
        hit = ~(new & np.r_[new[1:], True][: len(ids)])
    docs, run, at = docs[hit], run[hit], at[hit]
    order = np.lexsort((at, docs))
    docs, run, at = docs[order], run[order], at[order]
    starts = np.flatnonzero(np.r_[True, (docs[1:] != docs[:-1]) | (run[1:] != run[:-1]) | (at[1:] > at[:-1] + 1)][: len(at)])
    ends = np.r_[starts[1:], len(at)][: len(starts)] - 1
    return _batch("doc run start length", docs[starts], run[starts], at[starts], at[ends] - at[starts] + 1)


def _grouped(batches: Iterator[pa.RecordBatch], earlier: bool) -> Iterator[pa.RecordBatch]:
    """Compares groups, which come one after another, in chunks of whole groups."""
    rows, size, key = [], 0, None
    for batch in batches:
        for anchor, part, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if size >= CHUNK and (anchor, part) != key:
                yield _compare(rows, earlier)
                rows, size = [], 0
            key = anchor, part
            rows.append(row)
            size += len(row[3]) // 8
    yield _compare(rows, earlier)


def spans(docs: DataFrame, p: Passages) -> DataFrame:
    """``docs`` (columns doc, text) with ``spans``: starts and lengths of the runs of repeated windows, or null."""
    rows = docs.where(F.col("doc").isNotNull()).mapInArrow(lambda b: _all_runs(b, p), "doc long, starts array<long>, length long, anchor long, content long")
    same = Window.partitionBy("anchor", "content")
    first = same.orderBy("doc", "starts")
    ranked = rows.withColumns({
        "nth": F.row_number().over(first),
        "run": F.first(F.col("starts")[0]).over(first),
        "again": F.first("doc").over(first) < F.col("doc") if p.earlier else F.sum(F.size("starts")).over(same) > 1,
    })
    # ``run`` is where the opened run starts; runs that are neither open nor found again are its copies in the same document.
    live = stored(
        ranked.withColumn("contents", F.sum((F.col("nth") == 1).cast("long")).over(Window.partitionBy("anchor")))
        .where("again or contents > 1")
        .select("doc", "run", "length", "anchor", "again", "nth", "contents", F.posexplode("starts").alias("place", "start"))
        .select("doc", "run", "start", "length", "anchor", "again", F.expr("nth = 1 and contents > 1 and place = 0").alias("open"), F.ceil(F.col("contents") / GROUP).alias("groups")),
        "repeats",
    )
    opened = live.where("open").groupBy("doc").agg(F.collect_list(F.struct("start", "length", "anchor", "groups")).alias("runs"))
    compared = (
        docs.join(opened, "doc", "left").select("doc", "text", "runs")
        .mapInArrow(lambda b: _windows(b, p), "anchor long, part long, doc long, run long, at binary, ids binary")
        .repartition("anchor", "part").sortWithinPartitions("anchor", "part")
        .mapInArrow(lambda b: _grouped(b, p.earlier), "doc long, run long, start long, length long")
    )
    if p.earlier:
        copies = live.where("not again and not open").groupBy("doc", "run").agg(F.collect_list(F.col("start") - F.col("run")).alias("copies"))
        moved = F.explode(F.concat(F.array(F.lit(0).cast("long")), F.coalesce("copies", F.array().cast("array<long>"))))
        compared = compared.join(copies, ["doc", "run"], "left").select("doc", "start", "length", moved.alias("by")).withColumn("start", F.col("start") + F.col("by"))
    found = live.where("again").select("doc", "start", "length").union(compared.select("doc", "start", "length"))
    return docs.join(found.groupBy("doc").agg(F.collect_list(F.struct("start", "length")).alias("spans")), "doc", "left").select("doc", "text", "spans")


def covered(n: int, found: list[dict] | None, window: int) -> np.ndarray:
    """Which of ``n`` symbols lie in a repeated window."""
    edges = np.zeros(n + 1, np.int64)
    for x in found or ():
        edges[x["start"]] += 1
        edges[x["start"] + x["length"] + window - 1] -= 1
    return np.cumsum(edges[:n]) > 0
