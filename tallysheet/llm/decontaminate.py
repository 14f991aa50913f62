"""Finds and removes passages of benchmark items, with a suffix automaton over the items' words."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property, reduce
from itertools import chain

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallysheet.llm.texts import plain_words, stored, utf8

# Item words in one automaton, about 300 bytes each; larger sets are searched for in parts.
AUTOMATON_WORDS = 500_000
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


class ItemAutomaton:
    """Generalised suffix automaton: a state stands for word sequences that end at the same places in the items.

    An occurrence is ``window`` words in a row that some item has, or all of an
    item with fewer words.
    """

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.size = [-1], [0]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        full: dict[int, set[str]] = {}
        short: dict[int, dict[int, set[str]]] = {}
        for name, words in items:
            state = 0
            for n, word in enumerate(words, 1):
                state = self.next[state][word]
                if n >= window:
                    full.setdefault(self._cut(state), set()).add(name)
            if 0 < len(words) < window:
                short.setdefault(state, {}).setdefault(len(words), set()).add(name)
        # By state: the items that have its last ``window`` words, and the short items that it ends with.
        self.full = [frozenset(full.get(self._cut(s), ())) if self.size[s] >= window else frozenset() for s in range(len(self.size))]
        self.short: list[tuple[tuple[int, frozenset[str]], ...]] = [()] * len(self.size)
        for s in sorted(range(1, len(self.size)), key=self.size.__getitem__):
            own = tuple((n, frozenset(names)) for n, names in short.get(s, {}).items())
            self.short[s] = own + self.short[self.link[s]]

    def _cut(self, state: int) -> int:
        """The state of the last ``window`` words of a state's sequences."""
        while self.size[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def _add(self, size: int, link: int, after: dict[bytes, int]) -> int:
        self.size.append(size)
        self.link.append(link)
        self.next.append(after)
        return len(self.size) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state that ``word`` leads to from ``state``, parted from longer sequences with other ends."""
        old = self.next[state][word]
        if self.size[old] == self.size[state] + 1:
            return old
        new = self._add(self.size[state] + 1, self.link[old], dict(self.next[old]))
        self.link[old] = new
        while state >= 0 and self.next[state].get(word) == old:
            self.next[state][word] = new
            state = self.link[state]
        return new

    def _extend(self, state: int, word: bytes) -> int:
        if word in self.next[state]:
            return self._split(state, word)
        new = self._add(self.size[state] + 1, 0, {})
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def search(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Merged spans ``[first, end)`` of the words in any occurrence, and the items that occur."""
        after, link, size, full, short, window = self.next, self.link, self.size, self.full, self.short, self.window
        spans: list[list[int]] = []
        found: set[str] = set()
        state = length = 0
        for i, word in enumerate(words, 1):
            to = after[state].get(word)
            while to is None and state:
                state = link[state]
                length = size[state]
                to = after[state].get(word)
            if to is None:
                continue
            state, length = to, length + 1
            reach = 0
            if length >= window:
                # The match may be shorter than the state's sequences, but the state of its last words is the same.
                reach = window
                found |= full[state]
            if short[state]:
                for n, names in short[state]:
                    if n <= length:
                        reach = max(reach, n)
                        found |= names
            if reach:
                start = i - reach
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append([start, i])
        return spans, found


class ItemPart:
    """Items that are sent out together; the workers that search for them build the automaton."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.items, self.window = items, window

    @cached_property
    def automaton(self) -> ItemAutomaton:
        return ItemAutomaton(self.items, self.window)


def _parts(items: DataFrame, item_id: str, text: str, window: int) -> Iterator[Broadcast]:
    """All items in parts of bounded size, of which the driver holds one at a time."""
    spark, part, words = items.sparkSession, [], 0
    for row in items.select(F.col(item_id).cast("string"), F.col(text)).dropna().toLocalIterator():
        part.append((row[0], plain_words(row[1].encode("utf-8", "surrogatepass"))))
        words += len(part[-1][1])
        if words >= AUTOMATON_WORDS:
            yield spark.sparkContext.broadcast(ItemPart(part, window))
            part, words = [], 0
    yield spark.sparkContext.broadcast(ItemPart(part, window))


def _searched(docs: DataFrame, part: Broadcast, key: str, text: str) -> DataFrame:
    """``(key, n_words, spans, items)`` of each row, for the items of one part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in utf8(batch.column(1)):
                words = plain_words(value or b"")
                spans, found = part.value.automaton.search(words)
                rows.append((len(words), [{"first": a, "end": b} for a, b in spans], sorted(found)))
            n, spans, found = zip(*rows, strict=True) if rows else [()] * 3
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(n, pa.int64()),
                pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))), pa.array(found, pa.list_(pa.string())),
            ], [key, "n_words", "spans", "items"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, n_words long, spans array<struct<first: long, end: long>>, items array<string>")


def _searched_for_all(docs: DataFrame, parts: Iterator[Broadcast], key: str, text: str) -> DataFrame:
    """The same for the items of all parts, with their spans merged; ``key`` must be unique."""
    found = []
    for part in parts:
        found.append(stored(_searched(docs, part, key, text), "benchmark-spans"))
        part.unpersist()
    merged = F.expr("""aggregate(array_sort(flatten(collect_list(spans))), cast(array() as array<struct<first: bigint, end: bigint>>), (done, x) ->
        if(size(done) > 0 and element_at(done, -1).end >= x.first,
           concat(slice(done, 1, size(done) - 1), array(struct(element_at(done, -1).first as first, greatest(element_at(done, -1).end, x.end) as end))),
           concat(done, array(x))))""")
    every = reduce(DataFrame.union, found).groupBy(key)
    return every.agg(F.max("n_words").alias("n_words"), merged.alias("spans"), F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))


def contamination(docs: DataFrame, items: DataFrame, id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = 10) -> DataFrame:
    """``(id, n_words, spans, items)`` per row: word spans inside occurrences, and the ids of the items found, as text.

    Words are runs of letters, digits and non-ASCII characters, in lower case.
    An occurrence is ``window`` consecutive words of an item, or the whole item
    if it has fewer.  Spans ``(first, end)`` are sorted and don't touch.  Items
    without an id or a text are left out; a null text has no words.
    """
    parts = _parts(items, item_id, item_text, window)
    first, second = next(parts), next(parts, None)
    if second is None:
        return _searched(docs, first, id, text)
    rows = stored(docs.select(F.monotonically_increasing_id().alias("_row"), id, text), "benchmark-texts")
    found = _searched_for_all(rows, chain([first, second], parts), "_row", text)
    return rows.select("_row", id).join(found, "_row").drop("_row")


def _without(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``text`` without the words of ``spans`` and what stands between them."""
    places = [m.span() for m in _WORD.finditer(text.lower())]
    ends = [0, *(places[b - 1][1] for _, b in spans)]
    starts = [*(places[a][0] for a, _ in spans), len(text)]
    return b"".join(text[e:s] for e, s in zip(ends, starts, strict=True))


def remove_contamination(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = 10, coverage: float = 0.5) -> DataFrame:
    """``docs`` with all columns, without the passages that occur in ``items``.

    Documents with more than ``coverage`` of their words in such passages are
    removed; from the others the passages are cut out, from the first word's
    start to the last word's end.  Texts without an occurrence stay as they
    are, null ones too.
    """
    at, columns, schema = docs.columns.index(text), len(docs.columns), docs.schema
    parts = _parts(items, item_id, item_text, window)
    first, second = next(parts), next(parts, None)
    if second is not None:
        rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "benchmark-texts")
        found = _searched_for_all(rows, chain([first, second], parts), "_row", text).where(F.size("spans") > 0)
        docs = rows.join(found.select("_row", F.col("spans").alias("_spans")), "_row", "left").select(*docs.columns, "_spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, stay = utf8(batch.column(at)), []
            known = batch.column(columns).to_pylist() if batch.num_columns > columns else None
            for i, value in enumerate(texts):
                words = plain_words(value or b"") if known is None or known[i] else []
                spans = first.value.automaton.search(words)[0] if known is None else [(x["first"], x["end"]) for x in known[i] or ()]
                stay.append(sum(b - a for a, b in spans) <= coverage * len(words))
                if spans and stay[-1]:
                    texts[i] = _without(value, spans)
            cleaned = pa.array(texts, pa.binary()).cast(batch.schema.field(at).type)
            batch = batch.set_column(at, batch.schema.field(at), cleaned).filter(pa.array(stay, pa.bool_()))
            yield batch.select(range(columns))

    return docs.mapInArrow(run, schema)
