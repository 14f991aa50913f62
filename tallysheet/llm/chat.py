"""Formats conversations as training windows with a token budget and a loss mask."""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A turn is <|role|>text</s>.  A backslash parts whatever in a role or text looks like a control string of this or other
# common templates: <|  |>  <s>  </s>  [INST]  [/INST].
_CONTROL = re.compile(r"([<\[|])(\\*)(?=\||>|/?s>|/?INST\])")
_ESCAPED = re.compile(r"([<\[|])\\(\\*)(?=\||>|/?s>|/?INST\])")
_TURN = re.compile(r"<\|(.*?)\|>(.*?)</s>", re.DOTALL)
_TOKEN = re.compile(r"\w+|[^\w\s]")


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


@dataclass(frozen=True)
class Turn:
    role: str
    text: str
    target: bool
    tokens: int


def _turn(role: str | None, text: str | None, target_role: str) -> Turn:
    role, text = role or "", text or ""
    return Turn(escape(role), escape(text), role == target_role, 3 + len(_TOKEN.findall(text)))


def windows(turns: Iterator[Turn], budget: int, history: int) -> Iterator[tuple[list[Turn], list[Turn]]]:
    """``(repeated, new)`` turns of each window; every turn is new in exactly one window.

    Running sums of the turns' tokens tell what a span takes.  A window ends
    before the turn that no longer fits.  The next one repeats a leading system
    turn and the last turns that fit into ``history`` tokens and leave room for
    that turn.  A turn over the budget has a window of its own.
    """
    system: list[Turn] = []
    past: deque[Turn] = deque()
    new: list[Turn] = []
    fixed = old = own = 0
    for turn in turns:
        if new and fixed + old + own + turn.tokens > budget:
            yield [*system, *past], new
            if not system and not past and new[0].role == "system":
                system, fixed = new[:1], new[0].tokens
                new, own = new[1:], own - fixed
            past.extend(new)
            old += own
            while past and old > min(history, budget - fixed - turn.tokens):
                old -= past.popleft().tokens
            new, own = [], 0
        new.append(turn)
        own += turn.tokens
    if new:
        yield [*system, *past], new


def _formatted(repeated: list[Turn], new: list[Turn]) -> tuple[str, list[dict]]:
    """The text of a window, and where the targets' texts stand in it."""
    pieces, mask, at = [], [], 0
    for i, turn in enumerate([*repeated, *new]):
        head = f"<|{turn.role}|>"
        if turn.target and i >= len(repeated):
            mask.append({"start": at + len(head), "end": at + len(head) + len(turn.text)})
        pieces.append(f"{head}{turn.text}</s>")
        at += len(pieces[-1])
    return "".join(pieces), mask


_WINDOW = pa.schema([
    ("conv_id", pa.int64()), ("window", pa.int64()), ("text", pa.string()), ("n_repeated", pa.int64()),
    ("mask", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
])


def format_conversations(conversations: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
                         budget: int = 1024, history: int = 256, target: str = "assistant") -> DataFrame:
    """``(conv_id, window, text, n_repeated, mask)``: each conversation as windows of about ``budget`` tokens.

    Windows hold whole turns: a leading system turn and up to ``history``
    tokens of earlier turns again, ``n_repeated`` in all, then new ones.
    ``mask`` gives the code points ``[start, end)`` of the new turns by
    ``target``, so each of its texts is learned once.  Words and punctuation
    marks count as tokens.

    Turns are ordered by turn, role and text, nulls first; null roles and texts
    are empty, and repeated rows are turns of their own.  Rows without a
    conversation id are left out.  Turns pass through one at a time, so a long
    conversation needs no more memory than a window.  Windows come out in order
    within a partition, all of a conversation in the same one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        out, size = [], 0
        for name, own in groupby(rows, itemgetter(0)):
            turns = (_turn(r, t, target) for _, r, t in own)
            for i, (repeated, new) in enumerate(windows(turns, budget, history)):
                value, mask = _formatted(repeated, new)
                out.append({"conv_id": name, "window": i, "text": value, "n_repeated": len(repeated), "mask": mask})
                size += len(value)
                if size > 1 << 22:
                    yield pa.RecordBatch.from_pylist(out, _WINDOW)
                    out, size = [], 0
        yield pa.RecordBatch.from_pylist(out, _WINDOW)

    rows = conversations.where(F.col(conv).isNotNull()).select(F.col(conv).cast("long").alias("conv"), turn, role, text)
    return (
        rows.repartition("conv").sortWithinPartitions("conv", turn, role, text).select("conv", role, text)
        .mapInArrow(run, "conv_id long, window long, text string, n_repeated long, mask array<struct<start: long, end: long>>")
    )


def read_back(text: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted window, unescaped."""
    return [(unescape(role), unescape(value)) for role, value in _TURN.findall(text)]


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What the formatted windows of each conversation say, read back from them, to compare with the source.

    ``turns_sha256`` is over role, line break, text and line break of each
    turn; ``loss_sha256`` over the texts under the mask; ``loss_chars`` and
    ``formatted_chars`` count the code points of the latter and of the windows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        out = []
        for name, own in groupby(rows, itemgetter(0)):
            turns, loss, n, chars, size = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for _, _, text, repeated, mask in own:
                for role, value in read_back(text)[repeated:]:
                    turns.update(f"{role}\n{value}\n".encode())
                    n += 1
                for x in mask:
                    value = unescape(text[x["start"] : x["end"]])
                    loss.update(value.encode())
                    chars += len(value)
                size += len(text)
            out.append((name, n, turns.hexdigest(), chars, loss.hexdigest(), size))
        columns = zip(*out, strict=True) if out else [[]] * 6
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], "conv_id n_turns turns_sha256 loss_chars loss_sha256 formatted_chars".split())

    return format_conversations(conversations).mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
