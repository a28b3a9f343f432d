"""Chat turns as one training text with a loss mask, and back.

A turn is written as ``<turn ROLE>TEXT</turn>`` and a line feed. Where a text
itself has ``<turn`` or ``</turn``, a backslash goes after the ``<``; one that
stands there already gets another, so that reading back restores every text.
Roles are percent-encoded where they have characters other than letters,
digits and ``_.-~``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame

_MARK = re.compile(r"<(\\*/?turn)")
_ESCAPED = re.compile(r"<\\(\\*/?turn)")
_TURN = re.compile(r"<turn ([^>]*)>(.*?)</turn>\n", re.DOTALL)

TURNS = "array<struct<role: string, text: string>>"
SPANS = "array<struct<start: long, end: long>>"
_TURN_TYPE = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
_SPAN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def write_turns(turns: Iterable[tuple[str, str]], learned: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The text of a conversation, and where the texts of the learned role stand in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"<turn {quote(role, safe='')}>", _MARK.sub(r"<\\\1", text)
        if role == learned:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += head, body, "</turn>\n"
        at += len(head) + len(body) + len(parts[-1])
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    return [(unquote(role), _ESCAPED.sub(r"<\1", text)) for role, text in _TURN.findall(formatted)]


def read_spans(formatted: str, spans: Iterable[tuple[int, int]]) -> str:
    """The texts under a loss mask as they were before formatting, one after another."""
    return "".join(_ESCAPED.sub(r"<\1", formatted[start:end]) for start, end in spans)


def format_conversations(conversations: DataFrame, learned: str = "assistant") -> DataFrame:
    """``conversations`` with ``turns`` (role, text) replaced by ``formatted`` and ``loss_spans``.

    Spans are in characters (code points), end exclusive, one per turn of the
    learned role, empty texts included. Other columns stay.
    """
    others = [name for name in conversations.columns if name != "turns"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [write_turns([(t["role"], t["text"]) for t in turns.as_py()], learned) for turns in batch.column("turns")]
            spans = [[{"start": a, "end": b} for a, b in places] for _, places in done]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in others), pa.array([text for text, _ in done], pa.string()),
                 pa.array(spans, _SPAN_TYPE)], names=[*others, "formatted", "loss_spans"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in conversations.schema if f.name != "turns")
    return conversations.select(*others, "turns").mapInArrow(run, f"{schema}, formatted string, loss_spans {SPANS}")


def read_conversations(conversations: DataFrame) -> DataFrame:
    """Adds ``turns`` and ``loss_text``, read back from ``formatted`` and ``loss_spans``."""
    names = conversations.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns, losses = [], []
            for text, spans in zip(batch.column("formatted").to_pylist(), batch.column("loss_spans").to_pylist()):
                turns.append([{"role": role, "text": said} for role, said in read_turns(text)])
                losses.append(read_spans(text, [(s["start"], s["end"]) for s in spans]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(turns, _TURN_TYPE), pa.array(losses, pa.string())],
                                             names=[*names, "turns", "loss_text"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in conversations.schema)
    return conversations.mapInArrow(run, f"{schema}, turns {TURNS}, loss_text string")
