"""Conversations as training text that can be read back exactly.

    user         [INST] text [/INST]
    assistant    (space)text </s>
    other roles  [ROLE] name [TEXT] text [/TEXT]

A deterministic parser reads the rendered text. Where the turns that it finds
differ from the source, control strings inside the texts are at fault; those
texts are escaped and the whole is parsed again, until both are identical.
Texts without control strings are never changed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# No control string can begin inside another one, so escapes never overlap.
_CONTROL = r"\[/?INST\]|</s>|\[ROLE\]|\[/?TEXT\]"
_UNESCAPED = re.compile(rf"(?=({_CONTROL}))")
_CLOSED = {"[INST] ": " [/INST]", " ": " </s>", "[ROLE] ": " [/TEXT]"}

Turn = tuple[str, str]


def escape(text: str) -> str:
    """One more backslash before each control string."""
    return _UNESCAPED.sub(r"\\", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`: one backslash less before each control string."""
    return re.sub(rf"\\({_CONTROL})", r"\1", text)


def _opening(role: str) -> str:
    return {"user": "[INST] ", "assistant": " "}.get(role, "[ROLE] ")


def render(turns: list[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and the spans of assistant text in it."""
    parts, loss, at = [], [], 0
    for role, text in turns:
        opening = _opening(role)
        head = f"{opening}{role} [TEXT] " if opening == "[ROLE] " else opening
        if role == "assistant":
            loss.append((at + len(head), at + len(head) + len(text)))
        parts.append(head + text + _CLOSED[opening])
        at += len(parts[-1])
    return "".join(parts), loss


def parse(formatted: str) -> list[Turn]:
    """Turns of a formatted conversation; what does not fit the grammar becomes a turn with role ``?``."""
    turns, at = [], 0
    while at < len(formatted):
        opening = next((o for o in _CLOSED if formatted.startswith(o, at)), None)
        end = formatted.find(_CLOSED[opening], at + len(opening)) if opening else -1
        if opening is None or end < 0:
            return [*turns, ("?", formatted[at:])]
        content = formatted[at + len(opening) : end]
        role = {"[INST] ": "user", " ": "assistant"}.get(opening)
        if role is None:
            role, _, content = content.partition(" [TEXT] ")
        turns.append((unescape(role), unescape(content)))
        at = end + len(_CLOSED[opening])
    return turns


def format_turns(turns: list[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """Render turns, escaping those that do not survive the round trip."""
    written = list(turns)
    while (read := parse((out := render(written))[0])) != turns:
        wrong = next((i for i, (a, b) in enumerate(zip(read, turns)) if a != b), len(read))
        changed = False
        for i in range(min(wrong, len(turns) - 1), len(turns)):
            safe = tuple(map(escape, turns[i]))
            if written[i] != safe:
                written[i], changed = safe, True
        if not changed:
            raise ValueError(f"turn {wrong} cannot be written so that it reads back")
    return out


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        formatted = [format_turns([(t["role"], t["text"]) for t in turns]) for turns in batch["turns"].to_pylist()]
        loss = [[{"start": a, "end": b} for a, b in spans] for _, spans in formatted]
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.record_batch(
            [batch["conv_id"], pa.array([f for f, _ in formatted], pa.string()), pa.array(loss, kind)],
            names=["conv_id", "formatted", "loss"],
        )


def format_conversations(rows: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss``.

    ``rows`` has one turn each: ``conv_id``, ``turn``, ``role``, ``text``. Turns are
    ordered by ``turn``, then role and text, so ties have one order; a repeated
    row is a repeated turn. Null roles and texts count as empty. ``loss`` lists
    the spans (code points) of assistant text, the part a model learns from.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    kind = rows.schema["conv_id"].dataType.simpleString()
    return grouped.mapInArrow(_format, f"conv_id {kind}, formatted string, loss array<struct<start: long, end: long>>")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        turns = [[{"role": r, "text": t} for r, t in parse(text)] for text in batch["formatted"].to_pylist()]
        learned = [
            "".join(unescape(text[s["start"] : s["end"]]) for s in loss)
            for text, loss in zip(batch["formatted"].to_pylist(), batch["loss"].to_pylist())
        ]
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        yield pa.record_batch(
            [batch["conv_id"], batch["formatted"], pa.array(turns, kind), pa.array(learned, pa.string())],
            names=["conv_id", "formatted", "turns", "learned"],
        )


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Read back :func:`format_conversations`: ``turns`` and ``learned``, the unescaped assistant text."""
    kind = formatted.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, formatted string, turns array<struct<role: string, text: string>>, learned string"
    return formatted.select("conv_id", "formatted", "loss").mapInArrow(_read, schema)
