"""Chat formatting that is read back by its own grammar before it is accepted.

A turn is written as ``<|im_start|>ROLE``, a line feed, its text and
``<|im_end|>`` with a line feed; a conversation is its turns in order.  Each
written turn is parsed again and compared with its source.  The parser refuses
control strings, ``<|`` NAME ``|>``, inside a role or text, since a tokenizer
would read them as control tokens.  Where a turn is refused or differs from its
source, the signs of the grammar in it are escaped and it is written again.
Reading takes the escapes away:

* in texts, ``<`` followed by backslashes and ``|`` loses one backslash;
* in roles, ``\\n`` is a line feed, ``\\\\`` a backslash and ``\\|`` a bar.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"

_TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END), re.DOTALL)
_CONTROL = re.compile(r"<\|[^\s|<>]+\|>")
_OPEN = re.compile(r"<(\\*)\|")
_ESCAPED_OPEN = re.compile(r"<\\(\\*)\|")
_ROLE_SIGN = re.compile(r"\\|\n|(?<=<)\|")
_ROLE_ESCAPES = {"\\\\": "\\", "\\n": "\n", "\\|": "|"}


class Turn(NamedTuple):
    """One turn read from formatted text; its text lies between ``start`` and ``end`` there, still escaped."""

    role: str
    text: str
    start: int
    end: int


def parse_turns(formatted: str) -> list[Turn]:
    """The turns of a formatted conversation; anything outside the grammar is an error."""
    turns, at = [], 0
    while at < len(formatted):
        match = _TURN.match(formatted, at)
        if not match:
            raise ValueError(f"no turn begins at character {at}")
        if _CONTROL.search(match[1]) or _CONTROL.search(match[2]):
            raise ValueError(f"the turn at character {at} holds a control string")
        role = re.sub(r"\\[\\n|]", lambda m: _ROLE_ESCAPES[m.group()], match[1])
        turns.append(Turn(role, _ESCAPED_OPEN.sub(r"<\1|", match[2]), *match.span(2)))
        at = match.end()
    return turns


def _reads_back(formatted: str, role: str, text: str) -> bool:
    try:
        return [turn[:2] for turn in parse_turns(formatted)] == [(role, text)]
    except ValueError:
        return False


def format_turn(role: str | None, text: str | None) -> str:
    """One turn as text that reads back to exactly ``role`` and ``text``; null ones are empty."""
    role, text = role or "", text or ""
    formatted = f"{START}{role}\n{text}{END}"
    if not _reads_back(formatted, role, text):
        role_line = _ROLE_SIGN.sub(lambda m: "\\n" if m.group() == "\n" else f"\\{m.group()}", role)
        formatted = f"{START}{role_line}\n{_OPEN.sub(r'<\\\1|', text)}{END}"
        if not _reads_back(formatted, role, text):
            raise ValueError("a turn doesn't read back after escaping")
    return formatted


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """The formatted text of every turn, ordered by conversation and turn within each partition.

    All turns of a conversation lie in one partition, one after another, so a
    conversation's text is that of its rows joined together.  It stays in
    rows: one conversation may be larger than memory.  ``loss_start`` and
    ``loss_end`` are the part of ``formatted`` to train on, the text of a
    turn of ``trained_role``; other turns have nulls there.  Turns with the
    same number stand in the order of role and text, repeated rows stay, and
    columns beyond ``conv_id``, ``turn``, ``role`` and ``text`` are left out.
    """
    schema = "conv_id long, formatted string, loss_start long, loss_end long"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                formatted = format_turn(role, text)
                turn = parse_turns(formatted)[0]
                span = (turn.start, turn.end) if turn.role == trained_role else (None, None)
                rows.append((conv_id, formatted, *span))
            columns = list(zip(*rows)) or [[]] * 4
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], ["conv_id", "formatted", "loss_start", "loss_end"]
            )

    ordered = turns.select(F.col("conv_id").cast("long"), "turn", "role", "text").repartition("conv_id")
    ordered = ordered.sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")
    return ordered.mapInArrow(write, schema)


class _Digest:
    """Running sums over the turns of one conversation."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id, self.n_turns, self.loss_chars, self.formatted_chars = conv_id, 0, 0, 0
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, loss_start: int | None, loss_end: int | None) -> None:
        for turn in parse_turns(formatted):
            self.n_turns += 1
            self.turns.update(f"{turn.role}\n{turn.text}\n".encode())
        self.formatted_chars += len(formatted)
        if loss_start is not None:
            trained = _ESCAPED_OPEN.sub(r"<\1|", formatted[loss_start:loss_end])
            self.loss_chars += len(trained)
            self.loss.update(trained.encode())

    def row(self) -> dict[str, object]:
        return {
            "conv_id": self.conv_id, "n_turns": self.n_turns, "turns_sha256": self.turns.hexdigest(),
            "loss_chars": self.loss_chars, "loss_sha256": self.loss.hexdigest(), "formatted_chars": self.formatted_chars,
        }


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """One row per conversation of ``format_conversations``, read back from its text.

    Rows are read in order and one at a time, so a conversation of any length
    takes the memory of one turn.
    """
    fields = {"conv_id": "long", "n_turns": "long", "turns_sha256": "string", "loss_chars": "long", "loss_sha256": "string", "formatted_chars": "long"}
    schema = pa.schema([(name, pa.int64() if kind == "long" else pa.string()) for name, kind in fields.items()])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current: _Digest | None = None
        for batch in batches:
            done = []
            for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns)):
                if current is None or current.conv_id != conv_id:
                    if current:
                        done.append(current.row())
                    current = _Digest(conv_id)
                current.add(*turn)
            yield pa.RecordBatch.from_pylist(done, schema)
        if current:
            yield pa.RecordBatch.from_pylist([current.row()], schema)

    return formatted.mapInArrow(digest, ", ".join(f"{name} {kind}" for name, kind in fields.items()))
