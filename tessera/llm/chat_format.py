"""Chat turns as training text, with a proof that the text reads back.

A turn is rendered as

    ### <role>:
    <text>
    </turn>

A text may itself hold such control strings. So every rendered turn is parsed
again by the same deterministic grammar that a reader uses, and compared with
its source. If they differ, the conflicting content is escaped, and the
comparison is repeated until both are identical. In the grammar a control
string with backslashes directly before it is plain text, and one of the
backslashes belongs to the escape.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.rows import map_batches, slices

OPEN, CLOSE = "### ", "</turn>"
CONTROL = re.compile(rf"(\\*)({re.escape(OPEN)}|{re.escape(CLOSE)})")
HEAD = re.compile(rf"{re.escape(OPEN)}([^\n]*):\n")


class Turn(NamedTuple):
    """One turn read from formatted text; the body lies at [start, stop) of the text that was parsed."""

    role: str
    text: str
    start: int
    stop: int


def escape(text: str) -> str:
    """Put one backslash before every control string, after those that stand there."""
    return CONTROL.sub(r"\1\\\2", text)


def unescape(body: str) -> str:
    """Take the escaping backslash away again."""
    return CONTROL.sub(lambda m: m[1][1:] + m[2], body)


def quote_role(role: str) -> str:
    """A role on one line."""
    return role.replace("\\", "\\\\").replace("\n", "\\n")


def unquote_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)


def parse(formatted: str) -> list[Turn]:
    """Read turns from formatted text. ValueError if the text does not follow the grammar."""
    turns, at = [], 0
    while at < len(formatted):
        head = HEAD.match(formatted, at)
        if not head:
            raise ValueError(f"no turn starts at {at}")
        end = next((m for m in CONTROL.finditer(formatted, head.end()) if not m[1]), None)
        if not end or end[2] != CLOSE or formatted[end.start() - 1] != "\n" or end.start() == head.end():
            raise ValueError(f"the turn at {at} is not closed")
        stop = end.start() - 1
        turns.append(Turn(unquote_role(head[1]), unescape(formatted[head.end():stop]), head.end(), stop))
        at = end.end() + 1
        if formatted[at - 1:at] != "\n":
            raise ValueError(f"text after the turn at {turns[-1].stop}")
    return turns


def render(role: str, text: str) -> str:
    """A turn as formatted text that reads back as exactly this turn."""
    body = text
    while True:
        formatted = f"{OPEN}{quote_role(role)}:\n{body}\n{CLOSE}\n"
        try:
            if [turn[:2] for turn in parse(formatted)] == [(role, text)]:
                return formatted
        except ValueError:
            pass
        if body != text:
            raise ValueError("the escaped turn does not read back")
        body = escape(text)


def format_turns(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """conv_id, turn, formatted, loss_start, loss_stop: one row per turn, no shuffle.

    The formatted texts of a conversation, in order, are its training text. The
    loss mask of a turn covers the characters [loss_start, loss_stop) of its
    formatted text; it is empty unless the role is ``learn_from``. A null role
    or text counts as empty. Repeated rows are turns of their own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            roles = part["role"].to_pylist()
            made = [render(role, text) for role, text in zip(roles, part["text"].to_pylist())]
            start = [text.index("\n") + 1 for text in made]
            stop = [len(text) - len(CLOSE) - 2 if role == learn_from else at
                    for role, text, at in zip(roles, made, start)]
            yield pa.RecordBatch.from_arrays([part["conv_id"], part["turn"], pa.array(made, pa.string()),
                                              pa.array(start, pa.int64()), pa.array(stop, pa.int64())],
                                             ["conv_id", "turn", "formatted", "loss_start", "loss_stop"])

    rows = turns.select("conv_id", "turn", *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")))
    kind = {name: rows.schema[name].dataType.simpleString() for name in ("conv_id", "turn")}
    return map_batches(rows, run, f"conv_id {kind['conv_id']}, turn {kind['turn']}, formatted string, "
                                  "loss_start long, loss_stop long")


class Reader:
    """Reads one conversation back, turn by turn, and keeps digests only."""

    def __init__(self):
        self.turns = self.loss_chars = self.chars = 0
        self.said, self.learnt = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, start: int, stop: int) -> None:
        for turn in parse(formatted):
            self.turns += 1
            self.said.update(f"{turn.role}\n{turn.text}\n".encode("utf-8", "replace"))
        learnt = unescape(formatted[start:stop])
        self.learnt.update(learnt.encode("utf-8", "replace"))
        self.loss_chars += len(learnt)
        self.chars += len(formatted)

    def row(self) -> tuple:
        return self.turns, self.said.hexdigest(), self.loss_chars, self.learnt.hexdigest(), self.chars


def read_back(formatted: DataFrame) -> DataFrame:
    """Parse formatted turns and digest each conversation.

    Columns: conv_id, n_turns, turns_sha256 (of role, newline, text, newline
    per turn), loss_chars and loss_sha256 (of the unescaped text under the loss
    mask), formatted_chars. Turns with equal numbers are read in the order of
    their formatted text; a null conv_id is one conversation. A conversation
    streams through its task turn by turn, so its length takes no memory.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
            kinds = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names)

        now, reader, kind = None, None, None
        for part in slices(batches, "formatted"):
            kind, done = part["conv_id"].type, []
            for conv, text, start, stop in zip(*(part[c].to_pylist()
                                                 for c in ("conv_id", "formatted", "loss_start", "loss_stop"))):
                if reader and conv != now:
                    done.append((now, *reader.row()))
                    reader = None
                now, reader = conv, reader or Reader()
                reader.add(text, start, stop)
            if done:
                yield batch(done, kind)
        if reader:
            yield batch([(now, *reader.row())], kind)

    kind = formatted.schema["conv_id"].dataType.simpleString()
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return map_batches(ordered, run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                                     "loss_sha256 string, formatted_chars long")
