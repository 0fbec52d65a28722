"""Chat formatting whose output can always be read back.

A conversation's text is the texts of its turns, one after the other:

    ### role: text</turn>

Each turn is written, parsed again and compared with its source.  Where the text holds something
that the parser takes for a marker, it is escaped with backslashes and written again, until the
parser recovers the same role and text.  Most turns need no escapes at all.

In texts, a backslash inside the mark breaks it up: ``<\\/turn>``, and ``#\\## `` where a line starts.  So a tokenizer that knows
the marks meets them only where turns really start and end.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, MIDDLE, END = "### ", ": ", "</turn>"
_MARK = re.compile(r"<(?=\\*/turn>)|^#(?=\\*## )", re.MULTILINE)  # the start of a mark, broken up or not
_BROKEN = re.compile(r"(<)\\(?=\\*/turn>)|(^#)\\(?=\\*## )", re.MULTILINE)
_TURN_INSIDE = re.compile("^" + START, re.MULTILINE)


class FormatError(ValueError):
    """The text is not a sequence of formatted turns."""


def _field(text: str, at: int, end: str) -> tuple[str, int] | None:
    """The field from ``at`` to the first unescaped ``end``, unescaped, and the position after it.

    A backslash before another backslash or before ``end`` is an escape; any other is itself.
    None if the field does not end.
    """
    parts = []
    for m in re.compile(r"\\(\\|" + re.escape(end) + ")|" + re.escape(end)).finditer(text, at):
        parts.append(text[at : m.start()])
        at = m.end()
        if m[1] is None:
            return "".join(parts), at
        parts.append(m[1])
    return None


def break_marks(text: str) -> str:
    """``text`` with one more backslash in everything that is a mark or a broken one."""
    return _MARK.sub(lambda m: m[0] + "\\", text)


def mend_marks(text: str) -> str:
    """The inverse of :func:`break_marks`."""
    return _BROKEN.sub(lambda m: m[1] or m[2], text)


def _body(text: str, at: int) -> tuple[str, int] | None:
    """The text from ``at`` to the turn's end, and the position after it.  None if the turn does not end."""
    end = text.find(END, at)
    after = end + len(END)
    if end < 0 or after == len(text):
        return None
    if text[after] != "\n" or _TURN_INSIDE.search(text[at:end]):
        raise FormatError(f"a mark stands inside the turn that ends at character {end}")
    return mend_marks(text[at:end]), after + 1


def parse_turns(text: str) -> tuple[list[tuple[str, str]], str]:
    """The complete turns at the start of ``text`` as (role, text), and what is left after them."""
    turns, at = [], 0
    while text.startswith(START, at):
        role = _field(text, at + len(START), MIDDLE)
        body = role and _body(text, role[1])
        if not body:
            break
        turns.append((role[0], body[0]))
        at = body[1]
    rest = text[at:]
    if rest and not rest.startswith(START) and not START.startswith(rest):
        raise FormatError(f"no turn starts at character {at}")
    return turns, rest


def _escapes(text: str, end: str) -> Iterator[str]:
    yield text
    yield text.replace(end, "\\" + end)
    yield text.replace("\\", "\\\\").replace(end, "\\" + end)


def _recovers(written: str, turn: tuple[str, str]) -> bool:
    try:
        return parse_turns(written) == ([turn], "")
    except FormatError:
        return False


def format_turn(role: str | None, text: str | None) -> tuple[str, int, int]:
    """The formatted turn, and where its text starts and ends in it.  Null is written as empty."""
    role, text = role or "", text or ""
    for name in _escapes(role, MIDDLE):
        for body in (text, break_marks(text)):
            start = len(START) + len(name) + len(MIDDLE)
            written = f"{START}{name}{MIDDLE}{body}{END}\n"
            if _recovers(written, (role, text)):
                return written, start, start + len(body)
    raise FormatError("a turn cannot be read back")  # not reachable: full escaping is reversible


PIECE = "formatted string, loss_start int, loss_end int"


def format_conversations(df: DataFrame, loss_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per row of ``df`` (``conv_id``, ``turn``, ``role``, ``text``), with its formatted text.

    ``loss_start`` and ``loss_end`` mark, in code points of ``formatted``, the text that a model is
    trained to produce; they are null for turns of other roles.  A conversation's formatted text is
    ``formatted`` of its turns in order of turn, then role, then text.  Keeping turns apart lets a
    conversation of any length spread over all tasks.  Null roles and texts are written as empty,
    repeated rows are repeated turns, an empty table gives an empty result, and other columns are
    dropped.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roles, texts = batch.column("role").to_pylist(), batch.column("text").to_pylist()
            made = [format_turn(r, t) for r, t in zip(roles, texts, strict=True)]
            learnt = [r in loss_roles for r in roles]
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns,
                    pa.array([m[0] for m in made], pa.string()),
                    pa.array([m[1] if x else None for m, x in zip(made, learnt, strict=True)], pa.int32()),
                    pa.array([m[2] if x else None for m, x in zip(made, learnt, strict=True)], pa.int32()),
                ],
                names=[*batch.schema.names, "formatted", "loss_start", "loss_end"],
            )

    own = df.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), F.col("text").cast("string")
    )
    return own.mapInArrow(write, f"conv_id long, turn long, role string, text string, {PIECE}")


class _Reader:
    """Reads one conversation's formatted text as it arrives and sums up what it recovers."""

    def __init__(self) -> None:
        self.rest, self.n_turns, self.formatted_chars, self.loss_chars = "", 0, 0, 0
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()

    def feed(self, formatted: str, start: int | None, end: int | None) -> None:
        turns, self.rest = parse_turns(self.rest + formatted)
        self.formatted_chars += len(formatted)
        self.n_turns += len(turns)
        for role, text in turns:
            self.turns.update(f"{role}\n{text}\n".encode())
        if start is not None:
            learnt = mend_marks(formatted[start:end])
            self.loss_chars += len(learnt)
            self.loss.update(learnt.encode())

    def row(self, conv_id: int | None) -> tuple:
        if self.rest:
            raise FormatError(f"conversation {conv_id} ends inside a turn")
        return conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.formatted_chars


READ_BACK = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)


def read_back(formatted: DataFrame) -> DataFrame:
    """What a parser recovers from each conversation's formatted text.

    ``turns_sha256`` covers role, newline, text and newline of every turn, ``loss_sha256`` the
    unescaped text under the loss marks.  A digest needs its text in order, so one task reads a whole
    conversation, but turn by turn: memory does not grow with the conversation.
    """
    names = [part.split()[0] for part in READ_BACK.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_id, reader = None, None
        for batch in batches:
            done = []
            for conv_id, *piece in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if reader is None or conv_id != open_id:
                    if reader:
                        done.append(reader.row(open_id))
                    open_id, reader = conv_id, _Reader()
                reader.feed(*piece)
            yield _rows(done)
        if reader:
            yield _rows([reader.row(open_id)])

    def _rows(done: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays(
            [pa.array([row[i] for row in done], kind) for i, kind in enumerate(kinds)], names=names
        )

    in_order = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return in_order.select("conv_id", "formatted", "loss_start", "loss_end").mapInArrow(read, READ_BACK)
