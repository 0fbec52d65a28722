"""SentencePiece BPE encoding and decoding with a table of last pieces.

For every prefix of a word, exactly one piece can end its encoding: the one that ends there and
does not merge with the piece that ends the prefix before it.  An automaton over the vocabulary finds
the pieces that end at each character, a memorised test of pairs picks the right one, and the ids are
read off backwards.  The time is linear in the word's length.

Pieces never span a space in the models that this accepts, so words are encoded apart from each other,
and frequent words come from a bounded memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalcast.llm.batches import bound_batches

SPACE = "▁"
# What one Python worker remembers during a task: about 200 MB.
MOST_WORDS = 350_000
MOST_PAIRS = 1_000_000
SLICE_BYTES = 4_000_000


class PieceTable:
    """Encoder and decoder of one model.

    Accepts BPE models with byte fallback, identity normalisation and no user-defined pieces, in which
    a space mark stands only at a piece's start or in pieces of space marks alone, and the latter merge
    last.  Others raise ValueError.
    """

    def __init__(self, model: bytes):
        lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.text: list[bytes] = []
        self.rank: dict[str, float] = {}
        self.id: dict[str, int] = {}
        self.byte = [0] * 256
        for i in range(lib.get_piece_size()):
            piece = lib.id_to_piece(i)
            if lib.is_byte(i):
                self.byte[int(piece[3:5], 16)] = i
                self.text.append(bytes([int(piece[3:5], 16)]))
            elif lib.is_control(i) or lib.is_unknown(i):
                self.text.append(b"" if lib.is_control(i) else " ⁇ ".encode())
            else:
                self.text.append(piece.replace(SPACE, " ").encode())
                self.rank[piece], self.id[piece] = -lib.get_score(i), i
        runs = {p for p in self.rank if len(p) > 1 and not p.strip(SPACE)}
        words = self.rank.keys() - runs
        if not all(self.byte) or any(SPACE in p[1:] for p in words) or any(c not in self.id for p in words for c in p):
            raise ValueError("the model's pieces span spaces, or it lacks bytes or characters")
        if runs and min(self.rank[p] for p in runs) < max(self.rank[p] for p in words):
            raise ValueError("the model merges spaces before words")
        probe = "a  bé　ｆ \n"
        if lib.encode("") or lib.decode(lib.encode(probe)) != probe:
            raise ValueError("the model changes texts before it encodes them")
        self.leading = {i for p, i in self.id.items() if p[0] == SPACE}
        self.longest_run = max(map(len, runs), default=1)
        self.size = [0] * len(self.text)
        self.piece = [""] * len(self.text)
        self.ends = ahocorasick.Automaton()
        for p in words:
            if len(p) == 1 or self.merge(p) == [p]:
                self.size[self.id[p]], self.piece[self.id[p]] = len(p), p
                self.ends.add_word(p, (self.id[p], len(p)))
        self.ends.make_automaton()
        self.space = self.id[SPACE]
        self.raw = [np.int32(i).tobytes() for i in range(len(self.text))]
        self.forget()

    def forget(self) -> None:
        """Empties the memory of words and pairs."""
        self.pairs: dict[int, bool] = {}
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def merge(self, text: str) -> list[str]:
        """Merges neighbours by rank, leftmost first among equals.  For short texts: it tests pairs."""
        parts, rank = list(text), self.rank
        while len(parts) > 1:
            found = [rank.get(a + b, np.inf) for a, b in zip(parts, parts[1:], strict=False)]
            best = min(found)
            if best == np.inf:
                break
            i = found.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _apart(self, left: int, right: int) -> bool:
        """Whether the two pieces stay apart when they stand side by side."""
        if len(self.pairs) >= MOST_PAIRS:
            self.pairs.clear()
        pair = [self.piece[left], self.piece[right]]
        known = self.pairs[left << 32 | right] = self.merge("".join(pair)) == pair
        return known

    def word(self, word: str) -> bytes:
        """Ids of a text in which a space mark stands only at the start, as 32-bit integers."""
        last, pairs = [0] * len(word), self.pairs
        for end, (piece, size) in self.ends.iter(word):
            if last[end]:
                continue
            before = last[end - size] if end >= size else 0  # 0: nothing, or a character outside the vocabulary
            apart = pairs.get(before << 32 | piece) if before else True
            if apart or apart is None and self._apart(before, piece):
                last[end] = piece
        ids, end = [], len(word) - 1
        while end >= 0:
            if piece := last[end]:
                ids.append(self.raw[piece])
                end -= self.size[piece]
            else:
                ids.extend(self.raw[self.byte[b]] for b in reversed(word[end].encode()))
                end -= 1
        ids.reverse()
        return b"".join(ids)

    def _spaces(self, n: int) -> list[int]:
        """Ids of ``n`` spaces that no word has taken."""
        whole = max(0, n // self.longest_run - 1)
        rest = self.merge(SPACE * (n - whole * self.longest_run)) if n else []
        return [self.id[SPACE * self.longest_run]] * whole + [self.id[p] for p in rest]

    def _known(self, word: str) -> bytes:
        """The word's ids.  Of remembered words, those not met again for long are forgotten."""
        ids = self.words.get(word) or self.older.get(word) or self.word(SPACE + word)
        if len(word) <= 64:
            if len(self.words) >= MOST_WORDS:
                self.words, self.older = {}, self.words
            self.words[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids as 32-bit integers."""
        if not text:
            return b""
        words = text.replace(SPACE, " ").split(" ")
        if "" not in words:
            found = list(map(self.words.get, words))
            if None in found:
                found = [ids if ids is not None else self._known(w) for w, ids in zip(words, found, strict=True)]
            return b"".join(found)
        parts, spaces = [], 0
        alone = np.int32(self.space).tobytes()
        for word in words:
            if not word:
                spaces += 1
                continue
            ids = self._known(word)
            if spaces:
                if ids.startswith(alone):
                    spaces, ids = spaces + 1, ids[4:]
                parts.append(np.array(self._spaces(spaces), np.int32).tobytes())
                spaces = 0
            parts.append(ids)
        return b"".join([*parts, np.array(self._spaces(spaces), np.int32).tobytes()])

    def decode(self, ids: list[int]) -> str:
        """The text of the ids, without the space that stands before every text's first word."""
        text = b"".join(map(self.text.__getitem__, ids))
        if next((i for i in ids if self.text[i]), 0) in self.leading:
            text = text[1:]
        try:
            return text.decode()
        except UnicodeDecodeError:  # one mark for each byte that is no part of a character
            return "".join(_characters(text))


def _characters(text: bytes) -> Iterator[str]:
    while text:
        try:
            yield text.decode()
            return
        except UnicodeDecodeError as e:
            yield text[: e.start].decode() + "�"
            text = text[e.start + 1 :]


_tables: dict[str, PieceTable] = {}


def table_of(model: bytes) -> PieceTable:
    """The model's table, built once in each Python process."""
    key = hashlib.sha256(model).hexdigest()
    if key not in _tables:
        _tables[key] = PieceTable(model)
    return _tables[key]


def forget_words() -> None:
    """Empties the memory of this Python process's tables."""
    for table in _tables.values():
        table.forget()


def _slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """The batch in parts of a few megabytes, so that results do not pile up in memory."""
    rows = max(1, int(batch.num_rows * SLICE_BYTES / max(1, batch.column(column).nbytes)))
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def _with(df: DataFrame, value: Column, name: str, kind: pa.DataType, sql: str, keep: list[str] | None, make) -> DataFrame:
    bound_batches(df.sparkSession)
    own = df.drop(name) if keep is None else df.select(keep)
    given = df.select(*own.columns, value.alias("__value"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            for batch in batches:
                for part in _slices(batch, batch.num_columns - 1):
                    columns = [*part.columns[:-1], make(part.column(part.num_columns - 1)).cast(kind)]
                    yield pa.RecordBatch.from_arrays(columns, names=[*part.schema.names[:-1], name])
        finally:  # Spark keeps Python workers for later tasks, which need the memory for other work.
            forget_words()

    return given.mapInArrow(run, own.select("*", F.lit(None).cast(sql).alias(name)).schema)


def encode(df: DataFrame, text: str, model: bytes, name: str = "ids", keep: list[str] | None = None) -> DataFrame:
    """Adds the ids of every whole text as the array ``name``; null is encoded like an empty text.

    No begin or end marks and no sampling.  The model (under a few megabytes) is sent to the
    tasks with the code, so executors need not see its file.  Rows keep their other columns, or those
    in ``keep`` only; a column called ``name`` is replaced.
    """

    def ids(texts: pa.Array) -> pa.Array:
        table = table_of(model)
        made = [table.encode(t or "") for t in texts.to_pylist()]
        ends = np.cumsum([0, *(len(m) // 4 for m in made)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(made), np.int32)))

    return _with(df, F.col(text).cast("string"), name, pa.list_(pa.int32()), "array<int>", keep, ids)


def decode(df: DataFrame, ids: str, model: bytes, name: str = "decoded", keep: list[str] | None = None) -> DataFrame:
    """Adds the text of every array of ids as ``name``; null and empty arrays give an empty text."""

    def texts(arrays: pa.Array) -> pa.Array:
        table = table_of(model)
        return pa.array([table.decode(row or []) for row in arrays.to_pylist()], pa.string())

    return _with(df, F.col(ids), name, pa.string(), "string", keep, texts)
