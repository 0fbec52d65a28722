"""Stretches of text that repeat the same few words over and over, found and collapsed.

A run is a maximal stretch of words with a smallest period.  A run that holds its period several times must cross a grid
point of that period, so for every period only the points of a grid that is as coarse are tried: a harmonic
sum, near linear in the text.  Most points fail on a few words.  From the others, the run is as long as
the text ahead and behind equals itself one period further.  Such common extensions take constant time: the suffixes at the positions of
a difference cover are sorted, any two positions meet that cover after the same few words, and a table of range
minima over neighbouring sorted suffixes gives the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalcast.llm import spans
from signalcast.llm.batches import bound_batches

CYCLE = 7
COVER = (0, 1, 3)  # every difference modulo 7 lies between two of these
POINTS = 1 << 21  # grid points tried at once

_in_cover = np.isin(np.arange(3 * CYCLE) % CYCLE, COVER)
_i, _j, _d = np.ogrid[:CYCLE, :CYCLE, :CYCLE]
TO_COVER = np.argmax(_in_cover[_i + _d] & _in_cover[_j + _d], axis=2)  # words until both positions lie in the cover


class Extensions:
    """Lengths of the common text from any two positions of ``words`` on."""

    def __init__(self, words: np.ndarray):
        # Numbers that occur nowhere else end every comparison.
        self.words = np.concatenate([words, words.max(initial=0) + 1 + np.arange(2 * CYCLE)])
        at = np.flatnonzero(_in_cover[np.arange(len(words) + CYCLE) % CYCLE])
        self.place = np.zeros(len(self.words), np.int64)
        self.place[at] = np.arange(len(at))
        blocks = np.stack([self.words[at + i] for i in range(CYCLE)])
        order = np.lexsort(blocks[::-1])
        new = (np.diff(blocks[:, order], axis=1) != 0).any(0)
        rank = np.empty(len(at), np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(new)])
        levels, reach = [rank], CYCLE
        while levels[-1].max() < len(at) - 1:  # until the suffixes differ, twice the words each time
            further = self._ranks(levels[-1], at + reach)
            rank = np.unique(levels[-1] * (len(at) + 1) + further + 1, return_inverse=True)[1]
            levels.append(rank)
            reach *= 2
        self.rank = levels[-1]
        order = np.empty(len(at), np.int64)
        order[self.rank] = np.arange(len(at))
        a, b = at[order[:-1]], at[order[1:]]
        common = np.zeros(len(a), np.int64)
        for rank in reversed(levels[:-1] if len(levels) > 1 else levels):
            reach //= 2
            x, y = self._ranks(rank, a + common), self._ranks(rank, b + common)
            common += np.where((x == y) & (x >= 0), max(reach, CYCLE), 0)
        common += self._near(a + common, b + common, np.full(len(a), CYCLE))
        self.least = [common]
        while 2 << (len(self.least) - 1) <= len(common):
            half, last = 1 << (len(self.least) - 1), self.least[-1]
            self.least.append(np.minimum(last[:-half], last[half:]))

    def _ranks(self, rank: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Ranks at positions of the cover; -1 behind the end."""
        inside = at < len(self.words) - CYCLE
        return np.where(inside, rank[self.place[np.where(inside, at, 0)]], -1)

    def _near(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from ``a`` and ``b`` on, up to ``most`` (at most a cycle)."""
        equal, going = np.zeros(len(a), np.int64), np.ones(len(a), bool)
        last = len(self.words) - 1
        for i in range(int(most.max(initial=0))):
            going &= (i < most) & (self.words[np.minimum(a + i, last)] == self.words[np.minimum(b + i, last)])
            equal += going
        return equal

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        near = TO_COVER[a % CYCLE, b % CYCLE]
        equal = self._near(a, b, near)
        far = np.flatnonzero(equal == near)
        x, y = (self.rank[self.place[p[far] + near[far]]] for p in (a, b))
        low, width = np.minimum(x, y), np.abs(x - y)
        level = np.frexp(width.astype(np.float64))[1] - 1
        for k in np.unique(level).tolist():
            some = np.flatnonzero(level == k)
            least, first = self.least[k], low[some]
            equal[far[some]] += np.minimum(least[first], least[first + width[some] - (1 << k)])
        return equal


def _grid(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray, times: int) -> tuple[np.ndarray, np.ndarray]:
    """Grid points and periods at which a run may lie: the words there equal those one period further."""
    periods = sizes // times
    text = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    step = (times - 2) * period
    points = (sizes[text] - 2 * period) // step + 1
    part, found = np.cumsum(points) // POINTS, []
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(text)]
    for low, high in zip(cuts, cuts[1:], strict=False):
        n = points[low:high]
        one = np.repeat(np.arange(low, high), n)
        at = starts[text[one]] + (np.arange(len(one)) - np.repeat(np.cumsum(n) - n, n)) * step[one]
        q = period[one]
        for of in (lambda q: 0, lambda q: q - 1, lambda q: q // 2):
            same = words[at + of(q)] == words[at + of(q) + q]
            at, q = at[same], q[same]
        found.append((at, q))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (starts[:0], starts[:0])


def find_runs(words: np.ndarray, first: np.ndarray, least: int = 6, times: int = 4) -> np.ndarray:
    """All runs of at least ``least`` words and ``times`` periods: rows of (text, start, length, period).

    ``words`` numbers the words of all texts, equal words alike; text ``t`` has those from ``first[t]`` to ``first[t + 1]``.
    """
    sizes = np.diff(first)
    at, _ = _grid(words, first[:-1], sizes, times)
    some = np.unique(np.searchsorted(first, at, "right") - 1)  # texts that may hold runs
    if not len(some):
        return np.zeros((0, 4), np.int64)
    # These texts again, each behind a number of its own.
    size = sizes[some]
    starts = np.cumsum(size + 1) - size
    joined = np.empty(int(size.sum() + len(size)), np.int64)
    joined[starts - 1] = words.max() + 1 + np.arange(len(some))
    inside = np.ones(len(joined), bool)
    inside[starts - 1] = False
    joined[inside] = words[np.repeat(first[some] - np.cumsum(size) + size, size) + np.arange(size.sum())]
    at, period = _grid(joined, starts, size, times)
    last = len(joined) - 1
    ahead = Extensions(joined)(at, at + period)
    behind = Extensions(joined[::-1])(last - (at - 1), last - (at + period - 1))
    start, length = at - behind, period + ahead + behind
    long = length >= np.maximum(least, times * period)
    text = np.searchsorted(starts, start[long], "right") - 1
    found = np.stack([some[text], start[long] - starts[text], length[long], period[long]], 1)
    found = np.unique(found, axis=0)
    new = np.ones(len(found), bool)  # of equal stretches, the smallest period counts
    new[1:] = (found[1:, :3] != found[:-1, :3]).any(1)
    found = found[new]
    return found[np.lexsort([found[:, 3], found[:, 1], found[:, 0]])]


def _collapse(words: spans.Words, runs: np.ndarray) -> pa.Array:
    """Every text without the repetitions: of each run, the first period stays.  One space joins words."""
    change = np.zeros(len(words.starts) + 1, np.int64)
    begin = words.first[runs[:, 0]] + runs[:, 1]
    np.add.at(change, begin + runs[:, 3], 1)
    np.add.at(change, begin + runs[:, 2], -1)
    kept = np.cumsum(change[:-1]) == 0
    sizes = words.ends - words.starts + 1
    stays = np.repeat(kept, sizes)
    counts = np.diff(words.first)
    last = np.maximum.accumulate(np.where(kept, np.arange(len(kept)), 0))[words.first[1:][counts > 0] - 1]
    stays[words.ends[last]] = False
    length = np.concatenate([[0], np.cumsum(stays)])
    ends = length[np.concatenate([[0], words.ends + 1])[words.first]]
    text = words.text[: len(stays)][stays]
    return pa.LargeStringArray.from_buffers(len(counts), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(text)).cast(pa.string())


RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def collapse_repeats(df: DataFrame, text: str, least: int = 6, times: int = 4) -> DataFrame:
    """Adds ``runs`` and ``collapsed`` to every row.

    ``runs`` lists (start, length, period), in words from 0, of all runs in the whole text with at least ``least`` words and
    ``times`` periods, by start, then period.  ``collapsed`` is the text with each run cut to its first period and
    words joined by single spaces.  Words lie between ASCII white space and are compared as written.  Null and empty texts have no
    runs and an empty ``collapsed``; repeated rows are repeated; existing columns with these names are replaced; an
    empty table gives an empty result.
    """
    if times < 3:
        raise ValueError("times must be at least 3")
    bound_batches(df.sparkSession)
    own = df.drop("runs", "collapsed")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in spans.parts(batch, batch.num_columns - 1):
                words = spans.split(part.column(part.num_columns - 1))
                numbers, _ = spans.intern(words.text, words.starts, words.ends - words.starts)
                runs = find_runs(numbers, words.first, least, times)
                ends = np.searchsorted(runs[:, 0], np.arange(part.num_rows + 1)).astype(np.int32)
                listed = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in (1, 2, 3)], fields=list(RUN))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.ListArray.from_arrays(pa.array(ends), listed), _collapse(words, runs)],
                    names=[*part.schema.names[:-1], "runs", "collapsed"],
                )

    added = {"runs": F.lit(None).cast("array<struct<start:long,length:long,period:long>>"), "collapsed": F.lit(None).cast("string")}
    given = own.select("*", F.col(text).cast("string").alias("__text"))
    return given.mapInArrow(run, own.withColumns(added).schema)
