"""Words and word runs of many texts as spans of one byte buffer, hashed and interned in whole arrays."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
PART_BYTES = 2_000_000
SHORT = 32  # spans from this length on are hashed one by one
STEP = 1 << 15  # spans handled at once, so that temporary arrays stay in the processor's cache

P1, P2, P3, P4, P5 = map(
    np.uint64, (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)
)  # the constants of XXH64


class Words(NamedTuple):
    """Word ``i`` is ``text[starts[i]:ends[i]]``; text ``t`` has words ``first[t]`` to ``first[t + 1]``.

    One space stands between neighbouring words, so a run of words is a span as well.
    """

    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def parts(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about two megabytes of text, whole texts each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = np.cumsum(sizes) // PART_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:], strict=False):
        if end > start:
            yield batch.slice(start, end - start)


def split(texts: pa.Array, between: np.ndarray = SPACES, lower: bool = False) -> Words:
    """The words of every text: runs of bytes that ``between`` does not mark.  Null has none."""
    nothing, space = (pa.scalar(x, pa.large_binary()) for x in (b"", b" "))
    ended = pc.binary_join_element_wise(texts.cast(pa.large_binary()).fill_null(b""), nothing, space)
    offsets = np.frombuffer(ended.buffers()[1], np.int64)[ended.offset : ended.offset + len(ended) + 1]
    data = np.frombuffer(ended.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]] if len(ended) else np.zeros(0, np.uint8)
    inside = ~between[data]
    before = np.concatenate([[False], inside[:-1]]) if len(inside) else inside
    begins = np.flatnonzero(inside & ~before)
    kept = inside | before
    text, inside = data[kept], inside[kept]
    text = LOWER[text] if lower else text.copy()
    text[~inside] = 32
    ends = np.flatnonzero(~inside)
    starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
    first = np.searchsorted(begins, offsets - offsets[0])
    return Words(np.concatenate([text, np.zeros(SHORT, np.uint8)]), starts, ends, first)


def _lanes(text: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on, as one number."""
    return np.ndarray(len(text) - 7, "<u8", text.data, strides=(1,))


def _turn(x: np.ndarray, by: int) -> np.ndarray:
    return (x << np.uint64(by)) | (x >> np.uint64(64 - by))


def hashes(text: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """XXH64 of every span, as the xxhash library computes it."""
    lanes, out = _lanes(text), np.empty(len(starts), np.uint64)
    for at in range(0, len(starts), STEP):
        start, size = starts[at : at + STEP], sizes[at : at + STEP]
        h = P5 + size.astype(np.uint64)
        whole, most = size >> 3, min(int(size.max()), SHORT - 1)
        for i in range(most >> 3):
            mixed = _turn(h ^ (_turn(lanes[start + 8 * i] * P2, 31) * P1), 27) * P1 + P4
            h = np.where(whole > i, mixed, h)
        rest = start + 8 * np.minimum(whole, 3)
        left = lanes[rest]
        half = (size & 4) > 0
        h = np.where(half, _turn(h ^ ((left & np.uint64(0xFFFFFFFF)) * P1), 23) * P2 + P3, h)
        left = np.where(half, left >> np.uint64(32), left)
        for i in range(3):
            mixed = _turn(h ^ (((left >> np.uint64(8 * i)) & np.uint64(255)) * P5), 11) * P1
            h = np.where((size & 3) > i, mixed, h)
        h = (h ^ (h >> np.uint64(33))) * P2
        h = (h ^ (h >> np.uint64(29))) * P3
        out[at : at + STEP] = h ^ (h >> np.uint64(32))
    view = memoryview(text)
    for i in np.flatnonzero(sizes >= SHORT).tolist():
        out[i] = xxhash.xxh64_intdigest(view[starts[i] : starts[i] + sizes[i]])
    return out


def equal(text: np.ndarray, a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether the spans of the given sizes from ``a`` and from ``b`` on hold the same bytes."""
    lanes, same = _lanes(text), np.ones(len(a), bool)
    open_at = np.flatnonzero(a != b)
    done = 0
    while len(open_at):
        left = np.minimum(sizes[open_at] - done, 8)
        cut = np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(8) * (8 - left).astype(np.uint64))
        differ = ((lanes[a[open_at] + done] ^ lanes[b[open_at] + done]) & cut) != 0
        same[open_at[differ]] = False
        done += 8
        open_at = open_at[~differ & (sizes[open_at] > done)]
    return same


def intern(text: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An open-addressed table of the distinct spans.

    Returns (slot of every span, span that owns each slot or -1).  Spans share a slot exactly if
    their bytes are equal: hashes choose the first slot to try, bytes decide.
    """
    keys = hashes(text, starts, sizes)
    mask = (1 << max(4, (2 * len(starts)).bit_length())) - 1
    owner = np.full(mask + 1, -1, np.int32)
    slots = (keys & np.uint64(mask)).astype(np.int64)
    waiting = np.arange(len(starts))
    while len(waiting):
        at = slots[waiting]
        free = owner[at] < 0
        owner[at[free]] = waiting[free]  # of several spans, one gets the slot
        other = owner[at]
        same = (keys[waiting] == keys[other]) & (sizes[waiting] == sizes[other])
        some = np.flatnonzero(same)
        same[some] = equal(text, starts[waiting[some]], starts[other[some]], sizes[waiting[some]])
        waiting = waiting[~same]
        slots[waiting] = (slots[waiting] + 1) & mask
    return slots, owner
