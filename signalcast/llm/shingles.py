"""Sets of hashed word shingles of many texts at once, in whole arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads each 64-bit value over all 64 bits, one to one."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_lower = np.arange(256, dtype=np.uint64)
_lower[65:91] += np.uint64(32)
BYTE_CODES = mix(_lower + np.uint64(1001))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, in order, and each text's number of words.

    Words are runs of bytes other than ASCII white space; A-Z count as a-z.
    """
    text = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    inside = ~SPACES[text]
    turns = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = turns[::2], turns[1::2]
    lengths = ends - starts
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    first = np.cumsum(lengths) - lengths
    at = np.flatnonzero(inside)
    place = np.arange(len(at)) - np.repeat(first, lengths)
    weights = mix(np.arange(lengths.max(), dtype=np.uint64) + np.uint64(7)) | np.uint64(1)
    hashes = mix(np.add.reduceat(BYTE_CODES[text[at]] * weights[place], first))
    bounds = np.cumsum([len(t) + 1 for t in texts])
    return hashes, np.diff(np.searchsorted(starts, bounds), prepend=0)


def shingle_sets(texts: list[bytes], n: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``n`` words.

    A text with fewer words has one element, its whole sequence; one without words has none.
    """
    words, counts = word_hashes(texts)
    weights = mix(np.arange(n, dtype=np.uint64) + np.uint64(99)) | np.uint64(1)
    runs = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for i in range(n):
        runs += words[i : i + len(runs)] * weights[i]
    runs = mix(runs)
    sets, at = [], 0
    for count in counts.tolist():
        if count >= n:
            sets.append(np.unique(runs[at : at + count - n + 1]))
        else:
            sets.append(mix((words[at : at + count] * weights[:count]).sum(keepdims=True) + np.uint64(count)) if count else words[:0])
        at += count
    return sets


def chunks(batch: pa.RecordBatch, column: str) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """The batch in parts of about a megabyte of text, each with its texts; null is empty."""
    texts = [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= CHUNK_BYTES or i == len(texts) - 1:
            yield batch.slice(start, i + 1 - start), texts[start : i + 1]
            start, size = i + 1, 0
