"""Documents drawn from a corpus so that they resemble a target text collection.

Word runs are hashed into a fixed number of buckets.  A bucket's gain says how much more often it occurs in the
target than in the corpus, a document's weight is the sum of gains over its runs, and adding Gumbel noise to
the weights before taking the highest draws documents without replacement in proportion to their likeness.

In a task, the distinct runs of a few megabytes of text are interned in an open-addressed table, so that each run's
bucket is computed once; its occurrences reach bucket and gain through their slot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalcast.llm import spans
from signalcast.llm.batches import bound_batches
from signalcast.operators.ranks import with_rank
from signalcast.session import Workspace

BETWEEN = ~np.isin(np.arange(256), [*b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", *range(128, 256)])
LONGEST = 3
WORDS_AT_ONCE = 1 << 17

_crc = np.arange(256, dtype=np.uint32)
for _ in range(8):  # the table of CRC-32
    _crc = (_crc >> np.uint32(1)) ^ (np.uint32(0xEDB88320) * (_crc & np.uint32(1)))


def crc32(text: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """CRC-32 of every span."""
    order = np.argsort(-sizes, kind="stable")
    at, left = starts[order], sizes[order]
    open_spans = len(at) - np.cumsum(np.bincount(left, minlength=1))  # how many are longer than 0, 1, ... bytes
    crc = np.full(len(at), 0xFFFFFFFF, np.uint32)
    for i, n in enumerate(open_spans[:-1].tolist()):
        now = crc[:n]
        crc[:n] = _crc[(now ^ text[at[:n] + i]) & np.uint32(255)] ^ (now >> np.uint32(8))
    out = np.empty_like(crc)
    out[order] = ~crc
    return out


def _features(words: spans.Words, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of up to three words, some words' at a time: (slot of each run, its text, buckets by slot, counts by slot)."""
    text_of = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    for low in range(0, len(words.starts), WORDS_AT_ONCE):
        starts, sizes, texts = [], [], []
        for n in range(LONGEST):
            i = np.arange(low, min(low + WORDS_AT_ONCE, len(words.starts) - n))
            i = i[text_of[i] == text_of[i + n]]
            starts.append(words.starts[i])
            sizes.append(words.ends[i + n] - words.starts[i])
            texts.append(text_of[i])
        start, size = np.concatenate(starts), np.concatenate(sizes)
        slots, owner = spans.intern(words.text, start, size)
        used = np.flatnonzero(owner >= 0)
        bucket = np.zeros(len(owner), np.int64)
        bucket[used] = crc32(words.text, start[owner[used]], size[owner[used]]) % np.uint32(buckets)
        yield slots, np.concatenate(texts), bucket, np.bincount(slots, minlength=len(owner))


def bucket_counts(df: DataFrame, text: str, buckets: int) -> np.ndarray:
    """How many word runs of all texts fall into each bucket.  One number a bucket reaches the driver."""
    bound_batches(df.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in spans.parts(batch, 0):
                for _, _, bucket, counts in _features(spans.split(part.column(0), BETWEEN, lower=True), buckets):
                    np.add.at(total, bucket, counts)
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(buckets), "n": total})

    counted = df.select(F.col(text).cast("string")).mapInArrow(count, "bucket long, n long")
    total = np.zeros(buckets, np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the corpus, rounded down."""
    s, t, b = corpus.astype(np.float64), target.astype(np.float64), len(corpus)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + b) / ((s + 1) * (t.sum() + b)))).astype(np.int64)


def weigh(df: DataFrame, row_id: str, text: str, gains: np.ndarray) -> DataFrame:
    """(``row_id``, ``n_words``, ``n_features``, ``weight``) for every row: the gains of all word runs of its whole text."""
    bound_batches(df.sparkSession)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in spans.parts(batch, 1):
                words = spans.split(part.column(1), BETWEEN, lower=True)
                n, weight = np.zeros(part.num_rows, np.int64), np.zeros(part.num_rows, np.int64)
                for slots, texts, bucket, _ in _features(words, len(gains)):
                    n += np.bincount(texts, minlength=len(n))
                    # Gains are whole numbers far below 2^53, so the sums in doubles are exact.
                    weight += np.bincount(texts, gains[bucket][slots], len(n)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.diff(words.first)), pa.array(n), pa.array(weight)], names=names
                )

    names = [row_id, "n_words", "n_features", "weight"]
    own = df.select(row_id, F.col(text).cast("string").alias("__text"))
    kind = own.select(row_id, *(F.lit(0).cast("long").alias(n) for n in names[1:])).schema
    return own.mapInArrow(score, kind)


def noise(row_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variate that seed and id decide, rounded down."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), row_id.cast("string")), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def resample(
    df: DataFrame, target: DataFrame, row_id: str, text: str, *,
    target_text: str = "text", per_cent: int = 5, least_words: int = 20, buckets: int = 10_000, seed: int = 42,
) -> DataFrame:
    """Adds up what makes each document likely in the target, and draws ``per_cent`` of the documents.

    Returns ``row_id``, ``n_features``, ``weight``, ``score`` and ``rank`` for every row; ``rank`` is 1, 2, ... for
    drawn documents and null for others.  Only documents of at least ``least_words`` words are drawn and counted.
    Ties go to the smaller id.  Null and empty texts have no features and weight 0; a null id has a null score and is drawn last; repeated rows
    count and are drawn separately; other columns are dropped; an empty table gives an empty result.
    """
    work = Workspace(df.sparkSession, "resample")
    gains = bucket_gains(bucket_counts(df, text, buckets), bucket_counts(target, target_text, buckets))
    weighed = weigh(df, row_id, text, gains).withColumn("score", F.col("weight") + noise(F.col(row_id), seed))
    weighed = work.table(weighed.withColumn("__long", F.col("n_words") >= least_words), "weighed")
    n_drawn = per_cent * weighed.where("__long").count() // 100
    ranked = with_rank(weighed, [F.desc("__long"), F.desc("score"), row_id], work, name="__rank")
    rank = F.when(F.col("__rank") < n_drawn, F.col("__rank") + 1).cast("long").alias("rank")
    return work.result(ranked.select(row_id, "n_features", "weight", "score", rank))
