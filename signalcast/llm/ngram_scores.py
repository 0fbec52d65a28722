"""Probability of texts under an interpolated word model of the corpus.

The model mixes the maximum-likelihood estimates of word runs up to ``order`` words with an equal share for every word.  How
much each estimate counts depends on how often its context was seen; these weights are learned by
expectation-maximisation on a tenth of the training texts whose own counts are left out for it.

Counts of all runs would fit no single machine, so they never meet in one place.  Texts are packed
by a few megabytes.  Each pack sends its distinct runs, as hashes, to the partitions that count them, and gets back
their counts in the corpus.  A run that is frequent everywhere is sent once a pack.  Runs are told
apart by 63 bits of hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalcast.llm import spans
from signalcast.llm.batches import bound_batches
from signalcast.llm.shingles import mix
from signalcast.session import Workspace

PACK_BYTES = 8_000_000
RUNS_PER_BUCKET = 4_000_000
SCORED, LEARNT, TUNING = 0, 1, 2  # what a pack's texts are for; tuning texts are learnt from as well
START, END = np.uint64(0x5D1F), np.uint64(0xE4D1)
ONE_WORD = np.uint64(1)  # this bit marks the hash of a run that is a single token
STEPS = 4  # probabilities are tallied in so many steps for each factor of 2
ABSENT = -10_000

PACKED = "pack long, purpose int, bytes long, sizes array<int>, texts binary"
ASKED = "bucket int, pack long, purpose int, runs binary, counts binary"
ANSWERED = "bucket int, pack long, purpose int, counts binary, held binary, tokens long, held_tokens long, vocabulary long"


def _pack(kind: pa.DataType):
    """Joins texts of one purpose into compressed packs with their ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = TaskContext.get().partitionId() << 32
        waiting: dict[int, list] = {}

        def packed(purpose: int) -> pa.RecordBatch:
            ids, texts = zip(*waiting.pop(purpose), strict=True)
            text = b"".join(texts)
            values = [
                [made], [purpose], [len(text)], [[len(t) for t in texts]], [zstandard.compress(text)], [list(ids)]
            ]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int32()), pa.binary(), pa.list_(kind)]
            return pa.RecordBatch.from_arrays(
                [pa.array(v, k) for v, k in zip(values, kinds, strict=True)],
                names=["pack", "purpose", "bytes", "sizes", "texts", "ids"],
            )

        size: dict[int, int] = {}
        for batch in batches:
            for row, text, purpose in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                waiting.setdefault(purpose, []).append((row, text or b""))
                size[purpose] = size.get(purpose, 0) + len(text or b"") + 16
                if size[purpose] >= PACK_BYTES:
                    yield packed(purpose)
                    made, size[purpose] = made + 1, 0
        for purpose in list(waiting):
            yield packed(purpose)
            made += 1

    return run


class Runs:
    """All runs of up to ``order`` tokens in one pack.

    ``distinct`` holds their sorted hashes; ``at[k]`` gives, for every token, the place in it of the run
    of ``k + 1`` tokens that ends there, or -1 where the text is shorter.  Every text is framed by a start and an end;
    ``token`` marks all but the starts.
    """

    def __init__(self, texts: bytes, sizes: np.ndarray, order: int):
        ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        whole = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(texts)])
        words = spans.split(whole, lower=True)
        n_words = np.diff(words.first)
        self.starts = words.first[:-1] + 2 * np.arange(len(sizes))
        self.n_tokens = n_words + 1
        text_of = np.repeat(np.arange(len(sizes)), n_words + 2)
        since = np.arange(len(text_of)) - self.starts[text_of]
        last = np.empty(len(text_of), np.uint64)
        self.token = since > 0
        inside = self.token & (since <= n_words[text_of])
        last[inside] = mix(spans.hashes(words.text, words.starts, words.ends - words.starts))
        last[~inside] = mix(np.where(since[~inside] == 0, START, END))
        runs, found = last, []
        for k in range(order):
            if k:
                runs = mix(np.concatenate([runs[:1], runs[:-1]]) * np.uint64(0x9E3779B97F4A7C15) + last)
            marked = np.where(self.token, runs | ONE_WORD, runs & ~ONE_WORD) if k == 0 else runs & ~ONE_WORD
            found.append(marked[since >= k])
        self.distinct, place = np.unique(np.concatenate(found), return_inverse=True)
        self.at, done = [], 0
        for k, part in enumerate(found):
            at = np.full(len(text_of), -1, np.int64)
            at[since >= k] = place[done : done + len(part)]
            self.at.append(at)
            done += len(part)


def _small(counts: np.ndarray) -> bytes:
    """Counts in one byte each; those from 255 on follow in eight."""
    counts = counts.astype(np.uint64)
    return np.minimum(counts, 255).astype(np.uint8).tobytes() + counts[counts >= 255].tobytes()


def _counts(data: bytes, n: int) -> np.ndarray:
    counts = np.frombuffer(data, np.uint8, n).astype(np.int64)
    counts[counts == 255] = np.frombuffer(data, np.uint64, offset=n).astype(np.int64)
    return counts


def _opened(row: dict, order: int) -> Runs:
    return Runs(zstandard.decompress(row["texts"], max_output_size=max(1, row["bytes"])), np.array(row["sizes"], np.int64), order)


def _ask(order: int, buckets: int):
    """One row for each bucket of hashes: the pack's runs in it, seven bytes each, with their counts in the pack."""
    shift = np.uint64(64 - (buckets.bit_length() - 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                runs = _opened(row, order)
                places = np.concatenate([a[a >= 0] for a in runs.at])
                counts = np.bincount(places, minlength=len(runs.distinct))
                low = runs.distinct.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :7]
                firsts = np.flatnonzero(np.diff((runs.distinct >> shift).astype(np.int64), prepend=-1))
                cuts = [*firsts.tolist(), len(counts)]
                made = [(low[a:b].tobytes(), _small(counts[a:b])) for a, b in zip(cuts, cuts[1:], strict=False)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array((runs.distinct[firsts] >> shift).astype(np.int32)),
                        pa.array([row["pack"]] * len(made), pa.int64()),
                        pa.array([row["purpose"]] * len(made), pa.int32()),
                        pa.array([m[0] for m in made], pa.binary()),
                        pa.array([m[1] for m in made], pa.binary()),
                    ],
                    names=["bucket", "pack", "purpose", "runs", "counts"],
                )

    return run


def _answer(asked: pa.Table) -> pa.Table:
    """Corpus counts of every run asked for in one bucket, in the order of each question."""
    rows = asked.to_pylist()
    sizes = [len(r["runs"]) // 7 for r in rows]
    keys = np.zeros((sum(sizes), 8), np.uint8)
    keys[:, :7] = np.frombuffer(b"".join(r["runs"] for r in rows), np.uint8).reshape(-1, 7)
    distinct, place = np.unique(keys.view("<u8").ravel(), return_inverse=True)
    counts = np.concatenate([_counts(r["counts"], n) for r, n in zip(rows, sizes, strict=True)])
    purpose = np.repeat([r["purpose"] for r in rows], sizes)
    learnt = np.bincount(place, np.where(purpose == SCORED, 0, counts), len(distinct)).astype(np.int64)
    held = np.bincount(place, np.where(purpose == TUNING, counts, 0), len(distinct)).astype(np.int64)
    word = (distinct & ONE_WORD) > 0
    cuts = np.cumsum([0, *sizes])
    first = [1] + [0] * (len(rows) - 1)  # the bucket's totals stand in its first row
    return pa.table(
        {
            "bucket": asked["bucket"],
            "pack": asked["pack"],
            "purpose": asked["purpose"],
            "counts": pa.array([_small(learnt[place[a:b]]) for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary()),
            "held": pa.array(
                [_small(held[place[a:b]]) if r["purpose"] == TUNING else None for a, b, r in zip(cuts, cuts[1:], rows, strict=False)],
                pa.binary(),
            ),
            "tokens": pa.array([int(learnt[word].sum()) * f for f in first], pa.int64()),
            "held_tokens": pa.array([int(held[word].sum()) * f for f in first], pa.int64()),
            "vocabulary": pa.array([int((learnt[word] > 0).sum()) * f for f in first], pa.int64()),
        }
    )


def _known(runs: Runs, answers: pa.Table, column: str, buckets: int) -> np.ndarray:
    """The corpus counts of the pack's distinct runs, put together from the answers of all buckets."""
    shift = np.uint64(64 - (buckets.bit_length() - 1))
    sizes = np.bincount((runs.distinct >> shift).astype(np.int64), minlength=buckets)
    rows = sorted(zip(answers["bucket"].to_pylist(), answers[column].to_pylist(), strict=True))
    return np.concatenate([_counts(data, sizes[bucket]) for bucket, data in rows])


def estimates(runs: Runs, counts: np.ndarray, tokens: int) -> tuple[np.ndarray, np.ndarray]:
    """For every token, its probability by runs of 1, 2, ... tokens, and the cell of its weights.

    A cell stands for the length of the longest context that was seen, and for how often it was, by powers of 2.
    """
    chances, cell = [], np.zeros(int(runs.token.sum()), np.int64)
    for k, at in enumerate(runs.at):
        seen = np.where(at >= 0, counts[at], 0)[runs.token]
        if k:
            before = np.concatenate([[-1], runs.at[k - 1][:-1]])
            context = np.where((before >= 0) & (at >= 0), counts[before], 0)[runs.token]
            cell = np.where(context > 0, 64 * k + np.log2(np.maximum(context, 1)).astype(np.int64), cell)
        else:
            context = np.full(len(seen), tokens)
        chances.append(np.where(context > 0, seen / np.maximum(context, 1), 0.0))
    return np.stack(chances), cell


def learn_weights(cells: np.ndarray, chances: np.ndarray, n: np.ndarray, order: int, passes: int = 60) -> np.ndarray:
    """Mixture weights of every cell by expectation-maximisation.

    ``chances`` has one row per estimate, the equal share first; ``n`` says how often a column occurred.  Weights
    that fit all cells together stand for ten more observations in each one, so rare cells stay sensible.
    """

    def fit(own: np.ndarray, prior: np.ndarray, size: int) -> np.ndarray:
        weights = np.tile(prior / prior.sum(), (size, 1))
        for _ in range(passes):
            parts = weights[own].T * chances
            parts *= n / parts.sum(0)
            sums = np.stack([np.bincount(own, p, size) for p in parts], 1) + prior
            weights = sums / sums.sum(1, keepdims=True)
        return weights

    overall = fit(np.zeros_like(cells), np.ones(order + 1), 1)[0]
    return fit(cells, 10 * overall, 64 * order)


def score_texts(df: DataFrame, row_id: str, text: str, learn_from: Column, order: int = 2) -> DataFrame:
    """How likely every whole text is under a model learned from the rows where ``learn_from`` holds.

    Tokens are the words between ASCII white space, A-Z as a-z, and one end per text.  Returns ``row_id``, ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens`` (all training tokens), ``base_score`` (log10 probability by single tokens with one added to every count)
    and ``score`` (log10 probability by the model).  Null and empty texts are their end alone.  Each
    row is scored, repeated ones too; ids may be null; other columns are dropped; an empty table gives an empty result.  A text beyond
    eight megabytes is a pack of its own, so a worker's memory grows with the longest text only.
    """
    spark, work = df.sparkSession, Workspace(df.sparkSession, "ngram-scores")
    bound_batches(spark)
    learnt = F.coalesce(learn_from, F.lit(False))
    tuning = F.pmod(F.xxhash64(F.lit("tuning"), row_id), F.lit(10)) == 0
    purpose = F.when(~learnt, SCORED).when(tuning, TUNING).otherwise(LEARNT)
    own = df.select(F.col(row_id).alias("id"), F.col(text).cast("string").cast("binary").alias("text"), purpose.alias("purpose"))
    kind = own.schema["id"].dataType
    ids = pa.array([], pa.int64()) if own.isEmpty() else own.select("id").limit(1).toArrow()["id"]
    packs = work.table(own.mapInArrow(_pack(ids.type), f"{PACKED}, ids array<{kind.simpleString()}>"), "packs")
    total = packs.agg(F.sum("bytes")).first()[0] or 0
    buckets = 256
    while buckets * RUNS_PER_BUCKET < total * order / 6:
        buckets *= 2
    asked = packs.drop("ids").mapInArrow(_ask(order, buckets), ASKED)
    answers = work.table(asked.groupBy("bucket").applyInArrow(_answer, ANSWERED), "answers")
    sums = answers.agg(F.sum("tokens"), F.sum("held_tokens"), F.sum("vocabulary")).first()
    tokens, held_tokens, vocabulary = (int(s or 0) for s in sums)
    equal_share = 1 / (vocabulary + 1)

    def tally(left: pa.Table, right: pa.Table) -> pa.Table:
        runs = _opened(left.to_pylist()[0], order)
        kept = _known(runs, right, "counts", buckets) - _known(runs, right, "held", buckets)
        chances, cell = estimates(runs, kept, tokens - held_tokens)
        with np.errstate(divide="ignore"):
            steps = np.where(chances > 0, np.round(STEPS * np.log2(chances)), ABSENT).astype(np.int64)
        found, n = np.unique(np.concatenate([cell[None], steps]), axis=1, return_counts=True)
        return pa.table({"cell": found[0], "steps": pa.array(found[1:].T.tolist(), pa.list_(pa.int64())), "n": n})

    def joined(purposes: list[int]) -> tuple[DataFrame, DataFrame]:
        return packs.where(F.col("purpose").isin(purposes)), answers.where(F.col("purpose").isin(purposes)).select("pack", "bucket", "counts", "held")

    texts, counts = joined([TUNING])
    tallied = texts.drop("ids").groupBy("pack").cogroup(counts.groupBy("pack")).applyInArrow(tally, "cell long, steps array<long>, n long")
    found = tallied.groupBy("cell", "steps").agg(F.sum("n").alias("n")).toArrow()
    steps = np.array(found["steps"].to_pylist(), np.float64).reshape(-1, order).T
    chances = np.concatenate([np.full((1, steps.shape[1]), equal_share), np.where(steps == ABSENT, 0, 2 ** (steps / STEPS))])
    weights = learn_weights(found["cell"].to_numpy(), chances, found["n"].to_numpy(), order)

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        runs = _opened(left.drop(["ids"]).to_pylist()[0], order)
        counts = _known(runs, right, "counts", buckets)
        chances, cell = estimates(runs, counts, tokens)
        single = counts[runs.at[0]][runs.token]
        own = weights[cell]
        chance = own[:, 0] * equal_share + (own[:, 1:].T * chances).sum(0)
        first = np.cumsum(runs.n_tokens) - runs.n_tokens
        return pa.table(
            {
                row_id: left["ids"].combine_chunks().flatten(),
                "n_tokens": runs.n_tokens,
                "n_known": np.add.reduceat((single > 0).astype(np.int64), first),
                "base_score": np.add.reduceat(np.log10((single + 1) / (tokens + vocabulary + 1)), first),
                "score": np.add.reduceat(np.log10(chance), first),
            }
        )

    texts, counts = joined([SCORED, LEARNT, TUNING])
    names = "n_tokens long, n_known long, base_score double, score double"
    scored = texts.groupBy("pack").cogroup(counts.groupBy("pack")).applyInArrow(score, f"`{row_id}` {kind.simpleString()}, {names}")
    return work.result(
        scored.select(row_id, "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
    )
