"""Repeated stretches, word models and resampling against plain versions.

All texts in this file are made up for the test.
"""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from signalcast.llm import ngram_scores, repeats, resampling, spans

DOCS = "doc_id long, text string"
SPLIT = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def odd_texts(seed, n):
    draw = random.Random(seed)
    parts = ["a", "é", " ", "\n", "B", "0123456789abcdef", "zz", ",", "\x0b", "\x00", "The cat ", "the  "]
    return ["".join(draw.choices(parts, k=draw.randint(0, 60))) for _ in range(n)] + [None, "", "  \t", "x" * 3000]


def test_spans_equal_regex_and_library():
    texts = odd_texts(1, 300)
    words = spans.split(pa.array(texts))
    data = words.text.tobytes()
    got = [[data[s:e].decode() for s, e in zip(words.starts[a:b], words.ends[a:b], strict=True)] for a, b in zip(words.first, words.first[1:], strict=False)]
    assert got == [SPLIT.findall(t or "") for t in texts]
    for k in (1, 3):
        starts, ends = words.starts[: len(words.starts) - k + 1], words.ends[k - 1 :]
        pieces = [data[a:b] for a, b in zip(starts, ends, strict=True)]
        assert spans.hashes(words.text, starts, ends - starts).tolist() == [xxhash.xxh64_intdigest(p) for p in pieces]
        assert resampling.crc32(words.text, starts, ends - starts).tolist() == [zlib.crc32(p) for p in pieces]
        slots, owner = spans.intern(words.text, starts, ends - starts)
        assert len(set(zip(pieces, slots.tolist(), strict=True))) == len(set(pieces)) == len(set(slots.tolist())) == (owner >= 0).sum()


def plain_runs(words, least=6, times=4):
    found = {}
    for q in range(1, len(words) // times + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i - start + q >= max(least, times * q):
                found.setdefault((start, i - start + q), q)
            i += i == start
    return sorted((s, n, q) for (s, n), q in found.items())


def test_runs_equal_brute_force():
    draw = random.Random(2)

    def text():
        made = []
        while len(made) < draw.randint(0, 90):
            period = [draw.randint(0, draw.choice([1, 3, 9])) for _ in range(draw.randint(1, 7))]
            made += (period * 9)[: draw.randint(1, 40)]
        return made

    for times in [4] * 150 + [3] * 50:
        texts = [text() for _ in range(draw.randint(0, 12))]
        found = [[] for _ in texts]
        words = np.array([w for t in texts for w in t], np.int64)
        for t, *run in repeats.find_runs(words, np.cumsum([0, *map(len, texts)]), times=times).tolist():
            found[t].append(tuple(run))
        assert found == [plain_runs(t, times=times) for t in texts]


def test_repeats_collapse(spark):
    rows = [(1, "go " * 9 + "on"), (2, None), (3, ""), (4, " a b  a b\na b a b c"), (4, " a b  a b\na b a b c"), (5, "No no no no no no")]
    df = spark.createDataFrame(rows, DOCS).withColumn("runs", F.lit("old"))
    got = sorted((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in repeats.collapse_repeats(df, "text").collect())
    four = (4, [(0, 8, 2)], "a b c")
    assert got == [(1, [(0, 9, 1)], "go on"), (2, [], ""), (3, [], ""), four, four, (5, [], "No no no no no no")]
    assert repeats.collapse_repeats(df.limit(0), "text").count() == 0


@pytest.fixture
def small_packs(monkeypatch):
    monkeypatch.setattr(ngram_scores, "PACK_BYTES", 4000)


def test_single_word_scores_are_exact(spark, small_packs):
    texts = odd_texts(3, 400)
    df = spark.createDataFrame(list(enumerate(texts)), DOCS).withColumn("pack", F.lit(1))
    got = {r.doc_id: r for r in ngram_scores.score_texts(df, "doc_id", "text", F.col("doc_id") % 3 != 0).collect()}
    words = {i: [*SPLIT.findall(lower(t)), "\n"] for i, t in enumerate(texts)}
    seen = Counter(w for i, t in words.items() if i % 3 for w in t)
    for i, t in words.items():
        base = sum(math.log10((seen[w] + 1) / (sum(seen.values()) + len(seen) + 1)) for w in t)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(t), sum(seen[w] > 0 for w in t), sum(seen.values()))
        assert got[i].base_score == pytest.approx(base) and math.isfinite(got[i].score) and got[i].score < 0


@pytest.mark.parametrize("order", [2, 3])
def test_word_model_predicts_held_out_texts(spark, small_packs, order):
    draw = random.Random(4)
    after = {w: draw.sample(range(60), 3) for w in range(60)}  # each word is followed by one of three

    def text():
        words = [draw.randrange(60)]
        while len(words) < 40:
            words.append(draw.choice(after[words[-1]]))
        return " ".join(f"w{w}" for w in words)

    df = spark.createDataFrame([(i, text()) for i in range(600)], DOCS)
    scored = ngram_scores.score_texts(df, "doc_id", "text", F.col("doc_id") % 5 != 0, order).where("doc_id % 5 = 0")
    model, base = scored.agg(F.sum("score") / F.sum("n_tokens"), F.sum("base_score") / F.sum("n_tokens")).first()
    assert -0.75 < model < -0.45 and base < -1.6  # log10(1/3) is -0.48, log10(1/60) is -1.78


def test_estimates_equal_plain_counts():
    texts = ["a b a b", "b a", ""]
    runs = ngram_scores.Runs("".join(texts).encode(), np.array([len(t) for t in texts]), 2)
    counts = np.bincount(np.concatenate([a[a >= 0] for a in runs.at]))
    chances, cells = ngram_scores.estimates(runs, counts, 9)
    # Tokens: a b a b end, b a end, end; starts are contexts only.
    assert chances[0] == pytest.approx([3 / 9, 3 / 9, 3 / 9, 3 / 9, 3 / 9, 3 / 9, 3 / 9, 3 / 9, 3 / 9])
    assert chances[1] == pytest.approx([1 / 3, 2 / 3, 2 / 3, 2 / 3, 1 / 3, 1 / 3, 2 / 3, 1 / 3, 1 / 3])
    assert set(cells.tolist()) == {65}


def test_models_of_odd_tables(spark):
    for rows in ([], [(1, None)], [(None, "a"), (2, "a"), (2, "a")]):
        df = spark.createDataFrame(rows, DOCS)
        for learn in (True, False):
            assert ngram_scores.score_texts(df, "doc_id", "text", F.lit(learn)).count() == len(rows)
        assert resampling.resample(df, df, "doc_id", "text").count() == len(rows)


def test_resampling_equals_plain_version(spark):
    texts, target = odd_texts(5, 400), odd_texts(6, 30)
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def buckets(text):
        words = split.findall(lower(text))
        return len(words), [zlib.crc32(" ".join(words[i : i + n]).encode()) % 100 for n in (1, 2, 3) for i in range(len(words) - n + 1)]

    found = {i: buckets(t) for i, t in enumerate(texts)}
    s, t = Counter(b for _, f in found.values() for b in f), Counter(b for x in target for b in buckets(x)[1])
    ratio = (sum(s.values()) + 100) / (sum(t.values()) + 100)
    expected = {}
    for i, (n, features) in found.items():
        weight = sum(math.floor(1000 * math.log((t[b] + 1) / (s[b] + 1) * ratio)) for b in features)
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        expected[i] = [len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n >= 10]
    drawn = sorted((i for i, e in expected.items() if e[3]), key=lambda i: (-expected[i][2], i))
    drawn = drawn[: 20 * len(drawn) // 100]
    df = spark.createDataFrame(list(enumerate(texts)), DOCS).withColumn("rank", F.lit(0))
    other = spark.createDataFrame(list(enumerate(target)), DOCS)
    got = resampling.resample(df, other, "doc_id", "text", per_cent=20, least_words=10, buckets=100, seed=7).collect()
    assert {r[0]: list(r)[1:] for r in got} == {i: [*e[:3], drawn.index(i) + 1 if i in drawn else None] for i, e in expected.items()}
    assert len(drawn) > 10
