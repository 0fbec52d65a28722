"""Joins and searches of vectors against whole matrices."""

import numpy as np
from pyspark.sql import functions as F

from signalcast.llm import vectors
from signalcast.llm.graph import numbered
from signalcast.llm.vector_links import link_vectors
from signalcast.llm.vector_search import chi_square_bound, nearest

KIND = "vec_id long, embedding array<float>"


def _rows(seed=0, n=900, width=16):
    draw = np.random.default_rng(seed)
    x = draw.standard_normal((n, width))
    x[100:300] = x[100] + 0.05 * draw.standard_normal((200, width))  # one crowd of near copies
    x[300:340] = x[300]
    x[340:360] = x[339] + np.outer(np.arange(20), 0.06 * draw.standard_normal(width))  # a chain
    return [(i, v.astype(np.float32).tolist()) for i, v in enumerate(x)]


ODD = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (2004, [float("inf")] * 16), (2005, [1.0, 2.0])]


def test_links_equal_brute_force(spark):
    rows = _rows()
    x = np.array([v for _, v in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.95
    component = np.arange(len(x))
    while (new := np.where(linked, component[None], len(x)).min(1)).tolist() != component.tolist():
        component = new
    got = {r["vec_id"]: r for r in link_vectors(spark.createDataFrame(rows + ODD, KIND), "vec_id", "embedding").collect()}
    assert [got[i]["n_links"] for i in range(len(x))] == (linked.sum(1) - 1).tolist()
    assert [got[i]["component_id"] for i in range(len(x))] == component.tolist()
    assert all((got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (0, i, True) for i, _ in ODD)
    assert link_vectors(spark.createDataFrame([], KIND), "vec_id", "embedding").count() == 0


def test_search_finds_the_best(spark):
    rows = _rows(1)
    x = np.array([v for _, v in rows])
    df = spark.createDataFrame(rows + ODD, KIND)
    got = nearest(df, "vec_id", "embedding", F.col("vec_id") % 20 == 0, k=10).collect()
    found = {(r["query_id"], r["rank"]): r for r in got}
    hits = 0
    for q in range(0, len(x), 20):
        scores = (x * x[q]).sum(1)
        best = [i for i in np.lexsort((np.arange(len(x)), -scores)) if i != q][:10]
        mine = [found[q, rank]["vec_id"] for rank in range(1, 11)]
        hits += len(set(best) & set(mine))
        assert [found[q, rank]["score"] for rank in range(1, 11)] == [scores[i] for i in mine]
        assert mine == sorted(mine, key=lambda i: (-scores[i], i))
    assert hits >= 0.9 * len(x) / 20 * 10
    few = spark.createDataFrame(rows[:4], KIND)
    assert nearest(few, "vec_id", "embedding", F.col("vec_id") == 0, k=10).count() == 3
    assert nearest(few.limit(0), "vec_id", "embedding", F.lit(True), k=10).count() == 0


def test_blocks_are_numbered_where_they_are(spark, tmp_path):
    rows = [(16, 0, 0), (16, 0, 1), (16, 2, 0), (64, 2, 1), (64, 2, 2), (64, 5, 0)]
    blocks = spark.createDataFrame([(*r, bytes(9)) for r in rows], "tree int, part int, seq int, vectors binary")
    blocks.write.parquet(f"{tmp_path}/blocks")
    made = numbered(spark.read.parquet(f"{tmp_path}/blocks"))
    assert [r["node"] for r in made.orderBy("tree", "part", "seq").collect()] == [0, 1, 2, 0, 1, 2]
    plan = made._jdf.queryExecution().executedPlan().toString()
    assert "vectors" in plan and "vectors" not in plan[plan.index("Window [") :]  # sorted without what they hold


def test_chi_square_bound():
    assert abs(chi_square_bound(0.95, 2) - 5.991) < 0.001 and abs(chi_square_bound(0.98, 8) - 18.168) < 0.001


def test_blocks_travel_in_strips(spark, monkeypatch):
    blocks = spark.createDataFrame([(16, i, bytes(80)) for i in range(200)] + [(64, 0, bytes(80))], "tree int, node int, ids binary")

    def sizes() -> list[int]:
        found = vectors.strips(blocks, 8).where("tree = 16").groupBy("strip").agg(F.count("*"), F.max("node") - F.min("node"))
        rows = found.orderBy("strip").collect()
        assert all(n == span + 1 for _, n, span in rows)
        return [n for _, n, _ in rows]

    assert sizes() == [25] * 8  # however many small blocks there are
    monkeypatch.setattr(vectors, "STRIP_BYTES", 12_800)
    assert sizes() == [10] * 20


def test_search_in_many_strips_equals_one(spark, monkeypatch):
    df = spark.createDataFrame(_rows(2), KIND)
    ask = F.col("vec_id") % 20 == 0
    whole = nearest(df, "vec_id", "embedding", ask, k=10, chance=1 - 1e-9).orderBy("query_id", "rank").collect()
    monkeypatch.setattr(vectors, "STRIP_BYTES", 2_000)
    assert nearest(df, "vec_id", "embedding", ask, k=10, chance=1 - 1e-9).orderBy("query_id", "rank").collect() == whole
