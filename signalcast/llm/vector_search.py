"""Nearest neighbours by stable random projections and kd-trees.

Vectors are projected to eight dimensions with normal weights.  The squared ratio of projected to true
distance then follows a chi-square law, whatever the data.  Neighbours are verified in order of
projected distance, and a query stops once a vector as near as its k-th best so far would, with the
wanted chance, already have been met.

Largest inner products are nearest neighbours after one more dimension gives all vectors the same length.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalcast.llm.graph import numbered
from signalcast.llm.vectors import apart, in_blocks, placed, strips, usable
from signalcast.session import Workspace

DIMENSIONS = 8
LEAF = 64
QUERIES = 512
STRIPS = 32


def chi_square_bound(chance: float, dimensions: int = DIMENSIONS) -> float:
    """The value that a chi-square variable of an even number of dimensions stays below with ``chance``."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        x = (low + high) / 2
        below = 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(dimensions // 2))
        low, high = (x, high) if below < chance else (low, x)
    return high


def projection(width: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, width]).standard_normal((width + 1, DIMENSIONS))


def lifted(x: np.ndarray, longest: float) -> np.ndarray:
    """Data vectors with a last component that gives each the length ``longest``."""
    return np.hstack([x, np.sqrt(np.maximum(0, longest**2 - (x * x).sum(1)))[:, None]])


def kd_leaves(places: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Row numbers of the leaves: halves along the widest dimension, down to ``LEAF`` rows."""
    if len(rows) <= LEAF:
        return [rows]
    at = places[rows]
    order = np.argpartition(at[:, np.argmax(np.ptp(at, axis=0))], len(rows) // 2)
    half = len(rows) // 2
    return kd_leaves(places, rows[order[:half]]) + kd_leaves(places, rows[order[half:]])


class Block:
    """One block of vectors with its kd-tree's leaves."""

    def __init__(self, row: dict):
        self.ids = np.frombuffer(row["ids"], np.int64)
        self.x = np.frombuffer(row["vectors"]).reshape(len(self.ids), -1)
        self.places = np.frombuffer(row["places"]).reshape(len(self.ids), -1)
        self.leaves = kd_leaves(self.places, np.arange(len(self.ids)))
        self.low = np.array([self.places[r].min(0) for r in self.leaves])
        self.high = np.array([self.places[r].max(0) for r in self.leaves])

    def search(self, ids: np.ndarray, q: np.ndarray, longest: float, floor: np.ndarray, k: int, limit: float, seed: int):
        """(number of the query, id, score) of each query's ``k`` best here that score at least ``floor``."""
        norms = np.linalg.norm(q, axis=1)
        at = np.hstack([q * (longest / norms)[:, None], np.zeros((len(q), 1))]) @ projection(q.shape[1], seed)
        gaps = np.maximum(0, np.maximum(self.low[None] - at[:, None], at[:, None] - self.high[None]))
        far = (gaps**2).sum(2)
        order = np.argsort(far, axis=1)
        rank = np.argsort(order, axis=1)
        scores = np.full((len(q), len(self.ids)), -np.inf)
        best, active, start, step = floor.copy(), np.ones(len(q), bool), 0, 4
        while start < len(self.leaves) and active.any():
            # Squared distance of the k-th best so far; a leaf is skipped once its law says that it comes too late.
            reach = limit * np.maximum(0, 2 * longest**2 - 2 * best * longest / norms)
            active &= far[np.arange(len(q)), order[:, start]] <= reach
            near = active[:, None] & (rank >= start) & (rank < start + step)
            for leaf in np.flatnonzero(near.any(0)):
                who, rows = np.flatnonzero(near[:, leaf]), self.leaves[leaf]
                scores[np.ix_(who, rows)] = q[who] @ self.x[rows].T
            start, step = start + step, step * 2
            if len(self.ids) > k:
                best = np.maximum(best, np.partition(scores, -k - 1, axis=1)[:, -k - 1])  # the query itself may be there
        out = []
        for i, query in enumerate(ids.tolist()):
            row = np.where(self.ids == query, -np.inf, scores[i])
            least = max(floor[i], np.partition(row, -k)[-k] if len(row) > k else -np.inf)
            rows = np.flatnonzero((row > -np.inf) & (row >= least - 1e-9 * max(1.0, abs(least) if np.isfinite(least) else 1.0)))
            exact = (self.x[rows] * q[i]).sum(1)  # summed alike for every row, so that equal vectors tie
            first = np.lexsort((self.ids[rows], -exact))[:k]
            out.append((np.full(len(first), i), self.ids[rows][first], exact[first]))
        return [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.array([])] * 3


#: Neighbours, and for each query a row with a null ``id`` that says how far it must still look.
FOUND = "tree int, q int, query_id long, id long, score double, reach double"


class Pack:
    """A pack of queries with their ``k`` best so far, and the score that a vector must reach to be among them."""

    def __init__(self, row: dict, k: int):
        self.row, self.k = row, k
        self.ids = np.frombuffer(row["ids"], np.int64)
        self.vectors = np.frombuffer(row["vectors"]).reshape(len(self.ids), -1)
        known = {f["query_id"]: f["floor"] for f in row["floors"] or []}
        self.floor = np.array([known.get(i, -np.inf) for i in self.ids.tolist()])
        self.best = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

    def meet(self, block: Block, longest: float, limit: float, seed: int) -> None:
        parts = [self.best]
        for at in range(0, len(self.ids), QUERIES):
            some = slice(at, at + QUERIES)
            query, near, score = block.search(self.ids[some], self.vectors[some], longest, self.floor[some], self.k, limit, seed)
            parts.append((query.astype(np.int64) + at, near.astype(np.int64), score))
        query, near, score = (np.concatenate(c) for c in zip(*parts, strict=True))
        order = np.lexsort((near, -score, query))
        query, near, score = query[order], near[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        self.best = query[rank < self.k], near[rank < self.k], score[rank < self.k]
        last = rank == self.k - 1
        self.floor[query[last]] = np.maximum(self.floor[query[last]], score[last])


def _search(longest: float, k: int, limit: float, seed: int):
    """Searches some blocks, each for the packs of queries that want it."""

    def run(rows: pa.Table) -> pa.Table:
        is_query = rows["is_query"]
        packs = [Pack(row, k) for row in rows.filter(is_query).to_pylist()]
        data = rows.filter(pa.compute.invert(is_query))
        for at in range(len(data)):
            (row,) = data.slice(at, 1).to_pylist()
            block = Block(row)
            for pack in packs:
                if row["d"] in pack.row["wanted"]:
                    pack.meet(block, longest, limit, seed)
        out = []
        for pack in packs:
            query, near, score = pack.best
            last = pack.floor
            reach = limit * np.maximum(0, 2 * longest**2 - 2 * last * longest / np.linalg.norm(pack.vectors, axis=1))
            n, m = len(query), len(last)
            out.append(
                pa.table(
                    {
                        "tree": pa.array(np.full(n + m, pack.row["tree"]), pa.int32()),
                        "q": pa.array(np.full(n + m, pack.row["q"]), pa.int32()),
                        "query_id": pa.array(np.concatenate([pack.ids[query], pack.ids])),
                        "id": pa.array([*near.tolist(), *[None] * m], pa.int64()),
                        "score": pa.array(np.concatenate([score, last])),
                        "reach": pa.array(np.concatenate([np.zeros(n), reach])),
                    }
                )
            )
        return pa.concat_tables(out)

    return run


def nearest(
    df: DataFrame, row_id: str, vector: str, is_query: Column, k: int = 20, chance: float = 0.98, seed: int = 5
) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row for which ``is_query`` holds.

    Returns ``query_id``, ``rank`` (from 1), ``<row_id>`` and ``score``, best first, ties to the smaller id.
    A true neighbour is missed with a chance of about 1 - ``chance``; scores are exact.  Every row but
    the query's own is a candidate; null, zero and non-finite vectors take no part, and vectors only
    meet others of their length.  Fewer candidates than ``k`` are all returned.

    Queries are packed with others that lie near them.  A pack first searches the nearest block.  The k-th
    best scores there bound how far its queries must look, and it then meets only those other blocks
    that may hold something better.
    """
    work, limit = Workspace(df.sparkSession, "vector-search"), chi_square_bound(chance)
    square = F.aggregate(F.col(vector).cast("array<double>"), F.lit(0.0), lambda total, x: total + x * x)
    longest = math.sqrt(df.where(usable(F.col(vector))).agg(F.max(square)).first()[0] or 1.0)

    def place(x: np.ndarray) -> tuple:
        at = lifted(x, longest) @ projection(x.shape[1], seed)
        return x, at, np.floor(at / longest).astype(np.int32)

    def packed(rows: DataFrame, name: str) -> DataFrame:
        parts = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        return numbered(work.table(in_blocks(placed(rows, row_id, vector, place), parts), name))

    blocks = packed(df, "blocks").withColumnRenamed("node", "d")
    packs = packed(df.where(is_query), "packs").withColumnRenamed("node", "q")
    near = packs.select("tree", "q", F.struct("low", "high").alias("l")).join(
        blocks.select("tree", "d", F.struct("low", "high").alias("r")), "tree"
    )
    gap = apart(F.col("l.low"), F.col("l.high"), F.col("r.low"), F.col("r.high"))
    order = F.row_number().over(Window.partitionBy("tree", "q").orderBy("gap", "d"))
    met = work.table(near.select("tree", "q", "d", gap.alias("gap")).withColumn("turn", order), "met")

    def search(pairs: DataFrame, floors: DataFrame | None, name: str) -> DataFrame:
        """Searches pairs of a pack ``q`` and a block ``d``; those alike in ``left`` and ``right`` share a task, which gets each once."""
        task = ["tree", "left", "right"]
        asked = pairs.groupBy(*task, "q").agg(F.collect_list("d").alias("wanted")).join(packs, ["tree", "q"])
        none = F.lit(None).cast("array<struct<query_id:bigint,floor:double>>").alias("floors")
        asked = asked.join(floors, ["tree", "q"]) if floors is not None else asked.select("*", none)
        data = pairs.select(*task, "d").distinct().join(blocks, ["tree", "d"])
        columns = [*task, "ids", "vectors", "places"]
        sides = asked.select(*columns, "q", "wanted", "floors", F.lit(True).alias("is_query")).unionByName(
            data.select(*columns, "d", F.lit(False).alias("is_query")), allowMissingColumns=True
        )
        return work.table(sides.groupBy(*task).applyInArrow(_search(longest, k, limit, seed), FOUND), name)

    first = search(met.where("turn = 1").select("tree", "q", "d", F.lit(0).alias("left"), F.col("d").alias("right")), None, "first")
    known = first.where("id is null").groupBy("tree", "q").agg(
        F.max("reach").alias("reach"), F.collect_list(F.struct("query_id", F.col("score").alias("floor"))).alias("floors")
    )
    known = work.table(known, "floors")
    others = met.where("turn > 1").join(known, ["tree", "q"]).where("gap <= reach").select("tree", "q", "d")
    for rows, node, name, fewest in ((packs, "q", "left", 1), (blocks, "d", "right", STRIPS)):
        strip = work.table(strips(rows.withColumnRenamed(node, "node"), fewest), name)
        others = others.join(strip.select("tree", F.col("node").alias(node), F.col("strip").alias(name)), ["tree", node])
    rest = search(others, known.select("tree", "q", "floors"), "rest")
    every = first.unionByName(rest).where("id is not null")
    place_in = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    ranked = every.withColumn("rank", place_in).where(F.col("rank") <= k)
    return work.result(ranked.select("query_id", "rank", F.col("id").alias(row_id), "score"))
