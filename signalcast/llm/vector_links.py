"""Near-duplicate embeddings by an epsilon grid order join.

Unit vectors whose cosine reaches the threshold are at most epsilon apart.  Vectors are placed on the
leading principal axes of the data, cut into cells of width epsilon and sorted by cell.  Intervals of
this sequence are joined recursively: two intervals whose bounds on those axes are further apart than
epsilon cannot hold a link and are skipped, as a projection never lengthens a distance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalcast.llm.graph import Groups, connected, near_pairs, numbered
from signalcast.llm.vectors import apart, in_blocks, placed, strips, usable
from signalcast.session import Workspace

AXES = 8
LEAF = 256
STRIPS = 8


def principal_axes(df: DataFrame, vector: str, row_id: str, most_rows: int = 10_000) -> dict[int, np.ndarray]:
    """Leading axes for each vector length, from about ``most_rows`` vectors chosen by a hash of their id.

    The axes only decide how many intervals can be skipped, not which links are found.
    """
    given = df.where(usable(F.col(vector)))
    draw = F.pmod(F.xxhash64(row_id), F.lit(1 << 30)) < int(min(1.0, most_rows / max(1, given.count())) * (1 << 30))
    rows = given.where(draw).select(F.col(vector).cast("array<double>").alias("v")).toArrow().column("v").to_pylist()
    by_width: dict[int, list] = {}
    for row in rows:
        by_width.setdefault(len(row), []).append(row)
    axes = {}
    for width, same in by_width.items():
        unit = np.array(same) / np.linalg.norm(same, axis=1, keepdims=True)
        axes[width] = np.linalg.eigh(np.cov(unit.T) if len(unit) > 1 and width > 1 else np.eye(width))[1][:, ::-1][:, :AXES]
    return axes


def _join(a: tuple, b: tuple, same: bool, epsilon: float, cosine: float, found) -> None:
    """Joins two intervals (first row, unit vectors, places), each half with each half, down to leaves."""
    (i, x, p), (j, y, q) = a, b
    gap = np.maximum(0, np.maximum(p.min(0) - q.max(0), q.min(0) - p.max(0)))
    if gap @ gap > epsilon**2:
        return
    if max(len(x), len(y)) <= LEAF:
        linked = x @ y.T >= cosine
        if same:
            np.fill_diagonal(linked, False)
        if linked.any():
            found(i, j, linked)
        return

    def halves(at: int, v: np.ndarray, w: np.ndarray) -> list[tuple]:
        h = len(v) // 2
        return [(at, v[:h], w[:h]), (at + h, v[h:], w[h:])] if len(v) > LEAF else [(at, v, w)]

    left, right = halves(*a), halves(*b)
    for k, one in enumerate(left):
        for m, other in enumerate(right):
            if not same or k <= m:
                _join(one, other, same and k == m, epsilon, cosine, found)


def _labels(linked: np.ndarray) -> np.ndarray:
    """Group number of each row, then each column, of a matrix of links; -1 for those without one."""
    rows, columns = linked.any(1), linked.any(0)
    n, m = linked.shape
    label = np.arange(n)
    while True:
        down = np.where(linked, label[:, None], n).min(0)
        new = np.minimum(label, np.where(linked, down[None, :], n).min(1))
        if (new == label).all():
            return np.concatenate([np.where(rows, label, -1), np.where(columns, down, -1)])
        label = new


def _link_blocks(cosine: float):
    epsilon = float(np.sqrt(2 - 2 * cosine)) + 1e-9

    def run(blocks: pa.Table) -> pa.Table:
        blocks = blocks.sort_by("node")
        ids, units, places = [], [], []
        for strip in np.unique(blocks["strip"].to_numpy()):
            side = blocks.filter(pa.compute.equal(blocks["strip"], strip))
            ids.append(np.concatenate([np.frombuffer(v.as_buffer(), np.int64) for v in side["ids"]]))
            for name, joined in (("vectors", units), ("places", places)):
                joined.append(np.concatenate([np.frombuffer(v.as_buffer()) for v in side[name]]).reshape(len(ids[-1]), -1))
        same = len(ids) == 1
        start = 0 if same else len(ids[0])
        every = ids[0] if same else np.concatenate(ids)
        counts, groups = np.zeros(len(every), np.int64), Groups(len(every))

        def found(i: int, j: int, linked: np.ndarray) -> None:
            counts[i : i + linked.shape[0]] += linked.sum(1)
            if i != j:
                counts[j : j + linked.shape[1]] += linked.sum(0)
            at = np.concatenate([np.arange(i, i + linked.shape[0]), np.arange(j, j + linked.shape[1])])
            labels = _labels(linked)
            for node, label in zip(at[labels >= 0].tolist(), labels[labels >= 0].tolist(), strict=True):
                groups.join(node, i + label)

        _join((0, units[0], places[0]), (start, units[-1], places[-1]), same, epsilon, cosine, found)
        hit = np.flatnonzero(counts)
        roots = np.array([groups.top(i) for i in hit.tolist()], np.int64)
        return pa.table({"id": every[hit], "links": counts[hit], "root": every[roots] if len(hit) else pa.array([], pa.int64())})

    return run


def link_vectors(df: DataFrame, row_id: str, vector: str, cosine: float = 0.95) -> DataFrame:
    """``n_links``, ``component_id`` and ``kept`` of every row: all links of at least ``cosine``, none below.

    Links are counted, never listed: a task returns one row per vector with its number of links and one
    neighbour in its group, which is enough to connect groups across tasks.  Null, zero and non-finite
    vectors, and vectors without partners of their length, have no links.  Rows with equal vectors link;
    ids must be unique.  An empty table gives an empty result.
    """
    work = Workspace(df.sparkSession, "vector-links")
    axes = principal_axes(df, vector, row_id)
    epsilon = float(np.sqrt(max(1e-12, 2 - 2 * cosine)))

    def place(x: np.ndarray) -> tuple:
        unit = x / np.abs(x).max(1, keepdims=True)
        unit = unit / np.linalg.norm(unit, axis=1, keepdims=True)
        width = unit.shape[1]
        at = unit @ axes.get(width, np.eye(width)[:, :AXES])
        return unit, at, np.floor(at / epsilon).astype(np.int32)

    parts = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    blocks = work.table(in_blocks(placed(df, row_id, vector, place), parts), "blocks")
    blocks = numbered(blocks)
    bounds = work.table(blocks.select("tree", "node", "low", "high"), "bounds")

    def extreme(name: str, pick) -> Column:
        return F.array(*(pick(F.get(name, F.lit(i))) for i in range(AXES)))

    combine = {"low": extreme("low", F.min), "high": extreme("high", F.max)}

    def may_link(a: Column, b: Column) -> Column:
        return apart(a["low"], a["high"], b["low"], b["high"]) <= epsilon**2 + 1e-9

    pairs = near_pairs(bounds, combine, may_link, work)
    strip = work.table(strips(blocks, STRIPS), "strips")
    for node, name in (("a", "left"), ("b", "right")):
        pairs = pairs.join(strip.select("tree", F.col("node").alias(node), F.col("strip").alias(name)), ["tree", node])
    ends = F.inline(F.array(*(F.struct(F.col(a).alias("node"), F.col(b).alias("strip")) for a, b in (("a", "left"), ("b", "right")))))
    met = pairs.select("tree", "left", "right", ends).distinct()
    routed = met.join(blocks.select("tree", "node", "ids", "vectors", "places"), ["tree", "node"])
    found = routed.groupBy("tree", "left", "right").applyInArrow(_link_blocks(cosine), "id long, links long, root long")
    found = work.table(found, "found")
    groups = connected(found.select(F.col("id").alias("a"), F.col("root").alias("b")), work, "groups")
    counts = found.groupBy(F.col("id").alias("node")).agg(F.sum("links").alias("n_links"))
    every = df.select(F.col(row_id).cast("long").alias(row_id))
    linked = counts.join(groups, "node").withColumnRenamed("node", "__node")
    known = every.join(linked, F.col(row_id) == F.col("__node"), "left")
    component = F.coalesce("component", F.col(row_id))
    return work.result(
        known.select(
            row_id, F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
            (component == F.col(row_id)).alias("kept"),
        )
    )
