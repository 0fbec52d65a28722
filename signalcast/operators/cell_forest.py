"""One large forest on few features, grown from sums over cells of the feature space.

A forest compares binned features only, so rows in the same bins of all features, a cell, always stay together.  Three features
of 32 bins have 32,768 cells however many rows there are.  Each tree's draw of rows is summed by cell in one pass over the
table; the trees then grow side by side, each in one task, from these sums.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalcast.operators.growing import grow

ROWS_PER_PART = 50_000
ROWS_FOR_EDGES = 100_000
SUMS = ("weight", "label", "square")


def bin_edges(rows: DataFrame, features: Sequence[str], n: int, bins: int) -> list[np.ndarray]:
    """For each feature the upper ends of all bins but the last; midpoints between values if there are few.

    Read from about ``ROWS_FOR_EDGES`` of the ``n`` rows, chosen by ``series_id`` and ``ts``.
    """
    some = rows.where(F.pmod(F.xxhash64("series_id", "ts"), F.lit(math.ceil(n / ROWS_FOR_EDGES))) == 0)
    shares = F.array(*(F.lit(i / bins) for i in range(1, bins)))
    asked = [c for f in features for c in (F.percentile(f, shares), F.slice(F.array_sort(F.collect_set(f)), 1, bins + 1))]
    found = [np.array(values or [0.0]) for values in some.agg(*asked).first()]
    return [np.unique((v[1:] + v[:-1]) / 2 if 1 < len(v) <= bins else q) for q, v in zip(found[::2], found[1::2], strict=True)]


def with_cells(rows: DataFrame, features: Sequence[str], edges: Sequence[np.ndarray], bins: int, name: str = "cell") -> DataFrame:
    """Adds ``name``, the number made of the row's bins; a value equal to an edge belongs to the lower bin."""
    names = [f"_bin_{f}" for f in features]
    splits = [[-math.inf, *np.nextafter(e, math.inf).tolist(), math.inf] for e in edges]
    binned = Bucketizer(splitsArray=splits, inputCols=list(features), outputCols=names).transform(rows)
    return binned.withColumn(name, reduce(lambda cell, b: cell * bins + F.col(b), names, F.lit(0)).cast("int")).drop(*names)


def _drawn_sums(trees: int, seed: int):
    """For each tree, sums by cell over as many rows as a part has, drawn with replacement."""

    def draw(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("series_id", "ascending"), ("ts", "ascending")])
        part, y = rows["part"][0].as_py(), rows["label"].to_numpy()
        cells, at = np.unique(rows["cell"].to_numpy(), return_inverse=True)
        random, found = np.random.default_rng([seed, part]), np.empty((len(SUMS), trees, len(cells)))
        for tree in range(trees):
            taken = random.integers(len(y), size=len(y))
            cell, label = at[taken], y[taken]
            for i, values in enumerate((None, label, label * label)):
                found[i, tree] = np.bincount(cell, values, len(cells))
        offsets = pa.array(np.arange(trees + 1, dtype=np.int32) * len(cells))
        lists = [pa.ListArray.from_arrays(offsets, pa.array(v.ravel())) for v in (np.tile(cells.astype(np.int32), trees), *found)]
        return pa.table([pa.array([part] * trees, pa.int32()), pa.array(range(trees), pa.int32()), *lists], ["part", "tree", "cell", *SUMS])

    return draw


def _grown(edges: list[np.ndarray], bins: int, depth: int):
    """The nodes of one tree."""

    def nodes(parts: pa.Table) -> pa.Table:
        parts = parts.sort_by("part")
        cell, *sums = (parts[name].combine_chunks().flatten().to_numpy() for name in ("cell", *SUMS))
        drawn = np.flatnonzero(sums[0])
        places = np.stack([cell // bins**i % bins for i in reversed(range(len(edges)))])
        feature, cut, child, gain, *totals = grow(places, np.zeros(len(drawn), np.int64), drawn, [s[drawn] for s in sums], 1, depth)
        threshold = [float(edges[f][c]) if f >= 0 else None for f, c in zip(feature.tolist(), cut.tolist(), strict=True)]
        whole = [np.full(len(feature), parts["tree"][0].as_py()), np.arange(len(feature)), feature, child]
        columns = [*(pa.array(v.astype(np.int32)) for v in whole), pa.array(threshold, pa.float64()), *map(pa.array, (gain, *totals))]
        return pa.table(columns, ["tree", "id", "feature", "child", "threshold", "gain", *SUMS])

    return nodes


def cell_forest(rows: DataFrame, features: Sequence[str], n: int, *, trees: int, depth: int, bins: int, seed: int) -> DataFrame:
    """The nodes of a regression forest: ``tree, id, feature, child, threshold, gain, weight, label, square``.

    ``rows`` are ``n`` rows with ``series_id, ts, label`` and the features.  A tree's root has id 0.  Rows go to ``child`` if their ``feature``
    is at most ``threshold``, else to the node after it; leaves have feature -1.  ``gain`` is the drop in squared error, the last three
    are the node's rows and sums of their labels and squared labels.  The same rows and seed always give the same forest.
    """
    edges = bin_edges(rows, features, n, bins)
    placed = with_cells(rows, features, edges, bins).select("series_id", "ts", "label", "cell")
    # A cell with very many rows is dealt over several parts.
    pieces = placed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / ROWS_PER_PART).alias("pieces"))
    parts = math.ceil(n / ROWS_PER_PART)
    piece = F.pmod(F.xxhash64("series_id", "ts"), F.col("pieces"))
    dealt = placed.join(F.broadcast(pieces), "cell").withColumn("part", F.pmod(F.xxhash64("cell", piece), F.lit(parts)).cast("int"))
    lists = ", ".join(f"{s} array<double>" for s in SUMS)
    sums = dealt.drop("pieces").repartition(parts, "part").groupBy("part").applyInArrow(
        _drawn_sums(trees, seed), f"part int, tree int, cell array<int>, {lists}"
    )
    schema = "tree int, id int, feature int, child int, threshold double, gain double, " + ", ".join(f"{s} double" for s in SUMS)
    return sums.repartition(trees, "tree").groupBy("tree").applyInArrow(_grown(edges, bins, depth), schema)
