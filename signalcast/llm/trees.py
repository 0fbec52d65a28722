"""Random forests fitted by MLlib, rewritten as plain column expressions.

An expression runs inside any query, also on the elements of an array, and needs no model at run time.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Node:
    """A leaf with its value, or a test ``names[feature] <= bound`` with the node for each answer."""

    value: float = 0.0
    feature: int = -1
    bound: float = 0.0
    yes: Node | None = None
    no: Node | None = None


def fit_forest(rows: DataFrame, names: list[str], label: str, trees: int, depth: int, seed: int = 7) -> list[Node]:
    """Trees of a regression forest on a 0/1 ``label``; their mean estimates the chance of 1."""
    vectors = VectorAssembler(inputCols=names, outputCol="__x").transform(rows).select("__x", F.col(label).cast("double"))
    forest = RandomForestRegressor(
        featuresCol="__x", labelCol=label, numTrees=trees, maxDepth=depth, seed=seed, minInstancesPerNode=5
    ).fit(vectors)
    return [_read(iter(tree.toDebugString.splitlines()[1:])) for tree in forest.trees]


def _read(lines) -> Node:
    """One node of MLlib's printed tree and all below it."""
    line = next(lines)
    if m := re.search(r"Predict: (\S+)", line):
        return Node(value=float(m[1]))
    m = re.search(r"If \(feature (\d+) <= (\S+)\)", line)
    yes = _read(lines)
    next(lines)  # Else
    return Node(feature=int(m[1]), bound=float(m[2]), yes=yes, no=_read(lines))


def tree_column(node: Node, values: list[Column]) -> Column:
    if node.feature < 0:
        return F.lit(node.value)
    yes, no = tree_column(node.yes, values), tree_column(node.no, values)
    return F.when(values[node.feature] <= node.bound, yes).otherwise(no)


def forest_column(trees: list[Node], values: list[Column]) -> Column:
    total = tree_column(trees[0], values)
    for tree in trees[1:]:
        total = total + tree_column(tree, values)
    return total / len(trees)


#: A condition of a rule: feature, True for "at most", bound.
Test = tuple[int, bool, float]


def paths(node: Node, before: tuple[Test, ...] = ()) -> set[tuple[Test, ...]]:
    """The conjunctions that lead to each node below the root, without tests that others imply."""
    if node.feature < 0:
        return {_shortest(before)} - {()}
    own = {_shortest(before)} - {()}
    below = paths(node.yes, (*before, (node.feature, True, node.bound)))
    return own | below | paths(node.no, (*before, (node.feature, False, node.bound)))


def _shortest(tests: tuple[Test, ...]) -> tuple[Test, ...]:
    tight: dict[tuple[int, bool], float] = {}
    for feature, most, bound in tests:
        old = tight.get((feature, most), bound)
        tight[feature, most] = min(old, bound) if most else max(old, bound)
    return tuple(sorted((f, most, bound) for (f, most), bound in tight.items()))
