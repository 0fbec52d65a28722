"""Connected groups of linked items."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalcast.session import Workspace


class Groups:
    """Groups of 0 to n - 1 joined so far, for links inside one task."""

    def __init__(self, n: int):
        self.above = list(range(n))

    def top(self, i: int) -> int:
        while self.above[i] != i:
            self.above[i] = i = self.above[self.above[i]]
        return i

    def join(self, i: int, j: int) -> None:
        i, j = self.top(i), self.top(j)
        self.above[max(i, j)] = min(i, j)


def connected(edges: DataFrame, work: Workspace, step: str) -> DataFrame:
    """(``node``, ``component``) for every node of the links ``a``, ``b``; the component is its smallest node.

    Each pass hangs all larger neighbours of a node, then all its smaller ones, under its smallest
    neighbour, until every node hangs directly under its component's smallest one.  A few passes do,
    as their number grows with the logarithm of the longest path.  Every pass is written, so a lost
    executor costs no earlier pass.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    links, seen = work.table(links, f"{step}-0"), None
    for i in count(1):
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.least("m", "u").alias("v")).distinct()
        larger = work.table(larger, f"{step}-{i}a")
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = work.table(smaller.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), f"{step}-{i}b")
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def near_pairs(leaves: DataFrame, combine: dict, keep, work: Workspace, fanout: int = 16) -> DataFrame:
    """Pairs (``tree``, ``a``, ``b``, a <= b) of leaves that ``keep`` cannot rule out.

    ``leaves`` has ``tree``, ``node`` (0, 1, ... in each tree) and summaries; ``combine`` gives the
    aggregate of each summary for a parent.  Trees are searched from their roots downwards, each with
    itself: ``keep(left, right)`` is a condition on two nodes' summaries, and where it fails, no
    pair below them is looked at.  Levels are joined on the parents' numbers.
    """
    levels = [leaves.select("tree", "node", *combine)]
    last = leaves.agg(F.max("node")).first()[0] or 0
    while last > 0:
        up = levels[-1].withColumn("node", F.floor(F.col("node") / fanout)).groupBy("tree", "node")
        levels.append(work.table(up.agg(*(c.alias(n) for n, c in combine.items())), f"level-{len(levels)}"))
        last //= fanout
    pairs = levels.pop().select("tree", F.col("node").alias("a"), F.col("node").alias("b"))
    for i, level in enumerate(reversed(levels)):
        below = level.withColumn("parent", F.floor(F.col("node") / fanout))
        left = below.select("tree", F.col("parent").alias("a"), F.struct("node", *combine).alias("l"))
        right = below.select("tree", F.col("parent").alias("b"), F.struct("node", *combine).alias("r"))
        met = pairs.join(left, ["tree", "a"]).join(right, ["tree", "b"])
        met = met.where((F.col("l.node") <= F.col("r.node")) & keep(F.col("l"), F.col("r")))
        pairs = work.table(met.select("tree", F.col("l.node").alias("a"), F.col("r.node").alias("b")), f"pairs-{i}")
    return pairs


def numbered(blocks: DataFrame) -> DataFrame:
    """Adds ``node``: 0, 1, ... in each ``tree``, in order of ``part`` and ``seq``.

    ``seq`` must be gapless within each ``tree`` and ``part``.  Only the number of blocks of each part is
    gathered and sorted; the blocks stay where they are, whatever they hold.
    """
    counts = blocks.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("seq").alias("first"))
    before = F.sum("n").over(Window.partitionBy("tree").orderBy("part")) - F.col("n")
    starts = counts.select("tree", "part", (before - F.col("first")).alias("__start"))
    placed = blocks.join(F.broadcast(starts), ["tree", "part"])
    return placed.withColumn("node", (F.col("__start") + F.col("seq")).cast("int")).drop("__start")
