"""Exact places of rows in an order over the whole table, in tasks of equal size.

Spark's range exchange puts its bounds where the sampled rows lie, over all ordering columns.  Heavy
tails and many ties therefore never crowd one task, as long as the last ordering columns tell rows apart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalcast.session import Workspace

_ROW_BITS = 33  # monotonically_increasing_id: partition above, row in the partition below these bits


def with_rank(
    df: DataFrame,
    order: Sequence[str | Column],
    work: Workspace,
    keys: Sequence[str] = (),
    name: str = "position",
    count: str | None = None,
) -> DataFrame:
    """Adds each row's place from 0 in ``order``, within each group of ``keys`` or over the whole table.

    ``count``, if named, gets the number of rows of the group.  Rows equal in all ordering columns take
    neighbouring places in no particular order.  Null keys form a group of their own.  Rows are exchanged once, sorted where they
    arrive and written in ``work``; after that only counts per task and per group are gathered.
    """
    by = [*keys, *order]
    ordered = df.repartitionByRange(*by).sortWithinPartitions(*by)
    placed = work.table(ordered.withColumn("__at", F.monotonically_increasing_id()), f"ordered-{name}")
    part = F.shiftright("__at", _ROW_BITS).alias("__part")
    sizes = placed.groupBy(part).agg(F.count(F.lit(1)).alias("__n"))  # one row a task
    start = F.sum("__n").over(Window.orderBy("__part")) - F.col("__n")
    starts = sizes.select("__part", start.alias("__start"))
    at = F.col("__start") + F.col("__at").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    rows = placed.withColumn("__part", part).join(F.broadcast(starts), "__part").withColumn(name, at)
    added = [name, *([count] if count else [])]
    if keys or count:
        found = [F.min(name).alias("__first"), F.count(F.lit(1)).alias("__count")]
        groups = rows.groupBy(*(F.col(k).alias(f"__k{i}") for i, k in enumerate(keys))).agg(*found)
        same = F.lit(True)
        for i, k in enumerate(keys):
            same = same & F.col(k).eqNullSafe(F.col(f"__k{i}"))
        rows = rows.join(groups, same).withColumn(name, F.col(name) - F.col("__first"))
        if count:
            rows = rows.withColumn(count, F.col("__count"))
    return rows.select(*(c for c in df.columns if c not in added), *added)
