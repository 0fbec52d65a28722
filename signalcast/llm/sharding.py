"""Shards of near-equal bytes, split by counting bytes below candidate key boundaries.

Every row gets a 120-bit key: 60 bits hashed from the grouping columns, then 60 bits hashed from
the row's id.  Rows with equal grouping columns are neighbours in key order, and a group larger
than a shard is still divided, by its ids.  The boundaries between shards are found without
sorting: each pass counts the exact bytes below evenly spaced probes, and the next pass places its
probes only inside the one interval that holds each boundary.  Rows then move once, to their shard.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalcast.session import Workspace

HALF = 60
BITS = 2 * HALF
RANGE_BITS = 12
MOST_PARTS = 1 << 15  # about as many parts divide the ranges that hold many rows


def _key_part(columns: list[Column]) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - HALF)


def _prefix(bits: int) -> list[Column]:
    """The first ``bits`` bits of the key, as two columns."""
    if bits <= HALF:
        return [F.shiftright("__k1", HALF - bits).alias("p1"), F.lit(0).cast("long").alias("p2")]
    return [F.col("__k1").alias("p1"), F.shiftright("__k2", BITS - bits).alias("p2")]


def _halves(prefix: int, bits: int) -> tuple[int, int]:
    return (prefix, 0) if bits <= HALF else (prefix >> (bits - HALF), prefix & ((1 << (bits - HALF)) - 1))


def find_splitters(keys: DataFrame, n_shards: int, tolerance: float = 0.001, probes: int = 1 << 17) -> list[int]:
    """Key boundaries between shards of near-equal bytes.

    ``keys`` has ``__k1``, ``__k2`` and ``__size``.  A boundary is settled once the bytes below it
    are within ``tolerance`` shares of one shard of the wanted count, or once no further bit can
    divide the rows there.  At most ``probes`` counts (16 per boundary at least) reach the driver
    in a pass, whatever the number of rows.
    """
    open_at = {i: (0, 0) for i in range(1, n_shards)}  # boundary: prefix that holds it, bytes before
    found: dict[int, int] = {}
    total, bits = None, 0
    while open_at:
        prefixes = {prefix for prefix, _ in open_at.values()}
        step = min(max(4, (probes // len(prefixes)).bit_length() - 1), BITS - bits)
        if bits < HALF:
            step = min(step, HALF - bits)
        rows = keys
        if bits:
            parts = [_halves(p, bits) for p in prefixes]
            for column, values in zip(_prefix(bits), zip(*parts, strict=True), strict=True):
                rows = rows.where(column.isin(sorted(set(values))))
        bits += step
        counted: dict[int, dict[int, int]] = defaultdict(dict)
        for p1, p2, size in rows.groupBy(*_prefix(bits)).agg(F.sum("__size")).collect():
            prefix = p1 if bits <= HALF else (p1 << (bits - HALF)) | p2
            counted[prefix >> step][prefix] = size
        if total is None:
            total = sum(counted[0].values())
        slack = tolerance * total / n_shards
        for i, (inside, below) in list(open_at.items()):
            want, last = total * i / n_shards, None
            for prefix, size in sorted(counted[inside].items()):
                if below + size > want:
                    break
                below, last = below + size, prefix
            else:  # all bytes of the interval lie below the boundary
                found[i] = ((last or inside << step) + 1) << (BITS - bits)
                del open_at[i]
                continue
            over = below + size - want
            if want - below <= slack or bits == BITS and want - below <= over:
                found[i] = prefix << (BITS - bits)
            elif over <= slack or bits == BITS:
                found[i] = (prefix + 1) << (BITS - bits)
            else:
                open_at[i] = (prefix, below)
                continue
            del open_at[i]
    return [found[i] for i in sorted(found)]


def _ranges(splitters: list[int]) -> list[tuple]:
    """(leading bits, shard, first key, key after the last) wherever a shard and a bucket of leading bits meet."""
    width = 1 << (BITS - RANGE_BITS)
    edges = sorted({*splitters, *(i * width for i in range(1 << RANGE_BITS))})
    half = (1 << HALF) - 1
    return [
        (low // width, bisect_right(splitters, low), low >> HALF, low & half, high >> HALF, high & half)
        for low, high in zip(edges, [*edges[1:], 1 << BITS], strict=True)
        if low < 1 << BITS
    ]


def shard_by_bytes(
    df: DataFrame, size: Column, group: list[str], row_id: str, n_shards: int, tolerance: float = 0.001
) -> DataFrame:
    """Adds ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (gapless from 0 in each shard) to every row.

    Shards hold near-equal sums of ``size`` (null counts as 0).  Rows equal in ``group`` share a shard
    unless a boundary must fall inside their group.  Nulls hash like any other value; rows equal
    in ``group`` and ``row_id`` cannot be told apart and stay together, in no particular order.
    An empty table gives an empty result.  Existing columns named ``shard`` or ``slot`` are
    replaced.  With few rows some shards can be empty.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    spark, work = df.sparkSession, Workspace(df.sparkSession, "shards")
    own = df.drop("shard", "slot")
    keyed = own.withColumns(
        {
            "__k1": _key_part([F.col(c) for c in group]),
            "__k2": _key_part([F.col(row_id)]),
            "__size": F.coalesce(size.cast("long"), F.lit(0).cast("long")),
        }
    )
    keys = work.table(keyed.select("__k1", "__k2", "__size"), "keys")
    splitters = [] if keys.isEmpty() else find_splitters(keys, n_shards, tolerance)
    names = "__bucket long, shard int, __l1 long, __l2 long, __h1 long, __h2 long"
    ranges = spark.createDataFrame(_ranges(splitters), names)  # 4096 rows and one per boundary

    def placed(rows: DataFrame, at: DataFrame) -> DataFrame:
        k1, k2 = F.col("__k1"), F.col("__k2")
        inside = (
            (F.shiftright(k1, HALF - RANGE_BITS) == F.col("__bucket"))
            & ((k1 > F.col("__l1")) | (k1 == F.col("__l1")) & (k2 >= F.col("__l2")))
            & ((k1 < F.col("__h1")) | (k1 == F.col("__h1")) & (k2 < F.col("__h2")))
        )
        return rows.join(F.broadcast(at), inside)

    # A range in which many rows share a text is numbered in parts, by further bits of the ids' hash.
    at = ["shard", "__l1", "__l2"]
    filled = work.table(placed(keys, ranges).groupBy(*at).count(), "filled")
    most = max(1000, (filled.agg(F.sum("count")).first()[0] or 0) // MOST_PARTS)
    ranges = ranges.join(F.broadcast(filled), at).withColumn("__parts", F.ceil(F.col("count") / most)).drop("count")
    part = F.pmod("__k2", "__parts").alias("__part")
    counts = placed(keys, ranges).groupBy(*at, part).count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("__l1", "__l2", "__part")) - F.col("count")
    starts = work.table(counts.select(*at, "__part", before.alias("__start")), "starts")
    rows = placed(keyed, ranges).withColumn("__part", part).join(F.broadcast(starts), [*at, "__part"])
    slot = F.col("__start") + F.row_number().over(Window.partitionBy(*at, "__part").orderBy("__k1", "__k2")) - 1
    return rows.withColumn("slot", slot).select(*own.columns, "shard", "slot")
