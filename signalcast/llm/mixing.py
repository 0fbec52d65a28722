"""Mixing text sources to target weights by thresholds on a hash of each document.

A source's budget becomes whole passes over its documents plus one partial pass.  The partial pass
takes the documents whose hash lies below the source's threshold, so a smaller budget always takes
a subset of what a larger one takes.  Thresholds come from sums of words by source and hash bucket;
only the bucket that holds a source's threshold is divided further, and no rows are sorted.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalcast.session import Workspace

HASH_BITS = 60
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: dict, weights: dict, total: float, most_repeats: float = 2.0) -> dict:
    """Words to take from each source: ``total`` shared by weight, none above ``most_repeats`` times its size.

    What a full source cannot take is shared among the others by weight, until none is above its
    limit.  If even all limits together are below ``total``, every source gets its limit.
    """
    given, left = {}, float(total)
    open_sources = {s for s in sizes if weights[s] > 0}
    while open_sources:
        share = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if share * weights[s] > most_repeats * sizes[s]}
        if not full:
            given |= {s: share * weights[s] for s in open_sources}
            break
        given |= {s: most_repeats * sizes[s] for s in full}
        left -= sum(most_repeats * sizes[s] for s in full)
        open_sources -= full
    return {s: given.get(s, 0.0) for s in sizes}


def find_thresholds(rows: DataFrame, budgets: dict, tolerance: float = 1e-4, buckets: int = 1 << 17) -> dict:
    """Hash bounds below which each source's documents hold about its budget of words.

    ``rows`` has ``__source``, ``__hash`` and ``__size``.  A source is settled once the words below
    its bound are within ``tolerance`` times the budget, or once the bucket cannot be divided.
    """
    found = {s: 0 for s, budget in budgets.items() if budget <= 0}
    open_at = {s: (0, 0) for s in budgets if s not in found}
    bits = 0
    while open_at:
        step = min(max(4, (buckets // len(open_at)).bit_length() - 1), HASH_BITS - bits)
        at = rows.sparkSession.createDataFrame([(s, p) for s, (p, _) in open_at.items()], "s string, p long")
        inside = F.col("__source").eqNullSafe(F.col("s")) & (F.shiftright("__hash", HASH_BITS - bits) == F.col("p"))
        bits += step
        bucket = F.shiftright("__hash", HASH_BITS - bits)
        sums: dict = defaultdict(dict)
        near = rows.join(F.broadcast(at) if len(open_at) <= 1_000_000 else at, inside, "left_semi")
        for s, prefix, size in near.groupBy("__source", bucket).agg(F.sum("__size")).collect():
            sums[s][prefix] = size
        for s, (inner, below) in list(open_at.items()):
            want, slack = budgets[s], tolerance * budgets[s]
            prefix, size = ((inner + 1) << step) - 1, 0
            for prefix, size in sorted(sums[s].items()):
                if below + size > want:
                    break
                below += size
            over = max(0, below + size - want)
            if want - below <= slack or bits == HASH_BITS and want - below <= over:
                found[s] = prefix << (HASH_BITS - bits)
            elif over <= slack or bits == HASH_BITS:
                found[s] = (prefix + 1) << (HASH_BITS - bits)
            else:
                open_at[s] = (prefix, below)
                continue
            del open_at[s]
    return found


def source_sizes(df: DataFrame, source: str, size: str) -> dict:
    """Words per source, null included.  One number per source reaches the driver, like the weights."""
    return {r[0]: r[1] for r in df.groupBy(source).agg(F.sum(size)).collect()}


def mix_sources(
    df: DataFrame, source: str, row_id: str, size: Column, weigh, share: float = 1.5, most_repeats: int = 2
) -> DataFrame:
    """Adds ``size``, ``source_size``, ``target``, ``taken`` (words the mix takes, repeats counted) and ``repeats``.

    ``weigh`` gets the list of sources in code point order, null last, and returns their weights.
    The mix holds ``share`` times the words of all documents.  A document is taken ``taken / size`` times, which is ``repeats``.  Rows equal in ``row_id`` are taken together.  Documents without words count 0, a null
    source is a source of its own, an empty table gives an empty result, and existing columns with
    the added names are replaced.  The same rows always give the same mix.
    """
    spark, work = df.sparkSession, Workspace(df.sparkSession, "mix")
    added = ["size", "source_size", "target", "taken", "repeats"]
    sized = df.withColumns(
        {
            "__source": F.col(source).cast("string"),
            "__hash": F.shiftrightunsigned(F.xxhash64(F.col(row_id)), 64 - HASH_BITS),
            "__size": size.cast("long"),
        }
    ).drop(*added)
    hashed = work.table(sized.select("__source", "__hash", "__size"), "hashed")
    sizes = source_sizes(hashed, "__source", "__size")
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    goal = targets(sizes, dict(zip(names, weigh(names), strict=True)), share * sum(sizes.values()), most_repeats)
    passes = {s: int(goal[s] // sizes[s]) if sizes[s] else 0 for s in names}
    bounds = find_thresholds(hashed, {s: goal[s] - passes[s] * sizes[s] for s in names})
    work.clear()
    plan = spark.createDataFrame(
        [(s, sizes[s], float(goal[s]), passes[s], bounds[s]) for s in names],
        "__s string, source_size long, target double, __passes long, __bound long",
    )
    repeats = F.col("__passes") + (F.col("__hash") < F.col("__bound")).cast("long")
    joined = sized.join(
        F.broadcast(plan) if len(names) <= 1_000_000 else plan, F.col("__source").eqNullSafe(F.col("__s"))
    )
    own = [c for c in df.columns if c not in added]
    return joined.select(
        *own, F.col("__size").alias("size"), "source_size", "target", (F.col("__size") * repeats).alias("taken"),
        repeats.alias("repeats"),
    )
