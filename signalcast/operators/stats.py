"""Grouped statistics behind the evaluation and diagnostic tables.

All of them run as partial and final aggregates (a map-side combine, then a small shuffle of
partial results), optionally grouped by key columns.  Exact quantiles and normal-probability
points need each value's rank; ranks come from :func:`with_rank`, which cuts the ordered rows into
equal tasks, so neither a large group nor a frequent value is ever gathered into one task or buffer.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalcast.functions.scalar import finite_or_null, inverse_normal_cdf
from signalcast.operators.ranks import with_rank
from signalcast.session import Workspace



def _null() -> Column:
    return F.lit(None).cast("double")


def _grouped(df: DataFrame, keys: Sequence[str]):
    return df.groupBy(*keys) if keys else df.groupBy()


def _with_group_key(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Ungrouped statistics get a constant key, so that both cases share their code."""
    if keys:
        return df, list(keys)
    return df.withColumn("_g", F.lit(0)), ["_g"]


def _with_bounds(vals: DataFrame, stats: DataFrame, keys: Sequence[str], gkeys: list[str]) -> DataFrame:
    """Each value with its group's statistics.  Without groups they are one row, used as constants."""
    if keys:
        return vals.join(stats, gkeys, "inner")
    names = [c for c in stats.columns if c not in gkeys]
    row = stats.first()
    if row is None:
        return vals.limit(0).select("*", *(F.lit(None).cast(stats.schema[c].dataType).alias(c) for c in names))
    return vals.select("*", *(F.lit(row[c]).cast(stats.schema[c].dataType).alias(c) for c in names))


def r2_expr(n: Column, sse: Column, sst: Column) -> Column:
    """``1 - SSE/SST``; 1 when both are 0, 0 when only SST is 0, NULL below two rows."""
    return (
        F.when(n < 2, _null())
        .when((sst == 0) & (sse == 0), F.lit(1.0))
        .when(sst == 0, F.lit(0.0))
        .otherwise(F.lit(1.0) - sse / sst)
    )


def error_metrics(
    df: DataFrame,
    keys: Sequence[str] = (),
    actual: str = "actual",
    predicted: str = "predicted",
) -> DataFrame:
    """``n, mse, rmse, r2`` of ``actual - predicted`` per group (one row when ungrouped)."""
    resid = F.col(actual) - F.col(predicted)
    agg = _grouped(df, keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(resid * resid).alias("_sse"),
        (F.var_pop(actual) * F.count(F.lit(1))).alias("_sst"),
    )
    mse = F.col("_sse") / F.col("n")
    return agg.select(
        *keys,
        "n",
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        r2_expr(F.col("n"), F.col("_sse"), F.col("_sst")).alias("r2"),
    )


def correlation_pairs(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of ``cols`` (diagonal included), in long form.

    Each pair uses the rows where both values are finite; ``corr`` is NULL below two such rows or
    when either column is constant over them.  Every row is fanned out to one entry per unordered
    pair inside the map task and one grouped aggregate with numerically stable co-moments runs
    over the pairs, so only one partial result per pair and partition is shuffled.
    """
    cols = list(cols)
    clean = df.select(*[finite_or_null(c).alias(c) for c in cols])
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    fanned = clean.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.col(cols[i]).alias("a"), F.col(cols[j]).alias("b"))
                    for i, j in pairs
                ]
            )
        ).alias("p")
    ).select("p.*")
    moments = fanned.groupBy("i", "j").agg(
        F.regr_count("b", "a").alias("n"),
        F.regr_sxx("b", "a").alias("sxx"),
        F.regr_syy("b", "a").alias("syy"),
        F.regr_sxy("b", "a").alias("sxy"),
    )
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    corr = F.when(ok, F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))).otherwise(_null())
    names = F.array(*[F.lit(c) for c in cols])
    forward = F.struct(F.col("i").alias("a"), F.col("j").alias("b"))
    backward = F.struct(F.col("j").alias("a"), F.col("i").alias("b"))
    orders = F.when(F.col("i") == F.col("j"), F.array(forward)).otherwise(F.array(forward, backward))
    both_ways = moments.select(
        F.explode(orders).alias("o"),
        F.col("n").cast("long").alias("n_pairs"),
        corr.alias("corr"),
    )
    return both_ways.select(
        F.element_at(names, F.col("o.a") + 1).alias("col_a"),
        F.element_at(names, F.col("o.b") + 1).alias("col_b"),
        "n_pairs",
        "corr",
    )


def ranked_values(df: DataFrame, keys: Sequence[str], col: str, work: Workspace) -> DataFrame:
    """Non-null values of ``col`` with their 0-based ascending rank ``_pos`` and the group size ``n_rows``.

    Rows with equal values are told apart by a hash of all their columns, so that they spread over tasks.
    """
    vals = df.select(*keys, F.col(col).alias("_v"), F.xxhash64(*df.columns).alias("_tie"))
    return with_rank(vals.filter(F.col("_v").isNotNull()), ["_v", "_tie"], work, keys, name="_pos", count="n_rows")


def describe(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """count, mean, std (sample), min, q1, median, q3, max of ``col`` per group.

    Quartiles interpolate linearly between the order statistics at ``p * (count - 1)``, found by
    rank, so the result is exact without holding a group's values in one buffer.
    """
    work = Workspace(df.sparkSession, "describe")
    framed = ranked_values(df, keys, col, work)
    v, pos, n = F.col("_v"), F.col("_pos"), F.col("n_rows")
    quartile_aggs = []
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        h = (n - 1).cast("double") * F.lit(p)
        quartile_aggs += [
            F.max(F.when(pos == F.floor(h), v)).alias(f"_{name}_lo"),
            F.max(F.when(pos == F.ceil(h), v)).alias(f"_{name}_hi"),
            F.max(h - F.floor(h)).alias(f"_{name}_t"),
        ]
    agg = _grouped(framed, keys).agg(
        F.count(F.lit(1)).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        *quartile_aggs,
    )
    quartiles = []
    for name in ("q1", "median", "q3"):
        lo, hi, t = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_t")
        quartiles.append((lo + (hi - lo) * t).alias(name))
    return work.result(agg.filter(F.col("count") > 0).select(*keys, "count", "mean", "std", "min", *quartiles, "max"))


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    col: str,
    probabilities: Sequence[float],
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate quantiles per group, one row per probability: ``p, value, n``.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial sketches, so its
    cost does not grow with a group's size; the rank error is at most ``n / accuracy``.  Each
    value is one of the group's values.
    """
    probs = [float(p) for p in probabilities]
    vals = df.select(*keys, F.col(col).alias("_v")).filter(F.col("_v").isNotNull())
    agg = _grouped(vals, keys).agg(
        F.percentile_approx("_v", probs, accuracy).alias("_q"),
        F.count(F.lit(1)).alias("n"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("_q").alias("value"))
    return agg.select(*keys, "n", F.explode(pairs).alias("_e")).select(
        *keys, F.col("_e.p").alias("p"), F.col("_e.value").alias("value"), "n"
    )


def _range_stats(vals: DataFrame, gkeys: list[str], widen: bool) -> DataFrame:
    stats = (
        vals.groupBy(*gkeys)
        .agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
        .filter(F.col("_lo").isNotNull())
    )
    if widen:
        same = F.col("_lo") == F.col("_hi")
        stats = stats.select(
            *gkeys,
            F.when(same, F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("_lo"),
            F.when(same, F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("_hi"),
        )
    return stats


def histogram(df: DataFrame, keys: Sequence[str], col: str, bins: int) -> DataFrame:
    """Equal-width histogram of ``col`` per group with every bin listed, empty ones as 0.

    Edges are ``lo + i * (hi - lo) / bins``; bin i holds ``e_i <= v < e_(i+1)`` and the last bin
    also holds the maximum.  A constant group gets the range ``[v - 0.5, v + 0.5]``.
    """
    vals = df.select(*keys, F.col(col).alias("_v")).filter(F.col("_v").isNotNull())
    vals, gkeys = _with_group_key(vals, keys)
    stats = _range_stats(vals, gkeys, widen=True)
    lo, hi = F.col("_lo"), F.col("_hi")

    def edge(i: Column) -> Column:
        return lo + i * (hi - lo) / F.lit(float(bins))

    guess = F.least(
        F.greatest(F.floor((F.col("_v") - lo) * F.lit(float(bins)) / (hi - lo)), F.lit(0)),
        F.lit(bins - 1),
    ).cast("int")
    down = F.when((guess > 0) & (F.col("_v") < edge(guess)), guess - 1).otherwise(guess)
    up = F.when((down < bins - 1) & (F.col("_v") >= edge(down + 1)), down + 1).otherwise(down)
    counts = (
        _with_bounds(vals, stats, keys, gkeys)
        .withColumn("bin", up)
        .groupBy(*gkeys, "bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    grid = stats.select(*gkeys, "_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, [*gkeys, "bin"], "left").select(
        *keys,
        F.col("bin").cast("int").alias("bin"),
        edge(F.col("bin")).alias("bin_start"),
        edge(F.col("bin") + 1).alias("bin_end"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )
    return out


def kernel_density(
    df: DataFrame,
    keys: Sequence[str],
    col: str,
    *,
    points: int = 200,
    bins: int = 50,
) -> DataFrame:
    """Gaussian kernel density of ``col`` per group on ``points`` grid points from min to max.

    Bandwidth is Scott's rule, ``s * n^(-1/5)``.  ``count_scale`` rescales the curve to the
    counts of a ``bins``-bin histogram.  Groups with fewer than two values or no spread have no
    rows.  Each value contributes to every grid point inside a partial aggregate, so only
    ``points`` partial sums per group and partition are shuffled.
    """
    vals = df.select(*keys, F.col(col).alias("_v")).filter(F.col("_v").isNotNull())
    vals, gkeys = _with_group_key(vals, keys)
    stats = (
        vals.groupBy(*gkeys)
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.stddev_samp("_v").alias("_s"),
            F.min("_v").alias("_lo"),
            F.max("_v").alias("_hi"),
        )
        .filter((F.col("_n") >= 2) & (F.col("_s") > 0))
        .withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    )
    grid_x = F.col("_lo") + F.col("point") * (F.col("_hi") - F.col("_lo")) / F.lit(float(points - 1))
    z = (grid_x - F.col("_v")) / F.col("_h")
    kernel = F.exp(F.lit(-0.5) * z * z) / F.lit(math.sqrt(2.0 * math.pi))
    # Equal values have equal kernels, so each is computed once and weighed by its count.
    weighed = vals.groupBy(*gkeys, "_v").agg(F.count(F.lit(1)).alias("_w"))
    sums = (
        _with_bounds(weighed, stats, keys, gkeys)
        .withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
        .groupBy(*gkeys, "point", "_n", "_h", "_lo", "_hi")
        .agg(F.sum(kernel * F.col("_w")).alias("_k"))
    )
    density = F.col("_k") / (F.col("_n") * F.col("_h"))
    return sums.select(
        *keys,
        F.col("point").cast("int").alias("point"),
        grid_x.alias("x"),
        density.alias("density"),
        (density * F.col("_n") * (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))).alias("count_scale"),
    )


def qq_points(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Sorted values against standard normal quantiles (Filliben plotting positions).

    ``m_n = 0.5^(1/n)``, ``m_1 = 1 - m_n`` and ``m_i = (i - 0.3175) / (n + 0.365)`` otherwise.
    """
    work = Workspace(df.sparkSession, "qq_points")
    framed = ranked_values(df, keys, col, work)
    i = F.col("_pos") + 1
    n = F.col("n_rows").cast("double")
    last = F.pow(F.lit(0.5), F.lit(1.0) / n)
    m = (
        F.when(i == F.col("n_rows"), last)
        .when(i == 1, F.lit(1.0) - last)
        .otherwise((i.cast("double") - F.lit(0.3175)) / (n + F.lit(0.365)))
    )
    points = framed.select(
        *keys,
        i.cast("long").alias("i"),
        inverse_normal_cdf(m).alias("theoretical"),
        F.col("_v").alias("ordered"),
    )
    return work.result(points)


def line_fit(df: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Least-squares line ``y = intercept + slope * x`` and Pearson r, per group, guarded.

    slope and intercept are NULL below two rows or when x is constant; r is NULL below two rows
    or when either column is constant.
    """
    agg = _grouped(df, keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_sxx(F.col(y), F.col(x)).alias("_sxx"),
        F.regr_syy(F.col(y), F.col(x)).alias("_syy"),
        F.regr_sxy(F.col(y), F.col(x)).alias("_sxy"),
        F.regr_avgx(F.col(y), F.col(x)).alias("_ax"),
        F.regr_avgy(F.col(y), F.col(x)).alias("_ay"),
        F.regr_count(F.col(y), F.col(x)).alias("_m"),
    )
    ok_x = (F.col("_m") >= 2) & (F.col("_sxx") > 0)
    slope = F.when(ok_x, F.col("_sxy") / F.col("_sxx"))
    intercept = F.when(ok_x, F.col("_ay") - F.col("_sxy") / F.col("_sxx") * F.col("_ax"))
    r = F.when(ok_x & (F.col("_syy") > 0), F.col("_sxy") / F.sqrt(F.col("_sxx") * F.col("_syy")))
    return agg.select(
        *keys,
        "n",
        slope.cast("double").alias("slope"),
        intercept.cast("double").alias("intercept"),
        r.cast("double").alias("r"),
    )
