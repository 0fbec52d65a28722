"""Ordered operations over keyed series that stay parallel when one series is huge.

A plain ``Window.partitionBy(key)`` puts a whole series into one task, so a series holding a
third of all rows would run on one core.  These operators split every series into *blocks*:

* ``sequence_frame`` cuts each series into time blocks whose width adapts to the series'
  density (about ``rows_per_block`` rows each), works inside each block with windows
  partitioned by ``(key, block)``, and stitches blocks together through a small per-block
  summary table (row counts, last and first known values).  That gives each row its position
  in the series, forward and backward fills and the previous row's value, exactly as a single
  window over the whole series would.
* ``with_lookback`` numbers rows into position blocks and copies the last ``depth`` rows of
  each block into the next one, so that window functions looking ``depth`` rows back can run
  per block; the copies are dropped afterwards.

The block summary has about ``rows / rows_per_block`` rows per series, so the windows over it
are small; the join back to the rows is keyed like the per-block window that follows, so a
sort-merge join shares that window's shuffle (adaptive execution broadcasts the summary instead
when it is measured small).  Results do not depend on input partitioning: blocks come from
values, never from partition ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_BLOCK = 1 << 20
_EPOCH = "1970-01-01 00:00:00"


def order_number(df: DataFrame, col: str) -> Column:
    """A numeric, order-preserving image of ``col`` used to cut blocks."""
    dtype = dict(df.dtypes)[col]
    if dtype.startswith("timestamp"):
        epoch = F.lit(_EPOCH).cast(dtype)
        return F.timestamp_diff("MICROSECOND", epoch, F.col(col)).cast("double")
    if dtype == "date":
        return F.datediff(F.col(col), F.lit("1970-01-01").cast("date")).cast("double")
    return F.col(col).cast("double")


def with_time_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
    block_col: str = "_blk",
) -> DataFrame:
    """Adds ``block_col``: a block number that never decreases along ``order_col`` in a series.

    A series with ``n > rows_per_block`` rows gets ``ceil(n / rows_per_block)`` equal-width
    ranges between its first and last order value; every other series is one block.  Only the
    long series need statistics, and there are at most ``total rows / rows_per_block`` of them,
    so that small table is broadcast with a proven bound and the rows are never shuffled to meet
    it.  Equal order values always share a block.
    """
    keys = list(keys)
    v = df.withColumn("_ov", order_number(df, order_col))
    finite = F.when(~F.isnan("_ov") & (F.abs("_ov") < F.lit(float("inf"))), F.col("_ov"))
    long_series = (
        v.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"), F.min(finite).alias("_lo"), F.max(finite).alias("_hi"))
        .filter(F.col("_n") > F.lit(rows_per_block))
        .withColumn("_nb", F.ceil(F.col("_n") / F.lit(float(rows_per_block))))
        .withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.col("_nb"))
        .select(*keys, "_lo", "_w", "_nb")
    )
    raw_block = F.floor((F.col("_ov") - F.col("_lo")) / F.col("_w"))
    block = (
        F.when(F.col("_nb").isNull(), F.lit(0))
        .when(F.col("_ov") < F.col("_lo"), F.lit(0))
        .when(F.col("_ov") > F.col("_lo") + F.col("_w") * F.col("_nb"), F.col("_nb") - 1)
        .when(F.col("_w") > 0, F.least(raw_block, F.col("_nb") - 1))
        .otherwise(F.lit(0))
    )
    return (
        v.join(F.broadcast(long_series), keys, "left")
        .withColumn(block_col, F.coalesce(block, F.lit(0)).cast("long"))
        .drop("_ov", "_lo", "_w", "_nb")
    )


def sequence_frame(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str | Column],
    *,
    fill_col: str | None = None,
    backward: bool = False,
    prev_col: str | None = None,
    with_count: bool = False,
    position_col: str = "position",
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """Adds the position of each row in its series and, optionally, fills and the previous value.

    Columns added:

    * ``position_col``: 0-based rank in the series by ``order_cols`` (ties broken arbitrarily).
    * ``n_rows`` when ``with_count``: the series' row count.
    * ``{fill_col}_ffill``: the value itself, else the last earlier non-null value, else NULL.
    * ``{fill_col}_first``: the series' first non-null value (fills leading gaps).
    * ``{fill_col}_bfill`` when ``backward``: the value, else the next later non-null value.
    * ``{prev_col}_prev``: the value of the previous row of the series (NULL for the first).

    The first of ``order_cols`` must be a column name; it decides the block.
    """
    keys = list(keys)
    order_exprs = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    first_order = order_cols[0]
    assert isinstance(first_order, str), "the first order column must be a column name"
    b = with_time_blocks(df, keys, first_order, rows_per_block)
    # A single order column keeps the block summary a hash aggregate with fixed-width buffers.
    order_key = order_exprs[0] if len(order_exprs) == 1 else F.struct(*order_exprs)

    summary_aggs = [F.count(F.lit(1)).alias("_bn")]
    if fill_col is not None:
        known = F.col(fill_col).isNotNull()
        summary_aggs += [
            F.max_by(F.col(fill_col), F.when(known, order_key)).alias("_b_last"),
            F.min_by(F.col(fill_col), F.when(known, order_key)).alias("_b_first"),
        ]
    if prev_col is not None:
        summary_aggs.append(F.max_by(F.col(prev_col), order_key).alias("_b_tail"))
    summary = b.groupBy(*keys, "_blk").agg(*summary_aggs)

    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ordered = Window.partitionBy(*keys).orderBy("_blk")
    carry_cols = [F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_off")]
    if with_count:
        carry_cols.append(F.sum("_bn").over(whole).alias("n_rows"))
    if fill_col is not None:
        after = Window.partitionBy(*keys).orderBy(F.col("_blk").desc()).rowsBetween(
            Window.unboundedPreceding, -1
        )
        carry_cols += [
            F.last("_b_last", ignorenulls=True).over(before).alias("_carry_ffill"),
            F.first("_b_first", ignorenulls=True).over(whole).alias(f"{fill_col}_first"),
        ]
        if backward:
            carry_cols.append(F.last("_b_first", ignorenulls=True).over(after).alias("_carry_bfill"))
    if prev_col is not None:
        carry_cols.append(F.lag("_b_tail", 1).over(ordered).alias("_carry_prev"))
    carries = summary.select(*keys, "_blk", *carry_cols)

    rows = b.join(carries, [*keys, "_blk"], "inner")
    in_block = Window.partitionBy(*keys, "_blk").orderBy(*order_exprs)
    out = rows.withColumn(position_col, F.col("_off") + F.row_number().over(in_block) - 1)
    drop = ["_blk", "_off"]
    if fill_col is not None:
        running = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        out = out.withColumn(
            f"{fill_col}_ffill",
            F.coalesce(F.last(fill_col, ignorenulls=True).over(running), F.col("_carry_ffill")),
        )
        drop.append("_carry_ffill")
        if backward:
            desc = Window.partitionBy(*keys, "_blk").orderBy(*[e.desc() for e in order_exprs])
            running_desc = desc.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            out = out.withColumn(
                f"{fill_col}_bfill",
                F.coalesce(F.last(fill_col, ignorenulls=True).over(running_desc), F.col("_carry_bfill")),
            )
            drop.append("_carry_bfill")
    if prev_col is not None:
        first_in_block = F.row_number().over(in_block) == 1
        out = out.withColumn(
            f"{prev_col}_prev",
            F.when(first_in_block, F.col("_carry_prev")).otherwise(F.lag(prev_col, 1).over(in_block)),
        )
        drop.append("_carry_prev")
    return out.drop(*drop)


def with_lookback(
    df: DataFrame,
    position_col: str,
    depth: int,
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """Adds ``_pblk`` and ``_halo`` so that windows over ``(key, _pblk)`` see ``depth`` rows back.

    Rows are grouped by ``position div B`` (``B >= depth``); the last ``depth`` rows of each block
    are emitted a second time, flagged ``_halo``, as the head of the next block.  A window
    partitioned by the series key and ``_pblk`` and ordered by position then sees, for every
    non-halo row, all rows up to ``depth`` positions back.  Filter ``~_halo`` afterwards.
    """
    size = max(int(rows_per_block), int(depth), 1)
    pos = F.col(position_col)
    tail = F.pmod(pos, F.lit(size)) >= F.lit(size - depth)
    copies = F.when(tail, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    return (
        df.withColumn("_copy", F.explode(copies))
        .withColumn("_pblk", F.floor(pos / F.lit(size)).cast("long") + F.col("_copy"))
        .withColumn("_halo", F.col("_copy") == 1)
        .drop("_copy")
    )
