"""Feature engineering on keyed series: fills, lags, changes, rolling statistics, join and target.

Definitions, for the filled signal ``x`` of one series in time order:

* ``data_lag1`` .. ``data_lag5``: ``x`` one to five rows back (rows, not calendar days).
* ``data_change_prev_day``: ``lag1 - lag2``, the previous step's change (the current row never
  enters).
* ``data_pct_change``: ``x / lag1 - 1``, with signed infinity when ``lag1`` is 0.  It uses the
  current row's value, as the original analysis did.
* ``data_rolling_mean`` / ``data_rolling_std``: mean and sample standard deviation of lags 1-5.
* ``price_change``: price minus the previous *joined* row's price, the model's target.

Features follow the signal's own calendar; the target follows the joined calendar, so lags are
computed before the join and the target after it.  The signal's leading gap is back-filled from
its first known value, which a true forecast would not know; this is kept for parity with the
original analysis.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalcast.functions.scalar import pct_change
from signalcast.operators.sequence import (
    DEFAULT_ROWS_PER_BLOCK,
    sequence_frame,
    with_lookback,
)

LOOKBACK = 5
LAG_COLUMNS = [f"data_lag{k}" for k in range(1, LOOKBACK + 1)]
# The nine model features, in the order of the extended model.
FEATURE_COLUMNS = [
    *LAG_COLUMNS,
    "data_change_prev_day",
    "data_pct_change",
    "data_rolling_mean",
    "data_rolling_std",
]
# The three inputs of the base model and of a scoring request, in model order.
BASE_FEATURES = ["data_lag1", "data_change_prev_day", "data_rolling_mean"]
FEATURE_TABLE_COLUMNS = [
    "series_id",
    "row_id",
    "ts",
    "data",
    *FEATURE_COLUMNS,
    "price",
    "price_change",
]


def fill_signal(
    signal: DataFrame,
    keys: Sequence[str] = ("series_id",),
    order_cols: Sequence[str | Column] = ("ts",),
    value_col: str = "data",
    *,
    backward: bool = False,
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """Adds ``position``, ``{value}_ffill``, ``{value}_first`` (and ``{value}_bfill``) per series."""
    return sequence_frame(
        signal,
        keys,
        list(order_cols),
        fill_col=value_col,
        backward=backward,
        rows_per_block=rows_per_block,
    )


def filled_signal(
    signal: DataFrame,
    keys: Sequence[str] = ("series_id",),
    order_cols: Sequence[str | Column] = ("ts",),
    value_col: str = "data",
    *,
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """Adds ``x``: the value, else the last earlier known value, else the series' first one.

    Rows of series without any known value get NULL ``x``; ``position`` is the row's rank.
    """
    framed = fill_signal(signal, keys, order_cols, value_col, rows_per_block=rows_per_block)
    x = F.coalesce(F.col(f"{value_col}_ffill"), F.col(f"{value_col}_first"))
    return framed.withColumn("x", x).drop(f"{value_col}_ffill", f"{value_col}_first")


def lookback_features(
    df: DataFrame,
    keys: Sequence[str] = ("series_id",),
    value_col: str = "x",
    position_col: str = "position",
    *,
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """Adds the nine features of ``value_col`` by position within each series.

    Runs one window per position block with the previous block's last five rows copied in, so a
    long series is spread over many tasks.
    """
    keys = list(keys)
    framed = with_lookback(df, position_col, LOOKBACK, rows_per_block)
    w = Window.partitionBy(*keys, "_pblk").orderBy(position_col)
    x = F.col(value_col)
    lags = [F.lag(x, k).over(w).alias(name) for k, name in enumerate(LAG_COLUMNS, start=1)]
    with_lags = framed.select("*", *lags).filter(~F.col("_halo")).drop("_pblk", "_halo")
    lag_cols = [F.col(c) for c in LAG_COLUMNS]
    mean = sum(lag_cols[1:], lag_cols[0]) / F.lit(float(LOOKBACK))
    sq = [(c - F.col("data_rolling_mean")) * (c - F.col("data_rolling_mean")) for c in lag_cols]
    var = sum(sq[1:], sq[0]) / F.lit(float(LOOKBACK - 1))
    return (
        with_lags.withColumn("data_change_prev_day", F.col("data_lag1") - F.col("data_lag2"))
        .withColumn("data_pct_change", pct_change(x, F.col("data_lag1")))
        .withColumn("data_rolling_mean", mean)
        .withColumn("data_rolling_std", F.sqrt(var))
    )


def align_series(
    left: DataFrame, right: DataFrame, keys: Sequence[str] = ("series_id", "ts"), *, how: str = "inner"
) -> DataFrame:
    """Equi-join on the series key and the exact time, by default an inner one; NULL values on either side are kept."""
    return left.join(right, list(keys), how)


def target_change(
    aligned: DataFrame,
    keys: Sequence[str] = ("series_id",),
    order_col: str = "ts",
    price_col: str = "price",
    *,
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """Adds ``row_id`` (rank among joined rows) and ``price_change`` (price minus previous price)."""
    framed = sequence_frame(
        aligned,
        keys,
        [order_col],
        prev_col=price_col,
        position_col="row_id",
        rows_per_block=rows_per_block,
    )
    return framed.withColumn("price_change", F.col(price_col) - F.col(f"{price_col}_prev")).drop(
        f"{price_col}_prev"
    )


def build_features(
    signal: DataFrame,
    prices: DataFrame,
    *,
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
    stage: Callable[[DataFrame, str], DataFrame] | None = None,
) -> DataFrame:
    """The feature table from a clean signal and clean prices, one row per (series_id, ts).

    ``signal`` has ``series_id, ts, data`` and ``prices`` has ``series_id, ts, price``, each with
    one row per (series_id, ts).  Steps: join with prices on the exact time; fill on the signal's own
    order; ``row_id`` and ``price_change`` on the order of the joined rows; lags and rolling statistics on the signal's
    order again; finally rows without a price or with any NULL column are dropped (infinities stay).
    The features come last, so that only narrow rows are sorted and moved.

    ``stage(df, name)``, when given, materializes an intermediate result that several later steps
    read (the aligned and the filled rows), for example as a written table.
    """
    stage = stage or (lambda df, name: df)
    priced = prices.select("series_id", "ts", "price", F.lit(True).alias("_priced"))
    aligned = stage(align_series(signal.select("series_id", "ts", "data"), priced, how="left"), "aligned")
    filled = filled_signal(aligned, rows_per_block=rows_per_block).filter(F.col("x").isNotNull())
    filled = stage(filled.drop("data"), "filled")
    targeted = target_change(filled.filter("_priced"), rows_per_block=rows_per_block)
    rows = targeted.unionByName(filled.filter("_priced IS NULL"), allowMissingColumns=True)
    feats = lookback_features(rows, rows_per_block=rows_per_block).filter("_priced").withColumnRenamed("x", "data")
    return drop_incomplete(feats.select(*FEATURE_TABLE_COLUMNS))


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drops rows with a NULL in any of ``subset`` (all columns by default); infinities stay."""
    keep = F.lit(True)
    for c in subset or df.columns:
        keep = keep & F.col(c).isNotNull()
    return df.filter(keep)
