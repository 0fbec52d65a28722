"""Time-ordered splits and per-series top rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalcast.operators.sequence import DEFAULT_ROWS_PER_BLOCK, sequence_frame

TRAIN = "train"
TEST = "test"


def chronological_split(
    df: DataFrame,
    fraction: float = 0.8,
    keys: Sequence[str] = ("series_id",),
    order_col: str = "ts",
    *,
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """Adds ``split``: the first ``floor(n * fraction)`` rows of each series are 'train'.

    ``n * fraction`` is computed in double precision, as a float product would be (100 rows at
    0.29 give 28).  There is no randomness, so the same rows always split the same way, and every
    training row of a series is earlier than every test row.
    """
    framed = sequence_frame(
        df, list(keys), [order_col], with_count=True, position_col="_pos", rows_per_block=rows_per_block
    )
    k = F.floor(F.col("n_rows").cast("double") * F.lit(float(fraction)))
    return framed.withColumn(
        "split", F.when(F.col("_pos") < k, F.lit(TRAIN)).otherwise(F.lit(TEST))
    ).drop("_pos", "n_rows")


def split_starts(df: DataFrame, fraction: float = 0.8, *, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """``series_id, first_test``: the time of each series' first test row, for a table with one row per ``(series_id, ts)``.

    With :func:`split_at` this gives the split of :func:`chronological_split`, but shuffles only two columns of the rows.
    """
    times = df.select("series_id", "ts")
    framed = sequence_frame(times, ["series_id"], ["ts"], with_count=True, position_col="_pos", rows_per_block=rows_per_block)
    first = F.col("_pos") == F.floor(F.col("n_rows").cast("double") * F.lit(float(fraction)))
    return framed.where(first).select("series_id", F.col("ts").alias("first_test"))


def split_at(df: DataFrame, starts: DataFrame) -> DataFrame:
    """Adds ``split``: rows from their series' ``first_test`` on are 'test', all others 'train'."""
    tested = F.col("ts") >= F.col("first_test")
    return df.join(starts, "series_id", "left").withColumn("split", F.when(tested, F.lit(TEST)).otherwise(F.lit(TRAIN))).drop("first_test")


def first_rows(df: DataFrame, keys: Sequence[str], order_col: str, n: int) -> DataFrame:
    """The ``n`` earliest rows of each key.

    A ``row_number() <= n`` filter is planned as a per-partition group limit before the shuffle,
    so at most ``n`` rows per key and input partition are moved, however large a key is.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).asc())
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn")
