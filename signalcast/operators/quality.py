"""Data-quality reports over the raw and cleaned feeds, per series.

Every report is a chain of hash aggregates whose first level is keyed by (series_id, ts) or
finer, so even a series holding a large share of all rows is spread over every partition, and
partial aggregation folds repeated rows before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalcast.operators.sequence import DEFAULT_ROWS_PER_BLOCK, sequence_frame

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def late_arrivals(signal: DataFrame, allowed_delay_seconds: int = 2 * 86_400) -> DataFrame:
    """Per series: rows, rows that arrived later than allowed, and the worst delay in seconds.

    The delay is ``ingested_at - ts``; whole seconds are rounded down, so an early row gives a
    negative value.
    """
    micros = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("ingested_at"))
    rows = signal.select("series_id", micros.alias("_d"))
    agg = rows.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when(F.col("_d") > F.lit(allowed_delay_seconds * MICROS_PER_SECOND), 1).otherwise(0))
        .cast("long")
        .alias("late_rows"),
        F.max("_d").alias("_max"),
    )
    seconds = F.expr(f"(_max - pmod(_max, {MICROS_PER_SECOND})) div {MICROS_PER_SECOND}")
    return agg.select("series_id", "n_rows", "late_rows", seconds.cast("long").alias("max_delay_seconds"))


def repeat_counts(df: DataFrame, key_cols: list[str], value_cols: list[str]) -> DataFrame:
    """Per key: ``_r`` rows and ``_d`` distinct rows (NULL equals NULL, NaN equals NaN)."""
    exact = df.groupBy(*key_cols, *value_cols).agg(F.count(F.lit(1)).alias("_c"))
    return exact.groupBy(*key_cols).agg(
        F.sum("_c").alias("_r"), F.count(F.lit(1)).alias("_d")
    )


def duplicate_observations(signal: DataFrame) -> DataFrame:
    """Per series: times delivered more than once, exact re-sends and corrections."""
    per_time = repeat_counts(signal, ["series_id", "ts"], ["data", "ingested_at"])
    return per_time.groupBy("series_id").agg(
        F.sum(F.when(F.col("_r") > 1, 1).otherwise(0)).cast("long").alias("repeated_times"),
        F.sum(F.col("_r") - F.col("_d")).cast("long").alias("resend_rows"),
        F.sum(F.col("_d") - 1).cast("long").alias("correction_rows"),
    )


def series_coverage(clean: DataFrame) -> DataFrame:
    """Per series: first and last time, number of times and how many carry no value."""
    return clean.groupBy("series_id").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("n_times"),
        F.sum(F.when(F.col("data").isNull(), 1).otherwise(0)).cast("long").alias("n_missing"),
    )


def calendar_gaps(
    clean: DataFrame,
    *,
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
    stage: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Per series: observed days, gaps between consecutive observed days and their sizes.

    Consecutive days come from the block-wise ordering, so a long series is not one task.
    ``stage``, when given, materializes the distinct days, which the ordering reads three times.
    """
    days = clean.select("series_id", F.to_date("ts").alias("day")).distinct()
    if stage is not None:
        days = stage(days)
    framed = sequence_frame(days, ["series_id"], ["day"], prev_col="day", rows_per_block=rows_per_block)
    diff = F.datediff(F.col("day"), F.col("day_prev"))
    return (
        framed.withColumn("_diff", diff)
        .groupBy("series_id")
        .agg(
            F.count(F.lit(1)).alias("n_days"),
            F.sum(F.when(F.col("_diff") > 1, 1).otherwise(0)).cast("long").alias("n_gaps"),
            F.sum(F.when(F.col("_diff") > 1, F.col("_diff") - 1).otherwise(0)).cast("long").alias("missing_days"),
            F.max("_diff").cast("long").alias("longest_gap_days"),
        )
    )


def price_quality(raw: DataFrame) -> DataFrame:
    """Per series: rows, NaN and NULL prices, distinct times, re-sends and corrections."""
    exact = raw.groupBy("series_id", "ts", "price", "ingested_at").agg(F.count(F.lit(1)).alias("_c"))
    per_time = exact.groupBy("series_id", "ts").agg(
        F.sum("_c").alias("_r"),
        F.count(F.lit(1)).alias("_d"),
        F.sum(F.when(F.isnan("price"), F.col("_c")).otherwise(0)).alias("_nan"),
        F.sum(F.when(F.col("price").isNull(), F.col("_c")).otherwise(0)).alias("_null"),
    )
    return per_time.groupBy("series_id").agg(
        F.sum("_r").cast("long").alias("n_rows"),
        F.sum("_nan").cast("long").alias("n_nan"),
        F.sum("_null").cast("long").alias("n_null"),
        F.count(F.lit(1)).alias("n_times"),
        F.sum(F.col("_r") - F.col("_d")).cast("long").alias("resend_rows"),
        F.sum(F.col("_d") - 1).cast("long").alias("correction_rows"),
    )
