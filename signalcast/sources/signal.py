"""Signal feed: parse raw text rows, set bad rows aside, and reduce re-sends and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalcast.functions.scalar import (
    is_decimal_text,
    is_missing_text,
    parse_decimal_text,
    parse_obs_time,
    strip_ws,
)

BAD_DATE = "bad_date"
BAD_VALUE = "bad_value"


def with_parsed_signal(raw: DataFrame) -> DataFrame:
    """Adds ``ts``, ``value`` and ``reason`` (NULL for a good row) to raw signal rows.

    A row whose time does not parse is ``bad_date``; otherwise a row whose value text is neither
    missing nor a decimal number is ``bad_value``.  Missing values are not faults.
    The texts are trimmed once into helper columns, so each row runs every pattern only once.
    """
    trimmed = raw.withColumn("_t", strip_ws("obs_date")).withColumn("_v", strip_ws("data"))
    bad_value = ~is_missing_text("_v", stripped=True) & ~is_decimal_text("_v", stripped=True)
    return (
        trimmed.withColumn("ts", parse_obs_time("_t", stripped=True))
        .withColumn("value", parse_decimal_text("_v", stripped=True))
        .withColumn(
            "reason",
            F.when(F.col("ts").isNull(), F.lit(BAD_DATE)).when(bad_value, F.lit(BAD_VALUE)),
        )
        .drop("_t", "_v")
    )


def load_signal(raw: DataFrame) -> DataFrame:
    """Every raw row whose time parses, with the value parsed; repeated rows stay repeated."""
    parsed = with_parsed_signal(raw)
    return parsed.filter(F.col("ts").isNotNull()).select(
        "series_id", "ts", F.col("value").alias("data"), "ingested_at"
    )


def quarantine_signal_rows(raw: DataFrame) -> DataFrame:
    """Rows with an unreadable time or value, as read, with the reason they were set aside."""
    parsed = with_parsed_signal(raw)
    return parsed.filter(F.col("reason").isNotNull()).select(
        "series_id", "obs_date", "data", "ingested_at", "reason"
    )


def latest_rows(df: DataFrame, keys: list[str], value_col: str) -> DataFrame:
    """One row per key: the greatest ``ingested_at``, then the greatest value with NULL lowest.

    The shuffle is keyed by the full (series, time) key, so even a very hot series spreads over
    all partitions; a ``row_number() = 1`` filter lets Spark drop losing rows per partition before
    the window runs.
    """
    order = Window.partitionBy(*keys).orderBy(F.col("ingested_at").desc(), F.col(value_col).desc_nulls_last())
    return df.withColumn("_rn", F.row_number().over(order)).filter(F.col("_rn") == 1).drop("_rn")


def latest_signal_values(signal: DataFrame) -> DataFrame:
    """One current value per (series_id, ts): the latest delivery wins.

    Among rows with the same greatest ``ingested_at`` the greatest value wins, NULL lowest, so a
    correction to a missing value stays missing.
    """
    return latest_rows(signal.select("series_id", "ts", "data", "ingested_at"), ["series_id", "ts"], "data")
