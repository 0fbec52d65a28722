"""Price feed: one current price per series and time."""

from __future__ import annotations

from pyspark.sql import DataFrame

from signalcast.functions.scalar import nan_to_null
from signalcast.sources.signal import latest_rows


def load_prices(raw: DataFrame) -> DataFrame:
    """One current price per (series_id, ts); NaN counts as missing.

    The latest ``ingested_at`` wins, then the greatest price with NULL lowest.  Times are kept
    exactly, so a 16:00 price never meets a midnight signal.
    """
    rows = raw.select("series_id", "ts", nan_to_null("price").alias("price"), "ingested_at")
    return latest_rows(rows, ["series_id", "ts"], "price")
