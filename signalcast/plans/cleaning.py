"""Jobs that read and clean the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalcast.plans import inputs
from signalcast.session import new_path
from signalcast.sources.files import read_series_files
from signalcast.sources.signal import quarantine_signal_rows as quarantine


def load_signal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw signal rows with parsed time and value; rows whose time does not parse are left out."""
    return inputs.signal_rows(spark, tables_dir)


def quarantine_signal_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signal rows whose time or value cannot be read, with the reason, written to their own table."""
    path = new_path(spark, "quarantine")
    quarantine(inputs.raw_signal(spark, tables_dir)).write.mode("error").parquet(path)
    return spark.read.parquet(path)


def latest_signal_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current value per series and time, after re-sends and corrections."""
    return inputs.clean_signal(spark, tables_dir)


def load_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current price per series and time; NaN prices read as missing."""
    return inputs.clean_prices(spark, tables_dir)


def import_series(spark: SparkSession, signal_path: str, prices_path: str) -> DataFrame:
    """Dated signal (``Date``, ``Series``, ``Data``) and price (``Price``) files in one table, told apart by ``kind``."""
    kinds = {"signal": read_series_files(spark, signal_path, "Data"), "price": read_series_files(spark, prices_path, "Price")}
    signal, price = (rows.select(F.lit(kind).alias("kind"), "series_id", "ts", "value") for kind, rows in kinds.items())
    return signal.unionByName(price)


# Reference SQL (DuckDB) over the raw tables, compared with these jobs by the tests.
LOAD_SIGNAL_SQL = inputs.with_ctes(inputs.CLEAN_SIGNAL_CTES) + "SELECT * FROM signal_rows"
QUARANTINE_SIGNAL_ROWS_SQL = inputs.with_ctes(inputs.CLEAN_SIGNAL_CTES) + (
    "SELECT series_id, obs_date, data, ingested_at, reason FROM parsed_signal WHERE reason IS NOT NULL"
)
LATEST_SIGNAL_VALUES_SQL = inputs.with_ctes(inputs.CLEAN_SIGNAL_CTES) + "SELECT * FROM clean_signal"
LOAD_PRICES_SQL = inputs.with_ctes(inputs.CLEAN_PRICES_CTES) + "SELECT * FROM clean_prices"
