"""Streaming jobs run over a folder of input tables until every available file is processed.

Each job starts its query with an ``availableNow`` trigger under a new checkpoint in the shared
folder, waits for it, and returns the table the query maintains.  The same query functions in
:mod:`signalcast.streaming` run continuously with a processing-time trigger in production.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalcast.plans.maintenance import read_feature_table
from signalcast.plans.scoring import SCORED_COLUMNS, base_bundle
from signalcast.session import new_path
from signalcast.streaming import jobs, snapshots
from signalcast.streaming.features import start_incremental_features
from signalcast.streaming.sources import table_stream


def score_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring requests scored as they arrive with the base bundle loaded once; appended to a sink."""
    bundle = base_bundle(spark, tables_dir)
    root = new_path(spark, "score_stream")
    query = jobs.start_scoring(
        table_stream(spark, tables_dir, "score_requests"),
        bundle,
        f"{root}/sink",
        f"{root}/checkpoint",
    )
    query.awaitTermination()
    return spark.read.parquet(f"{root}/sink").select(*SCORED_COLUMNS)


def stream_signal_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running per-series counts of unreadable times and values and missing values."""
    root = new_path(spark, "signal_quality")
    query = jobs.start_signal_quality(
        spark,
        table_stream(spark, tables_dir, "signal_points"),
        f"{root}/table",
        f"{root}/checkpoint",
    )
    query.awaitTermination()
    return snapshots.read_latest(spark, f"{root}/table", jobs.SIGNAL_QUALITY_SCHEMA)


def request_errors_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly counts of received, invalid and series-less requests, late rows in their own hour."""
    root = new_path(spark, "request_errors")
    query = jobs.start_request_errors(
        spark,
        table_stream(spark, tables_dir, "score_requests"),
        f"{root}/table",
        f"{root}/checkpoint",
    )
    query.awaitTermination()
    return snapshots.read_latest(spark, f"{root}/table", jobs.REQUEST_ERRORS_SCHEMA)


def request_dedupe_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring requests once per request id, de-duplicated as they arrive, also across restarts."""
    root = new_path(spark, "request_dedupe")
    requests = table_stream(spark, tables_dir, "score_requests")
    jobs.start_request_dedupe(requests, f"{root}/sink", f"{root}/checkpoint").awaitTermination()
    return spark.read.schema(requests.schema).parquet(f"{root}/sink").select("request_id", "series_id", "received_at", "payload")


def incremental_build_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table maintained from the signal and price streams."""
    root = new_path(spark, "incremental_features")
    query = start_incremental_features(
        spark,
        table_stream(spark, tables_dir, "signal_points"),
        table_stream(spark, tables_dir, "price_points"),
        f"{root}/raw",
        f"{root}/table",
        f"{root}/checkpoint",
    )
    query.awaitTermination()
    return read_feature_table(spark, f"{root}/table")
