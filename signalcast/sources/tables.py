"""Declared schemas of the raw input tables and a reader that enforces them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw feeds keep every text column as a string; parsing is an explicit, audited step.
SCHEMAS = {
    "signal_points": "series_id bigint, obs_date string, data string, ingested_at timestamp_ntz",
    "price_points": "series_id bigint, ts timestamp_ntz, price double, ingested_at timestamp_ntz",
    "score_requests": "request_id bigint, series_id bigint, received_at timestamp_ntz, payload string",
    "forecast_rows": (
        "run_id bigint, row_label bigint, series_id bigint, ts timestamp_ntz, data_lag1 double, "
        "data_change_prev_day double, data_rolling_mean double, actual double, predicted double"
    ),
    "run_metrics": "run_id bigint, written_at timestamp_ntz, file_name string, payload string",
    "sink_batches": "batch_id bigint, written_at timestamp_ntz",
    "served_scores": "request_id bigint, batch_id bigint, predicted_price_change double",
    "events": (
        "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, "
        "props string"
    ),
    "lineitem": "l_quantity double, l_shipdate timestamp_ntz",
    "orders": "o_totalprice double, o_orderdate timestamp_ntz",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Reads one Parquet table of ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
