"""Streaming queries.  Each returns a started ``StreamingQuery`` writing to a sink under a
checkpoint, so stopping it and starting it again with the same paths resumes without loss or
repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalcast.functions.scalar import instant_to_ntz, is_missing_text, ntz_to_instant
from signalcast.operators import model as mdl
from signalcast.plans.scoring import score_requests
from signalcast.sources import requests as req
from signalcast.sources.signal import BAD_DATE, BAD_VALUE, with_parsed_signal
from signalcast.streaming import snapshots

# How late an out-of-order request may arrive and still be counted in its hour.
REQUEST_LATENESS = "3 days"

SIGNAL_QUALITY_SCHEMA = (
    "series_id bigint, n_rows bigint, n_bad_date bigint, n_bad_value bigint, "
    "n_missing_value bigint, last_ingested_at timestamp_ntz"
)
REQUEST_ERRORS_SCHEMA = "hour_start timestamp_ntz, n_requests bigint, n_invalid bigint, n_no_series bigint"


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def start_scoring(
    requests: DataFrame,
    bundle: mdl.Bundle,
    sink_path: str,
    checkpoint_path: str,
    *,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Scores requests as they arrive and appends them to a Parquet sink.

    The bundle is loaded once by the caller and captured in the plan; the query is a stateless
    projection, so its checkpoint holds only source progress, and the file sink commits each
    batch exactly once.
    """
    scored = score_requests(requests, bundle)
    writer = scored.writeStream.format("parquet").option("checkpointLocation", checkpoint_path).outputMode("append")
    return _trigger(writer, available_now, processing_time).start(sink_path)


def start_request_dedupe(
    requests: DataFrame,
    sink_path: str,
    checkpoint_path: str,
    *,
    available_now: bool = True,
) -> StreamingQuery:
    """Emits each request id once, however late its first delivery or a redelivery arrives.

    A redelivery repeats the whole row, ``received_at`` included, so a batch only has to be compared
    with what the sink already holds for the batch's own days.  The sink, partitioned by day, is
    the memory of what was emitted: it survives restarts, and a batch that is run again after a
    failure finds its own rows there.
    """
    spark = requests.sparkSession
    day = F.coalesce(F.to_date("received_at").cast("string"), F.lit("none")).alias("day")
    held = spark.createDataFrame([], requests.schema).select("*", day)
    held.write.mode("append").partitionBy("day").parquet(sink_path)

    def write(batch: DataFrame, epoch_id: int) -> None:
        new = batch.select("*", day).dropDuplicates(["request_id"])
        days = [r[0] for r in new.select("day").distinct().collect()]
        seen = spark.read.schema(held.schema).parquet(sink_path).where(F.col("day").isin(days))
        fresh = new.join(seen.select("request_id"), "request_id", "left_anti").select(held.columns)
        fresh.write.mode("append").partitionBy("day").parquet(sink_path)

    writer = requests.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(write)
    return _trigger(writer, available_now, None).start()


def signal_quality_counts(signal: DataFrame) -> DataFrame:
    """Per-series counts of unreadable times, unreadable values and missing values."""
    parsed = with_parsed_signal(signal)
    missing = F.col("reason").isNull() & is_missing_text("data")
    return parsed.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when(F.col("reason") == BAD_DATE, 1).otherwise(0)).cast("long").alias("n_bad_date"),
        F.sum(F.when(F.col("reason") == BAD_VALUE, 1).otherwise(0)).cast("long").alias("n_bad_value"),
        F.sum(F.when(missing, 1).otherwise(0)).cast("long").alias("n_missing_value"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def start_signal_quality(
    spark: SparkSession,
    signal: DataFrame,
    table_path: str,
    checkpoint_path: str,
    *,
    available_now: bool = True,
) -> StreamingQuery:
    """Keeps a per-series quality table current; each batch upserts the series it changed."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        snapshots.upsert(spark, table_path, batch, ["series_id"], epoch_id)

    writer = (
        signal_quality_counts(signal)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(write)
    )
    return _trigger(writer, available_now, None).start()


def request_error_counts(requests: DataFrame, lateness: str = REQUEST_LATENESS) -> DataFrame:
    """Hourly received, invalid and series-less request counts, tolerating ``lateness``."""
    checked = req.validate_requests(requests).withColumn("_event_time", ntz_to_instant("received_at"))
    return (
        checked.withWatermark("_event_time", lateness)
        .groupBy(F.window("_event_time", "1 hour"))
        .agg(
            F.count(F.lit(1)).alias("n_requests"),
            F.sum(F.when(~F.col("valid"), 1).otherwise(0)).cast("long").alias("n_invalid"),
            F.sum(F.when(F.col("series_id").isNull(), 1).otherwise(0)).cast("long").alias("n_no_series"),
        )
        .select(instant_to_ntz("window.start").alias("hour_start"), "n_requests", "n_invalid", "n_no_series")
    )


def start_request_errors(
    spark: SparkSession,
    requests: DataFrame,
    table_path: str,
    checkpoint_path: str,
    *,
    lateness: str = REQUEST_LATENESS,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintains hourly request counts; each batch upserts the hours whose counts changed."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        snapshots.upsert(spark, table_path, batch, ["hour_start"], epoch_id)

    writer = (
        request_error_counts(requests, lateness)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(write)
    )
    return _trigger(writer, available_now, None).start()
