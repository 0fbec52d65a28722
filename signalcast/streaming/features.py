"""An incrementally maintained feature table fed by the signal and price streams.

Both streams are read into one schema and processed together.  Each micro-batch first stores its
observations under its batch number (rewritten identically if the batch is run again), then
updates the feature table from the earliest year that they change; see :mod:`signalcast.plans.maintenance`.  Late
rows and corrections therefore change exactly the rows they affect: later fills, lags, rolling values,
row numbers and price changes of their series, and rows entering or leaving the null filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalcast.plans.maintenance import BUCKET, DEFAULT_BUCKETS, OBSERVATION_SCHEMA, YEAR, observations, update_features


def start_incremental_features(
    spark: SparkSession,
    signal: DataFrame,
    prices: DataFrame,
    raw_path: str,
    table_path: str,
    checkpoint_path: str,
    *,
    n_buckets: int = DEFAULT_BUCKETS,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts the stream that keeps ``table_path`` equal to the features of all rows seen."""

    def process(batch: DataFrame, epoch_id: int) -> None:
        spread = batch.hint("rebalance", F.col(BUCKET), F.col(YEAR))
        spread.write.mode("overwrite").partitionBy(BUCKET, YEAR).parquet(f"{raw_path}/batch={epoch_id}")
        stored = spark.read.schema(f"{OBSERVATION_SCHEMA}, batch bigint").parquet(raw_path).where(F.col("batch") <= epoch_id)
        update_features(spark, stored, stored.where(F.col("batch") == epoch_id), table_path, f"batch-{epoch_id}", n_buckets)

    rows = observations(signal, prices, n_buckets)
    writer = rows.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(process)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
