"""Arrow batches of bounded size for texts."""

from __future__ import annotations

from pyspark.sql import SparkSession

BYTES_PER_BATCH = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession, most: str = "8m") -> None:
    """Lets tasks send Python at most ``most`` bytes at once, unless the session names a limit itself.

    Texts differ in length by orders of magnitude, so Spark's limit on rows does not bound a batch's memory.
    """
    if spark.conf.get(BYTES_PER_BATCH, None) is None:
        spark.conf.set(BYTES_PER_BATCH, most)
