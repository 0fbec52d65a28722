"""A small result table kept as numbered snapshots and upserted once per micro-batch.

Each micro-batch ``N`` writes snapshot ``version=N`` from the latest earlier snapshot and the
batch's updated rows.  Re-running a batch after a failure rewrites the same snapshot from the
same inputs, so the table is exactly-once together with the stream's checkpoint.  Meant for
tables bounded by keys such as series or hours, not for data rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

VERSION = "version"


def _all_versions(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def latest_version(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    versions = _all_versions(spark, path)
    if versions is None:
        return None
    if before is not None:
        versions = versions.filter(F.col(VERSION) < before)
    row = versions.agg(F.max(VERSION).alias("v")).collect()[0]
    return row["v"]


def upsert(spark: SparkSession, path: str, updates: DataFrame, keys: Sequence[str], epoch_id: int) -> None:
    """Writes snapshot ``epoch_id``: the previous snapshot with ``updates`` replacing equal keys."""
    prev_version = latest_version(spark, path, before=epoch_id)
    merged = updates
    if prev_version is not None:
        prev = (
            spark.read.parquet(path)
            .filter(F.col(VERSION) == prev_version)
            .drop(VERSION)
        )
        merged = prev.join(updates.select(*keys), list(keys), "left_anti").unionByName(updates)
    merged.write.mode("overwrite").parquet(f"{path}/{VERSION}={epoch_id}")


def read_latest(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The newest snapshot, or an empty table of ``schema`` before the first batch."""
    version = latest_version(spark, path)
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).filter(F.col(VERSION) == version).drop(VERSION)
