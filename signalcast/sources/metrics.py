"""Metrics records of training runs: parse stored JSON files and write new ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalcast.functions.scalar import json_object, nan_to_null

BASE_MODEL = "base"
EXTENDED_MODEL = "extended"
EXTENDED_FILE = "metrics_extended.json"

METRICS_FIELDS = ("mse", "r2", "n_samples", "features", "target_transform")
RECORD_SCHEMA = (
    "run_id bigint, model string, mse double, r2 double, n_samples bigint, features array<string>, target_transform boolean"
)
METRICS_COLUMNS = [
    "run_id",
    "written_at",
    "model",
    "readable",
    "mse",
    "rmse",
    "r2",
    "n_samples",
    "features",
    "target_transform",
]


def parse_run_metrics(df: DataFrame, keep: tuple[str, ...] = ("run_id", "written_at")) -> DataFrame:
    """Typed metrics per stored file; ``readable`` is false for a body that is not a complete object.

    ``df`` has ``file_name`` and ``payload`` plus the ``keep`` columns, which pass through first.
    ``model`` is 'extended' for the extended model's file name and 'base' otherwise.  A field of an unexpected type is NULL and leaves the others readable.
    """
    out = df.withColumn("_j", json_object("payload", METRICS_FIELDS, allow_nan=True))

    def number(name: str) -> Column:
        return nan_to_null(F.regexp_replace(f"_j.{name}", '"', "").try_cast("double"))

    by_file = F.when(F.col("file_name") == F.lit(EXTENDED_FILE), F.lit(EXTENDED_MODEL)).otherwise(F.lit(BASE_MODEL))
    return out.select(
        *keep,
        by_file.alias("model"),
        F.col("_j").isNotNull().alias("readable"),
        number("mse").alias("mse"),
        F.sqrt(number("mse")).alias("rmse"),
        number("r2").alias("r2"),
        number("n_samples").cast("long").alias("n_samples"),
        F.from_json("_j.features", "array<string>").alias("features"),
        F.col("_j.target_transform").try_cast("boolean").alias("target_transform"),
    )


def write_metrics(df: DataFrame, path: str) -> None:
    """Writes metrics records as JSON files, one object per line; each says which run and model it describes."""
    df.coalesce(1).write.mode("error").json(path)


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Loads the records that :func:`write_metrics` wrote; a field that a record lacks is NULL."""
    return spark.read.schema(RECORD_SCHEMA).json(path)
