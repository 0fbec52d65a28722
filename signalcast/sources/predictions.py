"""Prediction tables as CSV folders with a header line and the row label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Options that make a CSV round trip exact: full microsecond timestamps and the textual forms
# the writer uses for NaN and the infinities.
_CSV_OPTIONS = {
    "header": "true",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "nanValue": "NaN",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
}

PREDICTION_SCHEMA = (
    "row_label bigint, series_id bigint, ts timestamp_ntz, data_lag1 double, "
    "data_change_prev_day double, data_rolling_mean double, actual double, predicted double, "
    "residual double"
)
# What a training run writes for its held-out rows.
TEST_PREDICTION_SCHEMA = (
    "series_id bigint, row_id bigint, ts timestamp_ntz, data_lag1 double, data_change_prev_day double, "
    "data_rolling_mean double, actual double, predicted double, residual double"
)
RUN_PREDICTION_SCHEMA = PREDICTION_SCHEMA + ", run_id bigint"


def write_predictions_csv(df: DataFrame, path: str, *, by_run: bool = False) -> None:
    """Writes prediction rows as CSV with a header; ``by_run`` gives one folder per ``run_id``."""
    writer = df.write.mode("error").options(**_CSV_OPTIONS)
    if by_run:
        writer = writer.partitionBy("run_id")
    writer.csv(path)


def read_predictions_csv(
    spark: SparkSession, path: str, *, by_run: bool = False, schema: str | None = None
) -> DataFrame:
    """Reads prediction CSVs back with declared types, matching columns by the names in the header."""
    declared = StructType.fromDDL(schema or (RUN_PREDICTION_SCHEMA if by_run else PREDICTION_SCHEMA))
    text = read_named_csv(spark, path)
    return text.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in declared))


def read_named_csv(spark: SparkSession, path: str) -> DataFrame:
    """CSV files with a header, every column as text under its own name.

    Files whose headers differ from the first one's raise an error when they are read, instead of
    giving values of another column.
    """
    header = spark.read.options(header="true", inferSchema="false").csv(path)
    return spark.read.schema(header.schema).options(header="true", enforceSchema="false").csv(path)
