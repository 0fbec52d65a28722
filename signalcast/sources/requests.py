"""Scoring requests: JSON bodies checked for the three numeric model inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalcast.functions.scalar import DECIMAL_PATTERN, finite_or_null, json_object, strip_ws

# Fields a scoring request must carry, in model order.
REQUEST_FIELDS = ("data_lag1", "data_change_prev_day", "data_rolling_mean")
PAYLOAD_ERROR = "payload"


def validate_requests(df: DataFrame, fields: Sequence[str] = REQUEST_FIELDS, payload: str = "payload") -> DataFrame:
    """Adds one double per field, ``valid`` and ``errors`` (sorted names of invalid fields).

    Field names match exactly, case included, and other fields are ignored.  A NULL, empty or
    incomplete body, or one that is not a JSON object, gives ``errors = ['payload']``.  Values are
    NULL for invalid fields and invalid bodies.  Parsing is the built-in JSON reader, so it runs
    in the JVM per batch, never as Python per row.
    """
    out = df.withColumn("_doc", json_object(payload, fields)).withColumn("_obj", F.col("_doc").isNotNull())
    for name in fields:
        text = strip_ws(F.col(f"_doc.{name}"))
        number = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
        out = out.withColumn("_raw", number).withColumn(name, finite_or_null("_raw")).drop("_raw")
    field_errors = F.array_compact(
        F.array(*[F.when(F.col(name).isNull(), F.lit(name)) for name in fields])
    )
    errors = F.when(F.col("_obj"), F.array_sort(field_errors)).otherwise(F.array(F.lit(PAYLOAD_ERROR)))
    return (
        out.withColumn("errors", errors)
        .withColumn("valid", F.size("errors") == 0)
        .drop("_doc", "_obj")
    )


def dedupe_requests(df: DataFrame, key: str = "request_id") -> DataFrame:
    """One row per request id; a redelivery repeats the whole row, so any copy will do."""
    return df.dropDuplicates([key])
