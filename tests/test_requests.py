"""Request bodies at the edges of what counts as one JSON object (made up for the test)."""

import os

import pytest
from pyspark.sql import functions as F

from signalcast.session import new_path
from signalcast.sources.requests import validate_requests
from signalcast.sources.tables import read_table
from signalcast.streaming import jobs
from signalcast.streaming.sources import table_stream

GOOD = '{"data_lag1": 1.5, "data_change_prev_day": "2.25", "data_rolling_mean": 3}'


@pytest.mark.parametrize(
    ("body", "errors"),
    [
        (GOOD, []),
        (GOOD + " ", []),
        (GOOD.replace("{", '{"data_lag1": 9, ', 1), []),
        (GOOD + " xyz", ["payload"]),
        (GOOD + GOOD, ["payload"]),
        (GOOD + "," + GOOD, ["payload"]),
        (f"[{GOOD}]", ["payload"]),
        (GOOD + "]", ["payload"]),
        (GOOD + "] xyz", ["payload"]),
        (GOOD.replace('"data_lag1"', "'data_lag1'"), ["payload"]),
        ("5", ["payload"]),
        ("null", ["payload"]),
        ("{}", ["data_change_prev_day", "data_lag1", "data_rolling_mean"]),
        (GOOD.replace("1.5", "[1.5]"), ["data_lag1"]),
        (GOOD.replace("1.5", "true"), ["data_lag1"]),
        (GOOD.replace("data_lag1", "Data_lag1"), ["data_lag1"]),
        (None, ["payload"]),
    ],
)
def test_bodies(spark, body, errors):
    row = validate_requests(spark.createDataFrame([(body,)], "payload string")).first()
    assert (row["errors"], row["valid"]) == (errors, not errors)


def test_late_first_deliveries_are_kept_once(spark, odd_tables):
    """Files in random order, with a stop after some: first deliveries may be months behind the newest request."""
    raw = read_table(spark, odd_tables, "score_requests")
    src, held, root = (new_path(spark, name) for name in ("shuffled", "held", "late"))
    os.makedirs(held)
    raw.repartition(12, F.xxhash64("payload", "received_at", "request_id")).write.parquet(src)
    files = sorted(f for f in os.listdir(src) if f.endswith(".parquet"))
    for f in files[5:]:
        os.replace(f"{src}/{f}", f"{held}/{f}")
    for more in ([], files[5:]):
        for f in more:
            os.replace(f"{held}/{f}", f"{src}/{f}")
        stream = table_stream(spark, src, "score_requests", file_glob="part-*.parquet", files_per_trigger=1)
        jobs.start_request_dedupe(stream, f"{root}/sink", f"{root}/checkpoint").awaitTermination()
    ids = [r[0] for r in spark.read.parquet(f"{root}/sink").select("request_id").collect()]
    assert sorted(ids) == sorted(r[0] for r in raw.select("request_id").distinct().collect())
