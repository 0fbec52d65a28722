"""Metrics files and request bodies, on rows built here (all bodies are made up for the test)."""

import datetime as dt
from signalcast.sources.metrics import parse_run_metrics
from signalcast.sources.requests import validate_requests

T0 = dt.datetime(2024, 1, 1)


def test_metrics_files(spark):
    rows = [
        (1, T0, "metrics.json", '{\n  "mse": 4.0,\n  "r2": NaN,\n  "n_samples": 10,\n  "features": ["b", "a"],\n  "target_transform": true\n}'),
        (2, T0, "metrics_extended.json", '{"mse": 9.0, "r2": 0.1, "n_samples": 5, "features": ["x"]}'),
        (3, T0, "metrics.json", '{"mse": 1.5, "r2": 0.3, "n_sam'),
        (4, T0, "metrics.json", '{"r2": 0.2}'),
    ]
    df = spark.createDataFrame(rows, "run_id long, written_at timestamp_ntz, file_name string, payload string")
    got = {r["run_id"]: r for r in parse_run_metrics(df).collect()}
    assert got[1]["readable"] and got[1]["r2"] is None and got[1]["rmse"] == 2.0
    assert got[1]["features"] == ["b", "a"] and got[1]["target_transform"] is True and got[1]["model"] == "base"
    assert got[2]["model"] == "extended" and got[2]["target_transform"] is None and got[2]["rmse"] == 3.0
    assert not got[3]["readable"] and got[3]["mse"] is None and got[3]["features"] is None
    assert got[4]["readable"] and got[4]["mse"] is None and got[4]["rmse"] is None


def test_request_fields(spark):
    rows = [
        ('{"data_lag1": 2.35, "data_change_prev_day": -0.015, "data_rolling_mean": 2.38}',),
        ('{"data_lag1": " 2.35 ", "data_change_prev_day": "-1e-2", "data_rolling_mean": 2}',),
        ('{"data_lag1": true, "data_change_prev_day": {"v": 1}, "data_rolling_mean": "1,5"}',),
        ("",),
        ("[1, 2, 3]",),
        ('{"data_lag1": 1}   ',),
    ]
    df = spark.createDataFrame(rows, "payload string")
    got = validate_requests(df).collect()
    assert got[0]["valid"] and got[0]["data_lag1"] == 2.35 and got[0]["errors"] == []
    assert got[1]["valid"] and got[1]["data_lag1"] == 2.35 and got[1]["data_change_prev_day"] == -0.01
    assert got[1]["data_rolling_mean"] == 2.0
    assert got[2]["errors"] == ["data_change_prev_day", "data_lag1", "data_rolling_mean"]
    assert got[3]["errors"] == ["payload"] and got[4]["errors"] == ["payload"]
    assert got[5]["errors"] == ["data_change_prev_day", "data_rolling_mean"] and got[5]["data_lag1"] == 1.0
