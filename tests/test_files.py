"""CSV series and metrics files written by the test itself (contents are made up for the test)."""

import json
import os

import pytest
from pyspark.sql import functions as F

from signalcast.sources.files import read_metrics_files, read_series_csv, read_series_files
from signalcast.sources.metrics import parse_run_metrics, write_metrics
from signalcast.sources.predictions import read_predictions_csv, write_predictions_csv


def test_read_series_csv(spark, tmp_path):
    path = tmp_path / "signal.csv"
    path.write_text("Date,Data\n2024-01-01,NA\n2024-01-02,NaN\n2024-01-03,\n2024-01-04,null\n2024-01-05,1.5\n")
    rows = read_series_csv(spark, os.fspath(path)).orderBy("ts").collect()
    assert [r["data"] for r in rows] == [None, None, None, None, 1.5]
    assert rows[0]["ts"].day == 1 and rows[-1]["ts"].day == 5


def test_read_series_csv_rejects_other_formats(spark, tmp_path):
    path = tmp_path / "signal.csv"
    path.write_text("Date,Data\n01/02/2024,1.0\n")
    with pytest.raises(Exception):
        read_series_csv(spark, os.fspath(path)).collect()


def test_metrics_files_round_trip(spark, tmp_path):
    base = tmp_path / "metrics.json"
    base.write_text(json.dumps({"mse": 4.0, "r2": -0.1, "n_samples": 9, "features": ["a", "b"], "target_transform": True}, indent=2))
    ext = tmp_path / "metrics_extended.json"
    ext.write_text('{"mse": 1.0, "r2": NaN, "n_samples": 9, "features": ["a"]}')
    cut = tmp_path / "cut" / "metrics.json"
    cut.parent.mkdir()
    cut.write_text('{"mse": 1.0, "r2"')
    got = {r["file_name"] + str(r["readable"]): r for r in read_metrics_files(spark, os.fspath(base), os.fspath(ext), os.fspath(cut)).collect()}
    b = got["metrics.jsonTrue"]
    assert b["model"] == "base" and b["rmse"] == 2.0 and b["features"] == ["a", "b"] and b["target_transform"]
    e = got["metrics_extended.jsonTrue"]
    assert e["model"] == "extended" and e["r2"] is None
    assert got["metrics.jsonFalse"]["mse"] is None

    written = os.fspath(tmp_path / "written")
    record = spark.createDataFrame([(4.0, 2.0, -0.1, 9, ["a", "b"], True)], "mse double, rmse double, r2 double, n_samples bigint, features array<string>, target_transform boolean")
    write_metrics(record, written)
    back = spark.read.schema(record.schema).json(written).collect()[0]
    assert back.asDict() == record.collect()[0].asDict()


def test_prediction_csv_round_trip_is_exact(spark, tmp_path):
    rows = [(1, 7, "2024-01-02 03:04:05.123456", 0.1, 1e-300, 123456.789, 3.0, None, None), (2, 7, "2024-01-03 00:00:00", -0.0, 2.5, 1 / 3, -1.25, 0.5, -1.75)]
    df = spark.createDataFrame(rows, "row_label long, series_id long, t string, data_lag1 double, data_change_prev_day double, data_rolling_mean double, actual double, predicted double, residual double")
    df = df.select("row_label", "series_id", F.col("t").cast("timestamp_ntz").alias("ts"), *df.columns[3:])
    path = os.fspath(tmp_path / "preds")
    write_predictions_csv(df, path)
    back = read_predictions_csv(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_series_columns_are_found_by_name(spark, tmp_path):
    path = tmp_path / "prices.csv"
    path.write_text("Open,Date,Note,Price\n9.0,2024-01-01,x,1.5\n8.0,2024-01-02,y,2.5\n")
    rows = read_series_csv(spark, os.fspath(path), value_col="Price", out_value="price").orderBy("ts").collect()
    assert [r["price"] for r in rows] == [1.5, 2.5]


def test_series_files_keep_their_own_column_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Date,Data,Series\n2024-01-01 00:00:00.000001,0.1,7\n2024-01-02,NA,7\n")
    (tmp_path / "b.csv").write_text('Series,"Note, long",Data,Date\n8,x,,2024-01-03\n8,y,1e-300,2024-01-04\n')
    got = sorted((r.series_id, str(r.ts), r.value) for r in read_series_files(spark, os.fspath(tmp_path), "Data").collect())
    assert [g[2] for g in got] == [0.1, None, None, 1e-300] and got[0][1] == "2024-01-01 00:00:00.000001"
    (tmp_path / "c.csv").write_text("Date,data,Series\n2024-01-01,1,7\n")
    with pytest.raises(ValueError, match="column Data is missing"):
        read_series_files(spark, os.fspath(tmp_path), "Data")


def test_prediction_columns_are_found_by_name(spark, tmp_path):
    path = tmp_path / "run.csv"
    path.write_text("series_id,row_id,actual,predicted\n7,1,2.0,3.5\n")
    row = read_predictions_csv(spark, os.fspath(path), schema="row_id long, series_id long, predicted double").first()
    assert tuple(row) == (1, 7, 3.5)


@pytest.mark.parametrize(
    ("body", "readable", "n_samples"),
    [
        ('{"mse": 4.0, "n_samples": 5.0}', True, 5),
        ('{"mse": 4.0, "n_samples": "many"}', True, None),
        ('{"mse": 1.0, "mse": 4.0, "n_samples": 5}', True, 5),
        ('{"mse": 4.0}{"mse": 4.0}', False, None),
        ('{"mse": 4.0} xyz', False, None),
        ('{"mse": 4.0', False, None),
        ("[1]", False, None),
        ("", False, None),
    ],
)
def test_metrics_bodies(spark, body, readable, n_samples):
    df = spark.createDataFrame([(1, "metrics.json", body)], "run_id long, file_name string, payload string")
    row = parse_run_metrics(df, keep=("run_id",)).first()
    assert (row["readable"], row["mse"], row["n_samples"]) == (readable, 4.0 if readable else None, n_samples)


def test_file_name_decides_the_model(spark):
    df = spark.createDataFrame([(1, "metrics.json", '{"mse": 1.0, "model": "RandomForest"}')], "run_id long, file_name string, payload string")
    assert parse_run_metrics(df, keep=("run_id",)).first()["model"] == "base"
