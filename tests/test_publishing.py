"""Retraining publishes the better model and judges both on rows that neither has seen."""

import datetime as dt
import shutil

import pytest

from signalcast.operators import model as mdl
from signalcast.plans import publishing, training

T0 = dt.datetime(2025, 1, 1)


def test_unseen_rows_follow_the_current_models_training(spark):
    def table(rows):
        return spark.createDataFrame([(s, T0 + dt.timedelta(days=d), part) for s, d, part in rows], "series_id long, ts timestamp_ntz, split string")

    current = table([(1, 0, "train"), (1, 5, "train"), (1, 9, "test"), (2, 1, "test")])
    candidate = table([(1, 3, "train"), (1, 4, "test"), (1, 5, "test"), (1, 6, "test"), (2, 1, "test"), (3, 0, "test"), (3, 1, "train")])
    found = {(r["series_id"], (r["ts"] - T0).days) for r in publishing.unseen_rows(candidate, current).collect()}
    assert found == {(1, 6), (2, 1), (3, 0)}


def test_the_better_model_is_published(spark, small_tables, tmp_path):
    for name in ("signal_points", "price_points"):
        shutil.copyfile(f"{small_tables}/{name}.parquet", tmp_path / f"{name}.parquet")
    tables = str(tmp_path)
    only = publishing.retrain_and_publish(spark, tables, T0 - dt.timedelta(days=36500)).collect()
    assert [(r["model"], r["published"]) for r in only] == [("candidate", True)]
    first = training.serving_path(spark, tables)
    rows = {r["model"]: r for r in publishing.retrain_and_publish(spark, tables).collect()}
    assert rows.keys() == {"current", "candidate"} and len({r["n_test"] for r in rows.values()}) == 1
    assert all(r["rmse"] ** 2 == pytest.approx(r["mse"]) for r in rows.values())
    better = min(rows, key=lambda m: (rows[m]["mse"], m == "candidate"))
    assert [m for m, r in rows.items() if r["published"]] == [better]
    assert training.serving_path(spark, tables) != first
    assert mdl.load_bundle(spark, training.serving_path(spark, tables)).features == training.BASE.features
