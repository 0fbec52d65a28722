"""Retraining the base model and putting it into service only if it does better."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalcast.operators import model as mdl
from signalcast.operators.features import build_features
from signalcast.operators.split import TEST, TRAIN, chronological_split
from signalcast.operators.stats import error_metrics
from signalcast.plans import inputs, training
from signalcast.plans.features import ROWS_PER_BLOCK
from signalcast.session import Workspace, new_path
from signalcast.sources.prices import load_prices
from signalcast.sources.signal import latest_signal_values, load_signal

CURRENT, CANDIDATE = "current", "candidate"
PUBLISHED_SCHEMA = "model string, n_train bigint, n_test bigint, mse double, rmse double, r2 double, published boolean"


def unseen_rows(candidate: DataFrame, current: DataFrame) -> DataFrame:
    """The candidate's test rows later than every row of their series that the current model was trained on."""
    seen = current.where(F.col("split") == TRAIN).groupBy("series_id").agg(F.max("ts").alias("seen_until"))
    tests = candidate.where(F.col("split") == TEST).join(seen, "series_id", "left")
    return tests.where("seen_until is null or ts > seen_until").drop("seen_until")


def retrain_and_publish(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = dt.datetime(2025, 1, 1)) -> DataFrame:
    """Compares the model of all rows with the one of rows that arrived before ``cutoff``, and publishes the better one.

    The current model stays in service unless the candidate's error on rows that neither has seen is lower.  Scoring
    jobs load the published model.  A model without training rows has no row; without any the result is empty.
    """
    work = Workspace(spark, "publishing")
    arrived = F.col("ingested_at") < F.lit(cutoff)
    signal = latest_signal_values(load_signal(inputs.raw_signal(spark, tables_dir).where(arrived)))
    prices = load_prices(inputs.raw_prices(spark, tables_dir).where(arrived))
    known = build_features(work.table(signal, "signal"), prices, stage=work.table, rows_per_block=ROWS_PER_BLOCK)
    known = work.table(known, "features")
    splits = {
        CURRENT: work.table(chronological_split(known, training.SPLIT_FRACTION, rows_per_block=ROWS_PER_BLOCK), "split"),
        CANDIDATE: training.split_features(spark, tables_dir),
    }
    runs = {}
    for name, split in splits.items():
        if split.where(F.col("split") == TRAIN).isEmpty():
            continue
        if name == CANDIDATE:
            runs[name] = training.train_new(spark, tables_dir)
            continue
        root = new_path(spark, f"runs/{name}")
        paths = {f"{kind}_path": f"{root}/{kind}" for kind in ("bundle", "metrics", "predictions")}
        runs[name] = training.train(spark, split, training.BASE, **paths)

    tests = work.table(unseen_rows(splits[CANDIDATE], splits[CURRENT]).withColumnRenamed("price_change", "actual"), "tests")
    errors = {name: error_metrics(mdl.predict(tests, run.bundle)).first() for name, run in runs.items()}
    work.clear()
    if not runs:
        return spark.createDataFrame([], PUBLISHED_SCHEMA)
    better = CURRENT not in runs or (CANDIDATE in runs and errors[CANDIDATE]["n"] > 0 and errors[CANDIDATE]["mse"] < errors[CURRENT]["mse"])
    winner = CANDIDATE if better else CURRENT
    training.publish(spark, tables_dir, runs[winner])
    rows = [(n, r.metrics["n_train"], *(errors[n][c] for c in ("n", "mse", "rmse", "r2")), n == winner) for n, r in runs.items()]
    return spark.createDataFrame(rows, PUBLISHED_SCHEMA)
