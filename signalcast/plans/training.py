"""Training, evaluation and scoring jobs over the feature table.

A training job splits each series by time, fits the scaler on training rows only, fits one
pooled forest, evaluates it on the held-out rows and saves the bundle, the metrics record and
the test prediction table under the session's shared folder.  Training jobs always train.  Jobs
that use a model take the session's last one for the same input files and model kind.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalcast.operators import model as mdl
from signalcast.operators.features import BASE_FEATURES, FEATURE_COLUMNS
from signalcast.operators.split import TEST, TRAIN, split_at, split_starts
from signalcast.operators.stats import error_metrics
from signalcast.plans import inputs
from signalcast.plans.features import ROWS_PER_BLOCK
from signalcast.session import new_path, shared_dir
from signalcast.sources.metrics import write_metrics
from signalcast.sources.predictions import TEST_PREDICTION_SCHEMA, read_predictions_csv, write_predictions_csv

SPLIT_FRACTION = 0.8


@dataclass(frozen=True)
class ModelKind:
    """One training configuration: feature list, forest settings and target transform."""

    name: str
    features: tuple[str, ...]
    params: mdl.ForestParams
    target_transform: bool = True


BASE = ModelKind("base", tuple(BASE_FEATURES), mdl.ForestParams(seed=42))
EXTENDED = ModelKind("extended", tuple(FEATURE_COLUMNS), mdl.ForestParams(seed=0))
BASE_UNTRANSFORMED = ModelKind(
    "base_untransformed", tuple(BASE_FEATURES), mdl.ForestParams(seed=42), target_transform=False
)

METRICS_SCHEMA = (
    "mse double, rmse double, r2 double, n_samples bigint, n_train bigint, n_test bigint, "
    "features array<string>, target_transform boolean"
)


@dataclass
class TrainedRun:
    kind: ModelKind
    bundle: mdl.Bundle
    bundle_path: str
    metrics: dict
    predictions_path: str


_FEATURES: dict[str, str] = {}
_RUNS: dict[tuple[str, str], TrainedRun] = {}
_PUBLISHED: dict[str, str] = {}


def _digest(spark: SparkSession, tables_dir: str) -> str:
    """Changes whenever a file of the input tables is added, removed or rewritten."""
    seen = [shared_dir(spark)]
    for table in ("signal_points", "price_points"):
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{tables_dir}/{table}.parquet")
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
        found = []
        while files.hasNext():
            file = files.next()
            found.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
        seen += sorted(found)
    return hashlib.sha1("\n".join(seen).encode()).hexdigest()[:16]


def split_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table with its split, written once per session to the shared folder.

    Writing it cuts the lineage: every model and every scoring job reads the same rows.  Of the split only the time at which
    each series' test rows start is written, a small table beside the rows.
    """
    key = _digest(spark, tables_dir)
    if key not in _FEATURES:
        path = new_path(spark, f"split_features/{key}")
        inputs.feature_table(spark, tables_dir, rows_per_block=ROWS_PER_BLOCK).write.parquet(f"{path}/rows")
        starts = split_starts(spark.read.parquet(f"{path}/rows"), SPLIT_FRACTION, rows_per_block=ROWS_PER_BLOCK)
        starts.write.parquet(f"{path}/starts")
        _FEATURES[key] = path
    return split_at(*(spark.read.parquet(f"{_FEATURES[key]}/{part}") for part in ("rows", "starts")))


def train(
    spark: SparkSession,
    split: DataFrame,
    kind: ModelKind,
    *,
    bundle_path: str,
    metrics_path: str,
    predictions_path: str,
) -> TrainedRun:
    """Fits, evaluates and saves one model kind on an already split feature table."""
    features = list(kind.features)
    if kind.name == EXTENDED.name:
        mdl.check_finite(split, features)
    train_rows = split.filter(F.col("split") == TRAIN)
    test_rows = split.filter(F.col("split") == TEST)
    scaler = mdl.fit_scaler(train_rows, features)
    scaled_train = mdl.apply_scaler(train_rows, scaler, features)
    forest = mdl.fit_forest(
        scaled_train, features, mdl.label_expr("price_change", kind.target_transform), kind.params
    )
    bundle = mdl.Bundle(forest=forest, scaler=scaler, features=tuple(features), target_transform=kind.target_transform)
    bundle = mdl.save_bundle(spark, bundle, bundle_path)

    predicted = mdl.predict(test_rows, bundle).select(
        "series_id",
        "row_id",
        "ts",
        *BASE_FEATURES,
        F.col("price_change").alias("actual"),
        "predicted",
        (F.col("price_change") - F.col("predicted")).alias("residual"),
    )
    write_predictions_csv(predicted, predictions_path)
    # The metrics come from the written rows, so the forest scores them once.
    predicted = read_predictions_csv(spark, predictions_path, schema=TEST_PREDICTION_SCHEMA)

    counts = split.agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.sum(F.when(F.col("split") == TRAIN, 1).otherwise(0)).cast("long").alias("n_train"),
    ).collect()[0]
    err = error_metrics(predicted).collect()[0]
    metrics = {
        "mse": err["mse"],
        "rmse": err["rmse"],
        "r2": err["r2"],
        "n_samples": int(counts["n_samples"]),
        "n_train": int(counts["n_train"] or 0),
        "n_test": int(err["n"]),
        "features": features,
        "target_transform": kind.target_transform,
    }
    write_metrics(spark.createDataFrame([metrics | {"model": kind.name}], f"model string, {METRICS_SCHEMA}"), metrics_path)
    return TrainedRun(kind, bundle, bundle_path, metrics, predictions_path)


def train_new(spark: SparkSession, tables_dir: str, kind: ModelKind = BASE) -> TrainedRun:
    """Trains ``kind`` on ``tables_dir`` and remembers the run for jobs that use the model."""
    key = _digest(spark, tables_dir)
    root = new_path(spark, f"runs/{key}/{kind.name}")
    run = _RUNS[key, kind.name] = train(
        spark,
        split_features(spark, tables_dir),
        kind,
        bundle_path=f"{root}/bundle",
        metrics_path=f"{root}/metrics",
        predictions_path=f"{root}/predictions",
    )
    return run


def saved(spark: SparkSession, tables_dir: str, kind: ModelKind = BASE) -> TrainedRun:
    """The last run of ``kind`` on the files now in ``tables_dir``."""
    run = _RUNS.get((_digest(spark, tables_dir), kind.name))
    if run is None:
        raise mdl.BundleNotFoundError(f"no {kind.name} model was trained on {tables_dir}")
    return run


def trained(spark: SparkSession, tables_dir: str, kind: ModelKind = BASE) -> TrainedRun:
    """The last run of ``kind`` on the files now in ``tables_dir``, trained first if there is none."""
    try:
        return saved(spark, tables_dir, kind)
    except mdl.BundleNotFoundError:
        return train_new(spark, tables_dir, kind)


def publish(spark: SparkSession, tables_dir: str, run: TrainedRun) -> None:
    """Puts the bundle of ``run`` into service for scoring jobs over the files now in ``tables_dir``."""
    _PUBLISHED[_digest(spark, tables_dir)] = run.bundle_path


def serving_path(spark: SparkSession, tables_dir: str) -> str:
    """The published bundle, or that of the last base run if none was published."""
    return _PUBLISHED.get(_digest(spark, tables_dir)) or saved(spark, tables_dir, BASE).bundle_path


def _metrics_frame(spark: SparkSession, run: TrainedRun) -> DataFrame:
    return spark.createDataFrame([run.metrics], METRICS_SCHEMA)


def train_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base model: three standardized features, signed-log target, 200 trees of depth 12, seed 42."""
    return _metrics_frame(spark, train_new(spark, tables_dir, BASE))


def train_extended(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extended model: all nine features, seed 0, saved apart from the base model."""
    return _metrics_frame(spark, train_new(spark, tables_dir, EXTENDED))


def train_base_untransformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The base model learning raw price changes, for comparison."""
    return _metrics_frame(spark, train_new(spark, tables_dir, BASE_UNTRANSFORMED))


def fit_scaler(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and population standard deviation of each base feature over training rows only."""
    split = split_features(spark, tables_dir)
    return mdl.scaler_table(split.filter(F.col("split") == TRAIN), BASE_FEATURES)


def apply_scaler(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feature row's base features standardized with the training statistics."""
    split = split_features(spark, tables_dir)
    stats = mdl.fit_scaler(split.filter(F.col("split") == TRAIN), BASE_FEATURES)
    return split.select(
        "series_id", "ts", "split", *mdl.scaled_columns(stats, BASE_FEATURES)
    )


def feature_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each base feature's share of impurity reduction in the trained base forest."""
    return mdl.importance_table(spark, trained(spark, tables_dir, BASE).bundle)


def extended_feature_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each of the nine features' share in the extended forest; no rows if it cannot be trained."""
    try:
        run = trained(spark, tables_dir, EXTENDED)
    except mdl.InfiniteFeatureError:
        return spark.createDataFrame([], "feature string, position int, importance double")
    return mdl.importance_table(spark, run.bundle)


def predict_feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feature row scored with the saved base bundle (not rounded)."""
    run = trained(spark, tables_dir, BASE)
    bundle = mdl.load_bundle(spark, run.bundle_path)
    split = split_features(spark, tables_dir)
    return mdl.predict(split, bundle).select(
        "series_id", "ts", "split", F.col("price_change").alias("actual"), "predicted"
    )


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The base bundle saved to a new folder and loaded back; both score the test rows alike."""
    run = trained(spark, tables_dir, BASE)
    path = new_path(spark, "roundtrip")
    mdl.save_bundle(spark, run.bundle, path)
    loaded = mdl.load_bundle(spark, path)
    if loaded.features != run.bundle.features or loaded.target_transform != run.bundle.target_transform:
        raise AssertionError("the loaded bundle differs from the saved one")
    test = split_features(spark, tables_dir).filter(F.col("split") == TEST)
    fitted = mdl.predict(test, run.bundle, "predicted_fitted")
    both = mdl.predict(fitted, loaded, "predicted_loaded")
    return both.select("series_id", "ts", "predicted_fitted", "predicted_loaded")


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base, extended and untransformed models evaluated side by side on the same test rows."""
    rows = []
    for kind in (BASE, EXTENDED, BASE_UNTRANSFORMED):
        try:
            run = trained(spark, tables_dir, kind)
        except mdl.InfiniteFeatureError:
            continue
        m = run.metrics
        rows.append((kind.name, m["n_test"], m["mse"], m["rmse"], m["r2"]))
    return spark.createDataFrame(rows, "model string, n_test bigint, mse double, rmse double, r2 double")


def with_params(kind: ModelKind, **changes) -> ModelKind:
    """A copy of ``kind`` with other forest settings (for smaller experiments)."""
    return replace(kind, params=replace(kind.params, **changes))
