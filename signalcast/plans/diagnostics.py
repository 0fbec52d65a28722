"""The numbers behind the exploration and training charts, as one long table per run.

Each job returns rows ``section, label, x, y``: a section names the chart (correlation matrix,
scatter, histogram, density curve, importances, ...), and ``label``, ``x`` and ``y`` carry its
points.  Drawing is left to whatever tool reads the table; every section is computed by the
distributed operators of :mod:`signalcast.operators.stats`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalcast.operators import stats
from signalcast.operators.features import FEATURE_COLUMNS
from signalcast.operators.model import InfiniteFeatureError
from signalcast.operators.ranks import with_rank
from signalcast.plans import analysis, inputs, training
from signalcast.plans.features import ROWS_PER_BLOCK
from signalcast.plans.records import load_run_metrics
from signalcast.session import Workspace
from signalcast.sources.predictions import TEST_PREDICTION_SCHEMA, read_predictions_csv
from signalcast.sources.tables import read_table

REPORT_SCHEMA = "section string, label string, x double, y double"
RESIDUAL_BINS = 50


def _rows(df: DataFrame, section: str, label: str, x: str | None, y: str | None, *, label_col: bool = False) -> DataFrame:
    """Report rows of one section: ``label`` is a fixed text, or a column name when ``label_col``."""

    def value(name: str | None):
        return F.lit(None).cast("double") if name is None else F.col(name).cast("double")

    return df.select(
        F.lit(section).alias("section"),
        (F.col(label) if label_col else F.lit(label)).cast("string").alias("label"),
        value(x).alias("x"),
        value(y).alias("y"),
    )


def _epoch_seconds(c: str):
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, F.col(c)) / F.lit(1e6)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def exploration_notebook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature table shape and head, the 3x3 correlations, the change-versus-target scatter, the
    80-bin target histogram with its density curve, stored metrics and residual summaries."""
    feats = inputs.feature_table_written(spark, tables_dir, rows_per_block=ROWS_PER_BLOCK)
    shape = feats.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(feats.columns)).alias("n_columns"),
        F.count_distinct("series_id").alias("n_series"),
    )
    shape_rows = shape.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("k"), F.col(c).cast("double").alias("v")) for c in ("n_rows", "n_columns", "n_series")]
            )
        ).alias("e")
    ).select(F.col("e.k").alias("k"), F.col("e.v").alias("v"))
    head = feats.orderBy("ts", "series_id").limit(5)
    corr = stats.correlation_pairs(feats, analysis.EDA_COLUMNS).withColumn(
        "_pair", F.concat_ws("|", "col_a", "col_b")
    )
    hist = stats.histogram(feats, [], "price_change", analysis.TARGET_BINS)
    dens = stats.kernel_density(feats, [], "price_change", points=analysis.DENSITY_POINTS, bins=analysis.TARGET_BINS)
    metrics = load_run_metrics(spark, tables_dir).filter("readable")
    metric_rows = metrics.select(
        F.explode(
            F.array(
                F.struct(F.concat_ws(":", "model", F.col("run_id").cast("string"), F.lit("mse")).alias("k"), F.col("mse").alias("v")),
                F.struct(F.concat_ws(":", "model", F.col("run_id").cast("string"), F.lit("r2")).alias("k"), F.col("r2").alias("v")),
            )
        ).alias("e")
    ).select(F.col("e.k").alias("k"), F.col("e.v").alias("v"))
    scored = read_table(spark, tables_dir, "forecast_rows").dropDuplicates(["run_id", "series_id", "row_label"])
    scored = scored.filter(F.col("predicted").isNotNull()).withColumn("residual", F.col("actual") - F.col("predicted"))
    summary = stats.describe(scored, ["run_id"], "residual")
    summary_rows = summary.select(
        "run_id",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("k"), F.col(c).cast("double").alias("v"))
                    for c in ("count", "mean", "std", "min", "q1", "median", "q3", "max")
                ]
            )
        ).alias("e"),
    ).select(F.concat_ws(":", F.col("run_id").cast("string"), F.col("e.k")).alias("k"), F.col("e.v").alias("v"))
    return _union(
        [
            _rows(shape_rows, "shape", "k", None, "v", label_col=True),
            _rows(head.withColumn("_l", F.concat_ws("|", F.col("series_id").cast("string"), F.col("ts").cast("string"))),
                  "head", "_l", "data", "price_change", label_col=True),
            _rows(corr, "correlation", "_pair", "n_pairs", "corr", label_col=True),
            _rows(feats, "scatter", "data_change_prev_day", "data_change_prev_day", "price_change"),
            _rows(hist, "target_histogram", "count", "bin_start", "count"),
            _rows(dens, "target_density", "count_scale", "x", "count_scale"),
            _rows(metric_rows, "stored_metrics", "k", None, "v", label_col=True),
            _rows(summary_rows, "residual_summary", "k", None, "v", label_col=True),
        ]
    )


def _run_predictions(spark: SparkSession, run: training.TrainedRun) -> DataFrame:
    return read_predictions_csv(spark, run.predictions_path, schema=TEST_PREDICTION_SCHEMA)


def training_diagnostics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After base training: actual and predicted values ordered by actual, importances, the
    residual scatter, the 50-bin residual histogram with its density, and the prediction file."""
    run = training.trained(spark, tables_dir, training.BASE)
    preds = _run_predictions(spark, run)
    ranked = with_rank(preds, ["actual", "series_id", "row_id"], Workspace(spark, "training_diagnostics"))
    ordered = preds.select("actual", "predicted")
    importances = training.feature_importances(spark, tables_dir)
    hist = stats.histogram(preds, [], "residual", RESIDUAL_BINS)
    dens = stats.kernel_density(preds, [], "residual", points=200, bins=RESIDUAL_BINS)
    file_rows = spark.createDataFrame([(run.predictions_path,)], "path string")
    return _union(
        [
            _rows(ranked, "actual_sorted", "actual", "position", "actual"),
            _rows(ranked, "predicted_by_actual", "predicted", "position", "predicted"),
            _rows(ordered, "actual_vs_predicted", "predicted", "actual", "predicted"),
            _rows(importances, "importance", "feature", "position", "importance", label_col=True),
            _rows(preds, "residual_scatter", "residual", "predicted", "residual"),
            _rows(hist, "residual_histogram", "count", "bin_start", "count"),
            _rows(dens, "residual_density", "count_scale", "x", "count_scale"),
            _rows(file_rows, "prediction_file", "path", None, None, label_col=True),
        ]
    )


def extended_diagnostics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For the extended run: signal and price over time, the ten-column correlation matrix,
    feature-versus-target scatter data and the normal probability plot of its residuals (left out
    when the extended model cannot be trained on infinite inputs)."""
    feats = training.split_features(spark, tables_dir).drop("split")  # the training reads the same rows
    overlay = feats.unpivot(["series_id", "ts"], ["data", "price"], "series_name", "value").withColumn(
        "_t", _epoch_seconds("ts")
    )
    corr = stats.correlation_pairs(feats, analysis.CORRELATION_COLUMNS).withColumn(
        "_pair", F.concat_ws("|", "col_a", "col_b")
    )
    pairs = feats.unpivot(["series_id", "ts", "price_change"], FEATURE_COLUMNS, "feature", "value")
    parts = [
        _rows(overlay, "series_overlay", "series_name", "_t", "value", label_col=True),
        _rows(corr, "correlation", "_pair", "n_pairs", "corr", label_col=True),
        _rows(pairs, "feature_target", "feature", "value", "price_change", label_col=True),
    ]
    try:
        run = training.trained(spark, tables_dir, training.EXTENDED)
    except InfiniteFeatureError:
        run = None
    if run is not None:
        preds = _run_predictions(spark, run)
        qq = stats.qq_points(preds, [], "residual")
        parts.append(_rows(qq, "residual_qq", "ordered", "theoretical", "ordered"))
    return _union(parts)
