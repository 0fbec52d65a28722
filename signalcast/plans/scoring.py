"""Scoring jobs: requests and latest series history scored with the saved base bundle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalcast.functions.scalar import round_half_even, signed_exp
from signalcast.operators import model as mdl
from signalcast.plans import features as feature_jobs
from signalcast.plans import training
from signalcast.plans.records import VALIDATED_COLUMNS
from signalcast.sources import requests as req
from signalcast.sources.tables import read_table

SUCCESS_MESSAGE = "Prediction successful"
FAILURE_MESSAGE = "Validation failed"
SCORED_COLUMNS = [*VALIDATED_COLUMNS, "predicted_price_change", "message"]


def score_requests(requests: DataFrame, bundle: mdl.Bundle) -> DataFrame:
    """Validates request bodies and scores the valid ones; invalid rows keep their errors.

    Valid inputs are standardized with the bundle's statistics in its feature order, scored by
    the forest, mapped back when the bundle says so and rounded to four places, halves to even.
    A pure projection: no shuffle, so it serves batches and streams alike.
    """
    checked = req.validate_requests(requests, fields=bundle.features)
    scored = mdl.predict(checked, bundle, "_p")
    valid = F.col("valid")
    return scored.select(
        *VALIDATED_COLUMNS,
        F.when(valid, round_half_even("_p", 4)).alias("predicted_price_change"),
        F.when(valid, F.lit(SUCCESS_MESSAGE)).otherwise(F.lit(FAILURE_MESSAGE)).alias("message"),
    )


def base_bundle(spark: SparkSession, tables_dir: str) -> mdl.Bundle:
    """The saved base bundle for ``tables_dir``, loaded once from its folder."""
    run = training.trained(spark, tables_dir, training.BASE)
    return mdl.load_bundle(spark, run.bundle_path)


def score_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scoring request scored with the saved base model, invalid ones kept with errors.

    Fails before it reads any request if no base model was trained on these tables.
    """
    bundle = mdl.load_bundle(spark, training.serving_path(spark, tables_dir))
    return score_requests(read_table(spark, tables_dir, "score_requests"), bundle)


def score_raw_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid request's raw model output beside the forecast in price units, both rounded to four places.

    Fails before it reads any request if no base model was trained on these tables.
    """
    bundle = mdl.load_bundle(spark, training.serving_path(spark, tables_dir))
    requests = req.dedupe_requests(read_table(spark, tables_dir, "score_requests"))
    checked = req.validate_requests(requests, fields=bundle.features).where("valid")
    raw = mdl.predict(checked, bundle, "_raw", invert_target=False)
    price = signed_exp("_raw") if bundle.target_transform else F.col("_raw")
    return raw.select(
        "request_id", round_half_even("_raw", 4).alias("raw_output"),
        round_half_even(price, 4).alias("predicted_price_change"),
    )


def forecast_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each series' next price change from its latest five filled signal values."""
    bundle = base_bundle(spark, tables_dir)
    nxt = feature_jobs.next_step_features(spark, tables_dir)
    scored = mdl.predict(nxt, bundle, "_p")
    return scored.select("series_id", "last_ts", round_half_even("_p", 4).alias("predicted_price_change"))
