"""Checks of the scoring service after the fact: its inputs, its forecasts, its delays and its features' drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalcast.functions.scalar import finite_or_null
from signalcast.operators.as_known import latest_known
from signalcast.operators.features import BASE_FEATURES
from signalcast.operators.ranks import with_rank
from signalcast.operators.sequence import DEFAULT_ROWS_PER_BLOCK, sequence_frame
from signalcast.operators.split import TRAIN
from signalcast.plans import inputs, training
from signalcast.session import Workspace
from signalcast.sources import requests as req
from signalcast.sources.tables import read_table

SMALL_SPREAD = 1e-9  # a standard deviation up to this share of the largest value behind it is rounding


def request_inputs_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid request's inputs beside those that the signal history known at its arrival gives.

    Rows that arrive later never change a request's row.  The known columns are NULL where fewer than five
    observations had arrived.
    """
    checked = req.validate_requests(req.dedupe_requests(read_table(spark, tables_dir, "score_requests")))
    work = Workspace(spark, "inputs_as_known")
    sent = checked.where(F.col("valid") & F.col("series_id").isNotNull())
    sent = work.table(sent.select("request_id", "series_id", "received_at", *BASE_FEATURES), "requests")
    known = latest_known(sent.select("request_id", "series_id", "received_at"), inputs.signal_rows(spark, tables_dir))
    x = F.transform("known", lambda k: k["x"])
    mean = F.aggregate(x, F.lit(0.0), lambda total, v: total + v) / F.size("known")
    values = known.select(
        "request_id",
        F.col("known")[0]["ts"].alias("known_last_ts"),
        x[0].alias("known_data_lag1"),
        (x[0] - x[1]).alias("known_data_change_prev_day"),
        mean.alias("known_data_rolling_mean"),
    )
    return work.result(sent.join(values, "request_id", "left"))


def price_change_after(
    requests: DataFrame, prices: DataFrame, *, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK
) -> DataFrame:
    """Adds ``actual``: the first price after ``received_at`` minus the last one at or before it.

    Prices and requests of a series are put in one order and each request takes its neighbouring prices; long series are split
    into blocks.  NULL where either price is missing.  ``requests`` has ``series_id`` and ``received_at``.
    """
    given = requests.where(F.col("series_id").isNotNull())
    rows = prices.select("series_id", F.col("ts").alias("_t"), F.lit(0).alias("_kind"), "price")
    both = rows.unionByName(
        given.withColumn("_t", F.col("received_at")).withColumn("_kind", F.lit(1)), allowMissingColumns=True
    )
    framed = sequence_frame(
        both, ["series_id"], ["_t", "_kind"], fill_col="price", backward=True, position_col="_at", rows_per_block=rows_per_block
    )
    actual = (F.col("price_bfill") - F.col("price_ffill")).alias("actual")
    return framed.where("_kind = 1").select(*requests.columns, actual)


def served_forecast_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, how far the served forecasts were from the price changes that followed them."""
    work = Workspace(spark, "served_forecast_error")
    requests = req.dedupe_requests(read_table(spark, tables_dir, "score_requests")).select("request_id", "series_id", "received_at")
    requests = work.table(requests, "requests")
    prices = work.table(inputs.clean_prices(spark, tables_dir).where(finite_or_null("price").isNotNull()), "prices")
    changes = price_change_after(requests, prices).select("request_id", "actual")
    scores = read_table(spark, tables_dir, "served_scores").select("request_id", finite_or_null("predicted_price_change").alias("_p"))
    rows = scores.join(requests.join(changes, "request_id", "left"), "request_id")
    error = F.col("actual") - F.col("_p")
    month = F.trunc("received_at", "month").cast("timestamp_ntz").alias("month_start")
    monthly = rows.groupBy(month).agg(
        F.count(F.lit(1)).alias("n_served"), F.count(error).alias("n_matched"), F.avg(error * error).alias("mse"), F.avg(error).alias("bias")
    )
    return work.result(monthly.select("month_start", "n_served", "n_matched", "mse", F.sqrt("mse").alias("rmse"), "bias"))


def score_latency_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of receipt, the delay until a request's score was first written; the percentile is exact."""
    work = Workspace(spark, "score_latency")
    requests = req.dedupe_requests(read_table(spark, tables_dir, "score_requests")).select("request_id", "received_at")
    batches = read_table(spark, tables_dir, "sink_batches").select("batch_id", "written_at")
    scores = read_table(spark, tables_dir, "served_scores").select("request_id", "batch_id")
    written = scores.join(batches, "batch_id").groupBy("request_id").agg(F.min("written_at").alias("written_at"))
    hour = F.date_trunc("hour", "received_at").cast("timestamp_ntz")
    delay = F.timestamp_diff("MICROSECOND", F.col("received_at"), F.col("written_at"))
    rows = requests.join(written, "request_id", "left").select("request_id", hour.alias("hour_start"), delay.alias("_delay"))
    rows = rows.withColumn("_waits", F.col("_delay").isNull().cast("int"))
    ranked = with_rank(rows, ["_waits", "_delay", "request_id"], work, ["hour_start"], name="_at")
    hours = ranked.groupBy("hour_start").agg(F.count(F.lit(1)).alias("n_requests"), F.count("_delay").alias("n_written"))
    hours = work.table(hours, "hours")
    nth = F.expr("(95 * n_written + 99) div 100 - 1")
    seconds = F.col("_delay") / 1e6
    delays = ranked.where("_delay IS NOT NULL").join(hours, "hour_start").groupBy("hour_start").agg(
        F.avg(seconds).alias("mean_delay"), F.max(F.when(F.col("_at") == nth, seconds)).alias("p95_delay"), F.max(seconds).alias("max_delay")
    )
    return work.result(hours.join(delays, "hour_start", "left"))


def _spread(name: str) -> tuple[Column, Column, Column]:
    """Mean and population standard deviation of a column, and its largest absolute value."""
    return F.avg(name), F.stddev_pop(name), F.max(F.abs(name))


def feature_drift(split: DataFrame, features: list[str]) -> DataFrame:
    """Mean and spread of each feature per series and month, against the series' training rows.

    ``split`` has ``series_id``, ``ts``, ``split`` and the features.  Standard deviations that are only rounding
    of large values count as 0.
    """
    month = F.trunc("ts", "month").cast("timestamp_ntz").alias("month_start")

    def stats(rows, prefix: str) -> list[Column]:
        return [c.alias(f"{prefix}{i}{n}") for i, f in enumerate(features) for n, c in zip("msx", _spread(f), strict=True)]

    monthly = split.groupBy("series_id", month).agg(F.count(F.lit(1)).alias("n"), *stats(split, "_"))
    trained = split.where(F.col("split") == TRAIN).groupBy("series_id").agg(*stats(split, "_t"))
    both = monthly.join(trained, "series_id", "left")

    def std(prefix: str) -> Column:
        s = F.col(f"{prefix}s")
        return F.when(s <= SMALL_SPREAD * F.col(f"{prefix}x"), 0.0).otherwise(s)

    entries = [
        F.struct(
            F.lit(f).alias("feature"), F.col("n"), F.col(f"_{i}m").alias("mean"), std(f"_{i}").alias("std"),
            F.col(f"_t{i}m").alias("train_mean"), std(f"_t{i}").alias("train_std"),
        )
        for i, f in enumerate(features)
    ]
    rows = both.select("series_id", "month_start", F.inline(F.array(*entries)))
    usable = F.when(F.col("train_std") > 0, F.col("train_std"))
    return rows.withColumn("mean_shift", (F.col("mean") - F.col("train_mean")) / usable).withColumn("std_ratio", F.col("std") / usable)


def feature_drift_by_series(spark: SparkSession, tables_dir: str, features: list[str] | None = None) -> DataFrame:
    """Monthly mean and spread of the model's inputs per series, to see when they leave what it learned."""
    return feature_drift(training.split_features(spark, tables_dir), list(features or BASE_FEATURES))


# Reference SQL (DuckDB) over the raw tables, compared with these jobs by the tests.
SERVED_FORECAST_ERROR_SQL = inputs.with_ctes(inputs.CLEAN_PRICES_CTES) + """,
r AS (SELECT DISTINCT request_id, series_id, received_at FROM score_requests),
p AS (SELECT series_id, ts, price FROM clean_prices WHERE isfinite(price)),
e AS (
  SELECT r.received_at,
         CASE WHEN isfinite(s.predicted_price_change) THEN
           (SELECT arg_min(price, ts) FROM p WHERE p.series_id = r.series_id AND p.ts > r.received_at)
           - (SELECT arg_max(price, ts) FROM p WHERE p.series_id = r.series_id AND p.ts <= r.received_at)
           - s.predicted_price_change END AS error
  FROM served_scores s JOIN r USING (request_id)
)
SELECT date_trunc('month', received_at)::TIMESTAMP AS month_start, count(*) AS n_served, count(error) AS n_matched,
       avg(error * error) AS mse, sqrt(avg(error * error)) AS rmse, avg(error) AS bias
FROM e GROUP BY 1"""

SCORE_LATENCY_HOURLY_SQL = """
WITH r AS (SELECT DISTINCT request_id, received_at FROM score_requests),
w AS (SELECT request_id, min(written_at) AS written_at FROM served_scores JOIN sink_batches USING (batch_id) GROUP BY 1),
d AS (
  SELECT date_trunc('hour', received_at)::TIMESTAMP AS hour_start,
         date_diff('microsecond', received_at, written_at) / 1e6 AS delay
  FROM r LEFT JOIN w USING (request_id)
)
SELECT hour_start, count(*) AS n_requests, count(delay) AS n_written, avg(delay) AS mean_delay,
       quantile_disc(delay, 0.95) AS p95_delay, max(delay) AS max_delay
FROM d GROUP BY 1"""

REQUEST_INPUTS_AS_KNOWN_SQL = inputs.with_ctes(inputs.CLEAN_SIGNAL_CTES) + """,
r AS (SELECT DISTINCT request_id, series_id, received_at FROM score_requests WHERE series_id IS NOT NULL),
k AS (
  SELECT request_id, ts, data FROM (
    SELECT r.request_id, s.ts, s.data,
           row_number() OVER (PARTITION BY r.request_id, s.ts ORDER BY s.ingested_at DESC, s.data DESC NULLS LAST) AS rn
    FROM r JOIN signal_rows s ON s.series_id = r.series_id AND s.ingested_at <= r.received_at)
  WHERE rn = 1
),
f AS (
  SELECT request_id, ts, coalesce(
           last_value(data IGNORE NULLS) OVER (PARTITION BY request_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           first_value(data IGNORE NULLS) OVER (PARTITION BY request_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS x,
         row_number() OVER (PARTITION BY request_id ORDER BY ts DESC) AS nth, count(*) OVER (PARTITION BY request_id) AS n
  FROM k
)
SELECT request_id, max(ts) AS known_last_ts, max(x) FILTER (WHERE nth = 1) AS known_data_lag1,
       max(x) FILTER (WHERE nth = 1) - max(x) FILTER (WHERE nth = 2) AS known_data_change_prev_day, avg(x) AS known_data_rolling_mean
FROM f WHERE nth <= 5 AND n >= 5 AND x IS NOT NULL GROUP BY request_id"""
