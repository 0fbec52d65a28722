"""What acting on past forecasts would have gained, and whether every request got its one right answer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalcast.functions.scalar import finite_or_null, nan_to_null
from signalcast.operators.sequence import DEFAULT_ROWS_PER_BLOCK, with_time_blocks
from signalcast.plans.forecasts import prediction_table
from signalcast.session import Workspace
from signalcast.sources import requests as req
from signalcast.sources.tables import read_table


def drawdowns(
    gains: DataFrame, key: str, work: Workspace, *, at: str = "ts", gain: str = "gain", rows_per_block: int = DEFAULT_ROWS_PER_BLOCK
) -> DataFrame:
    """``max_drawdown`` per ``key``: the greatest fall of the running total of gains below an earlier high or its start.

    Gains of one time count together.  A stretch of time is summed up by its total, its highest and lowest running total and its
    greatest fall, so stretches are worked out apart and only these sums are put in order.
    """
    by_time = work.table(gains.groupBy(key, at).agg(F.sum(gain).alias("_g")), "gains")
    blocks = with_time_blocks(by_time, [key], at, rows_per_block)

    def greatest_fall(low: Column, total: Column, high: Column, fall: Column) -> Column:
        steps = F.transform(F.array_sort("_steps"), lambda s: F.struct(low(s).alias("l"), total(s).alias("t"), high(s).alias("h"), fall(s).alias("f")))
        start = F.struct(*(F.lit(0.0).alias(n) for n in "tlhf"))
        return F.aggregate(
            steps,
            start,
            lambda a, s: F.struct(
                (a["t"] + s["t"]).alias("t"),
                F.least(a["l"], a["t"] + s["l"]).alias("l"),
                F.greatest(a["h"], a["t"] + s["h"]).alias("h"),
                F.greatest(a["f"], s["f"], a["h"] - (a["t"] + s["l"])).alias("f"),
            ),
        )

    def own(s: Column) -> Column:
        return s["_g"]

    def none(_: Column) -> Column:
        return F.lit(0.0)

    steps = F.collect_list(F.struct(at, "_g")).alias("_steps")
    inside = blocks.groupBy(key, "_blk").agg(steps).select(
        key, "_blk", greatest_fall(lambda s: F.least(s["_g"], F.lit(0.0)), own, lambda s: F.greatest(s["_g"], F.lit(0.0)), none).alias("_b")
    )
    ordered = inside.groupBy(key).agg(F.collect_list(F.struct("_blk", "_b")).alias("_steps"))
    whole = greatest_fall(*(lambda s, n=n: s["_b"][n] for n in "lthf"))
    return ordered.select(key, whole["f"].alias("max_drawdown"))


def backtest_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, the gain of trading one unit on the sign of each forecast, how often that sign was right, and the deepest loss."""
    work = Workspace(spark, "backtest")
    usable = finite_or_null("actual").isNotNull() & finite_or_null("predicted").isNotNull()
    rows = prediction_table(spark, tables_dir).where(usable)
    rows = work.table(rows.withColumn("gain", F.signum("predicted") * F.col("actual")), "trades")
    decided = F.when((F.col("actual") != 0) & (F.col("predicted") != 0), (F.signum("actual") == F.signum("predicted")).cast("double"))
    sums = rows.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg(decided).alias("hit_rate"), F.sum("gain").alias("gain"), F.sum("actual").alias("hold_gain")
    )
    return work.result(sums.join(drawdowns(rows, "run_id", work), "run_id"))


def audit_served_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests that were lost, scored too often or answered wrongly, with all that is wrong about each."""
    checked = req.validate_requests(read_table(spark, tables_dir, "score_requests"))
    received = checked.groupBy("request_id").agg(F.count(F.lit(1)).alias("n_received"), F.bool_or("valid").alias("_valid"))
    known = read_table(spark, tables_dir, "sink_batches").select("batch_id", F.lit(True).alias("_known"))
    value = nan_to_null("predicted_price_change")
    scores = read_table(spark, tables_dir, "served_scores").join(known, "batch_id", "left").groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n_scored"), F.count(value).alias("_n"), F.min(value).alias("_low"), F.max(value).alias("_high"),
        F.count("_known").alias("_batches"),
    )
    both = received.join(scores, "request_id", "full").fillna(0, ["n_received", "n_scored", "_n", "_batches"])
    some, n = F.col("n_scored"), F.col("_n")
    problems = {
        "contradictory": (F.col("_low") != F.col("_high")) | ((n > 0) & (n < some)),
        "invalid_scored": ~F.col("_valid") & (n > 0),
        "missing": some < F.col("n_received"),
        "no_value": F.col("_valid") & (n < some),
        "surplus": some > F.col("n_received"),
        "unknown_batch": F.col("_batches") < some,
    }
    listed = F.array_compact(F.array(*(F.when(found, F.lit(name)) for name, found in problems.items())))
    return both.select("request_id", "n_received", "n_scored", listed.alias("problems")).where(F.size("problems") > 0)


# Reference SQL (DuckDB) over the raw tables, compared with this job by the tests.
BACKTEST_FORECASTS_SQL = """
WITH r AS (
  SELECT DISTINCT run_id, series_id, row_label, ts, actual, predicted, sign(predicted) * actual AS gain
  FROM forecast_rows WHERE isfinite(actual) AND isfinite(predicted)
),
t AS (SELECT run_id, ts, sum(gain) AS g FROM r GROUP BY ALL),
c AS (SELECT run_id, ts, sum(g) OVER (PARTITION BY run_id ORDER BY ts) AS total FROM t),
d AS (SELECT run_id, greatest(0, max(total) OVER (PARTITION BY run_id ORDER BY ts)) - total AS fall FROM c)
SELECT run_id, count(*) AS n,
       avg(CASE WHEN actual <> 0 AND predicted <> 0 THEN (sign(actual) = sign(predicted))::INT END) AS hit_rate,
       sum(gain) AS gain, sum(actual) AS hold_gain,
       (SELECT max(fall) FROM d WHERE d.run_id = r.run_id) AS max_drawdown
FROM r GROUP BY run_id"""
