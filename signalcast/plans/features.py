"""Feature-table jobs: fills, lags, changes, rolling statistics, alignment, ordering and views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalcast.functions.scalar import nan_to_null
from signalcast.operators import features as feat
from signalcast.operators.sequence import DEFAULT_ROWS_PER_BLOCK, sequence_frame
from signalcast.operators.split import chronological_split as split_rows
from signalcast.operators.split import first_rows
from signalcast.plans import inputs
from signalcast.session import materialize, new_path
from signalcast.sources.tables import read_table

# Block size used by these jobs.  It bounds the rows one window task handles for any series.
ROWS_PER_BLOCK = DEFAULT_ROWS_PER_BLOCK


def forward_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each series' last known signal value carried forward over missing values, without limit."""
    framed = feat.fill_signal(inputs.clean_signal_table(spark, tables_dir), rows_per_block=ROWS_PER_BLOCK)
    return framed.select("series_id", "ts", "data", "data_ffill")


def backward_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values filled from the next known value, and combined with the forward fill."""
    framed = feat.fill_signal(
        inputs.clean_signal_table(spark, tables_dir), backward=True, rows_per_block=ROWS_PER_BLOCK
    )
    filled = F.coalesce(F.col("data_ffill"), F.col("data_bfill"))
    return framed.select("series_id", "ts", "data", "data_bfill", filled.alias("data_filled"))


def _lookback(spark: SparkSession, tables_dir: str) -> DataFrame:
    filled = inputs.filled_clean_signal(spark, tables_dir, rows_per_block=ROWS_PER_BLOCK)
    return feat.lookback_features(filled, rows_per_block=ROWS_PER_BLOCK)


def lag_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filled signal values one to five rows back in each series."""
    return _lookback(spark, tables_dir).select("series_id", "ts", "x", *feat.LAG_COLUMNS)


def lagged_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The previous step's change of the filled signal, without the current row."""
    return _lookback(spark, tables_dir).select("series_id", "ts", "x", "data_change_prev_day")


def pct_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fractional change into each row, signed infinity when the previous value is zero."""
    return _lookback(spark, tables_dir).select("series_id", "ts", "x", "data_lag1", "data_pct_change")


def rolling_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and sample standard deviation of the five previous filled values."""
    return _lookback(spark, tables_dir).select(
        "series_id", "ts", "x", "data_rolling_mean", "data_rolling_std"
    )


def align_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filled signal rows paired with the price at exactly the same time of the same series."""
    filled = inputs.filled_clean_signal(spark, tables_dir, rows_per_block=ROWS_PER_BLOCK)
    prices = inputs.clean_prices(spark, tables_dir).select("series_id", "ts", "price")
    return feat.align_series(filled.select("series_id", "ts", "x"), prices)


def target_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price change from the previous aligned row of the same series, with the row number."""
    aligned = align_series(spark, tables_dir)
    out = feat.target_change(aligned, rows_per_block=ROWS_PER_BLOCK)
    return out.select("series_id", "ts", "row_id", "price", "price_change")


def build_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-series feature table, written to the shared folder and read back."""
    path = new_path(spark, "features")
    inputs.feature_table(spark, tables_dir, rows_per_block=ROWS_PER_BLOCK).write.parquet(path)
    return spark.read.parquet(path)


def order_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each series' clean signal rows numbered by time, with the series' row count."""
    framed = sequence_frame(
        inputs.clean_signal_table(spark, tables_dir),
        ["series_id"],
        ["ts"],
        with_count=True,
        rows_per_block=ROWS_PER_BLOCK,
    )
    return framed.select("series_id", "ts", "position", "n_rows")


def _longest_series_id(spark: SparkSession, tables_dir: str):
    counts = inputs.clean_signal(spark, tables_dir).groupBy("series_id").count()
    top = counts.orderBy(F.col("count").desc(), F.col("series_id").asc()).limit(1).collect()
    return top[0]["series_id"] if top else None


def long_series_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows of the series with the most clean observations, over its whole history.

    The series id is found first (one small aggregate), so the filter reaches both scans.
    """
    sid = _longest_series_id(spark, tables_dir)
    signal = inputs.clean_signal(spark, tables_dir).filter(F.col("series_id") == F.lit(sid))
    prices = inputs.clean_prices(spark, tables_dir).filter(F.col("series_id") == F.lit(sid))
    return feat.build_features(
        materialize(spark, signal, "long_signal"),
        prices,
        rows_per_block=ROWS_PER_BLOCK,
        stage=lambda df, name: materialize(spark, df, name),
    )


def shipment_order_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table of one series built from the shared order tables.

    Signal: daily mean shipped quantity (NULL quantities count in the row count).  Price: daily
    mean order price, summed in whole cents so the result does not depend on row order.
    """
    lineitem = read_table(spark, tables_dir, "lineitem")
    orders = read_table(spark, tables_dir, "orders")
    signal = (
        lineitem.filter(F.col("l_shipdate").isNotNull())
        .groupBy(F.col("l_shipdate").alias("ts"))
        .agg((F.sum("l_quantity") / F.count(F.lit(1))).alias("data"))
        .withColumn("series_id", F.lit(0).cast("long"))
    )
    cents = F.round(F.col("o_totalprice") * F.lit(100.0)).cast("long")
    prices = (
        orders.filter(F.col("o_orderdate").isNotNull())
        .groupBy(F.col("o_orderdate").alias("ts"))
        .agg((F.sum(cents).cast("double") / F.count(F.lit(1)) / F.lit(100.0)).alias("price"))
        .withColumn("series_id", F.lit(0).cast("long"))
    )
    return feat.build_features(
        materialize(spark, signal, "shipment_signal"),
        prices,
        rows_per_block=ROWS_PER_BLOCK,
        stage=lambda df, name: materialize(spark, df, name),
    )


def chronological_split(spark: SparkSession, tables_dir: str, fraction: float = 0.8) -> DataFrame:
    """The earlier ``fraction`` of each series' feature rows marked 'train', the rest 'test'."""
    features = inputs.feature_table_written(spark, tables_dir, rows_per_block=ROWS_PER_BLOCK)
    return split_rows(features, fraction, rows_per_block=ROWS_PER_BLOCK).select(
        "series_id", "ts", "row_id", "split"
    )


def preview_features(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` feature rows of each series in time order."""
    features = inputs.feature_table(spark, tables_dir, rows_per_block=ROWS_PER_BLOCK)
    return first_rows(features, ["series_id"], "ts", n)


def feature_table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row, column and series counts of the feature table."""
    features = inputs.feature_table(spark, tables_dir, rows_per_block=ROWS_PER_BLOCK)
    return features.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(features.columns)).cast("long").alias("n_columns"),
        F.count_distinct("series_id").alias("n_series"),
    )


def series_overlay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signal and price of every feature row on one time axis, in long form."""
    features = inputs.feature_table(spark, tables_dir, rows_per_block=ROWS_PER_BLOCK)
    return features.unpivot(["series_id", "ts"], ["data", "price"], "series_name", "value")


def feature_target_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each of the nine feature values next to its row's price change, in long form."""
    features = inputs.feature_table(spark, tables_dir, rows_per_block=ROWS_PER_BLOCK)
    long = features.select("series_id", "ts", F.col("price_change").alias("target"), *feat.FEATURE_COLUMNS)
    return long.unpivot(
        ["series_id", "ts", "target"], feat.FEATURE_COLUMNS, "feature", "value"
    ).select("series_id", "ts", "feature", "value", "target")


def join_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series, signal times, price times and common times, explaining rows lost in the join.

    A union and two aggregations instead of a full outer join: the first aggregation is keyed by
    (series_id, ts), so a hot series spreads over all partitions.  It also removes repeated deliveries.
    """
    sig = inputs.signal_rows(spark, tables_dir).select(
        "series_id", "ts", F.lit(1).alias("s"), F.lit(0).alias("p")
    )
    prc = inputs.raw_prices(spark, tables_dir).select(
        "series_id", "ts", F.lit(0).alias("s"), F.lit(1).alias("p")
    )
    per_time = sig.unionByName(prc).groupBy("series_id", "ts").agg(
        F.max("s").alias("s"), F.max("p").alias("p")
    )
    counts = per_time.groupBy("series_id").agg(
        F.sum("s").cast("long").alias("signal_times"),
        F.sum("p").cast("long").alias("price_times"),
        F.sum(F.col("s") * F.col("p")).cast("long").alias("matched"),
    )
    return counts.select(
        "series_id",
        "signal_times",
        "price_times",
        "matched",
        (F.col("signal_times") - F.col("matched")).alias("signal_only"),
        (F.col("price_times") - F.col("matched")).alias("price_only"),
    )


def next_step_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each series with five or more rows, the three model inputs of the step after its last.

    Spark drops all but each partition's last five rows of a series before they are exchanged.
    """
    filled = inputs.filled_clean_signal(spark, tables_dir, rows_per_block=ROWS_PER_BLOCK)
    latest = Window.partitionBy("series_id").orderBy(F.desc("ts"))
    last5 = filled.select("series_id", "ts", "x", F.row_number().over(latest).alias("back")).where("back <= 5")
    last, second = (F.max(F.when(F.col("back") == i, F.col("x"))) for i in (1, 2))
    found = last5.groupBy("series_id").agg(
        F.max("ts").alias("last_ts"),
        last.alias("data_lag1"),
        (last - second).alias("data_change_prev_day"),
        F.avg("x").alias("data_rolling_mean"),
        F.count("x").alias("n"),
    )
    return found.where("n = 5").drop("n")


def event_series_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill, lag and rolling features over every user's event values, error events as gaps.

    Rows are ordered by ts, event_id, then value with NULL first; repeats are kept and no row is
    dropped.
    """
    events = read_table(spark, tables_dir, "events").filter(
        F.col("user_id").isNotNull() & F.col("ts").isNotNull()
    )
    v = F.when(F.col("event_type") == F.lit("error"), F.lit(None).cast("double")).otherwise(
        nan_to_null("value")
    )
    rows = events.select("user_id", "ts", "event_id", v.alias("v"))
    framed = sequence_frame(
        rows, ["user_id"], ["ts", "event_id", "v"], fill_col="v", rows_per_block=ROWS_PER_BLOCK
    )
    framed = framed.withColumn("x", F.coalesce("v_ffill", "v_first")).filter(F.col("x").isNotNull())
    out = feat.lookback_features(framed, keys=["user_id"], rows_per_block=ROWS_PER_BLOCK)
    return out.select("user_id", "ts", "event_id", "x", *feat.FEATURE_COLUMNS)


# Reference SQL (DuckDB) over the raw tables, compared with these jobs by the tests.
_SIGNAL = inputs.with_ctes(inputs.CLEAN_SIGNAL_CTES, inputs.CLEAN_PRICES_CTES, inputs.FEATURE_TABLE_CTES)
BUILD_FEATURES_SQL = inputs.FEATURE_TABLE_SQL
FORWARD_FILL_SQL = inputs.with_ctes(inputs.CLEAN_SIGNAL_CTES) + """
SELECT series_id, ts, data,
       last_value(data IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY ts
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS data_ffill
FROM clean_signal"""
BACKWARD_FILL_SQL = inputs.with_ctes(inputs.CLEAN_SIGNAL_CTES) + """
SELECT series_id, ts, data,
       first_value(data IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY ts
                                            ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS data_bfill,
       coalesce(last_value(data IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY ts
                                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                first_value(data IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY ts
                                                     ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
         AS data_filled
FROM clean_signal"""
LAG_FEATURES_SQL = _SIGNAL + (
    "SELECT series_id, ts, x, data_lag1, data_lag2, data_lag3, data_lag4, data_lag5 FROM signal_features"
)
LAGGED_CHANGE_SQL = _SIGNAL + "SELECT series_id, ts, x, data_change_prev_day FROM signal_features"
PCT_CHANGE_SQL = _SIGNAL + "SELECT series_id, ts, x, data_lag1, data_pct_change FROM signal_features"
ROLLING_STATS_SQL = _SIGNAL + (
    "SELECT series_id, ts, x, data_rolling_mean, data_rolling_std FROM signal_features"
)
ALIGN_SERIES_SQL = _SIGNAL + """
SELECT f.series_id, f.ts, f.x, p.price
FROM filled f JOIN clean_prices p USING (series_id, ts) WHERE f.x IS NOT NULL"""
TARGET_CHANGE_SQL = _SIGNAL + "SELECT series_id, ts, row_id, price, price_change FROM targeted"
ORDER_SERIES_SQL = inputs.with_ctes(inputs.CLEAN_SIGNAL_CTES) + """
SELECT series_id, ts, row_number() OVER (PARTITION BY series_id ORDER BY ts) - 1 AS position,
       count(*) OVER (PARTITION BY series_id) AS n_rows
FROM clean_signal"""
LONG_SERIES_FEATURES_SQL = _SIGNAL + """
SELECT * FROM feature_table
WHERE series_id = (SELECT series_id FROM clean_signal GROUP BY series_id
                   ORDER BY count(*) DESC, series_id ASC LIMIT 1)"""
CHRONOLOGICAL_SPLIT_SQL = _SIGNAL + """
SELECT series_id, ts, row_id,
       CASE WHEN row_number() OVER (PARTITION BY series_id ORDER BY ts) - 1
                 < floor(count(*) OVER (PARTITION BY series_id) * 0.8::DOUBLE)
            THEN 'train' ELSE 'test' END AS split
FROM feature_table"""
PREVIEW_FEATURES_SQL = _SIGNAL + """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY ts) AS rn FROM feature_table)
WHERE rn <= 5"""
FEATURE_TABLE_SHAPE_SQL = _SIGNAL + """
SELECT count(*) AS n_rows, 15::BIGINT AS n_columns, count(DISTINCT series_id) AS n_series FROM feature_table"""
SERIES_OVERLAY_SQL = _SIGNAL + """
SELECT series_id, ts, 'data' AS series_name, data AS value FROM feature_table
UNION ALL
SELECT series_id, ts, 'price' AS series_name, price AS value FROM feature_table"""
FEATURE_TARGET_PAIRS_SQL = _SIGNAL + "\nUNION ALL\n".join(
    f"SELECT series_id, ts, '{c}' AS feature, {c} AS value, price_change AS target FROM feature_table"
    for c in feat.FEATURE_COLUMNS
)
JOIN_COVERAGE_SQL = inputs.with_ctes(inputs.CLEAN_SIGNAL_CTES, inputs.CLEAN_PRICES_CTES) + """
SELECT series_id,
       count(s.ts) AS signal_times, count(p.ts) AS price_times,
       count(s.ts) FILTER (WHERE p.ts IS NOT NULL) AS matched,
       count(s.ts) FILTER (WHERE p.ts IS NULL) AS signal_only,
       count(p.ts) FILTER (WHERE s.ts IS NULL) AS price_only
FROM (SELECT series_id, ts FROM clean_signal) s
FULL OUTER JOIN (SELECT series_id, ts FROM clean_prices) p USING (series_id, ts)
GROUP BY series_id"""
NEXT_STEP_FEATURES_SQL = _SIGNAL + """
SELECT series_id, max(ts) AS last_ts,
       max(x) FILTER (WHERE rk = 1) AS data_lag1,
       max(x) FILTER (WHERE rk = 1) - max(x) FILTER (WHERE rk = 2) AS data_change_prev_day,
       avg(x) AS data_rolling_mean
FROM (SELECT series_id, ts, x,
             row_number() OVER (PARTITION BY series_id ORDER BY ts DESC) AS rk,
             count(*) OVER (PARTITION BY series_id) AS n
      FROM filled WHERE x IS NOT NULL)
WHERE rk <= 5 AND n >= 5
GROUP BY series_id"""
EVENT_SERIES_FEATURES_SQL = r"""
WITH ev AS (
  SELECT user_id, ts, event_id,
         CASE WHEN event_type = 'error' THEN NULL WHEN isnan(value) THEN NULL ELSE value END AS v
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
filled AS (
  SELECT *, coalesce(
      last_value(v IGNORE NULLS) OVER (PARTITION BY user_id ORDER BY ts, event_id, v NULLS FIRST
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
      first_value(v IGNORE NULLS) OVER (PARTITION BY user_id ORDER BY ts, event_id, v NULLS FIRST
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS x
  FROM ev
),
lagged AS (
  SELECT user_id, ts, event_id, x,
    lag(x, 1) OVER w AS data_lag1, lag(x, 2) OVER w AS data_lag2, lag(x, 3) OVER w AS data_lag3,
    lag(x, 4) OVER w AS data_lag4, lag(x, 5) OVER w AS data_lag5,
    avg(x) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS rmean,
    stddev_samp(x) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS rstd,
    count(x) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS rcount
  FROM filled WHERE x IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id, v NULLS FIRST)
)
SELECT user_id, ts, event_id, x, data_lag1, data_lag2, data_lag3, data_lag4, data_lag5,
  data_lag1 - data_lag2 AS data_change_prev_day,
  CASE WHEN data_lag1 = 0 THEN (CASE WHEN x > 0 THEN 'inf'::DOUBLE WHEN x < 0 THEN '-inf'::DOUBLE END)
       ELSE x / data_lag1 - 1 END AS data_pct_change,
  CASE WHEN rcount = 5 THEN rmean END AS data_rolling_mean,
  CASE WHEN rcount = 5 THEN rstd END AS data_rolling_std
FROM lagged"""
SHIPMENT_ORDER_FEATURES_SQL = inputs.with_ctes(
    """clean_signal AS (
  SELECT 0::BIGINT AS series_id, l_shipdate AS ts, sum(l_quantity) / count(*) AS data
  FROM lineitem WHERE l_shipdate IS NOT NULL GROUP BY l_shipdate
)""",
    """clean_prices AS (
  SELECT 0::BIGINT AS series_id, o_orderdate AS ts,
         sum(CAST(round(o_totalprice * 100) AS BIGINT))::DOUBLE / count(*) / 100 AS price
  FROM orders WHERE o_orderdate IS NOT NULL GROUP BY o_orderdate
)""",
    inputs.FEATURE_TABLE_CTES,
) + "SELECT * FROM feature_table"
