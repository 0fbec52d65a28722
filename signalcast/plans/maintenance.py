"""Keeping a written feature table current as new signal and price rows arrive.

The table is stored by a hash bucket of ``series_id`` and by year.  New rows say from which year on each
bucket changes; only these years are computed again and replaced, so all other files stay as written.
What earlier years pass on is kept beside the rows, one small record per series and year: the last five filled
values, the number of joined rows and the last joined price.  A late row thus costs the years
after it, not the whole history.

An update only reads records of years that it does not write, and first stores where each bucket starts to
change.  Running it again after a failure gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalcast.functions.scalar import nan_to_null
from signalcast.operators.features import (
    FEATURE_COLUMNS,
    FEATURE_TABLE_COLUMNS,
    LAG_COLUMNS,
    drop_incomplete,
    filled_signal,
    lookback_features,
    target_change,
)
from signalcast.plans import inputs
from signalcast.plans.features import ROWS_PER_BLOCK
from signalcast.session import Workspace, exists, new_path
from signalcast.sources.signal import latest_rows, load_signal

BUCKET, YEAR = "bucket", "year"
DEFAULT_BUCKETS = 16
SIGNAL, PRICE = "signal", "price"
OBSERVATION_SCHEMA = (
    f"kind string, series_id bigint, ts timestamp_ntz, value double, ingested_at timestamp_ntz, {BUCKET} int, {YEAR} int"
)
STATE_SCHEMA = (
    "series_id bigint, known boolean, last_ts timestamp_ntz, recent array<double>, n_joined bigint, "
    f"joined_ts timestamp_ntz, joined_price double, {BUCKET} int, {YEAR} int"
)
TABLE_SCHEMA = (
    "series_id bigint, row_id bigint, ts timestamp_ntz, data double, "
    + "".join(f"{c} double, " for c in [*FEATURE_COLUMNS, "price", "price_change"])
    + f"{BUCKET} int, {YEAR} int"
)


def placed(rows: DataFrame, n_buckets: int) -> DataFrame:
    """Adds the bucket and year that rows of a series and time are stored under."""
    bucket = F.pmod(F.xxhash64("series_id"), F.lit(n_buckets)).cast("int")
    return rows.withColumns({BUCKET: bucket, YEAR: F.year("ts")})


def observations(signal: DataFrame, prices: DataFrame, n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Readable rows of both feeds in one schema; rows without a readable time are left out."""
    kept = ["kind", "series_id", "ts", "value", "ingested_at"]
    sig = load_signal(signal).withColumns({"kind": F.lit(SIGNAL), "value": F.col("data")}).select(kept)
    prc = prices.where("ts is not null").withColumns({"kind": F.lit(PRICE), "value": nan_to_null("price")}).select(kept)
    return placed(sig.unionByName(prc), n_buckets)


def first_years(changed: DataFrame, state: DataFrame) -> DataFrame:
    """The first year of each bucket that ``changed`` observations alter.

    Rows before a series' first known value carry that value.  If none was known before a change, the change can alter
    it, and with it all of the series' rows.
    """
    value = (F.col("kind") == SIGNAL) & F.col("value").isNotNull()
    touched = changed.groupBy(BUCKET, "series_id").agg(F.min(YEAR).alias("first"), F.max(value).alias("has_value"))
    earlier = (
        state.join(touched.select("series_id", "first"), "series_id")
        .where(F.col(YEAR) < F.col("first"))
        .groupBy("series_id")
        .agg(F.min(YEAR).alias("oldest"), F.max("known").alias("known"), F.max(F.col("recent")[0].isNotNull()).alias("filled"))
    )
    alters_all = ~F.col("known") & (F.col("filled") | F.col("has_value"))
    first = F.when(alters_all, F.col("oldest")).otherwise(F.col("first"))
    return touched.join(earlier, "series_id", "left").groupBy(BUCKET).agg(F.min(first).alias("first"))


def passed_on(state: DataFrame) -> DataFrame:
    """What a series' earlier years pass on to later ones, one row per series."""
    return state.groupBy("series_id").agg(
        F.max("last_ts").alias("last_ts"),
        F.max_by("recent", YEAR).alias("recent"),
        F.sum("n_joined").alias("n_joined"),
        F.max("joined_ts").alias("joined_ts"),
        F.max_by("joined_price", F.when(F.col("n_joined") > 0, F.col(YEAR))).alias("joined_price"),
    )


def yearly_state(frame: DataFrame) -> DataFrame:
    """The record that each series and year leaves for later ones."""
    joined_ts = F.when(F.col("joined"), F.col("ts"))
    return frame.groupBy("series_id", BUCKET, YEAR).agg(
        F.max(F.col("data").isNotNull()).alias("known"),
        F.max("ts").alias("last_ts"),
        F.max_by(F.array("x", *LAG_COLUMNS[:4]), "ts").alias("recent"),
        F.count(joined_ts).alias("n_joined"),
        F.max(joined_ts).alias("joined_ts"),
        F.max_by("price", joined_ts).alias("joined_price"),
    )


def _replace(rows: DataFrame, path: str) -> None:
    """Replaces the stored buckets and years that ``rows`` fall into; large ones are written by several tasks."""
    spread = rows.hint("rebalance", F.col(BUCKET), F.col(YEAR))
    spread.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET, YEAR).parquet(path)


def update_features(
    spark: SparkSession,
    history: DataFrame,
    changed: DataFrame,
    table_path: str,
    step: str,
    n_buckets: int = DEFAULT_BUCKETS,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> None:
    """Brings the table up to date with ``history``, all observations, of which ``changed`` are new.

    ``step`` names the update; running the same one again repeats it.
    """
    rows_path, state_path, starts_path = (f"{table_path}/{name}" for name in ("rows", "state", f"starts/{step}"))
    stored = exists(spark, state_path)
    state = spark.read.schema(STATE_SCHEMA).parquet(state_path) if stored else spark.createDataFrame([], STATE_SCHEMA)
    if not exists(spark, f"{starts_path}/_SUCCESS"):
        first_years(changed, state).coalesce(1).write.mode("overwrite").parquet(starts_path)
    starts = spark.read.schema(f"{BUCKET} int, first int").parquet(starts_path).collect()  # a row per bucket at most
    if not starts and stored:
        return
    known_starts = F.create_map(*(F.lit(v) for r in starts for v in r)).cast("map<int,int>")
    first: Column = known_starts[F.col(BUCKET)]

    work = Workspace(spark, "feature-update")
    before = work.table(passed_on(state.where(F.col(YEAR) < first)), "before")
    fresh = history.where(F.col(YEAR) >= first)

    def latest(kind: str, name: str) -> DataFrame:
        rows = latest_rows(fresh.where(F.col("kind") == kind), ["series_id", "ts"], "value")
        return rows.select("series_id", "ts", F.col("value").alias(name))

    # The last five filled values stand before the first new row; only their order counts.
    recent = before.select("series_id", "last_ts", F.posexplode("recent").alias("back", "data")).where("data is not null")
    recent = recent.select("series_id", F.timestamp_add("MICROSECOND", -F.col("back"), F.col("last_ts")).alias("ts"), "data")
    signal = work.table(latest(SIGNAL, "data"), "signal").unionByName(recent)
    filled = filled_signal(signal, rows_per_block=rows_per_block)
    features = placed(lookback_features(filled, rows_per_block=rows_per_block), n_buckets).where(F.col(YEAR) >= first)
    prices = latest(PRICE, "price").withColumn("joined", F.lit(True))
    frame = work.table(features.join(prices, ["series_id", "ts"], "left"), "frame")

    aligned = frame.where("joined").select("series_id", "ts", F.col("x").alias("data"), *FEATURE_COLUMNS, "price")
    last = before.where("n_joined > 0").select("series_id", F.col("joined_ts").alias("ts"), F.col("joined_price").alias("price"))
    targeted = target_change(aligned.unionByName(last, allowMissingColumns=True), rows_per_block=rows_per_block)
    counted = targeted.join(before.select("series_id", "n_joined"), "series_id", "left")
    skipped = F.greatest(F.coalesce("n_joined", F.lit(0)) - 1, F.lit(0))
    rows = drop_incomplete(counted.withColumn("row_id", F.col("row_id") + skipped).select(FEATURE_TABLE_COLUMNS))
    # A row without a series replaces years that have no complete rows any more.
    marks = frame.select(BUCKET, YEAR).distinct()
    _replace(placed(rows, n_buckets).unionByName(marks, allowMissingColumns=True), rows_path)
    _replace(yearly_state(frame), state_path)
    work.clear()


def read_feature_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The maintained feature table."""
    rows = spark.read.schema(TABLE_SCHEMA).parquet(f"{table_path}/rows")
    return rows.where("series_id is not null").select(*FEATURE_TABLE_COLUMNS)


def merge_updates(
    spark: SparkSession,
    raw_signal: DataFrame,
    raw_prices: DataFrame,
    cutoff,
    table_path: str,
    n_buckets: int = DEFAULT_BUCKETS,
) -> None:
    """Builds the table from rows ingested before ``cutoff``, then merges the later rows."""
    rows = observations(raw_signal, raw_prices, n_buckets)
    before = rows.where(F.col("ingested_at") < F.lit(cutoff))
    update_features(spark, before, before, table_path, "built", n_buckets)
    update_features(spark, rows, rows.where(F.col("ingested_at") >= F.lit(cutoff)), table_path, "merged", n_buckets)


def default_cutoff(spark: SparkSession, tables_dir: str):
    """A cutoff inside the data: the approximate 90th percentile of signal arrival times."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", epoch, F.col("ingested_at"))
    row = inputs.raw_signal(spark, tables_dir).agg(F.percentile_approx(micros, 0.9).alias("q")).collect()[0]
    return spark.range(1).select(F.timestamp_add("MICROSECOND", F.lit(row["q"]), epoch).alias("c")).collect()[0]["c"]


def merge_feature_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table built from earlier rows and merged with later ones, equal to a rebuild."""
    path = new_path(spark, "feature_table")
    cutoff = default_cutoff(spark, tables_dir)
    merge_updates(
        spark, inputs.raw_signal(spark, tables_dir), inputs.raw_prices(spark, tables_dir), cutoff, path
    )
    return read_feature_table(spark, path)
