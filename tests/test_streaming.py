"""Streams equal their batch counterparts, also when stopped and restarted from a checkpoint."""

import glob
import os
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from signalcast.operators.features import FEATURE_TABLE_COLUMNS, build_features
from signalcast.plans import inputs, maintenance, streams
from signalcast.plans.maintenance import read_feature_table
from signalcast.session import new_path
from signalcast.sources.prices import load_prices
from signalcast.sources.signal import latest_signal_values, load_signal
from signalcast.sources.tables import read_table
from signalcast.streaming import jobs, snapshots
from signalcast.streaming.features import start_incremental_features
from signalcast.streaming.sources import table_stream


def _stage(df, folder, name, parts):
    """Writes ``df`` as ``parts`` files of one table, keeping the rows' arrival (file) order."""
    numbered = df.withColumn("_i", F.monotonically_increasing_id())
    ordered = numbered.withColumn("_k", F.ntile(parts).over(Window.orderBy("_i"))).drop("_i")
    for i in range(1, parts + 1):
        ordered.filter(F.col("_k") == i).drop("_k").coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i}")
        files = [f for f in os.listdir(f"{folder}/part{i}") if f.endswith(".parquet")]
        os.replace(f"{folder}/part{i}/{files[0]}", f"{folder}/{name}-{i:03d}.parquet")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_signal_quality_stream_matches_batch(spark, small_tables):
    raw = read_table(spark, small_tables, "signal_points")
    src = new_path(spark, "src")
    os.makedirs(src)
    _stage(raw, src, "signal_points", 2)
    root = new_path(spark, "quality")
    for _ in range(2):
        stream = table_stream(spark, src, "signal_points", file_glob="signal_points-*.parquet", files_per_trigger=1)
        jobs.start_signal_quality(spark, stream, f"{root}/t", f"{root}/ck").awaitTermination()
    got = snapshots.read_latest(spark, f"{root}/t", jobs.SIGNAL_QUALITY_SCHEMA)
    want = jobs.signal_quality_counts(raw)
    assert _rows(got) == _rows(want.select(*got.columns))
    assert got.agg(F.sum("n_rows")).collect()[0][0] == raw.count()


def test_incremental_features_equal_rebuild_after_restart(spark, small_tables):
    src = new_path(spark, "src")
    os.makedirs(src)
    _stage(read_table(spark, small_tables, "signal_points"), src, "signal_points", 3)
    _stage(read_table(spark, small_tables, "price_points"), src, "price_points", 2)
    root = new_path(spark, "incr")
    held = sorted(f for f in os.listdir(src) if f.endswith("-003.parquet") or f.endswith("price_points-002.parquet"))
    hold = new_path(spark, "hold")
    os.makedirs(hold)
    for f in held:
        os.replace(f"{src}/{f}", f"{hold}/{f}")

    def run():
        q = start_incremental_features(
            spark,
            table_stream(spark, src, "signal_points", file_glob="signal_points-*.parquet", files_per_trigger=1),
            table_stream(spark, src, "price_points", file_glob="price_points-*.parquet", files_per_trigger=1),
            f"{root}/raw",
            f"{root}/table",
            f"{root}/ck",
            n_buckets=8,
        )
        q.awaitTermination()

    run()
    for f in held:
        os.replace(f"{hold}/{f}", f"{src}/{f}")
    run()
    got = read_feature_table(spark, f"{root}/table")
    want = inputs.feature_table(spark, small_tables).select(*FEATURE_TABLE_COLUMNS)
    assert _rows(got) == _rows(want)


@pytest.mark.parametrize("fraction", [0.0, 0.3, 0.95, 1.0])
def test_merge_equals_rebuild_for_any_cutoff(spark, small_tables, fraction):
    sig = inputs.raw_signal(spark, small_tables)
    prc = inputs.raw_prices(spark, small_tables)
    bounds = sig.agg(F.min("ingested_at"), F.max("ingested_at")).collect()[0]
    cutoff = bounds[0] + (bounds[1] - bounds[0]) * fraction
    path = new_path(spark, "merge")
    maintenance.merge_updates(spark, sig, prc, cutoff, path, n_buckets=8)
    want = inputs.feature_table(spark, small_tables).select(*FEATURE_TABLE_COLUMNS)
    assert _rows(read_feature_table(spark, path)) == _rows(want)


def test_updates_replace_only_years_from_the_first_change_on(spark):
    """Random updates of small made-up series equal a rebuild; files of earlier years keep their times."""
    rng = random.Random(7)
    start = datetime(2019, 11, 1)
    path = new_path(spark, "years")
    signal, prices = [], []
    for step in range(4):
        arrived = datetime(2024, 1, 1) + timedelta(days=step)
        for series in range(1, 6):
            days = rng.sample(range(800), 60) if step == 0 else rng.sample(range(500, 800), 3)
            if step == 2 and series == 3:
                days.append(5)
            for day in days:
                ts = start + timedelta(days=day)
                # Series 4 has no value at first, series 5 never has one.
                lacks = series == 5 or (series == 4 and step < 2) or rng.random() < 0.2
                signal.append((series, str(ts.date()), None if lacks else str(rng.randint(0, 9)), arrived))
                if rng.random() < 0.8:
                    prices.append((series, ts, rng.choice([None, float("nan"), *map(float, range(1, 9))]), arrived))
        sig = spark.createDataFrame(signal, "series_id bigint, obs_date string, data string, ingested_at timestamp_ntz")
        prc = spark.createDataFrame(prices, "series_id bigint, ts timestamp_ntz, price double, ingested_at timestamp_ntz")
        rows = maintenance.observations(sig, prc, 64)
        files = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/rows/*/*/*.parquet")}
        for _ in range(2 if step == 3 else 1):  # repeating an update changes nothing
            changed = rows.where(F.col("ingested_at") == F.lit(arrived))
            maintenance.update_features(spark, rows, changed, path, str(step), 64)
        want = build_features(latest_signal_values(load_signal(sig)), load_prices(prc))
        assert _rows(read_feature_table(spark, path)) == _rows(want)
        if step == 1:
            kept = [f for f in files if "year=2019" in f or "year=2020" in f]
            assert kept and all(os.path.exists(f) and os.stat(f).st_mtime_ns == files[f] for f in kept)


def test_feature_table_of_empty_feeds_is_empty(spark, small_tables):
    path = new_path(spark, "empty")
    sig, prc = (f(spark, small_tables).limit(0) for f in (inputs.raw_signal, inputs.raw_prices))
    maintenance.merge_updates(spark, sig, prc, datetime(2024, 1, 1), path)
    assert read_feature_table(spark, path).collect() == []


def test_tables_of_many_files_are_streamed_whole(spark, tmp_path):
    rows = spark.range(40).selectExpr("id request_id", "id % 3 series_id", "timestamp_ntz '2025-01-01' received_at", "'{}' payload")
    rows.repartition(4).write.parquet(f"{tmp_path}/score_requests.parquet")
    assert streams.request_dedupe_stream(spark, str(tmp_path)).count() == 40
