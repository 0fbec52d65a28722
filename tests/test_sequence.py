"""Block-wise ordered operators equal plain per-series windows for any block size."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from signalcast.operators.features import FEATURE_COLUMNS, build_features, filled_signal, lookback_features
from signalcast.operators.sequence import sequence_frame


def _series(spark, seed=7):
    rng = random.Random(seed)
    rows = []
    # One long series with many rows, several short ones, one without values and one with a
    # single row, so blocks of every size meet edge cases.
    for sid, n in [(1, 400), (2, 7), (3, 3), (4, 1), (5, 30)]:
        for i in range(n):
            v = None if (sid == 3 or rng.random() < 0.2) else float(rng.randint(-3, 3))
            rows.append((sid, i * 86400 * 10**6 + rng.randint(0, 1000), v))
    df = spark.createDataFrame(rows, "series_id long, t long, data double")
    return df.select("series_id", F.timestamp_micros("t").cast("timestamp_ntz").alias("ts"), "data").repartition(5)


def _plain(df):
    w = Window.partitionBy("series_id").orderBy("ts")
    first = F.first("data", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return df.select(
        "series_id",
        "ts",
        (F.row_number().over(w) - 1).alias("position"),
        F.last("data", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("data_ffill"),
        first.alias("data_first"),
        F.first("data", ignorenulls=True).over(w.rowsBetween(0, Window.unboundedFollowing)).alias("data_bfill"),
        F.lag("data", 1).over(w).alias("data_prev"),
        F.count(F.lit(1)).over(Window.partitionBy("series_id")).alias("n_rows"),
    )


@pytest.mark.parametrize("block", [1, 2, 5, 64, 1 << 20])
def test_sequence_frame_equals_plain_window(spark, block):
    df = _series(spark)
    got = sequence_frame(
        df, ["series_id"], ["ts"], fill_col="data", backward=True, prev_col="data", with_count=True, rows_per_block=block
    )
    cols = ["series_id", "ts", "position", "data_ffill", "data_first", "data_bfill", "data_prev", "n_rows"]
    a = sorted(tuple(r) for r in got.select(*cols).collect())
    b = sorted(tuple(r) for r in _plain(df).select(*cols).collect())
    assert a == b


@pytest.mark.parametrize("block", [1, 3, 5, 6, 1 << 20])
def test_lookback_features_equal_plain_window(spark, block):
    df = _series(spark)
    filled = filled_signal(df, rows_per_block=block).filter(F.col("x").isNotNull())
    got = lookback_features(filled, rows_per_block=block).select("series_id", "ts", *FEATURE_COLUMNS)
    w = Window.partitionBy("series_id").orderBy("ts")
    plain_filled = filled_signal(df).filter(F.col("x").isNotNull())
    frame = w.rowsBetween(-5, -1)
    plain = plain_filled.select(
        "series_id",
        "ts",
        *[F.lag("x", k).over(w).alias(f"data_lag{k}") for k in range(1, 6)],
        F.when(F.count("x").over(frame) == 5, F.avg("x").over(frame)).alias("m"),
        F.when(F.count("x").over(frame) == 5, F.stddev_samp("x").over(frame)).alias("s"),
    )
    a = {(r["series_id"], r["ts"]): r for r in got.collect()}
    b = {(r["series_id"], r["ts"]): r for r in plain.collect()}
    assert a.keys() == b.keys()
    for k, r in a.items():
        for j in range(1, 6):
            assert r[f"data_lag{j}"] == b[k][f"data_lag{j}"]
        if b[k]["m"] is None:
            assert r["data_rolling_mean"] is None
        else:
            assert r["data_rolling_mean"] == pytest.approx(b[k]["m"], abs=1e-12)
            assert r["data_rolling_std"] == pytest.approx(b[k]["s"], abs=1e-9)


def test_result_does_not_depend_on_partitioning(spark):
    df = _series(spark, seed=11)
    one = sequence_frame(df.coalesce(1), ["series_id"], ["ts"], with_count=True, rows_per_block=4)
    many = sequence_frame(df.repartition(7, "data"), ["series_id"], ["ts"], with_count=True, rows_per_block=4)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))


def test_golden_feature_table(spark):
    # Days of January 2024; signal and price rows are fed in shuffled order.
    signal = {1: None, 2: 10, 3: 12, 4: None, 5: 15, 6: 14, 7: 16, 8: 20, 9: 18, 10: 21}
    price = {5: 100, 6: 102, 7: 101, 9: 107, 10: 104, 11: 110}
    sig_rows = [(1, f"2024-01-{d:02d}", float(v) if v is not None else None) for d, v in signal.items()]
    prc_rows = [(1, f"2024-01-{d:02d}", float(v)) for d, v in price.items()]
    random.Random(3).shuffle(sig_rows)
    random.Random(4).shuffle(prc_rows)
    sig = spark.createDataFrame(sig_rows, "series_id long, d string, data double").select(
        "series_id", F.col("d").cast("timestamp_ntz").alias("ts"), "data"
    )
    prc = spark.createDataFrame(prc_rows, "series_id long, d string, price double").select(
        "series_id", F.col("d").cast("timestamp_ntz").alias("ts"), "price"
    )
    for block in (1, 2, 1 << 20):
        rows = build_features(sig, prc, rows_per_block=block).orderBy("ts").collect()
        assert [r["row_id"] for r in rows] == [1, 2, 3, 4]
        assert [r["ts"].day for r in rows] == [6, 7, 9, 10]
        assert [r["data_lag1"] for r in rows] == [15.0, 14.0, 20.0, 18.0]
        assert [r["data_change_prev_day"] for r in rows] == [3.0, -1.0, 4.0, -2.0]
        assert [r["data_pct_change"] for r in rows] == pytest.approx([-0.066667, 0.142857, -0.1, 0.166667], abs=1e-6)
        assert [r["data_rolling_mean"] for r in rows] == pytest.approx([11.8, 12.6, 15.4, 16.6])
        assert [r["data_rolling_std"] for r in rows] == pytest.approx([2.049390, 1.949359, 2.966479, 2.408319], abs=1e-6)
        assert [r["price_change"] for r in rows] == [2.0, -1.0, 6.0, -3.0]
    # A missing price also removes the next joined row's target.
    prc_gap = prc.withColumn("price", F.when(F.dayofmonth("ts") == 7, None).otherwise(F.col("price")))
    days = [r["ts"].day for r in build_features(sig, prc_gap, rows_per_block=2).collect()]
    assert sorted(days) == [6, 10]
    # Too short or all-missing signals give an empty table.
    short = sig.filter(F.dayofmonth("ts") <= 5)
    assert build_features(short, prc).count() == 0
    empty = sig.withColumn("data", F.lit(None).cast("double"))
    assert build_features(empty, prc).count() == 0


def test_no_python_udf_and_no_single_partition_window(spark, small_tables):
    from signalcast.plans import inputs

    plan = inputs.feature_table(spark, small_tables, rows_per_block=64)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_feature_job_stages_narrow_rows(spark):
    days = [dt.datetime(2024, 1, d) for d in range(1, 10)]
    sig = spark.createDataFrame([(1, t, float(t.day)) for t in days], "series_id bigint, ts timestamp_ntz, data double")
    staged = {}

    def stage(df, name):
        return staged.setdefault(name, df)

    made = build_features(sig, sig.withColumnRenamed("data", "price"), stage=stage)
    assert [r["row_id"] for r in made.orderBy("ts").collect()] == [5, 6, 7, 8]
    assert staged and all(len(df.columns) <= 6 and not set(df.columns) & set(FEATURE_COLUMNS) for df in staged.values())
