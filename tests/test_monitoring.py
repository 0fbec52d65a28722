"""Monitoring jobs against reference SQL and small made-up cases."""

import datetime as dt

import pandas as pd
import pytest
from helpers import assert_frames_match, duck_query

from signalcast.operators import as_known
from signalcast.plans import monitoring

T0 = dt.datetime(2025, 1, 1)
KNOWN = ["known_last_ts", "known_data_lag1", "known_data_change_prev_day", "known_data_rolling_mean"]


@pytest.fixture(params=["small", "odd"])
def tables(request, small_tables, odd_tables):
    return small_tables if request.param == "small" else odd_tables


@pytest.mark.parametrize(
    ("job", "sql", "key"),
    [
        (monitoring.served_forecast_error, monitoring.SERVED_FORECAST_ERROR_SQL, "month_start"),
        (monitoring.score_latency_hourly, monitoring.SCORE_LATENCY_HOURLY_SQL, "hour_start"),
    ],
)
def test_equals_reference_sql(spark, tables, job, sql, key):
    got = job(spark, tables).toPandas()
    assert_frames_match(got, duck_query(tables, sql)[list(got.columns)], [key])


def test_parts_cover_an_interval_once(spark):
    pairs = [(a, b) for a in range(17) for b in range(a + 1, 17)]
    df = spark.createDataFrame(pairs, "a long, b long").withColumn("p", as_known._parts("a", "b", 4))
    for a, b, parts in df.collect():
        assert sorted(i for level, part in parts for i in range(part << level, (part + 1) << level)) == list(range(a, b))


def test_corrections_count_from_their_arrival(spark):
    day = dt.timedelta(days=1)
    points = [(1, T0 + i * day, float(i) if i else None, T0 + i * day) for i in range(6)]
    points += [(1, T0 + 4 * day, None, T0 + 9 * day), (1, T0 + 2 * day, 20.0, T0 + 7 * day)]
    moments = [(i, 1, T0 + d * day) for i, d in enumerate([3, 4, 5, 7, 9])]
    known = as_known.latest_known(
        spark.createDataFrame(moments, "request_id long, series_id long, received_at timestamp_ntz"),
        spark.createDataFrame(points, "series_id long, ts timestamp_ntz, data double, ingested_at timestamp_ntz"),
    )
    got = {r.request_id: [k.x for k in r.known] for r in known.collect()}
    assert got == {1: [4, 3, 2, 1, 1], 2: [5, 4, 3, 2, 1], 3: [5, 4, 3, 20, 1], 4: [5, 3, 3, 20, 1]}


def test_no_inputs_are_known_before_the_first_value(spark):
    hour = dt.timedelta(hours=1)
    points = [(1, T0 + i * hour, None if i < 8 else float(i), T0 + i * hour) for i in range(10)]
    known = as_known.latest_known(
        spark.createDataFrame([(0, 1, T0 + 6 * hour), (1, 1, T0 + 8 * hour)], "request_id long, series_id long, received_at timestamp_ntz"),
        spark.createDataFrame(points, "series_id long, ts timestamp_ntz, data double, ingested_at timestamp_ntz"),
    )
    assert [(r.request_id, [k.x for k in r.known]) for r in known.collect()] == [(1, [8] * 5)]


def test_prices_around_requests(spark):
    hour = dt.timedelta(hours=1)
    prices = spark.createDataFrame([(1, T0 + i * hour, float(i * i)) for i in range(50)], "series_id long, ts timestamp_ntz, price double")
    times = [-1, 0, 0.5, 1, 30.2, 48.5, 49, 60]
    rows = [(i, 1, T0 + t * hour) for i, t in enumerate(times)] + [(90, None, T0), (91, 2, T0)]
    df = spark.createDataFrame(rows, "request_id long, series_id long, received_at timestamp_ntz")
    for block in (7, 1000):
        got = {r.request_id: r.actual for r in monitoring.price_change_after(df, prices, rows_per_block=block).collect()}
        assert got == {0: None, 1: 1, 2: 1, 3: 3, 4: 61, 5: 97, 6: None, 7: None, 91: None}


def test_drift_ignores_rounding(spark):
    rows = [(1, T0 + dt.timedelta(days=20 * i), "train" if i < 4 else "test", 1e12 + 0.1, float(i)) for i in range(6)]
    rows += [(2, T0, "test", 1.0, 2.0)]
    df = spark.createDataFrame(rows, "series_id long, ts timestamp_ntz, split string, a double, b double")
    got = monitoring.feature_drift(df, ["a", "b"]).toPandas().set_index(["series_id", "month_start", "feature"])
    first = got.loc[(1, pd.Timestamp(T0), "b")]
    assert (first.n, first["mean"], first["std"], first.train_mean) == (2, 0.5, 0.5, 1.5)
    assert first.mean_shift == pytest.approx(-1 / 1.25**0.5) and first.std_ratio == pytest.approx(0.5 / 1.25**0.5)
    assert got.loc[(1, pd.Timestamp(T0), "a")].isna().sum() == 2 and got.loc[(2, pd.Timestamp(T0), "b")].isna().sum() == 4
