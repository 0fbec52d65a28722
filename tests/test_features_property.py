"""The feature table against a brute-force pandas version on generated small series."""

import datetime as dt

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from signalcast.operators.features import FEATURE_TABLE_COLUMNS, build_features

DAY0 = dt.datetime(2024, 1, 1)


def brute_force(signal: pd.DataFrame, prices: pd.DataFrame) -> pd.DataFrame:
    out = []
    for sid, s in signal.groupby("series_id"):
        s = s.sort_values("ts").reset_index(drop=True)
        x = s["data"].astype(float).ffill().bfill()
        if x.isna().all():
            continue
        f = pd.DataFrame({"series_id": sid, "ts": s["ts"], "data": x})
        for k in range(1, 6):
            f[f"data_lag{k}"] = x.shift(k)
        f["data_change_prev_day"] = f["data_lag1"] - f["data_lag2"]
        with np.errstate(divide="ignore", invalid="ignore"):
            f["data_pct_change"] = x / f["data_lag1"] - 1
        lags = f[[f"data_lag{k}" for k in range(1, 6)]]
        f["data_rolling_mean"] = lags.mean(axis=1, skipna=False)
        f["data_rolling_std"] = lags.std(axis=1, ddof=1, skipna=False)
        p = prices[prices["series_id"] == sid][["ts", "price"]]
        j = f.merge(p, on="ts", how="inner").sort_values("ts").reset_index(drop=True)
        j["row_id"] = np.arange(len(j), dtype="int64")
        j["price_change"] = j["price"].astype(float) - j["price"].astype(float).shift(1)
        out.append(j)
    if not out:
        return pd.DataFrame(columns=FEATURE_TABLE_COLUMNS)
    allrows = pd.concat(out)[FEATURE_TABLE_COLUMNS]
    return allrows.dropna().reset_index(drop=True)


series_strategy = st.lists(
    st.tuples(
        st.integers(1, 3),
        st.integers(0, 20),
        st.one_of(st.none(), st.integers(-2, 3)),
        st.one_of(st.none(), st.integers(90, 110)),
        st.booleans(),
    ),
    min_size=0,
    max_size=60,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=series_strategy, block=st.integers(1, 8))
def test_feature_table_matches_brute_force(spark, rows, block):
    sig, prc = {}, {}
    for sid, day, value, price, has_price in rows:
        ts = DAY0 + dt.timedelta(days=day)
        sig[(sid, ts)] = None if value is None else float(value)
        if has_price:
            prc[(sid, ts)] = None if price is None else float(price)
    sig_pd = pd.DataFrame([(k[0], k[1], v) for k, v in sig.items()], columns=["series_id", "ts", "data"])
    prc_pd = pd.DataFrame([(k[0], k[1], v) for k, v in prc.items()], columns=["series_id", "ts", "price"])
    s = spark.createDataFrame([(k[0], k[1], v) for k, v in sig.items()], "series_id long, ts timestamp_ntz, data double")
    p = spark.createDataFrame([(k[0], k[1], v) for k, v in prc.items()], "series_id long, ts timestamp_ntz, price double")
    got = build_features(s, p, rows_per_block=block).toPandas()
    want = brute_force(sig_pd, prc_pd)
    assert len(got) == len(want)
    if len(want) == 0:
        return
    got = got.sort_values(["series_id", "ts"]).reset_index(drop=True)
    want = want.sort_values(["series_id", "ts"]).reset_index(drop=True)
    assert got["row_id"].tolist() == want["row_id"].astype("int64").tolist()
    for c in FEATURE_TABLE_COLUMNS:
        if c in ("series_id", "ts", "row_id"):
            continue
        a = got[c].astype(float).to_numpy()
        b = want[c].astype(float).to_numpy()
        assert np.allclose(a, b, rtol=1e-9, atol=1e-9, equal_nan=True) or np.array_equal(a, b), c
    assert got["ts"].tolist() == [pd.Timestamp(t) for t in want["ts"]]
