"""Comparison helpers for tests."""

import math
import os

import duckdb
import numpy as np
import pandas as pd


def _normalize(df: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if out[c].dtype == object:
            out[c] = out[c].map(lambda v: tuple(v) if isinstance(v, (list, np.ndarray)) else v)
    return out.sort_values(keys, kind="mergesort").reset_index(drop=True)


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str], tol: float = 1e-7):
    """Same rows (matched by sorting on ``keys``) and values equal within ``tol``."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a, e = _normalize(actual, keys), _normalize(expected, keys)
    for c in a.columns:
        x, y = a[c], e[c]
        if x.dtype.kind == "f" or y.dtype.kind == "f":
            xv = pd.to_numeric(x, errors="coerce").astype(float).to_numpy()
            yv = pd.to_numeric(y, errors="coerce").astype(float).to_numpy()
            same = np.isclose(xv, yv, rtol=tol, atol=tol) | (np.isnan(xv) & np.isnan(yv)) | (xv == yv)
        else:
            same = np.array([_eq(p, q) for p, q in zip(x, y)])
        assert same.all(), f"column {c}: {int((~same).sum())} rows differ, first at {np.where(~same)[0][:3]}"


def _eq(p, q) -> bool:
    if p is None or (isinstance(p, float) and math.isnan(p)) or p is pd.NaT:
        return q is None or (isinstance(q, float) and math.isnan(q)) or q is pd.NaT
    return str(p) == str(q)


def duck_query(tables_dir: str, sql: str) -> pd.DataFrame:
    """Runs ``sql`` in DuckDB with every Parquet table of ``tables_dir`` as a view of its name."""
    con = duckdb.connect()
    for name in os.listdir(tables_dir):
        if name.endswith(".parquet"):
            con.sql(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{tables_dir}/{name}'")
    return con.sql(sql).df()
