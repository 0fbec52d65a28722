"""Validation over time, linear models and quantile lines against exact solutions on small made-up tables."""

import datetime as dt
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from signalcast.operators.linear import least_squares, quantile_lines

T0 = dt.datetime(2025, 1, 1)


def made_up(n, seed):
    draw = np.random.default_rng(seed)
    x = draw.normal(size=(n, 2))
    return x, 3 + x @ [2.0, -1.0] + draw.standard_t(2, n) * (1 + np.abs(x[:, 0]))


def test_least_squares_is_exact(spark):
    x, y = made_up(200, 1)
    df = spark.createDataFrame([(*map(float, a), float(a[0] * 2), float(b)) for a, b in zip(x, y, strict=True)], "a double, b double, c double, y double")
    exact = np.linalg.lstsq(np.c_[np.ones(200), x], y, rcond=None)[0]
    assert least_squares(df, ["a", "b"], F.col("y")) == pytest.approx(exact, rel=1e-9)
    dependent = least_squares(df, ["a", "b", "c"], F.col("y"))  # c is twice a
    assert dependent[1] + 2 * dependent[3] == pytest.approx(exact[1], rel=1e-6)


def test_quantile_lines_are_near_the_best(spark):
    x, y = made_up(40, 2)
    df = spark.createDataFrame([(*map(float, a), float(b)) for a, b in zip(x, y, strict=True)], "a double, b double, y double").coalesce(2).cache()
    design, levels = np.c_[np.ones(len(y)), x], (0.05, 0.5, 0.95)

    def loss(weights, q):
        error = y - design @ weights
        return np.where(error >= 0, q * error, (q - 1) * error).mean()

    # Some best line passes through as many points as it has weights.
    corners = [np.linalg.solve(design[list(c)], y[list(c)]) for c in itertools.combinations(range(len(y)), 3)]
    found = quantile_lines(df, ["a", "b"], "y", levels)
    for q in levels:
        assert loss(found[q], q) <= 1.01 * min(loss(c, q) for c in corners)
    same = df.withColumn("y", F.lit(2.0))
    assert quantile_lines(same, ["a", "b"], "y", [0.5])[0.5].tolist() == [2, 0, 0]
