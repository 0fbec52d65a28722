"""Edge cases of the scalar expressions and grouped statistics, on rows built here."""

import math
import statistics

import pytest
from pyspark.sql import functions as F

from signalcast.functions import scalar
from signalcast.operators import stats


def _values(spark, values, col="v"):
    return spark.createDataFrame([(float(v) if v is not None else None,) for v in values], f"{col} double")


def test_missing_tokens_and_decimal_text(spark):
    texts = ["NA", "NaN", "", "null", "1.5", " 2 ", "12,5", "abc", "~", "1e3", "N/A", "NULL", None, "\t7\t", "1e999"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(scalar.parse_decimal_text("t")).collect()]
    assert got == [None, None, None, None, 1.5, 2.0, None, None, None, 1000.0, None, None, None, 7.0, None]
    bad = [r[0] for r in df.select(~scalar.is_missing_text("t") & ~scalar.is_decimal_text("t")).collect()]
    assert bad == [False, False, False, False, False, False, True, True, True, False, False, False, False, False, False]


def test_observation_times(spark):
    texts = [
        "2024-01-02",
        " 2024-01-02 ",
        "2024-01-02 03:04:05",
        "2024-01-02 03:04:05.5",
        "2024-01-02 03:04:05.123456",
        "01/02/2024",
        "2019-02-30",
        "TBD",
        "",
        None,
        "2024-01-02 25:00:00",
        "2024-01-02 03:04:05.1234567",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(scalar.parse_obs_time("t").cast("string")).collect()]
    assert got == [
        "2024-01-02 00:00:00",
        "2024-01-02 00:00:00",
        "2024-01-02 03:04:05",
        "2024-01-02 03:04:05.5",
        "2024-01-02 03:04:05.123456",
        None,
        None,
        None,
        None,
        None,
        None,
        None,
    ]


def test_pct_change_zero_rules(spark):
    xs = [0.0, 0.0, 2.0, 0.0, -1.0, -2.0]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(xs)], "i int, x double")
    prev = {i: xs[i - 1] if i else None for i in range(len(xs))}
    rows = spark.createDataFrame([(i, x, prev[i]) for i, x in enumerate(xs)], "i int, x double, p double")
    got = [r[0] for r in rows.orderBy("i").select(scalar.pct_change("x", "p")).collect()]
    assert got[0] is None and got[1] is None
    assert got[2] == math.inf and got[3] == -1.0 and got[4] == -math.inf and got[5] == 1.0
    assert df.count() == 6


def test_signed_log_round_trip(spark):
    df = _values(spark, [0, 3, -50, 1e6, -1e-9])
    rows = df.select("v", scalar.signed_log("v").alias("l"), scalar.signed_exp(scalar.signed_log("v")).alias("b")).collect()
    assert rows[0]["l"] == 0.0
    assert rows[1]["l"] == pytest.approx(1.386294, abs=1e-6)
    assert rows[2]["l"] == pytest.approx(-3.931826, abs=1e-6)
    for r in rows:
        assert r["b"] == pytest.approx(r["v"], rel=1e-12, abs=1e-15)


def test_round_half_even_on_doubles(spark):
    df = _values(spark, [0.00005, 0.00015, 0.00025, 1.00005, 2.67455, 0.12345])
    got = [r[0] for r in df.select(scalar.round_half_even("v", 4)).collect()]
    assert got == [0.0, 0.0001, 0.0002, 1.0001, 2.6746, 0.1234]


def test_inverse_normal_cdf_matches_standard_library(spark):
    ps = [1e-12, 1e-6, 0.001, 0.02425, 0.1, 0.3, 0.5, 0.7, 0.9, 0.97575, 0.999, 1 - 1e-9]
    df = _values(spark, ps, "p")
    got = [r[0] for r in df.select(scalar.inverse_normal_cdf("p")).collect()]
    for p, z in zip(ps, got):
        assert z == pytest.approx(statistics.NormalDist().inv_cdf(p), rel=1e-12, abs=1e-12)


def test_error_metrics_and_r2_guards(spark):
    rows = [(1, 1.0, 1.0), (1, 2.0, 2.0), (1, 3.0, 5.0), (2, 1.0, 1.0), (2, 1.0, 1.0), (3, 1.0, 1.0), (3, 1.0, 2.0), (4, 5.0, 4.0)]
    df = spark.createDataFrame(rows, "g int, actual double, predicted double")
    got = {r["g"]: r for r in stats.error_metrics(df, ["g"]).collect()}
    assert got[1]["mse"] == pytest.approx(4 / 3) and got[1]["r2"] == pytest.approx(-1.0)
    assert got[1]["rmse"] ** 2 == pytest.approx(got[1]["mse"])
    assert got[2]["r2"] == 1.0 and got[3]["r2"] == 0.0 and got[4]["r2"] is None


def test_correlations_skip_non_finite_and_constants(spark):
    rows = [(1.0, 1.0, 1.0), (1.0, 2.0, math.inf), (1.0, 3.0, 2.0), (1.0, 4.0, 5.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {(r["col_a"], r["col_b"]): r for r in stats.correlation_pairs(df, ["a", "b", "c"]).collect()}
    assert len(got) == 9
    assert got[("b", "c")]["corr"] == pytest.approx(0.891042, abs=1e-6)
    assert got[("c", "b")]["corr"] == got[("b", "c")]["corr"]
    assert got[("b", "c")]["n_pairs"] == 3
    assert all(got[(x, y)]["corr"] is None for (x, y) in got if "a" in (x, y))


def test_describe_interpolates_quartiles(spark):
    df = _values(spark, [1, 2, 3, 10]).withColumn("g", F.lit(1))
    r = stats.describe(df, ["g"], "v").collect()[0]
    assert (r["count"], r["mean"], r["min"], r["max"]) == (4, 4.0, 1.0, 10.0)
    assert r["std"] == pytest.approx(4.082483, abs=1e-6)
    assert (r["q1"], r["median"], r["q3"]) == pytest.approx((1.75, 2.5, 4.75))
    single = stats.describe(_values(spark, [7]).withColumn("g", F.lit(1)), ["g"], "v").collect()[0]
    assert single["std"] is None and single["median"] == 7.0


def test_histogram_edges_and_empty_bins(spark):
    df = _values(spark, [1, 2, 3, 10]).withColumn("g", F.lit(1))
    rows = stats.histogram(df, ["g"], "v", 3).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [3, 0, 1]
    assert [r["bin_start"] for r in rows] == [1.0, 4.0, 7.0] and rows[-1]["bin_end"] == 10.0
    const = stats.histogram(_values(spark, [1, 1]), [], "v", 2).orderBy("bin").collect()
    assert [r["count"] for r in const] == [0, 2]
    assert [const[0]["bin_start"], const[0]["bin_end"], const[1]["bin_end"]] == [0.5, 1.0, 1.5]
    assert stats.histogram(_values(spark, []), [], "v", 5).count() == 0


def test_kernel_density_bandwidth_and_area(spark):
    values = [1, 2, 3, 10]
    rows = stats.kernel_density(_values(spark, values), [], "v", points=200, bins=50).orderBy("point").collect()
    assert len(rows) == 200
    h = statistics.stdev(values) * len(values) ** (-0.2)
    assert h == pytest.approx(3.093943, abs=1e-6)
    x0 = rows[0]["x"]
    want = sum(math.exp(-0.5 * ((x0 - v) / h) ** 2) for v in values) / (len(values) * h * math.sqrt(2 * math.pi))
    assert rows[0]["density"] == pytest.approx(want, rel=1e-12)
    assert rows[0]["count_scale"] == pytest.approx(want * 4 * 9 / 50, rel=1e-12)
    assert stats.kernel_density(_values(spark, [5, 5, 5]), [], "v").count() == 0


def test_qq_points_and_line(spark):
    df = _values(spark, [10, 1, 3, 2]).withColumn("g", F.lit(1))
    pts = stats.qq_points(df, ["g"], "v").orderBy("i").collect()
    assert [p["ordered"] for p in pts] == [1.0, 2.0, 3.0, 10.0]
    assert [p["theoretical"] for p in pts] == pytest.approx([-0.998149, -0.291191, 0.291191, 0.998149], abs=1e-6)
    fit = stats.line_fit(stats.qq_points(df, ["g"], "v"), ["g"], "theoretical", "ordered").collect()[0]
    assert fit["slope"] == pytest.approx(4.289421, abs=1e-5)
    assert fit["intercept"] == pytest.approx(4.0, abs=1e-9)
    assert fit["r"] == pytest.approx(0.891991, abs=1e-5)
    flat = stats.line_fit(stats.qq_points(_values(spark, [2, 2, 2]).withColumn("g", F.lit(1)), ["g"], "v"), ["g"], "theoretical", "ordered").collect()[0]
    assert flat["r"] is None and flat["slope"] == pytest.approx(0.0)


def test_approx_quantiles_rank_error(spark):
    values = [float(v % 37) for v in range(1000)]
    df = _values(spark, values).withColumn("g", F.lit(1))
    ordered = sorted(values)
    for r in stats.approx_quantiles(df, ["g"], "v", [0.01, 0.5, 0.99]).collect():
        below = sum(1 for v in ordered if v < r["value"])
        at_or_below = sum(1 for v in ordered if v <= r["value"])
        target = max(1, math.ceil(r["p"] * len(values)))
        tol = math.ceil(0.01 * len(values))
        assert r["value"] in values
        assert below - tol < target <= at_or_below + tol
