"""Model invariants on a planted signal built in the test."""

import math
import os
import random
import statistics

import pytest
from pyspark.sql import functions as F

from signalcast.operators import model as mdl
from signalcast.operators.features import build_features
from signalcast.operators.split import chronological_split, split_at, split_starts
from signalcast.plans import training
from signalcast.plans.scoring import score_requests
from signalcast.session import new_path

SMALL = dict(num_trees=20, max_depth=5)


@pytest.fixture(scope="module")
def planted(spark):
    """About 2,000 days of a stationary signal; the price moves by 20 x the previous change."""
    rng = random.Random(42)
    sig, prc = [], []
    x_prev2 = x_prev1 = 10.0
    price = 100.0
    for day in range(2000):
        x = 10.0 + 0.5 * (x_prev1 - 10.0) + rng.gauss(0, 1)
        price = price + 20.0 * (x_prev1 - x_prev2) + rng.gauss(0, 0.5)
        sig.append((7, day, x))
        prc.append((7, day, round(price, 2)))
        x_prev2, x_prev1 = x_prev1, x
    base = F.lit("2015-01-01 00:00:00").cast("timestamp_ntz")
    s = spark.createDataFrame(sig, "series_id long, d int, data double").select(
        "series_id", F.timestamp_add("DAY", F.col("d"), base).alias("ts"), "data"
    )
    p = spark.createDataFrame(prc, "series_id long, d int, price double").select(
        "series_id", F.timestamp_add("DAY", F.col("d"), base).alias("ts"), "price"
    )
    split = chronological_split(build_features(s, p), 0.8)
    root = new_path(spark, "test_model")
    path = f"{root}/split"
    split.write.parquet(path)
    return spark.read.parquet(path), root


def _train(spark, split, root, kind, name):
    return training.train(
        spark,
        split,
        kind,
        bundle_path=f"{root}/{name}/bundle",
        metrics_path=f"{root}/{name}/metrics",
        predictions_path=f"{root}/{name}/predictions",
    )


@pytest.fixture(scope="module")
def base_run(spark, planted):
    split, root = planted
    return _train(spark, split, root, training.with_params(training.BASE, **SMALL), "base")


def test_scaler_values(spark):
    draw = random.Random(5)
    rows = [(draw.gauss(1e6, 3), draw.expovariate(1), 7.0) for _ in range(200)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    names = ["a", "b", "c"]
    table = {r["feature"]: r for r in mdl.scaler_table(df, names).collect()}
    for i, name in enumerate(names):
        column = [r[i] for r in rows]
        found = table[name]
        assert (found["position"], found["n_train"]) == (i, 200)
        assert found["mean"] == pytest.approx(statistics.fmean(column), rel=1e-12)
        assert found["scale"] == pytest.approx(statistics.pstdev(column) or 1.0, rel=1e-9)
    scaled = mdl.apply_scaler(df, mdl.fit_scaler(df, names), names).collect()
    want = [(r[0] - table["a"]["mean"]) / table["a"]["scale"] for r in rows]
    assert sorted(r["a"] for r in scaled) == pytest.approx(sorted(want)) and max(abs(r["c"]) for r in scaled) < 1e-12


def test_planted_signal_is_learned(spark, base_run):
    m = base_run.metrics
    assert m["r2"] > 0.5
    assert m["rmse"] ** 2 == pytest.approx(m["mse"])
    assert m["n_train"] == math.floor(m["n_samples"] * 0.8) and m["n_test"] == m["n_samples"] - m["n_train"]
    imp = {r["feature"]: r["importance"] for r in mdl.importance_table(spark, base_run.bundle).collect()}
    assert max(imp, key=imp.get) == "data_change_prev_day"
    assert sum(imp.values()) == pytest.approx(1.0, abs=1e-9) and min(imp.values()) >= 0


def test_predictions_stay_in_training_label_range(spark, planted, base_run):
    split, _ = planted
    train = split.filter(F.col("split") == "train").agg(F.min("price_change"), F.max("price_change")).collect()[0]
    scored = mdl.predict(split, base_run.bundle).agg(F.min("predicted"), F.max("predicted")).collect()[0]
    assert train[0] - 1e-9 <= scored[0] and scored[1] <= train[1] + 1e-9


def test_bundle_round_trip_is_exact(spark, planted, base_run):
    split, root = planted
    loaded = mdl.load_bundle(spark, base_run.bundle_path)
    assert loaded.features == base_run.bundle.features and loaded.target_transform is True
    a = mdl.predict(split, base_run.bundle, "a")
    both = mdl.predict(a, loaded, "b")
    assert both.filter(~F.col("a").eqNullSafe(F.col("b"))).count() == 0
    with pytest.raises(mdl.BundleNotFoundError):
        mdl.load_bundle(spark, f"{root}/nothing-here")


def test_same_rows_and_seed_give_same_forest(spark, planted, base_run):
    split, root = planted
    again = _train(spark, split, root, training.with_params(training.BASE, **SMALL), "base_again")
    assert list(again.bundle.forest.featureImportances) == list(base_run.bundle.forest.featureImportances)
    assert again.metrics["mse"] == base_run.metrics["mse"]


def test_test_rows_do_not_change_scaler_or_forest(spark, planted, base_run):
    split, root = planted
    shaken = split.withColumn(
        "data_lag1", F.when(F.col("split") == "test", F.col("data_lag1") * 3 + 1).otherwise(F.col("data_lag1"))
    )
    run = _train(spark, shaken, root, training.with_params(training.BASE, **SMALL), "shaken")
    assert run.bundle.scaler == base_run.bundle.scaler
    assert list(run.bundle.forest.featureImportances) == list(base_run.bundle.forest.featureImportances)


def test_untransformed_and_extended_runs(spark, planted):
    split, root = planted
    raw = _train(spark, split, root, training.with_params(training.BASE_UNTRANSFORMED, **SMALL), "raw")
    assert raw.metrics["target_transform"] is False and raw.metrics["r2"] > 0.5
    ext = _train(spark, split, root, training.with_params(training.EXTENDED, **SMALL), "ext")
    assert len(ext.metrics["features"]) == 9
    with_inf = split.withColumn(
        "data_pct_change", F.when(F.col("row_id") == 50, F.lit(math.inf)).otherwise(F.col("data_pct_change"))
    )
    with pytest.raises(ValueError, match="data_pct_change"):
        _train(spark, with_inf, root, training.with_params(training.EXTENDED, **SMALL), "ext_inf")


def test_scoring_requests_keeps_invalid_rows(spark, base_run):
    # Request bodies below are made up for the test.
    rows = [
        (1, 7, '{"data_lag1": 10.1, "data_change_prev_day": 0.5, "data_rolling_mean": 10.0}'),
        (2, 7, '{"data_rolling_mean": 10.0, "data_lag1": "10.1", "data_change_prev_day": 0.5}'),
        (3, 7, '{"data_lag1": "abc", "data_change_prev_day": 0.5, "data_rolling_mean": 10.0}'),
        (4, None, '{"data_lag1": 10.1, "data_rolling_mean": 10.0}'),
        (5, 7, '{"data_lag1": 10.1, "data_change_prev_day": 0.5'),
        (6, 7, None),
        (7, 7, '{"Data_lag1": 1, "data_change_prev_day": [1], "data_rolling_mean": null}'),
        (8, 7, '{\n "data_lag1": 10.1,\n "data_change_prev_day": 0.5,\n "data_rolling_mean": 10.0, "note": "x"}'),
    ]
    df = spark.createDataFrame(rows, "request_id long, series_id long, payload string").withColumn(
        "received_at", F.lit("2025-01-01 00:00:00").cast("timestamp_ntz")
    )
    got = {r["request_id"]: r for r in score_requests(df, base_run.bundle).collect()}
    assert got[1]["valid"] and got[2]["valid"] and got[8]["valid"]
    assert got[1]["predicted_price_change"] == got[2]["predicted_price_change"] == got[8]["predicted_price_change"]
    assert got[1]["message"] == "Prediction successful"
    assert got[3]["errors"] == ["data_lag1"] and got[3]["predicted_price_change"] is None
    assert got[4]["errors"] == ["data_change_prev_day"]
    assert got[5]["errors"] == ["payload"] and got[6]["errors"] == ["payload"]
    assert got[7]["errors"] == ["data_change_prev_day", "data_lag1", "data_rolling_mean"]
    assert got[7]["message"] == "Validation failed"
    p = got[1]["predicted_price_change"]
    assert round(p, 4) == p


def test_missing_bundle_fails_before_scoring(spark, tmp_path):
    with pytest.raises(mdl.BundleNotFoundError):
        mdl.load_bundle(spark, os.fspath(tmp_path / "no-bundle"))


def test_score_stream_equals_batch_across_restart(spark, small_tables, base_run):
    from pyspark.sql import Window

    from signalcast.sources.tables import read_table
    from signalcast.streaming.jobs import start_scoring
    from signalcast.streaming.sources import table_stream

    raw = read_table(spark, small_tables, "score_requests")
    src = new_path(spark, "score_src")
    hold = new_path(spark, "score_hold")
    os.makedirs(src)
    os.makedirs(hold)
    numbered = raw.withColumn("_k", F.ntile(3).over(Window.orderBy(F.monotonically_increasing_id())))
    for i in (1, 2, 3):
        part = f"{src}/part{i}"
        numbered.filter(F.col("_k") == i).drop("_k").coalesce(1).write.parquet(part)
        name = next(f for f in os.listdir(part) if f.endswith(".parquet"))
        target = src if i == 1 else hold
        os.replace(f"{part}/{name}", f"{target}/score_requests-{i}.parquet")
    root = new_path(spark, "score_stream")

    def run():
        stream = table_stream(spark, src, "score_requests", file_glob="score_requests-*.parquet", files_per_trigger=1)
        start_scoring(stream, base_run.bundle, f"{root}/sink", f"{root}/ck").awaitTermination()

    run()
    for f in os.listdir(hold):
        os.replace(f"{hold}/{f}", f"{src}/{f}")
    run()
    streamed = spark.read.parquet(f"{root}/sink")
    batch = score_requests(raw, base_run.bundle)
    assert streamed.count() == raw.count()
    assert sorted(map(tuple, streamed.select(*batch.columns).collect())) == sorted(map(tuple, batch.collect()))


def test_fit_partitions_stop_growing_with_the_rows():
    params = mdl.ForestParams()
    assert [mdl.fit_partitions(n, params) for n in (0, 2_500, 2_501, 80_000, 3_000_000)] == [1, 1, 2, 32, 32]
    assert mdl.fit_partitions(90_000_000, params) == 90


def test_long_partitions_grow_the_same_forest_again(spark):
    rows = spark.range(400).selectExpr("id % 3 series_id", "timestamp_ntz '2025-01-01' + make_dt_interval(id) ts", "double(id * 7 % 20) x", "double(id % 2) z")
    params = mdl.ForestParams(num_trees=5, max_depth=4, rows_per_fit_partition=10, most_fit_partitions=2)
    first, again = (mdl.fit_forest(rows.repartition(n), ["x", "z"], F.col("x") * 2, params) for n in (1, 5))
    nodes = [forest.toDebugString.split("\n", 1)[1] for forest in (first, again)]  # the first line names the object
    assert nodes[0] == nodes[1] and first.featureImportances[0] > 0.9


def test_forest_of_many_rows_needs_no_job_for_each_level(spark):
    rows = spark.range(20_000).selectExpr(
        "id % 3 series_id", "timestamp_ntz '2025-01-01' + make_dt_interval(0, id) ts", "double(id * 7 % 200) x", "double(id % 2) z"
    )
    label = F.when(F.col("x") > 99, 5.0).otherwise(F.col("z"))

    def fitted(depth: int, parts: int):
        spark.sparkContext.setJobGroup(f"depth-{depth}-{parts}", "forest of many rows")
        forest = mdl.fit_forest(rows.repartition(parts), ["x", "z"], label, mdl.ForestParams(num_trees=7, max_depth=depth))
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup(f"depth-{depth}-{parts}")
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return forest, len(jobs)

    (_, few), (first, many), (again, _) = fitted(2, 1), fitted(10, 1), fitted(10, 5)
    assert few == many
    nodes = [forest.toDebugString.split("\n", 1)[1] for forest in (first, again)]
    assert nodes[0] == nodes[1] and first.getNumTrees == 7
    scored = mdl.predict(rows.withColumn("y", label), mdl.Bundle(first, None, ("x", "z"), False))
    assert scored.where("abs(predicted - y) > 1e-9 and abs(x - 99.5) > 5").isEmpty()
    assert sum(first.featureImportances) == pytest.approx(1.0)


def test_large_training_scores_by_cell_as_the_trees_do(spark):
    """A model of many rows looks its values up; they equal the trees' own output, also at thresholds and far outside."""
    n = 40_000
    ts = F.timestamp_add("HOUR", F.col("id"), F.lit("2015-01-01 00:00:00").cast("timestamp_ntz"))
    made = {f: F.randn(seed) * 10 for seed, f in enumerate(training.BASE.features)}
    rows = spark.range(n).select((F.col("id") % 7).alias("series_id"), ts.alias("ts"), *(c.alias(f) for f, c in made.items()))
    rows = rows.withColumn("y", F.col("data_lag1") + F.abs("data_change_prev_day"))
    features = list(made)
    scaler = mdl.fit_scaler(rows, features)
    forest = mdl.fit_forest(mdl.apply_scaler(rows, scaler, features), features, F.col("y"), mdl.ForestParams(num_trees=5, max_depth=6))
    path = new_path(spark, "test_cells")
    saved = mdl.save_bundle(spark, mdl.Bundle(forest, scaler, tuple(features), True), path)
    loaded = mdl.load_bundle(spark, path)
    assert saved.cells is not None and loaded.cells is not None

    edge = float(saved.cells.edges[0][3]) * scaler.scales[0] + scaler.means[0]
    far = [(edge, 1e300, -1e300), (-1e300, 0.0, 1e300), (None, 1.0, 1.0)]
    asked = rows.select(features).unionByName(spark.createDataFrame(far, ", ".join(f"{f} double" for f in features)))
    both = mdl.predict(mdl.predict(asked, loaded, "looked_up"), mdl.Bundle(forest, scaler, tuple(features), True), "walked")
    assert both.where(~F.col("looked_up").eqNullSafe(F.col("walked"))).count() == 0
    assert both.where("looked_up IS NULL").count() == 1
    assert both.count() == n + 3


def test_split_by_start_moves_narrow_rows_and_gives_the_same_split(spark):
    """Series of 1 to 12 rows, and one over several blocks; wide columns stay out of every shuffle."""
    ts = F.timestamp_add("DAY", F.col("day"), F.lit("2015-01-01 00:00:00").cast("timestamp_ntz"))
    sizes = spark.createDataFrame([(i, i) for i in range(1, 13)] + [(99, 500)], "series_id long, n int")
    rows = sizes.select("series_id", F.explode(F.sequence(F.lit(1), "n")).alias("day"))
    path = new_path(spark, "test_split")
    rows.select("series_id", ts.alias("ts"), F.repeat(F.lit("wide"), 9).alias("wide")).write.parquet(path)
    rows = spark.read.parquet(path)
    starts = split_starts(rows, 0.8, rows_per_block=50)
    assert "wide" not in starts._jdf.queryExecution().executedPlan().toString()
    found = split_at(rows, starts)
    assert found.columns == chronological_split(rows, 0.8).columns
    expected = chronological_split(rows, 0.8, rows_per_block=50)
    assert found.exceptAll(expected).isEmpty() and found.count() == expected.count()
