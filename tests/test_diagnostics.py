"""Diagnostics of training runs, on a few made-up rows."""

import datetime as dt

from signalcast.operators.model import InfiniteFeatureError
from signalcast.plans import diagnostics, inputs, training
from signalcast.sources.tables import SCHEMAS


def test_extended_diagnostics_build_the_features_once(spark, tmp_path, monkeypatch):
    days = [dt.datetime(2024, 1, d) for d in range(1, 13)]
    signal = [(1, f"{t:%Y-%m-%d}", str(t.day), t) for t in days]
    prices = [(1, t, float(t.day**2), t) for t in days]
    for name, rows in (("signal_points", signal), ("price_points", prices)):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    built, feature_table = [], inputs.feature_table

    def counted(*args, **kwargs):
        built.append(args)
        return feature_table(*args, **kwargs)

    def untrained(spark, tables_dir, kind):
        training.split_features(spark, tables_dir)
        raise InfiniteFeatureError("no model")

    monkeypatch.setattr(inputs, "feature_table", counted)
    monkeypatch.setattr(training, "trained", untrained)
    made = diagnostics.extended_diagnostics(spark, str(tmp_path))
    assert len(built) == 1 and made.count() == 7 * 11 + 10 * 10
