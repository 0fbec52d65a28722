"""Trading results and the audit of served scores, against reference SQL and plain Python."""

import math

import pytest

from signalcast.plans import backtests
from signalcast.session import Workspace


def test_drawdown_does_not_depend_on_blocks(spark):
    df = spark.createDataFrame([(1, t, float(g)) for t, g in enumerate([3, -5, 1, -2])] + [(2, 0, 1.0), (3, 0, -2.0), (3, 0, 1.0)], "k long, t long, g double")
    for block in (1, 2, 100):
        work = Workspace(spark, "drawdown")
        got = {r.k: r.max_drawdown for r in backtests.drawdowns(df, "k", work, at="t", gain="g", rows_per_block=block).collect()}
        assert got == {1: 6, 2: 0, 3: 1}
        work.clear()
