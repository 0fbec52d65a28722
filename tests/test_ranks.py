"""Places of rows in a global order, with heavy tails, ties and null keys."""

import random

from signalcast.operators.ranks import with_rank
from signalcast.session import Workspace


def test_places_equal_sorting(spark):
    draw = random.Random(1)
    rows = [(draw.choice([None, 1, 1, 1, 2]), draw.choice([0.0, 0.0, draw.paretovariate(0.3)]), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k int, v double, i long")
    work = Workspace(spark, "ranks")
    for keys in ([], ["k"]):
        got = with_rank(df, ["v", "i"], work, keys, count="n").collect()
        for k in {None, 1, 2} if keys else {0}:
            group = sorted((r for r in got if not keys or r.k == k), key=lambda r: r.position)
            assert [r.position for r in group] == list(range(len(group))) and {r.n for r in group} == {len(group)}
            assert [(r.v, r.i) for r in group] == sorted((r.v, r.i) for r in group)
    assert with_rank(df.limit(0), ["v"], work).count() == 0
    work.clear()
