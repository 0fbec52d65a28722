"""The latest values of a series as they were known at given moments.

Two times matter for every observation: the time it is about, and when it arrived.  A version of an observation is known
from its arrival until a correction arrives.  Joining moments with all versions known then would pair
every request with its series' whole history.  Instead, the time that the requests span is halved again and again, and each
version is filed under the few largest parts that it covers completely.  A moment lies in one part of each size,
so the versions known then are those filed under these parts, and since only the latest few observations are asked
for, each part keeps no more than that many.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_EPOCH = "1970-01-01 00:00:00"


def _micros(ts: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), F.col(ts))


def _parts(first: str, end: str, levels: int) -> Column:
    """The largest aligned parts (level, number) that make up [first, end) of 0 to 2 ** levels."""
    both = F.expr(f"""
        flatten(transform(sequence(0, {levels}), l -> transform(
            filter(array(
                named_struct('a', shiftright({first} + shiftleft(1L, l) - 1, l), 'b', shiftright({end}, l), 'left', true),
                named_struct('a', shiftright({first} + shiftleft(1L, l) - 1, l), 'b', shiftright({end}, l), 'left', false)
            ), p -> p.a < p.b AND (CASE WHEN p.left THEN p.a ELSE p.b END) % 2 = 1),
            p -> named_struct('level', l, 'part', CASE WHEN p.left THEN p.a ELSE p.b - 1 END))))""")
    whole = F.expr(f"array(named_struct('level', {levels}, 'part', 0L))")
    return F.when((F.col(first) == 0) & (F.col(end) == 1 << levels), whole).otherwise(both)


def latest_known(
    requests: DataFrame, points: DataFrame, *, request_id: str = "request_id", at: str = "received_at", depth: int = 5
) -> DataFrame:
    """For each request, the last ``depth`` observations of its series known at its time, newest first.

    ``requests`` has ``request_id`` (unique), ``series_id`` and ``at``.  ``points`` has ``series_id``, ``ts``, ``data`` and
    ``ingested_at``; of several rows for one time, the last to arrive counts, on a tie the one with the larger value.  Returns ``request_id``
    and ``known``, an array of (``ts``, ``x``), where ``x`` is the value, else the last earlier known one, else
    the first later one.  Requests before whose time fewer than ``depth`` observations or no value arrived are left out.
    """
    span = requests.agg(F.min(_micros(at)), F.max(_micros(at))).first()
    if span[0] is None:
        span = (0, 0)
    levels = max(1, (span[1] - span[0]).bit_length())
    end = 1 << levels
    versions = points.groupBy("series_id", "ts", "ingested_at").agg(F.max("data").alias("data"))
    replaced = F.lead(_micros("ingested_at")).over(Window.partitionBy("series_id", "ts").orderBy("ingested_at"))
    inside = [F.greatest(F.least(t - span[0], F.lit(end)), F.lit(0)) for t in (_micros("ingested_at"), replaced)]
    known = versions.select("series_id", "ts", "data", inside[0].alias("_a"), F.coalesce(inside[1], F.lit(end)).alias("_b"))
    filed = known.where("_a < _b").withColumn("_p", F.explode(_parts("_a", "_b", levels)))
    # Wanted of each part: the newest observations, the newest values, of which one more may lie behind them, and the first value.
    has_value = F.col("data").isNotNull()
    when = _micros("ts")
    roles = F.array_compact(
        F.array(
            F.struct(F.lit("row").alias("role"), (-when).alias("order")),
            F.when(has_value, F.struct(F.lit("value").alias("role"), (-when).alias("order"))),
            F.when(has_value, F.struct(F.lit("first").alias("role"), when.alias("order"))),
        )
    )
    node = ["series_id", "level", "part"]
    rows = filed.select("series_id", "_p.level", "_p.part", "ts", "data", F.explode(roles).alias("_r"))
    rows = rows.select(*node, "ts", "data", "_r.*")
    place = F.row_number().over(Window.partitionBy(*node, "role").orderBy("order"))
    kept = rows.withColumn("_n", place).where(F.col("_n") <= depth + 1)
    summaries = kept.groupBy(*node).agg(F.collect_list(F.struct("role", "order", "ts", "data")).alias("_rows"))
    moment = F.expr(f"transform(sequence(0, {levels}), l -> named_struct('level', l, 'part', shiftright(_t, l)))")
    asked = requests.select(request_id, "series_id", (_micros(at) - span[0]).alias("_t"))
    asked = asked.select(request_id, "series_id", F.explode(moment).alias("_p")).select(request_id, "series_id", "_p.*")
    met = asked.join(summaries, node).groupBy(request_id).agg(F.flatten(F.collect_list("_rows")).alias("_rows"))

    def of(role: str) -> Column:
        mine = F.filter("_rows", lambda r: r["role"] == role)
        return F.array_sort(F.transform(mine, lambda r: F.struct(r["order"].alias("order"), r["ts"].alias("ts"), r["data"].alias("data"))))

    found = met.select(request_id, F.slice(of("row"), 1, depth).alias("_newest"), of("value").alias("_values"), F.get(of("first"), F.lit(0))["data"].alias("_first"))
    found = found.where((F.size("_newest") == depth) & F.col("_first").isNotNull())
    x = F.transform(
        "_newest",
        lambda r: F.struct(
            r["ts"].alias("ts"),
            F.coalesce(r["data"], F.get(F.filter("_values", lambda v: v["ts"] < r["ts"]), F.lit(0))["data"], F.col("_first")).alias("x"),
        ),
    )
    return found.select(request_id, x.alias("known"))
