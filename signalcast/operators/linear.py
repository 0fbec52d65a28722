"""Linear models fitted from sums over the rows: least squares and quantile regression.

Every pass over the rows is one aggregate of a few dozen sums, combined on each partition, so only those sums
reach the driver, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def line(features: Sequence[str], weights: np.ndarray) -> Column:
    """``weights[0]`` plus the weighted features."""
    total = F.lit(float(weights[0]))
    for name, weight in zip(features, weights[1:], strict=True):
        total = total + F.lit(float(weight)) * F.col(name)
    return total


def least_squares(rows: DataFrame, features: Sequence[str], label: Column) -> np.ndarray:
    """Intercept and coefficients with the smallest sum of squared errors.

    Of several equally good fits, as with dependent features, it is the one with the smallest weights.  Without rows all are 0.
    """
    columns = [F.lit(1.0), *(F.col(f) for f in features)]
    size = len(columns)
    products = [F.sum(columns[i] * columns[j]) for i in range(size) for j in range(i, size)]
    sums = rows.agg(*products, *(F.sum(c * label) for c in columns)).first()
    values = np.array([s or 0.0 for s in sums])
    gram = np.zeros((size, size))
    gram[np.triu_indices(size)] = values[: len(products)]
    gram = gram + np.triu(gram, 1).T
    return np.linalg.lstsq(gram, values[len(products) :], rcond=None)[0]


def quantile_loss(error: Column, level: float) -> Column:
    """``level`` times a positive error, ``1 - level`` times the size of a negative one."""
    return F.when(error >= 0, level * error).otherwise((level - 1) * error)


def _rounded(features: Sequence[str], target: str, tried: dict[float, tuple[float, list[np.ndarray]]]):
    """Sums over a task's rows for every line tried: loss, rounded loss, its slope and its curvature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            if not batch.num_rows:
                continue
            x = np.stack([np.ones(batch.num_rows), *(batch.column(f).to_numpy() for f in features)])
            y, sums = batch.column(target).to_numpy(), [float(batch.num_rows)]
            for q, (width, lines) in tried.items():
                for weights in lines:
                    error = y - weights @ x
                    away = np.exp(-np.abs(error) / width)
                    below = np.where(error >= 0, away, 1) / (1 + away)
                    loss = np.where(error >= 0, q * error, (q - 1) * error).sum()
                    bend = (x * (below * (1 - below) / width)) @ x.T
                    sums += [loss, loss + width * np.log1p(away).sum(), *(x @ (below - q)), *bend.ravel()]
            total = total + np.array(sums)
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"sums": pa.array([total.tolist()], pa.list_(pa.float64()))})

    return run


def quantile_lines(
    rows: DataFrame, features: Sequence[str], target: str, levels: Sequence[float], gap: float = 0.01, most_passes: int = 300
) -> dict[float, np.ndarray]:
    """For each level, a line whose mean quantile loss is at most ``gap`` above the lowest possible share.

    The loss has a corner at 0, so Newton steps minimise a rounded loss instead, which lies above it by at most ``log(2)``
    times its width.  The width shrinks until this bound and the remaining descent of the rounded loss are well below the gap.
    A pass tries steps of several lengths and directions at once and returns a few hundred sums per task.  ``rows`` should be a written table, as every pass reads it.
    """
    given = rows.select(*(F.col(c).cast("double").alias(c) for c in [*features, target]))
    size, allowed = len(features) + 1, gap / 4
    if given.isEmpty():
        return {q: np.zeros(size) for q in levels}
    middle = given.agg(*(F.percentile_approx(target, q, 10_000) for q in levels)).first()
    lines = {q: np.array([m, *[0.0] * (size - 1)]) for q, m in zip(levels, middle, strict=True)}
    losses = given.agg(*(F.avg(quantile_loss(F.col(target) - m, q)) for q, m in zip(levels, middle, strict=True))).first()
    # Nothing can be better than no loss at all.
    tried = {q: (loss, [lines[q]]) for q, loss in zip(levels, losses, strict=True) if loss}
    for _ in range(most_passes):
        if not tried:
            return lines
        parts = given.mapInArrow(_rounded(features, target, tried), "sums array<double>").toArrow()["sums"].to_pylist()
        n, *sums = np.sum(parts, axis=0)
        found = iter(np.reshape(sums, (-1, 2 + size + size * size)) / n)
        for q, (width, candidates) in list(tried.items()):
            results = [next(found) for _ in candidates]
            best = int(np.argmin([r[1] for r in results]))
            here, (loss, _, *rest) = candidates[best], results[best]
            slope, curve = np.array(rest[:size]), np.reshape(rest[size:], (size, size))
            lines[q], step = here, -np.linalg.lstsq(curve, slope, rcond=1e-10)[0]
            stuck = best == 0 and len(candidates) > 1  # not even short steps lower the rounded loss
            if -slope @ step / 2 > allowed * loss and not stuck:
                careful = np.eye(size) * max(np.trace(curve), 1e-9)
                steps = [step / 2**i for i in range(5)] + [-np.linalg.solve(curve + careful * 10.0**i, slope) for i in range(-6, 3)]
                tried[q] = (width, [here, *(here + s for s in steps)])
            elif width * np.log(2) > allowed * loss:
                tried[q] = (width / 3, [here])
            else:
                del tried[q]
    raise ArithmeticError(f"no line within {gap:.0%} of the best was found in {most_passes} passes")
