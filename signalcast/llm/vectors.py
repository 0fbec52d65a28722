"""Blocks of vectors that are near each other, for joins and searches in whole matrices."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 21
STRIP_BYTES = 1 << 25
PLACED = "id long, vector array<double>, place array<double>, cell array<int>"
BLOCK = "tree int, part int, seq int, ids binary, vectors binary, places binary, low array<double>, high array<double>"


def usable(vector: Column) -> Column:
    """Whether a vector is given, not zero, and all its components are finite numbers."""
    wide = vector.cast("array<double>")
    finite = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(vector.isNotNull() & finite & F.exists(wide, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(np.float64, copy=False)


def rows_of(matrix: np.ndarray, kind: pa.DataType) -> pa.Array:
    ends = np.arange(0, matrix.size + 1, max(1, matrix.shape[1]), dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(matrix.ravel(), kind))


def placed(df: DataFrame, row_id: str, vector: str, place: Callable[[np.ndarray], tuple]) -> DataFrame:
    """Each usable vector with its place in a space of few dimensions and the cell that orders it.

    ``place`` gets a matrix of vectors and returns (vectors to keep, places, cells).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(1).value_lengths().to_numpy(zero_copy_only=False)
            for width in np.unique(sizes):
                part = batch.filter(pa.array(sizes == width))
                kept, places, cells = place(matrix(part.column(1), width))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), rows_of(kept, pa.float64()), rows_of(places, pa.float64()), rows_of(cells, pa.int32())],
                    names=["id", "vector", "place", "cell"],
                )

    given = df.where(usable(F.col(vector))).select(F.col(row_id).cast("long"), F.col(vector).cast("array<double>"))
    return given.mapInArrow(run, PLACED)


def in_blocks(rows: DataFrame, partitions: int) -> DataFrame:
    """Packs ``placed`` rows, in order of cell, into blocks with the bounds of their places.

    Ids break ties, so that a cell with very many vectors is spread over partitions.  Vectors of
    different lengths go to different trees.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n, width, seq = [], 0, 0, 0
        for batch in batches:
            sizes = batch.column(1).value_lengths().to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.diff(sizes)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(sizes)], strict=True):
                while start < end:
                    if held and sizes[start] != width:
                        yield _block(held, width, seq)
                        held, n, seq = [], 0, seq + 1
                    width = int(sizes[start])
                    take = min(end - start, max(64, BLOCK_BYTES // (8 * width)) - n)
                    held.append(batch.slice(start, take))
                    start, n = start + take, n + take
                    if n >= max(64, BLOCK_BYTES // (8 * width)):
                        yield _block(held, width, seq)
                        held, n, seq = [], 0, seq + 1
        if held:
            yield _block(held, width, seq)

    order = [F.size("vector"), "cell", "id"]
    return rows.repartitionByRange(partitions, *order).sortWithinPartitions(*order).mapInArrow(pack, BLOCK)


def _block(held: list[pa.RecordBatch], width: int, seq: int) -> pa.RecordBatch:
    table = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
    places = matrix(table.column(2), len(table.column(2)[0]))
    ids = table.column(0).to_numpy(zero_copy_only=False)
    values = [
        width, TaskContext.get().partitionId(), seq, ids.tobytes(), matrix(table.column(1), width).tobytes(),
        places.tobytes(), places.min(0).tolist(), places.max(0).tolist(),
    ]
    kinds = [pa.int32(), pa.int32(), pa.int32(), *[pa.binary()] * 3, *[pa.list_(pa.float64())] * 2]
    names = [c.split()[0] for c in BLOCK.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], names=names)


def apart(low: Column, high: Column, other_low: Column, other_high: Column) -> Column:
    """Squared distance between two boxes."""
    gaps = F.zip_with(
        F.zip_with(low, other_high, lambda a, b: a - b), F.zip_with(other_low, high, lambda a, b: a - b),
        lambda a, b: F.greatest(a, b),
    )
    return F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + F.pow(F.greatest(gap, F.lit(0.0)), 2))


def strips(blocks: DataFrame, fewest: int) -> DataFrame:
    """The ``strip`` of each block (``tree``, ``node``): a run of neighbours that one task compares with another run.

    A block is sent once for each strip that it meets, not for each block.  A strip holds about ``STRIP_BYTES`` of vectors;
    small trees are cut into ``fewest`` strips, as far as they have blocks, so that several tasks share the work.
    """
    size = F.sum(F.length("ids").cast("long") * F.col("tree"))  # 8 bytes an id, and 8 for each of the tree's components
    trees = blocks.groupBy("tree").agg(F.count("*").alias("n"), F.greatest(F.lit(fewest), F.ceil(size / STRIP_BYTES)).alias("strips"))
    strip = F.floor(F.col("node") * F.col("strips") / F.col("n")).cast("int")
    return blocks.select("tree", "node").join(F.broadcast(trees), "tree").select("tree", "node", strip.alias("strip"))
