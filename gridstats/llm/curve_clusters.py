"""Centroid clustering of whole-number vectors, with blocks along a space-filling curve.

Vectors are sorted along a Hilbert curve through all their dimensions and cut into blocks
of neighbours, each written with the smallest box around it.  For every block, the box
gives the least and the greatest distance to each centroid: one that is farther at its
least than another at its greatest can't be the nearest of any vector of the block, and
only the others are compared, in one exact matrix product.  Boxes rule out much where vectors lie in
clumps, and little where they spread evenly in many dimensions.

Each round reads the written blocks and returns one sum for every centroid and dimension,
added up on the executors.  All numbers are whole, so results don't depend on how Spark deals
the rows.  Equal distances go to the smaller centroid number.  Repeated vectors count each
time and never share a task for being equal.  No vectors give no rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstats.session import new_work_dir

LONGEST = 2**63 - 1


def curve_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places of grid cells (rows of whole numbers of `bits` bits) along the Hilbert curve, as rows of bytes."""
    x = cells.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for i in range(x.shape[1]):
            high = (x[:, i] >> bit & 1).astype(bool)
            swapped = np.where(high, 0, (x[:, 0] ^ x[:, i]) & below)
            x[:, 0] ^= np.where(high, below, swapped)
            x[:, i] ^= swapped
    x = np.bitwise_xor.accumulate(x, axis=1)
    turned = np.zeros(len(x), np.int64)
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(x[:, -1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turned[:, None]
    planes = np.stack([x >> bit & 1 for bit in range(bits - 1, -1, -1)], axis=1)
    return np.packbits(planes.reshape(len(x), -1).astype(np.uint8), axis=1)


def _matrix(column: pa.ListArray, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _lists(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(matrix) + 1) * matrix.shape[1], pa.int32()),
                                    pa.array(matrix.reshape(-1), pa.int64()))


def curve_blocks(vectors: DataFrame, dims: int, block: int = 512, bits: int = 2) -> DataFrame:
    """ids, flat components, and the low and high corner of the box of each block; `vectors` has id and v of `dims` longs."""
    ends = vectors.select(*(f(F.col("v")[i]) for f in (F.min, F.max) for i in range(dims))).first()
    low, high = np.array([0 if end is None else end for end in ends], float).reshape(2, dims)
    id_type = vectors.schema["id"].dataType.simpleString()

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = (_matrix(batch.column("v"), batch.num_rows) - low) * (2**bits / (high - low + 1))
                keys = curve_keys(cells.clip(0, 2**bits - 1).astype(np.int64), bits)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(map(bytes, keys), pa.binary())], ["id", "v", "place"])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, block):
                part = batch.slice(start, block)
                v = _matrix(part.column("v"), part.num_rows)
                ids = pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), part.column("id"))
                yield pa.RecordBatch.from_arrays([ids, *(_lists(m.reshape(1, -1)) for m in (v, v.min(0), v.max(0)))],
                                                 ["ids", "v", "low", "high"])

    placed = vectors.select("id", "v").mapInArrow(place, f"id {id_type}, v array<bigint>, place binary")
    return placed.repartitionByRange("place", "id").sortWithinPartitions("place", "id").select("id", "v").mapInArrow(
        cut, f"ids array<{id_type}>, v array<bigint>, low array<bigint>, high array<bigint>")


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that can be the nearest of a point in the box."""
    least = np.maximum(np.maximum(low - centroids, centroids - high), 0)
    greatest = np.maximum(abs(centroids - low), abs(centroids - high))
    return np.flatnonzero((least**2).sum(1) <= (greatest**2).sum(1).min())


def nearest(v: np.ndarray, low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each row of a block and the squared distance to it, exact at any size."""
    largest = max(int(abs(m).max()) for m in (low.astype(object), high.astype(object), centroids))
    kind = float if 4 * v.shape[1] * largest**2 < 2**53 else object
    v, low, high, centroids = (m.astype(kind) for m in (v, low, high, centroids))
    near = candidates(low, high, centroids)
    some = centroids[near]
    distance = (v**2).sum(1)[:, None] - 2 * (v @ some.T) + (some**2).sum(1)
    best = distance.argmin(1)
    return near[best], distance[np.arange(len(v)), best]


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for row in range(batch.num_rows):
            ids, v, low, high = (batch.column(name)[row].values for name in ("ids", "v", "low", "high"))
            yield ids, v.to_numpy().reshape(len(ids), -1), low.to_numpy(), high.to_numpy()


def assign(blocks: DataFrame, centroids: np.ndarray) -> DataFrame:
    """id, cluster and squared distance (at most the greatest long) of every vector."""
    id_type = blocks.schema["ids"].dataType.elementType.simpleString()

    def assigned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, *block in _blocks(batches):
            cluster, distance = nearest(*block, centroids)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(cluster, pa.int32()), pa.array([min(int(d), LONGEST) for d in distance], pa.int64())],
                ["id", "cluster", "distance"])

    return blocks.mapInArrow(assigned, f"id {id_type}, cluster int, distance bigint")


def moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid's mean of its vectors, rounded down; one without vectors stays."""
    k, dims = centroids.shape

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, dims + 1), object)
        for _, v, low, high in _blocks(batches):
            cluster, _ = nearest(v, low, high, centroids)
            exact = v if max(abs(int(low.min())), abs(int(high.max()))) < 2**40 else v.astype(object)
            for own in np.unique(cluster):
                rows = exact[cluster == own]
                total[own] += np.array([*rows.sum(0).tolist(), len(rows)], object)
        used = np.flatnonzero(total[:, -1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(used, dims + 1), pa.int32()), pa.array(np.tile(np.arange(dims + 1), len(used)), pa.int32()),
             pa.array(map(Decimal, total[used].reshape(-1)), pa.decimal128(38, 0))], ["cluster", "at", "total"])

    found = blocks.mapInArrow(sums, "cluster int, at int, total decimal(38,0)").groupBy("cluster", "at").agg(F.sum("total").alias("total"))
    total = np.zeros((k, dims + 1), object)
    for cluster, at, value in found.collect():    # one number for each centroid and dimension
        total[cluster, at] = int(value)
    return np.array([row[:-1] // row[-1] if row[-1] else old for row, old in zip(total, centroids)], object).reshape(k, dims)


def cluster_vectors(vectors: DataFrame, start: np.ndarray, rounds: int) -> tuple[DataFrame, np.ndarray]:
    """id, cluster and distance of every vector after `rounds` moves of the centroids, and the last centroids.

    `vectors` has id and v, arrays of as many longs as `start` has columns; `start` holds a centroid a row.
    """
    spark, centroids = vectors.sparkSession, start.astype(object)
    folder = new_work_dir(spark, "blocks")
    curve_blocks(vectors, start.shape[1]).write.parquet(folder)
    blocks = spark.read.parquet(folder)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(blocks, centroids)
    return assign(blocks, centroids), centroids
