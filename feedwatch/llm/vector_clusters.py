"""Cluster vectors around centroids, with a table of distances to fixed pivots.

The distance of each vector to a few pivots is worked out and stored once. In
every round, the centroids' distances to the same pivots are known after a few
operations, and by the triangle inequality a vector is at least as far from a
centroid as their distances to any pivot differ. A centroid whose bound exceeds
the distance to one already measured is out; the others are measured exactly, in
whole numbers. So results don't depend on how the vectors are dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwatch.llm.integer_vectors import first_vectors, is_finite, lists, matrix, scaled
from feedwatch.session import new_work_dir

_STORED = "vec_id long, vector array<int>, to_pivots array<double>"
_ASSIGNED = "vec_id long, cluster int, distance long"
_PAIRS = 1 << 16  # vectors and centroids measured at once


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Between the rows of two equally long matrices of whole numbers."""
    out = np.empty(len(a), np.int64)
    for at in range(0, len(a), _PAIRS):
        gap = a[at:at + _PAIRS] - b[at:at + _PAIRS]
        out[at:at + _PAIRS] = np.einsum("nd,nd->n", gap, gap)
    return out


def distances_to(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """The distance of every vector (row) to every point (column)."""
    return np.sqrt(np.stack([squared_distances(vectors, np.broadcast_to(p, vectors.shape)) for p in points], axis=1).astype(np.float64))


def spread_out(points: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` of the points: the first, then always the one farthest from those already chosen."""
    chosen = points[:1]
    while len(chosen) < count:
        apart = distances_to(points, chosen).min(axis=1)
        if apart.max() == 0:
            break
        chosen = np.concatenate([chosen, points[apart.argmax()][None]])
    return chosen


def nearest_centroids(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each vector's nearest centroid (the smallest of equals) and its squared distance."""
    bound = np.zeros((len(vectors), len(centroids)))
    for mine, theirs in zip(to_pivots.T, distances_to(centroids, pivots).T):
        np.maximum(bound, np.abs(mine[:, None] - theirs), out=bound)
    bound = np.maximum(bound * (1 - 1e-9) - 1e-5, 0) ** 2  # stays below the true distance whatever the rounding
    rows, likely = np.arange(len(vectors)), bound.argmin(axis=1)
    found = np.full(bound.shape, np.iinfo(np.int64).max)
    found[rows, likely] = at_most = squared_distances(vectors, centroids[likely])
    open_ = bound <= at_most[:, None]
    open_[rows, likely] = False
    i, j = np.nonzero(open_)
    for at in range(0, len(i), _PAIRS):
        k = slice(at, at + _PAIRS)
        found[i[k], j[k]] = squared_distances(vectors[i[k]], centroids[j[k]])
    cluster = found.argmin(axis=1)
    return cluster, found[rows, cluster]


def cluster_vectors(vectors: DataFrame, order: Column, clusters: int = 40, rounds: int = 5, factor: int = 256,
                    width: int = 64, pivots: int = 12) -> tuple[DataFrame, np.ndarray]:
    """Assign each row of ``vectors`` (vec_id, embedding) to a centroid: (vec_id, cluster, distance), and the centroids.

    A component x counts as floor(factor * x). The vectors that come first in
    ``order`` are the first centroids. Each round assigns every vector to its
    nearest centroid and moves the centroid to the floor of their mean; a
    centroid without vectors stays. ``distance`` is squared.

    Rows whose vector is null, has not ``width`` components, or holds a null,
    NaN or infinite one are left out. Components beyond 2**27 after scaling
    count as that bound. Repeated rows and ids are vectors of their own; fewer
    vectors than ``clusters`` give fewer centroids.
    """
    spark = vectors.sparkSession
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", order.alias("place")).where(is_finite("embedding", width))
    centroids = scaled(first_vectors(usable, "embedding", F.col("place"), clusters, width), factor)
    if not len(centroids):
        return spark.createDataFrame([], _ASSIGNED), centroids
    fixed = spread_out(centroids, pivots)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = scaled(matrix(batch.column("embedding"), width), factor)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), lists(x, pa.int32()), lists(distances_to(x, fixed), pa.float64())],
                                             names=["vec_id", "vector", "to_pivots"])

    paths = [new_work_dir(spark, f"vector-clusters-{step}") for step in ("pivots", "assigned")]
    usable.select("vec_id", "embedding").mapInArrow(measured, _STORED).write.parquet(paths[0])
    stored = spark.read.schema(_STORED).parquet(paths[0])

    def assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = matrix(batch.column("vector"), width).astype(np.int64)
        return x, *nearest_centroids(x, matrix(batch.column("to_pivots"), len(fixed)), centroids, fixed)

    def moved(centroids: np.ndarray) -> np.ndarray:
        def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, members = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
            for batch in batches:
                x, cluster, _ = assigned(batch, centroids)
                np.add.at(total, cluster, x)
                members += np.bincount(cluster, minlength=len(centroids))
            i, j = np.indices(total.shape)
            yield pa.RecordBatch.from_arrays([pa.array(c.ravel()) for c in (i, j, total, np.repeat(members, width))],
                                             names=["cluster", "component", "total", "members"])

        # One row for each component of a centroid, however many vectors there are.
        sums = (stored.select("vector", "to_pivots").mapInArrow(summed, "cluster long, component long, total long, members long")
                .groupBy("cluster", "component").agg(F.sum("total"), F.sum("members").alias("n")).where("n > 0").collect())
        after = centroids.copy()
        for cluster, component, total, members in sums:
            after[cluster, component] = total // members
        return after

    for _ in range(rounds):
        centroids = moved(centroids)

    def final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster, distance = assigned(batch, centroids)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)],
                                             names=["vec_id", "cluster", "distance"])

    stored.mapInArrow(final, _ASSIGNED).write.parquet(paths[1])
    return spark.read.schema(_ASSIGNED).parquet(paths[1]), centroids
