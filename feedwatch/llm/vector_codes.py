"""Compress vectors to a few bytes: one codebook entry for each part of a vector.

Vectors are cut into equal parts, and each part position learns its own small
codebook from all vectors. The distinct parts of a position, in lexicographic
order, are the leaves of a trie whose levels are the dimensions. On the way down,
each node adds its dimension's share to the distances of all entries, so parts
that begin alike share that work; a leaf takes the nearest entry and counts as
often as its part occurs. Whole numbers keep every sum exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedwatch.llm.integer_vectors import first_vectors, is_finite, matrix, scaled
from feedwatch.session import new_work_dir

_LEAVES = "position int, part binary, copies long"
#: Leaves below the nodes that are open at once, which bounds the memory for their distances.
_OPEN = 1 << 14


def as_keys(parts: np.ndarray) -> pa.Array:
    """Rows of 32-bit numbers as bytes that sort in the same order."""
    raw = (parts + (1 << 31)).astype(">u4").tobytes()
    offsets = pa.array(np.arange(len(parts) + 1) * parts.shape[1] * 4, pa.int32())
    return pa.Array.from_buffers(pa.binary(), len(parts), [None, offsets.buffers()[1], pa.py_buffer(raw)])


def from_keys(keys: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(keys.to_pylist()), ">u4").astype(np.int64).reshape(-1, width) - (1 << 31)


def nearest_entries(leaves: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry (the first of equals) and squared distance of sorted, distinct parts.

    The trie is walked from its first leaf to its last, a stretch of leaves at a time.
    """
    code, error = np.empty(len(leaves), np.int64), np.empty(len(leaves), np.int64)
    for at in range(0, len(leaves), _OPEN):
        stretch = leaves[at:at + _OPEN]
        # How many leading dimensions a leaf has in common with the one before it.
        shared = np.concatenate([[0], (stretch[1:] != stretch[:-1]).argmax(axis=1)])
        nodes, distances = np.zeros(1, np.int64), np.zeros((1, len(entries)), np.int64)
        for dimension in range(leaves.shape[1]):
            below = np.flatnonzero(shared <= dimension)  # the first leaf under each node of this level
            parent = np.searchsorted(nodes, below, "right") - 1
            distances = distances[parent] + (stretch[below, dimension, None] - entries[:, dimension]) ** 2
            nodes = below
        code[at:at + _OPEN] = distances.argmin(axis=1)
        error[at:at + _OPEN] = distances.min(axis=1)
    return code, error


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, factor: int = 4096,
                     width: int = 64) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` (vec_id, embedding, ...) with ``code`` and ``error`` for the embedding, and the codebooks.

    ``code`` has one byte for each of ``parts`` equal parts, the number of its
    codebook entry; ``error`` is the squared distance to those entries. The
    codebooks are an array (part, entry, component). A component x counts as
    floor(factor * x). The first entries are the parts of the vectors with the
    smallest ids; each round assigns all parts and moves every entry to the
    floor of their mean, and an entry without parts stays.

    Rows whose vector is null, has not ``width`` components, or holds a null,
    NaN or infinite one are left out. Components beyond 2**27 after scaling
    count as that bound. Repeated rows and ids are vectors of their own; fewer
    vectors than ``entries`` give shorter codebooks. Columns named code or error
    are replaced, others are kept.
    """
    if width % parts or entries > 256:
        raise ValueError("parts must divide the width, and a code has one byte for at most 256 entries")
    spark, size = vectors.sparkSession, width // parts
    usable = vectors.drop("code", "error").where(is_finite("embedding", width))
    first = scaled(first_vectors(usable, "embedding", F.col("vec_id"), entries, width), factor)
    books = first.reshape(len(first), parts, size).transpose(1, 0, 2)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = scaled(matrix(batch.column("embedding"), width), factor)
            for position in range(parts):
                found, copies = np.unique(x[:, position * size:(position + 1) * size], axis=0, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), position), pa.int32()), as_keys(found), pa.array(copies)],
                                                 names=["position", "part", "copies"])

    path = new_work_dir(spark, "vector-codes-leaves")
    (usable.select("embedding").mapInArrow(cut, _LEAVES).groupBy("position", "part").agg(F.sum("copies").alias("copies"))
     .repartitionByRange("position", "part").sortWithinPartitions("position", "part").write.parquet(path))
    leaves = spark.read.schema(_LEAVES).parquet(path)

    def moved(books: np.ndarray) -> np.ndarray:
        def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, members = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
            for batch in batches:
                at, part, copies = batch.column("position").to_numpy(), from_keys(batch.column("part"), size), batch.column("copies").to_numpy()
                for position in np.unique(at):
                    here = at == position
                    code, _ = nearest_entries(part[here], books[position])
                    np.add.at(total[position], code, part[here] * copies[here, None])
                    np.add.at(members[position], code, copies[here])
            indices = np.indices(total.shape)
            yield pa.RecordBatch.from_arrays([pa.array(c.ravel()) for c in (*indices, total, np.repeat(members, size))],
                                             names=["position", "entry", "component", "total", "members"])

        # One row for each component of an entry, however many vectors there are.
        sums = (leaves.mapInArrow(summed, "position long, entry long, component long, total long, members long")
                .groupBy("position", "entry", "component").agg(F.sum("total"), F.sum("members").alias("n")).where("n > 0").collect())
        after = books.copy()
        for position, entry, component, total, members in sums:
            after[position, entry, component] = total // members
        return after

    for _ in range(rounds if len(first) else 0):
        books = moved(books)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = scaled(matrix(batch.column("embedding"), width), factor)
            codes, error = np.empty((len(x), parts), np.uint8), np.zeros(len(x), np.int64)
            for position in range(parts):
                found, row = np.unique(x[:, position * size:(position + 1) * size], axis=0, return_inverse=True)
                code, far = nearest_entries(found, books[position])
                codes[:, position] = code[row]
                error += far[row]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)],
                                             names=[*batch.schema.names, "code", "error"])

    return usable.mapInArrow(coded, StructType([*usable.schema.fields, *StructType.fromDDL("code binary, error long").fields])), books
