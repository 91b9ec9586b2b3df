import math

import numpy as np
from pyspark.sql import functions as F

from feedwatch.llm.vector_clusters import cluster_vectors, nearest_centroids, distances_to
from feedwatch.llm.vector_codes import as_keys, compress_vectors, from_keys, nearest_entries

ODD = [None, [], [1.0, None, 0.0, 0.0], [math.nan, 0.0, 0.0, 0.0], [math.inf, 0.0, 0.0, 0.0], [1.0, 2.0]]


def table(spark, vectors):
    """Vectors numbered from 0, and rows without a usable vector, with columns whose names an operator may use itself."""
    rows = [(i, [float(x) for x in v], i % 3, 7) for i, v in enumerate(vectors)] + [(-1 - i, v, 0, 7) for i, v in enumerate(ODD)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster int, error int").repartition(5)


def near(x, points):
    """The first of the nearest points and its squared distance, in Python's own whole numbers."""
    far = [sum((a - b) ** 2 for a, b in zip(x, p)) for p in points]
    return far.index(min(far)), min(far)


def averaged(points, members):
    return [[sum(c) // len(m) for c in zip(*m)] if m else p for p, m in zip(points, members)]


def learnt(vectors, points, rounds):
    for _ in range(rounds):
        members = [[] for _ in points]
        for v in vectors:
            members[near(v, points)[0]].append(v)
        points = averaged(points, members)
    return points


def sample(n, width=4):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(n, width)) * rng.choice([0.1, 1, 3], (n, 1))
    return np.concatenate([x, np.repeat(x[:1], 30, axis=0), np.round(x[:20])])


def test_clusters_match_a_plain_version(spark):
    vectors = sample(300)
    found, centroids = cluster_vectors(table(spark, vectors), F.col("vec_id") % 100, clusters=9, rounds=4, factor=16, width=4, pivots=3)
    whole = [[math.floor(16 * x) for x in v] for v in vectors.tolist()]
    first = sorted(range(len(whole)), key=lambda i: (i % 100, vectors[i].tolist()))[:9]
    points = learnt(whole, [whole[i] for i in first], 4)
    assert centroids.tolist() == points
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in found.collect()} == {i: near(v, points) for i, v in enumerate(whole)}


def test_clusters_of_few_or_huge_vectors(spark):
    none, centroids = cluster_vectors(table(spark, []), F.col("vec_id"), width=4)
    assert none.count() == 0 and len(centroids) == 0 and none.columns == ["vec_id", "cluster", "distance"]
    found, centroids = cluster_vectors(table(spark, [[1e300] * 4, [-1e300] * 4, [0.0] * 4]), F.col("vec_id"), width=4)
    assert len(centroids) == 3 and [r["distance"] for r in found.collect()] == [0, 0, 0]


def test_bounds_never_hide_the_nearest_centroid():
    rng = np.random.default_rng(8)
    for spread in (3, 1 << 26):
        x, centroids = rng.integers(-spread, spread, (200, 8)), rng.integers(-spread, spread, (12, 8))
        centroids[5] = centroids[2]
        pivots = centroids[:4]
        cluster, distance = nearest_centroids(x, distances_to(x, pivots), centroids, pivots)
        assert list(zip(cluster.tolist(), distance.tolist())) == [near(v, centroids.tolist()) for v in x.tolist()]


def test_codes_match_a_plain_version(spark):
    vectors = sample(200)
    found, books = compress_vectors(table(spark, vectors), parts=2, entries=5, rounds=3, factor=64, width=4)
    whole = [[math.floor(64 * x) for x in v] for v in vectors.tolist()]
    code, error = [[] for _ in whole], [0] * len(whole)
    for at in (0, 2):
        parts = [v[at:at + 2] for v in whole]
        points = learnt(parts, parts[:5], 3)
        assert books[at // 2].tolist() == points
        for i, part in enumerate(parts):
            entry, far = near(part, points)
            code[i].append(entry)
            error[i] += far
    rows = found.collect()
    assert found.columns == ["vec_id", "embedding", "cluster", "code", "error"]
    assert {r["vec_id"]: (list(r["code"]), r["error"]) for r in rows} == {i: (c, e) for i, (c, e) in enumerate(zip(code, error))}
    none, books = compress_vectors(table(spark, []), width=4, parts=2)
    assert none.count() == 0 and books.size == 0


def test_trie_agrees_with_plain_search_across_stretches():
    rng = np.random.default_rng(5)
    leaves = np.unique(rng.integers(-9, 9, (40_000, 4)), axis=0)
    entries = rng.integers(-9, 9, (16, 4))
    entries[9] = entries[3]
    far = ((leaves[:, None] - entries) ** 2).sum(axis=2)
    code, error = nearest_entries(leaves, entries)
    assert len(leaves) > 1 << 14 and (code == far.argmin(axis=1)).all() and (error == far.min(axis=1)).all()


def test_keys_sort_as_their_numbers():
    parts = np.unique(np.random.default_rng(6).integers(-(1 << 27), 1 << 27, (500, 3)) >> 20, axis=0)
    keys = as_keys(parts)
    assert keys.to_pylist() == sorted(keys.to_pylist()) and (from_keys(keys, 3) == parts).all()
