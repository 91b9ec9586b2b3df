"""Whole queries over the embeddings and documents of the smallest tables, against plain loops."""

import hashlib
import os

import numpy as np

from feedwatch.llm import queries


def nearest(x, points):
    far = ((x[:, None] - points) ** 2).sum(axis=2)
    return far.argmin(axis=1), far.min(axis=1)


def moved(x, place, points):
    return np.array([x[place == k].sum(axis=0) // (place == k).sum() if (place == k).any() else p for k, p in enumerate(points)])


def digest(numbers):
    return hashlib.sha256(",".join(str(int(n)) for n in numbers).encode()).hexdigest()


def embeddings(spark, folder):
    rows = [r for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()
            if r["embedding"] is not None and None not in r["embedding"] and np.isfinite(r["embedding"]).all()]
    return sorted(rows, key=lambda r: r["vec_id"])


def test_clustered_embeddings(spark, odd):
    rows = embeddings(spark, odd)
    x = np.floor(np.array([r["embedding"] for r in rows], float) * 256).astype(int)
    names = [hashlib.sha256(f"2:{r['vec_id']}".encode()).hexdigest() for r in rows]
    points = x[np.argsort(names, kind="stable")[:40]]
    for _ in range(5):
        points = moved(x, nearest(x, points)[0], points)
    cluster, distance = nearest(x, points)
    expected = sorted((r["vec_id"], int(c), int(d), int(distance[cluster == c].sum()), int(distance.sum()), digest(points[c]))
                      for r, c, d in zip(rows, cluster, distance))
    found = queries.clustered_embeddings(spark, odd)
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert sorted(map(tuple, found.collect())) == expected


def test_compressed_embeddings(spark, odd):
    rows = embeddings(spark, odd)
    x = np.floor(np.array([r["embedding"] for r in rows], float) * 4096).astype(int)
    codes, error, entries = [""] * len(rows), np.zeros(len(rows), int), []
    for at in range(0, 64, 8):
        part = x[:, at:at + 8]
        points = part[:16]
        for _ in range(6):
            points = moved(part, nearest(part, points)[0], points)
        place, far = nearest(part, points)
        codes, error = [c + f"{p:02x}" for c, p in zip(codes, place)], error + far
        entries += points.ravel().tolist()
    of_label = {}
    for r, e in zip(rows, error):
        of_label[r["label"]] = of_label.get(r["label"], 0) + int(e)
    expected = sorted((r["vec_id"], c, int(e), of_label[r["label"]], digest(entries)) for r, c, e in zip(rows, codes, error))
    found = queries.compressed_embeddings(spark, odd)
    assert found.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted(map(tuple, found.collect())) == expected


def test_document_token_counts(spark, odd):
    found = queries.document_token_counts(spark, odd)
    assert found.dtypes == [("doc_id", "bigint"), ("n_bytes", "bigint"), ("n_tokens", "bigint"), ("over_limit", "boolean")]
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(os.path.join(odd, "documents.parquet")).collect()}
    assert {r["doc_id"]: r["n_bytes"] for r in found.collect()} == {i: len(t.encode()) for i, t in texts.items()}
