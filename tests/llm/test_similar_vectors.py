import numpy as np
import pytest

from feedwatch.llm.similar_vectors import similar_vector_classes


def brute(rows, threshold):
    good = {i: np.array(v, float) for i, v, label in rows
            if label is not None and v and None not in v and np.isfinite(np.array(v, float)).all() and any(v)}
    label = {i: l for i, _, l in rows}
    links, comp = {i: 0 for i, _, _ in rows}, {i: i for i, _, _ in rows}
    for i, x in good.items():
        for j, y in good.items():
            if j < i and label[i] == label[j] and len(x) == len(y):
                x1, y1 = x / abs(x).max(), y / abs(y).max()
                if x1 @ y1 / np.linalg.norm(x1) / np.linalg.norm(y1) >= threshold:
                    links[i] += 1
                    links[j] += 1
                    old, new = max(comp[i], comp[j]), min(comp[i], comp[j])
                    comp = {k: new if c == old else c for k, c in comp.items()}
    return links, comp


@pytest.mark.parametrize("tile", [1024, 16])
def test_links_and_classes_match_brute_force(spark, tile):
    rng = np.random.default_rng(2)
    rows = []
    for k in range(12):
        centre = rng.normal(size=12)
        rows += [((centre + rng.normal(size=12) * s) * rng.uniform(0.1, 9), k % 3) for s in rng.choice([0.1, 0.3, 0.5], 12)]
    same = rng.normal(size=12)
    rows += [(same, 1)] * 40 + [(same, 2), (same, None), (same * 1e200, 1), (same * 1e-200, 1), (np.zeros(12), 1), (same[:5], 1)]
    rows = [(i, [float(x) for x in v], label) for i, (v, label) in enumerate(rows)]
    n = len(rows)
    rows += [(n, None, 1), (n + 1, [], 1), (n + 2, [1.0, None], 1), (n + 3, [float("nan")] * 12, 1), (n + 4, [float("inf")] * 12, 1)]
    table = spark.createDataFrame([(*r, 5) for r in rows], "vec_id long, embedding array<double>, label int, n_links int")
    links, comp = brute(rows, 0.93)
    found = similar_vector_classes(table, 0.93, tile).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r["n_links"], r["component_id"]) == (links[r["vec_id"]], comp[r["vec_id"]]), r
        assert r["kept"] == (r["component_id"] == r["vec_id"])
    assert similar_vector_classes(table.limit(0)).count() == 0


def test_repeated_rows_stay_as_many(spark):
    rows = [(1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [1.0, 0.1], 1), (3, [0.0, 1.0], 1), (3, [0.0, 1.0], 1), (4, None, 1), (4, None, 1)]
    found = similar_vector_classes(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert sorted(map(tuple, found.collect())) == [(1, 2, 1, True)] * 2 + [(2, 2, 1, False)] + [(3, 1, 3, True)] * 2 + [(4, 0, 4, True)] * 2
