import re

import numpy as np
import pytest

from feedwatch.operators.components import connected_components
from feedwatch.llm.near_duplicates import near_duplicate_classes


def brute(texts, percent):
    sets = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return [len(s) for s in sets], label


def texts_with_copies():
    rng = np.random.default_rng(5)
    texts = [None, "", " \n", "one", "ONE", "one two", "a b c d e", "a b c d e", "a b c d e f"]
    for n in (30, 60, 200, 3000):
        base = [f"w{i}" for i in rng.integers(0, 5000, n)]
        for k in range(25):
            words = list(base)
            for at in rng.integers(0, n, rng.integers(0, max(2, n // 30))):
                words[at] = f"edit{rng.integers(0, 9)}"
            texts.append(" ".join(words).upper() if k % 3 else " ".join(words))
    return texts


@pytest.mark.parametrize("percent, most", [(85, 1000), (80, 7)])
def test_classes_match_brute_force(spark, percent, most):
    texts = texts_with_copies()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, band int")
    rows = sorted(near_duplicate_classes(docs, percent, most=most).collect())
    sizes, label = brute(texts, percent)
    assert [r["n_shingles"] for r in rows] == sizes
    assert [r["component_id"] for r in rows] == label
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)


def test_empty_table(spark):
    assert near_duplicate_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i + 1, i) for i in range(40)] + [(100, x) for x in range(101, 160)] + [(7, 7), (200, 200), (300, 301), (301, 300)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "x long, y long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 300: 300, 301: 300}
