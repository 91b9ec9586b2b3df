import math
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedwatch.llm import language_model
from feedwatch.llm.language_model import mixture_weights, score_documents


def sentences(n, seed):
    """Invented texts in which each word limits the next one."""
    rng = np.random.default_rng(seed)
    out = []
    for _ in range(n):
        word, words = int(rng.integers(0, 50)), []
        for _ in range(int(rng.integers(0, 60))):
            words.append(f"W{word}" if rng.random() < 0.1 else f"w{word}")
            word = (word * 7 + int(rng.integers(0, 3))) % 50
        out.append(" ".join(words))
    return out


def test_counts_and_base_match_brute_force_and_the_model_beats_it(spark):
    texts = [None, "", " \n", "never seen words", "w1 " * 5000, *sentences(400, 3)]
    rows = [(i, t, i % 7 != 2, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean, score string")
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None] for t in texts]
    seen = Counter(w for t, r in zip(tokens, rows) if r[2] for w in t)
    total = sum(seen.values())
    found = {r["doc_id"]: r for r in score_documents(docs, F.col("learn")).collect()}
    assert len(found) == len(rows)
    for i, t in enumerate(tokens):
        r = found[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(t), sum(w in seen for w in t), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in t))
    held_out = [r for r in found.values() if not r["training"]]
    assert sum(r["score"] for r in held_out) > 0.6 * sum(r["base_score"] for r in held_out)


def test_scores_mix_the_estimates_exactly(spark, monkeypatch):
    weights = np.linspace(0, 0.9, 32)
    monkeypatch.setattr(language_model, "mixture_weights", lambda histogram, factor: weights)
    texts = [None, "w1 " * 5000, *sentences(300, 5)]
    rows = [(i, t, i % 7 != 2) for i, t in enumerate(texts)]
    tokens = [[None, *re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None] for t in texts]  # None ends every text
    learnt = [t for t, r in zip(tokens, rows) if r[2]]
    seen, pairs = Counter(w for t in learnt for w in t[1:]), Counter(p for t in learnt for p in pairwise(t))
    size = sum(seen.values()) + len(seen) + 1

    def probability(before, word):
        weight = weights[1 + int(math.log2(seen[before]))] if seen[before] else 0
        return weight * pairs[before, word] / max(seen[before], 1) + (1 - weight) * (seen[word] + 1) / size

    for r in score_documents(spark.createDataFrame(rows, "doc_id long, text string, learn boolean"), F.col("learn")).collect():
        assert r["score"] == pytest.approx(sum(math.log10(probability(*p)) for p in pairwise(tokens[r["doc_id"]])), rel=1e-6)


def test_weights_are_the_best_mixture():
    histogram = np.zeros((32, 2048))
    histogram[5, [0, 2000]] = [30, 70]
    odds = 1e3 * 2 ** ((2000 - 2048 + 0.5) / 32)
    grid = np.linspace(0.001, 0.999, 999)
    likelihood = 30 * np.log(1 - grid) + 70 * np.log(grid * odds + 1 - grid)
    assert mixture_weights(histogram.ravel(), 1e3)[5] == pytest.approx(grid[likelihood.argmax()], abs=2e-3)


def test_empty_and_untrained_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert score_documents(docs.limit(0), F.lit(True)).count() == 0
    row = score_documents(docs, F.lit(False)).first()
    assert (row["n_known"], row["train_tokens"], row["base_score"], row["score"]) == (0, 0, 0.0, 0.0)
