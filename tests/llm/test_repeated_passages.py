import re

import numpy as np
import pytest

from feedwatch.llm.repeated_passages import remove_repeated_passages


def brute(rows, window):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    first = {}
    for i in sorted(words):
        for at in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][at:at + window]), i)
    out = {}
    for i, w in words.items():
        gone = set()
        for at in range(len(w) - window + 1):
            if first[tuple(w[at:at + window])] < i:
                gone.update(range(at, at + window))
        out[i] = (" ".join(x for k, x in enumerate(w) if k not in gone), len(w), len(gone))
    return out


@pytest.mark.parametrize("window, seed, common", [(50, 10, 20_000), (12, 3, 20), (12, 12, 0)])
def test_matches_brute_force(spark, window, seed, common):
    rng = np.random.default_rng(4)
    some = lambda n: " ".join(f"w{i}" for i in rng.integers(0, 900, n))
    passage, longer = some(60), some(300)
    texts = [None, "", "short text", longer, some(30) + " \n" + passage + "\t" + some(40), passage, passage.upper(), longer, longer[:900],
             "the " * 400, "the " * 90, passage + " " + passage, some(4000) + longer[100:700] + some(9)]
    texts += [some(int(rng.integers(0, 80))) + " " + passage + " é x " + some(int(rng.integers(0, 80))) for _ in range(40)]
    rows = [(int(i), t) for i, t in zip(rng.permutation(len(texts)), texts)]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, start int, n_words int")
    found = remove_repeated_passages(docs, window, seed=seed, common=common, bucket_words=3000).collect()
    assert {r["doc_id"]: (r["text"], r["n_words"], r["n_removed"]) for r in found} == brute(rows, window)
    assert len(found) == len(rows) and remove_repeated_passages(docs.limit(0)).count() == 0
