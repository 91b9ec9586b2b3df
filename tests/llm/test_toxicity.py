import numpy as np
from pyspark.sql import functions as F

from feedwatch.llm.toxicity import Settings, labelled_sample, score, score_toxicity, train

SMALL = Settings(sample_rows=400, epochs=40)


def made_up(n, seed):
    """Invented sentences; every third one holds an invented slur."""
    rng = np.random.default_rng(seed)
    plain = ["garden", "window", "letter", "summer", "bread", "quiet", "river", "paper", "yellow", "morning"]
    texts, toxic = [], []
    for i in range(n):
        words = list(rng.choice(plain, rng.integers(3, 60)))
        if i % 3 == 0:
            words.insert(int(rng.integers(0, len(words))), str(rng.choice(["blorfnik", "Zugwart", "skreemp"])))
        texts.append(" ".join(words))
        toxic.append(int(i % 3 == 0))
    return texts, toxic


def test_held_out_and_misspelt_texts():
    table, bias = train(*made_up(300, 1), SMALL)
    texts, toxic = made_up(300, 2)
    assert ((score(texts, table, bias, SMALL) >= 0.7) == np.array(toxic)).mean() > 0.98
    odd = score(["what a blorfniks", "you SKREEEMP", "a quiet morning", "", None, "a " * 50_000, "x"], table, bias, SMALL)
    assert (odd[:2] > 0.5).all() and (odd[2:6] < 0.5).all() and odd[3] == odd[4]


def test_scores_every_row_and_replaces_clashing_columns(spark):
    texts, toxic = made_up(200, 1)
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate([*texts, None, ""])], "doc_id long, text string, score string")
    labels = spark.createDataFrame([*enumerate(toxic), (200, None), (999, 1)], "doc_id long, toxic int")
    rows = score_toxicity(docs, labels, SMALL).collect()
    assert len(rows) == 202 and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) for r in rows)
    assert np.mean([r["predicted"] == toxic[r["doc_id"]] for r in rows if r["doc_id"] < 200]) > 0.98
    assert [r["predicted"] for r in rows if r["doc_id"] >= 200] == [0, 0]
    assert score_toxicity(docs.limit(0), labels, SMALL).count() == 0
    assert {r["predicted"] for r in score_toxicity(docs, labels.limit(0), SMALL).collect()} == {0}


def test_a_very_long_text_shuts_out_no_other(spark):
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int")
    first = {labels.where(f"toxic = {y}").orderBy(F.xxhash64("doc_id")).first()["doc_id"] for y in (0, 1)}
    settings = Settings(sample_chars=2000)
    texts = {i: "long " * 400 if i in first else f"text {i}" for i in range(40)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    sample = labelled_sample(docs, labels, settings)
    assert sorted(sample) == sorted((t, i % 2) for i, t in texts.items() if i not in first)
    # Where a class has nothing shorter, the long text stays.
    assert sorted(y for _, y in labelled_sample(docs.where(F.col("doc_id").isin(*first)), labels, settings)) == [0, 1]
