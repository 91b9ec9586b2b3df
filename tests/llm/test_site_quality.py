import numpy as np
from pyspark.sql import functions as F

from feedwatch.llm.site_quality import score_quality


def made_up(seed=1, n=1500):
    """Invented texts; on the site "bad", most are junk, and some texts are hard to tell."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        site = ["good", "bad", f"small{i % 40}"][int(rng.integers(0, 3))]
        good = int(rng.random() < {"good": 0.98, "bad": 0.1}.get(site, 0.7))
        words = [f"w{k}" for k in rng.integers(0, 400, 30)]
        junk = rng.random() < (0.2 if good else 0.6)
        rows.append((i, " ".join(w + "##" if junk and k % 3 else w for k, w in enumerate(words)), site, "news" if i % 2 else None, good))
    return rows


def test_sites_improve_on_the_text_alone(spark):
    rows = made_up()
    docs = spark.createDataFrame([(*r[:4], 0.0) for r in rows], "doc_id long, text string, source string, path string, score double")
    labels = spark.createDataFrame([(r[0], r[4]) for r in rows if r[0] % 3], "doc_id long, quality int")
    found = {r["doc_id"]: r for r in score_quality(docs, labels, F.col("source"), F.col("path")).collect()}
    assert len(found) == len(rows)
    test = [r for r in rows if r[0] % 3 == 0]
    right = lambda column: np.mean([(found[r[0]][column] >= 0.5) == bool(r[4]) for r in test])
    assert right("score") > right("text_score") + 0.01
    small = [found[r[0]]["site_share"] for r in rows if r[2].startswith("small")]
    large = [np.mean([found[r[0]]["site_share"] for r in rows if r[2] == s]) for s in ("bad", "good")]
    assert large[0] < np.mean(small) < large[1]


def test_sites_without_labels_get_shares_of_their_own(spark):
    rows = made_up()
    rng = np.random.default_rng(2)
    # Invented texts of three sites without any label: one full of junk, one without, and one with a single text.
    for i in range(1500, 1901):
        words = [f"w{k}" for k in rng.integers(0, 400, 30)]
        site = "junk" if i < 1700 else "clean" if i < 1900 else "single"
        rows.append((i, " ".join(w + "##" if site == "junk" and k % 3 else w for k, w in enumerate(words)), site, None, None))
    docs = spark.createDataFrame([r[:4] for r in rows], "doc_id long, text string, source string, path string")
    labels = spark.createDataFrame([(r[0], r[4]) for r in rows if r[0] < 1500], "doc_id long, quality int")
    found = {r["doc_id"]: r for r in score_quality(docs, labels, F.col("source"), F.col("path")).collect()}
    shares = lambda ids: [found[i]["site_share"] for i in ids]
    middle = found[1900]["site_share"]  # without the text itself, nothing is known of its site
    assert max(shares(range(1500, 1700))) < middle - 0.1 and min(shares(range(1700, 1900))) > middle + 0.1


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "", "a"), (3, "x" * 300_000, "a"), (4, "a b", "b")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([(1, None), (2, 0), (4, 1), (4, 1), (4, 0), (9, 1)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        rows = score_quality(docs, known, F.col("source"), F.lit(None)).collect()
        assert sorted(r["doc_id"] for r in rows) == [1, 2, 3, 4] and all(0 <= r["score"] <= 1 for r in rows)
    assert score_quality(docs.limit(0), labels, F.col("source"), F.lit(None)).count() == 0
