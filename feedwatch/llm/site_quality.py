"""Document quality by hierarchical empirical Bayes over sites and their sections.

A classifier judges each text on its own. Texts of one site are alike, though,
and those of one section of it even more. So the share of good texts is
estimated for every site and section, too, and shifts the verdict on each text.
A site with few texts says little: its share is drawn towards the global one,
and a section's towards its site's, as strongly as the spread between groups in
the data demands. The groups' sums are all that is shuffled.

Texts without a label count for the shares, too. The classifier's verdicts lie
closer together than the labels they stand for, so each is stretched to an
unbiased estimate of the label, and counts for less the less the classifier
tells good from bad. Hence a site without any label still gets a share of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwatch.llm.words import EXACT, hashed_words, parts, text_bytes
from feedwatch.session import new_work_dir

_KINDS = np.zeros(256, np.int64)  # 0: other signs
for _kind, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\n\r", b".,", bytes(range(128, 256))), 1):
    _KINDS[list(_bytes)] = _kind
SCORED = "doc_id long, site string, section string, evidence double, good double"


def features(texts: pa.Array) -> np.ndarray:
    """Shares of kinds of characters, of distinct words and of repeated neighbours, and lengths; a row for each text."""
    raw, offsets = text_bytes(texts)
    n, size = len(offsets) - 1, np.maximum(np.diff(offsets), 1)
    text = np.repeat(np.arange(n), np.diff(offsets))
    kinds = np.bincount(text * 7 + _KINDS[raw], minlength=7 * n).reshape(n, 7) / size[:, None]
    words, bounds = hashed_words(texts, EXACT)
    count = np.diff(bounds)
    owner = np.repeat(np.arange(n, dtype=np.uint64), count)
    keys = np.sort((owner << np.uint64(44)) | (words >> np.uint64(20)))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    distinct = np.bincount((keys[first] >> np.uint64(44)).astype(np.int64), minlength=n)
    again = np.bincount(owner[1:][words[1:] == words[:-1]].astype(np.int64), minlength=n) if len(words) > 1 else np.zeros(n)
    some = np.maximum(count, 1)
    out = np.column_stack([kinds, distinct / some, again / some, np.log1p(count), np.minimum(size / some, 50) / 10])
    return np.column_stack([out, np.sqrt(np.abs(out)), np.ones(n)])


def fit(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2, rounds: int = 30) -> np.ndarray:
    """Weights of a ridge logistic regression, by Newton's method."""
    w = np.zeros(x.shape[1])
    penalty = ridge * np.eye(len(w))
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - ridge * w)
        w += step
        if abs(step).max() < 1e-6:
            break
    return w


def verdict_weight(x: np.ndarray, y: np.ndarray, w: np.ndarray) -> tuple[float, float]:
    """How far apart the mean verdicts on good and bad texts are, and how many labels a verdict is worth.

    The first is the share of the labels' variance that the classifier explains.
    The second is less by what it would explain of random labels, so that a
    classifier with as many weights as examples is worth nothing.
    """
    p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
    apart, spare = float(p[y > 0].mean() - p[y == 0].mean()), len(y) - x.shape[1]
    worth = 1 - (1 - apart) * (len(y) - 1) / spare if spare > 0 else 0.0
    return (apart, worth) if worth > 0 else (1.0, 0.0)


def _within(good: Column, n: Column) -> Column:
    """Sums of estimates may leave the range that sums of labels have."""
    return F.greatest(F.least(good, n), F.lit(0.0))


def _logit(p: Column) -> Column:
    bounded = F.greatest(F.least(p, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(bounded / (1 - bounded))


def _strength(groups: DataFrame, spread: Column) -> float:
    """How many texts the parent's share counts for, by the method of moments.

    ``groups`` has n and good (their sum); ``spread`` is a group's share less its parent's.
    """
    share = F.col("good") / F.col("n")
    row = groups.where("n > 0").agg(F.sum("n"), F.sum(F.col("n") * spread * spread), F.count("*"), F.sum(F.col("n") * share * (1 - share)),
                     F.sum(F.col("n").cast("double") * F.col("n"))).first()
    total, between, count, within, squares = (float(v or 0) for v in row)
    if count < 2 or total <= count:
        return 1e6
    noise = within / (total - count)
    variance = (between - (count - 1) * noise) / max(total - squares / total, 1e-9)
    return float(np.clip(noise / variance if variance > 0 else 1e6, 1, 1e6))


def score_quality(documents: DataFrame, labels: DataFrame, site: Column, section: Column, sample_rows: int = 20_000,
                  threshold: float = 0.5) -> DataFrame:
    """doc_id, site_share, section_share, text_score, score (probability of good quality) and kept.

    ``labels`` (doc_id, quality 0 or 1) names the texts to learn from; at most
    ``sample_rows`` of them, those with the smallest hashes, train the text
    classifier. All texts count for the shares of their site and section, by
    their label or else by the classifier's verdict; a text's own part is taken
    out before the shares shift its score. Documents
    without a site or section form a group of their own. A null text is empty.
    ``doc_id`` is taken as unique in ``documents``; of several labels for one text, the best counts.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                             F.coalesce(site.cast("string"), F.lit("")).alias("site"), F.coalesce(section.cast("string"), F.lit("")).alias("section"))
    chosen = (labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where("quality in (0, 1)")
              .groupBy("doc_id").agg(F.max("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch):
                yield pa.RecordBatch.from_arrays([pa.array(features(part.column("text")).tolist()), part.column("quality")], names=["x", "y"])

    # A few numbers for each of at most ``sample_rows`` texts.
    sample = texts.join(F.broadcast(chosen), "doc_id").select("text", "quality").mapInArrow(described, "x array<double>, y int").toArrow()
    y = sample.column("y").to_numpy()
    x = np.array(sample.column("x").to_pylist(), float)
    weights = fit(x, y) if len(y) and 0 < y.mean() < 1 else None
    # The classifier has learnt the sample's share of good texts; evidence is what a text adds to it.
    prior = float(np.log(y.mean() / (1 - y.mean()))) if weights is not None else 0.0
    apart, verdict_n = verdict_weight(x, y, weights) if weights is not None else (1.0, 0.0)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch):
                z = np.clip(features(part.column("text")) @ weights, -30, 30) if weights is not None else np.zeros(len(part))
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in ("doc_id", "site", "section")], pa.array(z - prior), pa.array(1 / (1 + np.exp(-z)))],
                                                 names=["doc_id", "site", "section", "evidence", "good"])

    paths = [new_work_dir(spark, f"site-quality-{step}") for step in ("texts", "sections")]
    texts.mapInArrow(judge, SCORED).write.parquet(paths[0])
    marks = (labels.select("doc_id", F.col("quality").cast("double").alias("own")).where("own in (0, 1)")
             .groupBy("doc_id").agg(F.max("own").alias("own")).withColumn("own_n", F.lit(1.0)))
    mean = float(y.mean()) if len(y) else 0.5
    estimate = verdict_n * (mean + (F.col("good") - mean) / apart)
    judged = (spark.read.schema(SCORED).parquet(paths[0]).join(marks, "doc_id", "left")
              .withColumns({"own": F.coalesce("own", estimate), "own_n": F.coalesce("own_n", F.lit(verdict_n))}))
    sections = judged.groupBy("site", "section").agg(F.sum("own_n").alias("n"), F.sum("own").alias("good"))
    sites = sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    share = float(sites.agg(F.try_divide(_within(F.sum("good"), F.sum("n")), F.sum("n"))).first()[0] or 0.5)
    bounded = {"good": _within(F.col("good"), F.col("n"))}
    pull = _strength(sites.withColumns(bounded), F.col("good") / F.col("n") - F.lit(share))
    both = sections.join(sites.select("site", F.col("n").alias("site_n"), F.col("good").alias("site_good")), "site")
    pull_section = _strength(both.withColumns(bounded), F.col("good") / F.col("n") - _within(F.col("site_good"), F.col("site_n")) / F.col("site_n"))
    both.write.parquet(paths[1])

    def drawn(group: str, pull: float, parent: Column) -> Column:
        """The group's share without the text itself, drawn towards its parent's."""
        n = F.greatest(F.col(f"{group}_n") - F.col("own_n"), F.lit(0.0))
        return (_within(F.col(f"{group}_good") - F.col("own"), n) + pull * parent) / (n + pull)

    site_share, section_share = drawn("site", pull, F.lit(share)), drawn("group", pull_section, F.col("site_share"))
    score = 1 / (1 + F.exp(-(F.col("evidence") + _logit(F.col("section_share")))))
    groups = spark.read.parquet(paths[1]).withColumnsRenamed({"n": "group_n", "good": "group_good"})
    return (judged.join(groups, ["site", "section"])
            .withColumn("site_share", site_share).withColumn("section_share", section_share)
            .select("doc_id", "site_share", "section_share", F.col("good").alias("text_score"), score.alias("score"))
            .withColumn("kept", F.col("score") >= threshold))
