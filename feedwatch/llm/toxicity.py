"""Toxicity scores from averaged subword embeddings and a linear softmax.

A text is read in segments of a few words. Every character n-gram of a segment
(word ends included) has a small embedding, found by hashing; their average
goes through a linear softmax. Embeddings and softmax are trained together in
numpy. A misspelt or inflected word that was never seen still shares most of
its n-grams with known ones. A text is as toxic as its most toxic segment, so
a single insult counts in a long text as much as in a short one.

A null or empty text has no segment and gets the probability of an all-zero
average, which the classifier's bias alone decides (close to 0).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from feedwatch.llm.words import parts

_STEP = np.uint32(0x01000193)


@dataclass(frozen=True)
class Settings:
    """How texts are cut into n-grams, and how the classifier is trained.

    ``sample_rows`` bounds the labelled texts that training reads, at most
    half of them toxic; ``sample_chars`` bounds their total length, so the
    sample fits the driver's memory, unless all texts of a class are longer. Scoring always reads whole texts.
    """

    segment_words: int = 2
    sizes: tuple[int, ...] = (3, 4, 5)
    buckets_log2: int = 18
    dimensions: int = 8
    sample_rows: int = 3000
    sample_chars: int = 16_000_000
    epochs: int = 80
    rate: float = 1.0
    seed: int = 7


def _ngrams(texts: list[str | None], s: Settings) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and segment of every n-gram, and the n + 1 segment offsets between texts."""
    lowered = [" " + (t or "").lower() + " " for t in texts]
    chars = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    edges = np.concatenate([[0], np.cumsum([len(t) for t in lowered])])
    blank = (chars == 32) | ((chars >= 9) & (chars <= 13))
    starts = np.flatnonzero(~blank[1:] & blank[:-1]) + 1
    of_text = np.searchsorted(starts, edges)
    counts = np.diff(of_text)
    segments = -(-counts // s.segment_words)
    bounds = np.concatenate([[0], np.cumsum(segments)])
    within = np.arange(len(starts)) - np.repeat(of_text[:-1], counts)
    segment_of_word = np.repeat(bounds[:-1], counts) + within // s.segment_words
    # An n-gram starts on a word's character or on the blank before the word.
    word = np.cumsum(np.concatenate([~blank[1:] & blank[:-1], [False]])) - 1
    codes = np.where(blank, np.uint32(1), chars + np.uint32(2)) * np.uint32(0x9E3779B1)
    found, places = [], []
    rolling, clean = codes.copy(), np.ones(len(chars), bool)
    for n in range(2, max(s.sizes) + 1):
        length = len(chars) - n + 1
        if length <= 0:
            break
        # Blanks may stand only at the ends, so no n-gram spans two words.
        clean = clean[:length] & (~blank[n - 2:n - 2 + length] if n > 2 else True)
        rolling = rolling[:length] * _STEP + codes[n - 1:]
        if n in s.sizes:
            at = np.flatnonzero(clean)
            h = rolling[at] ^ np.uint32(n)
            h ^= h >> np.uint32(15)
            h *= np.uint32(0x85EBCA77)
            found.append(h >> np.uint32(32 - s.buckets_log2))
            places.append(segment_of_word[word[at]])
    if not found:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64), bounds
    return np.concatenate(found), np.concatenate(places), bounds


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _spread(first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each position in the ranges first..end: the number of its range, and the position."""
    lengths = end - first
    row = np.repeat(np.arange(len(first)), lengths)
    return row, np.arange(lengths.sum()) + (first - np.cumsum(lengths) + lengths)[row]


def train(texts: list[str | None], toxic: Iterable[int], s: Settings | None = None) -> tuple[np.ndarray, float]:
    """Fit embeddings and softmax; return each bucket's share in the logit, and the bias.

    As the softmax is linear, an n-gram's embedding enters a segment's logit
    only through its product with the softmax weights, so that one number a
    bucket is all that scoring needs.
    """
    y = np.asarray(list(toxic), np.float64)
    s = s or Settings()
    table = np.zeros(1 << s.buckets_log2)
    if not len(y) or y.min() == y.max():
        return table, 6.0 if len(y) and y[0] else -6.0
    known: dict[str, int] = {}
    tokens = [[known.setdefault(w, len(known)) for w in (t or "").lower().split()] for t in texts]
    counts = np.array([len(t) for t in tokens])
    filled = np.flatnonzero(counts)
    if not len(filled):
        return table, -6.0
    words = np.concatenate([np.asarray(tokens[i], np.int64) for i in filled])
    grams, gram_word, _ = _ngrams(list(known), s)
    order = np.argsort(gram_word, kind="stable")
    used, grams = np.unique(grams[order], return_inverse=True)
    gram_first = np.searchsorted(gram_word[order], np.arange(len(known) + 1))
    gram_count = np.diff(gram_first)
    # First word of every segment, and first segment of every text.
    segments = -(-counts[filled] // s.segment_words)
    bounds = np.concatenate([[0], np.cumsum(segments)])
    begins = np.cumsum(counts[filled]) - counts[filled]
    first = (np.repeat(begins - bounds[:-1] * s.segment_words, segments)
             + np.arange(bounds[-1]) * s.segment_words)
    ends = np.append(first[1:], len(words))
    size = np.maximum(np.add.reduceat(gram_count[words], first), 1)
    y = y[filled]
    rng = np.random.default_rng(s.seed)
    embedding = rng.normal(0, 0.1, (len(used), s.dimensions))
    softmax, bias = rng.normal(0, 0.1, s.dimensions), -1.0
    weight = np.where(y > 0, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9)) / len(y)
    squares_e, squares_w, squares_b = np.full(len(used), 1e-8), np.full(s.dimensions, 1e-8), 1e-8
    share = (embedding @ softmax).astype(np.float32)
    grams = grams.astype(np.int32)
    for _ in range(s.epochs):
        of_word = np.add.reduceat(share[grams], gram_first[:-1])
        mean = np.add.reduceat(of_word[words], first) / size
        top = np.maximum.reduceat(mean, bounds[:-1])
        # Each text learns through its most toxic segment, the first one if several tie.
        ties = np.flatnonzero(mean == np.repeat(top, segments))
        chosen = ties[np.searchsorted(ties, bounds[:-1])]
        error = weight * (_sigmoid(top + bias) - y)
        row, word = _spread(first[chosen], ends[chosen])
        word_row, gram = _spread(gram_first[words[word]], gram_first[words[word] + 1])
        touched, place = np.unique(grams[gram], return_inverse=True)
        pull = np.bincount(place, (error / size[chosen])[row[word_row]], len(touched))
        grad_e, grad_w, grad_b = pull[:, None] * softmax, pull @ embedding[touched], error.sum()
        squares_e[touched] += (grad_e ** 2).mean(axis=1)
        squares_w, squares_b = squares_w + grad_w ** 2, squares_b + grad_b ** 2
        embedding[touched] -= s.rate * grad_e / np.sqrt(squares_e[touched])[:, None]
        softmax -= s.rate * grad_w / np.sqrt(squares_w)
        bias -= s.rate * grad_b / np.sqrt(squares_b)
        share = (embedding @ softmax).astype(np.float32)
    table[used] = embedding @ softmax
    return table, float(bias)


def score(texts: list[str | None], table: np.ndarray, bias: float, s: Settings | None = None) -> np.ndarray:
    """The probability, for each text, that it is toxic."""
    s = s or Settings()
    grams, segment, bounds = _ngrams(texts, s)
    n = int(bounds[-1])
    total = np.bincount(segment, table[grams], n)
    mean = np.append(total / np.maximum(np.bincount(segment, minlength=n), 1), 0.0)
    filled = np.diff(bounds) > 0
    top = np.zeros(len(texts))
    if filled.any():
        top[filled] = np.maximum.reduceat(mean[:-1], bounds[:-1][filled])
    return _sigmoid(top + bias)


def labelled_sample(documents: DataFrame, labels: DataFrame, s: Settings) -> list[tuple[str | None, int]]:
    """Labelled texts for training, within the bounds that the settings state.

    Takes the texts with the smallest hash of their id, so the sample does not
    depend on the order or layout of the table. Very long texts come after the
    others, the shortest of them first, so none takes the place of a shorter
    one; and a class always keeps its first text, however long it is. Rows
    without a 0/1 label are left out.
    """
    half, most = s.sample_rows // 2, s.sample_chars // 2
    marked = labels.select("doc_id", F.col("toxic").cast("int").alias("label")).where("label in (0, 1)")
    order = F.xxhash64("doc_id")
    ids = None
    for label in (0, 1):
        one = marked.where(F.col("label") == label).orderBy(order, "doc_id").limit(half)
        ids = one if ids is None else ids.unionByName(one)
    length = F.coalesce(F.length("text"), F.lit(0))
    before = (Window.partitionBy("label").orderBy(F.greatest(length, F.lit(most // 100)), F.xxhash64("doc_id"), "doc_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = (documents.select("doc_id", "text")
            .join(F.broadcast(ids), "doc_id")  # at most sample_rows ids
            .withColumn("seen", F.sum(length).over(before))
            .where((F.col("seen") <= most) | (F.col("seen") == length))
            .select("text", "label"))
    return [(r["text"], r["label"]) for r in rows.collect()]


def score_toxicity(documents: DataFrame, labels: DataFrame, settings: Settings | None = None,
                   threshold: float = 0.7, learn_from: DataFrame | None = None) -> DataFrame:
    """``documents`` with its columns, and ``score`` (0 to 1) and ``predicted`` (0 or 1).

    ``labels`` (doc_id, toxic) names the texts to learn from; the caller leaves
    out those it wants to test on. Their texts are taken from ``learn_from``, or
    else from ``documents``. Only the text is an input of the score. The
    model is a table of a fixed size, broadcast to the tasks; every text is
    scored whole, in one pass without a shuffle. Columns of ``documents`` that
    are named like a result are replaced.
    """
    s = settings or Settings()
    sample = labelled_sample(documents if learn_from is None else learn_from, labels, s)
    table, bias = train([t for t, _ in sample], [y for _, y in sample], s)
    model = documents.sparkSession.sparkContext.broadcast((table.astype(np.float32), bias))
    kept = documents.drop("score", "predicted")
    schema = StructType([*kept.schema.fields, StructField("score", DoubleType()), StructField("predicted", IntegerType())])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, b = model.value
        for batch in batches:
            for part in parts(batch, most=1 << 20):
                p = score(part.column("text").to_pylist(), weights, b, s)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(p), pa.array((p >= threshold).astype(np.int32))],
                    names=[*part.schema.names, "score", "predicted"])

    return kept.mapInArrow(scored, schema)
