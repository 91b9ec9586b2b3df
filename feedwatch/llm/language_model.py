"""Log-probabilities of texts under an interpolated n-gram model of the corpus.

The probability of a word mixes its maximum-likelihood estimate after the word
before it with an add-one unigram estimate. How much weight the first one gets
depends on how often the context was seen: contexts are grouped in buckets by
powers of two of their frequency, and each bucket's weight is learnt by
expectation-maximisation on deleted counts. For these, the corpus is cut into
blocks, and each block is predicted from the counts of all others.

The counts never meet in one place. Each block asks the owners of its distinct
n-grams for their totals, one packed message for each range of hashes. A word
or word pair that is everywhere is one number in each message, so no task is
larger for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwatch.llm.words import FOLDED, hashed_words, mixed
from feedwatch.session import new_work_dir

#: Ends every text and stands before its first word.
_END = np.uint64(0x2545F4914F6CDD1D)
_BUCKETS = 32
_LEVELS = 2048  # 32 to an octave: to learn the weights, a ratio is known to about one per cent
MESSAGES = "size int, range int, block int, keys binary, counts binary"
REPLIES = "size int, range int, block int, totals binary, distinct long"
RECORDS = ("doc_id long, training boolean, n_tokens long, n_known long, log_counts double, codes binary, "
           "block_tokens long, distinct long")


def _planes(values: np.ndarray) -> bytes:
    """Numbers as bytes, most of them equal to their neighbours, which shuffle files compress well."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _numbers(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(data, np.uint8).reshape(size, len(data) // size).T.copy().view(kind).ravel()


class _Block:
    """The tokens of a block of texts, its distinct n-grams in order, and their counts in its training texts."""

    def __init__(self, table: pa.Table) -> None:
        table = table.sort_by("doc_id")
        self.doc_id, self.training = table.column("doc_id"), table.column("training").to_numpy()
        words, bounds = hashed_words(table.column("text"), FOLDED)
        self.tokens = np.insert(words, bounds[1:], _END)
        self.bounds = bounds + np.arange(len(bounds))
        self.learnt = np.repeat(self.training, np.diff(self.bounds))
        before = np.concatenate([[_END], self.tokens[:-1]])
        self.keys, self.place, self.own = [], [], []
        # 56 bits tell word pairs apart well enough; their last byte, always zero, takes no room in shuffle files.
        pairs = mixed(before * np.uint64(0x9E3779B97F4A7C15) + self.tokens) & ~np.uint64(0xFF)
        for grams in (self.tokens, pairs):
            keys, place = np.unique(grams, return_inverse=True)
            self.keys.append(keys)
            self.place.append(place.astype(np.int32))
            self.own.append(np.bincount(place[self.learnt], minlength=len(keys)).astype(np.uint32))


def _ranges(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Where each of 2^k equal ranges of 64-bit keys begins in a sorted array."""
    edges = np.arange(ranges, dtype=np.uint64) * np.uint64((1 << 64) // ranges if ranges > 1 else 0)
    return np.append(np.searchsorted(keys, edges), len(keys))


def _ask(table: pa.Table, ranges: int) -> pa.Table:
    block, rows = _Block(table), []
    for size, (keys, own) in enumerate(zip(block.keys, block.own), 1):
        edges = _ranges(keys, ranges)
        for r, (a, b) in enumerate(zip(edges, edges[1:])):
            if b > a:
                rows.append((size, r, table.column("block")[0].as_py(), _planes(np.diff(keys[a:b], prepend=np.uint64(0))), _planes(own[a:b])))
    kinds = (pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary())
    return pa.table([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["size", "range", "block", "keys", "counts"])


def _answer(messages: pa.Table) -> pa.Table:
    """Add up what all blocks have counted, and tell each block the totals of the keys it asked for."""
    messages = messages.sort_by("block")
    keys = [np.cumsum(_numbers(k, np.uint64)) for k in messages.column("keys").to_pylist()]
    counts = np.concatenate([_numbers(c, np.uint32) for c in messages.column("counts").to_pylist()])
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(place, counts, len(distinct)).astype(np.uint64)
    ends = np.cumsum([len(k) for k in keys])
    replies = [_planes(totals[place[e - len(k):e]]) for k, e in zip(keys, ends)]
    new = [int((totals > 0).sum())] + [0] * (len(keys) - 1)
    return pa.table({**{c: messages.column(c) for c in ("size", "range", "block")},
                     "totals": pa.array(replies, pa.binary()), "distinct": pa.array(new, pa.int64())})


def _buckets(context: np.ndarray) -> np.ndarray:
    """The bucket of each context's frequency; 0 if it was never seen."""
    return np.where(context > 0, 1 + np.minimum(np.log2(np.maximum(context, 1)), _BUCKETS - 2).astype(np.int64), 0)


def _codes(pair: np.ndarray, context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """16 bits a token: the context's bucket, and its estimate over the unigram one without the common factor."""
    bucket = _buckets(context)
    ratio = np.log2(np.maximum(pair, 1)) - np.log2(np.maximum(context, 1)) - np.log2(word + 1.0)
    level = np.clip(_LEVELS + np.floor(ratio * 32).astype(np.int64), 1, _LEVELS - 1)
    return (bucket * _LEVELS + np.where((pair > 0) & (context > 0), level, 0)).astype(np.uint16)


def _look_up(texts: pa.Table, replies: pa.Table) -> pa.Table:
    """A record for each text, and one with the histogram of the block's deleted estimates."""
    block = _Block(texts)
    replies = replies.sort_by([("size", "ascending"), ("range", "ascending")])
    size = replies.column("size").to_numpy()
    totals = [_numbers(t, np.uint64).astype(np.int64) for t in replies.column("totals").to_pylist()]
    word_of, pair_of = (np.concatenate([t for t, s in zip(totals, size) if s == n]) for n in (1, 2))
    word, pair = word_of[block.place[0]], pair_of[block.place[1]]
    end = word_of[np.searchsorted(block.keys[0], _END)]
    context = np.concatenate([[end], word[:-1]])
    # For scoring, the same as in ``_codes``, but unrounded.
    buckets, ratios = _buckets(context).astype(np.uint8), (pair / np.maximum(context, 1) / (word + 1.0)).astype(np.float32)
    own_word, own_pair = (own[place].astype(np.int64) for own, place in zip(block.own, block.place))
    own_end = int(block.own[0][np.searchsorted(block.keys[0], _END)])
    deleted = _codes(pair - own_pair, context - np.concatenate([[own_end], own_word[:-1]]), word - own_word)[block.learnt]
    starts = block.bounds[:-1]
    n = len(starts)
    histogram = _planes(np.bincount(deleted, minlength=1 << 16).astype(np.uint32))
    return pa.table({
        "doc_id": pa.array([*block.doc_id.to_pylist(), None], pa.int64()),
        "training": pa.array([*block.training.tolist(), None]),
        "n_tokens": pa.array([*np.diff(block.bounds).tolist(), None], pa.int64()),
        "n_known": pa.array([*np.add.reduceat((word > 0).astype(np.int64), starts).tolist(), None], pa.int64()),
        "log_counts": pa.array([*np.add.reduceat(np.log10(word + 1.0), starts).tolist(), None], pa.float64()),
        "codes": pa.array([*[buckets[a:b].tobytes() + _planes(ratios[a:b]) for a, b in zip(block.bounds, block.bounds[1:])], histogram], pa.binary()),
        "block_tokens": pa.array([None] * n + [int(block.learnt.sum())], pa.int64()),
        "distinct": pa.array([None] * n + [int(replies.column("distinct").to_numpy()[size == 1].sum())], pa.int64())})


def mixture_weights(histogram: np.ndarray, factor: float, rounds: int = 200) -> np.ndarray:
    """Each bucket's weight for the pair estimate, by expectation-maximisation on how often each code occurred."""
    count = histogram.reshape(_BUCKETS, _LEVELS).astype(float)
    odds, total = _odds(factor), count.sum(axis=1)
    weight = np.full(_BUCKETS, 0.5)
    for _ in range(rounds):
        share = weight[:, None] * odds / (weight[:, None] * odds + 1 - weight[:, None])
        weight = np.where(total > 0, (count * share).sum(axis=1) / np.maximum(total, 1), 0.5).clip(1e-6, 1 - 1e-6)
    weight[0] = 0  # nothing is known about the context
    return weight


def _odds(factor: float) -> np.ndarray:
    odds = factor * 2.0 ** ((np.arange(_LEVELS) - _LEVELS + 0.5) / 32)
    odds[0] = 0
    return odds


def score_documents(documents: DataFrame, training: Column, block_bytes: int = 8 << 20, least_blocks: int = 8) -> DataFrame:
    """doc_id, training, n_tokens, n_known, train_tokens, base_score and score for each text.

    The model learns from the rows where ``training`` is true. Words are cut at
    ASCII white space, A-Z count as a-z, and every text closes with an end
    token; a null or empty text is that token alone. ``score`` is the text's
    log10 probability, ``base_score`` that of the add-one unigram model, and
    ``n_known`` counts the tokens seen in training. Without training texts,
    both scores are those of a uniform guess.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                             F.coalesce(training, F.lit(False)).alias("training"))
    total = texts.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)).first()[0] or 0
    blocks = max(least_blocks, -(-total // block_bytes))
    ranges = 1 << int(blocks).bit_length()
    # Both uses below need the same exchange, so the texts are shuffled once.
    dealt = texts.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int")).groupBy("block")
    messages = dealt.applyInArrow(lambda t: _ask(t, ranges), MESSAGES)
    replies = messages.groupBy("size", "range").applyInArrow(_answer, REPLIES)
    path = new_work_dir(spark, "language-model")
    dealt.cogroup(replies.groupBy("block")).applyInArrow(_look_up, RECORDS).write.option("compression", "zstd").parquet(path)
    records = spark.read.schema(RECORDS).parquet(path)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for h in batch.column("codes").to_pylist():
                sums += _numbers(h, np.uint32)
        code = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(code), pa.array(sums[code])], names=["code", "n"])

    of_blocks = records.where("distinct is not null")
    tokens, distinct = of_blocks.agg(F.coalesce(F.sum("block_tokens"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()
    histogram = np.zeros(1 << 16)
    # At most 65,536 codes, however large the corpus is.
    for code, n in of_blocks.select("codes").mapInArrow(merged, "code long, n long").groupBy("code").agg(F.sum("n")).collect():
        histogram[code] = n
    factor = float(tokens + distinct + 1)
    weight = mixture_weights(histogram, factor)

    def gain(packed: bytes) -> float:
        """What a text's mixed estimates add to its unigram ones, as a log10."""
        n = len(packed) // 5
        share = weight[np.frombuffer(packed, np.uint8, n)]
        return float(np.log10(share * factor * _numbers(packed[n:], np.float32) + 1 - share).sum())

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base = batch.column("log_counts").to_numpy() - batch.column("n_tokens").to_numpy() * np.log10(factor)
            more = [gain(c) for c in batch.column("codes").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in ("doc_id", "training", "n_tokens", "n_known")],
                 pa.array(np.full(len(base), tokens)), pa.array(base), pa.array(base + np.asarray(more, float))],
                names=["doc_id", "training", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return records.where("distinct is null").select("doc_id", "training", "n_tokens", "n_known", "log_counts", "codes").mapInArrow(
        add_up, "doc_id long, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
