"""Remove passages that an earlier document already has, by super-k-mer partitioning.

Every window of ``window`` words has a minimiser: the smallest hash of the short
word runs inside it. Equal windows have equal minimisers, and neighbouring
windows mostly share theirs. So a text falls into stretches of windows with one
minimiser (super-k-mers); each travels as one packed string to the bucket of its
minimiser, where all windows are sorted and every window's first document found.

* Only minimisers that occur in two documents can belong to a repeated window.
  They are found first from the minimisers alone, and only their stretches travel.
* A minimiser with more than ``common`` stretches would overload its bucket. Its
  windows travel as 128-bit digests instead, pre-aggregated where they arise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwatch.llm.words import EXACT, hashed_words, mixed, parts, rolling_hashes
from feedwatch.session import new_work_dir

STRETCHES = "minimiser long, doc_id long, start int, windows int"
CUTS = "doc_id long, start int, end int"
_SALT = np.uint64(0x5851F42D4C957F2D)


def _stretches(words: np.ndarray, bounds: np.ndarray, window: int, seed: int) -> tuple[np.ndarray, ...]:
    """Text, first window, number of windows and minimiser of each stretch."""
    codes = rolling_hashes(words, seed)
    span, have = window - seed + 1, 1
    while have < span:  # the minimum over 2, 4, 8 ... codes, then over ``span``
        step = min(have, span - have)
        if len(codes) <= step:
            return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
        codes = np.minimum(codes[:-step], codes[step:])
        have += step
    count = np.maximum(np.diff(bounds) - window + 1, 0)
    text = np.repeat(np.arange(len(count)), count)
    start = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    least = codes[bounds[:-1][text] + start]
    new = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (text[1:] != text[:-1])])[:len(text)])
    return text[new], start[new], np.diff(np.append(new, len(text))), least[new]


def _first_owners(first: np.ndarray, second: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each window, given by two hashes, the smallest owner among equal windows."""
    order = np.lexsort((owner, second, first))
    a, b = first[order], second[order]
    new = np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])[:len(a)]
    out = np.empty_like(owner)
    out[order] = owner[order][np.flatnonzero(new)][np.cumsum(new) - 1] if len(a) else owner
    return out


def _digests(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    return rolling_hashes(words, window), rolling_hashes(mixed(words ^ _SALT), window)


def _packed(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """One row for each stretch in a text's list, with its words as a packed string."""
    for batch in batches:
        for part in parts(batch):
            rows: list[tuple] = []
            for doc, text, stretches in zip(*[part.column(c).to_pylist() for c in ("doc_id", "text", "stretches")]):
                words = text.encode("utf-8", "surrogatepass").split()
                rows += [(s["minimiser"], doc, s["start"], b" ".join(words[s["start"]:s["start"] + s["windows"] + window - 1]))
                         for s in stretches]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int32(), pa.string()))],
                names=["minimiser", "doc_id", "start", "words"])


def _windows(table: pa.Table | pa.RecordBatch, window: int) -> tuple[np.ndarray, ...]:
    """Document, place and two hashes of every window in packed strings."""
    words, bounds = hashed_words(table.column("words"), EXACT)
    count = np.diff(bounds) - window + 1
    row = np.repeat(np.arange(len(count)), count)
    within = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    first, second = _digests(words, window)
    at = bounds[:-1][row] + within
    return table.column("doc_id").to_numpy()[row], table.column("start").to_numpy()[row] + within, first[at], second[at]


def _cuts(doc: np.ndarray, start: np.ndarray, window: int) -> dict[str, np.ndarray]:
    """Ranges of words covered by windows, given in the order of document and place."""
    new = np.concatenate([[True], (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1)])[:len(doc)]
    last = np.concatenate([new[1:], [True]])[:len(doc)]
    return {"doc_id": doc[new], "start": start[new].astype(np.int32), "end": (start[last] + window).astype(np.int32)}


def repeated_ranges(documents: DataFrame, window: int = 50, seed: int = 10, common: int = 20_000,
                    bucket_words: int = 2_000_000) -> DataFrame:
    """doc_id, start, end: ranges of words in windows that a document with a smaller doc_id has, too."""
    spark = documents.sparkSession
    paths = [new_work_dir(spark, f"repeated-passages-{step}") for step in ("stretches", "shared", "packed", "owners")]
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("text is not null")

    def stretch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch):
                text, start, count, least = _stretches(*hashed_words(part.column("text"), EXACT), window, seed)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(least.view(np.int64)), part.column("doc_id").take(pa.array(text)),
                     pa.array(start, pa.int32()), pa.array(count, pa.int32())],
                    names=["minimiser", "doc_id", "start", "windows"])

    texts.mapInArrow(stretch, STRETCHES).write.parquet(paths[0])
    stretches = spark.read.schema(STRETCHES).parquet(paths[0])
    (stretches.groupBy("minimiser").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.count("*").alias("n"))
     .where("a < b").select("minimiser", (F.col("n") > common).alias("is_common")).write.parquet(paths[1]))
    shared = spark.read.schema("minimiser long, is_common boolean").parquet(paths[1])
    listed = (stretches.join(shared.select("minimiser"), "minimiser").groupBy("doc_id")
              .agg(F.collect_list(F.struct("minimiser", "start", "windows")).alias("stretches")))
    (texts.join(listed, "doc_id").mapInArrow(lambda b: _packed(b, window), "minimiser long, doc_id long, start int, words string")
     .write.parquet(paths[2]))
    packed = spark.read.schema("minimiser long, doc_id long, start int, words string").parquet(paths[2])

    def sort_bucket(table: pa.Table) -> pa.Table:
        doc, start, first, second = _windows(table, window)
        again = _first_owners(first, second, doc) < doc
        order = np.lexsort((start[again], doc[again]))
        return pa.table(_cuts(doc[again][order], start[again][order], window))

    few = packed.join(shared.where("is_common"), "minimiser", "left_anti")
    total = stretches.join(shared, "minimiser").agg(F.sum(F.col("windows") + window)).first()[0] or 0
    cuts = (few.withColumn("bucket", F.pmod(F.xxhash64("minimiser"), F.lit(total // bucket_words + 1)))
            .groupBy("bucket").applyInArrow(sort_bucket, CUTS))
    if shared.where("is_common").isEmpty():
        return cuts

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "words"):
                doc, start, first, second = _windows(part, window)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc), pa.array(start, pa.int32()), pa.array(first.view(np.int64)), pa.array(second.view(np.int64))],
                    names=["doc_id", "start", "first", "second"])

    many = (packed.join(shared.where("is_common").select("minimiser"), "minimiser").select("doc_id", "start", "words")
            .mapInArrow(digest, "doc_id long, start int, first long, second long"))
    many.groupBy("first", "second").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("b")).where("owner < b").write.parquet(paths[3])
    again = many.join(spark.read.parquet(paths[3]), ["first", "second"]).where("owner < doc_id")
    return cuts.unionByName(again.select("doc_id", "start", (F.col("start") + window).alias("end")))


def remove_repeated_passages(documents: DataFrame, window: int = 50, **settings: int) -> DataFrame:
    """doc_id, text (kept words, joined by one space), n_words and n_removed.

    Removes every word in a window of ``window`` words that also starts in a
    document with a smaller ``doc_id``; windows are judged on the input. Words
    are separated by ASCII white space and compared unchanged. A null text has
    no words; a text shorter than a window is kept. ``doc_id`` is taken as
    unique; a passage repeated only within one document stays.
    """
    cuts = (repeated_ranges(documents, window, **settings).groupBy("doc_id")
            .agg(F.collect_set(F.struct("start", "end")).alias("cuts")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch):
                rows = []
                for text, ranges in zip(part.column("text").to_pylist(), part.column("cuts").to_pylist()):
                    words = (text or "").encode("utf-8", "surrogatepass").split()
                    keep = np.ones(len(words), bool)
                    for r in ranges or ():
                        keep[r["start"]:r["end"]] = False
                    kept = words if not ranges else [w for w, k in zip(words, keep) if k]
                    rows.append((b" ".join(kept), len(words), len(words) - len(kept)))
                text, n, removed = zip(*rows)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(text, pa.string()), pa.array(n), pa.array(removed)],
                                                 names=["doc_id", "text", "n_words", "n_removed"])

    return (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(cuts, "doc_id", "left")
            .mapInArrow(cut, "doc_id long, text string, n_words long, n_removed long"))
