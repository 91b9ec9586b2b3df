"""Near-duplicate documents by circulant MinHash and exact Jaccard verification.

A document is its set of word shingles. One permutation scatters the shingles
over a ring of 2^32 places; a second one, shifted around the ring by one place
for every coordinate, gives all coordinates of the MinHash signature. Bands of
coordinates bring likely pairs together, and the full sets decide.

* Documents with equal sets are settled by a fingerprint of the set; from there
  on one of them stands for all, so copies cost nothing however many there are.
* Documents that share a band form a candidate class. Every two members of a
  class are compared on their full sets, within one task for a small class, in
  blocks for a large one. A task returns one row for each linked document, not
  the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwatch.llm.words import FOLDED, hashed_words, mixed, parts, shingles
from feedwatch.operators.components import connected_components
from feedwatch.session import new_work_dir

SIGNATURES = "doc_id long, n_shingles long, set_high long, set_low long, bands array<long>"
_COLUMNS = 4096  # shingles compared in one matrix product


def _sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of up to 4096 texts, as 52-bit numbers sorted within each text, and their offsets."""
    words, bounds = hashed_words(texts, FOLDED)
    found, bounds = shingles(words, bounds, size)
    text = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    keys = np.sort((text << np.uint64(52)) | (found >> np.uint64(12)))
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    bounds = np.searchsorted(keys, np.arange(len(bounds), dtype=np.uint64) << np.uint64(52)) if len(bounds) <= 4096 else \
        np.append(np.searchsorted(keys, np.arange(4096, dtype=np.uint64) << np.uint64(52)), len(keys))
    return keys & np.uint64((1 << 52) - 1), bounds


def _scatter(x: np.ndarray) -> np.ndarray:
    """A permutation of the ring of 32-bit numbers."""
    x = x ^ (x >> np.uint32(16))
    x *= np.uint32(0x85EBCA6B)
    x ^= x >> np.uint32(13)
    x *= np.uint32(0xC2B2AE35)
    x ^= x >> np.uint32(16)
    return x


def band_hashes(keys: np.ndarray, bounds: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash for each band of each (non-empty) set; sets with equal coordinates in a band agree on it."""
    place = (mixed(keys) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(bounds) - 1, bands), np.uint64)
    for band in range(bands):
        combined = np.full(len(bounds) - 1, band + 1, np.uint64)
        for k in range(band * rows, (band + 1) * rows):
            combined = mixed(combined + np.minimum.reduceat(_scatter(place + np.uint32(k)), bounds[:-1]))
        out[:, band] = combined
    return out


def signatures(documents: DataFrame, size: int = 5, bands: int = 20, rows: int = 5) -> DataFrame:
    """doc_id, n_shingles, a 128-bit fingerprint of the shingle set, and the band hashes (none for an empty set)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (p.slice(at, 4096) for p in parts(batch) for at in range(0, len(p), 4096)):
                keys, bounds = _sets(part.column("text"), size)
                count = np.diff(bounds)
                full = np.flatnonzero(count)
                prints, hashes = np.zeros((2, len(count)), np.uint64), np.zeros((0, bands), np.uint64)
                if len(full):
                    starts = np.append(bounds[full], len(keys))
                    for row, salt in enumerate((1, 2)):
                        prints[row, full] = np.add.reduceat(mixed(keys * np.uint64(2) + np.uint64(salt << 54)), starts[:-1])
                    hashes = band_hashes(keys, starts, bands, rows)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum((count > 0) * bands)]), pa.int32()), pa.array(hashes.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(count), *[pa.array(p.view(np.int64)) for p in prints], lists],
                    names=["doc_id", "n_shingles", "set_high", "set_low", "bands"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(sign, SIGNATURES)


def _overlaps(keys: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many shingles each two sets share."""
    n = len(bounds) - 1
    owner = np.repeat(np.arange(n), np.diff(bounds))
    _, column, count = np.unique(keys, return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], column[shared]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], np.unique(column[order], return_inverse=True)[1]
    out = np.zeros((n, n), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        a, b = np.searchsorted(column, [first, first + _COLUMNS])
        member = np.zeros((n, int(column[b - 1]) - first + 1), np.float32)
        member[owner[a:b], column[a:b] - first] = 1
        out += member @ member.T
    return out


def _linked(texts: pa.Array, size: int, percent: int) -> np.ndarray:
    found = [_sets(texts.slice(at, 4096), size) for at in range(0, len(texts), 4096)]
    keys = np.concatenate([k for k, _ in found])
    sizes = np.concatenate([np.diff(b) for _, b in found])
    both = _overlaps(keys, np.concatenate([[0], np.cumsum(sizes)]))
    union = sizes[:, None] + sizes[None, :] - both
    return 100 * both.astype(np.float64) >= percent * union


def _verified(members: DataFrame, documents: DataFrame, size: int, percent: int, most: int, most_shingles: int) -> DataFrame:
    """Edges that join exactly the members of each candidate class that are linked on full sets.

    ``members``: doc_id, class, n_shingles. A class of up to ``most`` documents
    and ``most_shingles`` shingles is one task; of a larger one, every two of
    its blocks meet in a task.
    """
    blocks = (members.groupBy("class").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("s"))
              .select("class", F.greatest(F.ceil(F.col("n") / most), F.ceil(F.col("s") / most_shingles)).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    dealt = (members.join(blocks, "class").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("doc_id", "class", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def compare(table: pa.Table) -> pa.Table:
        from feedwatch.llm.components import roots

        table = table.sort_by("doc_id")
        ids = table.column("doc_id").to_numpy()
        root = roots(_linked(table.column("text").combine_chunks(), size, percent))
        moved = root != np.arange(len(root))
        return pa.table({"a": ids[root[moved]], "b": ids[moved]})

    return texts.join(dealt, "doc_id").groupBy("class", "i", "j").applyInArrow(compare, "a long, b long")


def near_duplicate_classes(documents: DataFrame, percent: int = 80, size: int = 5, bands: int = 20, rows: int = 5,
                           most: int = 1000, most_shingles: int = 1_000_000) -> DataFrame:
    """doc_id, n_shingles, component_id (smallest linked doc_id, over any number of links) and kept.

    Two documents are linked if the shingles they share are at least
    ``percent`` per cent of all their shingles. With the default bands, a pair
    at 85 % shares none with a probability under 1 in 100,000 (at 80 %: 1 in
    2,000). Texts with fewer than ``size`` words have one shingle; null texts
    and texts without words have none and are linked with nothing. ``doc_id``
    is taken as unique.
    """
    spark = documents.sparkSession
    paths = [new_work_dir(spark, f"near-duplicates-{step}") for step in ("signatures", "sets", "bands")]
    signatures(documents, size, bands, rows).write.parquet(paths[0])
    signed = spark.read.schema(SIGNATURES).parquet(paths[0])
    key = ["set_high", "set_low", "n_shingles"]
    (signed.where("n_shingles > 0").groupBy(*key)
     .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.min("bands").alias("bands")).write.parquet(paths[1]))
    sets = spark.read.parquet(paths[1])
    in_bands = sets.select("first_id", F.explode("bands").alias("band"))
    in_bands.groupBy("band").agg(F.min("first_id").alias("a"), F.count("*").alias("n")).where("n > 1").write.parquet(paths[2])
    candidates = connected_components(
        in_bands.join(spark.read.parquet(paths[2]), "band").where("a != first_id").select("a", "first_id"))
    members = sets.join(candidates, F.col("first_id") == F.col("node")).select(
        F.col("first_id").alias("doc_id"), F.col("component").alias("class"), "n_shingles")
    linked = connected_components(_verified(members, documents, size, percent, most, most_shingles))
    copies = sets.where("copies > 1").select(*key, "first_id")
    component = F.coalesce("component", "first_id", "doc_id")
    return (signed.select("doc_id", *key).join(copies, key, "left")
            .withColumn("node", F.coalesce("first_id", "doc_id")).join(linked, "node", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")))
