"""Token ids in ORC files, in ascending order of document id.

ORC stores integers run-length encoded in stripes that tasks read in parallel.
Each stripe keeps the smallest and largest document id of every run of rows,
and a Bloom filter over the ids, so looking up a few documents skips nearly all
data.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedwatch.llm.tokens import encoder
from feedwatch.llm.words import parts

SCHEMA = "part int, doc_id long, part_start long, n_tokens int, ids array<int>"
ORC_OPTIONS = {
    "compression": "zstd",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(64 << 20),
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end: int) -> None:
    """Write every document's token ids, ``end`` last, to ORC files in ``path``.

    Documents are dealt by ranges of ``doc_id`` and sorted within each, so the
    files' numbers follow the ids. A null or empty text is ``end`` alone; a
    document without an id comes first. Ids are stored as 32-bit integers.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for batch in batches:
            for part in parts(batch):
                ids, offsets = encoder(tokenizer).encode(part.column("text"), end)
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.view(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("part"), part.column("doc_id"), pa.array(offsets[:-1] + seen),
                     pa.array(np.diff(offsets), pa.int32()), lists],
                    names=["part", "doc_id", "part_start", "n_tokens", "ids"])
                seen += int(offsets[-1])

    (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
     .withColumn("part", F.spark_partition_id())
     .mapInArrow(encode, SCHEMA)
     .write.options(**ORC_OPTIONS).orc(path))


def read_token_files(spark: SparkSession, path: str, doc_ids: Iterable[int] | None = None) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids from the files.

    With ``doc_ids``, only stripes that may hold one of them are read.
    """
    files = spark.read.schema(SCHEMA).orc(path)
    sizes = files.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select("part", F.coalesce(F.sum("part_tokens").over(before), F.lit(0)).alias("first"))
    wanted = files if doc_ids is None else files.where(F.col("doc_id").isin(list(doc_ids)))
    # One row for each file, however many documents there are.
    return (wanted.join(F.broadcast(first), "part")
            .select("doc_id", (F.col("first") + F.col("part_start")).alias("start"),
                    F.col("n_tokens").cast("long").alias("n_tokens"), "ids"))


def token_checksums(tokens: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and the CRC-32 of the ids as little-endian 32-bit integers."""

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            offsets = (ids.offsets.to_numpy() - ids.offsets[0].as_py()).tolist() if len(ids) else [0]
            raw = memoryview(ids.flatten().to_numpy().astype("<i4", copy=False)).cast("B")
            crc = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("doc_id", "start", "n_tokens")] + [pa.array(crc, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(checked, "doc_id long, start long, n_tokens long, ids_crc32 long")
