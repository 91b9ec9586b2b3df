"""Pack token sequences into as few fixed-length training sequences as possible.

Documents are cut only if they are longer than a sequence. The pieces are dealt
over many cells, each packed by best-fit decreasing in one task. A lower bound
from dual feasible functions certifies a cell whose number of sequences cannot
be improved. Cells with a gap hand in the pieces of their unfilled sequences;
these are dealt anew, so that documents of different cells meet, and packed
again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwatch.llm.tokens import encoder
from feedwatch.llm.words import parts
from feedwatch.session import new_work_dir

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED = f"{PIECES}, sequence_id long, offset long, open boolean"


def token_pieces(documents: DataFrame, tokenizer: str, end: int, capacity: int) -> DataFrame:
    """Each document's token pieces: doc_id, piece, start, length, ids_crc32.

    A document is its text's ids and ``end``; a null or empty text is ``end``
    alone. If it is longer than ``capacity``, every piece but the first is
    full. Rows are treated one by one, so repeated rows give repeated pieces.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch):
                ids, offsets = encoder(tokenizer).encode(part.column("text"), end)
                total = np.diff(offsets)
                count = -(-total // capacity)
                row = np.repeat(np.arange(len(total)), count)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                first = total - (count - 1) * capacity
                start = np.where(piece == 0, 0, first[row] + (piece - 1) * capacity)
                length = np.where(piece == 0, first[row], capacity)
                at = offsets[:-1][row] + start
                raw = memoryview(ids.astype("<u4", copy=False)).cast("B")
                crc = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(at.tolist(), (at + length).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start),
                     pa.array(length), pa.array(crc, pa.int64())],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bin and offset of every item, and how full each bin is."""
    order = np.argsort(-lengths, kind="stable")
    bins, offsets, fill = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a bin has exactly r places left
    for i, length in zip(order.tolist(), lengths[order].tolist()):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            bin_ = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, bin_ = capacity, len(fill)
            fill.append(0)
        bins[i], offsets[i] = bin_, fill[bin_]
        fill[bin_] += length
        if room > length:
            by_room[room - length].append(bin_)
            rooms |= 1 << (room - length)
    return bins, offsets, np.asarray(fill, np.int64)


def least_bins(lengths: np.ndarray, capacity: int) -> int:
    """No packing uses fewer bins than this, by two families of dual feasible functions.

    One counts items over capacity - e as full and drops those under e; the
    other rounds sizes to k-ths of the capacity. Each keeps every set of items
    that fits into a bin within a bin, so the sum of the changed sizes bounds
    the number of bins.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    items, mass = np.cumsum(count), np.cumsum(count * sizes)
    e = np.arange(capacity // 2 + 1)
    below = np.where(e > 0, mass[np.maximum(e - 1, 0)], 0)
    filled = (items[-1] - items[capacity - e]) * capacity + mass[capacity - e] - below
    best = int((-(-filled // capacity)).max())
    for k in range(1, 33):
        scaled = sizes * (k + 1)
        rounded = np.where(scaled % capacity == 0, sizes * k, scaled // capacity * capacity)  # in units of 1 / (k * capacity)
        best = max(best, int(-(-int((rounded * count).sum()) // (k * capacity))))
    return best


def _packed(pieces: DataFrame, cells: int, round_: int, capacity: int) -> DataFrame:
    def pack(table: pa.Table) -> pa.Table:
        cell = table.column("cell")[0].as_py()
        # Sorted, so that a task that runs again after a loss gives the same sequences.
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        lengths = table.column("length").to_numpy()
        bins, offsets, fill = best_fit_decreasing(lengths, capacity)
        gap = len(fill) > least_bins(lengths, capacity)
        ids = bins + ((round_ << 56) | (cell << 32))
        table = table.drop(["cell"]).append_column("sequence_id", pa.array(ids)).append_column("offset", pa.array(offsets))
        return table.append_column("open", pa.array((fill[bins] < capacity) & gap))

    dealt = F.pmod(F.xxhash64("doc_id", "piece", F.lit(round_)), F.lit(cells))
    return pieces.withColumn("cell", dealt).groupBy("cell").applyInArrow(pack, PACKED)


def pack_sequences(pieces: DataFrame, capacity: int, cell_pieces: int = 20_000, rounds: int = 3) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each one lies, without gaps from 0 on.

    ``pieces`` has the columns of :func:`token_pieces`, with lengths of 1 to
    ``capacity``. Each cell holds about ``cell_pieces`` of them, whatever their
    number. An empty table gives an empty result.
    """
    spark, settled, waiting = pieces.sparkSession, [], pieces
    count = pieces.count()
    for round_ in range(rounds):
        path = new_work_dir(spark, "packed-sequences")
        _packed(waiting, max(1, round(count / cell_pieces)), round_, capacity).write.parquet(path)
        done = spark.read.schema(PACKED).parquet(path)
        left = done.where("open").count() if round_ < rounds - 1 and count > cell_pieces else 0
        if not left:
            settled.append(done)
            break
        settled.append(done.where("not open"))
        waiting, count = done.where("open").select("doc_id", "piece", "start", "length", "ids_crc32"), left
    return reduce(DataFrame.unionByName, settled).drop("open")


def pack_documents(documents: DataFrame, tokenizer: str, end: int, capacity: int = 2048) -> DataFrame:
    """Tokenize and pack whole documents; see :func:`token_pieces` and :func:`pack_sequences`."""
    path = new_work_dir(documents.sparkSession, "token-pieces")
    token_pieces(documents, tokenizer, end, capacity).write.parquet(path)
    return pack_sequences(documents.sparkSession.read.schema(PIECES).parquet(path), capacity)
