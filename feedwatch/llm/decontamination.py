"""Find passages of benchmark items in documents, with one Aho-Corasick automaton.

Items and documents are normalised in the same way: A-Z become a-z, every other
ASCII character that is not a digit separates words, and words are joined by one
space. Every run of ``window`` words of an item is a pattern; an item with fewer
words is one pattern. The automaton finds all patterns in a single pass over a
text, however many there are. Matches are mapped back to the original text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedwatch.llm.words import parts

#: Maps bytes of UTF-8 text to themselves, to lower case, or to a space.
_NORMAL = bytes(c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))

_SCHEMA = "n_words long, hits array<int>, spans array<struct<start:int,end:int>>, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_NORMAL).split()


def _patterns(items: list[tuple[str | None, str | None]], window: int) -> dict[str, set[str | None]]:
    """Each window's text, between spaces, with the ids of the items that hold it."""
    out: dict[str, set[str | None]] = {}
    for item, text in items:
        words = words_of(text)
        for at in range(max(1, len(words) - window + 1) if words else 0):
            key = (b" " + b" ".join(words[at:at + window]) + b" ").decode("latin-1")
            out.setdefault(key, set()).add(item)
    return out


def _automaton(patterns: dict[str, set[str | None]]):
    import ahocorasick

    found = ahocorasick.Automaton()
    for key, items in patterns.items():
        found.add_word(key, (key.count(" ") - 1, tuple(items)))
    found.make_automaton()
    return found


def _spans(text: str, runs: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Character offsets in the original text of runs of words (first, past the last)."""
    raw = text.encode("utf-8", "surrogatepass")
    plain = np.frombuffer(raw.translate(_NORMAL), np.uint8) != 32
    starts = np.flatnonzero(plain & ~np.concatenate([[False], plain[:-1]]))
    ends = np.flatnonzero(plain & ~np.concatenate([plain[1:], [False]])) + 1
    chars = np.concatenate([[0], np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)])  # not continuation bytes
    return [{"start": int(chars[starts[a]]), "end": int(chars[ends[b - 1]])} for a, b in runs]


def _scan(text: str | None, automaton) -> tuple[int, list[int], list[dict[str, int]], list[str]]:
    words = words_of(text)
    if not words or not len(automaton):
        return len(words), [], [], []
    joined = b" " + b" ".join(words) + b" "
    found = list(automaton.iter(joined.decode("latin-1")))
    if not found:
        return len(words), [], [], []
    # The word that ends before the space at a match's end.
    last = np.searchsorted(np.flatnonzero(np.frombuffer(joined, np.uint8) == 32), [end for end, _ in found])
    edge = np.zeros(len(words) + 1, np.int64)
    items: set[str] = set()
    for to, (_, (length, ids)) in zip(last.tolist(), found):
        edge[to - length] += 1
        edge[to] -= 1
        items.update(str(i) for i in ids if i is not None)
    hit = np.cumsum(edge[:-1]) > 0
    hits = np.flatnonzero(hit).tolist()
    return len(words), hits, _spans(text or "", _runs(hits)), sorted(items)


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10,
                       automaton_chars: int = 16_000_000) -> DataFrame:
    """``documents`` with what each text shares with the benchmark.

    Adds ``n_words``, ``n_hit`` (words inside any matched window), ``spans``
    (merged character ranges in the original text), ``items`` (ids of the items
    found, as sorted text) and ``contaminated`` (n_hit > 0). Columns of
    ``documents`` with these names, or named hits, are replaced.

    The benchmark goes to every task as an automaton while its windows take up
    to ``automaton_chars`` characters. A larger benchmark is dealt over several
    automata of at most about that size, each one passing over the documents;
    their matches are then put together for each distinct text.

    A null text has no words. Items without words match nothing; items without
    an id count as hits but are not listed. Repeated items are listed once.
    """
    kept = documents.drop("n_words", "n_hit", "spans", "items", "contaminated", "hits")
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    # Each word starts at most one window, and a window repeats its words' characters.
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0] * window
    blocks = max(1, -(-chars // automaton_chars))
    found = _scanned(kept, items, window) if blocks == 1 else _scanned_in_blocks(kept, items, window, blocks)
    return found.withColumn("n_hit", F.size("hits").cast("long")).select(
        *kept.columns, "n_words", "n_hit", "spans", "items", (F.col("n_hit") > 0).alias("contaminated"))


def _scanned_in_blocks(documents: DataFrame, items: DataFrame, window: int, blocks: int) -> DataFrame:
    """The same as one scan with all items, but with one automaton for each block of them."""
    digest = F.sha2(F.col("text").cast("string").cast("binary"), 256)
    texts = documents.select("text", digest.alias("digest"))
    scans = [_scanned(texts, items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block), window)
             .where(F.size("hits") > 0).groupBy("digest").agg(F.first("hits").alias("hits"), F.first("items").alias("items"))
             for block in range(blocks)]  # equal texts have equal matches
    merged = reduce(DataFrame.unionByName, scans).groupBy("digest").agg(
        *[F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(f"found_{c}") for c in ("hits", "items")])

    def completed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("text", "found_hits", "found_items")]
            rows = [(len(words_of(text)), hits or [], _spans(text, _runs(hits)) if hits else [], ids or []) for text, hits, ids in zip(*columns)]
            yield _with_results(batch.select(range(batch.num_columns - 2)), rows)

    # The columns go through under numbers, so that none can clash with those of the join.
    names = [c if c == "text" else f"column_{i}" for i, c in enumerate(documents.columns)]
    plain = documents.toDF(*names)
    joined = (plain.withColumn("digest", digest).join(merged, "digest", "left").select(*names, "found_hits", "found_items"))
    found = joined.mapInArrow(completed, _with_result_fields(plain.schema))
    return found.toDF(*documents.columns, *found.columns[len(names):])


def _runs(hits: list[int]) -> list[tuple[int, int]]:
    """Runs of consecutive numbers in an ascending list: first, and past the last."""
    breaks = [0, *(i for i in range(1, len(hits)) if hits[i] != hits[i - 1] + 1), len(hits)]
    return [(hits[a], hits[b - 1] + 1) for a, b in zip(breaks, breaks[1:])]


def _with_result_fields(schema: StructType) -> StructType:
    return StructType([*schema.fields, *StructType.fromDDL(_SCHEMA).fields])


def _with_results(batch: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
    added = pa.schema([("n_words", pa.int64()), ("hits", pa.list_(pa.int32())),
                       ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                       ("items", pa.list_(pa.string()))])
    return pa.RecordBatch.from_arrays([*batch.columns, *[pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [()] * len(added), added)]],
                                      names=[*batch.schema.names, *added.names])


def _scanned(documents: DataFrame, items: DataFrame, window: int) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(_patterns([(r[0], r[1]) for r in items.collect()], window))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(shared.value)
        for batch in batches:
            for part in parts(batch):
                yield _with_results(part, [_scan(t, automaton) for t in part.column("text").to_pylist()])

    return documents.mapInArrow(scan, _with_result_fields(documents.schema))
