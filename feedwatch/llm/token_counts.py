"""Count the tokens of texts without making any token ids.

A byte-level BPE tokenizer cuts a text into words and merges adjacent symbols
of each word, the pair of lowest rank first. Every merge turns two symbols into
one, so a word has as many tokens as it has bytes, less the merges done. The
pairs that can merge wait in a heap, and the symbols form a linked list, so a
word of n bytes takes n log n steps, however long it is.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwatch.llm.words import parts

#: Pieces of text, and words, remembered by one worker (about 150 bytes each) before it starts afresh.
MOST_REMEMBERED = 1_000_000
#: Longer ones are counted each time they occur.
LONGEST_REMEMBERED = 100


def count_symbols(word: str, ranks: dict[tuple[str, str], int]) -> int:
    """How many symbols are left of ``word`` once no adjacent pair has a rank."""
    symbols: list[str | None] = list(word)
    n = len(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(ranks[pair], at) for at, pair in enumerate(zip(word, word[1:])) if pair in ranks]
    heapify(heap)
    merges = 0
    while heap:
        rank, at = heappop(heap)
        right = after[at]
        # An entry is out of date once either of its symbols has merged with another.
        if symbols[at] is None or right == n or ranks.get((symbols[at], symbols[right])) != rank:
            continue
        symbols[at] += symbols[right]
        symbols[right] = None
        after[at] = following = after[right]
        merges += 1
        if following < n:
            before[following] = at
            if (next_rank := ranks.get((symbols[at], symbols[following]))) is not None:
                heappush(heap, (next_rank, at))
        if (left := before[at]) >= 0 and (next_rank := ranks.get((symbols[left], symbols[at]))) is not None:
            heappush(heap, (next_rank, left))
    return n - merges


class _Remembered(dict):
    """The results of a function of a string, kept for short strings."""

    def __init__(self, of: Callable[[str], int]) -> None:
        self._of = of

    def __missing__(self, key: str) -> int:
        result = self._of(key)
        if len(key) <= LONGEST_REMEMBERED:
            if len(self) >= MOST_REMEMBERED:
                self.clear()
            self[key] = result
        return result


class TokenCounter:
    """Counts the tokens that the byte-level BPE tokenizer in one file gives.

    Words take at most the white space before them along, so a text is counted
    in pieces that begin at a space after another character.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            stated = json.load(file)
        model, added = stated["model"], stated["added_tokens"]
        if (stated["pre_tokenizer"] or {}).get("type") != "ByteLevel" or stated["pre_tokenizer"]["add_prefix_space"] \
                or stated["normalizer"] or model["type"] != "BPE" or model.get("ignore_merges") \
                or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError(f"{path} does not hold a plain byte-level BPE tokenizer")
        pairs = (tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"])
        ranks = {pair: rank for rank, pair in enumerate(pairs)}
        words_of = Tokenizer.from_file(path).pre_tokenizer.pre_tokenize_str
        words = _Remembered(lambda word: count_symbols(word, ranks))
        self._pieces = _Remembered(lambda piece: sum([words[word] for word, _ in words_of(piece)]))
        self._added = re.compile("|".join(re.escape(t["content"]) for t in added)) if added else None
        self._space = re.compile(r"(?<=\S) ")

    def count(self, text: str | None) -> int:
        """The number of tokens; each string of an added token, such as an end mark, is one."""
        if not text:
            return 0
        plain = self._added.split(text) if self._added else [text]
        total, pieces = len(plain) - 1, self._pieces
        for part in filter(None, plain):
            first, *others = self._space.split(part)
            total += pieces[first] + sum([pieces[" " + piece] for piece in others])
        return total


@lru_cache(maxsize=2)
def _counter(path: str) -> TokenCounter:
    """The worker's counter for a tokenizer file, kept between tasks."""
    return TokenCounter(path)


def count_tokens(documents: DataFrame, tokenizer: str, limit: int) -> DataFrame:
    """doc_id, n_bytes (of UTF-8 text), n_tokens and over_limit (more than ``limit`` tokens), one row for each document.

    ``tokenizer`` is the path of a byte-level BPE file of the tokenizers
    library; begin and end tokens are not counted. A null or empty text has
    none. Ids may be missing or repeat, and other columns are not looked at.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(tokenizer).count
        for batch in batches:
            for part in parts(batch):
                tokens = pa.array([count(text) for text in part.column("text").to_pylist()], pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("n_bytes"), tokens],
                                                 names=["doc_id", "n_bytes", "n_tokens"])

    text = F.col("text").cast("string")
    rows = documents.select("doc_id", F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), text.alias("text"))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    return (rows.mapInArrow(counted, f"doc_id {id_type}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
