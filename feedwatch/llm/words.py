"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

Python strings cost tens of nanoseconds a word and a hash seed that differs
between machines. The functions here find and hash the words of a whole Arrow
batch with a few vector operations; equal words have equal 64-bit hashes on
every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed in one step, so that temporary arrays stay within the CPU's caches.
BLOCK = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


class Alphabet:
    """Which bytes separate words, and how the others are folded before hashing."""

    def __init__(self, separators: bytes, lower: bool) -> None:
        self.is_separator = np.zeros(256, bool)
        self.is_separator[list(separators)] = True
        self.fold = bytes(c + 32 if lower and 65 <= c <= 90 else c for c in range(256))
        codes = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 63, 256, dtype=np.uint64)
        self.codes = codes[np.frombuffer(self.fold, np.uint8)]


#: ASCII white space separates words; upper and lower case differ.
EXACT = Alphabet(b" \t\n\x0b\x0c\r", lower=False)
#: ASCII white space separates words; A-Z count as a-z.
FOLDED = Alphabet(b" \t\n\x0b\x0c\r", lower=True)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_up, _down = _powers(_BASE, BLOCK), _powers(pow(_BASE, -1, 1 << 64), BLOCK)


def _hash_spans(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """A polynomial hash of each span of bytes, from one running sum over a block."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        first = int(starts[at])
        to = max(at + 1, int(np.searchsorted(ends, first + BLOCK, "right")))
        length = int(ends[to - 1]) - first
        up, down = (_up, _down) if length <= BLOCK else (_powers(_BASE, length), _powers(pow(_BASE, -1, 1 << 64), length))
        total = np.zeros(length + 1, np.uint64)
        np.cumsum(codes[raw[first:first + length]] * up[:length], out=total[1:])
        s, e = starts[at:to] - first, ends[at:to] - first
        out[at:to] = (total[e] - total[s]) * down[s]
        at = to
    return mixed(out)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes laid end to end, and the n + 1 offsets between them; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(raw: np.ndarray, offsets: np.ndarray, alphabet: Alphabet) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the n + 1 word offsets between texts."""
    if not len(raw):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = ~alphabet.is_separator[raw]
    begins, closes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(raw))]
    begins[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


def hashed_words(texts: pa.Array, alphabet: Alphabet) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of every word, and the n + 1 word offsets between texts."""
    raw, offsets = text_bytes(texts)
    starts, ends, bounds = word_spans(raw, offsets, alphabet)
    return _hash_spans(raw, starts, ends, alphabet.codes), bounds


def shingles(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words, and the offsets between texts.

    A text with fewer words, but not none, has one run: all of them.
    """
    counts = np.diff(bounds)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(runs)])
    start = np.repeat(bounds[:-1] - out_bounds[:-1], runs) + np.arange(out_bounds[-1])
    length = np.repeat(np.minimum(counts, size), runs)
    out = np.zeros(len(start), np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    for k in range(size):
        term = padded[start + k]
        if k:
            term = np.where(length > k, term, np.uint64(0))
        out = out * np.uint64(_BASE) + term
    return mixed(out + length.astype(np.uint64)), out_bounds


def parts(batch: pa.RecordBatch, column: str = "text", most: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of about ``most`` bytes of text; a longer text is a slice of its own."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), np.int64)
    total, at = np.concatenate([[0], np.cumsum(sizes)]), 0
    while at < len(sizes):
        to = max(at + 1, int(np.searchsorted(total, total[at] + most, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def rolling_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive words, whichever texts they belong to."""
    n = len(words)
    if n < length:
        return np.zeros(0, np.uint64)
    up, down = (_up, _down) if n <= BLOCK else (_powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n))
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(words * up[:n], out=total[1:])
    return mixed((total[length:] - total[:-length]) * down[:n - length + 1])
