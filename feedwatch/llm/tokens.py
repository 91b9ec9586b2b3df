"""Exact token ids at many times a tokenizer's own speed, by remembering words.

Most words of a corpus repeat, but a tokenizer splits and merges each of them
anew. Both supported kinds of tokenizer (byte-level BPE, whose words take one
space before them along, and word BPE, which drops white space) cut texts before
white space, and between letters, digits and punctuation. So a text's ids are the
ids of the pieces between such places, laid end to end, and a worker encodes a
piece once, as long as it remembers it. Texts that hold the string of an added token,
such as an end mark, are encoded whole, since the tokenizer cuts these strings out first.

Most new pieces are words of letters only. The tokenizer's model merges these
directly, which spares them the normalising and splitting that cost a tokenizer
more time than the merges.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedwatch.llm.words import text_bytes

#: Pieces remembered by one worker (about 200 bytes each) before it forgets the half that it met least often.
MOST_PIECES = 600_000
#: Strings given to the tokenizer at once; its results take some 100 bytes for each token until they are copied.
_AT_ONCE = 256
#: Kinds of characters. Texts are cut where one of the last three kinds meets another.
_SPACE, _OTHER, _LETTER, _DIGIT, _PUNCTUATION = range(5)


class _Index(dict):
    """Numbers the pieces it is asked for, and lists the new ones.

    A piece is kept without the space before it; one without a space begins with a zero character.
    """

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        self.new.append(key)
        return number


class PieceEncoder:
    """Encodes texts exactly as the tokenizer in one file does, without adding special tokens."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._special = ["\0", *[token.content for token in self._tokenizer.get_added_tokens_decoder().values()]]
        self._spelling = self._spelled_letters()
        self._word = re.compile(f"\0?[{''.join(map(chr, self._spelling))}]+")
        self._spelling[ord(" ")] = self._spelled(" a")[:-1]
        self._first_kind, self._last_kind = self._kinds()
        self._index = _Index()
        self._ids = np.zeros(1 << 20, np.uint32)
        self._start, self._length, self._met = np.zeros(1 << 16, np.int32), np.zeros(1 << 16, np.int32), np.zeros(1 << 16, np.int32)
        self._used = 0

    def _spelled(self, text: str) -> str | None:
        """What the tokenizer's model is given for a text, if that is one word."""
        normalizer, splitter = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer
        words = splitter.pre_tokenize_str(normalizer.normalize_str(text) if normalizer else text)
        return words[0][0] if len(words) == 1 else None

    def _spelled_letters(self) -> dict[int, str]:
        """How the model is given each Latin, Greek and Cyrillic letter within a word.

        None of these letters changes with its neighbours when it is normalised. Letters that
        become more than letters, such as a capital I with a dot, are left out.
        """
        spelled = {c: self._spelled("a" + chr(c)) for c in range(0x530) if chr(c).isalpha()}
        return {c: word[1:] for c, word in spelled.items() if word}

    def _kinds(self) -> tuple[np.ndarray, np.ndarray]:
        """The kind of the character that two bytes begin with, and of the one that they end with."""
        first, last = np.full((256, 256), _OTHER, np.uint8), np.full((256, 256), _OTHER, np.uint8)
        for c in range(0x3001):  # no white space comes after this
            char = chr(c)
            kind = (_SPACE if char.isspace() else _LETTER if c in self._spelling else _OTHER if c > 126 or c < 32 or char == "'"
                    else _DIGIT if char.isdigit() else _PUNCTUATION)
            raw = char.encode()
            if len(raw) == 1:
                first[raw[0]], last[:, raw[0]] = kind, kind
            elif len(raw) == 2:
                first[raw[0], raw[1]] = last[raw[0], raw[1]] = kind
            elif kind == _SPACE:  # other characters may end alike, and count as white space too
                last[raw[1], raw[2]] = kind
        return first.ravel(), last.ravel()

    def _cuts(self, raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where pieces start: places at which every supported tokenizer cuts the texts, whatever surrounds them."""
        padded = np.concatenate([np.zeros(2, np.uint8), raw, np.zeros(1, np.uint8)])
        pairs = padded[:-1].astype(np.uint16) << 8 | padded[1:]
        first, last = self._first_kind[pairs[2:]], self._last_kind[pairs[:-2]]  # of the characters after and before each place
        line = raw == 10
        cut = (first != last) & (first >= _LETTER) & (last >= _LETTER) | ((raw == 32) | line) & (last != _SPACE)
        # A line break between two words is a piece, but further white space would stay with it.
        cut[1:] |= line[:-1] & (last[:-1] != _SPACE) & (first[1:] >= _LETTER)
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        return np.flatnonzero(cut)

    def _forget_rare(self) -> None:
        """Keep the half of the pieces that texts held most often, later counts weighing more."""
        met = self._met[:len(self._index)]
        kept = np.sort(np.argsort(-met, kind="stable")[:len(met) // 2])
        ids, ends = self._laid_out(kept)
        index, number = _Index(), dict(zip(kept.tolist(), range(len(kept))))
        index.update((piece, number[row]) for piece, row in self._index.items() if row in number)
        self._index = index
        self._ids[:len(ids)], self._used = ids, len(ids)
        self._start[:len(kept)], self._length[:len(kept)] = ends[:-1], np.diff(ends)
        met[:len(kept)], met[len(kept):] = met[kept] // 2, 0

    def _whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the texts, end to end, and how many each one has."""
        encode = getattr(self._tokenizer, "encode_batch_fast", self._tokenizer.encode_batch)
        ids, lengths = array("I"), []
        for at in range(0, len(texts), _AT_ONCE):
            for found in encode(texts[at:at + _AT_ONCE], add_special_tokens=False):
                ids.extend(found.ids)
                lengths.append(len(found))
        return np.frombuffer(ids, np.uint32) if ids else np.zeros(0, np.uint32), np.asarray(lengths, np.int64)

    def _merged(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for words of known letters, which may follow a space."""
        merge, ids, lengths = self._tokenizer.model.tokenize, array("I"), []
        for word in "\n".join(words).translate(self._spelling).split("\n"):
            found = merge(word)
            ids.extend([token.id for token in found])
            lengths.append(len(found))
        return np.frombuffer(ids, np.uint32), np.asarray(lengths, np.int64)

    def _learn(self) -> None:
        """Encode the pieces met for the first time."""
        index, is_word = self._index, self._word.fullmatch
        words, others = [], []
        for piece in index.new:
            (words if is_word(piece) else others).append(piece)
        index.new = []
        while len(index) > len(self._start):
            self._start, self._length, self._met = (np.concatenate([x, np.zeros_like(x)]) for x in (self._start, self._length, self._met))
        for pieces, encode in ((words, self._merged), (others, self._whole)):
            if not pieces:
                continue
            ids, lengths = encode([piece[1:] if piece[:1] == "\0" else " " + piece for piece in pieces])
            while self._used + len(ids) > len(self._ids):
                self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
            rows = [index[piece] for piece in pieces]
            self._ids[self._used:self._used + len(ids)] = ids
            self._start[rows], self._length[rows] = np.cumsum(lengths) - lengths + self._used, lengths
            self._used += len(ids)

    def _laid_out(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the pieces in these rows, end to end, and the offsets between them."""
        lengths = self._length[rows]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return self._ids[np.repeat(self._start[rows] - ends[:-1], lengths) + np.arange(ends[-1])], ends

    def encode(self, texts: pa.Array | list[str | None], end: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids laid end to end, and the n + 1 offsets between texts; null is an empty text.

        ``end`` is appended to every text's ids, if given.
        """
        if len(self._index) > MOST_PIECES:
            self._forget_rare()
        if isinstance(texts, list):
            texts = pa.array(texts, pa.string())
        raw, places = text_bytes(texts)
        cuts = self._cuts(raw, places)
        pieces = pa.LargeStringArray.from_buffers(len(cuts), pa.py_buffer(np.append(cuts, len(raw))), pa.py_buffer(raw)).dictionary_encode()
        # Python looks up a piece once, however often these texts hold it.
        distinct = [piece[1:] if piece[0] == " " else "\0" + piece for piece in pieces.dictionary.to_numpy(zero_copy_only=False)]
        at = np.fromiter(map(self._index.__getitem__, distinct), np.int64, len(distinct))
        self._learn()
        self._met[at] += np.bincount(pieces.indices, minlength=len(at)).astype(np.int32)
        ids, ends = self._laid_out(at[pieces.indices])
        offsets = ends[np.searchsorted(cuts, places)]
        special = np.zeros(len(texts), bool)
        for string in self._special:
            special |= pc.fill_null(pc.match_substring(texts, string), False).to_numpy(zero_copy_only=False)
        if special.any():
            found, lengths = self._whole(texts.filter(pa.array(special)).to_pylist())
            whole = dict(zip(np.flatnonzero(special).tolist(), np.split(found, np.cumsum(lengths)[:-1])))
            each = [whole[i] if i in whole else ids[offsets[i]:offsets[i + 1]] for i in range(len(texts))]
            ids, offsets = np.concatenate(each), np.concatenate([[0], np.cumsum([len(x) for x in each])])
        if end is not None:
            ids = np.insert(ids, offsets[1:], end)
            offsets = offsets + np.arange(len(offsets))
        return ids.astype(np.uint32, copy=False), offsets


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """The worker's encoder for a tokenizer file, kept between tasks."""
    return PieceEncoder(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer file's path; the folder defaults to the one in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
