import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from feedwatch.llm import tokens
from feedwatch.llm.packing import best_fit_decreasing, least_bins, pack_documents, pack_sequences, token_pieces
from feedwatch.llm.token_files import read_token_files, token_checksums, write_token_files
from feedwatch.llm.tokens import PieceEncoder, tokenizer_file

TEXTS = ["", None, " ", "a  b", "x \n y", "\n a", "a ", "tab\t b\x1c c\xa0 d", "<|endoftext|> hi <|endoftext|>", "a<|endoftext|>b  c", "<|startoftext|>. d ",
         "ΑΣ ΑΣ Σ", "é é é ́x", "it's  he'll 's", "  lead", "　 x y z", "\x00a \x00b", "a\r\n b \n\n c",
         "a\x01b c.\nD \x01 e, f. .", "x.\n\ny z\n\n", "a, b, a, A.\nB, C.\nB, é. é,", "5, 5. a5, 's, x's, 're. \n.",
         "The quick brown fox. " * 900]
FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def reference(file):
    tokenizer = Tokenizer.from_file(tokenizer_file(file))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("file", FILES)
def test_remembered_pieces_give_the_tokenizers_ids(file):
    encoder, ids_of = PieceEncoder(tokenizer_file(file)), reference(file)
    for _ in range(2):  # the second time, every piece is remembered
        ids, offsets = encoder.encode(TEXTS, end=3)
        assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [ids_of(t) + [3] for t in TEXTS]


@pytest.mark.parametrize("file", FILES)
def test_random_texts_give_the_tokenizers_ids(file):
    """Texts made up of letters, accents and marks that change when they are normalised, in random order."""
    rng, encoder, ids_of = random.Random(7), PieceEncoder(tokenizer_file(file)), reference(file)
    parts = ["a", "The", " ", " ", " ", "\n", "\t", "\xa0", "\x1c", "İ", "I", "é", "e\u0301", "\u0301", "\u0338", "'s", "'", "!", ".", ",", ".", "_", "-", "=", "5", "½",
             "<|endoftext|>", "\0", "\x01", "\u0958", "Σ", "ŉ", "ΐ", "가", "***"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 9))) for _ in range(20_000)] + ["Kİ. x", "\u0958, y"]
    ids, offsets = encoder.encode(texts)
    for text, a, b in zip(texts, offsets, offsets[1:]):
        assert ids[a:b].tolist() == ids_of(text), repr(text)


def test_a_word_is_encoded_once_whatever_stands_around_it():
    encoder, ids_of = PieceEncoder(tokenizer_file(FILES[1])), reference(FILES[1])
    words = ["alpha", "béta", "гамма"]
    texts = [f"x {word}{after}" for word in words for after in ("", ".", ",", "!?", "***", ".\nx", "\nx", " x", "7", "; x")]
    ids, offsets = encoder.encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [ids_of(t) for t in texts]
    assert [sum(word in piece for piece in encoder._index) for word in words] == [1, 1, 1]


@pytest.mark.parametrize("file", FILES)
def test_slices_of_texts_in_many_scripts_give_the_tokenizers_ids(file):
    """Characters of several alphabets, white space and punctuation in random order, with nulls between the texts."""
    rng, encoder, ids_of = random.Random(11), PieceEncoder(tokenizer_file(file)), reference(file)
    parts = [" ", " ", " ", "\n", "\n", "\r\n", "\u2003", "\u3000", "\x85", "“", "”", "—", "…", "'", "'s", "'LL", "’", ".", "(", "5", "٣", "²", "ß", "ﬁ", "Ǆ", "ª", "×",
             "Ω", "ς", "Ї", "й", "и\u0306", "א", "م", "ह", "ि", "字", "退", "가", "ᄀ", "ᅡ", "\u200b", "\U0001f600", "Ab", "c", "\x7f"]
    texts = [rng.choice([None, ""]) if rng.random() < 0.1 else "".join(rng.choices(parts, k=rng.randint(1, 9))) for _ in range(20_000)]
    texts += [f"{a}{b}{c}" for a in ("a", " ", ".") for b in map(chr, range(1, 0x530)) for c in ("a", " ", ".")]
    column = pa.array(texts)
    for at in range(0, len(texts), 5_000):
        ids, offsets = encoder.encode(column[at:at + 5_000])
        for text, a, b in zip(texts[at:], offsets, offsets[1:]):
            assert ids[a:b].tolist() == ids_of(text), repr(text)


def test_a_full_memory_keeps_frequent_pieces(monkeypatch):
    monkeypatch.setattr(tokens, "MOST_PIECES", 100)
    encoder, ids_of = PieceEncoder(tokenizer_file(FILES[0])), reference(FILES[0])
    for n in range(20):
        texts = [f"often met {n}x{k} a\t b" for k in range(30)]
        ids, offsets = encoder.encode(texts)
        assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [ids_of(t) for t in texts]
        assert len(encoder._index) <= 250
    encoder._forget_rare()
    assert "met" in encoder._index and "0x0" not in encoder._index


def documents(spark):
    return spark.createDataFrame([(i * 7 % 23, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, start string")


def crc(ids):
    return zlib.crc32(np.asarray(ids, "<u4").tobytes())


def test_token_files_round_trip(spark, scratch):
    path, ids_of = f"{scratch}/tokens", reference(FILES[1])
    write_token_files(documents(spark), path, tokenizer_file(FILES[1]), end=2)
    rows = {r["doc_id"]: r for r in token_checksums(read_token_files(spark, path)).collect()}
    start = 0
    for doc, text in sorted((i * 7 % 23, t) for i, t in enumerate(TEXTS)):
        ids = ids_of(text) + [2]
        assert (rows[doc]["start"], rows[doc]["n_tokens"], rows[doc]["ids_crc32"]) == (start, len(ids), crc(ids))
        start += len(ids)
    some = read_token_files(spark, path, [7, 14]).collect()
    assert {r["doc_id"]: r["start"] for r in some} == {d: rows[d]["start"] for d in (7, 14)}
    write_token_files(documents(spark).limit(0), f"{scratch}/none", tokenizer_file(FILES[1]), end=2)
    assert read_token_files(spark, f"{scratch}/none").count() == 0


def check_places(rows, capacity):
    used = {}
    for r in rows:
        used.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in used.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(used)


def test_packed_documents_keep_every_token_once(spark):
    ids_of, capacity = reference(FILES[0]), 64
    rows = pack_documents(documents(spark), tokenizer_file(FILES[0]), end=0, capacity=capacity).collect()
    check_places(rows, capacity)
    for i, text in enumerate(TEXTS):
        ids, at = ids_of(text) + [0], 0
        for k, r in enumerate(sorted((r for r in rows if r["doc_id"] == i * 7 % 23), key=lambda r: r["piece"])):
            assert (r["piece"], r["start"], r["ids_crc32"]) == (k, at, crc(ids[at:at + r["length"]]))
            assert k == 0 or r["length"] == capacity
            at += r["length"]
        assert at == len(ids)
    assert pack_documents(documents(spark).limit(0), tokenizer_file(FILES[0]), end=0).count() == 0


def test_bound_holds_and_certifies():
    rng = np.random.default_rng(1)
    for _ in range(200):
        lengths = rng.integers(1, 21, rng.integers(1, 40))
        bins, _, fill = best_fit_decreasing(lengths, 20)
        assert (np.bincount(bins, lengths) == fill).all() and fill.max() <= 20
        assert -(-lengths.sum() // 20) <= least_bins(lengths, 20) <= len(fill)
    assert least_bins(np.array([11] * 5), 20) == 5 and least_bins(np.array([7] * 6), 20) == 3


def test_cells_exchange_what_leaves_gaps(spark):
    rng = np.random.default_rng(3)
    lengths = rng.integers(1, 101, 3000)
    rows = [(i, 0, 0, int(n), 0) for i, n in enumerate(lengths)]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, start long, length long, ids_crc32 long")
    one = check_places(pack_sequences(pieces, 100, cell_pieces=50, rounds=1).collect(), 100)
    packed = pack_sequences(pieces, 100, cell_pieces=50, rounds=3).collect()
    assert sorted(r["doc_id"] for r in packed) == list(range(3000))
    assert least_bins(lengths, 100) <= check_places(packed, 100) <= one
