import random

from tokenizers import Tokenizer

from feedwatch.llm.token_counts import TokenCounter, count_symbols, count_tokens
from feedwatch.llm.tokens import tokenizer_file

#: Parts of made-up texts that sit on the edges between words, white space and end marks.
PIECES = ["a", "b", "the", "ing", " ", "  ", "\n", "\t", "\xa0", "\x85", "\x1c", "　", "İ", "é", "́", "'s", "'re", "'", "!", "?", ".", "5", "½",
          "<|endoftext|>", "漢", "😀", "\x00", "\r\n", "ß", "​"]


def plain_count(word, ranks):
    """Merge the first pair of the lowest rank until no pair has one."""
    symbols = list(word)
    while pairs := [(ranks[p], i) for i, p in enumerate(zip(symbols, symbols[1:])) if p in ranks]:
        at = min(pairs)[1]
        symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
    return len(symbols)


def test_heap_merges_as_a_plain_search_does():
    rng = random.Random(1)
    for _ in range(300):
        ranks, symbols = {}, list("abc")
        for rank in range(12):
            pair = rng.choice(symbols), rng.choice(symbols)
            ranks.setdefault(pair, rank)
            symbols.append("".join(pair))
        word = "".join(rng.choices("abcd", k=rng.randint(1, 40)))
        assert count_symbols(word, ranks) == plain_count(word, ranks), (word, ranks)


def test_counts_equal_the_tokenizers(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 12))) for _ in range(5000)] + [None, "", "ab" * 50_000, "word " * 50_000]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(0, "one more", 1), (None, "no id", 1)]
    file = tokenizer_file("byte_bpe_50k.json")
    encode = Tokenizer.from_file(file).encode
    expected = sorted((-1 if i is None else i, len((t or "").encode()), len(encode(t or "", add_special_tokens=False).ids)) for i, t, _ in rows)
    table = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    found = count_tokens(table, file, limit=6).collect()
    assert sorted((-1 if r["doc_id"] is None else r["doc_id"], r["n_bytes"], r["n_tokens"]) for r in found) == expected
    assert all(r["over_limit"] == (r["n_tokens"] > 6) for r in found)
    assert count_tokens(table.limit(0), file, limit=6).count() == 0


def test_other_tokenizers_are_refused():
    try:
        TokenCounter(tokenizer_file("word_bpe_49k.json"))
    except ValueError:
        return
    raise AssertionError("a tokenizer that is not byte-level was taken")
