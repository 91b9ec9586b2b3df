import re

from feedwatch.llm.decontamination import find_contamination

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PASSAGE = "One two three, four FIVE six seven eight nine ten eleven twelve"


def brute(text, items, window=10):
    fold = lambda t: WORDS.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or ""))
    words, hit, found = fold(text), set(), set()
    for item, content in items:
        other = fold(content)
        size = min(window, len(other))
        windows = {tuple(other[i:i + size]) for i in range(len(other) - size + 1)} if other else set()
        for i in range(len(words)):
            if tuple(words[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


def cases(spark):
    items = [(1, PASSAGE), (2, "Ünï  code"), (3, None), (4, "..."), (10, PASSAGE), (5, "b a b a b a b a b a b a b")]
    texts = [None, "", "--", "x " + PASSAGE.upper() + "! y", PASSAGE[:40], "é ünï\tcode", "Ünï CODE Ünï code",
             "b a " * 30, "one two three four five six seven eight nine ten", PASSAGE + " " + PASSAGE,
             "a" * 100_000 + " " + PASSAGE, "xone two three four five six seven eight nine ten"]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    return docs, texts, spark.createDataFrame(items, "item_id int, text string"), items


def test_matches_brute_force_with_one_or_many_automata(spark):
    docs, texts, benchmark, items = cases(spark)
    for limit in (16_000_000, 700):
        rows = find_contamination(docs, benchmark, automaton_chars=limit).collect()
        assert len(rows) == len(texts)
        for r in rows:
            assert (r["n_words"], r["n_hit"], r["items"]) == brute(texts[r["doc_id"]], items), (limit, r["doc_id"])
            assert r["contaminated"] == (r["n_hit"] > 0)


def test_several_automata_agree_with_one(spark):
    _, texts, benchmark, _ = cases(spark)
    docs = spark.createDataFrame([(None if i % 3 else i % 2, t, 7, "x") for i, t in enumerate(texts * 2)],
                                 "doc_id long, text string, digest int, found_hits string")
    one, several = (sorted(map(str, find_contamination(docs, benchmark, automaton_chars=limit).collect())) for limit in (16_000_000, 700))
    assert one == several and len(one) == 2 * len(texts)


def test_spans_point_into_the_original_text(spark):
    docs, texts, benchmark, _ = cases(spark)
    spans = {r["doc_id"]: [texts[r["doc_id"]][s["start"]:s["end"]] for s in r["spans"]]
             for r in find_contamination(docs, benchmark).collect()}
    assert spans[3] == [PASSAGE.upper()]
    assert spans[5] == []  # only A-Z are folded
    assert spans[6] == ["Ünï CODE Ünï code"]


def test_empty_tables(spark):
    docs, texts, benchmark, _ = cases(spark)
    assert find_contamination(docs.limit(0), benchmark).count() == 0
    assert not any(r["contaminated"] for r in find_contamination(docs, benchmark.limit(0)).collect())
