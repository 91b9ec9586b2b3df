import numpy as np

import corpus_pipeline


def test_each_decision_takes_effect(spark, scratch):
    rng = np.random.default_rng(1)
    text = lambda n: " ".join(f"w{i}" for i in rng.integers(0, 3000, n))
    passage, copied = text(15), text(80)
    # Invented texts; "blorfnik" stands for an insult.
    rows = [(i, text(60) + (" blorfnik" if i % 4 == 0 else "")) for i in range(200)]
    rows += [(200, copied), (201, copied), (202, copied + " end"), (203, text(20) + " " + passage), (204, text(20) + " jo@b.example.org"), (205, None), (206, "")]
    spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(150)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id int, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{k}")
        after = spark.read.parquet(f"{scratch}/{k}")
        assert after.dtypes == docs.dtypes
        docs = after
    assert "jo@b" not in docs.where("doc_id = 204").first()["text"]
    kept = {r["doc_id"] for r in corpus_pipeline.run(spark, scratch).select("doc_id").collect()}
    assert kept == {i for i in range(200) if i % 4} | {200, 204, 205, 206} == {r["doc_id"] for r in docs.collect()}


def test_any_extra_column_comes_through(spark, scratch):
    names = ["hits", "n_hit", "items", "contaminated", "score", "predicted", "n_words", "spans", "_row", "entity_kinds", "id", "blank", "column_0"]
    rows = [(i, f"text {i} of some words that differ by {i * i}", *[f"{c} {i}" for c in names]) for i in range(20)]
    docs = spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", *[f"{c} string" for c in names]]))
    spark.createDataFrame([(i, 1, i % 2) for i in range(4)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, "some other words")], "item_id int, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs.write.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, scratch)
        assert found.dtypes == docs.dtypes
        assert {tuple(r) for r in found.collect()} <= {tuple(r) for r in docs.collect()}, name


def test_near_copies_with_missing_and_repeated_ids(spark, scratch):
    text = lambda k: " ".join(f"w{k}x{i}" for i in range(60))
    rows = [(None, text(1)), (None, text(2)), (None, text(2) + " end"), (None, text(3)), (9, text(3)), (8, text(3)),
            (5, text(4)), (5, text(4)), (5, text(5)), (6, None), (6, None), (6, ""), (7, None), (None, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.drop_near_copies(spark, docs, scratch).collect()]
    either = [r for r in kept if r in rows[1:3]]
    assert len(either) == 1
    wanted = [rows[0], (8, text(3)), (5, text(4)), (5, text(5)), (6, None), (6, ""), (7, None), (None, None)]
    assert sorted(kept, key=str) == sorted(wanted + either, key=str)
