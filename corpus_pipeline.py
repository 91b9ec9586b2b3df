"""Turn raw documents into packed training sequences.

Each stage reads what the one before has kept, and its result is written as
Parquet and read again before the next: toxic texts go, one of each group of
near copies stays, documents with benchmark passages go, personal data is
replaced, and the rest is packed into sequences of 2048 tokens. All stages but
the last keep the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwatch.llm.decontamination import find_contamination
from feedwatch.llm.near_duplicates import near_duplicate_classes
from feedwatch.llm.packing import pack_documents
from feedwatch.llm.surrogates import replace_personal_data
from feedwatch.llm.tokens import tokenizer_file
from feedwatch.llm.toxicity import score_toxicity
from feedwatch.session import new_work_dir


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def _judged(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``judge`` leaves of the rows, with their own columns only.

    Columns other than the id and the text go through under numbers, so that
    none can clash with a column that ``judge`` adds.
    """
    names = [c if c in ("doc_id", "text") else f"column_{i}" for i, c in enumerate(docs.columns)]
    return judge(docs.toDF(*names)).select(*names).toDF(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, learnt from the table's labels, does not call toxic."""
    labels, texts = _table(spark, sf_dir, "labels"), _table(spark, sf_dir, "documents")
    return _judged(docs, lambda rows: score_toxicity(rows, labels, learn_from=texts).where("predicted = 0"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles: the one with the smallest id.

    Ids may be missing or repeat, so rows are told apart by a number. A document
    without an id stays if no other of its group has one, and then only one
    does. Texts without words have no near copies; of those rows, one stays for
    each id and text.
    """
    return _judged(docs, _first_of_each_group)


def _first_of_each_group(docs: DataFrame) -> DataFrame:
    spark = docs.sparkSession
    path = new_work_dir(spark, "corpus-numbered")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    numbered = spark.read.parquet(path)
    classes = near_duplicate_classes(numbered.select(F.col("_row").alias("doc_id"), "text"), percent=80)
    wordless = F.col("n_shingles") == 0
    group = [F.when(~wordless, F.col("component_id")), F.when(wordless, F.col("id")), F.when(wordless, F.col("blank"))]
    blank = F.when(~F.col("text").rlike(r"[^ \t\n\x0B\f\r]"), F.col("text"))
    kept = (numbered.select("_row", F.col("doc_id").alias("id"), blank.alias("blank"))
            .join(classes, F.col("_row") == F.col("doc_id"))
            .groupBy(*[g.alias(f"group{k}") for k, g in enumerate(group)])
            .agg(F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "_row")).alias("first"))
            .select(F.col("first._row").alias("_row")))
    return numbered.join(kept, "_row", "left_semi")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any ten-word passage of a benchmark item."""
    benchmark = _table(spark, sf_dir, "benchmark")
    return _judged(docs, lambda rows: find_contamination(rows, benchmark).where("not contaminated"))


def replace_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents with surrogates for personal data and secrets; ``n_chars`` follows the text."""
    changed = _judged(docs, lambda rows: replace_personal_data(rows, key="feedwatch training data"))
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else changed


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 2048."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end=0, capacity=2048)


STAGES = [
    ("drop toxic texts", drop_toxic),
    ("drop near copies", drop_near_copies),
    ("drop benchmark passages", drop_contaminated),
    ("replace personal data", replace_private_data),
    ("pack sequences", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = _table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, "corpus-" + name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
