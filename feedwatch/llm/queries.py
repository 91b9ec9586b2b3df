"""The training-data operators applied to whole table sets.

Every function takes the session and a folder with the tables as Parquet, and
returns one row for each document, piece or vector, with digests that are easy
to compare between runs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwatch.llm import decontamination, language_model, near_duplicates, packing, repeated_passages, similar_vectors, site_quality, surrogates, token_counts, token_files, toxicity, vector_clusters, vector_codes
from feedwatch.llm.tokens import tokenizer_file
from feedwatch.session import new_work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def id_remainder(divisor: int) -> Column:
    """The CRC-32 of the document id as text, modulo ``divisor``; splits documents into folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in a ten-word passage of a benchmark item."""
    found = decontamination.find_contamination(
        _table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"), "contaminated")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learnt from two thirds of the labels."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    learnt = _table(spark, folder, "labels").where(id_remainder(3) != 1)
    scored = toxicity.score_toxicity(documents, learnt)
    return scored.select("doc_id", (id_remainder(3) == 1).alias("held_out"), "score", "predicted")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 2048 tokens, one row for each piece."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), end=0)


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to ORC files, read them back and digest them."""
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"), end=2)
    return token_files.token_checksums(token_files.read_token_files(spark, path))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that each document belongs to, at 85 % common shingles."""
    return near_duplicates.near_duplicate_classes(_table(spark, folder, "documents"), percent=85)


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and classes of embeddings with a cosine of at least 0.93 under one label."""
    return similar_vectors.similar_vector_classes(_table(spark, folder, "embeddings"), threshold=0.93)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier one has."""
    kept = repeated_passages.remove_repeated_passages(_table(spark, folder, "documents"), window=50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def document_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of each document under a model of six sevenths of them."""
    scored = language_model.score_documents(_table(spark, folder, "documents"), training=id_remainder(7) != 2)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def documents_with_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, with personal data and secrets replaced by values of the same kind."""
    return surrogates.replace_personal_data(_table(spark, folder, "documents"), key="feedwatch training data")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document from its text, its source and the source's texts in the same language."""
    learnt = _table(spark, folder, "labels").where(id_remainder(3) != 1)
    return site_quality.score_quality(_table(spark, folder, "documents"), learnt, site=F.col("source"), section=F.col("lang"))


def _digest(numbers: Iterable[int]) -> str:
    return hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest of 40 centroids for each embedding, and how far the vectors of each centroid lie from it."""
    first = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    found, centroids = vector_clusters.cluster_vectors(_table(spark, folder, "embeddings"), order=first)
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()  # one row for each centroid
    total = sum(r["cluster_inertia"] for r in sums)
    clusters = spark.createDataFrame([(r["cluster"], r["cluster_inertia"], total, _digest(centroids[r["cluster"]].tolist())) for r in sums],
                                     "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is longer than 1024 tokens."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), limit=1024)


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """An eight-byte code for each embedding, with its error and that of all embeddings of its label."""
    codes, books = vector_codes.compress_vectors(_table(spark, folder, "embeddings").select("vec_id", "embedding", "label"))
    paths = [new_work_dir(spark, f"embedding-codes-{step}") for step in ("vectors", "labels")]
    codes.select("vec_id", "label", F.lower(F.hex("code")).alias("code"), "error").write.parquet(paths[0])
    found = spark.read.parquet(paths[0])
    # Written, so that Spark knows how small the sums are when it chooses the join.
    found.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")).write.parquet(paths[1])
    return (found.join(spark.read.parquet(paths[1]), F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(_digest(books.ravel().tolist())).alias("codebooks_sha256")))
