"""Keyed tables kept current by a streaming aggregation.

A streaming aggregation in update mode emits, per micro-batch, the full
current aggregate of every key that changed. Each batch's rows are appended
to ``<table>/batch_id=N``. A batch replayed after a restart carries the same
rows again, which changes nothing: reading the table takes, per key, the row
of the highest batch (identical copies tie), as a partial aggregate, so no
key is gathered into one task. Only changed keys are written per batch,
never the whole table, and nothing is ever deleted. ``fold_batches`` sums the
finished batches up from time to time, so that readers skip them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwatch.sources import generations

FOLDED = "_folded"

def write_batch(path: str):
    """foreachBatch sink appending each micro-batch's rows under its batch id."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("append").partitionBy("batch_id").parquet(path))

    return sink


def _latest_rows(spark: SparkSession, path: str, schema: T.StructType, keys: list[str], before: int | None = None) -> DataFrame:
    """The row of the latest batch for every key, with its batch; only batches before ``before`` count, if given."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    try:
        rows = spark.read.schema(full).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], full)
    folded = generations.read_current(spark, f"{path}/{FOLDED}", full)
    summed_up = folded.agg(F.max("batch_id")).first()[0]
    if summed_up is not None:
        rows = rows.where(F.col("batch_id") > summed_up).unionByName(folded)
    if before is not None:
        rows = rows.where(F.col("batch_id") < before)
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = rows.groupBy(*keys).agg(F.max(F.struct("batch_id", *values)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values], F.col("_v.batch_id").alias("batch_id")) \
        .select(*full.fieldNames())


def read_latest(spark: SparkSession, path: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The current row of every key: the one written by the latest batch."""
    return _latest_rows(spark, path, schema, keys).drop("batch_id")


def fold_batches(spark: SparkSession, path: str, schema: T.StructType, keys: list[str]) -> None:
    """Write the current row of every key, as of the last batch but one, for readers to start from.

    The last batch may still be written or replayed, so it stays as it is. The
    stream may go on meanwhile; run one fold at a time.
    """
    last = _latest_rows(spark, path, schema, keys).agg(F.max("batch_id")).first()[0]
    if last:
        generations.append_generation(_latest_rows(spark, path, schema, keys, before=last), f"{path}/{FOLDED}")
