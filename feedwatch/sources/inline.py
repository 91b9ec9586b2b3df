"""Small tables typed in by hand, such as a list of distributors to skip or exempt."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def inline_rows(spark: SparkSession, records: Iterable[Mapping], schema: T.StructType) -> DataFrame:
    """A DataFrame of ``records`` (mappings by column name) under ``schema``; absent keys are null."""
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in records], schema)
