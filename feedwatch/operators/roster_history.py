"""Keep every version of the roster with the dates on which it was valid.

A version is a distinct combination of ``VERSION_COLUMNS``. It is valid from
the first snapshot that has it until the next one that lacks it, and may come
back later. Each merge replaces the table's rows, which are as few as the
roster's and its changes, and then notes the snapshot's date on the table. If it
is cut short in between, merging the same snapshot again changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwatch.sources import published

VERSION_COLUMNS = ["distributor_id", "distributor_name", "roster_tax_id", "base_code", "contact_email",
                   "internal_email", "extra_email"]
HISTORY = T.StructType([*[T.StructField(c, T.StringType()) for c in VERSION_COLUMNS],
                        T.StructField("valid_from", T.DateType()), T.StructField("valid_to", T.DateType())])


_MERGED = "last_snapshot"


def merge_roster_snapshot(table: str, folder: str, roster: DataFrame, taken_on: dt.date) -> bool:
    """Merge the roster as it was on ``taken_on`` into the history in ``table``, with files in ``folder``.

    Snapshots have to come in the order of their dates. Returns False, and
    changes nothing, if that date was merged last.
    """
    spark = roster.sparkSession
    known = spark.catalog.tableExists(table)
    last = published.table_property(spark, table, _MERGED) if known else None
    if last is not None and taken_on.isoformat() <= last:
        if taken_on.isoformat() < last:
            raise ValueError(f"the roster of {last} is already merged, so that of {taken_on} comes too late")
        return False
    history = spark.table(table) if known else spark.createDataFrame([], HISTORY)
    open_versions = history.where("valid_to is null").select(*VERSION_COLUMNS, "valid_from", F.lit(False).alias("listed"))
    listed = roster.select(*VERSION_COLUMNS, F.lit(None).cast("date").alias("valid_from"), F.lit(True).alias("listed"))
    # Grouping treats nulls as equal, which a join on the columns would not.
    now = open_versions.unionByName(listed).groupBy(*VERSION_COLUMNS).agg(
        F.coalesce(F.min("valid_from"), F.lit(taken_on)).alias("valid_from"),
        F.when(~F.bool_or("listed"), F.lit(taken_on)).alias("valid_to"))
    published.replace_rows(history.where("valid_to is not null").unionByName(now), table, folder)
    published.set_table_property(spark, table, _MERGED, taken_on.isoformat())
    return True


def roster_on(history: DataFrame, day: dt.date) -> DataFrame:
    """The versions that were valid on ``day``."""
    return history.where((F.col("valid_from") <= F.lit(day)) & F.coalesce(F.col("valid_to") > F.lit(day), F.lit(True))) \
        .select(*VERSION_COLUMNS)
