"""Curated tables maintained by merging batches of deliveries.

Each batch is reduced on its own and written as one partition of the table,
under the batch's name. Readers combine the partitions with the same maxima and
sums, so a merge costs the size of its batch, not of the table. Merging a name
again replaces its partition, so a rerun changes nothing, and neither does a
merge that was cut short and done anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwatch.operators.freshness import ROLLUP_COLUMNS, roster_ids
from feedwatch.sources import published

RESENT_COLUMNS = ["distributor_id", "file_name", "tax_id", "invoice_date", "file_date", "row_count",
                  "loaded_at", "versions"]


def merge_rollup_batch(table: str, folder: str, deliveries: DataFrame, batch_name: str) -> None:
    """Fold one batch of deliveries into the stored rollup.

    The caller names the batch (for example "2024-12-31-morning") and passes
    its rows only, best by a range of ``loaded_at``, which reaches the file
    scan. All ids are stored, so a distributor that joins the roster later has
    its whole history. Files go to ``folder``.
    """
    partial = (deliveries.groupBy("distributor_id", "tax_id")
               .agg(F.max("invoice_date").alias("last_invoice_date"), F.max("file_date").alias("last_file_date"),
                    F.sum("row_count").cast("long").alias("total_rows")))
    _merge(partial, table, folder, batch_name)


def read_rollup(roster: DataFrame, table: str) -> DataFrame:
    """The rollup of roster distributors over all merged batches."""
    return (roster.sparkSession.table(table).join(roster_ids(roster), "distributor_id", "left_semi")
            .groupBy("distributor_id", "tax_id").agg(
                F.max("last_invoice_date").alias("last_invoice_date"), F.max("last_file_date").alias("last_file_date"),
                F.sum("total_rows").cast("long").alias("total_rows")).select(*ROLLUP_COLUMNS))


def _merge(rows: DataFrame, table: str, folder: str, batch_name: str) -> None:
    published.replace_partitions(rows.withColumn("batch", F.lit(batch_name)), table, folder, "batch", covered=[batch_name])


def latest_versions(rows: DataFrame) -> DataFrame:
    """Reduce rows to one per (distributor_id, file_name): the winning version and the count.

    The winner has the latest loaded_at, then the greatest row_count, file
    date, invoice date and tax id, non-null values beating nulls. The choice
    is a maximum, so it does not depend on how rows were split into batches.
    """
    winner = F.max(F.struct("loaded_at", "row_count", "file_date", "invoice_date", "tax_id"))
    return rows.groupBy("distributor_id", "file_name").agg(
        winner.alias("_w"), F.sum("versions").cast("long").alias("versions")).select(
        "distributor_id", "file_name", F.col("_w.tax_id").alias("tax_id"),
        F.col("_w.invoice_date").alias("invoice_date"), F.col("_w.file_date").alias("file_date"),
        F.col("_w.row_count").alias("row_count"), F.col("_w.loaded_at").alias("loaded_at"), "versions")


def keyless_rows(deliveries: DataFrame) -> DataFrame:
    """Rows that cannot be curated because their key is incomplete."""
    return deliveries.where(F.col("distributor_id").isNull() | F.col("file_name").isNull())


def merge_resent_batch(table: str, folder: str, deliveries: DataFrame, batch_name: str) -> None:
    """Upsert one batch of deliveries into the curated latest-version-per-file table.

    The batch is stored as one row per (distributor_id, file_name). Rows with a
    null distributor_id or file_name are left out (see ``keyless_rows``).
    """
    keyed = deliveries.where(F.col("distributor_id").isNotNull() & F.col("file_name").isNotNull()) \
        .withColumn("versions", F.lit(1).cast("long"))
    _merge(latest_versions(keyed.select(*RESENT_COLUMNS)), table, folder, batch_name)


def read_resent(spark: SparkSession, table: str) -> DataFrame:
    """The curated table: the winning version of every file over all merged batches."""
    return latest_versions(spark.table(table).select(*RESENT_COLUMNS))
