"""Load the feed tables from a folder of Parquet files under declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedwatch import schemas

TABLE_SCHEMAS = {
    "distributor_roster": schemas.ROSTER,
    "feed_deliveries": schemas.DELIVERIES,
    "sla_exemptions": schemas.EXEMPTIONS,
    "landing_csv_lines": schemas.LANDING_LINES,
    "outbox_payloads": schemas.PAYLOAD,
    "dispatch_log": schemas.AUDIT_ENTRY,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one feed table; columns come back in the declared order and types."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(folder, name))


def roster(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "distributor_roster")


def deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_deliveries")


def exemptions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sla_exemptions")


def landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landing_csv_lines")


def outbox(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "outbox_payloads")


def dispatch_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dispatch_log")
