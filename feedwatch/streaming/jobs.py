"""Streaming jobs over the delivery log and the reminder outbox.

Sources are file streams (any number of Parquet files under a folder or glob).
Every job keeps its progress and state in a checkpoint folder, so stopping
and restarting resumes where it stopped without counting a row twice.

No watermark is set on the delivery aggregations: a file loaded weeks late
must still count, so state is kept for every key. At scale, run with the
RocksDB state store provider so that state lives on local disk with
changelog checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedwatch import schemas
from feedwatch.functions.status import ERROR_PREFIX
from feedwatch.operators.dispatch import envelope
from feedwatch.operators.freshness import roster_ids
from feedwatch.streaming.changelog import write_batch

LOAD_COUNT_SCHEMA = T.StructType([
    T.StructField("distributor_id", T.StringType()), T.StructField("load_date", T.DateType()),
    T.StructField("files", T.LongType()), T.StructField("total_rows", T.LongType()),
    T.StructField("late_files", T.LongType())])


def delivery_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.DELIVERIES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def outbox_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.PAYLOAD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run(query_writer, available_now: bool) -> StreamingQuery:
    if available_now:
        query_writer = query_writer.trigger(availableNow=True)
    return query_writer.start()


def start_delivery_rollup(stream: DataFrame, roster: DataFrame, table_path: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Keep the per-(distributor, tax id) rollup of roster distributors current.

    The roster is applied to the keys that a batch changed, not to its rows, so
    a distributor with many files costs one row per task before any shuffle.
    """
    rollup = (stream.groupBy("distributor_id", "tax_id")
              .agg(F.max("invoice_date").alias("last_invoice_date"),
                   F.max("file_date").alias("last_file_date"),
                   F.sum("row_count").cast("long").alias("total_rows")))
    write = write_batch(table_path)

    def keep_roster(batch: DataFrame, batch_id: int) -> None:
        write(batch.join(roster_ids(roster), "distributor_id", "left_semi"), batch_id)

    writer = (rollup.writeStream.outputMode("update").foreachBatch(keep_roster)
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


ALERT_SCHEMA = T.StructType([
    T.StructField("distributor_id", T.StringType()), T.StructField("tax_id", T.StringType()),
    T.StructField("last_file_date", T.DateType()), T.StructField("total_rows", T.LongType()),
    T.StructField("is_late", T.BooleanType())])


def start_late_alerts(stream: DataFrame, roster: DataFrame, exemptions: DataFrame | None, table_path: str,
                      checkpoint: str, as_of, sla_days: int = 3, available_now: bool = True) -> StreamingQuery:
    """Keep one alert flag per (distributor, tax id) current as files stream in.

    Each micro-batch carries the updated rollup of the keys that received
    files; their late flag is recomputed against the run date's cutoff and
    written as that batch's partition, so a file that arrives clears its
    alert in the same batch. Exempt distributors are never flagged.
    """
    from feedwatch.functions.dates import python_cutoff

    cutoff = python_cutoff(as_of, sla_days)
    rollup = (stream.groupBy("distributor_id", "tax_id")
              .agg(F.max("file_date").alias("last_file_date"), F.sum("row_count").cast("long").alias("total_rows")))
    exempt = None
    if exemptions is not None:
        exempt = exemptions.select("distributor_id").where(F.col("distributor_id").isNotNull()).distinct() \
            .withColumn("_exempt", F.lit(True))
    write = write_batch(table_path)

    def flag(batch: DataFrame, batch_id: int) -> None:
        rows = batch.join(roster_ids(roster), "distributor_id", "left_semi")
        late = F.coalesce(F.col("last_file_date") < F.lit(cutoff), F.lit(False))
        if exempt is not None:
            rows = rows.join(exempt, "distributor_id", "left")
            late = late & F.col("_exempt").isNull()
        write(rows.select("distributor_id", "tax_id", "last_file_date", "total_rows", late.alias("is_late")),
              batch_id)

    writer = (rollup.writeStream.outputMode("update").foreachBatch(flag)
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def read_late_alerts(roster: DataFrame, table_path: str, as_of, sla_days: int = 3) -> DataFrame:
    """The open alerts, fanned out over the roster rows of each distributor."""
    from feedwatch.functions.dates import business_days_between, python_cutoff
    from feedwatch.streaming.changelog import read_latest

    spark = roster.sparkSession
    alerts = read_latest(spark, table_path, ALERT_SCHEMA, ["distributor_id", "tax_id"]).where("is_late")
    joined = roster.select("distributor_id", "distributor_name").join(alerts, "distributor_id")
    return joined.select(
        "distributor_id", "distributor_name", "tax_id", "last_file_date",
        F.coalesce("total_rows", F.lit(0).cast("long")).alias("total_rows"),
        F.lit(python_cutoff(as_of, sla_days)).alias("cutoff"),
        business_days_between(F.col("last_file_date"), F.lit(as_of)).alias("days_overdue"))


def start_daily_load_counts(stream: DataFrame, table_path: str, checkpoint: str, late_after_days: int = 2,
                            available_now: bool = True) -> StreamingQuery:
    """Files, data rows and late-arriving files per distributor and load day."""
    load_date = F.to_date("loaded_at")
    late = F.datediff(load_date, F.col("file_date")) > late_after_days
    counts = (stream.where(F.col("distributor_id").isNotNull())
              .withColumn("load_date", load_date)
              .withColumn("_late", F.coalesce(late, F.lit(False)))
              .groupBy("distributor_id", "load_date")
              .agg(F.count(F.lit(1)).alias("files"), F.sum("row_count").cast("long").alias("total_rows"),
                   F.count_if("_late").alias("late_files")))
    writer = (counts.writeStream.outputMode("update").foreachBatch(write_batch(table_path))
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def start_dispatch_audit(stream: DataFrame, audit_path: str, checkpoint: str, run_id: str,
                         available_now: bool = True) -> StreamingQuery:
    """Dry-run dispatch of payloads as they arrive, entries appended exactly once.

    The file sink commits each micro-batch's files in its own log, so after a
    restart a batch is neither lost nor written twice. ts is the processing
    time of the entry's batch.
    """
    env = envelope(stream)
    entries = env.select(
        F.lit(run_id).alias("run_id"), "distributor_id", "to", "cc", "subject",
        F.when(F.col("_problem").isNull(), F.lit("simulated"))
         .otherwise(F.concat(F.lit(ERROR_PREFIX), F.col("_problem"))).alias("status"),
        F.col("_problem").alias("error"),
        F.current_timestamp().cast("timestamp_ntz").alias("ts"))
    writer = (entries.writeStream.format("parquet").partitionBy("run_id")
              .option("checkpointLocation", checkpoint).option("path", audit_path))
    return _run(writer, available_now)


def read_stream_audit(spark: SparkSession, audit_path: str) -> DataFrame:
    return spark.read.parquet(audit_path).select(*schemas.AUDIT_COLUMNS)
