"""Dispatch of reminder payloads and the audit trail of each run.

A dispatch turns payloads into audit entries (one per payload) and writes
them once, partitioned by run id; callers get a read of what was written, so
reading the result again never sends again. Dry runs need no I/O at all.
Live runs send from the executors, a bounded number of tasks in parallel.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwatch import schemas
from feedwatch.functions.dates import wall_clock
from feedwatch.functions.status import DRY_RUN_STATUSES, error_message, failed, succeeded
from feedwatch.functions.text import unicode_trim
from feedwatch.operators import transport as transport_module
from feedwatch.operators.ordering import rank_within_groups
from feedwatch.session import ensure_checkpoint_dir
from feedwatch.sources import files, generations

cloudpickle.register_pickle_by_value(transport_module)

MISSING_RECIPIENT = "missing recipient"
MISSING_SUBJECT = "missing subject"
DETAIL_FIELDS = ["distributor_id", "to", "cc", "subject", "status", "ts"]


def envelope(payloads: DataFrame) -> DataFrame:
    """Id (default '???'), recipients and subject of each payload, plus the pre-send check.

    Columns that begin with an underscore, such as ``_copy`` (see ``number_copies``), are passed on.
    """
    to_blank = F.col("to").isNull() | (unicode_trim(F.col("to")) == "")
    problem = F.when(to_blank, F.lit(MISSING_RECIPIENT)).when(F.col("subject").isNull(), F.lit(MISSING_SUBJECT))
    return payloads.select(
        F.coalesce(F.col("meta.distributor_id"), F.lit("???")).alias("distributor_id"),
        "to", F.coalesce(F.col("cc"), F.lit("")).alias("cc"), "subject",
        F.to_json(F.struct(*[F.col(c) for c in schemas.SENT_FIELDS]), {"ignoreNullFields": "false"}).alias("body"),
        problem.alias("_problem"), *[c for c in payloads.columns if c.startswith("_")])


def number_copies(payloads: DataFrame) -> DataFrame:
    """Number payloads with the same distributor and sent fields from 1 on, in ``_copy``."""
    keyed = payloads.withColumn("_id", F.coalesce(F.col("meta.distributor_id"), F.lit("???")))
    order = [F.col(f"meta.{c}").asc_nulls_first() for c in ("original_to", "original_cc", "mode", "days_overdue")]
    return rank_within_groups(keyed, ["_id", *schemas.SENT_FIELDS], order, "_copy").drop("_id")


def dry_run_entries(payloads: DataFrame, run_id: str, run_ts: dt.datetime) -> DataFrame:
    """Entries of a dry run: every checked payload is 'simulated', nothing is sent."""
    env = envelope(payloads)
    return env.select(
        F.lit(run_id).alias("run_id"), "distributor_id", "to", "cc", "subject",
        F.when(F.col("_problem").isNull(), F.lit("simulated"))
         .otherwise(F.concat(F.lit("error: "), F.col("_problem"))).alias("status"),
        F.col("_problem").alias("error"),
        wall_clock(run_ts).alias("ts"))


def live_entries(payloads: DataFrame, run_id: str, run_ts: dt.datetime, transport,
                 parallelism: int | None = None) -> DataFrame:
    """Entries of a live run; each checked payload is sent once from an executor.

    The send key comes from the run id, the distributor, the payload and its
    number among equal ones. So a payload keeps its key when a task, or the
    whole run, is repeated, and equal payloads have different keys.
    """
    spark = payloads.sparkSession
    ensure_checkpoint_dir(spark)
    numbered = payloads if "_copy" in payloads.columns else number_copies(payloads)
    prepared = envelope(numbered).checkpoint(eager=True)
    prepared = prepared.withColumn(
        "key", F.sha2(F.concat_ws("|", F.lit(run_id), "distributor_id", F.col("_copy").cast("string"), "body"), 256))
    checked = prepared.where(F.col("_problem").isNotNull()).select(
        "distributor_id", "to", "cc", "subject",
        F.concat(F.lit("error: "), F.col("_problem")).alias("status"), F.col("_problem").alias("error"))
    to_send = prepared.where(F.col("_problem").isNull()).select("key", "body", "distributor_id", "to", "cc", "subject")
    n = parallelism or spark.sparkContext.defaultParallelism
    out_schema = T.StructType([
        T.StructField("distributor_id", T.StringType()), T.StructField("to", T.StringType()),
        T.StructField("cc", T.StringType()), T.StructField("subject", T.StringType()),
        T.StructField("status", T.StringType()), T.StructField("error", T.StringType())])
    sent = to_send.repartition(n, "key").mapInPandas(transport_module.send_partitions(transport), out_schema)
    entries = checked.unionByName(sent)
    return entries.select(F.lit(run_id).alias("run_id"), "distributor_id", "to", "cc", "subject", "status",
                          "error", wall_clock(run_ts).alias("ts"))


ENTRY_SCHEMA = T.StructType(schemas.AUDIT_ENTRY.fields + [T.StructField("batch_id", T.StringType())])
RECORD_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("run_ts", T.TimestampNTZType()),
    T.StructField("mode", T.StringType()), T.StructField("total_payloads", T.LongType()),
    T.StructField("sent", T.LongType()), T.StructField("errors", T.LongType()),
    T.StructField("details", T.ArrayType(T.StructType(
        [f for f in schemas.AUDIT_ENTRY.fields if f.name in DETAIL_FIELDS])))])
JSON_OPTIONS = files.AUDIT_JSON_OPTIONS


def dispatch(payloads: DataFrame, audit_dir: str, run_id: str, run_ts: dt.datetime,
             dry_run: bool = True, transport=None, parallelism: int | None = None,
             replace_run: bool = False, nested_record: bool = False) -> DataFrame:
    """Dispatch every payload and add its entries to the run's log under ``audit_dir/entries``.

    Returns a read of this call's entries. The run's totals are then rewritten
    under ``audit_dir/totals``. ``nested_record`` also writes one record with
    all entries of the run under ``audit_dir/records``; it is meant for runs
    whose entries fit into one row. With no payloads nothing is written,
    except that a replaced run becomes empty. ``replace_run`` starts a new generation of the
    run's log, so earlier entries of the run no longer count; otherwise the
    entries join the run's current generation (as a resumed run does).
    Nothing is deleted either way.
    """
    spark = payloads.sparkSession
    if payloads.isEmpty():
        if replace_run:
            nothing = empty_entries(spark)
            write_entries(nothing.withColumn("batch_id", F.lit("")), audit_dir, run_id, replace_run)
            write_totals(nothing, audit_dir, run_id)
            if nested_record:
                write_audit_record(nothing, audit_dir, "dry_run" if dry_run else "live", run_id)
        return empty_entries(spark)
    if dry_run:
        entries = dry_run_entries(payloads, run_id, run_ts)
    else:
        if transport is None:
            raise ValueError("a live dispatch needs a transport")
        entries = live_entries(payloads, run_id, run_ts, transport, parallelism)
    batch = uuid.uuid4().hex
    write_entries(entries.withColumn("batch_id", F.lit(batch)), audit_dir, run_id, replace_run)
    written = read_entries(spark, audit_dir).where(F.col("run_id") == run_id)
    write_totals(written, audit_dir, run_id)
    if nested_record:
        write_audit_record(written, audit_dir, "dry_run" if dry_run else "live", run_id)
    return written.where(F.col("batch_id") == batch).select(*schemas.AUDIT_COLUMNS)


def empty_entries(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], schemas.AUDIT_ENTRY)


def _run_key(spark: SparkSession, run_id: str) -> DataFrame:
    return spark.range(1).select(F.lit(run_id).alias("run_id"))


def write_entries(entries: DataFrame, audit_dir: str, run_id: str, replace_run: bool = False) -> None:
    """Add one run's entries as JSON lines under ``audit_dir/entries/run_id=<run>``."""
    spark = entries.sparkSession
    path = f"{audit_dir}/entries"
    current = None if replace_run else generations.current_generation(
        spark, path, T.StructType([T.StructField("run_id", T.StringType())]), {"run_id": run_id})
    if current is None:
        generations.append_generation(entries, path, ["run_id"], "json", JSON_OPTIONS, _run_key(spark, run_id))
    else:
        generations.write_rows(entries, path, current, ["run_id"], "json", JSON_OPTIONS)


def read_entries(spark: SparkSession, audit_dir: str) -> DataFrame:
    """The current entries of every run (with the batch that wrote them)."""
    return generations.read_current(spark, f"{audit_dir}/entries", ENTRY_SCHEMA, ["run_id"], "json", JSON_OPTIONS)


def write_totals(entries: DataFrame, audit_dir: str, run_id: str) -> None:
    """Replace the run's totals with those of ``entries``."""
    generations.append_generation(dispatch_totals(entries), f"{audit_dir}/totals", ["run_id"],
                                  key_values=_run_key(entries.sparkSession, run_id))


def write_audit_record(entries: DataFrame, audit_dir: str, mode: str, run_id: str) -> None:
    """Replace the nested one-row record of the run with one built from ``entries``."""
    record = audit_records(entries).withColumn("mode", F.lit(mode))
    generations.append_generation(record, f"{audit_dir}/records", ["run_id"], "json", JSON_OPTIONS,
                                  _run_key(entries.sparkSession, run_id))


def read_audit_records(spark: SparkSession, audit_dir: str) -> DataFrame:
    return generations.read_current(spark, f"{audit_dir}/records", RECORD_SCHEMA, ["run_id"], "json", JSON_OPTIONS)


def audit_records(entries: DataFrame) -> DataFrame:
    """One nested record per run: time, mode, totals and the sorted list of entries.

    The record holds every entry of its run in one row, so it suits runs the
    size of a daily reminder batch; the flat entries stay the record of truth.
    """
    sort_key = F.struct(F.col("ts"), F.col("distributor_id"), F.col("to"), F.col("subject"), F.col("status"),
                        F.col("cc"))
    grouped = entries.groupBy("run_id").agg(
        F.max("ts").alias("run_ts"),
        F.when(F.max(F.col("status").isin(DRY_RUN_STATUSES).cast("int")) == 1, "dry_run")
         .otherwise("live").alias("mode"),
        F.count(F.lit(1)).alias("total_payloads"),
        F.count_if(succeeded()).alias("sent"),
        F.count_if(failed()).alias("errors"),
        F.sort_array(F.collect_list(sort_key)).alias("_sorted"))
    details = F.transform("_sorted", lambda e: F.struct(*[e[f].alias(f) for f in DETAIL_FIELDS]))
    return grouped.select("run_id", "run_ts", "mode", "total_payloads", "sent", "errors",
                          details.alias("details"))


def dispatch_totals(entries: DataFrame) -> DataFrame:
    return entries.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(succeeded()).alias("sent"),
        F.count_if(failed()).alias("errors"))


def outcome_report(entries: DataFrame) -> DataFrame:
    return entries.select(
        "run_id", "distributor_id", "subject", "to",
        F.when(F.col("cc") != "", F.col("cc")).alias("cc_shown"), "status",
        F.when(failed(), "ERROR").otherwise("OK").alias("outcome"))


def failed_dispatches(entries: DataFrame) -> DataFrame:
    return entries.where(failed()).select("run_id", "distributor_id", "subject",
                                          error_message().alias("error"))


def dispatch_error_breakdown(entries: DataFrame) -> DataFrame:
    return (entries.where(failed())
            .withColumn("message", error_message())
            .groupBy("message")
            .agg(F.count(F.lit(1)).alias("failures"),
                 F.count_distinct("distributor_id").alias("distributors"),
                 F.count_distinct("run_id").alias("runs"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def retry_candidates(entries: DataFrame) -> DataFrame:
    """Per run, distributors whose every attempt failed, with the latest error."""
    named = entries.where(F.col("distributor_id") != "???")
    latest = F.max(F.struct(F.col("ts"), F.col("status"), error_message().alias("msg")))
    return (named.groupBy("run_id", "distributor_id")
            .agg(F.count(F.lit(1)).alias("attempts"), F.count_if(succeeded()).alias("_ok"),
                 latest.alias("_latest"))
            .where(F.col("_ok") == 0)
            .select("run_id", "distributor_id", "attempts", F.col("_latest.msg").alias("last_error")))


def repeat_reminded(entries: DataFrame, start: dt.date, end: dt.date, min_runs: int = 3) -> DataFrame:
    """Distributors reminded successfully in at least ``min_runs`` distinct runs of a period."""
    day = F.to_date("ts")
    counted = entries.where((F.col("distributor_id") != "???") & (day >= F.lit(start)) & (day <= F.lit(end)))
    ok = succeeded()
    return (counted.groupBy("distributor_id")
            .agg(F.count_distinct(F.when(ok, F.col("run_id"))).alias("runs"),
                 F.count(F.lit(1)).alias("attempts"),
                 F.min(F.when(ok, F.col("ts"))).alias("first_ts"),
                 F.max(F.when(ok, F.col("ts"))).alias("last_ts"))
            .where(F.col("runs") >= min_runs))


def last_successful_reminder(entries: DataFrame, as_of: dt.date) -> DataFrame:
    """Latest successful reminder time per distributor, on or before as_of."""
    return (entries.where(succeeded() & (F.to_date("ts") <= F.lit(as_of)))
            .groupBy("distributor_id").agg(F.max("ts").alias("last_reminded_ts")))


def reminder_suppression(late: DataFrame, entries: DataFrame, as_of: dt.date, quiet_days: int = 2) -> DataFrame:
    """Mark late rows already reminded successfully within ``quiet_days`` of as_of."""
    last = last_successful_reminder(entries, as_of)
    since = as_of - dt.timedelta(days=quiet_days)
    joined = late.join(last, "distributor_id", "left")
    return joined.select(
        "distributor_id", "tax_id", "last_file_date", "days_overdue", "last_reminded_ts",
        F.coalesce(F.to_date("last_reminded_ts") >= F.lit(since), F.lit(False)).alias("suppressed"))


def reminder_effectiveness(entries: DataFrame, deliveries: DataFrame) -> DataFrame:
    """For each successful reminder (per distributor and run), the next file delivered after it.

    An as-of join written as a union and a window: reminder days and distinct
    delivery days of a distributor are stacked, and each reminder takes the
    first delivery day after it. Both sides are on the daily grain, so the
    per-distributor window is bounded by the calendar and the number of runs.
    """
    from pyspark.sql import Window

    from feedwatch.functions import dates as D
    from feedwatch.operators.volume import delivery_dates

    reminded = (entries.where(succeeded() & (F.col("distributor_id") != "???"))
                .groupBy("distributor_id", "run_id").agg(F.min("ts").alias("reminded_at"))
                .withColumn("day", F.to_date("reminded_at")))
    # A file dated after the day it was loaded has a typing error in its date.
    real = deliveries.where(F.col("file_date") <= F.to_date("loaded_at"))
    files = delivery_dates(real).select("distributor_id", F.col("file_date").alias("day"))
    stacked = reminded.withColumn("_file", F.lit(None).cast("date")).unionByName(
        files.withColumns({"run_id": F.lit(None).cast("string"), "reminded_at": F.lit(None).cast("timestamp_ntz"),
                           "_file": F.col("day")}))
    # Files of the reminder day itself were sent before the reminder: order them first.
    w = Window.partitionBy("distributor_id").orderBy(F.col("day"), F.col("_file").isNull().cast("int")) \
        .rowsBetween(1, Window.unboundedFollowing)
    nxt = stacked.withColumn("next_file_date", F.min("_file").over(w)).where(F.col("run_id").isNotNull())
    return nxt.select(
        "distributor_id", "run_id", "reminded_at", "next_file_date",
        D.business_days_between(F.col("day"), F.col("next_file_date")).alias("business_days_to_file"))


def attempted_identities(entries: DataFrame, run_id: str) -> DataFrame:
    """Logged attempts of one run per payload identity (id, to, subject)."""
    return (entries.where(F.col("run_id") == run_id)
            .groupBy("distributor_id", "to", "subject").agg(F.count(F.lit(1)).alias("_logged")))
