"""Load the waiting landing files, then run the late check on the log with them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwatch import schemas
from feedwatch.functions import dates as D
from feedwatch.functions.dates import wall_clock
from feedwatch.operators import ingest
from feedwatch.operators.freshness import exempt_ids, roster_ids
from feedwatch.operators.reminders import build_payloads
from feedwatch.policy import Policy
from feedwatch.session import new_work_dir
from feedwatch.sources import files, published


def load_landing_files(lines: DataFrame, table: str, folder: str, load_name: str, loaded_at: dt.datetime) -> None:
    """Append the accepted lines to the delivery table, and the rejected ones to ``<table>_quarantine``.

    Both tables have one partition for each load, so running a load again
    replaces its rows instead of repeating them. Files go to ``folder``.
    """
    parsed = ingest.parse_landing_lines(lines, keep_line=True).withColumn("load", F.lit(load_name))
    rejected = parsed.where("not accepted").select("file_path", "line_no", "reject_reason", "line", "load")
    published.replace_partitions(rejected, f"{table}_quarantine", f"{folder}/quarantine", "load", "json", covered=[load_name])
    accepted = parsed.where("accepted").withColumn("loaded_at", wall_clock(loaded_at))
    published.replace_partitions(accepted.select(*schemas.DELIVERY_COLUMNS, "load"), table, f"{folder}/deliveries", "load", covered=[load_name])


def check_with_landed(roster: DataFrame, table: str, load_name: str, exemptions: DataFrame, folder: str,
                      payload_table: str, policy: Policy = Policy()) -> DataFrame:
    """Who is late without the files of one load ('before') and with them ('after').

    Raw files damage tax ids, so all files of a distributor count together.
    One row for each distributor late before or after, with the change:
    'cleared', 'still' or 'new'. Reminders for those late after loading only
    become the content of ``payload_table``, with files under ``folder``.
    """
    spark, landed = roster.sparkSession, F.col("load") == load_name
    files_of = spark.table(table).groupBy("distributor_id").agg(
        F.max(F.when(~landed, F.col("file_date"))).alias("last_file_before"), F.max("file_date").alias("last_file_after"),
        F.count_if(landed).alias("landed_rows"))
    cutoff = F.lit(D.python_cutoff(policy.as_of, policy.sla_days))
    status = (roster_ids(roster).distinct().join(exempt_ids(exemptions), "distributor_id", "left_anti")
              .join(files_of, "distributor_id"))
    before = F.coalesce(F.col("last_file_before") < cutoff, F.lit(False))
    after = F.coalesce(F.col("last_file_after") < cutoff, F.lit(False))
    changes = status.where(before | after).select(
        "distributor_id", F.when(before & after, "still").when(before, "cleared").otherwise("new").alias("change"),
        "landed_rows", "last_file_before", "last_file_after",
        F.when(after, D.business_days_between("last_file_after", F.lit(policy.as_of))).alias("days_overdue_after"))
    changes.write.parquet(changed := new_work_dir(spark, "landing-changes"))
    changes = spark.read.schema(changes.schema).parquet(changed)
    late = changes.where("change != 'cleared'").select(
        "distributor_id", F.col("last_file_after").alias("last_file_date"), F.col("days_overdue_after").alias("days_overdue"))
    files.sink_payload_json(build_payloads(roster.join(late, "distributor_id"), policy), payload_table, f"{folder}/payloads")
    return changes
