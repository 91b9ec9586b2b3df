"""Judge past reminders by what was known when they were sent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwatch.functions import dates as D
from feedwatch.functions.status import SENT_STATUSES
from feedwatch.policy import Policy


def reminder_justification(entries: DataFrame, deliveries: DataFrame, exemptions: DataFrame,
                           policy: Policy = Policy()) -> DataFrame:
    """Whether each distributor reminded in a run was late at that moment.

    A file is known once it is loaded and its date has come, so files dated
    ahead count from that day on. The log is first reduced to the moment from
    which each (distributor, tax id, file date) is known, and then to the latest
    of the files that the same reminder is the first to know. A running maximum
    per distributor and tax id gives the latest known file at each reminder.
    These windows are bounded by the number of runs, whatever the number of
    files.

    verdict, the first that holds: 'exempt' on that day; 'never_delivered';
    'justified' when the latest known file is before the cutoff; 'old_tax_id'
    when only that of some tax id is; 'on_time'.
    """
    real = (F.col("distributor_id") != "???") & F.col("status").isin(SENT_STATUSES) \
        & ~F.col("to").eqNullSafe(F.lit(policy.test_address))
    reminders = (entries.where(real).groupBy("run_id", "distributor_id").agg(F.min("ts").alias("sent_at"))
                 .withColumn("day", F.to_date("sent_at"))
                 .withColumn("nth", F.dense_rank().over(Window.partitionBy("distributor_id").orderBy("sent_at"))))
    # One array for each distributor, with a time for each run at most.
    times = reminders.groupBy("distributor_id").agg(F.collect_set("sent_at").alias("times"))
    # A file is known to every reminder sent after this time: its loading, or just before its date begins.
    known_from = F.greatest("loaded_at", F.col("file_date").cast("timestamp_ntz") - F.expr("INTERVAL '0.000001' SECOND"))
    files = (deliveries.where(F.col("file_date").isNotNull())
             .groupBy("distributor_id", "tax_id", "file_date").agg(F.min(known_from).alias("at")))
    # A file known exactly at the time of a reminder came too late for it.
    missed_by = F.size(F.filter("times", lambda time: time <= F.col("at")))
    news = (files.join(times, "distributor_id")
            .select("distributor_id", "tax_id", "file_date", (missed_by + 1).alias("nth"), F.size("times").alias("reminders"))
            .where("nth <= reminders").groupBy("distributor_id", "tax_id", "nth", "reminders").agg(F.max("file_date").alias("last")))
    in_turn = Window.partitionBy("distributor_id", "tax_id").orderBy("nth")
    until = F.coalesce(F.lead("nth").over(in_turn) - 1, F.col("reminders"))
    known = (news.select("distributor_id", "nth", until.alias("until"), F.max("last").over(in_turn).alias("last"))
             .select("distributor_id", "last", F.explode(F.sequence("nth", "until")).alias("nth"))
             .groupBy("distributor_id", "nth").agg(F.max("last").alias("last_known_file"), F.min("last").alias("oldest")))
    always = F.lit("0001-01-01").cast("date")
    exempt = (exemptions.where(F.col("distributor_id").isNotNull()).groupBy("distributor_id")
              .agg(F.min(F.coalesce("added_on", always)).alias("exempt_from")))
    judged = reminders.join(known, ["distributor_id", "nth"], "left").join(exempt, "distributor_id", "left") \
        .withColumn("cutoff", D.business_day_cutoff("day", policy.sla_days))
    verdict = (F.when(F.col("exempt_from") <= F.col("day"), "exempt")
               .when(F.col("last_known_file").isNull(), "never_delivered")
               .when(F.col("last_known_file") < F.col("cutoff"), "justified")
               .when(F.col("oldest") < F.col("cutoff"), "old_tax_id").otherwise("on_time"))
    return judged.select("run_id", "distributor_id", "sent_at", "last_known_file", "cutoff", verdict.alias("verdict"))
