"""Replay the daily check over a range of past run dates in one pass.

The late set for a run date d uses only deliveries with file_date <= d. For
each (distributor, tax id) the latest file as of d is the last distinct file
date at or before d, so the distinct file dates split the calendar into
intervals [f_i, f_{i+1}) during which the latest file is f_i. Each interval is
expanded into the weekday run dates it covers inside the requested range
(bounded by the range length), which gives one row per (pair, run date)
without a cross join and without re-reading the deliveries per date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwatch.functions import dates as D
from feedwatch.operators.volume import consecutive, date_sets


HISTORY_SCHEMA = T.StructType([T.StructField("as_of", T.DateType())] + [
    T.StructField(c, T.LongType()) for c in ["monitored", "late", "never_delivered", "overdue_days_total"]])


def weekday_dates(start: dt.date, end: dt.date) -> list[dt.date]:
    days = (end - start).days + 1
    return [start + dt.timedelta(days=i) for i in range(max(days, 0))
            if (start + dt.timedelta(days=i)).weekday() < 5]


def run_dates(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """Monday-to-Friday dates in [start, end] as a one-column DataFrame."""
    seq = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("as_of"))
    return seq.where(D.is_weekday("as_of"))


def pair_days(deliveries: DataFrame, start: dt.date, end: dt.date, weekends: bool = False) -> DataFrame:
    """(distributor_id, tax_id, as_of, last_file_date) for every weekday as_of in [start, end]
    (every day, with ``weekends``) on which the pair has delivered at least once (file_date <= as_of)."""
    dated = deliveries.where(F.col("file_date") <= F.lit(end))
    intervals = date_sets(dated, ["distributor_id", "tax_id"]).select(
        "distributor_id", "tax_id", F.explode(consecutive()).alias("_iv"))
    f, nxt = F.col("_iv.start"), F.col("_iv.next")
    lo = F.greatest(f, F.lit(start))
    hi = F.least(F.coalesce(F.date_sub(nxt, 1), F.lit(end)), F.lit(end))
    covered = intervals.where(lo <= hi).select(
        "distributor_id", "tax_id", f.alias("last_file_date"), F.explode(F.sequence(lo, hi)).alias("as_of"))
    return covered if weekends else covered.where(D.is_weekday("as_of"))


def late_by_day(deliveries: DataFrame, exemptions: DataFrame | None, start: dt.date, end: dt.date,
                sla_days: int = 3, weekends: bool = False) -> DataFrame:
    """Per (distributor_id, as_of): rollup pairs, late pairs and their business days overdue."""
    pairs = pair_days(deliveries, start, end, weekends)
    cutoff = D.business_day_cutoff(F.col("as_of"), sla_days)
    late = F.col("last_file_date") < cutoff
    if exemptions is not None:
        exempt = exemptions.select("distributor_id").where(F.col("distributor_id").isNotNull()).distinct() \
            .withColumn("_exempt", F.lit(True))
        pairs = pairs.join(exempt, "distributor_id", "left")
        late = late & F.col("_exempt").isNull()
    overdue = D.business_days_between(F.col("last_file_date"), F.col("as_of"))
    return (pairs.withColumn("_late", late)
            .groupBy("distributor_id", "as_of")
            .agg(F.count(F.lit(1)).alias("pairs"),
                 F.count_if("_late").alias("late_pairs"),
                 F.sum(F.when(F.col("_late"), overdue)).cast("long").alias("overdue_sum"),
                 F.max(F.when(F.col("_late"), overdue)).alias("max_overdue"),
                 F.max("last_file_date").alias("last_seen")))


def roster_row_counts(roster: DataFrame) -> DataFrame:
    return roster.where(F.col("distributor_id").isNotNull()).groupBy("distributor_id") \
        .agg(F.count(F.lit(1)).alias("roster_rows"))


def sla_history_by_day(roster: DataFrame, deliveries: DataFrame, exemptions: DataFrame,
                       start: dt.date, end: dt.date, sla_days: int = 3) -> DataFrame:
    """Monitored, late and never-delivered counts as if the check had run on each weekday."""
    spark = roster.sparkSession
    total_roster_rows = roster.count()
    per_day = late_by_day(deliveries, exemptions, start, end, sla_days) \
        .join(roster_row_counts(roster), "distributor_id")
    rr = F.col("roster_rows")
    sums = per_day.groupBy("as_of").agg(
        F.sum(rr * (F.col("pairs") - 1)).alias("_extra"),
        F.sum(rr).alias("_delivered_rows"),
        F.sum(rr * F.col("late_pairs")).alias("_late"),
        F.sum(rr * F.coalesce(F.col("overdue_sum"), F.lit(0))).alias("_overdue"))
    days = run_dates(spark, start, end).join(sums, "as_of", "left")
    zero = F.lit(0)
    return days.select(
        "as_of",
        (F.lit(total_roster_rows) + F.coalesce("_extra", zero)).cast("long").alias("monitored"),
        F.coalesce("_late", zero).cast("long").alias("late"),
        (F.lit(total_roster_rows) - F.coalesce("_delivered_rows", zero)).cast("long").alias("never_delivered"),
        F.coalesce("_overdue", zero).cast("long").alias("overdue_days_total"))


def compliance_rate(roster: DataFrame, deliveries: DataFrame, exemptions: DataFrame,
                    start: dt.date, end: dt.date, sla_days: int = 3) -> DataFrame:
    """Share of weekday runs in [start, end] on which each roster distributor was not late."""
    checked = len(weekday_dates(start, end))
    late_days = (late_by_day(deliveries, exemptions, start, end, sla_days)
                 .where(F.col("late_pairs") > 0)
                 .groupBy("distributor_id").agg(F.count(F.lit(1)).alias("days_late")))
    ids = roster.where(F.col("distributor_id").isNotNull()).select("distributor_id").distinct()
    out = ids.join(late_days, "distributor_id", "left").select(
        "distributor_id", F.lit(checked).cast("long").alias("days_checked"),
        F.coalesce("days_late", F.lit(0)).cast("long").alias("days_late"))
    rate = (F.col("days_checked") - F.col("days_late")) / F.col("days_checked")
    return out.withColumn("on_time_rate", F.when(F.col("days_checked") > 0, rate).cast("double"))


def late_set_changes(roster: DataFrame, deliveries: DataFrame, exemptions: DataFrame,
                     previous: dt.date, current: dt.date, sla_days: int = 3) -> DataFrame:
    """Distributors newly late, recovered or still late between two run dates."""
    lo, hi = min(previous, current), max(previous, current)
    late = (late_by_day(deliveries, exemptions, lo, hi, sla_days, weekends=True)
            .where((F.col("late_pairs") > 0) & F.col("as_of").isin(previous, current))
            .join(roster_ids_only(roster), "distributor_id", "left_semi"))
    per_id = late.groupBy("distributor_id").agg(
        F.max((F.col("as_of") == F.lit(previous)).cast("int")).alias("_prev"),
        F.max((F.col("as_of") == F.lit(current)).cast("int")).alias("_cur"),
        F.max(F.when(F.col("as_of") == F.lit(current), F.col("max_overdue"))).alias("days_overdue_now"))
    change = F.when((F.col("_prev") == 1) & (F.col("_cur") == 1), "still") \
        .when(F.col("_cur") == 1, "new").otherwise("recovered")
    return per_id.select("distributor_id", change.alias("change"), F.col("days_overdue_now").cast("int"))


def sla_breach_streaks(roster: DataFrame, deliveries: DataFrame, exemptions: DataFrame,
                       start: dt.date, end: dt.date, sla_days: int = 3) -> DataFrame:
    """Per roster distributor: late weekday runs in [start, end], the longest run of
    consecutive late weekdays, and the streak still open on ``end``.

    Consecutive late weekdays share the value (weekday number - rank), so each
    streak is one group; the window runs per distributor over at most the
    number of weekdays in the range.
    """
    from pyspark.sql import Window

    late_days = (late_by_day(deliveries, exemptions, start, end, sla_days)
                 .where(F.col("late_pairs") > 0).select("distributor_id", "as_of"))
    w = Window.partitionBy("distributor_id").orderBy("as_of")
    islands = late_days.withColumn("_island", D.weekday_index("as_of") - F.row_number().over(w))
    streaks = islands.groupBy("distributor_id", "_island").agg(
        F.count(F.lit(1)).alias("_len"), F.min("as_of").alias("_first"), F.max("as_of").alias("_last"))
    last_run = max(d for d in weekday_dates(start, end)) if weekday_dates(start, end) else end
    open_streak = F.col("_last") == F.lit(last_run)
    per_id = streaks.groupBy("distributor_id").agg(
        F.sum("_len").alias("days_late"), F.max("_len").alias("longest_streak"),
        F.max(F.when(open_streak, F.col("_len"))).alias("current_streak"),
        F.max(F.when(open_streak, F.col("_first"))).alias("current_streak_start"))
    ids = roster.where(F.col("distributor_id").isNotNull()).select("distributor_id").distinct()
    zero = F.lit(0).cast("long")
    return ids.join(per_id, "distributor_id", "left").select(
        "distributor_id", F.coalesce("days_late", zero).alias("days_late"),
        F.coalesce("longest_streak", zero).alias("longest_streak"),
        F.coalesce("current_streak", zero).alias("current_streak"), "current_streak_start")


def roster_ids_only(roster: DataFrame) -> DataFrame:
    return roster.select("distributor_id").where(F.col("distributor_id").isNotNull())
