"""Delivery cadence per distributor and the date its next file is expected.

The cadence is the median step, in business days, between consecutive
delivery dates in a recent window. From the last file it gives the expected
next file date, and from the SLA the first run date on which the distributor
would be reported late. Everything runs on the daily grain (distinct file
dates), so the per-distributor window is bounded by the calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwatch.functions import dates as D
from feedwatch.operators.volume import consecutive, date_sets


def _lower_median(sorted_values: Column) -> Column:
    """Element at position ceil(n/2) of a sorted array; null for an empty array."""
    n = F.size(sorted_values)
    return F.when(n > 0, F.element_at(sorted_values, F.ceil(n / 2).cast("int")))


def expected_next_delivery(deliveries: DataFrame, as_of: dt.date, sla_days: int = 3,
                           lookback_days: int = 120) -> DataFrame:
    """Per distributor: last file, cadence, expected next file, first late run date and a status.

    status is 'late' when the SLA is already missed on as_of, 'overdue' when
    the expected date has passed but the SLA still holds, 'at_risk' when the
    usual cadence would only bring the next file after the SLA deadline, and
    'on_track' otherwise. Future-dated files (after as_of) are ignored.
    """
    recent_from = as_of - dt.timedelta(days=lookback_days)
    sets = date_sets(deliveries.where(F.col("file_date") <= F.lit(as_of)), ["distributor_id"])
    pairs = consecutive()
    step = lambda p: D.weekday_index(p["next"]) - D.weekday_index(p["start"])
    all_steps = F.array_sort(F.filter(F.transform(pairs, step), lambda x: x > 0))
    recent_steps = F.array_sort(F.filter(
        F.transform(F.filter(pairs, lambda p: p["next"] >= F.lit(recent_from)), step), lambda x: x > 0))
    per_id = sets.select(
        "distributor_id", F.array_max("dates").alias("last_file_date"), F.size("dates").cast("long").alias("delivery_days"),
        _lower_median(recent_steps).alias("_recent"), _lower_median(all_steps).alias("_all"))
    cadence = F.greatest(F.coalesce(F.col("_recent"), F.col("_all"), F.lit(1)), F.lit(1)).cast("int")
    last = F.col("last_file_date")
    next_date = D.weekday_at(D.weekday_index(last) + F.col("cadence_business_days"))
    late_from = D.weekday_at(D.weekday_index(F.date_add(last, 1)) + sla_days)
    status = (F.when(F.lit(as_of) >= F.col("late_from"), "late")
              .when(F.col("expected_next_date") <= F.lit(as_of), "overdue")
              .when(F.col("expected_next_date") >= F.col("late_from"), "at_risk")
              .otherwise("on_track"))
    return (per_id.withColumn("cadence_business_days", cadence)
            .withColumn("expected_next_date", next_date)
            .withColumn("late_from", late_from)
            .withColumn("status", status)
            .select("distributor_id", "last_file_date", "delivery_days", "cadence_business_days",
                    "expected_next_date", "late_from", "status"))


def next_file_waiting_time(deliveries: DataFrame, as_of: dt.date) -> DataFrame:
    """The chance of a file within n business days of the last one, for distributors of like cadence.

    Distributors are grouped by their mean wait in tenths of a business day. A
    wait that is still open on ``as_of`` counts among those that lasted as long,
    but not as one that ended (the Kaplan-Meier estimate), so a distributor that
    has stopped doesn't make the others look quicker than they are.
    """
    spans = date_sets(deliveries.where(F.col("file_date") <= F.lit(as_of)), ["distributor_id"]).select(
        "distributor_id", F.explode(consecutive()).alias("span"))
    length = D.weekday_index(F.date_add(F.coalesce("span.next", F.lit(as_of)), 1)) - D.weekday_index(F.date_add("span.start", 1))
    waits = spans.select("distributor_id", length.alias("n"), F.col("span.next").isNotNull().alias("ended"))
    own = Window.partitionBy("distributor_id")  # one row for each of its delivery dates
    each = (waits.withColumn("total", F.sum(F.when(F.col("ended"), F.col("n"))).over(own)).withColumn("done", F.count_if("ended").over(own))
            .where("done > 0").withColumn("cadence", F.floor(F.col("total") * 10 / F.col("done")).cast("int")))
    counts = each.groupBy("cadence", "n").agg(F.count("*").alias("waits"), F.count_if("ended").alias("files"))
    lengths = Window.partitionBy("cadence").orderBy("n")  # one row for each length of a wait
    at_risk = F.sum("waits").over(Window.partitionBy("cadence").orderBy(F.desc("n")))
    open_share = F.product(1 - F.col("files") / F.col("at_risk")).over(lengths)
    return (counts.withColumn("at_risk", at_risk).withColumn("chance", 1 - open_share).where("files > 0")
            .select("cadence", "n", "at_risk", "files", "chance"))
