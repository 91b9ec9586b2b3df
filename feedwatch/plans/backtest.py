"""What other SLA settings would have meant in a past period."""

from __future__ import annotations

import datetime as dt
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwatch.operators.freshness import roster_ids
from feedwatch.operators.volume import consecutive, date_sets
from feedwatch.sources.inline import inline_rows

_RUN = T.StructType([T.StructField("sla_days", T.IntegerType()), T.StructField("holidays", T.BooleanType()),
                     *[T.StructField(c, T.DateType()) for c in ("as_of", "cutoff", "next_day")]])


def business_days(start: dt.date, end: dt.date, holidays: set[dt.date]) -> list[dt.date]:
    """Monday to Friday from ``start`` to ``end``, without the holidays."""
    days = (start + dt.timedelta(days=n) for n in range((end - start).days + 1))
    return [d for d in days if d.weekday() < 5 and d not in holidays]


def runs_of(sla_days: int, holidays: set[dt.date], start: dt.date, end: dt.date) -> list[tuple[dt.date, dt.date, dt.date]]:
    """Each business day's date, cutoff and next business day."""
    margin = dt.timedelta(days=30 + 2 * sla_days + len(holidays))
    days = business_days(start - margin, end + margin, holidays)
    return [(d, days[n - sla_days], days[n + 1]) for n, d in enumerate(days) if start <= d <= end]


def sla_policy_backtest(roster: DataFrame, deliveries: DataFrame, exemptions: DataFrame, start: dt.date, end: dt.date,
                        holidays: set[dt.date], sla_days: range = range(1, 6)) -> DataFrame:
    """Late distributors from ``start`` to ``end`` under each number of SLA days, with and without holidays.

    ``came_next_day`` counts late verdicts that a file dated the next business
    day made superfluous. All tax ids of a distributor count together, and an
    exemption counts from the day it was added. The runs of all settings are a
    small table, which each distributor's latest dates are joined with by day.
    """
    spark = roster.sparkSession
    records = [{"sla_days": n, "holidays": closed, "as_of": d, "cutoff": cutoff, "next_day": following}
               for n, closed in product(sla_days, (False, True)) for d, cutoff, following in runs_of(n, holidays if closed else set(), start, end)]
    runs = inline_rows(spark, records, _RUN)
    dates = date_sets(deliveries.join(roster_ids(roster), "distributor_id", "left_semi"), ["distributor_id"])
    spans = dates.select("distributor_id", "dates", F.explode(consecutive()).alias("span"))
    first = F.greatest("span.start", F.lit(start))
    last = F.least(F.coalesce(F.date_sub("span.next", 1), F.lit(end)), F.lit(end))
    spared = exemptions.where("distributor_id is not null").groupBy("distributor_id").agg(F.min(F.coalesce("added_on", F.lit(start))).alias("spared_from"))
    days = (spans.where(first <= last).select("distributor_id", F.col("span.start").alias("latest"), "dates", F.explode(F.sequence(first, last)).alias("as_of"))
            .join(spared, "distributor_id", "left").where(F.coalesce(F.col("as_of") < F.col("spared_from"), F.lit(True))))
    late = days.join(F.broadcast(runs), "as_of").where(F.col("latest") < F.col("cutoff"))  # a row for each setting and day
    found = late.groupBy("sla_days", "holidays").agg(
        F.count("*").alias("late"), F.count_distinct("distributor_id").alias("distributors"),
        F.count_if(F.array_contains("dates", F.col("next_day"))).alias("came_next_day"))
    zero = F.lit(0).cast("long")
    return (runs.groupBy("sla_days", "holidays").agg(F.count("*").alias("runs")).join(found, ["sla_days", "holidays"], "left")
            .select("sla_days", "holidays", "runs", *[F.coalesce(c, zero).alias(c) for c in ("late", "distributors", "came_next_day")]))
