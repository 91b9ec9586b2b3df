"""Publish the late list of each day, and again only where later loads have changed it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwatch.functions import dates as D
from feedwatch.operators.freshness import roster_ids
from feedwatch.operators.history import weekday_dates
from feedwatch.session import new_work_dir
from feedwatch.sources import published

LIST_COLUMNS = ["as_of", "distributor_id", "tax_id", "last_file_date", "days_overdue"]
PUBLISHED_COLUMNS = [*LIST_COLUMNS, "republished"]


def late_lists(roster: DataFrame, deliveries: DataFrame, exemptions: DataFrame, known_from: Column,
               start: dt.date, end: dt.date, sla_days: int = 3) -> DataFrame:
    """Who was late on each weekday from ``start`` to ``end`` by the files known on it.

    ``known_from`` is the first day whose list may use a delivery row. On a
    distributor's days, the latest file date known changes only when a newer one
    becomes known, so each such change is expanded into the days on which it
    made the distributor late. An exemption counts from the day it was added.
    """
    pair = ["distributor_id", "tax_id"]
    events = (deliveries.where("file_date is not null").join(roster_ids(roster), "distributor_id", "left_semi")
              .groupBy(*pair, known_from.alias("known")).agg(F.max("file_date").alias("file_date")))
    # One row at most for each calendar day of a pair, however many files it has sent.
    by_day = Window.partitionBy(*pair).orderBy("known")
    latest = events.withColumn("last_file_date", F.max("file_date").over(by_day)).withColumn("until", F.date_sub(F.lead("known").over(by_day), 1))
    # The first day whose cutoff lies after the last file.
    late_from = D.weekday_at(D.weekday_index(F.date_add("last_file_date", 1)) + F.lit(sla_days))
    first, last = F.greatest("known", late_from, F.lit(start)), F.least(F.coalesce("until", F.lit(end)), F.lit(end))
    late = (latest.where(first <= last).select(*pair, "last_file_date", F.explode(F.sequence(first, last)).alias("as_of"))
            .where(D.is_weekday("as_of")))
    spared = (exemptions.where("distributor_id is not null").groupBy("distributor_id")
              .agg(F.min(F.coalesce("added_on", F.lit(start))).alias("spared_from")))
    return (late.join(spared, "distributor_id", "left").where(F.coalesce(F.col("as_of") < F.col("spared_from"), F.lit(True)))
            .withColumn("days_overdue", D.business_days_between("last_file_date", "as_of")).select(*LIST_COLUMNS))


def publish_late_lists(roster: DataFrame, deliveries: DataFrame, exemptions: DataFrame, table: str, folder: str,
                       start: dt.date, end: dt.date, closing: dt.timedelta = dt.timedelta(hours=7), sla_days: int = 3) -> list[dt.date]:
    """Publish all days from ``start`` to ``end`` in ``table``, then the changed ones anew; returns these.

    A day's first edition uses the files dated before it and loaded before
    ``closing`` on it; the revised one uses all files dated before it. ``table``
    has one partition for each day, and only those of changed days are replaced.
    """
    spark = roster.sparkSession
    next_day = F.date_add("file_date", 1)
    loaded = F.to_date(F.col("loaded_at") - F.lit(closing)) + F.expr("interval 1 day")
    editions = new_work_dir(spark, "late-list-editions")
    for name, known_from in (("first", F.greatest(next_day, loaded.cast("date"))), ("revised", next_day)):
        late_lists(roster, deliveries, exemptions, known_from, start, end, sla_days).write.parquet(f"{editions}/{name}")
    schema = "as_of date, distributor_id string, tax_id string, last_file_date date, days_overdue int"
    first, revised = (spark.read.schema(schema).parquet(f"{editions}/{name}") for name in ("first", "revised"))
    days = weekday_dates(start, end)
    published.replace_partitions(first.withColumn("republished", F.lit(False)).repartition("as_of"), table, folder, "as_of", covered=days)
    # Grouping treats nulls as equal. At most one row for each day reaches the driver.
    both = first.withColumn("edition", F.lit(1)).unionByName(revised.withColumn("edition", F.lit(2)))
    changed = [r[0] for r in both.groupBy(*LIST_COLUMNS).agg(F.count_distinct("edition").alias("n")).where("n = 1").select("as_of").distinct().collect()]
    published.replace_partitions(revised.where(F.col("as_of").isin(changed)).withColumn("republished", F.lit(True)).repartition("as_of"),
                                 table, folder, "as_of", covered=changed)
    return sorted(changed)
