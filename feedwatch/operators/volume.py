"""Delivery volume and cadence profiles.

All of these are grouped aggregates with map-side partial aggregation, so a
distributor that sends a third of all files still costs one partial row per
map task. Exact medians use percentile_disc, whose buffer holds one counter
per distinct value rather than every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwatch.functions import dates as D


def _dated(deliveries: DataFrame) -> DataFrame:
    return deliveries.where(F.col("distributor_id").isNotNull() & F.col("file_date").isNotNull())


def daily_volume(deliveries: DataFrame) -> DataFrame:
    return _dated(deliveries).groupBy("distributor_id", "file_date").agg(
        F.count(F.lit(1)).alias("files"), F.sum("row_count").cast("long").alias("total_rows"))


def weekday_delivery_profile(deliveries: DataFrame) -> DataFrame:
    return (_dated(deliveries).withColumn("weekday", D.iso_weekday("file_date"))
            .groupBy("distributor_id", "weekday")
            .agg(F.count_distinct("file_date").alias("dates"), F.count(F.lit(1)).alias("files")))


def approx_distributors_per_day(deliveries: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct distributors per file date."""
    return _dated(deliveries).groupBy("file_date").agg(
        F.approx_count_distinct("distributor_id", rsd).cast("double").alias("distributors_est"))


def approx_row_count_quantiles(deliveries: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of rows per file, per distributor."""
    rows = deliveries.where(F.col("distributor_id").isNotNull() & F.col("row_count").isNotNull())
    q = F.percentile_approx("row_count", [0.5, 0.95], accuracy)
    return rows.groupBy("distributor_id").agg(F.count(F.lit(1)).alias("files"), q.alias("_q")).select(
        "distributor_id", "files", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p95"))


def lower_median_rows(deliveries: DataFrame) -> DataFrame:
    """Exact lower median of row_count per distributor (value at position ceil(n/2))."""
    rows = deliveries.where(F.col("distributor_id").isNotNull() & F.col("row_count").isNotNull())
    median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY row_count)")
    return rows.groupBy("distributor_id").agg(median.cast("int").alias("median_rows"))


def volume_anomaly_flags(deliveries: DataFrame, factor: int = 5) -> DataFrame:
    """Files far below or above their distributor's median volume."""
    rows = deliveries.where(F.col("distributor_id").isNotNull() & F.col("row_count").isNotNull())
    joined = rows.join(lower_median_rows(deliveries), "distributor_id")
    rc, med = F.col("row_count").cast("long"), F.col("median_rows").cast("long")
    flag = F.when(rc * factor < med, "low").when(rc > med * factor, "high")
    return joined.withColumn("flag", flag).where(F.col("flag").isNotNull()).select(
        "distributor_id", "file_date", "file_name", "row_count", "median_rows", "flag")


# A hub's branch files are named <base code>_<yyyyMMdd>_<branch>.<extension>.
BRANCH_PATTERN = "_[0-9]{8}_([^_./]+)[.][A-Za-z]+$"


def hub_branch_volume(deliveries: DataFrame) -> DataFrame:
    """Files and data rows per distributor, branch and file date, for branch-suffixed file names."""
    branch = F.regexp_extract(F.col("file_name"), BRANCH_PATTERN, 1)
    return (_dated(deliveries).withColumn("branch", branch).where(F.col("branch") != "")
            .groupBy("distributor_id", "branch", "file_date")
            .agg(F.count(F.lit(1)).alias("files"), F.sum("row_count").cast("long").alias("total_rows")))


def branch_delivery_gaps(deliveries: DataFrame, sla_days: int = 3) -> DataFrame:
    """Gaps of at least sla_days business days between consecutive delivery dates of each hub branch.

    A hub can look on time while one of its branches has stopped sending;
    this looks at each branch's own dates.
    """
    branch = F.regexp_extract(F.col("file_name"), BRANCH_PATTERN, 1)
    branched = deliveries.withColumn("branch", branch).where(F.col("branch") != "")
    pairs = date_sets(branched, ["distributor_id", "branch"]).select(
        "distributor_id", "branch", F.explode(consecutive()).alias("_p"))
    gaps = pairs.select("distributor_id", "branch", F.col("_p.start").alias("gap_start"),
                        F.col("_p.next").alias("gap_end"))
    missing = D.weekdays_strictly_between(F.col("gap_start"), F.col("gap_end"))
    return gaps.where(F.col("gap_end").isNotNull()).withColumn("missing_business_days", missing) \
        .where(F.col("missing_business_days") >= sla_days)


def delivery_dates(deliveries: DataFrame) -> DataFrame:
    """Distinct (distributor, file date) pairs: the daily grain every cadence job starts from."""
    return _dated(deliveries).select("distributor_id", "file_date").distinct()


def date_sets(deliveries: DataFrame, keys: list[str], name: str = "dates") -> DataFrame:
    """Per key, the sorted array of its distinct file dates.

    The set is built with a partial aggregate, so a distributor holding a
    large share of the rows is reduced per map task, and its size is bounded
    by the number of calendar days, not by the number of files. One shuffle
    replaces a distinct followed by a window.
    """
    return _dated(deliveries).groupBy(*keys).agg(F.array_sort(F.collect_set("file_date")).alias(name))


def consecutive(dates: str = "dates") -> Column:
    """Array of (start, next) structs for consecutive elements; next is null for the last one."""
    arr = F.col(dates)
    return F.transform(arr, lambda d, i: F.struct(d.alias("start"), F.get(arr, i + 1).alias("next")))


def delivery_gaps(deliveries: DataFrame, sla_days: int = 3) -> DataFrame:
    """Gaps between consecutive delivery dates that skip at least sla_days business days."""
    pairs = date_sets(deliveries, ["distributor_id"]).select(
        "distributor_id", F.explode(consecutive()).alias("_p"))
    gaps = pairs.select("distributor_id", F.col("_p.start").alias("gap_start"), F.col("_p.next").alias("gap_end"))
    missing = D.weekdays_strictly_between(F.col("gap_start"), F.col("gap_end"))
    return gaps.where(F.col("gap_end").isNotNull()).withColumn("missing_business_days", missing) \
        .where(F.col("missing_business_days") >= sla_days)


def distributor_scorecard(roster: DataFrame, deliveries: DataFrame, entries: DataFrame) -> DataFrame:
    """One line per roster distributor: delivery history, tax ids and reminder history."""
    from feedwatch.functions.status import failed

    ids = roster.where(F.col("distributor_id").isNotNull()).select("distributor_id").distinct()
    deliv = deliveries.groupBy("distributor_id").agg(
        F.min("file_date").alias("first_file_date"), F.max("file_date").alias("last_file_date"),
        F.count_distinct("file_date").alias("delivery_days"), F.count(F.lit(1)).alias("files"),
        F.sum("row_count").cast("long").alias("total_rows"), F.count_distinct("tax_id").alias("tax_ids"))
    rem = entries.groupBy("distributor_id").agg(
        F.count_if(~failed()).alias("reminders_sent"), F.count_if(failed()).alias("reminders_failed"))
    out = ids.join(deliv, "distributor_id", "left").join(rem, "distributor_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "distributor_id", "first_file_date", "last_file_date",
        F.coalesce("delivery_days", zero).alias("delivery_days"), F.coalesce("files", zero).alias("files"),
        F.coalesce("total_rows", zero).alias("total_rows"), F.coalesce("tax_ids", zero).alias("tax_ids"),
        F.coalesce("reminders_sent", zero).alias("reminders_sent"),
        F.coalesce("reminders_failed", zero).alias("reminders_failed"))


def volume_change_points(deliveries: DataFrame, min_days: int = 20, factor: float = 1.5) -> DataFrame:
    """Per distributor, the day from which its daily volume differs most from the days before, and how.

    The running sum of volumes strays furthest from a straight line just before
    that day (the first one on a tie). Both sides have at least ``min_days``
    days; distributors with fewer are left out. ``direction`` is 'down' or 'up'
    if the mean changes by more than ``factor``. Sums are whole numbers, so ties
    are exact. Windows run over one row for each calendar day of a distributor.
    """
    daily = daily_volume(deliveries).where("total_rows is not null").withColumn("total_rows", F.col("total_rows").cast("decimal(20,0)"))
    days = Window.partitionBy("distributor_id").orderBy("file_date")
    so_far, all_days = days.rowsBetween(Window.unboundedPreceding, 0), Window.partitionBy("distributor_id")
    placed = daily.select(
        "distributor_id", F.lead("file_date").over(days).alias("changed_on"), F.row_number().over(days).alias("k"), F.count("*").over(all_days).alias("n"),
        F.sum("total_rows").over(so_far).cast("decimal(20,0)").alias("before"), F.sum("total_rows").over(all_days).cast("decimal(20,0)").alias("total"))
    # n times the distance from the line.
    strays = F.abs(F.col("before") * F.col("n").cast("decimal(10,0)") - F.col("total") * F.col("k").cast("decimal(10,0)"))
    best = (placed.where((F.col("k") >= min_days) & (F.col("k") <= F.col("n") - min_days))
            .groupBy("distributor_id").agg(F.max(F.struct(strays.alias("strays"), (-F.col("k")).alias("first"), "changed_on", "before", "total", "n")).alias("at")))
    k = -F.col("at.first")
    means = best.select("distributor_id", "at.changed_on", (F.col("at.before").cast("double") / k).alias("mean_before"),
                        ((F.col("at.total") - F.col("at.before")).cast("double") / (F.col("at.n") - k)).alias("mean_after"))
    direction = (F.when(F.col("mean_after") < F.col("mean_before") / factor, "down")
                 .when(F.col("mean_after") > F.col("mean_before") * factor, "up").otherwise("steady"))
    return means.select("distributor_id", "changed_on", direction.alias("direction"), "mean_before", "mean_after")


def data_ready_times(deliveries: DataFrame, percent: int = 95) -> DataFrame:
    """For each file date, when the first, ``percent`` of, and all its distributors had delivered.

    Only distributors that ever delivered for the date count, each from its
    earliest load. Files dated after they were loaded are typing errors and are
    left out. The sorted list behind a date has one time for each distributor,
    so times are counted instead of listed: equal ones share a row.
    """
    known = deliveries.where("distributor_id is not null and file_date <= to_date(loaded_at)")
    came = known.groupBy("file_date", "distributor_id").agg(F.min("loaded_at").alias("at"))
    times = came.groupBy("file_date", "at").agg(F.count("*").alias("n"))
    so_far = Window.partitionBy("file_date").orderBy("at")
    placed = times.withColumn("there", F.sum("n").over(so_far)).withColumn("all", F.sum("n").over(Window.partitionBy("file_date")))
    return placed.groupBy("file_date").agg(
        F.max("all").alias("distributors"), F.min("at").alias("first_at"),
        F.min(F.when(F.col("there") * 100 >= F.col("all") * percent, F.col("at"))).alias("ready_at"), F.max("at").alias("complete_at"))
