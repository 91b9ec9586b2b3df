"""Delivery rollup, consolidation with the roster and the business-day SLA test.

The plan is aggregate-first: deliveries are rolled up per (distributor, tax
id) with a two-phase hash aggregate, so a hub distributor holding a large
share of the rows is reduced to one row per map task before any shuffle. Only
then is the (small) rollup joined to the roster. Catalyst moves the roster
filter below the aggregate by itself when the roster is small enough to
broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwatch.functions import dates as D
from feedwatch.operators.ordering import with_global_position
from feedwatch.policy import Policy
from feedwatch.session import ensure_checkpoint_dir

ROLLUP_COLUMNS = ["distributor_id", "tax_id", "last_invoice_date", "last_file_date", "total_rows"]
LATE_COLUMNS = ["distributor_id", "distributor_name", "tax_id", "last_file_date", "total_rows",
                "cutoff", "days_overdue"]


def roster_ids(roster: DataFrame) -> DataFrame:
    """Non-null roster ids (repeats kept; semi and anti joins do not multiply rows)."""
    return roster.select("distributor_id").where(F.col("distributor_id").isNotNull())


def skip_distributors(roster: DataFrame, skip) -> DataFrame:
    """Leave chosen distributors out of monitoring for one run (exact id match)."""
    skip = list(skip or [])
    if not skip:
        return roster
    return roster.where(~F.coalesce(F.col("distributor_id").isin(skip), F.lit(False)))


def rollup_all(deliveries: DataFrame) -> DataFrame:
    """Per (distributor_id, tax_id) over every row: independent maxima and the row sum.

    A null tax id is its own group; repeats and future-dated files count.
    """
    return (deliveries
            .groupBy("distributor_id", "tax_id")
            .agg(F.max("invoice_date").alias("last_invoice_date"),
                 F.max("file_date").alias("last_file_date"),
                 F.sum("row_count").cast("long").alias("total_rows")))


def counted_rollup(deliveries: DataFrame) -> DataFrame:
    """``rollup_all`` plus each group's row count, written once to the shared checkpoint folder.

    Jobs that need several figures from one run (the daily run, the stage
    counts) derive them all from this small table, so the delivery log is
    scanned once per run rather than once per figure.
    """
    ensure_checkpoint_dir(deliveries.sparkSession)
    return (deliveries.groupBy("distributor_id", "tax_id")
            .agg(F.max("invoice_date").alias("last_invoice_date"),
                 F.max("file_date").alias("last_file_date"),
                 F.sum("row_count").cast("long").alias("total_rows"),
                 F.count(F.lit(1)).alias("delivery_rows"))
            .checkpoint(eager=True))


def delivery_rollup(deliveries: DataFrame, roster: DataFrame) -> DataFrame:
    """Rollup of the deliveries of roster distributors (exact id match)."""
    return rollup_all(deliveries).join(roster_ids(roster), "distributor_id", "left_semi") \
        .select(*ROLLUP_COLUMNS)


def consolidate(roster: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Every roster row left-joined to its rollup rows.

    Repeated roster ids fan out, and a distributor with two tax ids gets two
    rows. Deliveries of ids not on the roster fall away in the join. Without
    any row count, total_rows is 0.
    """
    return consolidate_rollup(roster, rollup_all(deliveries))


def consolidate_rollup(roster: DataFrame, rollup: DataFrame) -> DataFrame:
    """Consolidated rows from an already computed rollup."""
    marked = rollup.where(F.col("distributor_id").isNotNull()).withColumn("_delivered", F.lit(True))
    joined = roster.join(marked, "distributor_id", "left")
    return joined.withColumns({
        "total_rows": F.coalesce("total_rows", F.lit(0).cast("long")),
        "never_delivered": F.col("_delivered").isNull()}).drop("_delivered")


def consolidated_status(roster: DataFrame, deliveries: DataFrame) -> DataFrame:
    c = consolidate(roster, deliveries)
    return c.select(
        "distributor_id", "distributor_name", "tax_id", "last_invoice_date", "last_file_date",
        "total_rows", "never_delivered",
        D.day_first("last_invoice_date").alias("last_invoice_text"),
        D.day_first("last_file_date").alias("last_file_text"))


def exempt_ids(exemptions: DataFrame) -> DataFrame:
    """Exempt distributor ids; a null id in the exemption list exempts nobody."""
    return exemptions.select("distributor_id").where(F.col("distributor_id").isNotNull())


def flag_late(consolidated: DataFrame, as_of: dt.date, sla_days: int) -> DataFrame:
    """Add the cutoff, the late test and business days overdue.

    The cutoff is folded to a date literal on the driver. A missing last file
    date is never late (a distributor that never delivered counts as on time).
    """
    cutoff = D.python_cutoff(as_of, sla_days)
    return consolidated.withColumns({
        "cutoff": F.lit(cutoff),
        "is_late": F.coalesce(F.col("last_file_date") < F.lit(cutoff), F.lit(False)),
        "days_overdue": D.business_days_between("last_file_date", F.lit(as_of)),
    })


def late_rows(roster: DataFrame, deliveries: DataFrame, exemptions: DataFrame | None,
              policy: Policy) -> DataFrame:
    """Consolidated rows past the cutoff, minus exempt ids, with every roster column."""
    return late_rows_from_rollup(roster, rollup_all(deliveries), exemptions, policy)


def late_rows_from_rollup(roster: DataFrame, rollup: DataFrame, exemptions: DataFrame | None,
                          policy: Policy) -> DataFrame:
    roster = skip_distributors(roster, policy.skip)
    flagged = flag_late(consolidate_rollup(roster, rollup), policy.as_of, policy.sla_days)
    late = flagged.where("is_late")
    if exemptions is not None:
        late = late.join(exempt_ids(exemptions), "distributor_id", "left_anti")
    return late


def late_from_rollup(roster: DataFrame, rollup: DataFrame, exemptions: DataFrame | None,
                     policy: Policy = Policy()) -> DataFrame:
    """The late set computed from a maintained rollup instead of the raw deliveries."""
    return late_rows_from_rollup(roster, rollup, exemptions, policy).select(*LATE_COLUMNS)


def late_distributors(roster: DataFrame, deliveries: DataFrame, exemptions: DataFrame | None,
                      policy: Policy = Policy()) -> DataFrame:
    """Who is late, since when and by how many business days."""
    return late_rows(roster, deliveries, exemptions, policy).select(*LATE_COLUMNS)


def exemption_effect(roster: DataFrame, deliveries: DataFrame, exemptions: DataFrame,
                     policy: Policy = Policy()) -> DataFrame:
    """Exempt distributors that would be late without their exemption, with the reason."""
    flagged = flag_late(consolidate(roster, deliveries), policy.as_of, policy.sla_days).where("is_late")
    best = (exemptions.where(F.col("distributor_id").isNotNull())
            .groupBy("distributor_id")
            .agg(F.max(F.struct(F.col("added_on"), F.col("reason"))).alias("_best")))
    return flagged.join(best, "distributor_id").select(
        "distributor_id", "tax_id", "last_file_date", "days_overdue", F.col("_best.reason").alias("reason"))


def business_days_since_last_file(rollup: DataFrame, as_of: dt.date) -> DataFrame:
    return rollup.select("distributor_id", "tax_id", "last_file_date",
                         D.business_days_between("last_file_date", F.lit(as_of)).alias("business_days"))


def order_by_staleness(rollup: DataFrame) -> DataFrame:
    """Number rollup rows from the stalest latest file to the freshest."""
    order = [F.col("last_file_date").asc_nulls_first(), F.col("distributor_id").asc_nulls_first(),
             F.col("tax_id").asc_nulls_first()]
    return with_global_position(rollup, order).select("position", *ROLLUP_COLUMNS)


def never_delivered(roster: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Roster ids with no delivery row at all (exact id match)."""
    counts = roster_ids(roster).groupBy("distributor_id").agg(F.count(F.lit(1)).alias("roster_rows"))
    delivered = deliveries.select("distributor_id").where(F.col("distributor_id").isNotNull()).distinct()
    return counts.join(delivered, "distributor_id", "left_anti")


def calendar_status(deliveries: DataFrame, as_of: dt.date, days: int = 3) -> DataFrame:
    """Label each delivery on time when filed within ``days`` calendar days of as_of."""
    threshold = as_of - dt.timedelta(days=days)
    return deliveries.withColumn(
        "status", F.when(F.col("file_date") >= F.lit(threshold), "on_time").otherwise("late"))


def delivery_status_listing(deliveries: DataFrame, as_of: dt.date, days: int = 3) -> DataFrame:
    return (calendar_status(deliveries, as_of, days)
            .select("distributor_id", "tax_id", "invoice_date", "file_date", "row_count", "file_name", "status")
            .orderBy(F.col("file_date").asc_nulls_first(), "distributor_id", "file_name"))


def age_bucket_counts(deliveries: DataFrame, as_of: dt.date) -> DataFrame:
    """Deliveries aged at most two calendar days, and more than three."""
    age = D.calendar_age("file_date", F.lit(as_of))
    return deliveries.agg(F.count_if(age <= 2).alias("recent"), F.count_if(age > 3).alias("old"))


def run_summary(roster: DataFrame, deliveries: DataFrame, exemptions: DataFrame,
                policy: Policy = Policy()) -> DataFrame:
    """Monitored, on time, late, exemptions listed, payloads and mode, in one row."""
    return summary_from_rollup(roster, rollup_all(deliveries), exemptions, policy)


def summary_from_rollup(roster: DataFrame, rollup: DataFrame, exemptions: DataFrame,
                        policy: Policy = Policy()) -> DataFrame:
    """The run summary from an already computed rollup.

    Consolidated rows and exemption ids are stacked into one input so a single
    aggregate produces every figure.
    """
    roster = skip_distributors(roster, policy.skip)
    flagged = flag_late(consolidate_rollup(roster, rollup), policy.as_of, policy.sla_days)
    exempt = exempt_ids(exemptions).distinct().withColumn("_exempt", F.lit(True))
    marked = flagged.join(exempt, "distributor_id", "left").select(
        F.lit(1).alias("_monitored"),
        (F.col("is_late") & F.col("_exempt").isNull()).alias("_late"),
        F.lit(None).cast("string").alias("_listed"))
    listed = exempt_ids(exemptions).select(
        F.lit(0).alias("_monitored"), F.lit(False).alias("_late"), F.col("distributor_id").alias("_listed"))
    counts = marked.unionByName(listed).agg(
        F.sum("_monitored").cast("long").alias("monitored"),
        F.count_if("_late").alias("late"),
        F.count_distinct("_listed").alias("exemptions_listed"))
    return counts.select(
        F.coalesce("monitored", F.lit(0)).alias("monitored"),
        (F.coalesce("monitored", F.lit(0)) - F.col("late")).alias("on_time"), "late", "exemptions_listed",
        F.col("late").alias("payloads"), F.lit(policy.mode).alias("mode"))


def row_counts(roster: DataFrame, deliveries: DataFrame, exemptions: DataFrame,
               policy: Policy = Policy()) -> DataFrame:
    """Rows at each stage of the daily check, from one pass over the delivery log."""
    rollup = counted_rollup(deliveries)
    on_roster = rollup.join(roster_ids(roster), "distributor_id", "left_semi")
    late = late_rows_from_rollup(roster, rollup, exemptions, policy)
    stages = [
        ("roster", roster.agg(F.count(F.lit(1)).alias("rows"))),
        ("deliveries", rollup.agg(F.coalesce(F.sum("delivery_rows"), F.lit(0)).cast("long").alias("rows"))),
        ("rollup", on_roster.agg(F.count(F.lit(1)).alias("rows"))),
        ("consolidated", consolidate_rollup(skip_distributors(roster, policy.skip), rollup)
         .agg(F.count(F.lit(1)).alias("rows"))),
        ("late", late.agg(F.count(F.lit(1)).alias("rows"))),
        ("payloads", late.agg(F.count(F.lit(1)).alias("rows"))),
    ]
    out = None
    for name, df in stages:
        part = df.select(F.lit(name).alias("stage"), "rows")
        out = part if out is None else out.unionByName(part)
    return out
