"""Data-quality checks on the roster and the delivery log.

Each check explains a way the SLA check can go wrong: duplicate roster ids
send duplicate reminders, a second tax id splits a rollup, future-dated files
hide lateness, and so on. Aggregations run before joins so a hub distributor
never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwatch import schemas
from feedwatch.functions import dates as D
from feedwatch.operators.freshness import roster_ids

DIGITS_14 = r"^[0-9]{14}\z"


def duplicate_roster_ids(roster: DataFrame) -> DataFrame:
    """Roster ids listed more than once, with distinct contacts and whether the rows are identical."""
    whole_row = F.struct(*[F.col(c) for c in roster.columns])
    return (roster.where(F.col("distributor_id").isNotNull())
            .groupBy("distributor_id")
            .agg(F.count(F.lit(1)).alias("roster_rows"),
                 F.count_distinct("contact_email").alias("distinct_contacts"),
                 (F.count_distinct(whole_row) == 1).alias("identical"))
            .where(F.col("roster_rows") >= 2))


def tax_id_conflicts(deliveries: DataFrame) -> DataFrame:
    """Distributors that delivered under two or more tax ids."""
    per_tax = (deliveries.where(F.col("distributor_id").isNotNull() & F.col("tax_id").isNotNull())
               .groupBy("distributor_id", "tax_id").agg(F.max("file_date").alias("last_file_date")))
    grouped = per_tax.groupBy("distributor_id").agg(
        F.count(F.lit(1)).alias("n_tax_ids"),
        F.sort_array(F.collect_list(F.struct("tax_id", "last_file_date"))).alias("_pairs"))
    return grouped.where(F.col("n_tax_ids") >= 2).select(
        "distributor_id", "n_tax_ids",
        F.transform("_pairs", lambda p: p["tax_id"]).alias("tax_ids"),
        F.transform("_pairs", lambda p: p["last_file_date"]).alias("last_file_dates"))


def roster_tax_id_check(roster: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Presence, 14-digit format and agreement of each roster row's tax id with its deliveries."""
    pairs = (deliveries.where(F.col("distributor_id").isNotNull() & F.col("tax_id").isNotNull())
             .select("distributor_id", "tax_id").distinct())
    delivered = pairs.select("distributor_id").distinct().withColumn("_delivered", F.lit(True))
    matched = pairs.select("distributor_id", F.col("tax_id").alias("roster_tax_id")).withColumn("_matched", F.lit(True))
    checked = roster.select("distributor_id", "roster_tax_id") \
        .join(delivered, "distributor_id", "left") \
        .join(matched, ["distributor_id", "roster_tax_id"], "left")
    status = (F.when(F.col("roster_tax_id").isNull(), "missing")
              .when(~F.col("roster_tax_id").rlike(DIGITS_14), "bad_format")
              .when(F.col("_delivered").isNull(), "not_delivered")
              .when(F.col("_matched").isNull(), "unmatched")
              .otherwise("ok"))
    return checked.select("distributor_id", "roster_tax_id", status.alias("status"))


def future_dated_files(deliveries: DataFrame) -> DataFrame:
    load_day = F.to_date("loaded_at")
    return deliveries.where(F.col("file_date") > load_day).select(
        "distributor_id", "tax_id", "file_date", "file_name", "loaded_at",
        F.datediff("file_date", load_day).alias("days_ahead"))


def late_loaded_files(deliveries: DataFrame, max_lag_days: int = 2) -> DataFrame:
    lag = F.datediff(F.to_date("loaded_at"), F.col("file_date"))
    return deliveries.where(F.col("file_date").isNotNull() & (lag > max_lag_days)).select(
        "distributor_id", "file_date", "file_name", "loaded_at", lag.alias("lag_days"))


def duplicate_delivery_rows(deliveries: DataFrame) -> DataFrame:
    """Groups of rows equal in every column (nulls equal), with their number of copies."""
    cols = schemas.DELIVERY_COLUMNS
    return deliveries.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def unknown_distributor_deliveries(deliveries: DataFrame, roster: DataFrame) -> DataFrame:
    """Deliveries of ids on no roster, per id (null ids form one group).

    Aggregating first keeps the anti-join small; Catalyst moves it below the
    aggregate only when the roster is small enough to broadcast.
    """
    per_id = deliveries.groupBy("distributor_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("file_date").alias("first_file_date"),
        F.max("file_date").alias("last_file_date"), F.sum("row_count").cast("long").alias("total_rows"))
    return per_id.join(roster_ids(roster), "distributor_id", "left_anti")


def delivery_file_name_check(deliveries: DataFrame, roster: DataFrame) -> DataFrame:
    """Compare each delivered file's name with '<base_code>_<yyyyMMdd>.csv'.

    The roster side is reduced to distinct (id, base code) pairs, a few per
    distributor; the join against the large delivery side relies on a
    broadcast when the roster is small and on adaptive skew-join splitting
    when it is not.
    """
    codes = roster.where(F.col("distributor_id").isNotNull()).select("distributor_id", "base_code").distinct()
    joined = deliveries.select("distributor_id", "file_date", "file_name").join(codes, "distributor_id")
    expected = D.delivery_file_name("base_code", "file_date")
    name = F.substring_index(F.col("file_name"), "/", -1)
    stem = F.concat(F.col("base_code"), F.lit("_"), D.compact("file_date"), F.lit("_"))
    check = (F.when(F.col("file_name").isNull() | F.col("file_date").isNull() | F.col("base_code").isNull(), "missing")
             .when(name == expected, "match")
             .when(F.lower(name) == F.lower(expected), "case_only")
             .when(F.startswith(name, stem), "prefix")
             .otherwise("other"))
    return joined.select("distributor_id", "file_date", "file_name", expected.alias("expected_name"),
                         check.alias("check"))


def tax_id_switch_dates(deliveries: DataFrame) -> DataFrame:
    """For distributors with two or more tax ids: each tax id's date range, and whether the
    ranges follow one another ('switch') or overlap ('mixed').

    A switch means the distributor changed tax id; overlapping ranges point
    to files sent under the wrong id. The window runs over the few tax ids of
    one distributor, never over its files.
    """
    from pyspark.sql import Window

    per_tax = (deliveries.where(F.col("distributor_id").isNotNull() & F.col("tax_id").isNotNull())
               .groupBy("distributor_id", "tax_id")
               .agg(F.min("file_date").alias("first_file_date"), F.max("file_date").alias("last_file_date"),
                    F.count(F.lit(1)).alias("files")))
    ordered = Window.partitionBy("distributor_id").orderBy(
        F.col("first_file_date").asc_nulls_last(), F.col("tax_id"))
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy("distributor_id")
    flagged = per_tax.withColumns({
        "n_tax_ids": F.count(F.lit(1)).over(everyone),
        "_overlaps": F.coalesce(F.col("first_file_date") <= F.max("last_file_date").over(earlier), F.lit(False)),
    })
    pattern = F.when(F.max(F.col("_overlaps").cast("int")).over(everyone) == 1, "mixed").otherwise("switch")
    return flagged.where(F.col("n_tax_ids") >= 2).withColumn("pattern", pattern).select(
        "distributor_id", "tax_id", "first_file_date", "last_file_date", "files", "pattern")
