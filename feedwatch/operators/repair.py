"""Repair the delivery log, and judge distributors by the repaired rows.

Padded ids, files dated ahead, files loaded twice and files sent again all
change who looks late or how much was delivered. The repaired log has none of
them; rows that cannot be right are set aside for a person to look at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwatch import schemas
from feedwatch.functions import dates as D
from feedwatch.functions.text import unicode_trim
from feedwatch.operators.curation import latest_versions
from feedwatch.operators.freshness import exempt_ids, roster_ids
from feedwatch.policy import Policy


def with_trimmed_ids(deliveries: DataFrame) -> DataFrame:
    """Deliveries with outer white space removed from the distributor id."""
    return deliveries.withColumn("distributor_id", unicode_trim("distributor_id"))


def dated_ahead(deliveries: DataFrame) -> DataFrame:
    """Rows with trimmed ids whose file date lies after the day they were loaded."""
    return with_trimmed_ids(deliveries).where(F.col("file_date") > F.to_date("loaded_at"))


def repaired_deliveries(deliveries: DataFrame) -> DataFrame:
    """One row per file, its latest version, with trimmed ids and without files dated ahead.

    Rows without a file name can't be told apart by it; equal ones count once.
    """
    kept = with_trimmed_ids(deliveries).where(
        F.coalesce(F.col("file_date") <= F.to_date("loaded_at"), F.lit(True)))
    named = latest_versions(kept.where(F.col("file_name").isNotNull()).withColumn("versions", F.lit(1).cast("long")))
    unnamed = kept.where(F.col("file_name").isNull()).select(*schemas.DELIVERY_COLUMNS).distinct()
    return named.select(*schemas.DELIVERY_COLUMNS).unionByName(unnamed)


def repaired_status(roster: DataFrame, repaired: DataFrame, set_aside: DataFrame, exemptions: DataFrame,
                    late_as_logged: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Each roster distributor's status by the repaired log, beside the verdict by the log as it is.

    All tax ids of a distributor count together. ``late_as_logged`` is the late set to compare with.
    """
    none = F.lit(0).cast("long")
    by_file = repaired.groupBy("distributor_id").agg(
        F.max("file_date").alias("last_file_date"), F.sum("row_count").cast("long").alias("total_rows"))
    aside = set_aside.groupBy("distributor_id").agg(F.count("*").alias("set_aside"))
    exempt = exempt_ids(exemptions).distinct().withColumn("exempt", F.lit(True))
    logged = late_as_logged.select("distributor_id").distinct().withColumn("logged", F.lit(True))
    status = roster_ids(roster).distinct()
    for part in (by_file, aside, exempt, logged):
        status = status.join(part, "distributor_id", "left")
    late = (F.col("last_file_date") < F.lit(D.python_cutoff(policy.as_of, policy.sla_days))) & F.col("exempt").isNull()
    return status.select(
        "distributor_id", "last_file_date", F.coalesce("total_rows", none).alias("total_rows"),
        F.coalesce("set_aside", none).alias("set_aside"), F.coalesce(late, F.lit(False)).alias("late"),
        F.col("logged").isNotNull().alias("late_as_logged"))
