"""Take in the contact corrections that roster owners send back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwatch.functions.text import is_blank


def rejected_corrections(roster: DataFrame, corrections: DataFrame) -> DataFrame:
    """Corrections whose id is on no roster row, with their workbook and line."""
    known = roster.select("distributor_id").distinct()
    return corrections.join(known, "distributor_id", "left_anti").select("source_file", "source_line", "distributor_id", "contact_email")


def corrected_roster(roster: DataFrame, corrections: DataFrame) -> DataFrame:
    """Every roster row with the contact address now valid, ``previous_contact`` and ``corrected``.

    ``corrections`` has distributor_id, contact_email, source_file and
    source_line. One with a blank address changes nothing. Of several for one
    id, the last counts, by the names of the workbooks and then by line.
    """
    last = (corrections.where(F.col("distributor_id").isNotNull() & ~F.coalesce(is_blank("contact_email"), F.lit(True)))
            .groupBy("distributor_id").agg(F.max(F.struct("source_file", "source_line", "contact_email")).alias("last")))
    new = F.col("last.contact_email")
    return (roster.withColumnRenamed("contact_email", "previous_contact").join(last, "distributor_id", "left")
            .withColumn("contact_email", F.coalesce(new, "previous_contact")).withColumn("corrected", new.isNotNull())
            .select(*roster.columns, "previous_contact", "corrected"))
