"""Roster ids that an unknown distributor id was probably mistyped from.

Two texts are at most k edits apart only if both can be turned into one and the
same text by leaving out at most k characters of each. So all such shortened
forms of the ids are joined on equality, and only ids that share one are
compared. No pair within reach is missed, and ids are never all compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _one_shorter(text: Column) -> Column:
    """All forms of a text that lack one character."""
    cut = F.transform(F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))),
                      lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
    return F.when(F.length(text) > 0, cut).otherwise(F.array().cast("array<string>"))


def _shortened(text: Column, most: int) -> Column:
    """A text, and all its forms that lack up to ``most`` characters."""
    forms = step = F.array(text)
    for _ in range(most):
        step = F.array_distinct(F.flatten(F.transform(step, _one_shorter)))
        forms = F.concat(forms, step)
    return F.array_distinct(forms)


def match_mistyped_ids(deliveries: DataFrame, roster: DataFrame, max_distance: int = 2) -> DataFrame:
    """The nearest roster ids of every delivered id that is not on the roster, ties included.

    ``distance`` counts inserted, deleted and replaced characters. An id without
    a roster id within ``max_distance`` has one row with nulls. ``files`` counts
    its rows in ``deliveries``; ``same_tax_id`` tells whether both ids share a
    delivered tax id, or the roster's. Ids are short: one of n characters has
    about n ** max_distance / 2 shortened forms.
    """
    known = roster.where("distributor_id is not null").select(F.col("distributor_id").alias("roster_id")).distinct()
    unknown = (deliveries.where("distributor_id is not null").groupBy(F.col("distributor_id").alias("unknown_id"))
               .agg(F.count("*").alias("files")).join(known, F.col("unknown_id") == F.col("roster_id"), "left_anti"))
    forms = lambda ids, column: ids.select(column, F.explode(_shortened(F.col(column), max_distance)).alias("form"))
    near = (forms(unknown, "unknown_id").join(forms(known, "roster_id"), "form")
            .select("unknown_id", "roster_id", F.levenshtein("unknown_id", "roster_id").alias("distance"))
            .where(F.col("distance") <= max_distance).distinct())
    least = near.groupBy("unknown_id").agg(F.min("distance").alias("distance"))
    best = near.join(least, ["unknown_id", "distance"])
    delivered = deliveries.where("distributor_id is not null and tax_id is not null").select("distributor_id", "tax_id").distinct()
    stated = roster.where("roster_tax_id is not null").select("distributor_id", F.col("roster_tax_id").alias("tax_id"))
    same = (best.join(delivered.withColumnRenamed("distributor_id", "unknown_id"), "unknown_id")
            .join(delivered.union(stated).distinct().withColumnRenamed("distributor_id", "roster_id"), ["roster_id", "tax_id"])
            .select("unknown_id", "roster_id", F.lit(True).alias("same")).distinct())
    found = best.join(same, ["unknown_id", "roster_id"], "left").withColumn("same_tax_id", F.coalesce("same", F.lit(False)))
    return unknown.join(found, "unknown_id", "left").select("unknown_id", "roster_id", "distance", "files", "same_tax_id")
