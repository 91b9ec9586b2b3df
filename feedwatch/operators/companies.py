"""Distributor ids that belong to one company, and one reminder for all of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwatch import schemas
from feedwatch.functions.text import unicode_trim
from feedwatch.operators.components import connected_components
from feedwatch.policy import Policy


def _addresses(text: str) -> Column:
    """The addresses in a text that separates them by ';', trimmed and in lower case."""
    parts = F.transform(F.split(F.lower(text), ";"), unicode_trim)
    return F.coalesce(F.filter(parts, lambda p: p.contains("@")), F.array().cast("array<string>"))


def companies(roster: DataFrame) -> DataFrame:
    """distributor_id and company, the smallest id linked with it by a shared tax id or contact address.

    Links reach through other ids. Ids are taken as they are; outer white space
    and case of addresses don't matter, nor does outer white space of tax ids.
    Rows without an id are left out, and an empty tax id links nothing.
    """
    listed = roster.where("distributor_id is not null")
    tax = F.array(F.concat(F.lit("tax "), unicode_trim("roster_tax_id")))
    shared = F.array_union(F.filter(tax, lambda t: t.isNotNull() & (t != "tax ")), F.transform(_addresses("contact_email"), lambda a: F.concat(F.lit("mail "), a)))
    marks = listed.select("distributor_id", F.explode(shared).alias("mark")).distinct()
    # Each id is linked with the smallest one that shares a mark, not with all of them.
    first = marks.groupBy("mark").agg(F.min("distributor_id").alias("first"))
    linked = connected_components(marks.join(first, "mark").select("first", "distributor_id"))
    return (listed.select("distributor_id").distinct().join(linked.withColumnRenamed("node", "distributor_id"), "distributor_id", "left")
            .select("distributor_id", F.coalesce("component", "distributor_id").alias("company")))


def company_reminders(roster: DataFrame, late: DataFrame) -> DataFrame:
    """company, members, late_members and recipients of every company with a row in ``late``.

    Recipients are the contact addresses of all members or, if there are none,
    their internal ones. Lists are distinct and sorted. A company is one message,
    so its row holds all of it.
    """
    owned = companies(roster)
    late_ids = late.select("distributor_id").distinct().withColumn("late", F.lit(True))
    members = owned.join(late_ids, "distributor_id", "left").groupBy("company").agg(
        F.array_sort(F.collect_set("distributor_id")).alias("members"),
        F.array_sort(F.collect_set(F.when(F.col("late"), F.col("distributor_id")))).alias("late_members")).where(F.size("late_members") > 0)
    found = roster.join(owned, "distributor_id")
    people = [found.select("company", F.lit(kind).alias("kind"), F.explode(_addresses(column)).alias("address"))
              for kind, column in (("contact", "contact_email"), ("internal", "internal_email"))]
    listed = people[0].unionByName(people[1]).groupBy("company").agg(
        *[F.array_sort(F.collect_set(F.when(F.col("kind") == kind, F.col("address")))).alias(kind) for kind in ("contact", "internal")])
    recipients = F.when(F.size("contact") > 0, F.col("contact")).otherwise(F.coalesce("internal", F.array().cast("array<string>")))
    return members.join(listed, "company", "left").select("company", "members", "late_members", recipients.alias("recipients"))


def company_payloads(reminders: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """One payload for each row of ``company_reminders``; test mode redirects it and keeps the recipients in ``meta``."""
    real = F.array_join("recipients", ";")
    test = policy.mode == "test"
    body = F.concat(F.lit("Files are missing for these distributor ids:\n"), F.array_join("late_members", "\n"),
                    F.lit("\n\nAll ids of the company: "), F.array_join("members", ", "))
    meta = F.struct(F.col("company").alias("distributor_id"), real.alias("original_to"), F.lit("").alias("original_cc"),
                    F.lit(policy.mode).alias("mode"), F.lit(None).cast("int").alias("days_overdue"))
    return reminders.select((F.lit(policy.test_address) if test else real).alias("to"), F.lit("").alias("cc"),
                            F.concat(F.lit(policy.subject_prefix), F.col("company")).alias("subject"), body.alias("body"),
                            F.lit("high").alias("importance"), meta.alias("meta")).select(*schemas.PAYLOAD.fieldNames())
