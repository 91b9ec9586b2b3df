"""Dispatch payloads with all their fields, also those that the schema doesn't know."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwatch import schemas
from feedwatch.functions.dates import iso_timestamp, wall_clock
from feedwatch.functions.status import ERROR_PREFIX
from feedwatch.operators.dispatch import envelope


def _json_of(fields: Column, wanted) -> Column:
    """The wanted fields of a map as a JSON object, in the order of their names."""
    names = F.array_sort(F.filter(F.map_keys(fields), wanted))
    return F.to_json(F.map_from_arrays(names, F.transform(names, lambda n: F.element_at(fields, n))))


def dispatch_extra_fields(lines: DataFrame, run_id: str, run_ts: dt.datetime) -> DataFrame:
    """Audit entries of a dry run over payloads given as JSON text, one object in each ``value``.

    ``sent`` is what a live run would post: the whole object but for ``meta``;
    null if the payload can't be sent. ``extra`` has the fields that no schema
    names, whatever their type, and {} if there are none. A line that is not an
    object is an error, and is kept in ``extra`` under the name unreadable.
    """
    fields = F.from_json("value", "map<string,variant>", {"mode": "PERMISSIVE"})
    known = schemas.PAYLOAD.fieldNames()
    read = lines.select("value", F.from_json("value", schemas.PAYLOAD).alias("known"), fields.alias("fields"))
    unreadable = F.to_json(F.struct(F.col("value").alias("unreadable")))
    payloads = read.select(
        "known.*", F.col("fields").isNull().alias("_unreadable"), _json_of(F.col("fields"), lambda n: n != "meta").alias("_sent"),
        F.coalesce(_json_of(F.col("fields"), lambda n: ~n.isin(known)), unreadable).alias("_extra"))
    problem = F.when(F.col("_unreadable"), F.lit("not a JSON object")).otherwise(F.col("_problem"))
    return envelope(payloads).withColumn("_problem", problem).select(
        F.lit(run_id).alias("run_id"), "distributor_id", "to", "subject",
        F.coalesce(F.concat(F.lit(ERROR_PREFIX), F.col("_problem")), F.lit("simulated")).alias("status"),
        iso_timestamp(wall_clock(run_ts)).alias("timestamp"), F.when(F.col("_problem").isNull(), F.col("_sent")).alias("sent"), F.col("_extra").alias("extra"))
