"""Send times for waiting payloads, so that no mail domain gets more than it accepts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwatch.functions.dates import wall_clock
from feedwatch.functions.text import unicode_trim
from feedwatch.operators.dispatch import envelope
from feedwatch.operators.ordering import rank_within_groups


def paced_dispatch(payloads: DataFrame, start: dt.datetime, per_minute: int) -> DataFrame:
    """Each payload with the domain of its first recipient and the minute in which to send it.

    In each domain, every minute from ``start`` on gets ``per_minute`` payloads
    until none is left. Payloads without a recipient or subject are not sent and
    get neither. Places within a domain come from a sort over all tasks, so one
    that holds most of the payloads is numbered in parallel, too.
    """
    first = F.substring_index("to", ";", 1)
    sent = envelope(payloads).withColumn("domain", F.when(F.col("_problem").isNull(), unicode_trim(F.lower(F.substring_index(first, "@", -1)))))
    ranked = rank_within_groups(sent, ["domain"], [F.col("distributor_id").asc(), F.col("subject").asc(), F.col("to").asc()], "place")
    minutes = F.make_dt_interval(mins=F.floor((F.col("place") - 1) / per_minute).cast("int"))
    return ranked.select("distributor_id", "to", "subject", "domain",
                         F.when(F.col("domain").isNotNull(), wall_clock(start) + minutes).alias("send_at"))
