"""Alerts that time itself raises: a distributor's deadline passes and no file has come.

Each distributor has a state (its latest file date, its open alert, the arrivals
that are not settled yet) and a timer for its next deadline. Timers follow the
load times in the stream, so a replay gives the same alerts. Ticks move the
clock on when no file arrives. Files may come in any order within a day, so
arrivals are settled once the stream is a day past them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from feedwatch.functions.dates import python_silent_from, wall_clock
from feedwatch.operators.freshness import exempt_ids, roster_ids

_ALERTS = "distributor_id string, raised bigint, last_day int, cleared bigint"
_STATE = "latest int, raised bigint, raised_day int, arrived array<bigint>, days array<int>"
_DAY = 86_400_000_000  # microseconds
_EPOCH = dt.date(1970, 1, 1)
_OPEN = 0  # stands for the time at which an alert was cleared, until it is


def _micros(ts: Column) -> Column:
    """A wall-clock time as microseconds since 1970, whatever the session's time zone."""
    seconds = F.hour(ts) * 3600 + F.minute(ts) * 60
    return F.unix_date(F.to_date(ts)) * F.lit(_DAY) + seconds.cast("long") * 1_000_000 + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")


def _wall_clock_of(micros: Column) -> Column:
    start = F.date_from_unix_date(F.floor(micros / _DAY).cast("int")).cast("timestamp_ntz")
    return start + F.make_dt_interval(secs=(F.pmod(micros, F.lit(_DAY)) / F.lit(1_000_000).cast("decimal(10,0)")).cast("decimal(18,6)"))


def tick(spark: SparkSession, folder: str, at: dt.datetime) -> None:
    """Tell the streams over ``folder`` that all files loaded before ``at`` have come."""
    spark.range(1).select(wall_clock(at + dt.timedelta(days=1, seconds=1)).alias("loaded_at")).write.mode("append").parquet(folder)


def newest_only(rows: pd.DataFrame) -> pd.DataFrame:
    """The arrivals that brought their distributor a newer file date than all before them."""
    rows = rows.sort_values(["at", "day"], ascending=[True, False], kind="stable")
    ids = pd.factorize(rows["distributor_id"], use_na_sentinel=False)[0]
    before = rows["day"].groupby(ids).cummax().groupby(ids).shift()
    return rows[before.isna() | (rows["day"] > before)]


def newest_of_one(arrivals: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same for the arrivals (time, file's day) of one distributor, of which there are too few for a data frame."""
    kept: list[tuple[int, int]] = []
    for at, day in sorted(arrivals, key=lambda arrival: (arrival[0], -arrival[1])):
        if not kept or day > kept[-1][1]:
            kept.append((at, day))
    return kept


@lru_cache(maxsize=100_000)
def deadline(day: int, sla_days: int) -> int:
    """The midnight from which a distributor whose latest file is of ``day`` is overdue, in microseconds."""
    return (python_silent_from(_EPOCH + dt.timedelta(days=day), sla_days) - _EPOCH).days * _DAY


def settle(state: tuple, arrivals: list[tuple[int, int]], until: int, sla_days: int) -> tuple[tuple, list[tuple]]:
    """Follow one distributor up to (not including) ``until``; returns its state and the alerts raised or cleared.

    The state is its latest file's day, and when and with which latest day its
    open alert was raised. ``arrivals`` (time, file's day) are in order.
    """
    latest, raised, raised_day = state
    changes = []
    for at, day in [*arrivals, (until, None)]:
        if latest is not None and raised is None and deadline(latest, sla_days) < at:
            raised, raised_day = deadline(latest, sla_days), latest
            changes.append((raised, raised_day, _OPEN))
        if day is None:
            break
        latest = day if latest is None else max(latest, day)
        overdue = deadline(latest, sla_days) <= at
        if overdue and raised is None:  # the newest file was old already when it came
            raised, raised_day = at, latest
            changes.append((raised, raised_day, _OPEN))
        elif raised is not None and not overdue:
            changes.append((raised, raised_day, at))
            raised = raised_day = None
    return (latest, raised, raised_day), changes


def _follow(sla_days: int):
    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        *known, arrived, days = state.get if state.exists else (None, None, None, [], [])
        waiting = [(int(a), int(d)) for a, d in zip(arrived, days)]
        for batch in batches:
            waiting = newest_of_one([*waiting, *zip(batch["at"].tolist(), batch["day"].tolist())])
        settled_to = state.getCurrentWatermarkMs() * 1000
        known, changes = settle(tuple(known), [w for w in waiting if w[0] < settled_to], settled_to, sla_days)
        waiting = [w for w in waiting if w[0] >= settled_to]
        state.update((*known, [a for a, _ in waiting], [d for _, d in waiting]))
        latest, raised, _ = known
        wake = [waiting[0][0]] if waiting else []
        if latest is not None and raised is None:
            wake.append(deadline(latest, sla_days))
        if wake:
            state.setTimeoutTimestamp(max(min(wake), settled_to) // 1000 + 1)
        if changes:
            yield pd.DataFrame([(key[0], *c) for c in changes], columns=["distributor_id", "raised", "last_day", "cleared"])

    return follow


def start_silence_alerts(deliveries: DataFrame, ticks: DataFrame, path: str, checkpoint: str, sla_days: int = 3,
                         available_now: bool = True) -> StreamingQuery:
    """Write an entry to ``path`` for each alert that is raised, and one more when it is cleared.

    ``deliveries`` and ``ticks`` are streams with ``loaded_at`` (see ``tick``).
    Each task first drops arrivals that brought nothing newer, so a distributor
    with many files costs a few rows. Entries are written once, also across
    restarts with the same ``checkpoint``.
    """
    files = deliveries.where("distributor_id is not null and file_date is not null").select(
        "distributor_id", _micros(F.col("loaded_at")).alias("at"), F.unix_date("file_date").alias("day"))
    clock = ticks.select(F.lit(None).cast("string").alias("distributor_id"), _micros(F.col("loaded_at")).alias("at"), F.lit(0).alias("day"))

    def reduced(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield newest_only(batch)

    rows = (files.unionByName(clock).mapInPandas(reduced, "distributor_id string, at bigint, day int")
            .withColumn("time", F.timestamp_micros("at")).withWatermark("time", "1 day"))
    alerts = rows.groupBy("distributor_id").applyInPandasWithState(_follow(sla_days), _ALERTS, _STATE, "append", GroupStateTimeout.EventTimeTimeout)
    writer = (alerts.where("distributor_id is not null").writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", path))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_silence_alerts(roster: DataFrame, exemptions: DataFrame, path: str, until: dt.datetime) -> DataFrame:
    """The alerts of watched distributors raised before ``until``; those not cleared by then have a null ``cleared_at``."""
    entries = roster.sparkSession.read.schema(_ALERTS).parquet(path)
    alerts = entries.groupBy("distributor_id", "raised", "last_day").agg(F.max("cleared").alias("cleared")).select(
        "distributor_id", _wall_clock_of(F.col("raised")).alias("raised_at"), F.date_from_unix_date("last_day").alias("last_file_date"),
        _wall_clock_of(F.nullif("cleared", F.lit(_OPEN))).alias("cleared_at"))
    end = wall_clock(until)
    return (alerts.where(F.col("raised_at") < end).join(roster_ids(roster), "distributor_id", "left_semi")
            .join(exempt_ids(exemptions), "distributor_id", "left_anti")
            .withColumn("cleared_at", F.when(F.col("cleared_at") < end, F.col("cleared_at"))))
