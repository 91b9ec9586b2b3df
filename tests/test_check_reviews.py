"""Digests, past reminders, the repaired log, landing files and roster history, with rows worked out by hand."""

import datetime as dt

import pytest

from feedwatch import schemas
from feedwatch.operators import justification, roster_history
from feedwatch.plans import landing
from tests.helpers import delivery_rows, exemption_rows, roster_rows, rows
from tests.test_plan_guards import physical_plan


def june(day: int) -> dt.date:
    return dt.date(2024, 6, day)  # the 3rd is a Monday


def test_files_are_added_up_before_they_meet_reminders(spark, scratch):
    """So a distributor with many files brings one row for each date to the join."""
    delivery_rows(spark, [{"distributor_id": "A", "file_date": june(day)} for day in (4, 5)]).write.parquet(f"{scratch}/files")
    log = spark.createDataFrame([("run", "A", None, None, "x", "sent", None, dt.datetime(2024, 6, 14, 7))], schemas.AUDIT_ENTRY)
    found = justification.reminder_justification(log, spark.read.parquet(f"{scratch}/files"), exemption_rows(spark, []))
    plan = physical_plan(found).splitlines()
    scans = [at for at, line in enumerate(plan) if "FileScan" in line and "file_date" in line]
    assert scans
    for at in scans:
        above = next(line for line in reversed(plan[:at]) if "Join" in line or "Aggregate" in line)
        assert "Aggregate" in above


def test_roster_history_follows_versions(spark, scratch, table_name):
    here, moved = {"distributor_id": "A", "contact_email": "a@example.com"}, {"distributor_id": "A"}
    other = {"distributor_id": None}
    snapshots = {june(3): [here, here, other], june(4): [moved, other], june(5): [here, other]}
    for day, listed in snapshots.items():
        assert roster_history.merge_roster_snapshot(table_name, scratch, roster_rows(spark, listed), day)
    assert not roster_history.merge_roster_snapshot(table_name, scratch, roster_rows(spark, []), june(5))
    with pytest.raises(ValueError):
        roster_history.merge_roster_snapshot(table_name, scratch, roster_rows(spark, []), june(2))
    history = spark.table(table_name)
    spans = {(r.distributor_id, r.contact_email, r.valid_from, r.valid_to) for r in history.collect()}
    assert spans == {("A", "a@example.com", june(3), june(4)), ("A", None, june(4), june(5)), ("A", "a@example.com", june(5), None),
                     (None, None, june(3), None)} and history.count() == 4
    for day, listed in snapshots.items():
        expected = roster_rows(spark, listed).select(*roster_history.VERSION_COLUMNS).distinct()
        assert rows(roster_history.roster_on(history, day)) == rows(expected)
