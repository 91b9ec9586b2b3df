"""Reports on a few made-up rows, with every expected row worked out by hand."""

import datetime as dt

import pytest

from feedwatch import schemas
from feedwatch.functions.status import ERROR_PREFIX
from feedwatch.operators import dispatch, freshness, history, ingest, quality, volume
from tests.helpers import delivery_rows, roster_rows, rows

ONE, TWO, THREE, FOUR, NINE = (d * 14 for d in "12349")


def may(day: int) -> dt.date:
    return dt.date(2024, 5, day)  # the 6th is a Monday


def at_eight(day: int) -> dt.datetime:
    return dt.datetime(2024, 5, day, 8)


@pytest.fixture(scope="module")
def deliveries(spark):
    """A repeated row, a file loaded late, an id with a trailing space, a missing id and a file dated ahead."""
    first = {"distributor_id": "A", "tax_id": ONE, "file_date": may(6), "row_count": 10, "file_name": "a_20240506.csv"}
    return delivery_rows(spark, [
        first, first,
        {"distributor_id": "A", "tax_id": TWO, "file_date": may(14), "row_count": 100, "file_name": "A_20240514.csv",
         "loaded_at": at_eight(20)},
        {"distributor_id": "B ", "file_date": may(7), "row_count": 5},
        {"distributor_id": None, "tax_id": "3", "file_date": may(8)},
        {"distributor_id": "C", "tax_id": THREE, "file_date": may(10), "row_count": 7, "file_name": "x.csv",
         "loaded_at": at_eight(9)}]).cache()


@pytest.fixture(scope="module")
def roster(spark):
    return roster_rows(spark, [
        {"distributor_id": "A", "base_code": "a", "roster_tax_id": ONE, "contact_email": "one@example.com"},
        {"distributor_id": "A", "base_code": "a", "roster_tax_id": NINE, "contact_email": "two@example.com"},
        {"distributor_id": "B"}, {"distributor_id": "C", "base_code": "c", "roster_tax_id": THREE},
        {"distributor_id": "D", "roster_tax_id": FOUR}, {"distributor_id": "E", "roster_tax_id": FOUR + "\n"}])


@pytest.fixture(scope="module")
def exemptions(spark):
    return spark.createDataFrame([("C", "closed", may(1), None), (None, "nobody", None, None)], schemas.EXEMPTIONS)


def expect(df, expected):
    found = rows(df)
    assert sorted(found.elements(), key=repr) == sorted(expected, key=repr)


def test_roster_reports(roster, deliveries):
    expect(freshness.never_delivered(roster, deliveries), [("B", 1), ("D", 1), ("E", 1)])
    expect(quality.duplicate_roster_ids(roster), [("A", 2, 2, False)])
    expect(quality.roster_tax_id_check(roster, deliveries), [
        ("A", ONE, "ok"), ("A", NINE, "unmatched"), ("B", None, "missing"), ("C", THREE, "ok"),
        ("D", FOUR, "not_delivered"), ("E", FOUR + "\n", "bad_format")])


def test_delivery_quality_reports(roster, deliveries):
    expect(quality.tax_id_conflicts(deliveries), [("A", 2, (ONE, TWO), (may(6), may(14)))])
    expect(quality.future_dated_files(deliveries), [("C", THREE, may(10), "x.csv", at_eight(9), 1)])
    expect(quality.late_loaded_files(deliveries), [("A", may(14), "A_20240514.csv", at_eight(20), 6)])
    expect(quality.duplicate_delivery_rows(deliveries),
           [("A", ONE, None, may(6), 10, "a_20240506.csv", at_eight(6), 2)])
    expect(quality.unknown_distributor_deliveries(deliveries, roster),
           [("B ", 1, may(7), may(7), 5), (None, 1, may(8), may(8), None)])
    expect(quality.delivery_file_name_check(deliveries, roster), [
        ("A", may(6), "a_20240506.csv", "a_20240506.csv", "match"), ("A", may(6), "a_20240506.csv", "a_20240506.csv", "match"),
        ("A", may(14), "A_20240514.csv", "a_20240514.csv", "case_only"), ("C", may(10), "x.csv", "c_20240510.csv", "other")])


def test_volume_reports(deliveries):
    expect(volume.daily_volume(deliveries),
           [("A", may(6), 2, 20), ("A", may(14), 1, 100), ("B ", may(7), 1, 5), ("C", may(10), 1, 7)])
    expect(volume.weekday_delivery_profile(deliveries), [("A", 1, 1, 2), ("A", 2, 1, 1), ("B ", 2, 1, 1), ("C", 5, 1, 1)])
    expect(volume.volume_anomaly_flags(deliveries), [("A", may(14), "A_20240514.csv", 100, 10, "high")])
    expect(volume.delivery_gaps(deliveries), [("A", may(6), may(14), 5)])


def test_branch_reports(spark):
    hub = delivery_rows(spark, [
        {"distributor_id": "H", "file_date": may(day), "row_count": n, "file_name": f"h_202405{day:02}_{branch}.csv"}
        for day, branch, n in ((6, "x", 3), (7, "y", 1), (13, "x", 4))])
    expect(volume.hub_branch_volume(hub), [("H", "x", may(6), 1, 3), ("H", "y", may(7), 1, 1), ("H", "x", may(13), 1, 4)])
    expect(volume.branch_delivery_gaps(hub), [("H", "x", may(6), may(13), 4)])


def test_scorecard(spark, roster, deliveries):
    sent = spark.createDataFrame([("r", "A", None, None, None, status, None, at_eight(7))
                                  for status in ("simulated", ERROR_PREFIX + "no address")], schemas.AUDIT_ENTRY)
    nothing = (None, None, 0, 0, 0, 0, 0, 0)
    expect(volume.distributor_scorecard(roster, deliveries, sent), [
        ("A", may(6), may(14), 2, 3, 120, 2, 1, 1), ("B", *nothing), ("C", may(10), may(10), 1, 1, 7, 1, 0, 0),
        ("D", *nothing), ("E", *nothing)])


def test_history_reports(roster, deliveries, exemptions):
    """A is late on the 10th and the 13th, and delivers on the 14th."""
    expect(history.compliance_rate(roster, deliveries, exemptions, may(9), may(10)),
           [("A", 2, 1, 0.5), *[(i, 2, 0, 1.0) for i in "BCDE"]])
    expect(history.sla_breach_streaks(roster, deliveries, exemptions, may(9), may(13)),
           [("A", 2, 2, 2, may(10)), *[(i, 0, 0, 0, None) for i in "BCDE"]])


def test_landing_reports(spark, deliveries):
    """Two lines are in the log, one with another row count, one not yet; four are broken on purpose."""
    text = [ingest.LANDING_HEADER, "A,1,2024-05-01,2024-05-06,10,a_20240506.csv", "A,1,,2024-05-14,99,A_20240514.csv",
            "B ,,,2024-05-07,5,", "Z,1,,2024-05-08,1,z.csv", ",1,,2024-05-08,1,z.csv", "A,1", "x,y", "A,1,,2024-13-01,1,z.csv"]
    lines = spark.createDataFrame([("f", n, line) for n, line in enumerate(text, 1)], schemas.LANDING_LINES)
    expect(ingest.landing_load_reconciliation(lines, deliveries), [("f", 4, 2, 1, 1)])
    expect(ingest.quarantine_report(lines), [
        ("f", "missing_id", 1, 6, text[5]), ("f", "field_count", 2, 7, "A,1"), ("f", "bad_date", 1, 9, text[8])])
