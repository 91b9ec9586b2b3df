"""Cadence forecast on hand-checked cases, and held-out accuracy of the risk model."""

import datetime as dt

from feedwatch import schemas
from feedwatch.operators import cadence, risk
from feedwatch.plans import jobs
from tests.helpers import delivery_rows, exemption_rows, roster_rows


def test_cadence_cases(spark):
    as_of = dt.date(2024, 12, 31)  # a Tuesday
    days = [as_of - dt.timedelta(days=k) for k in range(0, 60)]
    daily = [d for d in days if d.weekday() < 5]
    mondays = [d for d in days if d.weekday() == 0][:-1] + [dt.date(2024, 12, 23)]
    recs = [{"distributor_id": "DAILY", "file_date": d} for d in daily]
    recs += [{"distributor_id": "WEEKLY", "file_date": d} for d in mondays]
    recs += [{"distributor_id": "STALE", "file_date": dt.date(2024, 12, 2)},
             {"distributor_id": "STALE", "file_date": dt.date(2024, 12, 3)},
             {"distributor_id": "FUTURE", "file_date": dt.date(2024, 12, 30)},
             {"distributor_id": "FUTURE", "file_date": dt.date(2044, 1, 1)}]
    out = {r.distributor_id: r for r in cadence.expected_next_delivery(delivery_rows(spark, recs), as_of).collect()}
    d = out["DAILY"]
    assert (d.cadence_business_days, d.expected_next_date, d.late_from, d.status) == (
        1, dt.date(2025, 1, 1), dt.date(2025, 1, 6), "on_track")
    w = out["WEEKLY"]
    assert (w.last_file_date, w.cadence_business_days, w.expected_next_date) == (dt.date(2024, 12, 30), 5, dt.date(2025, 1, 6))
    assert w.status == "at_risk"  # its next Monday file comes after the SLA deadline of Friday 2025-01-03
    assert out["STALE"].status == "late" and out["STALE"].late_from == dt.date(2024, 12, 9)
    f = out["FUTURE"]
    assert f.last_file_date == dt.date(2024, 12, 30) and f.delivery_days == 1


def test_risk_model_beats_chance_on_held_out_weeks(spark, sf001):
    scored = jobs.late_risk_model(spark, sf001).collect()
    assert scored and all(0.0 <= r.late_probability <= 1.0 for r in scored)
    auc = scored[0].holdout_auc
    assert auc is not None and auc > 0.75
    assert len({r.distributor_id for r in scored}) == len(scored)


def test_an_unbroken_record_has_the_same_features_in_every_week(spark):
    as_of = dt.date(2024, 12, 31)
    days = [as_of - dt.timedelta(days=k) for k in range(150)]
    files = delivery_rows(spark, [{"distributor_id": "DAILY", "file_date": d} for d in days if d.weekday() < 5])
    examples = risk.weekly_examples(roster_rows(spark, [{"distributor_id": "DAILY"}]), files, exemption_rows(spark, []),
                                    spark.createDataFrame([], schemas.AUDIT_ENTRY), dt.date(2024, 10, 7), as_of).collect()
    assert {r.week for r in examples} == {dt.date(2024, 10, 7) + dt.timedelta(days=7 * k) for k in range(14)}
    assert {(r.late_days_4w, r.delivery_days_4w, r.staleness, r.weekdays_4w, r.label) for r in examples} == {(0, 20, 0, 20, 0)}
    assert [r.week for r in examples if not r.labelled] == [dt.date(2025, 1, 6)]
