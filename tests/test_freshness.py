"""SLA semantics on small tables built here, including odd rows."""

import datetime as dt

import pytest

from feedwatch.operators import freshness as fr
from tests.helpers import delivery_rows, exemption_rows, roster_rows

# Each distributor's newest file, and by hand: who is late on a run date, with the weekdays from that file
# to the run date less one.
NEWEST = {"north": dt.date(2024, 5, 6), "south": dt.date(2024, 5, 9), "east": dt.date(2024, 5, 10), "west": dt.date(2024, 5, 12),
          "centre": dt.date(2024, 5, 14), "island": dt.date(2024, 4, 1)}
LATE = {
    dt.date(2024, 5, 13): {"north": 5},
    dt.date(2024, 5, 15): {"north": 7, "south": 4},
    dt.date(2024, 5, 16): {"north": 8, "south": 5, "east": 4, "west": 3},
    dt.date(2024, 5, 18): {"north": 9, "south": 6, "east": 5, "west": 4, "centre": 3},
}


def feed(spark):
    """Two files for each distributor, and one exempt distributor."""
    deliveries = [{"distributor_id": i, "tax_id": "7", "file_date": day - dt.timedelta(days=back), "row_count": 3}
                  for i, day in NEWEST.items() for back in (0, 40)]
    return (roster_rows(spark, [{"distributor_id": i} for i in NEWEST]), delivery_rows(spark, deliveries),
            exemption_rows(spark, ["island"]))


def test_calendar_rules_disagree_with_sla(spark):
    _, deliveries, _ = feed(spark)
    as_of = dt.date(2024, 5, 15)
    listing = fr.delivery_status_listing(deliveries, as_of).collect()
    assert {r.distributor_id for r in listing if r.status == "on_time"} == {"west", "centre"}
    buckets = fr.age_bucket_counts(deliveries, as_of).first()
    assert (buckets.recent, buckets.old) == (1, 10)  # the file aged three days is in neither


def test_independent_maxima_and_empty_roster(spark):
    deliveries = delivery_rows(spark, [
        {"distributor_id": "A", "tax_id": "1", "invoice_date": dt.date(2024, 1, 10), "file_date": dt.date(2024, 1, 5)},
        {"distributor_id": "A", "tax_id": "1", "invoice_date": dt.date(2024, 1, 1), "file_date": dt.date(2024, 1, 9)},
    ])
    roster = roster_rows(spark, [{"distributor_id": "A"}])
    r = fr.delivery_rollup(deliveries, roster).first()
    assert (r.last_invoice_date, r.last_file_date, r.total_rows) == (dt.date(2024, 1, 10), dt.date(2024, 1, 9), None)
    empty = roster_rows(spark, [])
    assert fr.delivery_rollup(deliveries, empty).count() == 0
    assert fr.late_distributors(empty, deliveries, None).count() == 0


def test_order_by_staleness_positions(spark):
    roster = roster_rows(spark, [{"distributor_id": f"D{i}"} for i in range(50)])
    deliveries = delivery_rows(spark, [
        {"distributor_id": f"D{i}", "tax_id": t, "file_date": dt.date(2024, 1, 1) + dt.timedelta(days=i % 7)}
        for i in range(50) for t in ("1", None)])
    out = fr.order_by_staleness(fr.delivery_rollup(deliveries.repartition(5), roster)).collect()
    ordered = sorted(out, key=lambda r: r.position)
    assert [r.position for r in ordered] == list(range(1, 101))
    keys = [(r.last_file_date, r.distributor_id, r.tax_id is not None, r.tax_id or "") for r in ordered]
    assert keys == sorted(keys)


def test_tax_id_switch_or_mix(spark):
    from feedwatch.operators import quality
    d = lambda m, day: dt.date(2024, m, day)
    deliveries = delivery_rows(spark, [
        {"distributor_id": "S", "tax_id": "1", "file_date": d(1, 2)}, {"distributor_id": "S", "tax_id": "1", "file_date": d(3, 1)},
        {"distributor_id": "S", "tax_id": "2", "file_date": d(3, 4)}, {"distributor_id": "S", "tax_id": "2", "file_date": d(6, 1)},
        {"distributor_id": "M", "tax_id": "1", "file_date": d(1, 2)}, {"distributor_id": "M", "tax_id": "1", "file_date": d(5, 1)},
        {"distributor_id": "M", "tax_id": "2", "file_date": d(3, 4)},
        {"distributor_id": "O", "tax_id": "1", "file_date": d(1, 2)}, {"distributor_id": "O", "tax_id": None, "file_date": d(1, 3)},
    ])
    got = {(r.distributor_id, r.tax_id): (r.files, r.pattern) for r in quality.tax_id_switch_dates(deliveries).collect()}
    assert got == {("S", "1"): (2, "switch"), ("S", "2"): (2, "switch"), ("M", "1"): (2, "mixed"), ("M", "2"): (1, "mixed")}
