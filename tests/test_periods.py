"""Stored partial results for periods. The deliveries are made up for the tests."""

import datetime as dt
import random

from feedwatch.operators import periods
from tests.helpers import delivery_rows, roster_rows
from tests.test_plan_guards import physical_plan


def test_each_size_is_added_up_from_the_one_before(spark, scratch, monkeypatch):
    rng, first = random.Random(5), dt.date(1969, 11, 20)
    log = [{"distributor_id": rng.choice("AB"), "tax_id": rng.choice(["1", None]), "file_date": first + dt.timedelta(days=rng.randrange(90)),
            "invoice_date": first + dt.timedelta(days=rng.randrange(90)), "row_count": rng.choice([None, 3, 8])} for _ in range(200)]
    deliveries, plans = delivery_rows(spark, log), []
    ordered = type(deliveries).sortWithinPartitions
    monkeypatch.setattr(type(deliveries), "sortWithinPartitions", lambda df, *by: plans.append(physical_plan(df)) or ordered(df, *by))
    periods.store_blocks(deliveries, f"{scratch}/blocks")
    assert not any("Generate" in plan for plan in plans)  # no row is repeated for every size

    asked = [(first + dt.timedelta(days=a), first + dt.timedelta(days=b)) for a, b in [(0, 89), (3, 3), (17, 70), (40, 43)]]
    found = periods.rollup_for_periods(spark, f"{scratch}/blocks", roster_rows(spark, [{"distributor_id": "A"}]), asked).collect()
    expected = set()
    for start, end in asked:
        for tax_id in ("1", None):
            rows = [r for r in log if r["distributor_id"] == "A" and r["tax_id"] == tax_id and start <= r["file_date"] <= end]
            counts = [r["row_count"] for r in rows if r["row_count"] is not None]
            if rows:
                expected.add((start, end, "A", tax_id, len(rows), max(r["invoice_date"] for r in rows), max(r["file_date"] for r in rows),
                              sum(counts) if counts else None))
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
