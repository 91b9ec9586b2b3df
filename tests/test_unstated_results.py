"""Jobs whose output has no exact SQL, checked by round trip, by equivalence or by brute force."""

import datetime as dt
import json
from collections import Counter

from pyspark.sql import functions as F

from feedwatch import schemas
from feedwatch.operators import cadence
from feedwatch.plans import jobs
from feedwatch.sources import tables as T


def test_payload_json_round_trip_on_outbox(spark, sf001):
    outbox = T.outbox(spark, sf001).collect()
    encoded = jobs.encode_payload_json(spark, sf001).collect()
    assert len(encoded) == len(outbox)
    got = Counter((r.distributor_id, tuple(json.loads(r.json)[k] for k in schemas.SENT_FIELDS)) for r in encoded)
    expected = Counter(((r.meta.distributor_id if r.meta and r.meta.distributor_id is not None else "???"),
                        tuple(r[k] for k in schemas.SENT_FIELDS)) for r in outbox)
    assert got == expected


def test_streaming_dispatch_equals_batch_dry_run(spark, sf001):
    cols = [c for c in schemas.AUDIT_COLUMNS if c != "ts"]
    streamed = jobs.streaming_dispatch_audit(spark, sf001)
    batch = jobs.dispatch_and_audit(spark, sf001)
    assert Counter(tuple(r) for r in streamed.select(*cols).collect()) == \
        Counter(tuple(r) for r in batch.select(*cols).collect())
    assert streamed.where(F.col("ts").isNull()).count() == 0


def weekday_index(d: dt.date) -> int:
    k = (d - dt.date(1970, 1, 5)).days
    return 5 * (k // 7) + min(k % 7, 5)


def weekday_at(i: int) -> dt.date:
    return dt.date(1970, 1, 5) + dt.timedelta(days=7 * (i // 5) + i % 5)


def test_cadence_matches_brute_force(spark, odd):
    as_of, lookback = dt.date(2024, 12, 31), 120
    deliveries = T.deliveries(spark, odd)
    rows = deliveries.where(F.col("distributor_id").isNotNull() & F.col("file_date").isNotNull()
                            & (F.col("file_date") <= F.lit(as_of))).select("distributor_id", "file_date").collect()
    dates = {}
    for r in rows:
        dates.setdefault(r.distributor_id, set()).add(r.file_date)
    got = {r.distributor_id: r for r in cadence.expected_next_delivery(deliveries, as_of, 3, lookback).collect()}
    assert set(got) == set(dates)

    def lower_median(values):
        values = sorted(values)
        return values[(len(values) + 1) // 2 - 1] if values else None

    for key, ds in dates.items():
        ds = sorted(ds)
        steps = [(b, weekday_index(b) - weekday_index(a)) for a, b in zip(ds, ds[1:])]
        recent = lower_median([s for b, s in steps if b >= as_of - dt.timedelta(days=lookback) and s > 0])
        overall = lower_median([s for _, s in steps if s > 0])
        cad = max(recent or overall or 1, 1)
        last = ds[-1]
        nxt = weekday_at(weekday_index(last) + cad)
        late_from = weekday_at(weekday_index(last + dt.timedelta(days=1)) + 3)
        status = ("late" if as_of >= late_from else "overdue" if nxt <= as_of
                  else "at_risk" if nxt >= late_from else "on_track")
        r = got[key]
        assert (r.last_file_date, r.delivery_days, r.cadence_business_days, r.expected_next_date, r.late_from,
                r.status) == (last, len(ds), cad, nxt, late_from, status), key
