"""Send times by mail domain. Addresses are made up for the tests."""

import datetime as dt
from collections import Counter

from feedwatch import schemas
from feedwatch.operators.pacing import paced_dispatch

START = dt.datetime(2024, 1, 2, 7)


def test_every_minute_of_a_domain_is_full_until_the_last(spark):
    to = ["a@One.example ; b@two.example"] * 7 + ["x@one.example", " y@y@TWO.example\t", "nobody", None, " "]
    rows = [(t, "", "s", f"{i // 3}", "high", None) for i, t in enumerate(to)] + [("z@one.example", "", None, "", "high", None)]
    found = paced_dispatch(spark.createDataFrame(rows, schemas.PAYLOAD), START, per_minute=3).collect()
    assert len(found) == len(rows)
    minute = lambda n: START + dt.timedelta(minutes=n)
    assert Counter((r.domain, r.send_at) for r in found) == {
        ("one.example", minute(0)): 3, ("one.example", minute(1)): 3, ("one.example", minute(2)): 2, ("two.example", minute(0)): 1,
        ("nobody", minute(0)): 1, (None, None): 3}
