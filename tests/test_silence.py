"""Silence alerts of one distributor, against a walk through every moment. Arrivals are made up for the tests."""

import datetime as dt
import random
import time

import pandas as pd

from feedwatch.functions.dates import python_cutoff, python_silent_from
from feedwatch.streaming.silence import newest_of_one, newest_only, settle

DAY = 86_400_000_000
EPOCH = dt.date(1970, 1, 1)


def walked(arrivals, until):
    """Look at each midnight and arrival in turn."""
    alerts, latest, raised = [], None, None
    moments = sorted({at for at, _ in arrivals} | set(range(0, until, DAY)))
    for t in (m for m in moments if m < until):
        latest = max([day for at, day in arrivals if at <= t], default=None)
        overdue = latest is not None and EPOCH + dt.timedelta(days=latest) < python_cutoff(EPOCH + dt.timedelta(days=t // DAY), 3)
        if overdue and raised is None:
            raised = (t, latest)
        elif raised is not None and not overdue:
            alerts.append((*raised, t))
            raised = None
    return alerts + ([(*raised, 0)] if raised else [])


def test_alerts_match_a_walk_through_time():
    rng = random.Random(4)
    for _ in range(200):
        until = 60 * DAY
        arrivals = sorted({(rng.randrange(5, 60) * DAY + rng.choice([0, 1, DAY // 2]), 0) for _ in range(rng.randrange(0, 9))})
        arrivals = [(at, at // DAY - rng.choice([0, 1, 1, 9, -20])) for at, _ in arrivals]
        state, changes, split = (None, None, None), [], rng.randrange(1, 60) * DAY + 5
        for part, end in (([a for a in arrivals if a[0] < split], split), ([a for a in arrivals if a[0] >= split], until)):
            state, more = settle(state, part, end, 3)  # a restart in between changes nothing
            changes += more
        found = {}
        for raised, day, cleared in changes:
            found[raised, day] = max(cleared, found.get((raised, day), 0))
        assert [(*k, v) for k, v in sorted(found.items())] == walked(arrivals, until)


def test_first_silent_day_has_its_cutoff_after_the_last_file():
    for n in range(30):
        last = dt.date(2024, 1, 1) + dt.timedelta(days=n)
        first = python_silent_from(last, 3)
        assert python_cutoff(first, 3) > last >= python_cutoff(first - dt.timedelta(days=1), 3)


def test_only_newer_files_are_kept():
    rows = pd.DataFrame([("A", 2, 5), ("A", 1, 5), ("A", 3, 4), ("A", 4, 6), ("A", 4, 7), ("B", 9, 1), (None, 9, 0)], columns=["distributor_id", "at", "day"])
    assert [tuple(r)[1:] for r in newest_only(rows).itertuples(index=False)] == [(1, 5), (4, 7), (9, 1), (9, 0)]


def test_one_distributors_files_are_kept_alike():
    rng = random.Random(6)
    for _ in range(50):
        arrivals = [(rng.randrange(9), rng.randrange(9)) for _ in range(rng.randrange(1, 20))]
        rows = newest_only(pd.DataFrame([("A", *a) for a in arrivals], columns=["distributor_id", "at", "day"]))
        assert newest_of_one(arrivals) == list(zip(rows["at"], rows["day"]))


def test_many_distributors_take_no_longer_than_one():
    rows = pd.DataFrame({"distributor_id": [str(n) for n in range(50_000)], "at": 1, "day": 1})
    began = time.process_time()
    assert len(newest_only(rows)) == 50_000
    assert time.process_time() - began < 2  # a call for each distributor takes over 5 s
