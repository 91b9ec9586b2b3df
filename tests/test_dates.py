"""Business-day arithmetic against a day-by-day count."""

import datetime as dt

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from feedwatch.functions import dates as D


def weekdays(a: dt.date, b: dt.date) -> int:
    """Monday-to-Friday dates in [a, b], counted one by one."""
    n, d = 0, a
    while d <= b:
        n += d.weekday() < 5
        d += dt.timedelta(days=1)
    return n


def slow_cutoff(as_of: dt.date, n: int) -> dt.date:
    """The earliest weekday d with exactly n weekdays in [d, as_of)."""
    d = as_of - dt.timedelta(days=2 * n + 10)
    while True:
        if d.weekday() < 5 and weekdays(d, as_of - dt.timedelta(days=1)) == n:
            return d
        d += dt.timedelta(days=1)


day = st.dates(min_value=dt.date(1960, 1, 1), max_value=dt.date(2060, 12, 31))


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(day, st.integers(min_value=0, max_value=30)), min_size=40, max_size=120))
def test_cutoff_matches_count(spark, cases):
    df = spark.createDataFrame(cases, "as_of date, n int")
    got = df.select("as_of", "n", D.business_day_cutoff(F.col("as_of"), F.col("n")).alias("c")).collect()
    for r in got:
        assert r.c == slow_cutoff(r.as_of, r.n) == D.python_cutoff(r.as_of, r.n)


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(day, st.integers(min_value=-10, max_value=400)), min_size=40, max_size=120))
def test_days_between_matches_count(spark, cases):
    rows = [(last, last + dt.timedelta(days=k)) for last, k in cases]
    df = spark.createDataFrame(rows, "last date, as_of date")
    got = df.select("last", "as_of", D.business_days_between("last", "as_of").alias("b"),
                    D.weekdays_strictly_between("last", "as_of").alias("s")).collect()
    for r in got:
        assert r.b == max(weekdays(r.last, r.as_of), 0) - 1
        assert r.s == max(weekdays(r.last + dt.timedelta(days=1), r.as_of - dt.timedelta(days=1)), 0)


def test_null_dates_stay_null(spark):
    df = spark.createDataFrame([(None, dt.date(2024, 1, 17)), (dt.date(2024, 1, 17), None)], "last date, as_of date")
    for r in df.select(D.business_days_between("last", "as_of").alias("b"),
                       D.weekdays_strictly_between("last", "as_of").alias("s")).collect():
        assert r.b is None and r.s is None


def test_named_formats(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 17), "ab12", dt.datetime(2024, 1, 17, 7, 5, 9, 120))],
                               "d date, code string, ts timestamp_ntz")
    start, end = D.resend_period("d", F.lit(dt.date(2024, 1, 31)))
    r = df.select(D.weekday_name("d").alias("w"), D.day_first("d").alias("f"), D.compact("d").alias("c"),
                  D.delivery_file_name("code", "d").alias("n"), D.iso_timestamp("ts").alias("i"),
                  start.alias("s"), end.alias("e")).first()
    assert (r.w, r.f, r.c, r.n) == ("Wednesday", "17/01/2024", "20240117", "ab12_20240117.csv")
    assert r.i == "2024-01-17T07:05:09.000120"
    assert (r.s, r.e) == (dt.date(2024, 1, 18), dt.date(2024, 1, 31))


def test_documented_examples(spark):
    cases = [(dt.date(2024, 1, 17), 3, dt.date(2024, 1, 12)), (dt.date(2024, 1, 20), 3, dt.date(2024, 1, 17)),
             (dt.date(2024, 12, 31), 3, dt.date(2024, 12, 26)), (dt.date(2024, 1, 21), 3, dt.date(2024, 1, 17)),
             (dt.date(2024, 1, 20), 0, dt.date(2024, 1, 22))]
    for as_of, n, expected in cases:
        assert D.python_cutoff(as_of, n) == expected
    df = spark.createDataFrame([(dt.date(2024, 1, 11), dt.date(2024, 1, 17)), (dt.date(2024, 1, 13), dt.date(2024, 1, 18))],
                               "last date, as_of date")
    assert [r.b for r in df.select(D.business_days_between("last", "as_of").alias("b")).collect()] == [4, 3]


def test_parse_and_strict_dates(spark):
    import pytest

    df = spark.createDataFrame([("2024-02-29",), ("2024-02-30",), ("2024-1-5",), (None,)], "t string")
    got = [r.d for r in df.select(D.strict_date("t").alias("d")).collect()]
    assert got == [dt.date(2024, 2, 29), None, None, None]
    good = spark.createDataFrame([("2024-02-29",), (None,)], "t string")
    assert [r.d for r in good.select(D.parse_date("t").alias("d")).collect()] == [dt.date(2024, 2, 29), None]
    if spark.conf.get("spark.sql.ansi.enabled") == "true":
        with pytest.raises(Exception):
            spark.createDataFrame([("yesterday",)], "t string").select(D.parse_date("t")).collect()
