"""Calendar and business-day arithmetic as closed-form Spark expressions.

Business days are Monday to Friday with no holidays. Weekdays are numbered
from Monday 1970-01-05:

    k(d) = days from 1970-01-05 to d
    W(d) = 5 * floor(k / 7) + least(pmod(k, 7), 5)    weekdays in [1970-01-05, d)
    D(i) = 1970-01-05 + 7 * floor(i / 5) + pmod(i, 5)  the i-th weekday

so the number of weekdays in [a, b) is W(b) - W(a), and the weekday that lies
exactly n weekdays before as_of is D(W(as_of) - n). Everything is integer
arithmetic on dates, with no Python on the executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_MONDAY = dt.date(1970, 1, 5)


def _col(c) -> Column:
    if isinstance(c, Column):
        return c
    if isinstance(c, (dt.date, dt.datetime)):
        return F.lit(c)
    return F.col(c)


def wall_clock(ts: dt.datetime) -> Column:
    """A timestamp without time zone, exactly as written (independent of any zone setting)."""
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def weekday_index(d) -> Column:
    """W(d): the number of Monday-to-Friday dates in [1970-01-05, d)."""
    k = F.datediff(_col(d), F.lit(EPOCH_MONDAY))
    return (F.floor(k / 7) * 5 + F.least(F.pmod(k, F.lit(7)), F.lit(5))).cast("int")


def weekday_at(i) -> Column:
    """D(i): the i-th Monday-to-Friday date counted from 1970-01-05."""
    i = _col(i)
    offset = F.floor(i / 5) * 7 + F.pmod(i, F.lit(5))
    return F.date_add(F.lit(EPOCH_MONDAY), offset.cast("int"))


def business_day_cutoff(as_of, n) -> Column:
    """The weekday d with exactly n weekdays in [d, as_of)."""
    return weekday_at(weekday_index(as_of) - _n(n))


def business_days_between(last, as_of) -> Column:
    """Weekdays in the closed range [last, as_of] minus one; null in, null out.

    Empty ranges (last after as_of, or only a weekend) count zero weekdays and
    give -1.
    """
    last, as_of = _col(last), _col(as_of)
    span = weekday_index(F.date_add(as_of, 1)) - weekday_index(last)
    # greatest() skips nulls, so missing dates are handled explicitly.
    return F.when(last.isNotNull() & as_of.isNotNull(), F.greatest(span, F.lit(0)) - 1).cast("int")


def weekdays_strictly_between(a, b) -> Column:
    """Monday-to-Friday dates d with a < d < b (0 when there are none)."""
    a, b = _col(a), _col(b)
    span = weekday_index(b) - weekday_index(F.date_add(a, 1))
    return F.when(a.isNotNull() & b.isNotNull(), F.greatest(span, F.lit(0))).cast("int")


def is_weekday(d) -> Column:
    return F.weekday(_col(d)) < 5


def iso_weekday(d) -> Column:
    """1 for Monday through 7 for Sunday."""
    return (F.weekday(_col(d)) + 1).cast("int")


def day_first(d) -> Column:
    """A date as dd/MM/yyyy text; null stays null."""
    return F.date_format(_col(d), "dd/MM/yyyy")


def compact(d) -> Column:
    """A date as yyyyMMdd text, as used in delivery file names and run ids."""
    return F.date_format(_col(d), "yyyyMMdd")


def parse_date(c) -> Column:
    """Text or timestamp to a date; a missing value stays missing, and with ANSI mode on
    (the default) text that is not a date raises instead of turning into null."""
    return F.to_date(_col(c))


def strict_date(text) -> Column:
    """A date written exactly as yyyy-MM-dd that exists in the calendar, else null.

    Used to validate untrusted files: '2024-1-5', '2024-02-30' or '03/01/2024' give null.
    """
    t = _col(text)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(t, "yyyy-MM-dd"))


def weekday_name(d) -> Column:
    """The weekday's English name, e.g. 'Wednesday'."""
    return F.date_format(_col(d), "EEEE")


def iso_timestamp(ts) -> Column:
    """A timestamp as ISO 8601 text, with microseconds unless they are zero."""
    text = F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return F.regexp_replace(text, r"\.000000$", "")


def resend_period(last, as_of) -> tuple[Column, Column]:
    """The period a late distributor must resend: the day after its last file through as_of."""
    return F.date_add(_col(last), 1), _col(as_of)


def delivery_file_name(base_code, file_date) -> Column:
    """The expected name of a delivered file: '<base_code>_<yyyyMMdd>.csv'."""
    return F.concat(_col(base_code), F.lit("_"), compact(file_date), F.lit(".csv"))


def calendar_age(d, as_of) -> Column:
    """Calendar days from d to as_of."""
    return F.datediff(_col(as_of), _col(d))


def _n(n) -> Column:
    return F.lit(n) if isinstance(n, int) else _col(n)


def python_cutoff(as_of: dt.date, n: int) -> dt.date:
    """Driver-side twin of business_day_cutoff, used to fold the cutoff to a literal."""
    k = (as_of - EPOCH_MONDAY).days
    w = 5 * (k // 7) + min(k % 7, 5) - n
    return EPOCH_MONDAY + dt.timedelta(days=7 * (w // 5) + w % 5)


def python_silent_from(last: dt.date, n: int) -> dt.date:
    """The first day, weekends included, whose business_day_cutoff lies after ``last``."""
    k = (last - EPOCH_MONDAY).days + 1
    w = 5 * (k // 7) + min(k % 7, 5) + n - 1
    return EPOCH_MONDAY + dt.timedelta(days=7 * (w // 5) + w % 5 + 1)
