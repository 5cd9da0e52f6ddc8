"""Calendar expressions of the weekly schedule.

The report runs on Mondays. A run on date r covers case times up to the previous Sunday at
00:00 (``last_sunday``); its file is named after r, the ISO week of r minus seven days and
the calendar year of r (``report_name``). All of these are Column expressions so they can
label every row of a table, not only compute one run's bounds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text forms of a date used by the weekly job: logs, query bounds, file names, the sheet.
DATE_STYLES = {
    "dmy_slash": "dd/MM/yyyy",
    "iso": "yyyy-MM-dd",
    "compact": "yyyyMMdd",
    "dmy_dash": "dd-MM-yyyy",
}

# The label between the run date and the week number in a report's name.
REPORT_LABEL = "Byggesager fra uge"

# ISO 8601 date, optionally with 'T' or a space and HH:mm, HH:mm:ss or HH:mm:ss.ffffff.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _date(c: Column | str | dt.date) -> Column:
    if isinstance(c, dt.datetime):
        return F.lit(c.date())
    if isinstance(c, dt.date):
        return F.lit(c)
    return _col(c)


def midnight(d: dt.date | str) -> Column:
    """A literal TIMESTAMP_NTZ at 00:00 of the given date (constant-folded, pushes down)."""
    if isinstance(d, str):
        d = dt.date.fromisoformat(d)
    return F.lit(d).cast("timestamp_ntz")


def to_calendar_date(c: Column | str) -> Column:
    """Drop the time of day, as written (no time-zone shift)."""
    return _col(c).cast("date")


def coerce_timestamp(c: Column | str) -> Column:
    """Read text as a local date-time; anything that is not an ISO date(-time) becomes null.

    Accepts yyyy-MM-dd, optionally followed by 'T' or one space and HH:mm, HH:mm:ss or
    HH:mm:ss with up to six fraction digits. Impossible dates, day-first forms, empty text
    and extra characters give null instead of failing.
    """
    c = _col(c)
    return F.when(c.rlike(ISO_DATETIME), c.try_cast("timestamp_ntz"))


def iso_week(c: Column | str) -> Column:
    """ISO 8601 week number (1 to 53)."""
    return F.weekofyear(_date(c))


def iso_year(c: Column | str) -> Column:
    """The ISO 8601 week-year the date's week belongs to."""
    return F.extract(F.lit("YEAROFWEEK"), _date(c)).cast("int")


def previous_week(c: Column | str) -> tuple[Column, Column]:
    """The date seven days earlier (same weekday) and that date's ISO week."""
    prev = F.date_sub(_date(c), 7)
    return prev, F.weekofyear(prev)


def last_sunday(c: Column | str) -> Column:
    """The Sunday strictly before the date; from a Sunday it goes back seven days."""
    d = _date(c)
    return F.date_sub(d, F.weekday(d) + 1)


def format_date(c: Column | str, style: str) -> Column:
    """Render a date in one of the job's four text forms (see ``DATE_STYLES``)."""
    return F.date_format(_date(c), DATE_STYLES[style])


def report_name(run_date: Column | str, label: str = REPORT_LABEL) -> Column:
    """``<yyyyMMdd> <label> <ISO week of run_date - 7> <calendar year of run_date>``.

    The week and the year may disagree (2021-01-04 names week 53 of 2021); that is the
    published naming and is kept.
    """
    r = _date(run_date)
    return F.concat_ws(
        " ",
        F.date_format(r, "yyyyMMdd"),
        F.lit(label),
        F.weekofyear(F.date_sub(r, 7)).cast("string"),
        F.year(r).cast("string"),
    )


def reporting_run_date(ts: Column | str) -> Column:
    """The Monday run whose window first covers a case time.

    A Monday run R covers case times up to (R - 1 day) 00:00. So a time at exactly 00:00 on
    date d goes to the first Monday after d, and any later time of day to the first Monday
    after d + 1: Sunday 00:00 is reported the next day, Sunday 09:00 eight days later.
    """
    ts = _col(ts)
    d = ts.cast("date")
    at_midnight = ts == d.cast("timestamp_ntz")
    return F.when(at_midnight, F.next_day(d, "Mon")).otherwise(F.next_day(F.date_add(d, 1), "Mon"))


def last_sunday_of(run_date: dt.date | str) -> dt.date:
    """``last_sunday`` for one run date, on the driver (a literal window bound)."""
    d = dt.date.fromisoformat(run_date) if isinstance(run_date, str) else run_date
    return d - dt.timedelta(days=d.weekday() + 1)


def as_date(value: dt.date | str) -> dt.date:
    """A date parameter given as a date or ISO text."""
    if isinstance(value, dt.datetime):
        return value.date()
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)
