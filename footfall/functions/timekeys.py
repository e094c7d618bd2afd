"""Time keys of an event: parsed instant, calendar parts, US week, day and hour buckets.

Every expression here is a built-in Spark expression, so it stays inside
whole-stage code generation and folds to a constant when given a literal.
Dates and hours are read in the session time zone, which the jobs pin to UTC
(``footfall.session.prepare_session``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of an exported event time: date, time, one space, then a zone given as
# an abbreviation (UTC, PST), a region id (Europe/Paris) or an offset (+01:00).
EVENT_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss z"
# The pattern alone would also take signed years and offsets with seconds.
EVENT_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} ([A-Za-z][A-Za-z0-9_/+-]*|[+-][0-9]{2}:[0-9]{2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text: Column | str) -> Column:
    """Zoned event-time text to an instant; null when the text is not a valid zoned time.

    Abbreviations name a region, so ``PST`` follows Los Angeles rules including
    summer time. No zone, unpadded fields, impossible dates or trailing
    characters give null instead of an error.
    """
    return F.when(_col(text).rlike(EVENT_TIME_TEXT), F.try_to_timestamp(_col(text), F.lit(EVENT_TIME_PATTERN)))


def event_year(ts: Column | str) -> Column:
    """Calendar year of the instant (not the week-based year)."""
    return F.year(_col(ts)).cast("int")


def us_week(ts: Column | str) -> Column:
    """US week of year, 1 to 53: weeks start on Sunday and week 1 holds 1 January.

    The Saturday that ends the date's week is counted among the Saturdays of its
    year; when that Saturday falls in January, the date belongs to week 1. So
    29 December 2019 is week 1 and 28 December 2019 is week 52.
    """
    d = F.to_date(_col(ts))
    week_end = F.date_add(d, F.lit(7) - F.dayofweek(d))
    return (F.floor((F.dayofyear(week_end) - 1) / 7) + 1).cast("int")


def event_date(ts: Column | str) -> Column:
    """UTC date of the instant."""
    return F.to_date(_col(ts))


def event_hour(ts: Column | str) -> Column:
    """UTC hour of day, 0 to 23."""
    return F.hour(_col(ts)).cast("int")


def hour_start(ts: Column | str) -> Column:
    """The instant truncated to the start of its UTC hour."""
    return F.date_trunc("hour", _col(ts))


def week_start(d: Column | str) -> Column:
    """The Sunday on or before a date (calendar weeks, not split at year end)."""
    d = _col(d)
    return F.date_sub(d, F.dayofweek(d) - 1)


def calendar_parts(d: Column | str) -> dict[str, Column]:
    """Year, month and day of month of a date, as INT columns."""
    d = _col(d)
    return {
        "year": F.year(d).cast("int"),
        "month": F.month(d).cast("int"),
        "day": F.dayofmonth(d).cast("int"),
    }


def utc_midnight(day: dt.date) -> dt.datetime:
    """Midnight UTC of a date, as an aware datetime (independent of any session zone)."""
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def day_bounds(day: dt.date) -> tuple[dt.datetime, dt.datetime]:
    """Start of the day and start of the next day, both UTC; the end is excluded."""
    return utc_midnight(day), utc_midnight(day + dt.timedelta(days=1))


def day_bound_columns(d: Column | str) -> dict[str, Column]:
    """``day_start`` and ``day_end`` (next midnight) of a DATE column, as UTC instants."""
    days = F.unix_date(_col(d)).cast("long")
    return {
        "day_start": F.timestamp_seconds(days * 86400),
        "day_end": F.timestamp_seconds((days + 1) * 86400),
    }


def us_week_of_date(day: dt.date) -> tuple[int, int]:
    """(calendar year, US week) of a Python date; the partition a day's events live in."""
    week_end = day + dt.timedelta(days=(5 - day.weekday()) % 7)
    return day.year, (week_end.timetuple().tm_yday - 1) // 7 + 1


def partition_predicate(year: int, week: int) -> Column:
    """Equality on both partition columns; Spark prunes partition folders with it."""
    return (F.col("year") == F.lit(year)) & (F.col("week") == F.lit(week))


def time_range_predicate(start: dt.datetime, end: dt.datetime, column: str = "event_time") -> Column:
    """Half-open range ``start <= t < end``; both bounds reach the parquet reader."""
    return (F.col(column) >= F.lit(start)) & (F.col(column) < F.lit(end))


def day_predicate(day: dt.date) -> Column:
    """Rows of one UTC date, restricted to the single (year, week) partition it lives in.

    Spark does not derive the partition from a range on ``event_time``, so the
    partition equality is added explicitly; it prunes folders, the range skips
    row groups.
    """
    year, week = us_week_of_date(day)
    start, end = day_bounds(day)
    return partition_predicate(year, week) & time_range_predicate(start, end)


def dates_between(start: dt.date, end: dt.date) -> list[dt.date]:
    """Dates from start (included) to end (excluded)."""
    return [start + dt.timedelta(days=i) for i in range((end - start).days)]


def range_predicate(start: dt.date, end: dt.date) -> Column:
    """Rows of the UTC dates in [start, end), restricted to the partitions those dates map to.

    The partition list is at most one entry per week of the range; the ``isin``
    references only partition columns, so Spark prunes folders with it.
    """
    parts = sorted({us_week_of_date(d) for d in dates_between(start, end)})
    if not parts:
        return F.lit(False)
    codes = [y * 100 + w for y, w in parts]
    pruning = (F.col("year") * 100 + F.col("week")).isin(codes)
    return pruning & time_range_predicate(utc_midnight(start), utc_midnight(end))
