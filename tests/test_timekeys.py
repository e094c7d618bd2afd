"""Scalar vectors for event-time parsing and the US week."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from footfall.functions.timekeys import (
    day_bounds,
    event_year,
    parse_event_time,
    us_week,
    us_week_of_date,
)

WEEKS = [
    (dt.date(2019, 1, 1), 2019, 1),
    (dt.date(2019, 10, 5), 2019, 40),
    (dt.date(2019, 10, 6), 2019, 41),
    (dt.date(2019, 12, 28), 2019, 52),
    (dt.date(2019, 12, 29), 2019, 1),
    (dt.date(2021, 1, 1), 2021, 1),
    (dt.date(2022, 12, 31), 2022, 53),
    (dt.date(2024, 1, 7), 2024, 2),
]

TEXTS = [
    ("2024-03-01 10:00:00 UTC", dt.datetime(2024, 3, 1, 10, 0)),
    ("2024-03-01 23:30:00 PST", dt.datetime(2024, 3, 2, 7, 30)),
    ("2024-07-01 12:00:00 PST", dt.datetime(2024, 7, 1, 19, 0)),
    ("2024-03-01 00:30:00 +02:00", dt.datetime(2024, 2, 29, 22, 30)),
    ("2024-03-01 10:00:00 Europe/Paris", dt.datetime(2024, 3, 1, 9, 0)),
    ("2019-12-31 23:30:00 PST", dt.datetime(2020, 1, 1, 7, 30)),
    ("2024-03-01 10:00:00", None),
    ("2024-02-30 10:00:00 UTC", None),
    ("2024-3-1 10:00:00 UTC", None),
    ("2024-03-01 10:00:00 UTC x", None),
    ("2019/12/03 10:00:00 UTC", None),
    ("2019-12-32 10:15:00 UTC", None),
    (None, None),
]


@pytest.mark.parametrize("day,year,week", WEEKS)
def test_us_week_python(day, year, week):
    assert us_week_of_date(day) == (year, week)


def test_us_week_spark(spark):
    df = spark.createDataFrame([(d,) for d, _, _ in WEEKS], "d date")
    got = df.select(event_year(F.col("d").cast("timestamp")).alias("y"), us_week("d").alias("w")).collect()
    assert [(r.y, r.w) for r in got] == [(y, w) for _, y, w in WEEKS]


def test_us_week_every_day_agrees(spark):
    """Spark expression and Python rule agree on every day of 2000-2039."""
    days = spark.sql("SELECT explode(sequence(DATE'2000-01-01', DATE'2039-12-31')) AS d")
    rows = days.select("d", us_week("d").alias("w")).collect()
    assert len(rows) == 14610
    assert all(us_week_of_date(r.d) == (r.d.year, r.w) for r in rows)


def test_parse_event_time(spark):
    df = spark.createDataFrame(TEXTS, "t string, expected timestamp")
    got = df.select("t", parse_event_time("t").alias("ts"), "expected").collect()
    for row in got:
        assert row.ts == row.expected, row.t


def test_day_bounds():
    start, end = day_bounds(dt.date(2024, 1, 7))
    assert (end - start) == dt.timedelta(days=1)
    assert start.isoformat() == "2024-01-07T00:00:00+00:00"
