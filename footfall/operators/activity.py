"""Distinct-user counts over events: per hour, day, week and month, and breakdowns.

Counts are exact, include every event type and skip null users. Buckets with
no events have no row. Counts never add across buckets: a user active in two
hours counts in both, and a day is not the sum of its hours.

Every count is ``count_distinct`` over a grouping. Spark plans it as a
map-side de-duplication of (bucket, user), a shuffle on (bucket, user) and a
partial count per bucket, so no bucket's users ever gather in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.timekeys import calendar_parts, event_date, event_hour, hour_start

USER = "user_id"


def activity(events: DataFrame) -> DataFrame:
    """The two columns every count reads: ``event_time`` and non-null ``user_id``."""
    return events.select("event_time", USER).where(
        F.col(USER).isNotNull() & F.col("event_time").isNotNull()
    )


def _dated(events: DataFrame) -> DataFrame:
    return activity(events).select(
        USER, event_date("event_time").alias("event_date"), event_hour("event_time").alias("hour")
    )


def distinct_user_hours(events: DataFrame) -> DataFrame:
    """One row per (user_id, event_date, hour) with an event."""
    return _dated(events).select(USER, "event_date", "hour").distinct()


def distinct_user_days(events: DataFrame) -> DataFrame:
    """One row per (user_id, event_date) with an event."""
    return _dated(events).select(USER, "event_date").distinct()


def hourly_user_count(events: DataFrame) -> DataFrame:
    """Distinct users per UTC (event_date, hour)."""
    return _dated(events).groupBy("event_date", "hour").agg(F.count_distinct(USER).alias("user_count"))


def daily_user_count(events: DataFrame) -> DataFrame:
    """Distinct users per UTC event_date."""
    return _dated(events).groupBy("event_date").agg(F.count_distinct(USER).alias("user_count"))


def user_counts(events: DataFrame) -> DataFrame:
    """Hourly and daily distinct users in one pass: daily rows carry a null ``hour``.

    One aggregation per (date, user) keeps the set of UTC hours the user was
    active as a 24-bit mask (combined map-side, so a very active user costs
    one row per map task). Each (date, user) then yields one row per active
    hour plus one row with a null hour, and a single count per (date, hour)
    gives both results: hourly users and, under the null hour, daily users.
    Two shuffles in a straight line, no union of separate counts.
    """
    per_user_day = _dated(events).groupBy("event_date", USER).agg(
        F.bit_or(F.expr("shiftleft(1, hour)")).alias("hours")
    )
    # Slot -1 stands for the whole day; slot h is present when bit h of the mask is set.
    mask = F.col("hours")
    slots = [F.lit(-1)] + [F.when(mask.bitwiseAND(1 << h) != 0, F.lit(h)) for h in range(24)]
    exploded = per_user_day.select("event_date", F.explode(F.array(*slots)).alias("slot")).where(
        F.col("slot").isNotNull()
    )
    counts = exploded.groupBy("event_date", "slot").agg(F.count("*").alias("user_count"))
    return counts.select(
        "event_date",
        F.when(F.col("slot") >= 0, F.col("slot")).cast("int").alias("hour"),
        "user_count",
    )


def hourly_user_count_calendar(events: DataFrame) -> DataFrame:
    """Hourly distinct users with the hour's start instant and its calendar parts."""
    counts = (
        activity(events)
        .select(USER, hour_start("event_time").alias("hour_start"))
        .groupBy("hour_start")
        .agg(F.count_distinct(USER).alias("user_count"))
    )
    d = event_date("hour_start")
    parts = calendar_parts(d)
    return counts.select(
        "hour_start",
        parts["year"].alias("year"),
        parts["month"].alias("month"),
        parts["day"].alias("day"),
        event_hour("hour_start").alias("hour"),
        "user_count",
    )


def day_count_entries(daily: DataFrame) -> DataFrame:
    """Daily counts as (year, month, entry) with entry = (day of month as text, count)."""
    parts = calendar_parts("event_date")
    return daily.select(
        parts["year"].alias("year"),
        parts["month"].alias("month"),
        F.struct(
            F.dayofmonth("event_date").cast("string").alias("day"),
            F.col("user_count").cast("long").alias("user_count"),
        ).alias("entry"),
    )


def monthly_user_count_map(daily: DataFrame) -> DataFrame:
    """One row per (year, month) with a map from day of month ('5', '29') to that day's count.

    Built from the daily counts, so a month's list holds at most 31 entries.
    """
    return (
        day_count_entries(daily)
        .groupBy("year", "month")
        .agg(F.map_from_entries(F.array_sort(F.collect_list("entry"))).alias("user_count"))
    )


def weekly_user_count(events: DataFrame) -> DataFrame:
    """Distinct users per stored (year, week) partition."""
    return (
        events.where(F.col(USER).isNotNull())
        .groupBy("year", "week")
        .agg(F.count_distinct(USER).alias("user_count"))
    )


def monthly_user_count(events: DataFrame) -> DataFrame:
    """Distinct users per calendar month of the UTC event date."""
    d = _dated(events)
    return (
        d.groupBy(F.year("event_date").cast("int").alias("year"), F.month("event_date").cast("int").alias("month"))
        .agg(F.count_distinct(USER).alias("user_count"))
    )


def daily_user_count_by_event_type(events: DataFrame) -> DataFrame:
    """Distinct users and rows per (event_date, event_type); event_type exactly as stored, null its own group."""
    return (
        events.where(F.col("event_time").isNotNull())
        .select(event_date("event_time").alias("event_date"), "event_type", USER)
        .groupBy("event_date", "event_type")
        .agg(F.count_distinct(USER).alias("user_count"), F.count("*").alias("events"))
    )


def hourly_user_count_by_event_type(events: DataFrame) -> DataFrame:
    """Distinct users per (event_date, hour, event_type)."""
    return (
        events.where(F.col("event_time").isNotNull())
        .select(
            event_date("event_time").alias("event_date"),
            event_hour("event_time").alias("hour"),
            "event_type",
            USER,
        )
        .groupBy("event_date", "hour", "event_type")
        .agg(F.count_distinct(USER).alias("user_count"))
    )


def top_category(code: str = "category_code"):
    """Text of the category path before its first '.', the whole code without a dot, null for null."""
    return F.substring_index(F.col(code), ".", 1)


def daily_user_count_by_top_category(events: DataFrame) -> DataFrame:
    """Distinct users per (event_date, top-level category); a null category is its own group."""
    return (
        events.where(F.col("event_time").isNotNull())
        .select(event_date("event_time").alias("event_date"), top_category().alias("top_category"), USER)
        .groupBy("event_date", "top_category")
        .agg(F.count_distinct(USER).alias("user_count"))
    )


# The hourly count written as SQL over a named view, for callers that keep queries as text.
HOURLY_COUNT_SQL = """
WITH user_hours AS (
  SELECT DISTINCT user_id, to_date(event_time) AS event_date, CAST(hour(event_time) AS INT) AS hour
  FROM {view}
  WHERE user_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT event_date, hour, COUNT(*) AS user_count
FROM user_hours
GROUP BY event_date, hour
"""


def sql_over_view(spark: SparkSession, df: DataFrame, name: str, sql: str) -> DataFrame:
    """Name a DataFrame as a temporary view and run SQL text over it (``{view}`` is substituted)."""
    df.createOrReplaceTempView(name)
    return spark.sql(sql.format(view=name))
