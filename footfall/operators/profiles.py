"""Views over the hourly and daily counts: peak hours, the hour-of-day profile, and the
check that daily counts lie between the largest and the summed hourly counts.

Their input is the hourly count table, at most 24 rows per date, so everything
after the count is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.operators.activity import hourly_user_count, user_counts


def peak_hour_per_day(events: DataFrame) -> DataFrame:
    """For each date, the hour with the most distinct users; the earliest such hour on a tie."""
    hourly = hourly_user_count(events)
    best = hourly.groupBy("event_date").agg(
        F.max(F.struct(F.col("user_count"), (-F.col("hour")).alias("neg_hour"))).alias("best")
    )
    return best.select(
        "event_date",
        (-F.col("best.neg_hour")).cast("int").alias("peak_hour"),
        F.col("best.user_count").cast("long").alias("peak_users"),
    )


def hour_of_day_profile(spark: SparkSession, events: DataFrame) -> DataFrame:
    """24 rows: per hour of day, days with any event, mean users over those days (0 when empty), max users.

    One pass: the combined counts give each date's hourly rows and one daily
    row (null hour); grouping them by hour yields the per-hour sums and maxima
    and, under the null hour, the number of dates.
    """
    per_hour = user_counts(events).groupBy("hour").agg(
        F.sum("user_count").alias("total"), F.max("user_count").alias("max_users"), F.count("*").alias("rows")
    )
    whole = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    with_days = per_hour.select(
        "hour", "total", "max_users", F.max(F.when(F.col("hour").isNull(), F.col("rows"))).over(whole).alias("days")
    ).where(F.col("hour").isNotNull())
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    days = F.coalesce(F.max("days").over(whole), F.lit(0))
    return (
        hours.join(with_days, "hour", "left")
        .select(
            "hour",
            days.cast("long").alias("days"),
            F.when(days > 0, F.coalesce("total", F.lit(0)) / days).otherwise(F.lit(0.0)).cast("double").alias("avg_users"),
            F.coalesce("max_users", F.lit(0)).cast("long").alias("max_users"),
        )
    )


def hourly_daily_consistency(events: DataFrame) -> DataFrame:
    """Per date: daily users, largest and summed hourly users, and whether max <= daily <= sum.

    Hourly and daily counts come from the same one-pass count, so the events
    are read once; a date's check is an aggregation over its 25 count rows.
    """
    counts = user_counts(events)
    hourly = F.col("hour").isNotNull()
    joined = counts.groupBy("event_date").agg(
        F.max(F.when(~hourly, F.col("user_count"))).alias("daily_users"),
        F.max(F.when(hourly, F.col("user_count"))).alias("max_hourly_users"),
        F.sum(F.when(hourly, F.col("user_count"))).alias("sum_hourly_users"),
    )
    return joined.select(
        "event_date",
        F.col("daily_users").cast("long").alias("daily_users"),
        F.col("max_hourly_users").cast("long").alias("max_hourly_users"),
        F.col("sum_hourly_users").cast("long").alias("sum_hourly_users"),
        (
            (F.col("max_hourly_users") <= F.col("daily_users"))
            & (F.col("daily_users") <= F.col("sum_hourly_users"))
        ).alias("consistent"),
    )
