"""Approximate distinct users and per-user event quantiles, for dashboards where exact
counting is too costly.

Distinct counts use HyperLogLog: ``approx_count_distinct`` for plain buckets
(relative standard error 2%), and mergeable HLL sketches for rolling windows,
where one sketch per date is built once and merged for every window it falls
in. Quantiles use ``percentile_approx`` (Greenwald-Khanna summaries), which
returns actual values of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.timekeys import event_date, event_hour
from footfall.operators.activity import activity
from footfall.operators.engagement import fill_calendar

USER = "user_id"
# Relative standard error of the plain approximate counts.
RSD = 0.02
# log2 of the number of HLL buckets of the mergeable sketches (standard error about 1.6%).
SKETCH_LG_K = 12
# Accuracy of percentile_approx: relative rank error 1 / accuracy.
QUANTILE_ACCURACY = 10000


def _dated(events: DataFrame) -> DataFrame:
    return activity(events).select(
        USER, event_date("event_time").alias("event_date"), event_hour("event_time").alias("hour")
    )


def approx_daily_user_count(events: DataFrame) -> DataFrame:
    """Estimated distinct users per UTC date."""
    return _dated(events).groupBy("event_date").agg(
        F.approx_count_distinct(USER, RSD).cast("long").alias("user_count")
    )


def approx_hourly_user_count(events: DataFrame) -> DataFrame:
    """Estimated distinct users per UTC date and hour."""
    return _dated(events).groupBy("event_date", "hour").agg(
        F.approx_count_distinct(USER, RSD).cast("long").alias("user_count")
    )


def approx_weekly_user_count(events: DataFrame) -> DataFrame:
    """Estimated distinct users per stored (year, week) partition."""
    return (
        events.where(F.col(USER).isNotNull())
        .groupBy("year", "week")
        .agg(F.approx_count_distinct(USER, RSD).cast("long").alias("user_count"))
    )


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """One mergeable HLL sketch of the users per date (a small table: one row per date)."""
    return _dated(events).groupBy("event_date").agg(
        F.hll_sketch_agg(USER, SKETCH_LG_K).alias("sketch")
    )


def approx_rolling_user_count(events: DataFrame, days: int = 30) -> DataFrame:
    """Estimated distinct users in the trailing ``days`` dates ending on each date, every date listed.

    Each date's sketch is sent to the ``days`` dates whose window holds it and
    merged there; the work is the number of dates times the window length, not
    the number of events.
    """
    sketches = daily_user_sketches(events)
    spread = sketches.select(
        F.explode(F.sequence("event_date", F.date_add("event_date", days - 1))).alias("event_date"),
        "sketch",
    )
    merged = spread.groupBy("event_date").agg(F.hll_union_agg("sketch").alias("sketch"))
    # Windows of the last active date reach ``days - 1`` dates past it; dates no window covers get 0.
    estimates = merged.select("event_date", F.hll_sketch_estimate("sketch").alias("user_count"))
    return fill_calendar(estimates, trailing=days - 1).select(
        "event_date", F.coalesce("user_count", F.lit(0)).cast("long").alias("user_count")
    )


def approx_events_per_user_percentiles(events: DataFrame) -> DataFrame:
    """Per date: active users and approximate 50th, 90th and 99th percentiles of events per user."""
    per_user = (
        events.where(F.col(USER).isNotNull() & F.col("event_time").isNotNull())
        .select(event_date("event_time").alias("event_date"), USER)
        .groupBy("event_date", USER)
        .agg(F.count("*").alias("n"))
    )
    q = per_user.groupBy("event_date").agg(
        F.count("*").alias("users"),
        F.percentile_approx("n", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"),
    )
    return q.select(
        "event_date",
        "users",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )
