"""Forecast of daily distinct users from the history of daily counts.

Model: a linear trend plus a day-of-week effect, fitted on the most recent
``history`` days. The slope is the mean week-over-week change divided by
seven (differences seven days apart cancel the weekday pattern), or the
least-squares slope when the history is shorter than eight days; each
weekday's effect is its mean residual around the trend. The interval is the
point forecast plus or minus 1.96 residual standard deviations.

Everything is a Spark aggregation or an equi-join over the daily count table
(one row per date); the fitted slope and spread enter as scalar subqueries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.session import checkpoint_root


def _days(d: Column) -> Column:
    """Days since 1970-01-01 as a double (the trend's x)."""
    return F.unix_date(d).cast("double")


def forecast_daily_users(daily: DataFrame, horizon: int = 7, history: int | None = None) -> DataFrame:
    """Forecast the ``horizon`` dates after the last date of ``daily`` (event_date, user_count).

    Columns: event_date, user_count (rounded point forecast, never negative),
    lower, upper (approximate 95% interval), trend (the trend part alone).
    The whole history counts, or its last ``history`` days if given.
    The daily table (one row per date) is checkpointed first, so the fitted
    parameters' subqueries read it instead of recomputing it from the events.
    """
    checkpoint_root(daily.sparkSession)
    daily = daily.select("event_date", "user_count").checkpoint(eager=True)
    last = daily.agg(F.max("event_date")).scalar()
    recent = (daily if history is None else daily.where(F.col("event_date") > F.date_sub(last, history))).select(
        "event_date",
        _days(F.col("event_date")).alias("x"),
        F.col("user_count").cast("double").alias("y"),
        F.dayofweek("event_date").alias("dow"),
    )
    week_before = recent.select(
        F.date_add("event_date", 7).alias("event_date"), F.col("y").alias("y_prev")
    )
    weekly_slope = recent.join(week_before, "event_date").agg(F.avg((F.col("y") - F.col("y_prev")) / 7))
    fitted_slope = recent.agg(F.coalesce(F.regr_slope("y", "x"), F.lit(0.0)))
    slope = F.coalesce(weekly_slope.scalar(), fitted_slope.scalar())
    residuals = recent.select("dow", (F.col("y") - slope * F.col("x")).alias("r"))
    effects = residuals.groupBy("dow").agg(F.avg("r").alias("effect"))
    level = residuals.agg(F.avg("r")).scalar()
    spread = residuals.join(effects, "dow").agg(
        F.coalesce(F.stddev_samp(F.col("r") - F.col("effect")), F.lit(0.0))
    ).scalar()
    future = daily.agg(F.max("event_date").alias("last")).select(
        F.explode(F.sequence(F.date_add("last", 1), F.date_add("last", horizon))).alias("event_date")
    )
    trend = slope * _days(F.col("event_date")) + level
    point = slope * _days(F.col("event_date")) + F.coalesce("effect", level)
    return (
        future.withColumn("dow", F.dayofweek("event_date"))
        .join(effects, "dow", "left")
        .select(
            "event_date",
            F.greatest(F.round(point), F.lit(0.0)).cast("long").alias("user_count"),
            F.greatest(F.round(point - 1.96 * spread), F.lit(0.0)).cast("long").alias("lower"),
            F.greatest(F.round(point + 1.96 * spread), F.lit(0.0)).cast("long").alias("upper"),
            trend.alias("trend"),
        )
    )
