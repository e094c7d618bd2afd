"""Which users will buy within the coming week, learned from earlier weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.session import checkpoint_root

WEEK = 7
RECENT_DAYS = 7
REGULARISATION = 0.001
FEATURES = ["events", "recent_events", "purchases", "carts", "active_days", "idle_days"]


def _behaviour(days: DataFrame, before: dt.date, start: dt.date) -> DataFrame:
    """Features of every user seen before the date ``before``, from the rows per user and date of ``days``.

    Counts are rates over the days since ``start``, so snapshots with histories of different lengths compare.
    """
    length = max((before - start).days, 1)
    recent = F.when(F.col("day") >= F.lit(before - dt.timedelta(days=RECENT_DAYS)), F.col("events")).otherwise(0)

    def rate(total: Column, over: int) -> Column:
        return F.log1p(100 * total / over)

    return days.where(F.col("day") < F.lit(before)).groupBy("user_id").agg(
        rate(F.sum("events"), length).alias("events"),
        rate(F.sum(recent), min(RECENT_DAYS, length)).alias("recent_events"),
        rate(F.sum("purchases"), length).alias("purchases"),
        rate(F.sum("carts"), length).alias("carts"),
        rate(F.count("*"), length).alias("active_days"),
        F.log1p(F.datediff(F.lit(before), F.max("day"))).alias("idle_days"),
    )


def _buyers(days: DataFrame, start: dt.date, end: dt.date | None = None) -> DataFrame:
    """Users with a purchase from ``start`` on, before ``end`` if given."""
    bought = days.where((F.col("purchases") > 0) & (F.col("day") >= F.lit(start)))
    if end is not None:
        bought = bought.where(F.col("day") < F.lit(end))
    return bought.select("user_id", F.lit(True).alias("bought")).distinct()


def next_week_buyer_scores(events: DataFrame) -> DataFrame:
    """Per user seen before the last seven dates: the probability of buying within them, and whether they did.

    The cutoff is 00:00 UTC six days before the latest event date. A logistic regression learns from the week
    before it: behaviour up to that week's start against purchases within that week. It then scores the behaviour
    up to the cutoff. Nothing from the cutoff on enters a score but the latest date. Where the week before the
    cutoff has no earlier behaviour to learn from, each score is the share of users who bought before the cutoff.
    Events without a user or time are left out.
    """
    days = events.where("event_time IS NOT NULL AND user_id IS NOT NULL").groupBy("user_id", F.to_date("event_time").alias("day")).agg(
        F.count("*").alias("events"),
        F.count_if(F.col("event_type") == "purchase").alias("purchases"),
        F.count_if(F.col("event_type") == "cart").alias("carts"),
    )
    checkpoint_root(events.sparkSession)
    days = days.checkpoint(eager=True)  # the fit, its labels and the scores read it again
    start, last = days.agg(F.min("day"), F.max("day")).first()
    if last is None:
        return days.select("user_id", F.lit(0.0).alias("score"), F.lit(False).alias("bought"))
    cutoff = last - dt.timedelta(days=WEEK - 1)
    earlier = cutoff - dt.timedelta(days=WEEK)
    score = _learned_score(days, start, earlier, cutoff) if start < earlier else None
    if score is None:
        seen = days.where(F.col("day") < F.lit(cutoff)).groupBy("user_id").agg(F.max((F.col("purchases") > 0).cast("double")).alias("bought"))
        score = F.lit(seen.agg(F.coalesce(F.avg("bought"), F.lit(0.0))).first()[0])
    known = _behaviour(days, cutoff, start).select("user_id", F.round(score, 9).alias("score"))
    return known.join(_buyers(days, cutoff), "user_id", "left").select("user_id", "score", F.coalesce("bought", F.lit(False)).alias("bought"))


def _learned_score(days: DataFrame, start: dt.date, earlier: dt.date, cutoff: dt.date) -> Column:
    """Probability of buying within a week, as an expression over the features, fitted on the week before ``cutoff``."""
    known = _behaviour(days, earlier, start).join(_buyers(days, earlier, cutoff), "user_id", "left")
    rows = known.withColumn("label", F.col("bought").isNotNull().cast("double"))
    model = LogisticRegression(regParam=REGULARISATION).fit(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows))
    total = F.lit(float(model.intercept))
    for weight, name in zip(model.coefficients.toArray(), FEATURES):
        total = total + F.lit(float(weight)) * F.col(name)
    return 1 / (1 + F.exp(-total))
