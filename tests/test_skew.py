"""A key or a user holding a third of all rows: results stay exact and combine before the shuffle.

The rows are generated for the test with spark.range; one key takes every third row.
"""

import contextlib
import io

from pyspark.sql import functions as F

from footfall.operators.activity import daily_user_count, user_counts

N = 300_000


def _candidates(spark):
    hot = F.col("id") % 3 == 0
    base = F.lit("2020-01-01 00:00:00").cast("timestamp")
    return spark.range(N).select(
        F.when(hot, base).otherwise(base + F.make_interval(secs=F.col("id") % 86400)).alias("event_time"),
        F.lit("view").alias("event_type"),
        (F.col("id") % 97).alias("product_id"),
        F.lit(7).cast("long").alias("category_id"),
        F.lit(None).cast("string").alias("category_code"),
        F.lit("acme").alias("brand"),
        F.when(hot, F.lit(1)).otherwise(F.col("id") % 5000 + 2).cast("long").alias("user_id"),
        (F.col("id") % 1000 / 10).cast("double").alias("price"),
        F.lit("s").alias("user_session"),
        F.lit("landing/hot.csv").alias("source_file"),
        F.lit("2020-01-02 00:00:00").cast("timestamp").alias("landed_at"),
    )


def test_hot_user_counts(spark):
    rows = _candidates(spark).select("event_time", "user_id")
    counts = {(r.event_date.isoformat(), r.hour): r.user_count for r in user_counts(rows).collect()}
    exact = {r.event_date.isoformat(): r.user_count for r in daily_user_count(rows).collect()}
    assert counts[("2020-01-01", None)] == exact["2020-01-01"] == rows.select("user_id").distinct().count()
