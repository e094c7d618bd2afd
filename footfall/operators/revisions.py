"""How each date's user count grew while files landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.upsert import with_arrival


def daily_count_revisions(stored: DataFrame, lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per date, the stored user count and then one row per file whose merge added users to that date.

    A merge never takes a user's activity away from a date, since it replaces events by events of the same user
    and second. So each user joins a date with the first source that names them there: the stored table, else
    the earliest file (by ``landed_at``, ties by name). One aggregation finds it, and no file is merged. The
    running sums go over one row per date and file.
    """
    day = F.to_date("event_time").alias("event_date")
    nothing = [F.lit(None).cast("timestamp").alias("landed_at"), F.lit(None).cast("string").alias("file_name")]
    known = stored.select(day, "user_id", F.struct(F.lit(False).alias("landed"), *nothing).alias("source"))
    arrived = F.struct(F.lit(True).alias("landed"), "landed_at", F.col("source_file").alias("file_name"))
    landed = with_arrival(lines, files).select(day, "user_id", arrived.alias("source"))
    first = known.unionByName(landed).where("event_date IS NOT NULL AND user_id IS NOT NULL")
    added = first.groupBy("event_date", "user_id").agg(F.min("source").alias("source")).groupBy("event_date", "source").agg(F.count("*").alias("new_users"))
    so_far = Window.partitionBy("event_date").orderBy("source")
    return added.select("event_date", "source.file_name", "source.landed_at", "new_users", F.sum("new_users").over(so_far).alias("user_count"))
