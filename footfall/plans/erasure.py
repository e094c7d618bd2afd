"""Erasure requests: delete users' events from the event table and correct the published counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.plans.user_counts import CountCollections, refresh_dates
from footfall.session import prepare_session, work_path
from footfall.sources.event_table import EventTable, stage_rows

FEW_REQUESTS = 1_000_000  # so many user ids at most are sent to all tasks; longer lists are shuffled


def erase_users(spark: SparkSession, table: EventTable, requests: DataFrame, collections: CountCollections) -> list[dt.date]:
    """Delete all events of the users in ``requests`` (user_id) and recount the dates they were active on.

    Only partitions that hold such events are rewritten. What remains of them is staged first, so a run that
    fails before the replacement leaves the table as it was; repeating a run completes it. Returns the
    corrected dates. Erasing the same users again changes nothing.
    """
    prepare_session(spark)
    users = requests.select("user_id").where("user_id IS NOT NULL").distinct()
    if users.count() <= FEW_REQUESTS:
        users = F.broadcast(users)
    events = table.read()
    hit = events.join(users, "user_id", "left_semi").select("year", "week", F.to_date("event_time").alias("day")).distinct().collect()
    if not hit:
        return []
    partitions = {(row["year"], row["week"]) for row in hit}
    remaining = table.read_partitions(sorted(partitions)).join(users, "user_id", "left_anti")
    remaining = stage_rows(spark, remaining, work_path(spark, "remaining-events"))
    left = {tuple(row) for row in remaining.select("year", "week").distinct().collect()}
    if left:
        table.replace_partitions(remaining, ordered=True)
    table.clear_partitions(sorted(partitions - left))
    dates = sorted({row["day"] for row in hit})
    refresh_dates(spark, table.read(), dates, collections)
    return dates
