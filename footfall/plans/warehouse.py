"""Packaged jobs over a folder of stored tables.

Each function takes ``(spark, folder)``, where the folder holds the stored
tables as ``<name>.parquet``: ``event_store`` (the event table as earlier loads
left it), ``event_csv`` (raw lines of the landed CSV exports, every column
text, with ``source_file``) and ``event_files`` (the landing listing). Jobs
that write (loads, collections, progress logs) write under a fresh folder in
the session's ``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators import activity as act
from footfall.operators import approx as apx
from footfall.operators import buyers
from footfall.operators import engagement as eng
from footfall.operators import forecast
from footfall.operators import products
from footfall.operators import profiles as prof
from footfall.operators import quality as qual
from footfall.operators import revisions
from footfall.operators.conform import conform_lines, quarantine_lines
from footfall.operators.upsert import change_log
from footfall.plans import ingest
from footfall.plans import user_counts as uc
from footfall.functions.timekeys import dates_between
from footfall.plans.partition_rebuild import compare_partitions, rebuild_partitions
from footfall.plans.product_details import restore_details
from footfall.plans.table_copies import publish_in_format
from footfall.session import prepare_session, work_path
from footfall.sources.event_table import EventTable, scan_day, scan_full, scan_partition
from footfall.sources.tables import read_table

# Parameters of the packaged one-day and one-partition jobs.
RUN_DATE = dt.date(2019, 12, 29)
RUN_PARTITION = (2019, 1)
RANGE_START = dt.date(2019, 12, 22)
RANGE_END = dt.date(2020, 1, 1)


def stored_events(spark: SparkSession, folder: str) -> DataFrame:
    """The stored event table of a folder."""
    prepare_session(spark)
    return read_table(spark, folder, "event_store")


def raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw landed lines of a folder: nine text columns and ``source_file``."""
    prepare_session(spark)
    return read_table(spark, folder, "event_csv")


def landing_listing(spark: SparkSession, folder: str) -> DataFrame:
    """The landing folder listing of a folder: file_name, landed_at, covers_date."""
    prepare_session(spark)
    return read_table(spark, folder, "event_files")


# --- counts over the stored table -------------------------------------------------------------
def daily_user_count(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct users per UTC date over the whole table (the daily collection's content)."""
    return act.daily_user_count(stored_events(spark, folder))


def hourly_user_count(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct users per UTC date and hour over the whole table (the hourly collection's content)."""
    return act.hourly_user_count(stored_events(spark, folder))


def distinct_user_hours(spark: SparkSession, folder: str) -> DataFrame:
    """One row per user active in each UTC date and hour: the de-duplicated input of the hourly count."""
    return act.distinct_user_hours(stored_events(spark, folder))


def distinct_user_days(spark: SparkSession, folder: str) -> DataFrame:
    """One row per user active on each UTC date: the de-duplicated input of the daily count."""
    return act.distinct_user_days(stored_events(spark, folder))


def hourly_user_count_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly distinct users with the hour's start instant and its calendar parts, for dashboards."""
    return act.hourly_user_count_calendar(stored_events(spark, folder))


def monthly_user_count_map(spark: SparkSession, folder: str) -> DataFrame:
    """One row per calendar month with a map from day of month to that day's distinct users."""
    return act.monthly_user_count_map(act.daily_user_count(stored_events(spark, folder)))


def weekly_user_count(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users per stored (year, week) partition."""
    return act.weekly_user_count(stored_events(spark, folder))


def monthly_user_count(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct users per calendar month (a user active on many days counts once)."""
    return act.monthly_user_count(stored_events(spark, folder))


def daily_user_count_by_event_type(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users and stored rows per UTC date and event type, types exactly as stored."""
    return act.daily_user_count_by_event_type(stored_events(spark, folder))


def hourly_user_count_by_event_type(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users per UTC date, hour and event type."""
    return act.hourly_user_count_by_event_type(stored_events(spark, folder))


def daily_user_count_by_top_category(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users per UTC date and top-level category (category path before its first dot)."""
    return act.daily_user_count_by_top_category(stored_events(spark, folder))


# --- scans ------------------------------------------------------------------------------------
def table_scan_day(spark: SparkSession, folder: str) -> DataFrame:
    """Time and user of the run date's events, reading only its (year, week) partition."""
    return scan_day(stored_events(spark, folder), RUN_DATE)


def week_partition_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Time and user of every event in partition (2019, 1)."""
    return scan_partition(stored_events(spark, folder), *RUN_PARTITION)


# --- engagement -------------------------------------------------------------------------------
def rolling_7day_user_count(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users active in the trailing seven dates ending on each date, every date listed."""
    return eng.rolling_user_count(stored_events(spark, folder), 7)


def rolling_30day_user_count(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users active in the trailing thirty dates ending on each date, every date listed."""
    return eng.rolling_user_count(stored_events(spark, folder), 30)


def daily_stickiness(spark: SparkSession, folder: str) -> DataFrame:
    """Daily users over users of the trailing thirty dates, per date with events."""
    return eng.daily_stickiness(stored_events(spark, folder), 30)


def new_and_returning_users_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per date: active users split into first-time users and users seen on an earlier date."""
    return eng.new_and_returning_users(stored_events(spark, folder))


def weekly_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Users grouped by the Sunday-start week of their first event, counted in each later active week."""
    return eng.weekly_cohort_retention(stored_events(spark, folder))


def user_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One profile per user: first and last event, active days, events, sessions and purchases."""
    return eng.user_activity_summary(stored_events(spark, folder))


def daily_session_count(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct sessions, distinct users and stored rows per UTC date."""
    return eng.daily_session_count(stored_events(spark, folder))


def daily_funnel_users(spark: SparkSession, folder: str) -> DataFrame:
    """Per date: users who viewed, carted, purchased, and both viewed and purchased."""
    return eng.daily_funnel_users(stored_events(spark, folder))


def user_sessions_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions (30-minute inactivity gap) of every user over the valid landed lines."""
    return eng.user_sessions(conform_lines(raw_lines(spark, folder)))


# --- profiles of the counts --------------------------------------------------------------------
def peak_hour_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """For each date, the UTC hour with the most distinct users (earliest on a tie)."""
    return prof.peak_hour_per_day(stored_events(spark, folder))


def hour_of_day_profile(spark: SparkSession, folder: str) -> DataFrame:
    """24 rows: per hour of day, the mean and largest distinct-user counts across dates."""
    return prof.hour_of_day_profile(spark, stored_events(spark, folder))


def hourly_daily_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per date, whether daily users lie between the largest and the summed hourly counts."""
    return prof.hourly_daily_consistency(stored_events(spark, folder))


# --- approximations ---------------------------------------------------------------------------
def approx_daily_user_count(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct users per UTC date (HyperLogLog), for dashboards where exact counts cost too much."""
    return apx.approx_daily_user_count(stored_events(spark, folder))


def approx_hourly_user_count(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct users per UTC date and hour (HyperLogLog)."""
    return apx.approx_hourly_user_count(stored_events(spark, folder))


def approx_weekly_user_count(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct users per stored (year, week) partition (HyperLogLog)."""
    return apx.approx_weekly_user_count(stored_events(spark, folder))


def approx_rolling_30day_user_count(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct users of the trailing thirty dates, merged from one sketch per date."""
    return apx.approx_rolling_user_count(stored_events(spark, folder), 30)


def approx_events_per_user_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per date: active users and approximate median, 90th and 99th percentile of events per user."""
    return apx.approx_events_per_user_percentiles(stored_events(spark, folder))


# --- raw lines and data quality --------------------------------------------------------------
def conform_event_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid raw line as a typed event row with partition keys, before de-duplication."""
    return conform_lines(raw_lines(spark, folder))


def quarantine_invalid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines that cannot enter the event table, with the first failing check, set aside beside a table."""
    table = EventTable(spark, work_path(spark, "quarantine-table"))
    table.write_quarantine(quarantine_lines(raw_lines(spark, folder)), replace_all=True)
    return table.read_quarantine()


def parse_event_time_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw event-time text with its UTC instant, null when not a valid zoned time."""
    return qual.parse_event_time_texts(raw_lines(spark, folder))


def file_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: lines, invalid, late and early lines, repeated lines, and whether it landed late."""
    return qual.file_quality_report(raw_lines(spark, folder), landing_listing(spark, folder))


def duplicate_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines occurring more than once across the landed files, with occurrences and files."""
    return qual.duplicate_line_report(raw_lines(spark, folder))


def key_collision_report(spark: SparkSession, folder: str) -> DataFrame:
    """Keys that valid landed lines give with differing values, which the upsert must collapse."""
    return qual.key_collision_report(raw_lines(spark, folder))


def brand_variant_report(spark: SparkSession, folder: str) -> DataFrame:
    """Brand names written in several forms that differ only by case or surrounding white space."""
    return qual.brand_variant_report(raw_lines(spark, folder))


def event_table_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The event table's invariants: keys present and unique, partition columns matching the time, whole seconds."""
    return qual.event_table_audit(stored_events(spark, folder))


def partition_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """The table's (year, week) partitions with row counts, distinct users and time range."""
    return qual.partition_inventory(stored_events(spark, folder))


def batch_partition_list(spark: SparkSession, folder: str) -> DataFrame:
    """The (year, week) partitions the landed files' valid lines fall in, and whether each exists."""
    return qual.batch_partition_list(raw_lines(spark, folder), stored_events(spark, folder))


def event_day_partition_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Each UTC date with events mapped to its calendar parts, US week, partition and day bounds."""
    return qual.event_day_partition_keys(stored_events(spark, folder))


def merge_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """For every key the landed files bring: whether the merge inserts it, changes it or leaves it unchanged."""
    return change_log(
        stored_events(spark, folder), conform_lines(raw_lines(spark, folder)), landing_listing(spark, folder)
    )


def hourly_user_count_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users per UTC date, hour and brand over the landed lines, to watch flash sales.

    Brands that differ in case or surrounding white space count as one.
    """
    lines = conform_lines(raw_lines(spark, folder))
    edges = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"
    return (
        lines.select(
            F.to_date("event_time").alias("event_date"),
            F.hour("event_time").alias("hour"),
            F.lower(F.regexp_replace("brand", edges, "")).alias("brand"),
            "user_id",
        )
        .distinct()
        .groupBy("event_date", "hour", "brand")
        .agg(F.count("user_id").alias("user_count"))
    )


def late_line_share_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per event date, the share of valid lines that came in a file covering a later day, and how late they were."""
    return qual.late_line_share_per_day(conform_lines(raw_lines(spark, folder)), landing_listing(spark, folder))


def daily_count_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """How each date's distinct users grew as files landed, to tell when a published count can be trusted."""
    return revisions.daily_count_revisions(
        stored_events(spark, folder), conform_lines(raw_lines(spark, folder)), landing_listing(spark, folder)
    )


# --- products and sales ------------------------------------------------------------------------
def related_products(spark: SparkSession, folder: str) -> DataFrame:
    """For each product, the ten products most often seen in the same sessions ('others also viewed')."""
    return products.related_products(stored_events(spark, folder))


def abandoned_carts(spark: SparkSession, folder: str) -> DataFrame:
    """Products still lying in each user's cart, for reminder messages."""
    return products.abandoned_carts(stored_events(spark, folder))


def sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases, buyers and revenue per date and top-level category, with subtotals and a grand total."""
    return products.sales_report(stored_events(spark, folder))


def user_first_touch_category(spark: SparkSession, folder: str) -> DataFrame:
    """Category of each user's first event with their later purchases per category, to judge what wins buyers."""
    return products.user_first_touch_category(stored_events(spark, folder))


def next_week_buyer_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per user, the probability of buying within the coming week, to aim campaigns, and whether they bought."""
    return buyers.next_week_buyer_scores(stored_events(spark, folder))


def event_table_change_format(spark: SparkSession, folder: str) -> DataFrame:
    """The stored event table copied to uncompressed ORC files and read back by its published name."""
    target = work_path(spark, "orc-copies")
    return publish_in_format(spark, stored_events(spark, folder), target, "footfall", f"orc_{target[-12:]}", "orc", {"compression": "none"})


# --- ingest ------------------------------------------------------------------------------------
def restored_table(spark: SparkSession, folder: str, label: str) -> EventTable:
    """A writable event table in the work folder, restored from the folder's stored snapshot."""
    table = EventTable(spark, work_path(spark, label))
    table.replace_all(stored_events(spark, folder), ordered=True)
    return table


def ingest_full_load(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the event table from every landed file, ignoring the stored table."""
    path = work_path(spark, "full-load-table")
    table = EventTable(spark, path, database="footfall", name=f"events_{path[-12:]}").create_if_absent()
    return ingest.full_load(spark, table, raw_lines(spark, folder), landing_listing(spark, folder))


def ingest_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert every landed file into the stored table; untouched partitions are kept as they are."""
    table = restored_table(spark, folder, "merge-table")
    return ingest.incremental_merge(spark, table, raw_lines(spark, folder), landing_listing(spark, folder))


def ingest_one_file_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the earliest landed file (ties: smallest name) into the stored table."""
    files = landing_listing(spark, folder)
    table = restored_table(spark, folder, "one-file-table")
    name = ingest.first_landed_file(files)
    if name is None:
        return table.read()
    return ingest.merge_one_file(spark, table, raw_lines(spark, folder), files, name)


def ingest_file_backlog_resumable(spark: SparkSession, folder: str) -> DataFrame:
    """Merge landed files one at a time in arrival order into the stored table, recording each."""
    table = restored_table(spark, folder, "backlog-table")
    progress = ingest.ProgressLog(spark, work_path(spark, "backlog-progress"))
    return ingest.load_backlog(spark, table, raw_lines(spark, folder), landing_listing(spark, folder), progress)


def weekly_partition_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Every weekly partition rebuilt from the landed lines alone, compared with the stored one."""
    rebuilt = rebuild_partitions(
        spark, raw_lines(spark, folder), landing_listing(spark, folder), work_path(spark, "rebuilt-partitions")
    )
    return compare_partitions(rebuilt, stored_events(spark, folder))


def repair_missing_product_details(spark: SparkSession, folder: str) -> DataFrame:
    """The merged event table with emptied categories and brands restored from other events of the same product."""
    table = restored_table(spark, folder, "repair-table")
    ingest.merge_lines(spark, table, raw_lines(spark, folder), landing_listing(spark, folder))
    restore_details(spark, table)
    return table.read()


# --- publishing user counts --------------------------------------------------------------------
def _collections(spark: SparkSession, label: str) -> uc.CountCollections:
    return uc.CountCollections(spark, work_path(spark, label))


def user_count_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly and daily distinct users over the whole table, both collections overwritten."""
    events = stored_events(spark, folder)
    return uc.full_refresh(spark, scan_full(events), _collections(spark, "full-refresh"))


def user_count_day_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Recount the run date from its partition only and replace it in both collections."""
    collections = _collections(spark, "day-refresh")
    uc.refresh_day(spark, stored_events(spark, folder), RUN_DATE, collections)
    return collections.read_combined([RUN_DATE])


def user_count_range_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Recount the dates of [RANGE_START, RANGE_END) and replace them in both collections."""
    collections = _collections(spark, "range-refresh")
    uc.refresh_range(spark, stored_events(spark, folder), RANGE_START, RANGE_END, collections)
    return collections.read_combined(dates_between(RANGE_START, RANGE_END))


def user_count_backfill_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """One-day refreshes for every date of the table, resumable; both collections afterwards."""
    progress = ingest.ProgressLog(spark, work_path(spark, "backfill-progress"))
    return uc.backfill_by_day(spark, stored_events(spark, folder), _collections(spark, "backfill"), progress)


def daily_count_append_log(spark: SparkSession, folder: str) -> DataFrame:
    """Daily collection after a full publish and a plain append of the run date's recount."""
    events = stored_events(spark, folder)
    collections = _collections(spark, "append-log")
    uc.full_refresh(spark, scan_full(events), collections)
    uc.append_day(spark, events, RUN_DATE, collections)
    return collections.daily.read()


def events_user_count_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Full hourly and daily counts over the shared ``events`` table taken as stand-in event rows."""
    prepare_session(spark)
    events = read_table(spark, folder, "events")
    stand_in = events.select(
        F.date_trunc("second", F.col("ts").cast("timestamp")).alias("event_time"), "user_id"
    )
    return uc.full_refresh(spark, stand_in, _collections(spark, "events-refresh"))


def ingest_then_recount_touched_days(spark: SparkSession, folder: str) -> DataFrame:
    """Nightly cycle: merge landed files, then recount every date the valid lines touched."""
    table = restored_table(spark, folder, "nightly-table")
    touched = ingest.merge_lines(spark, table, raw_lines(spark, folder), landing_listing(spark, folder))
    collections = _collections(spark, "nightly")
    uc.refresh_dates(spark, table.read(), touched, collections)
    return collections.read_combined(touched)


def end_to_end_full_run(spark: SparkSession, folder: str) -> DataFrame:
    """Full load of every landed file, then full hourly and daily counts over the new table."""
    table = EventTable(spark, work_path(spark, "end-to-end-table"))
    loaded = ingest.full_load(spark, table, raw_lines(spark, folder), landing_listing(spark, folder))
    return uc.full_refresh(spark, scan_full(loaded), _collections(spark, "end-to-end"))


# --- forecast ----------------------------------------------------------------------------------
def daily_user_count_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next seven days of daily distinct users, forecast from the daily count history."""
    return forecast.forecast_daily_users(act.daily_user_count(stored_events(spark, folder)), horizon=7)


# --- plain scans and SQL ---------------------------------------------------------------------
def table_scan_full(spark: SparkSession, folder: str) -> DataFrame:
    """Time and user of every stored event (a two-column read of the whole table)."""
    return scan_full(stored_events(spark, folder))


def sql_over_view(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly distinct users written as SQL text over the event table named as a temporary view."""
    return act.sql_over_view(spark, stored_events(spark, folder), "stored_events", act.HOURLY_COUNT_SQL)
