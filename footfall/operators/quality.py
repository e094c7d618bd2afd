"""Data-quality reports over the landed lines and the event table.

They answer what a load will do before it runs (which partitions a batch
touches, which keys collide, which lines repeat or fail) and whether the
stored table keeps its invariants. Every report is one or two grouped
aggregations; repeated lines and hot keys are combined map-side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.timekeys import (
    calendar_parts,
    day_bound_columns,
    event_date,
    event_year,
    parse_event_time,
    us_week,
)
from footfall.operators.conform import check_lines, conform_lines
from footfall.operators.upsert import with_arrival
from footfall.schema import CSV_COLUMNS, KEY_COLUMNS, VALUE_COLUMNS


def parse_event_time_texts(raw: DataFrame) -> DataFrame:
    """Each distinct non-null event_time text with its UTC instant (null when not a valid zoned time)."""
    texts = raw.select(F.col("event_time").alias("event_time_text")).where(
        F.col("event_time_text").isNotNull()
    ).distinct()
    return texts.select("event_time_text", parse_event_time("event_time_text").alias("event_time_utc"))


def file_quality_report(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Per listed file: lines, invalid lines, lines dated before or after the day the file covers,
    repeated lines, and whether the file landed two or more days after that day.

    A line's validity and date follow from its text, so distinct lines are
    counted within (file, validity, date) groups and summed per file.
    """
    checked = check_lines(raw).select(
        "source_file",
        F.col("reason").isNull().alias("valid"),
        event_date("event_time").alias("line_date"),
        F.struct(*[F.col(f"raw_{c}") if c in _RAW_CHECKED else F.col(c) for c in CSV_COLUMNS]).alias("line"),
    )
    groups = checked.groupBy("source_file", "valid", "line_date").agg(
        F.count("*").alias("lines"), F.count_distinct("line").alias("distinct_lines")
    )
    listing = files.select("file_name", "landed_at", "covers_date")
    joined = listing.join(groups, listing.file_name == groups.source_file, "left")
    is_valid = F.coalesce(F.col("valid"), F.lit(False))
    zero = F.lit(0)
    per_file = joined.groupBy("file_name", "landed_at", "covers_date").agg(
        F.coalesce(F.sum("lines"), zero).alias("lines"),
        F.coalesce(F.sum(F.when(~is_valid, F.col("lines"))), zero).alias("invalid_lines"),
        F.coalesce(F.sum(F.when(is_valid & (F.col("line_date") < F.col("covers_date")), F.col("lines"))), zero).alias(
            "late_lines"
        ),
        F.coalesce(F.sum(F.when(is_valid & (F.col("line_date") > F.col("covers_date")), F.col("lines"))), zero).alias(
            "early_lines"
        ),
        F.coalesce(F.sum(F.col("lines") - F.col("distinct_lines")), zero).alias("repeated_lines"),
    )
    due = day_bound_columns(F.date_add("covers_date", 2))["day_start"]
    return per_file.select(
        "file_name",
        *[F.col(c).cast("long").alias(c) for c in ["lines", "invalid_lines", "late_lines", "early_lines", "repeated_lines"]],
        (F.col("landed_at") >= due).alias("landed_late"),
    )


_RAW_CHECKED = {"event_time", "user_id", "product_id", "category_id", "price"}


def duplicate_line_report(raw: DataFrame) -> DataFrame:
    """Lines (the nine CSV fields, null equal to null) occurring at least twice, with occurrences and files."""
    return (
        raw.groupBy(*CSV_COLUMNS)
        .agg(F.count("*").alias("occurrences"), F.count_distinct("source_file").alias("files"))
        .where(F.col("occurrences") >= 2)
    )


def key_collision_report(raw: DataFrame) -> DataFrame:
    """Keys (second, user) that valid lines give with two or more distinct value sets."""
    typed = conform_lines(raw)
    values = F.struct(*[F.col(c) for c in VALUE_COLUMNS])
    return (
        typed.groupBy(*KEY_COLUMNS)
        .agg(
            F.count("*").alias("lines"),
            F.count_distinct(values).alias("variants"),
            F.count_distinct("source_file").alias("files"),
        )
        .where(F.col("variants") >= 2)
    )


# Leading or trailing white space by Unicode rules.
_SURROUNDING_SPACE = r"(?U)^\s+|\s+$"


def brand_variant_report(raw: DataFrame) -> DataFrame:
    """Brand names written in several forms that differ only by case or surrounding white space."""
    brands = raw.where(F.col("brand").isNotNull()).select(
        "brand", F.lower(F.regexp_replace("brand", _SURROUNDING_SPACE, "")).alias("normalized")
    )
    return (
        brands.groupBy("normalized")
        .agg(F.count_distinct("brand").alias("forms"), F.count("*").alias("lines"))
        .where(F.col("forms") >= 2)
    )


def event_table_audit(events: DataFrame) -> DataFrame:
    """Four invariant checks of the event table with their violation counts (0 when clean)."""
    both = F.col("event_time").isNotNull() & F.col("user_id").isNotNull()
    right_partition = F.coalesce(
        (F.col("year") == event_year("event_time")) & (F.col("week") == us_week("event_time")), F.lit(False)
    )
    fractional = F.coalesce(F.unix_micros("event_time") % 1_000_000 != 0, F.lit(False))
    totals = events.agg(
        F.count(F.when(~both, 1)).alias("null_key"),
        (F.count(F.when(both, 1)) - F.count_distinct(F.when(both, F.struct(*KEY_COLUMNS)))).alias("duplicate_key"),
        F.count(F.when(~right_partition, 1)).alias("bad_partition"),
        F.count(F.when(fractional, 1)).alias("fractional_second"),
    )
    checks = ["null_key", "duplicate_key", "bad_partition", "fractional_second"]
    return totals.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("check_name"), F.col(c).cast("long").alias("violations")) for c in checks])
        ).alias("c")
    ).select("c.check_name", "c.violations")


def partition_inventory(events: DataFrame) -> DataFrame:
    """Per stored (year, week): rows, distinct users, first and last event."""
    return events.groupBy("year", "week").agg(
        F.count("*").alias("rows"),
        F.count_distinct("user_id").alias("users"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )


def batch_partition_list(raw: DataFrame, stored: DataFrame) -> DataFrame:
    """The (year, week) partitions valid landed lines fall in: lines, distinct keys, and whether stored."""
    typed = conform_lines(raw)
    batch = typed.groupBy("year", "week").agg(
        F.count("*").alias("lines"), F.count_distinct(F.struct(*KEY_COLUMNS)).alias("keys")
    )
    existing = stored.select("year", "week").distinct().withColumn("existing", F.lit(True))
    return batch.join(existing, ["year", "week"], "left").select(
        "year", "week", "lines", "keys", F.coalesce("existing", F.lit(False)).alias("existing")
    )


def event_day_partition_keys(events: DataFrame) -> DataFrame:
    """Each UTC date with events: calendar parts, US week, partition and day bounds."""
    dates = events.where(F.col("event_time").isNotNull()).select(event_date("event_time").alias("event_date")).distinct()
    parts = calendar_parts("event_date")
    bounds = day_bound_columns("event_date")
    return dates.select(
        "event_date",
        parts["year"].alias("year"),
        us_week("event_date").alias("week"),
        parts["month"].alias("month"),
        parts["day"].alias("day"),
        bounds["day_start"].alias("day_start"),
        bounds["day_end"].alias("day_end"),
    )


def late_line_share_per_day(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per UTC event date: its valid lines, those from files that cover a later day, and the lines by lag in days.

    A line whose file the listing does not name fails the job.
    """
    covered = files.select("file_name", F.col("covers_date").cast("timestamp").alias("landed_at"))
    event_date = F.to_date("event_time")
    lags = with_arrival(lines, covered).groupBy(event_date.alias("event_date"), F.datediff("landed_at", event_date).alias("lag")).agg(F.count("*").alias("n"))
    late = F.sum(F.when(F.col("lag") > 0, F.col("n")).otherwise(0))
    by_lag = F.map_from_entries(F.collect_list(F.struct("lag", "n")))  # one entry for each different lag of a date
    return lags.groupBy("event_date").agg(F.sum("n").alias("lines"), late.alias("late_lines"), (late / F.sum("n")).alias("late_share"), by_lag.alias("lines_by_lag"))
