"""Conform raw lines to the event schema and set aside the lines that cannot enter it.

Both steps are one projection over the raw lines (no shuffle); the checks and
conversions are built-in expressions inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.lines import invalid_reason, partition_keys, typed_values
from footfall.schema import CSV_COLUMNS, EVENT_COLUMNS

_CHECKED_TEXT = ["event_time", "user_id", "product_id", "category_id", "price"]


def check_lines(raw: DataFrame) -> DataFrame:
    """Raw lines with their typed values, partition keys and the reason they fail (null if valid).

    Output columns: the typed event columns, ``year``, ``week``, ``source_file``,
    ``reason`` and the raw text of the checked fields as ``raw_<name>``.
    """
    typed = typed_values()
    raw_cols = {c: F.col(c) for c in _CHECKED_TEXT}
    reason = invalid_reason(typed, raw_cols)
    step = raw.select(
        *[typed[c].alias(c) for c in CSV_COLUMNS],
        *[F.col(c).alias(f"raw_{c}") for c in _CHECKED_TEXT],
        F.col("source_file"),
        reason.alias("reason"),
    )
    return step.withColumns(partition_keys("event_time"))


def conform_lines(raw: DataFrame) -> DataFrame:
    """One typed event row per valid line, repeated lines and key collisions kept.

    Columns: the event table's columns plus ``source_file``.
    """
    return valid_rows(check_lines(raw))


def valid_rows(checked: DataFrame) -> DataFrame:
    """Valid lines of :func:`check_lines` output, as event rows with ``source_file``."""
    return checked.where(F.col("reason").isNull()).select(*EVENT_COLUMNS, "source_file")


def quarantine_rows(checked: DataFrame) -> DataFrame:
    """Invalid lines of :func:`check_lines` output, raw text kept, with the first failing reason."""
    return checked.where(F.col("reason").isNotNull()).select(
        "source_file",
        *[F.col(f"raw_{c}").alias(c) for c in ["event_time", "user_id", "product_id", "category_id", "price"]],
        "reason",
    )


def quarantine_lines(raw: DataFrame) -> DataFrame:
    """Raw lines that cannot enter the event table, one row per line, with the reason."""
    return quarantine_rows(check_lines(raw))
