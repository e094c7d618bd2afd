"""The typed event table: Parquet partitioned by (year, week), ordered by (event_time, user_id).

The table is addressed by its location on a shared file system. Optionally it
is also registered in the session catalog under ``database.name``.

Writes never replace data before the new content is fully computed: a job
stages its result under the shared work folder first, then replaces all
partitions (full load) or only those the batch touched (incremental load).
Both are dynamic partition overwrites: Spark writes all new files beside the
table and moves them into place at the end. A failure before that leaves the
table as it was. The moves are not atomic across partitions; one writer at a time.

Many small loads in a row can add change files beside the table instead. Readers put these over the
stored rows, so a small load costs as much as its own rows; folding writes all of them into the partitions at once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from footfall.functions.timekeys import day_predicate, partition_predicate, range_predicate
from footfall.schema import EVENT_COLUMNS, EVENT_SCHEMA, KEY_COLUMNS, PARTITION_COLUMNS
from footfall.session import work_path
from footfall.sources.files import create_marker, entry_names, has_data, path_exists

# A change file's rows carry its number: the latest change of a key counts.
_CHANGE_SCHEMA = StructType([*EVENT_SCHEMA.fields, StructField("change", LongType(), True)])


def ordered_for_write(df: DataFrame) -> DataFrame:
    """Range-partition by (year, week, event_time) and sort within partitions by time, then user.

    Range partitioning spreads a large week over many tasks (hash partitioning
    by week alone would give each week one task) and keeps every written file
    ordered by time, so Parquet row-group statistics skip data for time ranges.
    """
    return df.repartitionByRange(*PARTITION_COLUMNS, "event_time").sortWithinPartitions(
        *PARTITION_COLUMNS, *KEY_COLUMNS
    )


def laid_out(rows: DataFrame, ordered: bool) -> DataFrame:
    """Event rows in table layout. Those ``ordered`` come from files of that layout, so a local sort restores it."""
    rows = rows.select(*EVENT_COLUMNS)
    return rows.sortWithinPartitions(*PARTITION_COLUMNS, *KEY_COLUMNS) if ordered else ordered_for_write(rows)


def stage_rows(spark: SparkSession, rows: DataFrame, folder: str, ordered: bool = False) -> DataFrame:
    """Write event rows in table layout (range-partitioned, sorted) to ``folder`` and read them back.

    Staging cuts the lineage, survives executor loss, and lets a later
    replace copy the files with a local sort only. Rows that come from the table's own files
    (``ordered``) are not shuffled again.
    """
    laid_out(rows, ordered).write.mode("errorifexists").partitionBy(*PARTITION_COLUMNS).parquet(folder)
    return spark.read.schema(EVENT_SCHEMA).parquet(folder).select(*EVENT_COLUMNS)


def stage_merged(spark: SparkSession, stored: DataFrame, rows: DataFrame, touched: Iterable[tuple[int, int]]) -> DataFrame:
    """The touched partitions of ``stored`` with ``rows`` put over them, staged in table layout."""
    kept = in_partitions(stored, touched).join(rows.select(*KEY_COLUMNS), KEY_COLUMNS, "left_anti")
    path = work_path(spark, "merge")
    merged = laid_out(kept, ordered=True).unionByName(ordered_for_write(rows))
    merged.write.mode("errorifexists").partitionBy(*PARTITION_COLUMNS).parquet(path)
    return spark.read.schema(EVENT_SCHEMA).parquet(path).select(*EVENT_COLUMNS)


class EventTable:
    """The event table at ``location``; invalid lines are kept beside it under ``quarantine``."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        quarantine: str | None = None,
        database: str | None = None,
        name: str | None = None,
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self.quarantine = (quarantine or f"{self.location}_quarantine").rstrip("/")
        self.changes = f"{self.location}_changes"
        self.database = database
        self.name = name

    # lifecycle ----------------------------------------------------------------------------
    def exists(self) -> bool:
        return path_exists(self.spark, self.location)

    def create_if_absent(self) -> "EventTable":
        """Create the namespace and an empty partitioned table unless they exist."""
        if not self.exists():
            empty = self.spark.createDataFrame([], EVENT_SCHEMA)
            empty.write.mode("errorifexists").partitionBy(*PARTITION_COLUMNS).parquet(self.location)
        self._register()
        return self

    def _register(self) -> None:
        if not (self.database and self.name):
            return
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in EVENT_SCHEMA.fields)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{self.database}`.`{self.name}` ({columns}) "
            f"USING parquet PARTITIONED BY (year, week) LOCATION '{self.location}'"
        )
        self.spark.sql(f"MSCK REPAIR TABLE `{self.database}`.`{self.name}`")

    # reads --------------------------------------------------------------------------------
    def read(self) -> DataFrame:
        """All rows with the table's schema, changes that are not folded yet included."""
        pending = self._pending()
        if not pending:
            return self._stored()
        latest = self._latest(pending)
        return self._stored().join(latest, KEY_COLUMNS, "left_anti").select(*EVENT_COLUMNS).unionByName(latest)

    def _stored(self) -> DataFrame:
        """The rows in the table's partitions; partition columns come from the folder names."""
        if not has_data(self.spark, self.location):
            return self.spark.createDataFrame([], EVENT_SCHEMA)
        return self.spark.read.schema(EVENT_SCHEMA).parquet(self.location).select(*EVENT_COLUMNS)

    def scan_full(self) -> DataFrame:
        """Time and user of every stored event (a two-column read)."""
        return self.read().select(*KEY_COLUMNS)

    def scan_day(self, day: dt.date) -> DataFrame:
        """Time and user of the events of one UTC date, reading only that date's partition."""
        return scan_day(self.read(), day)

    def scan_partition(self, year: int, week: int) -> DataFrame:
        return scan_partition(self.read(), year, week)

    def read_partitions(self, partitions: list[tuple[int, int]]) -> DataFrame:
        """Rows of the listed (year, week) partitions only."""
        if not partitions:
            return self.spark.createDataFrame([], EVENT_SCHEMA)
        return in_partitions(self.read(), partitions)

    # changes ------------------------------------------------------------------------------
    def next_change(self) -> int:
        """The number of the next change; numbers of interrupted writes are not used again."""
        return 1 + max((int(name.split(".")[0]) for name in entry_names(self.spark, self.changes)), default=0)

    def write_change(self, number: int, rows: DataFrame) -> None:
        """Write event rows, one per key, that will be put over the stored rows and all changes with smaller numbers."""
        rows.select(*EVENT_COLUMNS, F.lit(number).cast("bigint").alias("change")).write.parquet(f"{self.changes}/{number}")

    def publish_change(self, number: int) -> None:
        """Let readers see a change that is written."""
        create_marker(self.spark, f"{self.changes}/{number}.added")

    def _pending(self) -> list[int]:
        """Numbers of the changes that the partitions do not hold yet."""
        names = entry_names(self.spark, self.changes)
        return sorted(int(n.split(".")[0]) for n in names if n.endswith(".added") and n.replace(".added", ".folded") not in names)

    def _latest(self, pending: list[int]) -> DataFrame:
        """The latest row of each changed key."""
        rows = self.spark.read.schema(_CHANGE_SCHEMA).parquet(*(f"{self.changes}/{n}" for n in pending))
        values = [c for c in EVENT_COLUMNS if c not in KEY_COLUMNS]
        best = rows.groupBy(*KEY_COLUMNS).agg(F.max(F.struct("change", *values)).alias("best"))
        return best.select(*KEY_COLUMNS, *[F.col(f"best.{c}").alias(c) for c in values]).select(*EVENT_COLUMNS)

    def fold_changes(self) -> None:
        """Write the changes into the partitions they touch; repeating this after a failure does no harm."""
        pending = self._pending()
        if not pending:
            return
        latest = self._latest(pending).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            touched = self._partitions(latest)
            if touched:
                self._overwrite(stage_merged(self.spark, self._stored(), latest, touched), ordered=True)
        finally:
            latest.unpersist()
        for number in pending:
            create_marker(self.spark, f"{self.changes}/{number}.folded")

    # writes -------------------------------------------------------------------------------
    def replace_all(self, staged: DataFrame, ordered: bool = False) -> None:
        """Replace the whole table with already staged rows (``ordered``: staged by :func:`stage_rows`).

        All new files are complete before the first old partition gives way, so a write that fails leaves the
        old table readable. Partitions that the new rows lack are emptied last.
        """
        old = self._partitions(self.read())
        self.replace_partitions(staged, ordered)
        if old:
            self.clear_partitions(sorted(old - self._partitions(staged)))

    @staticmethod
    def _partitions(rows: DataFrame) -> set[tuple[int, int]]:
        return {(row["year"], row["week"]) for row in rows.select(*PARTITION_COLUMNS).distinct().collect()}

    def replace_partitions(self, staged: DataFrame, ordered: bool = False) -> None:
        """Replace only the (year, week) partitions present in the staged rows."""
        self.fold_changes()  # else they would come back over the new rows
        self._overwrite(staged, ordered)

    def _overwrite(self, staged: DataFrame, ordered: bool) -> None:
        laid_out(staged, ordered).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy(*PARTITION_COLUMNS).parquet(self.location)
        self._register()

    def clear_partitions(self, partitions: list[tuple[int, int]]) -> None:
        """Overwrite the listed (year, week) partitions with no rows."""
        self.fold_changes()
        empty = self.spark.createDataFrame([], EVENT_SCHEMA).drop(*PARTITION_COLUMNS)
        for year, week in partitions:
            empty.write.mode("overwrite").parquet(f"{self.location}/year={year}/week={week}")

    def write_quarantine(self, rejected: DataFrame, replace_all: bool) -> None:
        """Keep rejected lines beside the table, partitioned by file.

        A full load replaces the folder; an incremental load replaces only the
        files it read, so reloading a file does not repeat its rejected lines.
        """
        mode_option = "static" if replace_all else "dynamic"
        # No shuffle: each task writes the rejected lines it holds, per file.
        (
            rejected.write.mode("overwrite")
            .option("partitionOverwriteMode", mode_option)
            .partitionBy("source_file")
            .parquet(self.quarantine)
        )

    def read_quarantine(self) -> DataFrame:
        from footfall.schema import QUARANTINE_SCHEMA

        if not has_data(self.spark, self.quarantine):
            return self.spark.createDataFrame([], QUARANTINE_SCHEMA)
        return self.spark.read.schema(QUARANTINE_SCHEMA).parquet(self.quarantine).select(
            *QUARANTINE_SCHEMA.fieldNames()
        )


def in_partitions(events: DataFrame, partitions: Iterable[tuple[int, int]]) -> DataFrame:
    """Rows of the listed (year, week) partitions."""
    return events.where((F.col("year") * 100 + F.col("week")).isin(sorted({y * 100 + w for y, w in partitions})))


def scan_full(events: DataFrame) -> DataFrame:
    """Time and user of every event."""
    return events.select(*KEY_COLUMNS)


def scan_day(events: DataFrame, day: dt.date) -> DataFrame:
    """Time and user of one UTC date's events: partition equality plus a half-open time range."""
    return events.where(day_predicate(day)).select(*KEY_COLUMNS)


def scan_range(events: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Time and user of the events on dates in [start, end), touching only their partitions."""
    return events.where(range_predicate(start, end)).select(*KEY_COLUMNS)


def scan_partition(events: DataFrame, year: int, week: int) -> DataFrame:
    """Time and user of every event in one (year, week) partition; no time filter."""
    return events.where(partition_predicate(year, week)).select(*KEY_COLUMNS)
