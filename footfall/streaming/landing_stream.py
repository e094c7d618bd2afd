"""Structured Streaming jobs over the landing folder.

New CSV files are picked up in arrival order (file modification time, oldest
first); ``files_per_trigger`` or ``bytes_per_trigger`` bounds what one micro-batch takes. Every job
keeps its progress and state in a checkpoint folder, so a restarted job
continues after its last committed micro-batch, and every sink write is
idempotent for a micro-batch that is replayed after a failure.

* :func:`ingest_stream` upserts each micro-batch into the event table.
* :func:`hourly_user_count_stream` counts distinct users per hour with a
  one-day event-time watermark: a line whose hour ended at or before the
  watermark of its file is dropped. An hour's count is final once the watermark passes
  the end of the hour.
* :func:`late_line_stream` writes the lines the watermarked stream drops, with
  the watermark that rejected them.
* :func:`daily_user_count_stream` counts distinct users per day with no
  watermark, so late lines still update their date.
* :func:`distinct_key_stream` de-duplicates lines by event key within the
  one-day watermark.

The watermark of these three moves on with every file, however many files a micro-batch takes.
Lines are checked in the stream itself, so that only the columns a job needs are read from the files.

Streams read the standard header layout (Spark verifies each file's header);
files in another column order need the batch reader in ``sources.landed_csv``.
"""

from __future__ import annotations

import contextlib
import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from footfall.functions.timekeys import event_date, event_hour
from footfall.operators.conform import check_lines, conform_lines
from footfall.operators.engagement import gap_sessions, session_columns
from footfall.plans.ingest import incremental_merge
from footfall.schema import CSV_COLUMNS, KEY_COLUMNS
from footfall.session import prepare_session
from footfall.sinks.collections import Collection
from footfall.sources.event_table import EventTable
from footfall.sources.files import has_data, qualified

# Event-time watermark delay of the watermarked streams.
WATERMARK_DELAY = dt.timedelta(days=1)
TASKS_PER_DATE = 4  # tasks that write one date's users in a micro-batch, each to a file of its own
_CSV_SCHEMA = StructType([StructField(c, StringType(), True) for c in CSV_COLUMNS])


def landing_stream(
    spark: SparkSession, root: str, pattern: str = "*/*/*.csv", files_per_trigger: int = 1, bytes_per_trigger: int | None = None
) -> DataFrame:
    """Raw lines of newly landed files under ``root`` as a stream.

    With ``bytes_per_trigger``, a micro-batch takes whole files up to about that size, whatever their number.
    ``source_file`` is relative to the root; ``landed_at`` is the file's modification time.
    """
    prepare_session(spark)
    root = qualified(spark, root).rstrip("/")
    prefix = root + "/"
    limit = ("maxBytesPerTrigger", bytes_per_trigger) if bytes_per_trigger else ("maxFilesPerTrigger", files_per_trigger)
    lines = (
        spark.readStream.schema(_CSV_SCHEMA)
        .option("header", "true")
        .option("enforceSchema", "false")
        .option("escape", '"')
        .option("maxFileAge", "36500d")  # else files a week older than the newest are never read
        .option(*limit)
        .csv(f"{root}/{pattern}")
    )
    path = F.col("_metadata.file_path")
    return lines.select(
        *CSV_COLUMNS,
        F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30)).otherwise(path).alias("source_file"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )


# Since Spark 3.4 late lines are filtered with the previous micro-batch's watermark, so that chained stateful operators
# agree. A stream with a single one can use the watermark computed from all earlier micro-batches.
_CURRENT_WATERMARK = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}
# Keeps state in files on the executors' disks; by default every open group fills their heap.
_STATE_ON_DISK = {"spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}


@contextlib.contextmanager
def _started_with(spark: SparkSession, settings: dict[str, str]):
    """Start a query with these settings.

    A query keeps a copy of the session settings taken when it starts, so the
    caller's settings are restored right after.
    """
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _run(query: StreamingQuery, until_done: bool) -> None:
    if until_done:
        query.awaitTermination()
        error = query.exception()
        if error is not None:
            raise RuntimeError(f"stream failed: {error}")


def _writer(df: DataFrame, checkpoint: str, available_now: bool):
    w = df.writeStream.option("checkpointLocation", checkpoint)
    return w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")


def landed_files(batch: DataFrame) -> DataFrame:
    """Listing of a micro-batch's files, to be broadcast: Spark takes it to be as large as the lines, and would shuffle them all."""
    return F.broadcast(batch.select(F.col("source_file").alias("file_name"), "landed_at").distinct())


def ingest_stream(
    spark: SparkSession,
    lines: DataFrame,
    table: EventTable,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Upsert every micro-batch of landed lines into the event table (later files win keys).

    Each micro-batch is an incremental merge, which rewrites only the touched
    partitions; replaying a batch after a failure changes nothing. Arrival
    times come from the files themselves, so files may land at any time.
    """
    table.create_if_absent()

    def merge(batch: DataFrame, batch_id: int) -> None:
        incremental_merge(spark, table, batch.drop("landed_at"), landed_files(batch))

    query = _writer(lines, checkpoint, available_now).foreachBatch(merge).start()
    _run(query, available_now)
    return query


def _by_date(rows: DataFrame) -> DataFrame:
    """Bring each date's users together in a few tasks; else every task would write a file for every date."""
    return rows.repartition("event_date", F.pmod(F.hash("user_id"), F.lit(TASKS_PER_DATE)))


def _append(rows: DataFrame, path: str, batch_id: int, *partitions: str) -> None:
    """Write a micro-batch's rows to partitions of its own, so that a replayed micro-batch replaces them."""
    rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("batch_id", *partitions).parquet(path)


_LOG_SCHEMA = "landed_at timestamp, source_file string, max_event_time timestamp, batch_id bigint"


def _with_watermark(spark: SparkSession, valid: DataFrame, time: str, log_path: str, batch_id: int) -> tuple[DataFrame, Column | None]:
    """Valid lines with the ``watermark`` of their file, and the least watermark of the micro-batch.

    A file's watermark is the latest valid event time (column ``time``) of all earlier files minus one day; the
    first file has none. ``source_file`` is the file's arrival time and name, in that order. The latest event time of every file
    is kept in a log, one row per file.
    """
    tops = valid.groupBy("source_file").agg(F.max(time).alias("max_event_time")).select("source_file.*", "max_event_time")
    _append(tops.coalesce(1), log_path, batch_id)
    if not has_data(spark, log_path):  # no valid line so far
        return valid.withColumn("watermark", F.lit(None).cast("timestamp")), None
    # Whole microseconds, as a local date and time would be ambiguous when clocks change.
    log = spark.read.schema(_LOG_SCHEMA).parquet(log_path).withColumn("top", F.unix_micros("max_event_time"))
    previous = log.where(F.col("batch_id") < batch_id).agg(F.max("top")).first()[0]
    delay = WATERMARK_DELAY // dt.timedelta(microseconds=1)
    earlier = Window.orderBy("landed_at", "source_file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    top = F.greatest(F.max("top").over(earlier), F.lit(previous).cast("bigint"))
    files = log.where(F.col("batch_id") == batch_id).select(
        F.struct("landed_at", "source_file").alias("source_file"), F.timestamp_micros(top - delay).alias("watermark")
    )
    least = None if previous is None else F.timestamp_micros(F.lit(previous - delay))
    return valid.join(F.broadcast(files), "source_file"), least


def _dated_by_file(lines: DataFrame) -> DataFrame:
    """Raw lines whose ``source_file`` also holds the arrival time, so that files sort in arrival order."""
    return lines.withColumn("source_file", F.struct("landed_at", "source_file"))


def _hour_is_over() -> Column:
    """Whether a line's UTC hour ended at or before its file's watermark; false without a watermark."""
    hour_end = F.date_trunc("hour", "event_time_utc") + F.expr("INTERVAL 1 HOUR")
    return F.coalesce(hour_end <= F.col("watermark"), F.lit(False))


def _publish_users(spark: SparkSession, pairs: DataFrame, pairs_path: str, collection: Collection, batch_id: int) -> None:
    """Add a micro-batch's distinct users to the stored ones, and recount the dates that it touches."""
    _append(_by_date(pairs.distinct()), pairs_path, batch_id, "event_date")
    if not has_data(spark, pairs_path):
        return
    stored = spark.read.schema(f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in pairs.schema)}, batch_id bigint").parquet(pairs_path)
    dates = sorted(r[0] for r in stored.where(F.col("batch_id") == batch_id).select("event_date").distinct().collect())
    if dates:
        by = [c for c in pairs.columns if c != "user_id"]
        counts = stored.where(F.col("event_date").isin(dates)).groupBy(*by).agg(F.count_distinct("user_id").alias("user_count"))
        collection.replace_dates(counts, dates)


def hourly_user_count_stream(
    spark: SparkSession,
    lines: DataFrame,
    collection: Collection,
    work: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Distinct users per UTC hour of valid lines, watermarked at one day on event time.

    A line whose hour ended at or before the watermark of its file (latest event
    time of earlier files minus one day) is dropped. The (hour, user) pairs of the
    others land in a table partitioned by date; the dates they touch are recounted
    from it and replaced in the hourly collection.
    """
    checked = _valid_with_raw(_dated_by_file(lines)).select("source_file", "event_time_utc", F.col("user_id").cast("bigint"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        valid = batch.persist()
        try:
            marked, _ = _with_watermark(spark, valid, "event_time_utc", f"{work}/watermarks", batch_id)
            pairs = marked.where(~_hour_is_over()).select(
                event_date("event_time_utc").alias("event_date"), event_hour("event_time_utc").alias("hour"), "user_id"
            )
            _publish_users(spark, pairs, f"{work}/pairs", collection, batch_id)
        finally:
            valid.unpersist()

    query = _writer(checked, f"{work}/checkpoint", available_now).foreachBatch(publish).start()
    _run(query, available_now)
    return query


def late_line_stream(
    spark: SparkSession,
    lines: DataFrame,
    quarantine: str,
    work: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Valid lines the one-day watermark rejects, with the watermark of their file.

    The watermark before a file is the latest valid event time of the earlier
    files minus one day. A line is late when the end of its UTC hour is at or
    before that watermark.
    """
    checked = _valid_with_raw(_dated_by_file(lines))

    def quarantine_late(batch: DataFrame, batch_id: int) -> None:
        valid = batch.persist()
        try:
            marked, _ = _with_watermark(spark, valid, "event_time_utc", f"{work}/watermarks", batch_id)
            late = marked.where(_hour_is_over()).withColumn("source_file", F.col("source_file.source_file"))
            _append(late, quarantine, batch_id)
        finally:
            valid.unpersist()

    query = _writer(checked, f"{work}/checkpoint", available_now).foreachBatch(quarantine_late).start()
    _run(query, available_now)
    return query


def _valid_with_raw(batch: DataFrame) -> DataFrame:
    """Valid lines with their raw text fields and the parsed instant as ``event_time_utc``."""
    checked = check_lines(batch)
    return checked.where(F.col("reason").isNull()).select(
        "source_file",
        F.col("raw_event_time").alias("event_time"),
        F.col("raw_user_id").alias("user_id"),
        "event_type",
        F.col("event_time").alias("event_time_utc"),
    )


def daily_user_count_stream(
    spark: SparkSession,
    lines: DataFrame,
    collection: Collection,
    work: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Distinct users per UTC date of valid lines, no watermark: late lines still update their date.

    Each micro-batch's distinct (date, user) pairs are appended to a table
    partitioned by date; the dates it touches are recounted from that table and
    replaced in the daily collection.
    """
    valid = conform_lines(lines).select(event_date("event_time").alias("event_date"), "user_id")

    def publish(batch: DataFrame, batch_id: int) -> None:
        _publish_users(spark, batch, f"{work}/pairs", collection, batch_id)

    query = _writer(valid, f"{work}/checkpoint", available_now).foreachBatch(publish).start()
    _run(query, available_now)
    return query


def distinct_key_stream(
    spark: SparkSession,
    lines: DataFrame,
    output: str,
    work: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Each event key (parsed event_time, user_id) once, de-duplicated within the one-day watermark.

    A line older than the watermark of its file is dropped. So a kept key can only repeat one that is not older than the
    micro-batch's first watermark, and only those stored keys are read again.
    """
    checked = conform_lines(_dated_by_file(lines)).select("source_file", *KEY_COLUMNS)

    def add_new(batch: DataFrame, batch_id: int) -> None:
        valid = batch.persist()
        try:
            marked, least = _with_watermark(spark, valid, "event_time", f"{work}/watermarks", batch_id)
            keys = marked.where(F.coalesce(F.col("event_time") >= F.col("watermark"), F.lit(True))).select(*KEY_COLUMNS).distinct()
            if least is not None and has_data(spark, output):
                stored = spark.read.schema(f"{KEY_SCHEMA}, batch_id bigint, event_date date").parquet(output)
                recent = stored.where((F.col("batch_id") < batch_id) & (F.col("event_date") >= event_date(least)) & (F.col("event_time") >= least))
                keys = keys.join(recent, KEY_COLUMNS, "left_anti")
            _append(_by_date(keys.withColumn("event_date", event_date("event_time"))), output, batch_id, "event_date")
        finally:
            valid.unpersist()

    query = _writer(checked, f"{work}/checkpoint", available_now).foreachBatch(add_new).start()
    _run(query, available_now)
    return query


KEY_SCHEMA = "event_time timestamp, user_id bigint"


def read_distinct_keys(spark: SparkSession, output: str) -> DataFrame:
    """Keys written by :func:`distinct_key_stream`."""
    if not has_data(spark, output):
        return spark.createDataFrame([], KEY_SCHEMA)
    return spark.read.schema(KEY_SCHEMA).parquet(output).select(*KEY_COLUMNS)


LATE_LINE_SCHEMA = (
    "source_file string, event_time string, user_id string, event_type string, "
    "event_time_utc timestamp, watermark timestamp"
)


def read_late_lines(spark: SparkSession, quarantine: str) -> DataFrame:
    """The late lines quarantined by :func:`late_line_stream`."""
    if not has_data(spark, quarantine):
        return spark.createDataFrame([], LATE_LINE_SCHEMA)
    return spark.read.schema(LATE_LINE_SCHEMA).parquet(quarantine).select(
        "source_file", "event_time", "user_id", "event_type", "event_time_utc", "watermark"
    )


SESSION_SCHEMA = "user_id bigint, session_start timestamp, session_end timestamp, events bigint"


def session_stream(
    spark: SparkSession,
    lines: DataFrame,
    output: str,
    work: str,
    gap_seconds: int = 30 * 60,
    watermark: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Each user's valid lines grouped into sessions split by at least ``gap_seconds`` of inactivity.

    With a ``watermark`` the stream runs in append mode: a session is written
    once the watermark passes its end and its state is dropped, while lines
    older than the watermark are dropped. Without one, the result does not
    depend on arrival order at all: every micro-batch rewrites the sessions
    (complete mode), so state and output grow with the number of sessions.
    State is kept on disk, so that memory does not bound their number.
    """
    valid = conform_lines(lines).select("user_id", "event_time")
    if watermark:
        valid = valid.withWatermark("event_time", watermark)
    sessions = gap_sessions(valid, gap_seconds).agg(F.count("*").alias("events")).select(*session_columns())
    if watermark:
        with _started_with(spark, _CURRENT_WATERMARK | _STATE_ON_DISK):
            query = (
                _writer(sessions, f"{work}/checkpoint", available_now)
                .format("parquet")
                .outputMode("append")
                .start(output)
            )
    else:

        def replace(batch: DataFrame, batch_id: int) -> None:
            batch.write.mode("overwrite").parquet(output)

        with _started_with(spark, _STATE_ON_DISK):
            query = _writer(sessions, f"{work}/checkpoint", available_now).outputMode("complete").foreachBatch(replace).start()
    _run(query, available_now)
    return query


def read_sessions(spark: SparkSession, output: str) -> DataFrame:
    """Sessions written by :func:`session_stream`."""
    if not has_data(spark, output):
        return spark.createDataFrame([], SESSION_SCHEMA)
    return spark.read.schema(SESSION_SCHEMA).parquet(output)
