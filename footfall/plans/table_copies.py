"""Copies of the event table in a storage format that the caller names, published under a catalog name."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.schema import EVENT_COLUMNS, EVENT_SCHEMA, PARTITION_COLUMNS
from footfall.session import prepare_session
from footfall.sources.event_table import ordered_for_write


def _fingerprint(events: DataFrame) -> tuple:
    """Number of rows, and the sum of their hashes over all columns."""
    hashes = F.xxhash64(*(F.struct(F.col(name).isNull(), name) for name in EVENT_COLUMNS)).cast("decimal(20,0)")
    return tuple(events.agg(F.count("*"), F.sum(hashes)).first())


def publish_in_format(
    spark: SparkSession, events: DataFrame, folder: str, database: str, name: str, fmt: str, options: dict[str, str] | None = None
) -> DataFrame:
    """Write ``events`` to a table in the format ``fmt`` and publish it as ``database.name``.

    Each run writes a new version below ``folder``, partitioned by year and week and ordered by time and user.
    It is read back and compared with the source. Only then does the view ``database.name`` move to it, in one
    step, so a failed run leaves the earlier copy readable, and a repeated run leaves no row twice. A format that
    loses something, such as null against empty text, raises an error. Earlier versions are left for the
    caller to drop. Times are stored as microseconds since 1970 UTC, as some formats tie timestamps to the
    host's time zone; the view turns them back.
    """
    prepare_session(spark)
    version = f"{name}_{uuid.uuid4().hex[:12]}"
    location = f"{folder.rstrip('/')}/{version}"
    rows = ordered_for_write(events.select(*EVENT_COLUMNS)).withColumn("event_time", F.unix_micros("event_time"))
    rows.write.format(fmt).options(**(options or {})).partitionBy(*PARTITION_COLUMNS).save(location)

    types = {field.name: field.dataType.simpleString() for field in EVENT_SCHEMA.fields} | {"event_time": "bigint"}
    columns = ", ".join(f"`{column}` {types[column]}" for column in EVENT_COLUMNS)
    settings = ", ".join(f"'{key}' = '{value}'" for key, value in (options or {}).items())
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    spark.sql(
        f"CREATE TABLE `{database}`.`{version}` ({columns}) USING {fmt} {f'OPTIONS ({settings})' if settings else ''} "
        f"PARTITIONED BY ({', '.join(PARTITION_COLUMNS)}) LOCATION '{location}'"
    )
    spark.sql(f"MSCK REPAIR TABLE `{database}`.`{version}`")
    selected = ", ".join("timestamp_micros(event_time) AS event_time" if column == "event_time" else f"`{column}`" for column in EVENT_COLUMNS)
    query = f"SELECT {selected} FROM `{database}`.`{version}`"
    if _fingerprint(spark.sql(query)) != _fingerprint(events):
        raise ValueError(f"the {fmt} copy at {location} differs from its source and was not published")
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS {query}")
    return spark.table(f"`{database}`.`{name}`")
