"""Column names and types of the raw lines, the event table and the result collections."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The nine columns of an exported event CSV, in the exporter's usual order.
CSV_COLUMNS = [
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
]

# Raw lines: every CSV column as text, plus the file the line came from.
RAW_LINE_SCHEMA = StructType(
    [StructField(c, StringType(), True) for c in CSV_COLUMNS]
    + [StructField("source_file", StringType(), False)]
)

# The typed event table. Key (event_time, user_id); partition (year, week).
EVENT_SCHEMA = StructType(
    [
        StructField("event_time", TimestampType(), False),
        StructField("event_type", StringType(), True),
        StructField("product_id", LongType(), True),
        StructField("category_id", LongType(), True),
        StructField("category_code", StringType(), True),
        StructField("brand", StringType(), True),
        StructField("user_id", LongType(), False),
        StructField("price", DoubleType(), True),
        StructField("user_session", StringType(), True),
        StructField("year", IntegerType(), False),
        StructField("week", IntegerType(), False),
    ]
)
EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]
KEY_COLUMNS = ["event_time", "user_id"]
PARTITION_COLUMNS = ["year", "week"]
# Non-key columns in the order that breaks ties between lines of one file.
VALUE_COLUMNS = [
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_session",
]

# The landing folder listing.
FILE_LISTING_SCHEMA = StructType(
    [
        StructField("file_name", StringType(), False),
        StructField("landed_at", TimestampType(), False),
        StructField("covers_date", DateType(), False),
    ]
)

# Result collections. A combined view puts daily rows beside hourly ones with hour null.
HOURLY_SCHEMA = StructType(
    [
        StructField("event_date", DateType(), False),
        StructField("hour", IntegerType(), True),
        StructField("user_count", LongType(), False),
    ]
)
DAILY_SCHEMA = StructType(
    [
        StructField("event_date", DateType(), False),
        StructField("user_count", LongType(), False),
    ]
)
HOURLY_CALENDAR_SCHEMA = StructType(
    [
        StructField("hour_start", TimestampType(), False),
        StructField("year", IntegerType(), False),
        StructField("month", IntegerType(), False),
        StructField("day", IntegerType(), False),
        StructField("hour", IntegerType(), False),
        StructField("user_count", LongType(), False),
    ]
)
MONTHLY_MAP_SCHEMA = StructType(
    [
        StructField("year", IntegerType(), False),
        StructField("month", IntegerType(), False),
        StructField("user_count", MapType(StringType(), LongType()), False),
    ]
)
QUARANTINE_SCHEMA = StructType(
    [
        StructField("source_file", StringType(), True),
        StructField("event_time", StringType(), True),
        StructField("user_id", StringType(), True),
        StructField("product_id", StringType(), True),
        StructField("category_id", StringType(), True),
        StructField("price", StringType(), True),
        StructField("reason", StringType(), False),
    ]
)
