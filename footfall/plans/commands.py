"""Command-line entry for the two batch commands: load a landed CSV file, publish user counts.

    spark-submit footfall/plans/commands.py load --table hdfs:///wh/events \\
        --landing hdfs:///landing --file landing/20200101/events.csv [--listing hdfs:///listing] [--full]
    spark-submit footfall/plans/commands.py count --table hdfs:///wh/events \\
        --collections hdfs:///wh/user_counts [--run-date 2020-01-07]
    spark-submit footfall/plans/commands.py count --database shop --name events \\
        --collections hdfs:///wh/user_counts [--run-date 2020-01-07 | --full]

(``python -m footfall.plans.commands ...`` works the same with a local Spark.)

``load`` reads the named file(s) under the landing root and merges them into
the event table; ``--full`` rebuilds the table from them instead. Without a
listing, files count as landed in the order given. ``count`` publishes the
hourly and daily collections for the whole table, or replaces one run date.
For a table named in the catalog, that date is today (UTC) unless one is given.
Errors are raised (a non-zero exit), never only logged.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from footfall.plans import ingest, user_counts
from footfall.schema import FILE_LISTING_SCHEMA
from footfall.session import prepare_session
from footfall.sources.event_table import EventTable, scan_full
from footfall.sources.landed_csv import read_landed_csv


def _listing(spark: SparkSession, names: list[str]):
    start = dt.datetime.now(dt.timezone.utc)
    rows = [(n, start + dt.timedelta(microseconds=i), start.date()) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, FILE_LISTING_SCHEMA)


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    table = EventTable(spark, args.table, database=args.database, name=args.name)
    raw = read_landed_csv(spark, args.landing, files=args.file)
    files = spark.read.parquet(args.listing) if args.listing else _listing(spark, args.file)
    if args.full:
        ingest.full_load(spark, table, raw, files)
    else:
        ingest.incremental_merge(spark, table, raw, files)


def count(spark: SparkSession, args: argparse.Namespace) -> None:
    collections = user_counts.CountCollections(spark, args.collections, fmt=args.format)
    run_date = dt.date.fromisoformat(args.run_date) if args.run_date else None
    if args.name and not args.full:
        user_counts.refresh_named_table(spark, args.database, args.name, collections, run_date)
        return
    events = spark.table(f"`{args.database}`.`{args.name}`") if args.name else EventTable(spark, args.table).read()
    if run_date and not args.full:
        user_counts.refresh_day(spark, events, run_date, collections)
    else:
        user_counts.full_refresh(spark, scan_full(events), collections)


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="footfall")
    sub = p.add_subparsers(dest="command", required=True)
    lp = sub.add_parser("load", help="load landed CSV files into the event table")
    lp.add_argument("--table", required=True)
    lp.add_argument("--landing", required=True, help="landing root the file names are relative to")
    lp.add_argument("--file", action="append", required=True, help="landed file (repeatable)")
    lp.add_argument("--listing", help="Parquet landing listing: file_name, landed_at, covers_date")
    lp.add_argument("--full", action="store_true", help="rebuild the table instead of merging")
    lp.add_argument("--database")
    lp.add_argument("--name")
    cp = sub.add_parser("count", help="publish hourly and daily distinct-user counts")
    source = cp.add_mutually_exclusive_group(required=True)
    source.add_argument("--table", help="location of the event table")
    source.add_argument("--name", help="name of the event table in the catalog")
    cp.add_argument("--database", default="default", help="namespace of the named table")
    cp.add_argument("--full", action="store_true", help="count the whole table")
    cp.add_argument("--collections", required=True)
    cp.add_argument("--run-date", help="replace only this UTC date (yyyy-mm-dd)")
    cp.add_argument("--format", default="json")
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> None:
    args = parser().parse_args(argv)
    spark = prepare_session(spark or SparkSession.builder.appName(f"footfall-{args.command}").getOrCreate())
    {"load": load, "count": count}[args.command](spark, args)


if __name__ == "__main__":
    main()
