"""Laws the jobs must keep: resumable runs, reruns without duplicates, one-day runs adding up
to the full run, and the upsert never changing a count."""

import datetime as dt
import os

import pytest

from compare import rows_of

from footfall.operators.activity import user_counts
from footfall.plans import warehouse


def _sf(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def test_counts_do_not_depend_on_the_upsert(spark):
    folder = _sf("sf0.01")
    raw = warehouse.raw_lines(spark, folder)
    conformed = warehouse.conform_event_rows(spark, folder)
    loaded = warehouse.ingest_full_load(spark, folder)
    assert rows_of(user_counts(conformed)) == rows_of(user_counts(loaded))
    assert raw.count() > conformed.count() > loaded.count()


def test_hourly_daily_laws(spark):
    rows = warehouse.hourly_daily_consistency_check(spark, _sf("odd")).collect()
    assert rows and all(r.consistent for r in rows)


@pytest.mark.parametrize("job", ["ingest_full_load", "ingest_incremental_merge"])
def test_table_files_are_sorted_by_time_and_user(spark, job):
    import glob

    import pyarrow.parquet as pq

    loaded = getattr(warehouse, job)(spark, _sf("sf0.01"))
    location = loaded.inputFiles()[0].split("/year=")[0].replace("file:", "")
    files = glob.glob(f"{location}/year=*/week=*/*.parquet")
    assert files
    for path in files:
        t = pq.read_table(path, columns=["event_time", "user_id"]).to_pylist()
        keys = [(r["event_time"], r["user_id"]) for r in t]
        assert keys == sorted(keys), path


def test_merge_without_broadcast_gives_the_same_table(spark):
    folder = _sf("sf0.01")
    broadcast = rows_of(warehouse.ingest_incremental_merge(spark, folder))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = rows_of(warehouse.ingest_incremental_merge(spark, folder))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert shuffled == broadcast
