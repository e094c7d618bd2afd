"""Replaced and rebuilt partitions, restored product details, count revisions and buyer scores on hand-worked rows.

All events are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from footfall.functions.timekeys import us_week_of_date
from footfall.operators.buyers import next_week_buyer_scores
from footfall.operators.conform import conform_lines
from footfall.operators.revisions import daily_count_revisions
from footfall.plans.partition_rebuild import compare_partitions, rebuild_partitions
from footfall.plans.product_details import restore_details
from footfall.schema import EVENT_COLUMNS, EVENT_SCHEMA, FILE_LISTING_SCHEMA, RAW_LINE_SCHEMA
from footfall.session import work_path
from footfall.sources.event_table import EventTable


def _stored(spark, *rows):
    """Events from (day of January 2020, user, changed values)."""
    full = []
    for day, user, values in rows:
        at = dt.datetime(2020, 1, day, 12, tzinfo=dt.timezone.utc)
        year, week = us_week_of_date(at.date())
        full.append(tuple({"event_time": at, "user_id": user, "event_type": "view", "year": year, "week": week, **values}.get(c) for c in EVENT_COLUMNS))
    return spark.createDataFrame(full, EVENT_SCHEMA)


def _lines(spark, *rows):
    """Raw lines from (day of January 2020, user, file)."""
    return spark.createDataFrame([(f"2020-01-{day:02} 12:00:00 UTC", "view", None, None, None, None, None, str(user), None, name) for day, user, name in rows], RAW_LINE_SCHEMA)


@pytest.fixture(scope="module")
def files(spark):
    landed = dt.datetime(2020, 1, 20, tzinfo=dt.timezone.utc)
    rows = [("b.csv", landed), ("a.csv", landed), ("z.csv", landed - dt.timedelta(days=1))]
    return spark.createDataFrame([(name, at, at.date()) for name, at in rows], FILE_LISTING_SCHEMA)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_rebuilt_partitions_are_compared_key_by_key(spark, files):
    stored = _stored(spark, (1, 1, {}), (1, 2, {"brand": "x"}), (1, 3, {}), (15, 1, {}))
    lines = _lines(spark, (1, 1, "a.csv"), (1, 1, "b.csv"), (1, 2, "a.csv"), (2, 9, "a.csv"), (8, 1, "z.csv"))
    rebuilt = rebuild_partitions(spark, lines, files, work_path(spark, "rebuilt-test"))
    expected = [(2020, 1, 3, 3, 1, 1, 1, 1), (2020, 2, 1, 0, 1, 0, 0, 0), (2020, 3, 0, 1, 0, 1, 0, 0)]
    assert _rows(compare_partitions(rebuilt, stored)) == expected
    alone = rebuild_partitions(spark, lines, files, work_path(spark, "rebuilt-test"), (2020, 1))
    assert _rows(alone) == _rows(rebuilt.where("week = 1"))
    with pytest.raises(Exception, match="not in the landing listing"):
        rebuild_partitions(spark, _lines(spark, (1, 1, "unlisted.csv")), files, work_path(spark, "rebuilt-test"))


def test_restored_details_rewrite_only_their_partitions(spark):
    shop = {"product_id": 5, "category_id": 2**62 + 1, "category_code": "a", "brand": "x"}
    table = EventTable(spark, work_path(spark, "details-test"))
    table.replace_all(_stored(
        spark, (1, 1, shop), (1, 2, shop | {"brand": "y"}), (1, 3, {"brand": None}), (2, 1, {"product_id": 6}),
        (8, 1, {"product_id": 5, "category_id": 7}), (15, 1, shop | {"brand": ""}), (15, 2, {"product_id": 6}),
    ))
    untouched = {f for f in table.read().inputFiles() if "week=2" not in f}
    assert restore_details(spark, table) == [(2020, 2)]
    found = {(r.event_time.day, r.user_id): (r.category_id, r.category_code, r.brand) for r in table.read().collect()}
    assert len(found) == 7 and found[8, 1] == (7, "a", "")  # three brands once each: the smallest
    assert found[1, 3] == found[2, 1] == found[15, 2] == (None, None, None)
    assert untouched <= set(table.read().inputFiles())
    assert restore_details(spark, table) == []


def test_restoring_details_sorts_stored_events_in_place(spark, monkeypatch):
    shop = {"product_id": 5, "category_id": 3, "category_code": "a", "brand": "x"}
    table = EventTable(spark, work_path(spark, "details-test"))
    table.replace_all(_stored(spark, (1, 1, shop), (8, 1, {"product_id": 5})))

    def shuffled(*_):
        raise AssertionError("stored events are shuffled again")

    monkeypatch.setattr(type(table.read()), "repartitionByRange", shuffled)
    assert restore_details(spark, table) == [(2020, 2)]
    assert {r.brand for r in table.read().collect()} == {"x"}


def test_failed_replacement_leaves_the_old_table(spark):
    table = EventTable(spark, work_path(spark, "failed-load"))
    table.replace_all(_stored(spark, (1, 1, {}), (8, 2, {})))
    before = _rows(table.read())
    fresh = _stored(spark, (1, 3, {}), (15, 4, {"brand": "broken"}))
    broken = fresh.withColumn("brand", F.when(F.col("brand") == "broken", F.raise_error(F.lit("made up for the test")).cast("string")))
    with pytest.raises(Exception, match="made up for the test"):
        table.replace_all(broken)
    assert _rows(table.read()) == before
    table.replace_all(fresh)
    assert _rows(table.read()) == _rows(fresh)


def test_counts_grow_in_arrival_order(spark, files):
    stored = _stored(spark, (1, 1, {}), (1, 2, {}))
    lines = _lines(spark, (1, 2, "z.csv"), (1, 3, "b.csv"), (1, 3, "a.csv"), (1, 4, "b.csv"), (1, 5, "z.csv"), (2, 1, "b.csv"))
    found = [(r.event_date.day, r.file_name, r.new_users, r.user_count) for r in daily_count_revisions(stored, conform_lines(lines), files).collect()]
    assert sorted(found, key=repr) == [(1, "a.csv", 1, 4), (1, "b.csv", 1, 5), (1, "z.csv", 1, 3), (1, None, 2, 2), (2, "b.csv", 1, 1)]


def _auc(rows, score):
    """Chance that a random buyer ranks above a random other user; ties count half."""
    buyers = [score(r) for r in rows if r.bought]
    others = [score(r) for r in rows if not r.bought]
    return sum((b > o) + (b == o) / 2 for b in buyers for o in others) / (len(buyers) * len(others))


def test_buyer_scores_rank_and_estimate_well(spark, sf001):
    events = spark.read.parquet(f"{sf001}/event_store.parquet")
    scored = next_week_buyer_scores(events).cache()
    cutoff = events.agg(F.date_sub(F.max(F.to_date("event_time")), 6)).first()[0]
    before = events.where(F.to_date("event_time") < F.lit(cutoff)).groupBy("user_id").agg(F.count("*").alias("n"))
    rows = scored.join(before, "user_id", "full").collect()
    assert all(r.n and 0 <= r.score <= 1 for r in rows)
    bought = sum(r.bought for r in rows) / len(rows)
    assert bought / 2 <= sum(r.score for r in rows) / len(rows) <= 2 * bought
    assert _auc(rows, lambda r: r.score) >= _auc(rows, lambda r: r.n) - 0.03


def test_later_events_change_no_buyer_score(spark, sf001):
    events = spark.read.parquet(f"{sf001}/event_store.parquet")
    last = events.agg(F.max(F.to_date("event_time"))).first()[0]
    fewer = events.where((F.to_date("event_time") < F.date_sub(F.lit(last), 6)) | (F.to_date("event_time") == F.lit(last)))
    changed = fewer.withColumn("event_type", F.when(F.to_date("event_time") == F.lit(last), "purchase").otherwise(F.col("event_type")))
    assert _rows(next_week_buyer_scores(changed).drop("bought")) == _rows(next_week_buyer_scores(events).drop("bought"))


def test_buyer_scores_of_short_histories(spark):
    assert next_week_buyer_scores(_stored(spark)).collect() == []
    assert next_week_buyer_scores(_stored(spark, (1, 1, {}))).collect() == []
    short = _stored(spark, (1, 1, {"event_type": "purchase"}), (2, 2, {}), (9, 1, {"event_type": "purchase"}), (9, 3, {}))
    assert _rows(next_week_buyer_scores(short)) == [(1, 0.5, True), (2, 0.5, False)]
    nobody = _stored(spark, (1, 1, {}), (12, 2, {}), (20, 2, {}))
    assert _rows(next_week_buyer_scores(nobody)) == [(1, 0.0, False), (2, 0.0, False)]
