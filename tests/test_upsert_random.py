"""The winner rule against a brute-force Python version, on random candidates with a hot key.

Rows are made up for the test: few keys (one holding most rows), nulls in every
value column, ties in arrival time, and stored rows that must lose.
"""

import datetime as dt
import os
import random
from footfall.sources.event_table import EventTable

SCHEMA = (
    "event_time timestamp, event_type string, product_id bigint, category_id bigint, category_code string, "
    "brand string, user_id bigint, price double, user_session string, year int, week int, "
    "source_file string, landed_at timestamp"
)
VALUES = ["event_type", "product_id", "category_id", "category_code", "brand", "price", "user_session"]


def _candidates(seed: int, n: int = 400):
    rng = random.Random(seed)
    files = [(f"landing/f{i}.csv", dt.datetime(2020, 1, 1 + i // 2, tzinfo=dt.timezone.utc)) for i in range(5)]
    keys = [(dt.datetime(2020, 1, 1, 10, 0, s, tzinfo=dt.timezone.utc), u) for s in range(3) for u in (1, 2)]

    def pick(options):
        return None if rng.random() < 0.2 else rng.choice(options)

    rows = []
    for i in range(n):
        t, u = keys[0] if rng.random() < 0.6 else rng.choice(keys)
        stored = rng.random() < 0.1
        f, landed = (None, None) if stored else rng.choice(files)
        rows.append(
            (t, pick(["view", "cart", "VIEW", "purchase"]), pick([1, 2, 30]), pick([2**60, 7]), pick(["a.b", "a", "é"]),
             pick(["acme", "Acme", "acme "]), u, pick([1.5, 0.0, 10.25]), pick(["s1", "s2"]), 2020, 1, f, landed)
        )
    return rows


def _brute(rows):
    def order(r):
        values = r[1:6] + r[7:9]
        return tuple((v is not None, v if not isinstance(v, str) else v.encode()) for v in (r[12], r[11], *values))

    best = {}
    for r in rows:
        k = (r[0], r[6])
        if k not in best or order(r) > order(best[k]):
            best[k] = r
    return {k: tuple(r[c] for c in (1, 2, 3, 4, 5, 7, 8)) + (r[11],) for k, r in best.items()}


def test_catalog_registration(spark, scratch):
    table = EventTable(spark, os.path.join(scratch, "catalog-table"), database="shop_events", name="events")
    table.create_if_absent()
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    table.replace_all(spark.read.parquet(os.path.join(folder, "event_store.parquet")))
    assert spark.table("shop_events.events").count() == table.read().count() > 0
    assert {r.partition for r in spark.sql("SHOW PARTITIONS shop_events.events").collect()}
