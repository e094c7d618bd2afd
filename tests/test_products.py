"""Product, sales, erasure and table-copy jobs on hand-worked rows. All events are made up for the tests."""

import datetime as dt

import pytest

from footfall.operators import products
from footfall.plans import erasure, table_copies
from footfall.schema import EVENT_COLUMNS, EVENT_SCHEMA
from footfall.functions.timekeys import us_week_of_date
from footfall.session import work_path


@pytest.fixture(scope="module")
def events(spark):
    def build(*rows):
        full = []
        for day, hour, user, kind, product, category, price, session in rows:
            at = dt.datetime(2020, 1, day, hour, tzinfo=dt.timezone.utc)
            year, week = us_week_of_date(at.date())
            value = dict(event_time=at, event_type=kind, product_id=product, category_id=2**62 + 1, category_code=category, brand="", user_id=user, price=price, user_session=session, year=year, week=week)
            full.append(tuple(value[c] for c in EVENT_COLUMNS))
        return spark.createDataFrame(full, EVENT_SCHEMA)

    return build


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_related_products_count_sessions_in_blocks(events, monkeypatch):
    seen = [(1, h, 1, "view", p, None, None, s) for h, (p, s) in enumerate([(1, "a"), (2, "a"), (2, "a"), (3, "a"), (1, "b"), (2, "b"), (9, "c"), (None, "a"), (4, None)])]
    expected = [(1, 2, 1, 2), (1, 3, 2, 1), (2, 1, 1, 2), (2, 3, 2, 1), (3, 1, 1, 1), (3, 2, 2, 1)]
    for block in (200, 1):  # one product a block: every pair in a task of its own
        monkeypatch.setattr(products, "SESSION_BLOCK", block)
        assert _rows(products.related_products(events(*seen))) == expected


def test_sales_report_counts_buyers_at_each_level(events):
    found = _rows(products.sales_report(events(
        (1, 1, 1, "purchase", 1, "a.x", 2.0, None), (1, 2, 1, "purchase", 1, "b", 3.0, None), (2, 1, 1, "purchase", 1, "a", None, None),
        (2, 1, 2, "purchase", 1, None, 1.0, None), (2, 2, 2, "Purchase", 1, "a", 9.0, None),
    )))
    one, two = dt.date(2020, 1, 1), dt.date(2020, 1, 2)
    assert set(found) == {
        ("date_category", one, "a", 1, 1, 2.0), ("date_category", one, "b", 1, 1, 3.0), ("date_category", two, "a", 1, 1, 0.0), ("date_category", two, None, 1, 1, 1.0),
        ("date", one, None, 2, 1, 5.0), ("date", two, None, 2, 2, 1.0), ("category", None, "a", 2, 1, 2.0), ("category", None, "b", 1, 1, 3.0),
        ("category", None, None, 1, 1, 1.0), ("total", None, None, 4, 2, 6.0),
    }
    assert len(found) == 10


def test_first_touch_and_carts(events):
    table = events(
        (1, 1, 1, "purchase", 5, "a.x", 1.0, None), (1, 2, 1, "purchase", 5, "a", 1.0, None), (1, 3, 1, "purchase", 6, None, 1.0, None),
        (1, 1, 2, "purchase", 5, "b", 1.0, None), (1, 2, 2, "cart", 7, "c", 4.0, None), (1, 3, 2, "view", 7, "c", 5.0, None),
        (1, 1, 3, "cart", 7, None, None, None), (1, 2, 3, "remove_from_cart", 7, None, None, None),
    )
    assert _rows(products.user_first_touch_category(table)) == sorted([(1, "a", "a", 1), (1, "a", None, 1), (2, "b", None, 0), (3, None, None, 0)], key=repr)
    assert [(r.user_id, r.product_id, r.price) for r in products.abandoned_carts(table).collect()] == [(2, 7, 4.0)]


def test_copies_keep_every_value_and_replace_each_other(spark, events):
    source, folder = events((1, 1, 1, "view", 1, "", 0.1, "é ß "), (30, 1, 2, None, None, None, None, None)), work_path(spark, "copies")
    for _ in range(2):
        copy = table_copies.publish_in_format(spark, source, folder, "footfall_test", "copied", "orc", {"compression": "none"})
        assert copy.columns == EVENT_COLUMNS and _rows(copy) == _rows(source)
    with pytest.raises(ValueError, match="was not published"):  # CSV reads empty text as null
        table_copies.publish_in_format(spark, source, folder, "footfall_test", "copied", "csv")
    assert _rows(spark.table("footfall_test.copied")) == _rows(source)
