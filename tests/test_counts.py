"""Every job with reference SQL, compared value by value with DuckDB over the same tables."""

import pytest
from compare import assert_same

from footfall.plans import warehouse
from footfall.plans.sql import available, reference_sql

NAMES = available()


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    assert_same(getattr(warehouse, name)(spark, sf001), sf001, reference_sql(name))


@pytest.mark.parametrize("name", NAMES)
def test_odd_tables(spark, odd, name):
    """Nulls, repeated rows and repeated keys."""
    assert_same(getattr(warehouse, name)(spark, odd), odd, reference_sql(name))


def test_result_schemas(spark, sf001):
    from footfall.schema import HOURLY_CALENDAR_SCHEMA, MONTHLY_MAP_SCHEMA

    def shape(schema):
        return [(f.name, f.dataType.simpleString()) for f in schema.fields]

    assert shape(warehouse.hourly_user_count_calendar(spark, sf001).schema) == shape(HOURLY_CALENDAR_SCHEMA)
    assert shape(warehouse.monthly_user_count_map(spark, sf001).schema) == shape(MONTHLY_MAP_SCHEMA)
