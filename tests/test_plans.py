"""Physical plans: pruning and pushdown reach the scan, and no plan evaluates Python."""

import contextlib
import datetime as dt
import inspect
import io
import os
import re

import pytest

from footfall.operators.activity import user_counts
from footfall.plans import warehouse
from footfall.sources.event_table import EventTable

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def table(spark, scratch):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    t = EventTable(spark, os.path.join(scratch, "plan-table"))
    t.replace_all(warehouse.stored_events(spark, folder))
    return t


def test_day_scan_prunes_partitions_and_pushes_bounds(table):
    plan = plan_of(table.scan_day(dt.date(2019, 12, 29)))
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan and "= 2019)" in plan
    assert "(week#" in plan and "= 1)" in plan
    assert "PushedFilters: [IsNotNull(event_time), GreaterThanOrEqual(event_time" in plan
    assert "LessThan(event_time" in plan
    assert "ReadSchema: struct<event_time:timestamp,user_id:bigint>" in plan
    assert table.scan_day(dt.date(2019, 12, 29)).count() == 340


def test_counts_read_two_columns_in_two_shuffles(table):
    plan = plan_of(user_counts(table.read()))
    assert "ReadSchema: struct<event_time:timestamp,user_id:bigint>" in plan
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 2


READ_ONLY = [
    n
    for n, f in inspect.getmembers(warehouse, inspect.isfunction)
    if f.__module__ == warehouse.__name__
    and list(inspect.signature(f).parameters) == ["spark", "folder"]
    and not n.startswith(("ingest", "user_count", "end_to_end", "daily_count_append", "events_user_count", "restored"))
    and n not in ("stored_events", "raw_lines", "landing_listing")
]


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_in_plans(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = plan_of(getattr(warehouse, name)(spark, folder))
    for node in PYTHON_NODES:
        assert node not in plan, (name, node)
