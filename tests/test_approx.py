"""Approximate counts and quantiles against exact brute-force values of the same tables."""

import math
import os

import pytest

from footfall.plans import warehouse


def _sf(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def _by_key(df, value, *keys):
    return {tuple(r[k] for k in keys): r[value] for r in df.collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_daily_and_weekly(spark, scale):
    folder = _sf(scale)
    for approx, exact, keys in [
        (warehouse.approx_daily_user_count, warehouse.daily_user_count, ["event_date"]),
        (warehouse.approx_weekly_user_count, warehouse.weekly_user_count, ["year", "week"]),
        (warehouse.approx_rolling_30day_user_count, warehouse.rolling_30day_user_count, ["event_date"]),
    ]:
        got = _by_key(approx(spark, folder), "user_count", *keys)
        want = _by_key(exact(spark, folder), "user_count", *keys)
        assert got.keys() == want.keys()
        for k, v in want.items():
            assert got[k] >= 0 and abs(got[k] - v) <= 0.10 * v, (k, got[k], v)


def test_approx_hourly(spark):
    folder = _sf("sf0.01")
    got = _by_key(warehouse.approx_hourly_user_count(spark, folder), "user_count", "event_date", "hour")
    want = _by_key(warehouse.hourly_user_count(spark, folder), "user_count", "event_date", "hour")
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert abs(got[k] - v) <= max(0.10 * v, 2), (k, got[k], v)


def test_percentiles_rank_within_one_percent(spark):
    folder = _sf("sf0.01")
    events = warehouse.stored_events(spark, folder).where("user_id IS NOT NULL")
    per_user = {}
    for r in events.selectExpr("to_date(event_time) AS d", "user_id").groupBy("d", "user_id").count().collect():
        per_user.setdefault(r.d, []).append(r["count"])
    for r in warehouse.approx_events_per_user_percentiles(spark, folder).collect():
        counts = sorted(per_user[r.event_date])
        n = len(counts)
        assert r.users == n
        for q, value in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert value in counts
            target = math.ceil(q * n)
            slack = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, c in enumerate(counts) if c == value]
            assert any(abs(rank - target) <= slack for rank in ranks), (r.event_date, q, value)
