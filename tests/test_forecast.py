"""Forecast of daily users: exact on a series the model can represent, sane on the stored table."""

import datetime as dt
import os

from footfall.operators.forecast import forecast_daily_users
from footfall.plans import warehouse


def test_recovers_trend_and_weekday_pattern(spark):
    start = dt.date(2024, 1, 1)
    weekday_effect = [5, -3, 0, 2, -4, 1, -1]
    rows = []
    for i in range(56):
        d = start + dt.timedelta(days=i)
        rows.append((d, 100 + 2 * i + weekday_effect[d.weekday()]))
    daily = spark.createDataFrame(rows, "event_date date, user_count long")
    out = {r.event_date: r.user_count for r in forecast_daily_users(daily, horizon=7).collect()}
    assert len(out) == 7
    for i in range(56, 63):
        d = start + dt.timedelta(days=i)
        assert out[d] == 100 + 2 * i + weekday_effect[d.weekday()]


def test_held_out_week_errs_little_more_than_last_value(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    daily = warehouse.daily_user_count(spark, folder)
    last = daily.agg({"event_date": "max"}).first()[0]
    cutoff = last - dt.timedelta(days=7)
    history = daily.where(daily.event_date <= cutoff)
    actual = {r.event_date: r.user_count for r in daily.where(daily.event_date > cutoff).collect()}
    predicted = {r.event_date: r.user_count for r in forecast_daily_users(history, horizon=7).collect()}
    naive = {r.event_date: r.user_count for r in history.collect()}[cutoff]
    model_error = sum(abs(predicted[d] - v) for d, v in actual.items())
    naive_error = sum(abs(naive - v) for v in actual.values())
    assert set(predicted) >= set(actual)
    assert model_error <= 1.5 * naive_error + len(actual)


def test_packaged_forecast_shape(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    out = warehouse.daily_user_count_forecast(spark, folder)
    rows = out.collect()
    assert out.columns == ["event_date", "user_count", "lower", "upper", "trend"]
    assert len(rows) == 7 and all(r.lower <= r.user_count <= r.upper for r in rows)
