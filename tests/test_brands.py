"""Hourly users by brand, on rows worked out by hand."""

import datetime as dt
import tempfile

from footfall.plans import warehouse


def test_brands_differing_in_case_or_white_space_count_as_one(spark):
    # Made-up lines: user 1 repeats a brand in other forms; the last line is invalid.
    rows = [("10:00:00 UTC", "Dvořák", "1"), ("10:59:59 UTC", " dvoŘÁk\u00a0", "1"), ("10:30:00 UTC", "dvořák", "2"), ("11:00:00 UTC", "  ", "1"),
            ("12:00:00 +01:00", None, "3"), ("12:00:00", "dvořák", "4")]
    lines = [(f"2020-01-01 {time}", "view", "1", "2", None, brand, "1.0", user, "s", "a.csv") for time, brand, user in rows]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    columns = "event_time string, event_type string, product_id string, category_id string, category_code string, brand string, price string, user_id string, user_session string, source_file string"
    spark.createDataFrame(lines, columns).write.parquet(f"{folder}/event_csv.parquet")
    found = {tuple(r) for r in warehouse.hourly_user_count_by_brand(spark, folder).collect()}
    day = dt.date(2020, 1, 1)
    assert found == {(day, 10, "dvořák", 2), (day, 11, "", 1), (day, 11, None, 1)}
