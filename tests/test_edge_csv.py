"""Hand-written landing files through the CSV reader, the loads and the counts.

The two batches below are made up for the test: same-key lines, an hour and a
midnight boundary, a zoned time, December and January sharing a partition,
invalid keys, and a second file whose columns come in another order.
"""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from footfall.operators.activity import daily_user_count, hourly_user_count, monthly_user_count_map
from footfall.sources.landed_csv import read_landed_csv

BATCH1 = """event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session
2019-10-05 10:00:00 UTC,view,101,9007199254740993,home.lamp,acme,10.50,1,s1
2019-10-05 10:00:00 UTC,cart,101,9007199254740993,home.lamp,acme,10.50,1,s1
2019-10-05 10:59:59 UTC,view,102,7,,,3.00,1,s1
2019-10-05 10:00:00 UTC,view,101,9007199254740993,home.lamp,acme,10.50,2,s2
2019-10-05 11:00:00 UTC,purchase,101,9007199254740993,home.lamp,acme,10.50,1,s1
2019-10-05 23:59:59 UTC,view,103,7,"toys,kites",zed,5.25,3,s3
2019-10-06 00:00:00 UTC,view,103,7,"toys,kites",zed,5.25,3,s3
2019-10-05 17:30:00 PDT,view,104,8,home.rug,,20.00,4,s4
2019-01-01 08:00:00 UTC,view,104,8,home.rug,,20.00,5,s5
2019-12-29 08:00:00 UTC,view,104,8,home.rug,,20.00,5,s6
not a time,view,104,8,home.rug,,20.00,6,s7
2019-10-06 01:00:00 UTC,view,104,8,home.rug,,20.00,,s8
"""

BATCH2 = """user_id,event_time,event_type,product_id,category_id,category_code,brand,price,user_session
3,2019-10-06 00:00:00 UTC,cart,103,7,"toys,kites",,4.75,s3
1,2019-10-06 09:15:00 UTC,view,101,9007199254740993,home.lamp,acme,10.50,s9
"""


@pytest.fixture()
def landing():
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, text in [("landing/b1/batch1.csv", BATCH1), ("landing/b2/batch2.csv", BATCH2)]:
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as f:
            f.write(text)
    return root


def _listing(spark, names):
    rows = [(n, dt.datetime(2019, 10, 7, i, tzinfo=dt.timezone.utc), dt.date(2019, 10, 6)) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "file_name string, landed_at timestamp, covers_date date")


def _counts(df):
    return {(r.event_date.isoformat(), r.hour): r.user_count for r in df.collect()}


def test_reader_binds_by_name(spark, landing):
    raw = read_landed_csv(spark, landing)
    rows = raw.where(F.col("source_file") == "landing/b2/batch2.csv").orderBy("user_id").collect()
    assert rows[0].user_id == "1" and rows[0].event_time == "2019-10-06 09:15:00 UTC"
    assert rows[1].category_code == "toys,kites" and rows[1].brand is None
    assert raw.count() == 14


def test_file_without_header_is_refused(spark, scratch):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(os.path.join(root, "landing"))
    with open(os.path.join(root, "landing", "bare.csv"), "w") as f:
        f.write("2019-10-05 10:00:00 UTC,view,101,7,a,b,1.0,1,s1\n")
    with pytest.raises(ValueError):
        read_landed_csv(spark, root, files=["landing/bare.csv"])
