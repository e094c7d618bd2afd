"""Streams over a small landing folder: restart from the checkpoint, and the watermark rule.

The CSV lines below are made up for the test.
"""

import datetime as dt
import os
import tempfile
from footfall.sources.event_table import EventTable
from footfall.streaming import landing_stream as ls

HEADER = "event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session\n"


def _land(root, name, lines, landed):
    path = os.path.join(root, "landing", name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(HEADER + "".join(line + "\n" for line in lines))
    stamp = landed.replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(path, (stamp, stamp))
    return f"landing/{name}"


def _listing(spark, entries):
    rows = [(n, t.replace(tzinfo=dt.timezone.utc), t.date()) for n, t in entries]
    return spark.createDataFrame(rows, "file_name string, landed_at timestamp, covers_date date")


def line(ts, user, kind="view", product=1):
    return f"{ts} UTC,{kind},{product},7,home.lamp,acme,1.50,{user},s{user}"


def test_ingest_stream_resumes_after_restart(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t1, t2 = dt.datetime(2020, 1, 2, 1), dt.datetime(2020, 1, 3, 1)
    a = _land(root, "d1/a.csv", [line("2020-01-01 10:00:00", 1), line("2020-01-01 10:00:00", 2)], t1)
    table = EventTable(spark, os.path.join(work, "table"))
    ls.ingest_stream(spark, ls.landing_stream(spark, root), table, os.path.join(work, "ckpt"))
    assert table.read().count() == 2
    b = _land(root, "d2/b.csv", [line("2020-01-01 10:00:00", 1, "cart"), line("2020-01-02 09:00:00", 3)], t2)
    ls.ingest_stream(spark, ls.landing_stream(spark, root), table, os.path.join(work, "ckpt"))
    rows = {(r.user_id, r.event_type) for r in table.read().collect()}
    assert rows == {(1, "cart"), (2, "view"), (3, "view")}
    ls.ingest_stream(spark, ls.landing_stream(spark, root), table, os.path.join(work, "ckpt"))
    assert table.read().count() == 3


def test_session_stream_with_watermark_emits_closed_sessions(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _land(root, "d1/a.csv", [line("2020-01-01 10:00:00", 1), line("2020-01-01 10:20:00", 1)], dt.datetime(2020, 1, 2))
    # After the second file the watermark is 2020-01-02 12:00, past the first session's end;
    # the third file's 09:00 line of 1 January is older than that watermark and is dropped.
    _land(root, "d2/b.csv", [line("2020-01-03 12:00:00", 2)], dt.datetime(2020, 1, 4))
    _land(
        root,
        "d3/c.csv",
        [line("2020-01-05 12:00:00", 3), line("2020-01-01 09:00:00", 1)],
        dt.datetime(2020, 1, 6),
    )
    out = os.path.join(work, "sessions")
    ls.session_stream(spark, ls.landing_stream(spark, root), out, os.path.join(work, "s"), watermark="1 day")
    rows = [(r.user_id, r.session_start, r.session_end, r.events) for r in ls.read_sessions(spark, out).collect()]
    assert (1, dt.datetime(2020, 1, 1, 10), dt.datetime(2020, 1, 1, 10, 50), 2) in rows
    assert all(r[0] != 1 or r[1] != dt.datetime(2020, 1, 1, 9) for r in rows)


def test_open_sessions_are_kept_on_disk(spark):
    """Without a watermark no session ever closes, so memory must not have to hold them all."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _land(root, "d1/a.csv", [line("2020-01-01 10:00:00", 1), line("2020-01-01 10:20:00", 1)], dt.datetime(2020, 1, 2))
    _land(root, "d2/b.csv", [line("2020-01-01 10:40:00", 1), line("2020-01-01 11:10:00", 1)], dt.datetime(2020, 1, 3))
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    ls.session_stream(spark, ls.landing_stream(spark, root), f"{work}/sessions", work)
    rows = [(r.session_start.hour, r.session_end, r.events) for r in ls.read_sessions(spark, f"{work}/sessions").orderBy("session_start").collect()]
    assert rows == [(10, dt.datetime(2020, 1, 1, 11, 10), 3), (11, dt.datetime(2020, 1, 1, 11, 40), 1)]
    with open(f"{work}/checkpoint/offsets/0", encoding="utf-8") as log:
        assert "RocksDBStateStoreProvider" in log.read()
    assert spark.conf.get(setting) == before
