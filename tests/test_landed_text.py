"""Quoted fields, unusual headers, old files and near-valid texts lose no line and shift no column."""

import os
import tempfile

import pytest

from footfall.functions.lines import integer_value
from footfall.functions.timekeys import parse_event_time
from footfall.sources.landed_csv import read_landed_csv
from footfall.streaming.landing_stream import landing_stream

HEADER = "event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session"
# A made-up line whose category holds a comma and doubled quotes.
LINE = '2020-01-01 10:00:00 UTC,view,1,2,"say ""hi"", x",acme,3.5,4,s'


def _folder(files: dict[str, str]) -> str:
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{root}/a/b")
    for name, text in files.items():
        with open(f"{root}/a/b/{name}", "w", encoding="utf-8") as file:
            file.write(text)
    return root


def test_headers_bind_by_name(spark):
    quoted = ",".join(f'"{c}"' for c in HEADER.split(","))
    root = _folder({"plain.csv": f"{HEADER}\n{LINE}\n", "quoted.csv": f"{quoted}\n{LINE}\n", "wider.csv": f"note,{HEADER}\nn,{LINE}\n", "empty.csv": ""})
    rows = read_landed_csv(spark, root).collect()
    assert sorted(r.source_file for r in rows) == ["a/b/plain.csv", "a/b/quoted.csv", "a/b/wider.csv"]
    assert {(r.category_code, r.brand, r.price) for r in rows} == {('say "hi", x', "acme", "3.5")}


def test_a_file_without_a_header_fails(spark):
    with pytest.raises(ValueError):
        read_landed_csv(spark, _folder({"a.csv": f"{HEADER}\n{LINE}\n", "bare.csv": f"{LINE}\n"}))


def test_streams_read_old_files_and_quotes(spark):
    root = _folder({"new.csv": f"{HEADER}\n{LINE}\n", "old.csv": f"{HEADER}\n{LINE}\n"})
    os.utime(f"{root}/a/b/old.csv", (10**9, 10**9))
    os.utime(f"{root}/a/b/new.csv", (10**9 + 10**7, 10**9 + 10**7))
    lines = landing_stream(spark, root, files_per_trigger=2)
    query = lines.writeStream.format("memory").queryName("landed_text").trigger(availableNow=True).start()
    query.awaitTermination()
    rows = spark.table("landed_text").collect()
    assert sorted((r.source_file, r.category_code) for r in rows) == [("a/b/new.csv", 'say "hi", x'), ("a/b/old.csv", 'say "hi", x')]


def test_near_valid_texts_are_null(spark):
    times = ["+12019-12-01 00:00:00 UTC", "2019-12-01 00:00:00 +01:00:30", "2019-12-01 00:00:00 UTC\n", "2019-12-1 00:00:00 UTC"]
    ids = ["12\n", "1.0", ""]
    bad = spark.createDataFrame([(t, i) for t in times for i in ids], "t string, i string")
    assert bad.where(parse_event_time("t").isNotNull() | integer_value("i").isNotNull()).count() == 0
    good = spark.createDataFrame([("2019-12-01 00:00:00 Europe/Paris", "-12")], "t string, i string")
    assert good.where(parse_event_time("t").isNotNull() & (integer_value("i") == -12)).count() == 1
