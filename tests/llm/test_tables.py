"""Mixing, vector search, page text and archives."""

import random
import tempfile
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from footfall.llm import mixing, page_text, vector_search, warc_bundles
from footfall.llm.common import read_table


def test_mix_reaches_its_targets(documents):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randrange(0, 30), None, rng.choice(["a", "a", "a", "b", "c", "d", None])) for i in range(3000)]
    report = mixing.mix_report(documents(rows)).collect()
    sources = defaultdict(list)
    for r in report:
        sources[r.source].append(r)
        assert r.taken in (0, r.size, 2 * r.size)
    total = sum(r.size for r in report)
    assert sum(own[0].target for own in sources.values()) == pytest.approx(1.5 * total)
    weights = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2]))
    level = max(own[0].target / weights[s] for s, own in sources.items())
    for source, own in sources.items():
        assert own[0].source_size == sum(r.size for r in own)
        assert own[0].target == pytest.approx(min(2 * own[0].source_size, level * weights[source]), rel=1e-6) or own[0].target == 2 * own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 30
    assert sorted(report, key=str) == sorted(mixing.mix_report(documents(rows)).collect(), key=str)
    mixed = mixing.mix(documents(rows))
    assert mixed.columns == documents(rows).columns and mixed.count() == sum(r.copies for r in report)


def test_mix_of_empty_texts_and_tables(documents):
    assert [r.taken for r in mixing.mix_report(documents([(1, None), (2, " ")])).collect()] == [0, 0]
    assert mixing.mix(documents([(1, "a")]).where("doc_id is null")).count() == 0


def test_vector_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 200)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 4)
    rng = np.random.default_rng(3)
    points = np.round(rng.normal(size=(900, 6)), 1).tolist()  # rounded, so that scores tie
    rows = [(i, p) for i, p in enumerate(points)] + [(7, points[7]), (None, points[0]), (1001, None), (1002, [1.0, None] * 3), (1003, [float("nan")] * 6), (1004, []), (1100, [float("inf")] * 6)]
    found = vector_search.top_k(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")).collect()
    whole = [(i, np.floor(np.float32(p).astype(float) * 1024).astype(int)) for i, p in rows[:901]]
    for query in range(0, 900, 100):
        scores = sorted((-int(whole[query][1] @ p), i) for i, p in whole if i != query)[:10]
        assert sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query) == [(n, i, -s) for n, (s, i) in enumerate(scores, 1)]
    assert len(found) == 90


PAGE = "<html><head><title>t</title><script>'</p>'</script></head><body><nav>Menu</nav><div class='ad'>Buy</div>{}<footer>&copy;</footer>"


def test_structure_decides_inside_articles():
    html = PAGE.format("<article><h1>A &amp; B</h1><p><b>one<br>two<p>three\n  four</p><!-- <p>x</p> --></article><p>Sign up")
    assert [line.text for line in page_text.page_lines(html)] == ["A & B", "one two", "three four", "Sign up"]


def test_lines_shared_with_the_nearest_page_go(spark):
    def page(body):
        return PAGE.format(f"<p>Our shop</p><p>{body}</p><p>{body} more</p><p>Call us</p>")

    rows = [(1, "http://a.org/x/1", page("first")), (2, "http://a.org/x/2", page("second")), (3, "http://b.org/x/2", page("third")), (4, None, None), (5, "odd", "")]
    found = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string").coalesce(1)).collect()}
    assert found[1] == "first\n\nfirst more" and found[2] == "second\n\nsecond more"
    assert found[3].startswith("Our shop") and found[4] == found[5] == ""


def test_archives_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc_bundles, "FRAME_BYTES", 500)
    html = [None, "", "same", "same", "é\r\n\r\nWARC/1.1", "x" * 5000]
    rows = [(i, f"http://a.org/\n{i}", h) for i, h in enumerate(html)] + [(None, None, "same")]
    index = warc_bundles.write_bundles(spark.createDataFrame(rows, "page_id bigint, url string, html string"), str(tmp_path))
    found = {r.page_id: r for r in warc_bundles.read_bundles(index).collect()}
    assert {i: found[i].payload_bytes for i in range(6)} == {i: len((h or "").encode()) for i, h in enumerate(html)}
    assert (found[2].record_type, found[2].refers_to, found[3].record_type) == ("revisit", 3, "response")
    assert (found[0].refers_to, found[None].refers_to) == (1, 3)
    for row in index.where("page_id >= 3").collect():  # each record through the seek table alone
        assert warc_bundles.BundleReader(row.bundle).record(row.frame, row.record_offset)[2].decode() == html[row.page_id]


def test_long_texts_reach_python_a_few_at_a_time(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.range(40).selectExpr("id as doc_id", "repeat('word ', 200000) as text").coalesce(1).write.parquet(f"{folder}/documents.parquet")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], names=["n", "size"])

    found = read_table(spark, folder, "documents").mapInArrow(sizes, "n bigint, size bigint").collect()
    assert sum(r.n for r in found) == 40 and max(r.size for r in found) < 10 << 20
