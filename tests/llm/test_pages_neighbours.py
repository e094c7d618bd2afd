"""Pages compared with their neighbours, and the alignment of lines against the plain table."""

import random
import time

import pytest

from footfall.llm import page_text

PAGES = "page_id bigint, url string, html string, text string, host string, lines string, block int"


def _extracted(spark, rows, parts=3):
    full = [(*row, "a", "b", "c", 1) for row in rows]
    found = page_text.extract_text(spark.createDataFrame(full, PAGES).repartition(parts)).collect()
    assert len(found) == len(rows)
    return {r.page_id: r.text for r in found}


def _plain_length(a, b):
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
    return table[-1][-1]


def test_aligned_lines_are_a_longest_common_subsequence():
    rng = random.Random(4)
    for _ in range(300):
        a, b = (rng.choices("abcde"[: rng.randrange(1, 6)], k=rng.randrange(0, 14)) for _ in range(2))
        shared = [a[i] for i in sorted(page_text.shared_lines(a, b))]
        rest = iter(b)
        assert all(line in rest for line in shared) and len(shared) == _plain_length(a, b)


def test_repeated_lines_align_quickly():
    start = time.process_time()
    assert len(page_text.shared_lines(["a", "b"] * 10_000, ["b", "a"] * 10_000)) == 19_999
    assert time.process_time() - start < 30


MENU = "<div>Home</div><div>Our shops</div>{}<div>Call us today</div>"


@pytest.mark.parametrize("parts", [1, 7])
def test_results_do_not_depend_on_how_pages_are_dealt(spark, monkeypatch, parts):
    rows = [(i, f"http://shop.org/chair/{i:03}", MENU.format(f"<p>{colour} wooden chair with four legs</p>")) for i, colour in enumerate(["Red", "Blue", "Green"] * 2)]
    rows += [(10, "http://one.org/", MENU.format("<p>Alone</p>")), (11, None, MENU.format("")), (12, "http://two.org/a", None), (13, "http://two.org/b", "")]
    monkeypatch.setattr(page_text, "BLOCK_PAGES", 500)
    found = _extracted(spark, rows, parts)
    assert [found[i] for i in range(6)] == [f"{c} wooden chair with four legs" for c in ["Red", "Blue", "Green"] * 2]  # copies keep their text
    assert found[10] == "Home\n\nOur shops\n\nAlone\n\nCall us today" and (found[12], found[13]) == ("", "")


def test_pages_at_the_edge_of_a_block_have_neighbours(spark):
    names = ["".join("abcdefghij"[int(digit)] for digit in f"{i:04}") for i in range(1100)]
    rows = [(i, f"http://shop.org/{i:04}", MENU.format(f"<p>{name}</p>")) for i, name in enumerate(names)]
    assert _extracted(spark, rows, 5) == dict(enumerate(names))


def test_pages_that_differ_in_numbers_are_no_neighbours(spark):
    rows = [(i, f"http://a.org/{i}", f"<div>A whole text.</div><div>{i} views</div>") for i in range(3)]
    assert _extracted(spark, rows) == {i: f"A whole text.\n\n{i} views" for i in range(3)}


def test_forms_of_any_size_go_and_formulas_stay():
    form = "<form><p>" + "Tell us what you think about this. " * 20 + "</p></form>"
    html = f"<body><article><p>Let <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> be.</p></article>{form}</body>"
    assert [line.text for line in page_text.page_lines(html)] == ["Let x=2 be."]


def test_no_pages_and_long_pages(spark):
    assert page_text.extract_text(spark.createDataFrame([], PAGES)).count() == 0
    long = "<article>" + "<p>word word</p>" * 50_000 + "</article>"
    assert _extracted(spark, [(1, "http://a.org/", long), (1, "http://a.org/", long)])[1].count("\n\n") == 49_999
