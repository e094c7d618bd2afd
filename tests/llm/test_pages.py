"""Main text of pages with odd markup. All pages are made up for the tests."""

import pytest

from footfall.llm.page_text import extract_text, page_lines


def _texts(html):
    return [line.text for line in page_lines(html)]


@pytest.mark.parametrize("tag", ['<svg class="x"/>', '<object data="x">', "<select><option>a<option>b", "<svg><style/></svg>", "<iframe src=x>"])
def test_hidden_elements_without_closing_tag_hide_nothing_else(tag):
    assert _texts(f"<article><p>One</p>{tag}<p>Two</p></article><p>Three</p>") == ["One", "Two", "Three"]
    name = tag[1:].split()[0].split(">")[0].strip("/")
    assert _texts(f"<p>One</p>{tag}<p>Two</p><{name}>gone</{name}><p>Three</p>") == ["One", "Two", "Three"]


def test_hidden_elements_hide_their_content():
    assert _texts("<p>One<svg><text>a</text><svg>b</svg>c</svg></p><script>if (a<b) '<p>x</p>'</script><p>Two</p><style>p {}<p>x</p>") == ["One", "Two"]


def test_articles_inside_marked_wrappers_are_main_text():
    article = "<article><p>One</p><p>Two</p></article>"
    for wrapper in ('div class="content has-sidebar"', 'div class="wide sidebar"', 'div id="menu"', "form", "aside"):
        tag = wrapper.split()[0]
        assert _texts(f"<nav>Menu</nav><{wrapper}>{article}</{tag}>") == ["One", "Two"], wrapper
    assert _texts(f'{article}<div class="comments"><article>No</article></div><article class="comment">No</article>') == ["One", "Two"]


def test_forms_around_the_page_hide_nothing():
    assert _texts('<form id="all"><div>A long text of the page</div><button>Go</button></form>') == ["A long text of the page"]
    assert _texts('<div class="has-sidebar">A long text of the page</div><form>Search</form>') == ["A long text of the page"]


def test_shared_lines_go_beside_copies_and_short_texts(spark):
    menu = "".join(f"<li>Entry {'abcdefghijklmnopqrstuvwxyz'[i]}</li>" for i in range(20))
    texts = ["Apples are red.", "Apples are red.", "Apples are red.", "We sell boats here.", "Nobody was at home."]
    pages = [(i, f"http://a.example/{i}", f"<ul>{menu}</ul><div>{text}</div>") for i, text in enumerate(texts)]
    pages += [(10 + i, f"http://b.example/{i}", f"<div>A whole article.</div><div>{i} views</div>") for i in range(2)]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(pages, "page_id bigint, url string, html string").coalesce(1)).collect()}
    assert [found[i] for i in range(5)] == texts
    assert [found[10 + i] for i in range(2)] == [f"A whole article.\n\n{i} views" for i in range(2)]
