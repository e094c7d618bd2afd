"""Main text of web pages: page structure, and what a page shares with its neighbour by URL.

A site repeats its menus and notices from page to page. So pages are sorted by host and URL path,
each is compared with the neighbour whose path is nearest, their lines are aligned by longest common
subsequence, and shared lines are deleted. Pages whose lines differ in numbers only, such as a counter of
views, are one page here, so that copies do not delete each other. Marked menus, footers, adverts, forms and comments go in any case, since many
change from page to page. Lines inside an ``article`` or ``main`` element stay even when shared, as
versions of an article share most of it; pages that have no other lines need no neighbour.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html import unescape
from itertools import islice
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.common import small_batches, staged, widened, with_positions

BLOCK_PAGES = 500  # different pages in a row that one task compares

# Elements whose content is never text of the page. That of the first ones is no markup and runs to their closing tag or
# the end of the page. The others hide what stands before their own closing tag, and nothing if there is none.
RAW = set("script style textarea title".split())
HIDDEN = set("template noscript svg iframe object select annotation annotation-xml".split())
# Elements around the main text, and whole names in a class, id or role that say the same. An article inside is main text
# all the same, but not one among comments or adverts.
AROUND = set("nav footer aside form button dialog menu option".split())
AROUND_WORDS = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer menu nav navbar "
    "navigation newsletter notice popup promo related search share sharing sidebar social sponsored subscribe".split()
)
BLOCKS = set(
    "address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 "
    "h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = set("area base br col embed hr img input link meta source track wbr".split())
MAIN = {"article", "main"}
REMARK_WORDS = set("ad ads advert advertisement comment comments sponsored".split())
# A form that holds one of these, or all of the page's text, is wrapped around the page.
PAGE_PARTS = MAIN | {"nav", "header", "footer", "h1"}

_TOKEN = re.compile(
    r"<!--(?:.*?-->|.*)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/][^>]*>"
    r"|(?P<text>[^<]+|<)",
    re.IGNORECASE | re.DOTALL,
)
_LABEL = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)


_RAW_END = {tag: re.compile(rf"</{tag}\b[^>]*>", re.IGNORECASE) for tag in RAW}


def _tokens(html: str) -> list[re.Match]:
    """Tags and texts in order, without hidden elements."""
    tokens: list[re.Match] = []
    hidden: list[tuple[str, int]] = []  # open hidden elements, and how many tokens stand before each
    at = 0
    while token := _TOKEN.match(html, at):
        at = token.end()
        tag = (token["tag"] or "").lower()
        empty = tag and token["rest"].endswith("/")
        drawn = any(name == "svg" for name, _ in hidden)
        if tag in RAW and not token["close"]:
            if not (empty and drawn):
                end = _RAW_END[tag].search(html, at)
                at = end.end() if end else len(html)
        elif tag in HIDDEN and token["close"]:
            for i in range(len(hidden) - 1, -1, -1):
                if hidden[i][0] == tag:
                    del tokens[hidden[i][1] :], hidden[i:]
                    break
        elif tag in HIDDEN:
            if not (empty and tag == "svg"):
                hidden.append((tag, len(tokens)))
        else:
            tokens.append(token)
    return tokens


class Line(NamedTuple):
    text: str
    main: bool


def _around(tag: str, rest: str, in_main: bool) -> int:
    """0 for an element that may hold main text, 1 if only an article inside it is main text, 2 if nothing is."""
    names = set(" ".join("".join(m) for m in _LABEL.findall(rest)).lower().split()) if "=" in rest and tag not in ("body", "html") else set()
    if not REMARK_WORDS.isdisjoint(names):
        return 2
    if tag in MAIN:
        return 0
    return int(tag in AROUND or (tag == "header" and not in_main) or not AROUND_WORDS.isdisjoint(names))


def _page_forms(tokens: list[re.Match]) -> set[int]:
    """Places of the forms that are wrapped around the page."""
    found: set[int] = set()
    start, forms, outside = None, set(), False  # forms do not nest
    for i, token in enumerate(tokens):
        tag = (token["tag"] or "").lower()
        if token["text"]:
            outside |= start is None and not token["text"].isspace()
        elif tag == "form":
            if token["close"]:
                start = None
            elif start is None:
                start = i
                forms.add(i)
        elif tag in PAGE_PARTS and start is not None:
            found.add(start)
    if not outside:
        return forms
    return found if start is None else found | {start}  # one that never ends holds the rest of the page


def page_lines(html: str) -> list[Line]:
    """The page's blocks of text in order, without what its structure marks as not the main text."""
    lines: list[Line] = []
    held: list[str] = []
    open_tags: list[tuple[str, int, bool]] = []  # tag, whether inside something around the text, whether inside the main part
    around, main = 0, False

    def flush() -> None:
        if held:
            text = " ".join(unescape("".join(held)).split())
            if text:
                lines.append(Line(text, main))
            held.clear()

    def close(tag: str, within: set[str] = frozenset()) -> None:
        """Close the last open ``tag`` and all inside it, but not beyond an element of ``within``."""
        nonlocal around, main
        for i in range(len(open_tags) - 1, -1, -1):
            if open_tags[i][0] == tag:
                del open_tags[i:]
                around, main = open_tags[-1][1:] if open_tags else (0, False)
                return
            if open_tags[i][0] in within:
                return

    tokens = _tokens(html)
    page_forms = _page_forms(tokens)
    for i, token in enumerate(tokens):
        if token["text"]:
            if not around:
                held.append(token["text"])
            continue
        tag = (token["tag"] or "").lower()
        if tag == "br":
            held.append(" ")
        elif tag and token["close"]:
            if tag in BLOCKS:
                flush()
            close(tag)
        elif tag:
            if tag in BLOCKS or tag == "option":
                close("option", BLOCKS)
            if tag in BLOCKS:
                flush()
                close("p", BLOCKS - {"p"})  # a block ends an open paragraph
                if tag in ("li", "dd", "dt", "td", "th", "tr"):
                    close(tag, {"ul", "ol", "dl", "table"} | ({"tr"} if tag in ("td", "th") else set()))
            if tag not in VOID and not token["rest"].endswith("/"):
                own = 0 if i in page_forms else _around(tag, token["rest"], main)
                if tag in MAIN and around < 2:
                    around, main = own, True
                else:
                    around = max(around, own)
                open_tags.append((tag, around, main))
    flush()
    return lines


def _common_lengths(a: list[str], b: list[str]) -> np.ndarray:
    """Length of the longest common subsequence of ``a`` with the first 0, 1, 2... lines of ``b``."""
    places: defaultdict[str, int] = defaultdict(int)
    for j, line in enumerate(b):
        places[line] |= 1 << j
    every = (1 << len(b)) - 1
    free = every  # a zero marks where the length grows; one step takes a whole line of the usual table
    for line in a:
        if line in places:
            met = free & places[line]
            free = ((free + met) | (free - met)) & every
    grows = np.frombuffer((every ^ free).to_bytes(len(b) // 8 + 1, "little"), np.uint8)
    return np.concatenate([[0], np.cumsum(np.unpackbits(grows, bitorder="little")[: len(b)], dtype=np.int64)])


def shared_lines(a: list[str], b: list[str]) -> set[int]:
    """Places in ``a`` of a longest common subsequence with ``b``."""
    found: set[int] = set()
    parts = [(0, len(a), 0, len(b))]
    while parts:
        start, end, begin, stop = parts.pop()
        while start < end and begin < stop and a[start] == b[begin]:
            found.add(start)
            start, begin = start + 1, begin + 1
        while start < end and begin < stop and a[end - 1] == b[stop - 1]:
            found.add(end - 1)
            end, stop = end - 1, stop - 1
        if start == end or begin == stop:
            continue
        if end - start == 1:
            if a[start] in b[begin:stop]:
                found.add(start)
            continue
        # Halve ``a``, and cut ``b`` where both halves have most in common with their parts.
        middle = (start + end) // 2
        before = _common_lengths(a[start:middle], b[begin:stop])
        after = _common_lengths(a[middle:end][::-1], b[begin:stop][::-1])[::-1]
        cut = begin + int(np.argmax(before + after))
        parts += [(start, middle, begin, cut), (middle, end, cut, stop)]
    return found


def kept_lines(lines: list[Line], neighbour: list[Line]) -> list[int]:
    """Places of the lines that stay: those of the main part, and those that the neighbour does not share."""
    shared = shared_lines([line.text for line in lines], [line.text for line in neighbour])
    return [i for i, line in enumerate(lines) if line.main or i not in shared]


_LINES = "array<struct<text: string, main: boolean>>"
_LINES_TYPE = pa.list_(pa.struct([("text", pa.string()), ("main", pa.bool_())]))


def _parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each page that needs no neighbour, or the lines of one that does."""
    for batch in (part for whole in batches for part in small_batches(whole, 1)):
        texts, waiting = [], []
        for host, html in zip(batch.column(0).field("host").to_pylist(), batch.column(1).to_pylist()):
            lines = page_lines(html or "")
            alone = not host or all(line.main for line in lines)
            texts.append("\n\n".join(line.text for line in lines) if alone else None)
            waiting.append(None if alone else [line._asdict() for line in lines])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(waiting, _LINES_TYPE)], names=["page", "text", "lines"])


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places of the lines that stay, for pages in order; each block of pages comes with the page before it and the one after it."""

    def kept(pages: Iterator[dict]) -> Iterator[tuple[str, str, list[int]]]:
        before, page = None, next(pages, None)
        while page:
            after = next(pages, None)
            if page["position"] // BLOCK_PAGES == page["block"]:
                near = [p for p in (before, after) if p and p["block"] == page["block"] and p["host"] == page["host"]]
                nearest = max(near, key=lambda p: len(commonprefix([p["path"], page["path"]])), default={"lines": []})
                lines, others = ([Line(**line) for line in p["lines"]] for p in (page, nearest))
                yield page["host"], page["digest"], kept_lines(lines, others)
            before, page = page, after

    found = kept(page for batch in batches for part in range(0, batch.num_rows, 100) for page in batch.slice(part, 100).to_pylist())
    while rows := list(islice(found, 1000)):
        hosts, digests, places = zip(*rows)
        yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(digests, pa.string()), pa.array(places, pa.list_(pa.int32()))], names=["host", "digest", "kept"])


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and main text of every row of ``pages`` (page_id, url, html).

    Character references are decoded, white space inside a block becomes one space, and blocks are
    joined by an empty line. A page without text, or with a null html, gets an empty string, and so does one
    that only repeats lines of its neighbour. Pages with a null or strange url have no neighbour. Repeated
    rows each get a row, pages of any length are read whole, and no pages give no rows. The result does not
    depend on how the pages are dealt out: a site of any size spreads over tasks, and the pages at the edges
    of a task's share meet their real neighbours.
    """
    url = F.coalesce("url", F.lit(""))
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1)).alias("host")
    path = F.regexp_extract(url, r"^[^:]+://[^/?#]+([^?#]*)", 1).alias("path")
    rows = pages.select(F.struct("page_id", "url", host, path).alias("page"), "html")
    parsed = staged(rows.mapInArrow(_parse, widened(rows.drop("html").schema, f"text string, lines {_LINES}")).select("page.*", "text", "lines"), "page-lines")
    done = parsed.where("lines is null").select("page_id", "url", "text")
    waiting = parsed.where("lines is not null").drop("text").withColumn("digest", F.sha2(F.regexp_replace(F.to_json("lines"), "[0-9]+", "").cast("binary"), 256))
    if waiting.isEmpty():
        return done

    different = waiting.groupBy("host", "digest").agg(F.min("path").alias("path"), F.min("lines").alias("lines"))
    placed = with_positions(different, [F.col("host"), F.col("path"), F.col("digest")])
    blocks = [F.floor((F.col("position") + i) / BLOCK_PAGES) for i in (-1, 0, 1)]
    dealt = placed.withColumn("block", F.explode(F.array_distinct(F.array(*blocks)))).repartition("block").sortWithinPartitions("block", "position")
    places = dealt.mapInArrow(_compare, "host string, digest string, kept array<int>")
    text = F.array_join(F.transform("kept", lambda i: F.col("lines")[i]["text"]), "\n\n").alias("text")
    return done.unionByName(waiting.join(places, ["host", "digest"]).select("page_id", "url", text))
