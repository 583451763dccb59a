"""Main text of web pages by nearest-URL page differencing.

Pages are sorted by host and URL path, so that a page stands beside the one
most likely made from the same template. The lines of both are aligned by
their longest common subsequence, and what they share is taken for template
and deleted. Copies of a page, such as one path with several query strings,
share its main text too and are passed over for the nearest page that differs;
where there is none, nothing is deleted.

Neighbours may also share passages that belong to their articles. Lines inside
an ``article`` or ``main`` element are therefore kept whether shared or not,
and where a page has such an element, nothing outside it is main text.
Elements that never hold main text (menus, forms, adverts, comments) are left
out everywhere.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain, islice
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.tables import read_table

#: Comments, declarations and elements whose content is not text of the page.
_UNSEEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|title|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>", re.S | re.I
)
_TAG = re.compile(r"""<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:"[^"]*"|'[^']*'|[^'">])*)(?:>|\Z)""")
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements that start a line of their own.
_BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary table tbody td tfoot th thead tr ul".split()
)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_ASIDE = frozenset("nav footer aside form button select menu dialog head".split())
#: Words in a class, id or role that mark what is not main text.
_ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising adsense sponsored promo banner sidebar complementary navigation nav navbar menu breadcrumb "
    "breadcrumbs comment comments respond disqus cookie cookies consent notice alert popup modal overlay newsletter subscribe signup share sharing social "
    "related recommended footer contentinfo search login pagination pager".split()
)


#: A page of which a neighbour would leave less than this share is taken for a copy or a part of it.
LEAST_OWN = 0.05


class Line(NamedTuple):
    text: str
    in_article: bool
    aside: bool


def page_lines(page: str | None) -> list[Line]:
    """The page's blocks of text in order, white space in each reduced to single blanks."""
    page = _UNSEEN.sub("", page or "")
    out: list[Line] = []
    parts: list[str] = []
    opened: list[tuple[str, bool, bool]] = []
    counts: Counter[str] = Counter()
    in_article = aside = False
    at = 0

    def end_line() -> None:
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                out.append(Line(text, in_article, aside))
            parts.clear()

    for tag in _TAG.finditer(page):
        if tag.start() > at:
            parts.append(page[at : tag.start()])
        at = tag.end()
        closing, name, rest = tag[1], tag[2].lower(), tag[3]
        if name in _BLOCKS:
            end_line()
        elif name == "br":
            parts.append(" ")
        if name in _VOID:
            continue
        if not closing:
            opened.append((name, in_article, aside))
            counts[name] += 1
            if name in ("article", "main"):
                in_article, aside = True, aside and in_article
            elif name in _ASIDE or (name == "header" and not in_article):
                aside = True
            if rest and not aside and name not in ("html", "body", "article", "main"):
                names = " ".join(chain.from_iterable(_NAMED.findall(rest))).lower()
                aside = bool(names) and not _ASIDE_NAMES.isdisjoint(re.split(r"[^a-z]+", names))
        elif counts[name]:
            while True:
                last, in_article, aside = opened.pop()
                counts[last] -= 1
                if last == name:
                    break
    parts.append(page[at:])
    end_line()
    return out


def shared_lines(a: list[str], b: list[str]) -> set[int]:
    """Positions in ``a`` of a longest common subsequence of both lists."""
    places = defaultdict(list)
    for j, line in enumerate(b):
        places[line].append(j)
    ends: list[int] = []
    links: list[tuple] = []
    for i, line in enumerate(a):
        for j in reversed(places.get(line, ())):
            k = bisect_left(ends, j)
            link = (i, links[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                links.append(link)
            else:
                ends[k], links[k] = j, link
    found, link = set(), links[-1] if links else None
    while link:
        found.add(link[0])
        link = link[1]
    return found


def main_text(lines: list[Line], neighbour: list[Line]) -> str:
    """The lines left when those shared with the neighbour, and all that is not main text, are deleted."""
    marked = any(line.in_article for line in lines)
    open_lines = [i for i, line in enumerate(lines) if not line.in_article]
    shared = shared_lines([lines[i].text for i in open_lines], [line.text for line in neighbour if not line.in_article])
    deleted = {open_lines[i] for i in shared}
    return "\n".join(
        line.text for i, line in enumerate(lines) if i not in deleted and not line.aside and line.in_article >= marked
    )


class _Page(NamedTuple):
    page_id: object
    url: str | None
    host: str
    path: str
    lines: list[Line]


def _nearness(a: _Page | None, b: _Page) -> int:
    """How much of their paths two pages of one host share; below 0 without a common host."""
    if a is None or not b.host or a.host != b.host:
        return -1
    return next((i for i, (x, y) in enumerate(zip(a.path, b.path)) if x != y), min(len(a.path), len(b.path)))


def _leaves_enough(text: str, whole: str) -> bool:
    return len(text) >= LEAST_OWN * len(whole)


def _copies(a: _Page, b: _Page) -> bool:
    """Whether two pages of one host without an article have hardly a line of their own."""
    if a.host != b.host or any(line.in_article for line in chain(a.lines, b.lines)):
        return False
    return a.lines == b.lines or not any(_leaves_enough(main_text(x, y), main_text(x, [])) for x, y in ((a.lines, b.lines), (b.lines, a.lines)))


def _differenced(page: _Page, others: tuple[_Page | None, ...]) -> str:
    """The page's text without what it shares with the nearest of the others that leaves enough of it."""
    whole = main_text(page.lines, [])
    if any(line.in_article for line in page.lines):
        return whole
    for other in sorted(others, key=lambda p: -_nearness(p, page)):
        if _nearness(other, page) >= 0:
            text = main_text(page.lines, other.lines)
            if _leaves_enough(text, whole):
                return text
    return whole


def _main_texts(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    """Main texts of pages in URL order; holds a run of copies, whose common lines are kept once, and a page on either side."""
    before: _Page | None = None
    copies: list[_Page] = []

    def finish(after: _Page | None) -> Iterator[tuple]:
        for page in copies:
            text = _differenced(page, (before, after))
            yield page.page_id, page.url, text, len(text)

    for batch in batches:
        for row in batch.itertuples(index=False):
            page = _Page(row.page_id, row.url, row.host, row.path, page_lines(row.html))
            if copies and _copies(copies[0], page):
                known = {line: line for line in copies[0].lines}
                same = page.lines == copies[0].lines
                copies.append(page._replace(lines=copies[0].lines if same else [known.get(line, line) for line in page.lines]))
                continue
            yield from finish(page)
            before, copies = copies[-1] if copies else None, [page]
    yield from finish(None)


def _difference(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    texts = _main_texts(batches)
    while part := list(islice(texts, 1000)):
        yield pd.DataFrame(part, columns=["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page.

    The pages are dealt out by ranges of host and path, so a large host spreads
    over many tasks; at a range's edge a page has one neighbour instead of two.
    """
    address = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)([^?#]*)"
    url = F.coalesce("url", F.lit(""))
    by_address = pages.select(
        "page_id", "url", "html", F.lower(F.regexp_extract(url, address, 1)).alias("host"), F.regexp_extract(url, address, 2).alias("path")
    )
    order = ("host", "path", "page_id")
    kind = pages.schema["page_id"].dataType.simpleString()
    return by_address.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(_difference, f"page_id {kind}, url string, text string, n_chars long")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page: ``page_id, url, text, n_chars``.

    A null, empty or wordless page has an empty text. A page without a usable
    URL has no neighbour and is judged by its markup alone. Repeated rows each
    give their row. Extra columns are ignored.
    """
    return extract_main_text(read_table(spark, folder, "pages"))
