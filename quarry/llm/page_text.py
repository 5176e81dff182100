"""Main text of web pages by the distribution of text over their lines.

Markup is stripped into lines, one per block element. The text lengths of a few successive
lines are summed at every line: they dive to zero between blocks of text, and the blocks where
they surge are the article. Link text, which fills lists of links, counts as empty.

What a page says of its parts adds weight. Text inside ``<article>`` or ``<main>`` counts double,
links included, and every such element is judged by itself, so that teasers must surge as well.
Parts named like menus, notices or adverts are left out, unless they hold most of the text around.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is never part of an article. So are forms, unless they enclose it.
ASIDES = set(
    "aside audio button canvas datalist dialog footer head iframe map menu nav noscript object script select "
    "style svg template textarea title video".split()
)
ARTICLES = {"article", "main"}
# Words in a class, id or role that mark such content in any other element.
ASIDE_NAMES = set(
    "ad ads adsbygoogle advert adverts advertisement advertising alert aside banner breadcrumb breadcrumbs "
    "complementary consent contentinfo cookie cookies copyright dialog footer gdpr menu "
    "modal nav navbar navigation newsletter notice notification pager pagination popup promo promoted recommended "
    "related search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar "
    "topbar widget".split()
)
COMMENT_NAMES = set("comment comments discussion disqus replies respond".split())
HEADERS = {"header", "masthead"}  # of the site, unless inside an article ...
TITLED = set("article content entry page post story".split())  # ... or named after one
MOST = 4  # times the text around it that a part must hold to be no aside
SURGE = 80  # characters in a few lines that make an article
WIDTH = 3  # lines summed at a time
_CLOSED_BY = {"p": BLOCKS, "li": {"li"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"},
              "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "head": {"body"}}


def _names(attributes: list[tuple[str, str | None]]) -> Iterator[str]:
    """Words of an element's class, id and role; ``has-sidebar`` and the like say nothing of it."""
    for key, value in attributes:
        if key in ("class", "id", "role") and value:
            for name in value.lower().split():
                for word in re.split(r"[^a-z]+", name):
                    if word in ("has", "no", "with"):
                        break
                    yield word


class PageLines(HTMLParser):
    """Collects ``(text, length outside links, article, part)`` for every line outside asides.

    ``article`` numbers the innermost article around a line and ``part`` the innermost form or element
    named like an aside; both are 0 outside them.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, int]] = []  # elements around the current place: tag, article, part
        self.aside = 0  # how many of them there are up to the outermost aside; 0 outside asides
        self.links = 0
        self.articles = 0
        self.around = [0]  # the part around each part
        self.enclosing = {0}  # parts with an article inside
        self.parts: list[str] = []
        self.length = 0
        self.lines: list[tuple[str, int, int, int]] = []

    def place(self) -> tuple[int, int]:
        return self.open[-1][1:] if self.open else (0, 0)

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append((text, min(self.length, len(text)), *self.place()))
        self.parts, self.length = [], 0

    def close_from(self, at: int) -> None:
        self.links -= sum(tag == "a" for tag, _, _ in self.open[at:])
        del self.open[at:]
        if self.aside > at:
            self.aside = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        if self.open and tag in _CLOSED_BY.get(self.open[-1][0], ()):
            self.close_from(len(self.open) - 1)
        article, part = self.place()
        names = set(_names(attrs)) if attrs and tag not in ("html", "body") else set()
        comment = bool(names & COMMENT_NAMES)
        if not self.aside and not comment and tag in ARTICLES:
            self.articles += 1
            article = self.articles
            while part not in self.enclosing:
                self.enclosing.add(part)
                part = self.around[part]
            part = self.place()[1]
        elif not self.aside:
            heads_site = not article and (tag == "header" or names & HEADERS and not names & TITLED)
            if tag == "form" or heads_site or names & ASIDE_NAMES:
                self.end_line()
                self.around.append(part)
                part = len(self.around) - 1
        self.open.append((tag, article, part))
        self.links += tag == "a"
        if not self.aside and (tag in ASIDES or comment or any(k == "hidden" for k, _ in attrs)):
            self.aside = len(self.open)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # browsers ignore the slash

    def handle_endtag(self, tag: str) -> None:
        at = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag), None)
        if tag in BLOCKS or at is not None and self.open[at][2] != (self.open[at - 1][2] if at else 0):
            self.end_line()
        if at is not None:
            self.close_from(at)

    def handle_data(self, data: str) -> None:
        if not self.aside:
            self.parts.append(data)
            if not self.links:
                self.length += len(data.strip())


def window_sums(lengths: list[int]) -> list[int]:
    return [sum(lengths[i : i + WIDTH]) for i in range(len(lengths))]


def article_lines(page: PageLines) -> list[tuple[str, int, int]]:
    """The lines without those of parts that are asides: text, length and article."""
    held: Counter[int] = Counter()
    for _, length, _, part in page.lines:
        held[part] += length
    kept = {0}
    for part, outer in enumerate(page.around[1:], 1):  # outer parts have smaller numbers
        if outer in kept and (part in page.enclosing or held[part] > MOST * held[outer]):
            kept.add(part)
    return [(text, length, article) for text, length, article, part in page.lines if part in kept]


def surging(lengths: list[int], surge: int) -> list[bool]:
    """Whether each line is in a block whose sums exceed ``surge`` somewhere.

    Blocks begin and end with text, and ``WIDTH`` lines without any part them.
    """
    sums = window_sums(lengths)
    found = [False] * len(lengths)
    full = [i for i, length in enumerate(lengths) if length]
    start = full[0] if full else 0
    for at, following in zip(full, full[1:] + [len(lengths) + WIDTH]):
        if following - at > WIDTH:
            found[start : at + 1] = [max(sums[start : at + 1]) > surge] * (at + 1 - start)
            start = following
    return found


def main_text(html: str | None) -> str:
    """The article's lines, joined by ``\\n``; empty for a null or empty page or one without text."""
    page = PageLines()
    page.feed(html or "")
    page.close()
    page.end_line()
    lines = article_lines(page)
    # Lines of one article follow each other, whatever lies between them.
    together: dict[int, list[int]] = {}
    for at, (_, _, article) in enumerate(lines):
        together.setdefault(article, []).append(at)
    lengths = {
        article: [2 * len(lines[at][0]) if article else lines[at][1] for at in places] for article, places in together.items()
    }
    # The fullest lines always qualify.
    surge = min(SURGE, max((s for x in lengths.values() for s in window_sums(x)), default=0) - 1)
    kept = {at for article, places in together.items() for at, ok in zip(places, surging(lengths[article], surge)) if ok}
    return "\n".join(text for at, (text, _, _) in enumerate(lines) if at in kept)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages`` (``page_id, url, html``).

    Pages are read whole and repeated rows are kept. ``n_chars`` counts code points.
    """

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for html in batches:
            yield html.map(main_text)

    return pages.select("page_id", "url", extract("html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )
