"""The main text of web pages, by the ratio of text to tags.

The parser's events become lines, one for each block of text. Lines with much text and few tags lie close
together in an article, so the smoothed ratios along the page fall into two clusters, and the upper one shows
where articles are.
"""

from __future__ import annotations

from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from txnrisk.session import ship_package

#: Elements whose content is not text of the page.
SILENT = frozenset("script style template noscript iframe object svg math canvas audio video head title button select textarea".split())
#: Elements that usually stand around an article.
ASIDE = frozenset("nav footer aside form dialog menu".split())
#: Elements that end a block of text.
BLOCKS = frozenset("address article blockquote body br caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Class names, ids and roles of what usually stands around an article.
MARKS = frozenset("""
ad ads advert adverts advertisement ad-slot ad-banner sponsor sponsored promo banner cookie cookies cookie-notice cookie-banner consent
notice newsletter newsletter-signup subscribe popup modal menu navbar navigation nav nav-menu site-nav breadcrumb breadcrumbs sidebar
footer site-footer masthead site-header comment comments comment-list comments-area replies disqus share social share-buttons
social-share related related-posts complementary contentinfo search login
""".split())
#: Lines of so many characters are running text.
DENSE = 60
#: Elements that often hold an article.
HOLDERS = ("article", "main")
#: Elements that divide a page into areas.
AREAS = ("div", "section", "td", *HOLDERS)
#: Clusters whose mean ratios differ by a smaller factor count as one.
APART = 4
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")


class PageLines(HTMLParser):
    """Collects (text, tags, area, element, aside) for each block.

    An area is the innermost element of ``AREAS``, by number, or 0 for the page. An article element is one area
    with all elements in it but further articles. ``holders`` has the numbers of article and main elements. An aside is
    the innermost element that usually stands around an article, by number, or 0; ``asides`` has the one around each.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, str, int]] = []
        self.block = ""
        self.open: list[tuple[str, bool, int, int, int]] = []  # (element, whether silent; area, aside and tags around it)
        self.named = Counter()  # open elements by name
        self.silent, self.tags, self.area, self.areas = 0, 0, 0, 0
        self.inside, self.articles = 0, 0  # open elements of HOLDERS, and those that are articles
        self.holders: set[int] = set()
        self.aside, self.asides = 0, [0]
        self.text: list[str] = []

    def end_block(self) -> None:
        if line := " ".join("".join(self.text).split()):
            self.lines.append((line, self.tags, self.area, self.block, self.aside))
            self.tags = 0
        self.text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += not self.silent
        if tag in BLOCKS:
            self.end_block()
            self.block = tag
        if tag in VOID:
            return
        marked = tag not in ("html", "body", *HOLDERS) and any(
            k in ("class", "id", "role") and v and not MARKS.isdisjoint(v.lower().split()) for k, v in attrs)
        apart = tag in ASIDE or marked or tag == "header" and not self.inside
        if apart or tag in SILENT and not self.silent:
            self.end_block()
        self.open.append((tag, tag in SILENT, self.area, self.aside, self.tags))
        self.named[tag] += 1
        if apart:
            self.asides.append(self.aside)
            self.aside, self.tags = len(self.asides) - 1, 0
        if tag == "article" or tag in AREAS and not self.articles:
            self.end_block()
            self.areas += 1
            self.area = self.areas
            if tag in HOLDERS:
                self.holders.add(self.area)
        self.silent += tag in SILENT
        self.inside += tag in HOLDERS
        self.articles += tag == "article"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self.tags += not self.silent
        if tag in BLOCKS:
            self.end_block()
        while self.named[tag]:  # elements that were left open end with the one around them
            name, silent, area, aside, tags = self.open.pop()
            self.named[name] -= 1
            if silent or area != self.area or aside != self.aside:
                self.end_block()
            if aside != self.aside:
                self.tags = tags
            self.silent -= silent
            self.inside -= name in HOLDERS
            self.articles -= name == "article"
            self.area, self.aside = area, aside
            if name == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.text.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:  # no section that HTML knows: a comment up to the next ">"
            return self.parse_bogus_comment(i)

    def shown(self) -> list[tuple[str, int, int, str]]:
        """The lines outside of asides. An aside with far more running text than there is text around it surrounds the article, so it does not count."""
        text, running = np.zeros((2, len(self.asides)))
        for line, *_, aside in self.lines:
            text[aside] += len(line)
            running[aside] += len(line) if len(line) >= DENSE else 0
        seen = {0}
        for aside in range(1, len(self.asides)):
            if self.asides[aside] in seen and running[aside] > 10 * text[0]:
                seen.add(aside)
                text[0] += text[aside]
        return [line[:4] for line in self.lines if line[4] in seen]


def smooth(values: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """Gaussian smoothing along the page."""
    reach = int(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    return np.convolve(np.pad(values, reach, mode="edge"), kernel / kernel.sum(), mode="valid")


def upper_cluster(values: np.ndarray) -> float:
    """Where the upper of two clusters begins, by the least squared distances to their means; the least value if they are one."""
    ranked = np.sort(values)
    n = np.arange(1, len(ranked))
    sums = np.cumsum(ranked)
    low, high = sums[:-1] / n, (sums[-1] - sums[:-1]) / (len(ranked) - n)
    if not len(n):
        return ranked[0]
    best = np.argmax(n * low**2 + (len(ranked) - n) * high**2)
    return (low[best] + high[best]) / 2 if high[best] - low[best] >= np.log(APART) else ranked[0]


def main_text(html: str | None) -> str:
    """The blocks of all articles of a page, white space made single, joined by one space; empty if there are none.

    The logarithms of the smoothed ratios of all visible lines form two clusters. Each area of the page with lines of
    the upper one is kept from its first to its last line above half the spread or mean of the ratios, with the
    headings above. An article or main element is kept or left out as a whole, by the mean over its text: short lines
    around long ones belong to an article, and a teaser does not become one by its element. The area with the most
    text in the upper cluster always stays.
    """
    page = PageLines()
    page.feed(html or "")
    page.close()
    page.end_block()
    shown = page.shown()
    if not shown:
        return ""
    sizes, areas = np.array([len(text) for text, *_ in shown]), np.array([area for _, _, area, _ in shown])
    own = sizes / np.array([max(1, tags) for _, tags, *_ in shown])
    smoothed = smooth(own)
    ratios = np.log(smoothed)
    cut = upper_cluster(ratios)
    content = ratios >= cut
    around = content | (smoothed >= min(smoothed.std(), smoothed.mean()) / 2)
    best = np.bincount(areas, sizes * content).argmax()
    kept = np.zeros(len(areas), dtype=bool)
    order = np.argsort(areas, kind="stable")
    for lines in np.split(order, np.flatnonzero(np.diff(areas[order])) + 1):
        area = areas[lines[0]]
        if area in page.holders:
            kept[lines] = area == best or np.average(ratios[lines], weights=sizes[lines]) >= cut
        elif (content & (np.log(own) >= cut))[lines].any():  # a short line next to an article does not make its area one
            dense = np.flatnonzero(around[lines])
            kept[lines[dense[0] : dense[-1] + 1]] = True
            start = lines[dense[0]]
            while start and shown[start - 1][3] in HEADINGS and areas[start - 1] not in page.holders:
                start -= 1
                kept[start] = True
    return " ".join(shown[i][0] for i in np.flatnonzero(kept))


def extract_text(pages: DataFrame) -> DataFrame:
    """All input columns but ``html``, with ``text``, the main text of each page.

    Null and empty pages have an empty text. Repeated rows stay. An input column named ``text`` is replaced.
    """
    ship_package(pages.sparkSession)

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype=object)

    return pages.withColumn("text", extract("html")).drop("html")
