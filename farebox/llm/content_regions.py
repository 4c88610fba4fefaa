"""The main text of web pages, found by how much text stands between their tags.

The standard library's parser streams a page's events. Text is cut into lines at block
elements. A line's text-to-tag ratio is high in an article and low in menus and lists of
links; the ratios are smoothed with a Gaussian along the page, and lines above a threshold
form the content clusters (Weninger, Hsu and Han, 2010). The element around the clusters
is the content region, and all its text is kept, short lines included. Parts that are never
content by their element or their class (menus, adverts, forms, comments) are left out.
A class or a form can also stand around the whole page, so neither hides the article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Elements that stand inside a line; every other tag ends it.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark output q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr "
    "math annotation mfrac mi mn mo mover mroot mrow ms msqrt msub msubsup msup mtext munder munderover semantics".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

# Elements whose end tag may be missing: they end where one of the named elements begins, in the
# same table or list.
ENDED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
    "option": {"option"},
}
# A paragraph ends where one of these begins.
PARAGRAPH_ENDS = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr "
    "main menu nav ol p pre section table ul".split()
)
HOLDERS = frozenset("table ul ol dl select".split())

# Elements that hold no article text. A header inside an article holds its title and stays.
OUTSIDE = frozenset(
    "annotation aside button canvas datalist dialog footer head header iframe menu nav noscript object option script "
    "select style svg template textarea title video audio".split()
)

# Words that mark such parts. All words of a class, id or role must be among these or the
# plain ones below: "site-footer" is a footer, but "no-sidebar" is not a sidebar.
OUTSIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer gdpr header login masthead menu modal nav navbar navigation "
    "newsletter notice notification pagination popup promo promoted related replies respond search share sharing "
    "sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split()
)

PLAIN_NAMES = frozenset(
    "area bar block body bottom box button buttons container div inner item items links list post posts site top wrap "
    "wrapper".split()
)

_NAME = re.compile(r"(?<![a-z0-9])[a-z]+")
_BLUR = np.exp(-0.5 * np.arange(-2, 3) ** 2)
_BLUR /= _BLUR.sum()


def _marks_outside(name: str, in_article: bool) -> bool:
    words = set(_NAME.findall(name)) - ({"header"} if in_article else set())
    return bool(words & OUTSIDE_NAMES) and words <= OUTSIDE_NAMES | PLAIN_NAMES


class _PageLines(HTMLParser):
    """Collects a page's lines with the tags before them and the element that each stands in.

    Elements are numbered as they begin, so an element holds the numbers from its own to the
    last one given before it ends.

    Forms and elements with the name of an outside part are hidden, except those whose
    numbers are in ``shown``.
    """

    def __init__(self, shown: frozenset[int] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[str] = []
        self.tags: list[int] = []
        self.blocks: list[int] = []  # the innermost element around each line, without inline ones
        self.articles: list[int] = []  # the outermost article or main element around each line, or 0
        self.parents: dict[int, int] = {}
        self.last: dict[int, int] = {}  # the last number inside each element
        self._shown = shown
        # Name, number, outside the content, innermost block, outermost article.
        self._open: list[tuple[str, int, bool, int, int]] = [("", 0, False, 0, 0)]
        self._names: Counter[str] = Counter()  # open elements by name
        self._never = 0  # number of the outermost open element that holds no article text
        self._hiding: list[int] = []  # open elements that are hidden by their name or as a form
        self._chars = 0
        self._begun: dict[int, tuple[str, int, tuple[int, ...]]] = {}  # characters before, hidden elements around
        self._sizes: list[tuple[str, int, int, tuple[int, ...]]] = []
        self._count = 0
        self._parts: list[str] = []
        self._tags = 0

    def end_line(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.lines.append(text)
                self.tags.append(self._tags)
                self.blocks.append(self._open[-1][3])
                self.articles.append(self._open[-1][4])
                self._tags = 0
            self._parts = []

    def _close(self, depth: int) -> None:
        """End the open elements from ``depth`` on."""
        for name, number, *_ in self._open[depth:]:
            self._names[name] -= 1
            self.last[number] = self._count
            if number == self._never:
                self._never = 0
            if number in self._begun:
                tag, before, around = self._begun.pop(number)
                self._sizes.append((tag, number, self._chars - before, around))
        while self._hiding and depth < len(self._open) and self._hiding[-1] >= self._open[depth][1]:
            self._hiding.pop()
        del self._open[depth:]

    def _close_ended(self, tag: str) -> None:
        """End the elements that a new ``tag`` ends although their end tags are missing."""
        if tag in PARAGRAPH_ENDS and self._names["p"]:
            depth = len(self._open) - 1
            while self._open[depth][0] in INLINE:
                depth -= 1
            if self._open[depth][0] == "p":
                self._close(depth)
        ended = ENDED_BY.get(tag, ())
        if any(self._names[name] for name in ended):
            found = depth = len(self._open)
            while depth > 1 and self._open[depth - 1][0] not in HOLDERS:
                depth -= 1
                if self._open[depth][0] in ended:
                    found = depth
            self._close(found)

    def end_page(self) -> None:
        self.end_line()
        self._close(1)
        self.last[0] = self._count

    def inside(self, block: int, element: int) -> bool:
        """Whether ``block`` is ``element`` or stands in it."""
        return element <= block <= self.last[element]

    def wrongly_hidden(self) -> frozenset[int]:
        """Hidden elements around a main element or the longest article, and forms with most of the text."""
        found = {number for tag, number, size, _ in self._sizes if tag == "form" and 2 * size > self._chars}
        articles = [(size, around) for tag, _, size, around in self._sizes if tag == "article"]
        found.update(max(articles, default=(0, ()))[1])
        found.update(number for tag, _, _, around in self._sizes if tag == "main" for number in around)
        return frozenset(found) - self._shown

    def updatepos(self, i: int, j: int) -> int:
        return j  # the parser counts lines for error messages, which nobody reads here

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._tags += 1
        if tag not in INLINE:
            self.end_line()
        self._close_ended(tag)
        if tag in VOID:
            return
        self._count += 1
        in_article = self._names["article"] > 0
        if tag in OUTSIDE and not (tag == "header" and in_article):
            self._never = self._never or self._count
        elif not self._never:
            names = (w for key, value in attrs if key in ("class", "id", "role") and value for w in value.lower().split())
            hides = tag == "form" or (tag not in ("html", "body", "main", "article") and any(_marks_outside(name, in_article) for name in names))
            if tag in ("form", "main", "article"):
                self._begun[self._count] = tag, self._chars, tuple(self._hiding)
            if hides and self._count not in self._shown:
                self._hiding.append(self._count)
        *_, block, article = self._open[-1]
        if tag not in INLINE:
            self.parents[self._count] = block
            block = self._count
        if tag in ("article", "main"):
            article = article or self._count
        self._names[tag] += 1
        self._open.append((tag, self._count, bool(self._never or self._hiding), block, article))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag not in INLINE:
            self.end_line()
        if self._names[tag]:
            depth = len(self._open) - 1
            while self._open[depth][0] != tag:
                depth -= 1
            self._close(depth)

    def handle_data(self, data: str) -> None:
        if not self._never:
            self._chars += len(data.strip())
        if not self._open[-1][2]:
            self._parts.append(data)


def _page_lines(html: str, shown: frozenset[int] = frozenset()) -> _PageLines:
    page = _PageLines(shown)
    page.feed(html)
    page.close()
    page.end_page()
    return page


def main_text(html: str) -> str:
    """The page's article as one string: lines in page order, joined by single spaces."""
    tail = html.rfind("<")
    if tail >= 0 and ">" not in html[tail:] and (html[tail + 1 : tail + 2].isalpha() or html[tail + 1 : tail + 2] == "/"):
        html = html[:tail]  # the page was cut off inside a tag
    page = _page_lines(html)
    if shown := page.wrongly_hidden():
        page = _page_lines(html, shown)
    if not page.lines:
        return ""
    ratio = np.array([len(line) for line in page.lines]) / np.maximum(page.tags, 1)
    smooth = np.convolve(np.pad(ratio, 2, mode="edge"), _BLUR, mode="valid")
    content = np.flatnonzero(smooth >= min(smooth.std(), smooth.max()))
    weight: dict[int, int] = {}
    for line in content:
        if article := page.articles[line]:
            weight[article] = weight.get(article, 0) + len(page.lines[line])
    if weight:
        region = max(weight, key=weight.get)
    else:
        blocks = [page.blocks[line] for line in content]
        region = min(blocks)
        while not page.inside(max(blocks), region):
            region = page.parents[region]
    return " ".join(line for line, block in zip(page.lines, page.blocks, strict=True) if page.inside(block, region))


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` per page; other columns are ignored.

    A page that is NULL, empty or without content has an empty text.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "") for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("page_id"),
                    batch.column("url"),
                    pa.array(texts, pa.string()),
                    pa.array([len(text) for text in texts], pa.int64()),
                ],
                ["page_id", "url", "text", "n_chars"],
            )

    return pages.select("page_id", "url", "html").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long"
    )
