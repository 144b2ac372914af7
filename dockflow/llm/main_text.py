"""The main text of web pages by the distribution of text over their lines.

A page becomes a list of lines, one for each block of its layout. Text of menus, adverts,
forms and the like counts as nothing. The sum over a few neighbouring lines surges where
the article begins and dives where it ends; the lines between are its text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Lines summed at a time.
WINDOW = 3
#: On a page that doesn't mark its article, a stretch of text counts if its densest window
#: has this share of the page's densest.
SURGE = 0.5

#: Elements that begin and end a line.
BLOCKS = frozenset(
    "address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr li main nav ol option p pre section summary table tr ul".split()
)
#: Elements whose content is never text of the page.
UNREAD = frozenset("button iframe noscript object script select style svg template textarea title".split())
#: Elements that hold no article text, unless a page has its article there.
OUTSIDE = frozenset("aside dialog footer form menu nav".split())
#: Words in an element's class, id or role that say the same.
LABELS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "disqus footer menu modal nav navbar navigation newsletter notice popup promo promotion related respond search share sharing sidebar "
    "social sponsored subscribe subscription toolbar widget".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
ARTICLE = frozenset(["article", "main"])

#: An element named as a whole for something else than the article is read only if it has so
#: many letters, and so many times those of the rest of the page.
LONG, MOSTLY = 500, 9

CELLS, TABLE = frozenset(["td", "th"]), frozenset(["table"])
#: Elements that end where another one starts, and those around them where the search stops.
ENDED_BY = {
    "li": (frozenset(["li"]), frozenset(["ul", "ol", "menu"]) | TABLE), "option": (frozenset(["option"]), frozenset(["select"])),
    "dt": (frozenset(["dt", "dd"]), frozenset(["dl"]) | TABLE), "dd": (frozenset(["dt", "dd"]), frozenset(["dl"]) | TABLE),
    "td": (CELLS, TABLE | {"tr"}), "th": (CELLS, TABLE | {"tr"}), "tr": (frozenset(["tr"]), TABLE),
} | {tag: (frozenset(["thead", "tbody", "tfoot"]), TABLE) for tag in ("thead", "tbody", "tfoot")}
PARAGRAPH = frozenset(["p"])
AROUND_PARAGRAPHS = BLOCKS - PARAGRAPH | CELLS


class PageLines(HTMLParser):
    """The page's text in ``parts`` of (text or None at a line's end, whether it is a link,
    whether it is in a marked article, the innermost element that may hide it)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parts: list[tuple[str | None, bool, bool, int]] = []
        self.stack: list[tuple[str, int]] = []  # open elements, and what may hide text around them
        self.open: Counter[str] = Counter()
        self.hider = 0
        #: Of each element that may hide text: the one around it, and how surely it hides: 0 the
        #: page itself, 1 by a part of a name, 2 by a name or its kind, 3 always.
        self.hiders: list[tuple[int, int]] = [(0, 0)]

    def _end(self, tags: frozenset[str], around: frozenset[str]) -> None:
        """End the innermost open element of ``tags``, with all in it, unless it is outside
        one of ``around``."""
        if not any(self.open[tag] for tag in tags):
            return
        for k in range(len(self.stack) - 1, -1, -1):
            if self.stack[k][0] in tags:
                self.hider = self.stack[k][1]
                self.open.subtract(tag for tag, _ in self.stack[k:])
                del self.stack[k:]
                return
            if self.stack[k][0] in around:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end(PARAGRAPH, AROUND_PARAGRAPHS)
        if tag in ENDED_BY:
            self._end(*ENDED_BY[tag])
        if tag in BLOCKS:
            self.end_line()
        elif tag in ("br", "td", "th"):
            self.handle_data(" ")
        if tag in EMPTY:
            return
        if tag == "a":
            self._end(frozenset(["a"]), BLOCKS | CELLS)
        self.stack.append((tag, self.hider))
        surely = self._hides(tag, attrs)
        self.open[tag] += 1
        if surely:
            self.hiders.append((self.hider, surely))
            self.hider = len(self.hiders) - 1

    def _hides(self, tag: str, attrs: list[tuple[str, str | None]]) -> int:
        if tag in UNREAD:
            return 3
        if tag in OUTSIDE or tag == "header" and not self._in_article():
            return 1 if tag in ("form", "header") else 2
        if tag in HEADINGS and self._in_article():
            return 0  # named after what it says, such as "search"
        said = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
        if not said or tag in ("body", "html") or LABELS.isdisjoint(re.split(r"[^a-z]+", said)):
            return 0
        return 1 if LABELS.isdisjoint(said.split()) else 2

    def _in_article(self) -> bool:
        return self.open["article"] + self.open["main"] > 0

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        around = BLOCKS | CELLS if tag not in BLOCKS and tag not in UNREAD else AROUND_PARAGRAPHS if tag == "p" else ARTICLE | CELLS
        self._end(frozenset([tag]), frozenset() if tag in ARTICLE or tag in TABLE else TABLE if tag in ENDED_BY else around)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """``<![`` begins a comment that ends at the next ``>``, as browsers read it."""
        return self.parse_bogus_comment(i, 0)

    def handle_data(self, data: str) -> None:
        self.parts.append((data, self.open["a"] > 0, self._in_article(), self.hider))

    def end_line(self) -> None:
        self.parts.append((None, False, self._in_article(), self.hider))

    def read(self) -> set[int]:
        """The elements whose text counts: the page, and those that would hide its article.

        The hidden element with most letters is opened if it has more of the marked articles
        than is in sight or, on a page without any in sight, most of the text."""
        own, marked = [0] * len(self.hiders), [0] * len(self.hiders)
        for text, link, inside, hider in self.parts:
            if text and not link:
                size = len("".join(text.split()))
                own[hider] += size
                marked[hider] += size * inside
        inner, articles = own[:], marked[:]
        for k in range(len(own) - 1, 0, -1):
            around, surely = self.hiders[k]
            if surely < 3:
                inner[around] += inner[k]
                articles[around] += articles[k]
        opened, seen, shown = {0}, own[0], marked[0]
        within: dict[int, list[int]] = {}
        for k, (around, surely) in enumerate(self.hiders):
            if k and surely < 3:
                within.setdefault(around, []).append(k)
        hidden = within.get(0, [])
        while hidden:
            last = max(hidden, key=lambda k: (self.hiders[k][1] == 1 and articles[k] > 0, inner[k]))
            named = self.hiders[last][1] == 2
            most = inner[last] > seen and (articles[last] > 0 or not named or inner[last] >= max(LONG, MOSTLY * seen))
            if not (articles[last] > shown and not named or most and not shown):
                break
            opened.add(last)
            seen, shown = seen + own[last], shown + marked[last]
            # What lies beside the article's element is not the article.
            hidden = within.get(last, [])
        return opened

    def lines(self) -> list[tuple[str, int, bool]]:
        """(text, letters outside links, inside a marked article) of each line; hidden ones
        are empty."""
        opened, out = self.read(), []
        text: list[str] = []
        linked = 0
        article = False
        for data, link, inside, hider in [*self.parts, (None, False, False, 0)]:
            if data is None:
                line = " ".join("".join(text).split())
                if line or hider not in opened:
                    out.append((line, max(0, len(line) - linked), article if line else inside))
                text, linked, article = [], 0, False
            elif hider in opened:
                text.append(data)
                linked += len(data) * link
                article |= inside and not data.isspace()
        return out


def main_text(html: str) -> str:
    """The article of one page, a line for each block; empty if it has none."""
    page = PageLines()
    page.feed(html)
    page.close()
    lines = page.lines()
    if not lines:
        return ""
    marked = any(inside and line for line, _, inside in lines)
    weight = np.array([len(line) if marked and inside else 0 if marked else own for line, own, inside in lines])
    density = np.convolve(weight, np.ones(WINDOW, int))[WINDOW - 1 :]  # of each line and those after it
    density = np.maximum(density, np.convolve(weight, np.ones(WINDOW, int))[: len(weight)])  # or before it
    edges = np.flatnonzero(np.diff(np.concatenate([[0], density > 0, [0]])))
    least = 0 if marked else SURGE * density.max()
    parts = [(a + own[0], a + own[-1] + 1, density[a:b].max() >= least) for a, b in zip(edges[::2], edges[1::2]) for own in [np.flatnonzero(weight[a:b])]]
    dense = [k for k, part in enumerate(parts) if part[2]]
    # Short stretches belong to the article between dense ones, and after one if only hidden
    # text parts them.
    last = dense[-1] if dense else -1
    if dense and last + 1 < len(parts) and not any(line for line, _, _ in lines[parts[last][1] : parts[last + 1][0]]):
        last += 1
    kept = [k for a, b, _ in parts[dense[0] : last + 1] for k in range(a, b)] if dense else []
    return "\n".join(lines[k][0] for k in kept if lines[k][0] and (lines[k][2] or not marked))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id``, ``url``, the article's text and its length in characters, for every page.

    Blocks are joined by line breaks in page order, white space inside a block becomes one
    space and character references are decoded. NULL or empty pages, and pages of nothing
    but menus and notices, have an empty text; broken and truncated markup is read as far
    as it goes; repeated rows are extracted each."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "") for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    own = pages.select(F.col(id_col).cast("long"), F.col(url_col), F.col(html_col))
    return own.mapInArrow(extract, "page_id long, url string, text string").withColumn("n_chars", F.length("text").cast("long"))
