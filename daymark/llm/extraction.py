"""The main text of web pages: flat blocks, judged by a small decision tree."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from daymark.llm.sample_pages import PAGES

#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary"
    " table tbody td tfoot th thead tr ul".split())
#: Elements without text for readers.
SILENT = frozenset(
    "applet audio button canvas datalist embed head iframe map math noembed noframes noscript object option"
    " script select style svg template textarea title video".split())
#: Elements that have no end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements and roles that hold what surrounds an article.
AROUND = frozenset("aside dialog footer form menu nav search".split())
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
#: Words in classes and ids of such elements.
AROUND_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer"
    " discussion disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager pagination"
    " popup promo promoted promotion related replies reply respond share sharing sidebar signup social sponsor sponsored"
    " subscribe subscription toolbar widget widgets".split())
#: Words beside them that make a class describe the page as a whole.
LAYOUT_WORDS = frozenset("has no with".split())
#: Elements that a sibling ends where its end tag is missing.
IMPLIED = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}

#: Those of reader comments, which may well be longer than the article.
COMMENT_WORDS = frozenset("comment comments discussion disqus replies reply respond".split())

UNKNOWN, ARTICLE, SURROUNDINGS = 0, 1, 2


@dataclass
class Element:
    """An element around blocks: what its tag, role and class say of it, and the words in it outside links."""

    parent: int
    tag: str
    says: int
    comments: bool
    main: bool
    words: int = 0


@dataclass
class Block:
    text: str
    words: int
    linked: int
    element: int
    main: bool


class Blocks(HTMLParser):
    """Reads a page into flat blocks of text, each with the words in links and the element it is in."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found: list[Block] = []
        self.elements = [Element(0, "", UNKNOWN, False, False)]
        self.open: list[int] = []
        self.silent, self.link = [], False
        self.parts: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        if self.parts:
            words = "".join(self.parts).split()
            if words:
                inside = self.open[-1] if self.open else 0
                self.elements[inside].words += len(words) - self.linked
                self.found.append(Block(" ".join(words), len(words), self.linked, inside, self.elements[inside].main))
            self.parts, self.linked = [], 0

    def element(self, tag: str, attributes: dict[str, str | None]) -> Element:
        parent = self.open[-1] if self.open else 0
        named = f"{attributes.get('class') or ''} {attributes.get('id') or ''}".lower()
        words = set("".join(c if c.isalpha() else " " for c in named).split())
        role = attributes.get("role")
        if tag in ("html", "body"):
            says = UNKNOWN
        elif tag == "main" or role == "main":
            says = ARTICLE
        elif tag in AROUND or role in ROLES or "hidden" in attributes or words & AROUND_WORDS and not words & LAYOUT_WORDS:
            says = SURROUNDINGS
        else:
            says = UNKNOWN
        main = attributes["data-main"] == "1" if "data-main" in attributes else self.elements[parent].main
        return Element(parent, tag, says, bool(words & COMMENT_WORDS), main)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in SILENT:
            if tag not in VOID:
                self.silent.append(tag)
        elif tag in BLOCKS:
            self.silent = [s for s in self.silent if s != "head"]
            self.end_block()
            while self.open and tag in IMPLIED.get(self.elements[self.open[-1]].tag, ()):
                self.open.pop()
            if tag in VOID:
                return
            self.elements.append(self.element(tag, dict(attrs)))
            self.open.append(len(self.elements) - 1)
        elif tag == "br":
            self.parts.append(" ")
        elif tag == "a":
            self.link = True

    def handle_endtag(self, tag: str) -> None:
        if tag in self.silent:
            del self.silent[self.silent.index(tag):]
        elif tag in BLOCKS:
            self.end_block()
            for depth in range(len(self.open) - 1, -1, -1):
                if self.elements[self.open[depth]].tag == tag:
                    del self.open[depth:]
                    break
        elif tag == "a":
            self.link = False

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.parts.append(data)
            if self.link:
                self.linked += len(data.split())


def wrappers(elements: list[Element]) -> set[int]:
    """Elements that enclose the article, whatever their names say.

    The article is the longest ``main`` or else the longest ``article`` outside the comments. On a page
    with neither, elements with over half of its words count as wrappers, but for comments.
    """
    for element in reversed(elements[1:]):
        elements[element.parent].words += element.words
    for element in elements[1:]:
        element.comments |= elements[element.parent].comments
    marked = [i for i, e in enumerate(elements) if e.says == ARTICLE]
    marked = marked or [i for i, e in enumerate(elements) if e.tag == "article" and not e.comments and e.words]
    if not marked:
        return {i for i, e in enumerate(elements) if 2 * e.words > elements[0].words and not e.comments}
    inside, found = max(marked, key=lambda i: elements[i].words), set()
    while inside:
        inside = elements[inside].parent
        found.add(inside)
    return found


def zones(elements: list[Element]) -> list[int]:
    """For each element, whether it seems to belong to the article or to what surrounds it.

    What is in no named element surrounds the article if the page marks one.
    """
    around, found = wrappers(elements), [UNKNOWN]
    for i, element in enumerate(elements[1:], 1):
        zone = found[element.parent]
        if element.says == ARTICLE:
            zone = ARTICLE
        elif element.says == SURROUNDINGS and i not in around or element.tag == "header" and zone == UNKNOWN and i not in around:
            zone = SURROUNDINGS
        elif element.tag == "article" and zone == UNKNOWN:
            zone = ARTICLE
        found.append(zone)
    marked = any(zone == ARTICLE and e.words for zone, e in zip(found, elements, strict=True))
    return [SURROUNDINGS if marked and zone == UNKNOWN else zone for zone in found]


def read_page(html: str | None) -> tuple[list[Block], np.ndarray]:
    """The blocks of a page and their features.

    These are the zone, the link density of the block and of its denser neighbour, and the
    words of the block and of both neighbours.
    """
    parser = Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    blocks, zone = parser.found, zones(parser.elements)
    place = np.array([zone[b.element] for b in blocks], dtype=float)
    density, words = np.array([(b.linked / b.words, b.words) for b in blocks], dtype=float).reshape(-1, 2).T
    beside, before, after = np.r_[0, density, 0], np.r_[0, words][:-1], np.r_[words, 0][1:]
    return blocks, np.column_stack([place, density, np.maximum(beside[:-2], beside[2:]), words, before, after])


@dataclass
class Tree:
    """A decision: ``feature`` at most ``limit`` goes to ``low``, else to ``high``; a leaf has an ``answer``."""

    answer: bool
    feature: int = -1
    limit: float = 0.0
    low: Tree | None = None
    high: Tree | None = None

    def decide(self, rows: np.ndarray) -> np.ndarray:
        if self.low is None or self.high is None:
            return np.full(len(rows), self.answer)
        return np.where(rows[:, self.feature] <= self.limit, self.low.decide(rows), self.high.decide(rows))


def impurity(labels: np.ndarray) -> float:
    share = labels.mean() if len(labels) else 0.0
    return len(labels) * share * (1 - share)


def grow(rows: np.ndarray, labels: np.ndarray, depth: int) -> Tree:
    """Splits where the classes part best (Gini impurity), ``depth`` times at most."""
    best = (impurity(labels), -1, 0.0)
    for feature in range(rows.shape[1]) if depth else ():
        values = np.unique(rows[:, feature])
        for limit in (values[:-1] + values[1:]) / 2:
            low = rows[:, feature] <= limit
            left = impurity(labels[low]) + impurity(labels[~low])
            if left < best[0] - 1e-9:
                best = (left, feature, limit)
    _, feature, limit = best
    answer = bool(labels.mean() >= 0.5)
    if feature < 0:
        return Tree(answer)
    low = rows[:, feature] <= limit
    return Tree(answer, feature, limit, grow(rows[low], labels[low], depth - 1), grow(rows[~low], labels[~low], depth - 1))


@cache
def classifier() -> Tree:
    """The tree learned from the labelled pages that come with the library."""
    pages = [read_page(page) for page in PAGES]
    labels = np.array([block.main for blocks, _ in pages for block in blocks])
    return grow(np.vstack([features for _, features in pages]), labels, depth=6)


def main_text(html: str | None) -> str:
    blocks, features = read_page(html)
    if not blocks:
        return ""
    kept = classifier().decide(features)
    return "\n".join(b.text for b, keep in zip(blocks, kept, strict=True) if keep)


def extract(html: Column) -> Column:
    """The article of a whole page as text, one block a line.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader
    comments are left out, as decided from each block's place, its words and link density,
    and those of its neighbours. Character references are decoded and white space inside a
    block is one space. Null and empty pages, and pages without an article, give an empty text.
    """

    @F.pandas_udf(StringType())
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(main_text, na_action=None).astype(object)

    return texts(html)
