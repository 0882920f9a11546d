"""Main text of web pages by tag-path ratios.

Every block of text has a path of tags from the root. Main text sits under paths
whose blocks are long and full of punctuation; menus and notices do not. The paths
only find the article: text and punctuation are summed per path, smoothed along the
page, fused into one ratio and cut at a threshold. The smallest element around the
paths that remain is the article, and everything in it stays (short cells, nested
lists, headings) but for elements that say themselves that they are something else.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basinrisk.llm.words import small_batches
from basinrisk.session import ship_package

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small "
                   "span strike strong sub sup time tt u var wbr br img".split())
#: Elements that never hold main text. ``header`` counts unless it lies in the article.
DROPPED = frozenset("head title script style noscript template iframe object svg canvas audio video nav footer aside "
                    "form button select textarea menu dialog header".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that group others without being text themselves.
BOXES = frozenset("div section center main article body html".split())
#: A class or id marks an element as no part of the article if one of its parts is in the
#: first list and all are in one of the two: "comment-list" does, "notice-board" doesn't.
OTHER_MATTER = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner sidebar menu nav navbar navigation footer "
    "masthead breadcrumb breadcrumbs comment comments replies disqus cookie cookies consent notice popup modal share "
    "sharing social related recommended newsletter subscribe signup login widget toolbar skip".split())
PLACING = frozenset(
    "site page top bottom left right main primary secondary header box bar block area list item items wrapper wrap "
    "container content section inner outer row col column slot unit link links button buttons form thread posts "
    "articles stories media text message overlay the by google".split())
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
#: A tag that opens ends an open one of these, up to the nearest element that may hold both.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
          "th": ("td", "th"), "option": ("option",)}
HOLDERS = ("ul", "ol", "dl", "table", "tbody", "thead", "select")
PUNCTUATION = re.compile(r"[.,;:!?…。，、！？]")

#: Share of a path's ratio that comes from the paths before and after it on the page.
SMOOTHED = 0.1
#: A path is main text from this share of the page's best path on.
THRESHOLD = 0.25
#: Lists whose text lies in links to at least this share are menus, unless they lie in an ``article``.
LINKED = 0.8


def is_marked(names: str) -> bool:
    """Whether one of the classes or ids names something else than the article."""
    for name in names.split():
        parts = [p.lower() for p in NAME_PARTS.findall(name)]
        if any(p in OTHER_MATTER for p in parts) and all(p in OTHER_MATTER or p in PLACING for p in parts):
            return True
    return False


@dataclass(slots=True)
class Element:
    """A place in the page. ``path`` numbers its tags from the root; elements of equal tags share it."""

    parent: int
    tag: str
    path: int
    dropped: bool
    in_article: bool


@dataclass(slots=True)
class Block:
    element: int
    text: str
    linked: int


class _Page(HTMLParser):
    """Collects elements, and the blocks of text outside dropped ones.

    The places of open tags are kept by name, so that a page of unclosed tags takes linear time.
    """

    def __init__(self, names_count: bool = True) -> None:
        super().__init__(convert_charrefs=True)
        self.names_count = names_count
        self.elements = [Element(-1, "", 0, False, False)]
        self.blocks: list[Block] = []
        self.paths: dict[tuple[int, str], int] = {}
        self.open: list[tuple[str, int]] = []  # tag, its element or that around an inline tag
        self.places: dict[str, list[int]] = {}  # places in ``open`` by tag; "" for all that aren't inline
        self.parts: list[str] = []
        self.linked = 0

    def _last(self, *tags: str) -> int:
        return max((self.places[t][-1] for t in tags if self.places.get(t)), default=-1)

    def _here(self) -> int:
        return self.open[-1][1] if self.open else 0

    def _cut(self, place: int) -> None:
        while len(self.open) > place:
            tag, _ = self.open.pop()
            self.places[tag].pop()
            if tag not in INLINE:
                self.places[""].pop()

    def _push(self, tag: str, element: int) -> None:
        for name in (tag,) if tag in INLINE else (tag, ""):
            self.places.setdefault(name, []).append(len(self.open))
        self.open.append((tag, element))

    def end_block(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                self.blocks.append(Block(self._here(), text, min(self.linked, len(text))))
            self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            if tag == "br":
                self.parts.append(" ")
            elif tag not in VOID:
                self._push(tag, self._here())
            return
        self.end_block()
        if tag in VOID:
            return
        marked = self.names_count and tag not in ("html", "body", "main") and is_marked(
            " ".join(v for k, v in attrs if k in ("class", "id", "role") and v))
        if tag == "body":
            if self._last("body") >= 0:
                return
            self._cut(self._last("html") + 1)
        elif tag in ("article", "main") and not marked:
            # an article can't lie in a menu or form that was never closed
            around = self._last("nav", "header", "form", "head", "title", "menu", "select", "button")
            if around >= 0 and self._last("article") < around:
                self._cut(min(self.places[t][0] for t in ("nav", "header", "form", "head", "title", "menu", "select", "button")
                              if self.places.get(t)))
        else:
            ended = self._last(*CLOSES.get(tag, ("p",)))
            if ended > self._last(*HOLDERS):
                self._cut(ended)
        around = self.elements[self._here()]
        path = self.paths.setdefault((around.path, tag), len(self.paths) + 1)
        in_article = around.in_article or tag == "article" and not marked
        dropped = around.dropped or marked or tag in DROPPED and not (tag == "header" and self._last("article", "main") >= 0)
        self.elements.append(Element(self._here(), tag, path, dropped, in_article))
        self._push(tag, len(self.elements) - 1)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        place = self._last(tag)
        if place >= 0 and (tag not in INLINE or place > self._last("")):
            self._cut(place)

    def handle_data(self, data: str) -> None:
        if self.elements[self._here()].dropped:
            return
        self.parts.append(data)
        if self._last("a") >= 0:
            self.linked += len(data.strip())


def content_paths(elements: list[Element], blocks: list[Block]) -> set[int]:
    """Paths of main text: characters outside links and punctuation per block, smoothed, fused and cut."""
    n, chars, marks = Counter(), Counter(), Counter()
    for block in blocks:
        path = elements[block.element].path
        n[path] += 1
        chars[path] += len(block.text) - block.linked
        marks[path] += len(PUNCTUATION.findall(block.text))
    order = list(n)  # as they first occur on the page

    def smooth(ratio: list[float]) -> list[float]:
        padded = [ratio[0], *ratio, ratio[-1]]
        return [(1 - SMOOTHED) * padded[i] + SMOOTHED / 2 * (padded[i - 1] + padded[i + 1]) for i in range(1, len(ratio) + 1)]

    if not order:
        return set()
    lengths, stops = smooth([chars[p] / n[p] for p in order]), smooth([marks[p] / n[p] for p in order])
    fused = [length * (1 + stop) ** 0.5 for length, stop in zip(lengths, stops, strict=True)]
    least = THRESHOLD * max(fused)
    return {path for path, ratio in zip(order, fused, strict=True) if ratio >= least}


def _article(elements: list[Element], blocks: list[Block], paths: set[int]) -> list[bool]:
    """For each element whether it lies in the smallest element around all blocks of ``paths``."""
    held = [0] * len(elements)
    for block in blocks:
        held[block.element] += elements[block.element].path in paths
    for at in range(len(elements) - 1, 0, -1):
        held[elements[at].parent] += held[at]
    # a single long paragraph isn't an article, the box around it is
    top = max((i for i, e in enumerate(elements) if held[i] == held[0] and (e.tag in BOXES or i == 0)), default=0)
    inside = [False] * len(elements)
    for at, element in enumerate(elements):
        inside[at] = at == top or at > 0 and inside[element.parent]
    # where the article has no element of its own, boxes before and after its text are notices, not sections
    whole = all(inside[b.element] for b in blocks)
    first, last = (f(b.element for b in blocks if elements[b.element].path in paths) for f in (min, max))
    size, linked, links = [0] * len(elements), [0] * len(elements), [0] * len(elements)
    for block in blocks:
        size[block.element] += len(block.text)
        linked[block.element] += block.linked
        links[block.element] += block.linked > 0
    for at in range(len(elements) - 1, 0, -1):
        for sums in (size, linked, links):
            sums[elements[at].parent] += sums[at]
    for at, element in enumerate(elements[1:], 1):
        if inside[at] and at != top and not element.in_article:
            beside = whole and element.parent == top and element.tag in BOXES and not held[at] and not first < at < last
            menu = element.tag in ("ul", "ol", "div", "table") and links[at] > 2 and linked[at] >= LINKED * size[at]
            inside[at] = inside[element.parent] and not beside and not menu
    return inside


def main_text(html: str | None, names_count: bool = True) -> str:
    """The main text of a page, a line for each block; empty if there is none.

    Without ``names_count`` classes and ids say nothing about an element.
    """
    page = _Page(names_count)
    page.feed(html or "")
    page.close()
    page.end_block()
    elements, blocks = page.elements, page.blocks
    if not blocks:
        return ""
    articles = [b for b in blocks if elements[b.element].in_article]
    found = articles or blocks
    paths = content_paths(elements, found)
    inside = _article(elements, found, paths)
    kept = [inside[b.element] and (not articles or elements[b.element].in_article) for b in blocks]
    # a title before the article belongs to it, and so does a heading right before text that stays
    first = kept.index(True) if True in kept else 0
    title = max((i for i in range(first) if elements[blocks[i].element].tag == "h1"), default=first)
    kept[title] = True
    for i in range(len(blocks) - 2, -1, -1):
        kept[i] = kept[i] or kept[i + 1] and elements[blocks[i].element].tag in HEADINGS
    return "\n".join(block.text for block, keep in zip(blocks, kept, strict=True) if keep)


def extract_text(pages: DataFrame, html_col: str = "html", out: str = "text") -> DataFrame:
    """Add the main text of each page; an earlier column named like ``out`` is replaced.

    A null page gives an empty text. Repeated rows stay, each with its text. Pages of any length
    are taken whole, one after the other, in time that grows with their length.
    """
    ship_package(pages.sparkSession)
    kept = [c for c in pages.columns if c not in (html_col, out)]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 500):
            texts = pa.array([main_text(x.as_py()) for x in batch.column(len(kept))], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], texts], [*kept, out])

    schema = pages.select(*kept).schema.add(out, "string")
    return pages.select(*kept, html_col).mapInArrow(extract, schema)
