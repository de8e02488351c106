"""The main text of web pages, found by scoring the tree of elements.

Each stretch of text passes points for its length and its commas to the element
that holds it, half of them to the next one out, and so on; linked text counts
for nothing.  The element with the most points holds the article.  Neighbours that
score well beside it belong to it too.  Parts that say by tag, role or name that
they are something else (menus, adverts, comments and the like) never count.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.llm.frames import record_batch, texts
from plantwatch.session import ship_package

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is a block of its own; all others run on within a line.
PROSE = set("address blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre summary".split())
HOLDERS = set(
    "article aside body center details dialog div dl fieldset figure footer form header html main menu nav ol"
    " section table tbody td tfoot th thead tr ul".split()
)
BLOCKS = PROSE | HOLDERS
CELLS = {"table", "td", "th"}
# An open element of the first kind ends where one of the second kind begins.
ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"},
    "td": {"td", "th", "tr", "tbody", "tfoot"}, "th": {"td", "th", "tr", "tbody", "tfoot"},
}

NEVER_TEXT = set("script style template noscript title button select textarea iframe object svg canvas audio video".split())
OTHER_PARTS = set("nav header footer aside form dialog menu".split())
OTHER_ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
OTHER_NAMES = set(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs consent cookie cookies copyright"
    " disclaimer footer form header masthead menu modal nav navbar navigation newsletter notice notices pager pagination"
    " popup promo promoted promotion related search share sharing sidebar signup social sponsor sponsored subscribe"
    " toolbar widget".split()
)
COMMENTS = set("comment comments disqus replies reply respond".split())
NOT_NAMED = set("has no with without".split())  # as in "has-sidebar"
_NAME_PARTS = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_COMMAS = re.compile("[,،、,]")

LEVELS = 5  # so many elements outwards get points from a text
SIBLING_SHARE = 0.2


class Element:
    __slots__ = ("tag", "parent", "kind", "in_link", "hidden", "kept", "has_article", "has_title", "points", "chars", "linked", "links")

    def __init__(self, tag: str, parent: Element | None, kind: str):
        self.tag, self.parent, self.kind = tag, parent, kind
        # A link that is never closed ends with its block.
        self.in_link = tag == "a" or tag not in BLOCKS and parent is not None and parent.in_link
        self.hidden = self.kept = self.has_article = self.has_title = False
        self.points = 0.0
        self.chars = self.linked = self.links = 0

    def mostly_links(self, share: float) -> bool:
        return self.linked > share * self.chars


def _kind(tag: str, attrs: dict) -> str:
    """'never' for what is no text, 'comments', 'other' for parts beside the article, or ''."""
    style = (attrs.get("style") or "").replace(" ", "").lower()
    if tag in NEVER_TEXT or "hidden" in attrs or attrs.get("aria-hidden") == "true" or "display:none" in style:
        return "never"
    names = f"{attrs.get('class') or ''} {attrs.get('id') or ''}".split()
    if names and tag not in ("html", "body", "main"):
        for name in names:
            parts = [p.lower() for p in _NAME_PARTS.findall(name)]
            if not parts or NOT_NAMED & set(parts):
                continue
            ends = {parts[0], parts[-1]} if tag != "article" or len(parts) == 1 else {parts[0]} & COMMENTS
            if ends & COMMENTS:
                return "comments"
            if ends & OTHER_NAMES:
                return "other"
    if tag in OTHER_PARTS or (attrs.get("role") or "").lower() in OTHER_ROLES:
        return "other"
    return ""


class PageTree(HTMLParser):
    """The elements of a page in order, and its blocks of text.

    End tags that are missing are filled in the way browsers do for paragraphs,
    list items and table cells.  All steps take constant time for each tag."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        root = Element("html", None, "")
        self.elements, self.open = [root], [root]
        self.places = defaultdict(list)  # where elements of each tag stand in self.open
        self.block_places, self.cell_places = [0], [0]
        self.blocks: list[tuple[Element, list[tuple[Element, str]]]] = []
        self.begins = True
        self.feed(html)
        self.close()

    def parse_comment(self, begin: int, report: bool = True) -> int:
        """A comment that never ends takes the rest of the page, which is here as a whole."""
        end = super().parse_comment(begin, report)
        return end if end >= 0 else len(self.rawdata)

    def _end(self, place: int) -> None:
        """Ends the open element at ``place`` and all within it."""
        while len(self.open) > place:
            tag = self.open.pop().tag
            self.places[tag].pop()
            if tag in BLOCKS:
                self.begins = True
                self.block_places.pop()
                if tag in CELLS:
                    self.cell_places.pop()

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if tag == "br":
            self.handle_data(" ")
        if tag == "hr":
            self.begins = True
        if tag in VOID or tag in ("html", "body", "head") and self.places[tag]:
            return
        if tag in BLOCKS:
            self.begins = True
            block = self.open[self.block_places[-1]].tag
            if block == "p":
                self._end(self.block_places[-1])
            for ended, by in ENDED_BY.items():
                # An item of an inner list, or a cell of an inner table, leaves the outer one open.
                outer = max(self.cell_places[-1], *(self.places[x][-1] for x in ("ul", "ol", "dl") if self.places[x]), 0)
                if tag in by and self.places[ended] and self.places[ended][-1] >= outer:
                    self._end(self.places[ended][-1])
        element = Element(tag, self.open[-1], _kind(tag, dict(attributes)) if attributes or tag in NEVER_TEXT | OTHER_PARTS else "")
        self.places[tag].append(len(self.open))
        if tag in BLOCKS:
            self.block_places.append(len(self.open))
            if tag in CELLS:
                self.cell_places.append(len(self.open))
        self.open.append(element)
        self.elements.append(element)

    def handle_endtag(self, tag: str) -> None:
        barrier = self.block_places[-1] + 1 if tag not in BLOCKS else 0 if tag in CELLS else self.cell_places[-1]
        if self.places[tag] and self.places[tag][-1] >= barrier:
            self._end(self.places[tag][-1])

    def handle_data(self, data: str) -> None:
        if self.begins:
            self.blocks.append((self.open[self.block_places[-1]], []))
            self.begins = False
        self.blocks[-1][1].append((self.open[-1], data))


def _hide_other_parts(elements: list[Element]) -> None:
    """Marks what is not the article, with all it holds.

    A part that holds an article or the page's main element is a frame around
    them, whatever it is called; comments are comments even so."""
    for e in reversed(elements[1:]):
        frame = e.has_article and e.kind == "other"
        if e.tag == "header" and not frame:
            frame = e.parent.tag in ("article", "main") and e.has_title
        if frame:
            e.kind = ""
        if not e.kind:
            e.parent.has_article |= e.has_article or e.tag in ("article", "main")
            e.parent.has_title |= e.has_title or e.tag == "h1"
    for e in elements[1:]:
        e.hidden = bool(e.kind) or e.parent.hidden


def main_text(html: str) -> str:
    """The blocks of a page's article, one a line; empty if it has none."""
    page = PageTree(html)
    _hide_other_parts(page.elements)
    blocks = []
    for holder, pieces in page.blocks:
        text = " ".join("".join(data for e, data in pieces if not e.hidden).split())
        if text:
            linked = sum(len(data) for e, data in pieces if e.in_link and not e.hidden)
            blocks.append((holder, text, min(linked, len(text))))
    for holder, text, linked in blocks:
        points = (1 + len(_COMMAS.findall(text)) + len(text) / 100) * (1 - linked / len(text))
        holder.chars += len(text)
        holder.linked += linked
        e = holder.parent if holder.tag in PROSE and holder.parent else holder
        for _ in range(LEVELS):
            if e is None:
                break
            e.points += points
            points /= 2
            e = e.parent
    for e in reversed(page.elements[1:]):
        e.parent.chars += e.chars
        e.parent.linked += e.linked
        e.parent.links += e.links + (e.tag == "a")
    if not blocks:
        return ""
    best = max((e for e in page.elements if e.chars), key=lambda e: e.points * (1 - e.linked / e.chars))
    _keep_with_siblings(best, page.elements)
    for e in page.elements[1:]:
        menu = e.tag in HOLDERS and e.links > 2 and e.mostly_links(0.7)
        e.kept |= e.parent.kept and not menu
    return "\n".join(text for holder, text, _ in blocks if holder.kept)


def _keep_with_siblings(best: Element, elements: list[Element]) -> None:
    """Marks the article's element, and those beside it that belong to the text."""
    e = best
    while e is not None and e.tag not in ("article", "main"):
        e = e.parent
    whole, best = e is not None, e or best
    best.kept = True
    for e in elements:
        if e.parent is best.parent and e.chars and not e.hidden and not e.mostly_links(0.3):
            scores = e.points >= SIBLING_SHARE * best.points > 0
            if whole:
                e.kept |= e.tag == best.tag and scores
            else:
                e.kept |= scores or e.tag == "h1" or e.has_title or e.tag in PROSE and e.chars >= 80


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [main_text(page.decode()) for page in texts(batch.column("html"))]
        yield record_batch(kept=batch.column("kept"), text=pa.array(found, pa.string()))


def extract_main_text(pages: DataFrame, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The columns ``keep`` of each row of ``pages``, with ``text`` and ``n_chars``.

    Every row gives one row, repeated ones too.  A null or empty page, or one with
    nothing but menus and the like, has an empty text.  Character references are
    decoded, white space within a block is one space, and blocks are joined by line ends.
    """
    ship_package(pages.sparkSession)
    given = pages.select(F.struct(*keep).alias("kept"), F.col(html_col).alias("html"))
    kept = given.schema["kept"].dataType.simpleString()
    found = given.mapInArrow(_extract, f"kept {kept}, text string")
    return found.select("kept.*", "text", F.length("text").cast("long").alias("n_chars"))
