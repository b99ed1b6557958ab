"""The main text of web pages, found by scoring the tree of their elements.

Paragraphs earn points for their length and their commas and pass them on to
the elements around them. An element full of links is a menu, so its points are
discounted by the share of its text that is link text. The element with the
most points holds the article, or its largest part; everything else on the page
that is neither furniture nor mostly links belongs to it too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements whose text is never part of an article.
SKIPPED = frozenset(
    "script style noscript template head title nav footer aside form button select option textarea label iframe "
    "object svg canvas audio video dialog menu".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: A new one of these ends an open one of the same row.
ENDS = {
    "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr", "td", "th"]), "td": frozenset(["td", "th"]), "th": frozenset(["td", "th"]),
}
#: Words in a class or id that mark what stands around an article, and those that mark the article.
AROUND = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus discussion footer header login masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo promoted promotion related recommended replies reply respond share sharing sidebar signup "
    "skip social sponsor sponsored subscribe toolbar widget".split()
)
INSIDE = frozenset("article body content entry main post story text".split())
#: Words that turn a class such as ``has-sidebar`` or ``comments-open`` into a note on the layout of the page.
LAYOUT = frozenset("has have no not with without open opened closed enabled disabled allowed".split())
SIDES = frozenset(["left", "right"])
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Text of an element from this length on is taken for a sentence, not for a label.
SENTENCE = 25
START_POINTS = {"article": 25.0, "main": 15.0, "section": 3.0, "div": 3.0, "blockquote": 3.0}


class LinkText(str):
    """A run of text inside a link."""

    __slots__ = ()


def named_around(value: str) -> bool:
    """Whether a class or id names furniture of the page, judged name by name."""
    names = [{p.lower() for p in NAME_PARTS.findall(name)} for name in value.split()]
    # Beside a plain "content", "sidebar-right" tells where the sidebar stands.
    layout = LAYOUT | SIDES if any(len(parts) == 1 and parts <= INSIDE for parts in names) else LAYOUT
    around = [parts for parts in names if parts & AROUND and not parts & layout]
    if any(parts & {"comment", "comments", "sidebar"} for parts in around):
        return True
    return bool(around) and not any(parts & INSIDE for parts in names)


class Element:
    """A block element with its child elements and runs of text in page order."""

    __slots__ = ("tag", "parent", "children", "skipped", "in_article", "points", "letters", "link_letters")

    def __init__(self, tag: str, parent: Element | None, skipped: bool = False) -> None:
        self.tag, self.parent, self.skipped = tag, parent, skipped
        self.in_article = tag == "article" or parent is not None and parent.in_article
        self.children: list[Element | str] = []
        self.points = START_POINTS.get(tag, 0.0)
        self.letters = self.link_letters = 0


def stands_around(tag: str, attributes: list[tuple[str, str | None]], in_article: bool) -> bool:
    """Whether an element is furniture of the page by its tag, role, class or id."""
    if tag in SKIPPED or (tag == "header" and not in_article):
        return True
    for name, value in attributes:
        if name in ("class", "id") and value and tag not in ("html", "body", "main"):
            if named_around(value):
                return True
        elif name == "hidden" or (name == "aria-hidden" and value == "true"):
            return True
        elif name == "role" and value in ("navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert"):
            return True
    return False


class TreeBuilder(HTMLParser):
    """Builds the tree of block elements; inline elements only tell link text from other text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("body", None)
        self.link: Element | None = None
        self.open: Counter[str] = Counter()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Read ``<![...`` as a comment, up to the next ``>`` where it is none of the known kinds."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.rawdata.find(">", i) + 1 or -1

    def close(self) -> None:
        super().close()
        while self.at.parent:
            self.leave()

    def leave(self) -> None:
        """Go up from an element, adding its text lengths to its parent's."""
        done, self.at = self.at, self.at.parent
        self.open[done.tag] -= 1
        if done is self.link:
            self.link = None
        if not done.skipped:
            self.at.letters += done.letters
            self.at.link_letters += done.link_letters

    def close_open(self, tags: frozenset[str], within: frozenset[str]) -> None:
        """Close the nearest open element with one of ``tags``, if nothing of ``within`` lies between."""
        if not any(self.open[tag] for tag in tags):
            return
        node = self.at
        while node.parent and node.tag not in tags:
            if node.tag in within:
                return
            node = node.parent
        if node.parent:
            while self.at is not node:
                self.leave()
            self.leave()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            # A new link ends an open one, and an anchor without an address is no link.
            self.link = self.at if any(name == "href" for name, _ in attrs) else None
        if tag in VOID:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        if tag in INLINE or tag in ("html", "body"):
            return
        if self.at.tag == "p" or tag == "p":
            self.close_open(frozenset(["p"]), frozenset(["td", "th", "li", "div", "article", "section"]))
        if tag in ENDS:
            self.close_open(ENDS[tag], frozenset(["ul", "ol", "dl", "table"]))
        child = Element(tag, self.at, self.at.skipped or stands_around(tag, attrs, self.at.in_article))
        self.at.children.append(child)
        self.at = child
        self.open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.link = None
        elif tag not in INLINE and tag not in VOID and tag not in ("html", "body"):
            self.close_open(frozenset([tag]), frozenset())

    def handle_data(self, data: str) -> None:
        if self.at.skipped:
            return
        self.at.children.append(LinkText(data) if self.link else data)
        size = len(data) if not self.link and "  " not in data else len(" ".join(data.split()))
        self.at.letters += size
        self.at.link_letters += size if self.link else 0


def link_share(element: Element) -> float:
    return element.link_letters / element.letters if element.letters else 0.0


def own_text(element: Element) -> str:
    return "".join(c for c in element.children if isinstance(c, str))


def pass_points(root: Element) -> list[Element]:
    """Let every element with text of its own give points to the elements around it; returns all elements."""
    elements, waiting = [], [root]
    while waiting:
        element = waiting.pop()
        if element.skipped:
            continue
        elements.append(element)
        waiting += [c for c in element.children if not isinstance(c, str)]
        text = own_text(element)
        if len(text) < SENTENCE or element.tag in HEADINGS or not text.strip():
            continue
        points = (1 + text.count(",") + len(text) / 100) * (1 - link_share(element))
        holder = element if element.tag in START_POINTS or not element.parent else element.parent
        share = 1.0
        while holder and share > 0.1:
            holder.points += points * share
            holder, share = holder.parent, share / 2
    return elements


def score(element: Element) -> float:
    return element.points * (1 - link_share(element))


def mostly_links(run: list[str]) -> bool:
    """Whether more than half of a run of text is link text."""
    sizes = [(len(" ".join(text.split())), isinstance(text, LinkText)) for text in run]
    return 2 * sum(size for size, linked in sizes if linked) > sum(size for size, _ in sizes)


def skip_menus(best: Element) -> None:
    """Skip what is mostly links around the element with the most points, on every level of the page.

    In an element that is mostly links, sentences outside the links stay; its labels go with the links.
    """
    needed = max(10.0, 0.2 * score(best))
    inside = best
    waiting: list[tuple[Element, Element | None]] = []
    while inside.parent:
        waiting.append((inside.parent, inside))
        inside = inside.parent
    while waiting:
        holder, inside = waiting.pop()
        kept: list[Element | str] = []
        for is_text, group in groupby(holder.children, lambda c: isinstance(c, str)):
            members = list(group)
            if is_text:
                if not mostly_links(members) and (inside or len("".join(members).strip()) >= SENTENCE):
                    kept += members
                else:
                    kept.append(Element("hr", holder))
                continue
            kept += members
            for c in members:
                if c is inside or c.skipped or score(c) >= needed or inside and c.tag in HEADINGS:
                    continue
                if link_share(c) > 0.5:
                    waiting.append((c, None))
                elif not inside and c.letters - c.link_letters < SENTENCE:
                    c.skipped = True
        holder.children = kept


def blocks_of(element: Element) -> list[str]:
    """Texts of an element in page order, cut wherever a block begins or ends."""
    blocks: list[str] = []
    waiting: list[Element | str | None] = [element]
    run: list[str] = []
    while waiting:
        node = waiting.pop()
        if isinstance(node, str):
            run.append(node)
            continue
        if run:
            blocks.append("".join(run))
            run = []
        if node is not None and not node.skipped:
            waiting.append(None)
            waiting += reversed(node.children)
    return blocks + ["".join(run)]


def main_text(html: str) -> str:
    """The article of a page; empty if the page has no text outside its furniture."""
    tree = TreeBuilder()
    tree.feed(html)
    tree.close()
    best = max(pass_points(tree.root), key=score)
    # An <article> is kept whole, and what stands beside it is judged like everything else on the page.
    whole = best
    while whole and whole.tag not in ("article", "main"):
        whole = whole.parent
    skip_menus(whole or best)
    texts = (" ".join(block.split()) for block in blocks_of(tree.root))
    return " ".join(t for t in texts if t)


def extract_text(html: Column) -> Column:
    """The main text of whole pages.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by one space in page order. Menus, headers,
    footers, sidebars, notices, adverts, forms, scripts and reader comments are
    left out. Unclosed and misplaced tags are read as browsers do. Null and empty
    pages give an empty text.
    """

    def extract(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in arrays:
            yield pa.array([main_text(p.as_py() or "") for p in pages], pa.string())

    return F.arrow_udf(extract, "string")(html)
