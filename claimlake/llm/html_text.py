"""Extracting the main text of web pages by a minimum cut.

A page becomes a row of text blocks.  A linear score says how much each block
looks like content or boilerplate; its size becomes the capacity of an edge to
one of two terminals.  Edges between neighbouring blocks, and between blocks
and the element that holds them, make it costly to label what belongs together
differently.  The minimum cut is the cheapest labelling.
"""

from __future__ import annotations

import math
import re
from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SILENT = frozenset("head script style noscript template svg annotation annotation-xml iframe object canvas audio video select datalist textarea".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre search section summary table tbody td "
    "tfoot th thead tr ul".split()
)
#: Tags that end when one of the listed tags opens inside them.
CLOSED_BY = {
    "p": BLOCKS - {"button"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "tbody", "tfoot"},
    "td": {"td", "th", "tr", "tbody", "tfoot"},
    "th": {"td", "th", "tr", "tbody", "tfoot"},
    "head": {"body", "main", "article", "div", "p", "nav", "header"},
}
#: Elements that keep an open tag outside them open.
SCOPES = frozenset("table ul ol dl article section div body html main aside nav header footer form blockquote td th".split())

CONTENT_TAGS = frozenset("article main".split())
ASIDE_TAGS = frozenset("nav footer aside menu dialog button search".split())
FORM_TAGS = frozenset("form fieldset".split())
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar toolbar".split())
#: Words in class names and ids that mark what surrounds an article, and the article itself.
ASIDE_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promoted promotion banner cookie cookies consent "
    "gdpr notice notices alert popup modal overlay newsletter subscribe subscription signup login comment comments disqus reply "
    "replies respond sidebar side aside menu nav navbar navigation breadcrumb breadcrumbs footer masthead topbar toolbar related "
    "recommended recommendations share sharing social widget pagination pager copyright legal form search".split()
)
CONTENT_WORDS = frozenset("article content entry main post story text".split())

#: Weights of the score, positive for content.
START, PER_WORD, PER_LINK, SENTENCE = -1.5, 0.8, -5.0, 0.5
IN_CONTENT, NAMED_CONTENT, IN_ASIDE, NAMED_ASIDE, IN_HEADER, HEADING = 5.0, 1.5, -40.0, -8.0, -9.0, 1.0
#: Smoothness between neighbours, less with every step between them in the page's tree, and within an element.
NEIGHBOURS, SAME_ELEMENT = 2.0, 1.5
UNIT = 1000


@dataclass
class Element:
    tag: str
    number: int
    above: Element | None = None
    silent: bool = False
    names: set[str] = field(default_factory=set)
    article: bool = False
    in_article: bool = False
    aside: bool = False
    #: Characters below the element outside links, and those of them in articles.
    text: int = 0
    article_text: int = 0
    prior: float = 0.0
    in_content: bool = False


@dataclass
class Block:
    holder: Element
    path: tuple[int, ...]
    text: list[str] = field(default_factory=list)
    linked: int = 0
    heading: bool = False


class BlockReader(HTMLParser):
    """Splits a page into text blocks and notes what surrounds each."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.elements = [Element("", 0)]
        self.stack = self.elements[:]
        self.links = 0
        self.fresh = True

    def handle_starttag(self, tag: str, attrs) -> None:
        if tag in BLOCKS:
            self.fresh = True
        if tag in VOID:
            if tag == "br":
                self.handle_data(" ")
            return
        for k in range(len(self.stack) - 1, 0, -1):
            if tag in CLOSED_BY.get(self.stack[k].tag, ()):
                self._close(k)
                break
            if self.stack[k].tag in SCOPES:
                break
        above = self.stack[-1]
        given = {k: v or "" for k, v in attrs}
        names = [words_of_name(name) for name in f"{given.get('class', '')} {given.get('id', '')}".split()]
        hidden = "hidden" in given or given.get("aria-hidden") == "true" or "display:none" in given.get("style", "").replace(" ", "")
        e = Element(tag, len(self.elements), above, above.silent or tag in SILENT, set().union(*names), is_article(tag, names))
        e.in_article = above.in_article or e.article
        e.aside = tag in ASIDE_TAGS or given.get("role", "").lower() in ASIDE_ROLES or hidden
        self.elements.append(e)
        self.stack.append(e)
        self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.fresh = True
        for k in range(len(self.stack) - 1, 0, -1):
            if self.stack[k].tag == tag:
                self._close(k)
                return

    def _close(self, k: int) -> None:
        self.links -= sum(e.tag == "a" for e in self.stack[k:])
        del self.stack[k:]

    def handle_data(self, data: str) -> None:
        if self.stack[-1].silent:
            return
        if self.fresh:
            if data.isspace():
                return
            holders = [e for e in self.stack if e.tag in BLOCKS or not e.tag]
            self.blocks.append(Block(holders[-1], tuple(e.number for e in holders[-8:]), heading=holders[-1].tag[:1] == "h" and holders[-1].tag[1:].isdigit()))
            self.fresh = False
        self.blocks[-1].text.append(data)
        if self.links:
            self.blocks[-1].linked += len(data)
        else:
            self.stack[-1].text += len(data)
            self.stack[-1].article_text += len(data) if self.stack[-1].in_article else 0

    def close(self) -> None:
        """Ends the page and rates all elements, each after the one around it."""
        super().close()
        for e in reversed(self.elements[1:]):
            e.above.text += e.text
            e.above.article_text += e.article_text
        for e in self.elements[1:]:
            self._rate(e, e.above)

    def _holds_page(self, e: Element) -> bool:
        """Whether an element holds most of the page's text or its article, whatever its name says."""
        page = self.elements[0]
        elsewhere = page.article_text - e.article_text
        return (2 * e.text > page.text and 4 * elsewhere < e.text) or (e.article_text > elsewhere and 4 * e.article_text > page.text)

    def _rate(self, e: Element, above: Element) -> None:
        """Sets what an element and those around it add to the score of blocks in it, and whether these lie in content."""
        e.prior, e.in_content = above.prior, above.in_content
        if e.tag in ("html", "body"):
            return
        if e.article or (e.tag in CONTENT_TAGS and self._holds_page(e)):
            e.prior += 0.0 if above.in_content else IN_CONTENT
            e.in_content = True
        elif e.aside:
            e.prior += IN_ASIDE
        elif (e.tag in FORM_TAGS or e.names & ASIDE_WORDS) and not self._holds_page(e):
            e.prior += NAMED_ASIDE - (IN_CONTENT if above.in_content else 0.0)
            e.in_content = False
        elif (e.tag == "header" or "header" in e.names) and not self._holds_page(e):
            e.prior += 0.0 if above.in_content else IN_HEADER
        elif e.names & CONTENT_WORDS and not above.in_content:
            e.prior += NAMED_CONTENT


def words_of_name(name: str) -> set[str]:
    """Lower-case words of a class name or id, which hyphens, digits or capitals part."""
    return set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower()))


def is_article(tag: str, names: Sequence[set[str]]) -> bool:
    """Whether an element is an article by its tag, and not only a comment or the like by its names."""
    return tag in CONTENT_TAGS and (
        not any(n & ASIDE_WORDS for n in names) or any(n & CONTENT_WORDS and not n & ASIDE_WORDS for n in names)
    )


def score(block: Block, text: str) -> float:
    """How much a block looks like content; below zero it looks like boilerplate."""
    linked = min(1.0, block.linked / max(1, len(text)))
    own = START + PER_WORD * math.log1p(len(text.split())) + SENTENCE * (text[-1] in ".!?:…\"”") + HEADING * block.heading
    return own + (PER_LINK / 4 if block.holder.in_content else PER_LINK) * linked + block.holder.prior


class Network:
    """A flow network with undirected edges; node 0 is the source and node 1 the sink."""

    def __init__(self, nodes: int):
        self.edges: list[list[int]] = [[] for _ in range(nodes)]
        self.to: list[int] = []
        self.room: list[int] = []

    def connect(self, a: int, b: int, there: int, back: int) -> None:
        for start, end, room in ((a, b, there), (b, a, back)):
            self.edges[start].append(len(self.to))
            self.to.append(end)
            self.room.append(room)

    def _levels(self) -> list[int]:
        levels, waiting = [-1] * len(self.edges), deque([0])
        levels[0] = 0
        while waiting:
            node = waiting.popleft()
            for e in self.edges[node]:
                if self.room[e] and levels[self.to[e]] < 0:
                    levels[self.to[e]] = levels[node] + 1
                    waiting.append(self.to[e])
        return levels

    def source_side(self) -> list[bool]:
        """Which nodes a minimum cut leaves with the source (maximum flow along shortest paths)."""
        while (levels := self._levels())[1] >= 0:
            at, path = [0] * len(self.edges), []
            while True:
                node = self.to[path[-1]] if path else 0
                if node == 1:
                    flow = min(self.room[e] for e in path)
                    for e in path:
                        self.room[e] -= flow
                        self.room[e ^ 1] += flow
                    del path[next(k for k, e in enumerate(path) if not self.room[e]) :]
                    continue
                while at[node] < len(self.edges[node]):
                    e = self.edges[node][at[node]]
                    if self.room[e] and levels[self.to[e]] == levels[node] + 1:
                        path.append(e)
                        break
                    at[node] += 1
                else:
                    if not path:
                        break
                    path.pop()
                    at[self.to[path[-1]] if path else 0] += 1
        return [level >= 0 for level in levels]


def content_blocks(blocks: Sequence[Block], texts: Sequence[str]) -> list[bool]:
    """Label of each block by the minimum cut; True is content."""
    holders = {number: k for k, number in enumerate(dict.fromkeys(b.path[-2] if len(b.path) > 1 else 0 for b in blocks))}
    first = 2 + len(blocks)
    network = Network(first + len(holders))
    for k, (block, text) in enumerate(zip(blocks, texts, strict=True)):
        cost = round(UNIT * score(block, text))
        network.connect(0, 2 + k, max(cost, 0), 0)
        network.connect(2 + k, 1, max(-cost, 0), 0)
        held = round(UNIT * SAME_ELEMENT)
        network.connect(2 + k, first + holders[block.path[-2] if len(block.path) > 1 else 0], held, held)
        if k:
            shared = len(set(block.path) & set(blocks[k - 1].path))
            near = round(UNIT * NEIGHBOURS / (1 + len(block.path) + len(blocks[k - 1].path) - 2 * shared))
            network.connect(1 + k, 2 + k, near, near)
    return network.source_side()[2:first]


def main_text(html: str) -> str:
    """The article of a page: its blocks in order, joined by an empty line.

    White space inside a block becomes one space.  A page without content
    gives the empty text.
    """
    reader = BlockReader()
    reader.feed(html)
    reader.close()
    found = [(b, text) for b in reader.blocks if (text := " ".join("".join(b.text).split()))]
    if not found:
        return ""
    blocks, texts = zip(*found, strict=True)
    return "\n\n".join(t for t, kept in zip(texts, content_blocks(blocks, texts), strict=True) if kept)


def extract_text(html: Column) -> Column:
    """Main text of an HTML column; null and empty pages give the empty text."""

    @F.pandas_udf("string")
    def text(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p or "") for p in pages], dtype=object)

    return text(html)
