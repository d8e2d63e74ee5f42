"""The main text of web pages, found by scoring the page's tree.

Paragraphs give points for their length and commas to the elements around
them, halved and thirded on the way up; a container's points are discounted by
the share of its text that is links. The best container is kept with its
good siblings; menus, adverts, forms, comments and the like never count. Forms
and names such as "sidebar" also stand on wrappers of the whole page, so what
they mean is decided when the tree is complete.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.staging import read_corpus
from shoplens.session import ship_library

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
             "strong sub sup time tt u var wbr".split())
#: Elements whose text is never main text.
NOISE = set("head title script style noscript template nav footer aside button select textarea input iframe "
            "object svg math canvas audio video menu dialog".split())
#: Words in class, id and role that mark the same, as a form does, unless the element wraps the main text.
NOISE_NAMES = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent "
    "gdpr notice alert popup modal newsletter subscribe signup sidebar sidebars rail nav navbar navigation menu menus "
    "breadcrumb breadcrumbs footer header masthead comment comments disqus reply replies responses related recommended "
    "share sharing social toolbar widget pagination pager search contentinfo complementary".split())
MAIN = {"article", "main"}
KEEPS_NAME = MAIN | {"html", "body"}
CLOSES_ITSELF = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
                 "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
PARAGRAPHS = {"p", "pre", "blockquote", "td", "li", "dd"}


class Node:
    __slots__ = ("tag", "parent", "start", "end", "links", "points", "noise", "doubtful", "tells", "wraps", "weight", "direct", "block")

    def __init__(self, tag: str, parent: Node | None, start: int, noise: bool, doubtful: bool = False):
        self.tag, self.parent, self.start, self.end, self.noise = tag, parent, start, -1, noise
        self.doubtful, self.tells, self.wraps = doubtful, False, False
        self.links, self.points, self.weight, self.direct = 0, 0.0, 0.0, 0
        self.block: Node = parent.block if parent and tag in INLINE else self  # the element of its line or paragraph


class Page(HTMLParser):
    """Builds the tree; ``texts`` holds the visible text in page order, a node covers ``texts[start:end]``."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.texts: list[str] = []
        self.owners: list[Node] = []
        self.closed: list[Node] = []
        self.root = self.top = Node("root", None, 0, False)
        self.open = Counter()  # how many elements of each tag are open
        self.nodes = [self.root]
        self.feed(html)
        self.close()
        while self.top:
            self._close_top()
        self._measure()
        if any(node.doubtful for node in self.nodes):
            self._settle_doubts()
            self._measure()
        for node in self.closed:
            if node.tag not in INLINE and not node.noise:
                self._score(node)

    def _add(self, text: str, owner: Node) -> None:
        if not owner.noise:
            self.texts.append(text)
            self.owners.append(owner)

    def _close_top(self) -> None:
        node = self.top
        node.end = len(self.texts)
        self.top = node.parent
        self.open[node.tag] -= 1
        self.closed.append(node)
        if node.tag not in INLINE:
            self._add(" ", node)

    def _measure(self) -> None:
        """Sizes of text and links from all text that is not noise."""
        for node in self.nodes:
            node.links = node.direct = 0
        for text, node in zip(self.texts, self.owners):
            node.direct += len(text.strip())
        for node in self.closed:  # an element comes after those inside it
            if node.tag == "a":
                node.links += node.direct
            if node.parent:
                node.parent.links += node.links
                if node.tag in INLINE:
                    node.parent.direct += node.direct
        for node in self.nodes:
            if node.tag in INLINE:
                node.direct = 0

    def _settle_doubts(self) -> None:
        """Decide which forms and elements with a noise name are noise, and blank their text.

        Such an element is a wrapper if it holds a main element or an article that is
        not much smaller than the page's largest; comments marked up as articles do
        not count. Where no article or main element stands outside of them, the one
        with most of the page's paragraph points is a wrapper too; points in a
        smaller element that is noise do not count for it.
        """
        own = {node: self._points(node) * (1 - min(1.0, node.links / max(1, self._size(node))))
               for node in self.closed if node.tag in PARAGRAPHS or node.direct}
        inside: dict[Node, float] = {}
        for node in self.closed:
            inside[node] = inside.get(node, 0.0) + own.get(node, 0.0)
            if node.parent:
                inside[node.parent] = inside.get(node.parent, 0.0) + inside[node]
        telling = [node for node in self.nodes if node.tells and not node.noise]
        least, most = max((inside[node] for node in telling), default=0.0) / 5, inside[self.root] / 2
        for node in telling:
            above = node.parent
            while above and not above.doubtful:
                above = above.parent
            if not above:
                most = float("inf")
            if node.tag == "main" or inside[node] >= least:
                while node and not node.wraps:
                    node.wraps, node = True, node.parent
        for node in self.closed:
            node.weight += own.get(node, 0.0)
            if node.doubtful and not node.wraps and node.weight <= most:
                node.noise = True
            elif node.parent:
                node.parent.weight += node.weight
        for node in self.nodes:
            node.noise = node.noise or node.parent is not None and node.parent.noise
        self.texts = ["" if owner.noise else text for text, owner in zip(self.texts, self.owners)]

    def _size(self, node: Node) -> int:
        return sum(map(len, self.texts[node.start : node.end])) if node.tag in PARAGRAPHS else node.direct

    def _points(self, node: Node) -> float:
        text = "".join(self.texts[node.start : node.end]) if node.tag in PARAGRAPHS else ""
        size = len(text) or node.direct
        return (1 + text.count(",") + min(size / 100, 3)) * min(size / 25, 1)

    def _score(self, node: Node) -> None:
        if not (node.tag in PARAGRAPHS or node.direct):
            return
        points = self._points(node)
        if node.direct and node.tag not in PARAGRAPHS:
            node.points += points
        above, level = node.parent, 1
        while above and level <= 3:
            above.points += points / level
            above, level = above.parent, level + 1

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in INLINE:
            self._add(" ", self.top)
            ends = CLOSES_ITSELF.get(tag, {"p"} if tag not in VOID else ())
            node = self.top.block
            if node.tag in ends:
                while self.top is not node.parent:
                    self._close_top()
        if tag in VOID:
            return
        noise = self.top.noise or tag in NOISE
        named = False
        if not noise:
            for name, value in attrs:
                if name in ("class", "id", "role"):
                    named = named or not NOISE_NAMES.isdisjoint(re.split(r"[^a-z0-9]+", (value or "").lower()))
                elif tag not in KEEPS_NAME:
                    noise = noise or name == "hidden" or name == "style" and bool(re.search(r"display\s*:\s*none", value or ""))
            noise = noise or tag == "header" and not any(self.open[t] for t in MAIN)
        self.top = Node(tag, self.top, len(self.texts), noise, not noise and (tag == "form" or named and tag not in KEEPS_NAME))
        self.top.tells = tag == "main" or tag == "article" and not named
        self.nodes.append(self.top)
        self.open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        node = self.top if self.open[tag] > 0 else None
        while node and node.tag != tag:
            if tag in INLINE and node.tag not in INLINE:
                return
            node = node.parent
        if node:
            while self.top is not node.parent:
                self._close_top()

    def handle_data(self, data: str) -> None:
        self._add(data, self.top)

    def words(self, node: Node) -> list[str]:
        return "".join(self.texts[node.start : node.end]).split()


def main_text(html: str | None) -> str:
    """The main text of one page; its white space is single spaces."""
    if not html:
        return ""
    page = Page(html)
    sizes = [0]
    for text in page.texts:
        sizes.append(sizes[-1] + len(text))

    def score(node: Node) -> float:
        size = sizes[node.end] - sizes[node.start]
        return node.points * (1 - min(1.0, node.links / size)) if size else 0.0

    boxes = [n for n in page.nodes if not n.noise and n.tag not in INLINE and n.tag not in PARAGRAPHS]
    best = max(boxes, key=score)
    if score(best) <= 0:
        return ""
    inner = best
    while inner and inner.tag not in MAIN:
        inner = inner.parent
    best = inner or best
    least = max(1.0, score(best) / 5)
    kept = [n for n in page.nodes if n is best or not n.noise and n.parent is best.parent and best.parent and (
        score(n) >= least or n.tag == "p" and best.tag not in MAIN and n.links < 0.25 * (sizes[n.end] - sizes[n.start]))]
    return " ".join(word for node in kept for word in page.words(node))


def _main_texts(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in pages:
        yield batch.map(main_text, na_action=None)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``main_text`` of the column ``html``; null and empty pages, and pages of menus only, give ''.

    An input column of that name is replaced.
    """
    ship_library(pages.sparkSession)
    return pages.withColumn("main_text", F.pandas_udf(_main_texts, "string")("html"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select(
        "page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
