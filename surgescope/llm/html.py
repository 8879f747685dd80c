"""Extract the main text of web pages by minimum-cut labelling.

A page is cut into sections of text. For each, a small classifier on markup,
link density and length gives the cost of calling it article and of calling it
boilerplate. Sections that follow each other or share a parent also pay for
being labelled differently. A minimum cut between the two labels has the least
total cost, so a doubtful section goes with its surroundings.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgescope.llm.common import text_batches
from surgescope.session import ship_package

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|title|textarea|select|svg|iframe)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<more>(?:[^>"']|"[^"]*"|'[^']*')*+)>"""
    r"|<[/!?a-z][^>]*+>",
    re.IGNORECASE | re.DOTALL,
)
#: Elements inside a line of text; all others start a new block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that group blocks into sections.
SECTIONS = frozenset("address article aside blockquote body center details dialog div fieldset figure footer form header main menu nav ol section table ul".split())
BOILERPLATE = frozenset("aside button dialog fieldset footer form header menu nav".split())
ARTICLE = frozenset("article main".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs byline comment comments consent contentinfo cookie cookies copyright disqus "
    "footer form header login masthead menu modal nav navbar navigation newsletter notice notification notifications pagination popup promo promoted "
    "promotion related replies reply search share sharing sidebar signup skip social sponsor sponsored subscribe tags toc toolbar widget".split()
)
#: Of these names, those of places that hold other articles or comments once the page's own article has begun.
ELSEWHERE = frozenset(
    "ad ads advert advertisement advertising comment comments disqus footer nav promo promoted promotion related replies sidebar sponsor sponsored widget".split()
)
#: Elements around the whole page or article, whose names tell of its layout.
WHOLE = frozenset("html body main".split())
ARTICLE_NAMES = frozenset("article body content entry main post story text".split())
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Class names that tell of a state or a topic, such as has-sidebar, comments-open or tag-social, not of what the element is.
STATE = re.compile(r"(?:has|with|no|is|show|hide|tag|category)[-_]\S+|\S+[-_](?:open|closed|enabled|disabled|on|off)", re.IGNORECASE)

#: Cost of a label that the markup speaks against, and of separating sections that touch or share a parent.
MARKED, TOUCH, PARENT = 20.0, 1.0, 0.5
#: What forms and names count for on a page that would otherwise have no article: less than a long text does.
WEAK = 1.5


@dataclass
class Section:
    """Blocks that follow each other in the same element."""

    element: int
    parent: int
    article: float
    boilerplate: float
    blocks: list[str] = field(default_factory=list)
    linked: int = 0

    def costs(self) -> tuple[float, float]:
        """What it costs to call this section article, and to call it boilerplate."""
        chars = sum(map(len, self.blocks))
        links = self.linked / max(chars, 1)
        return self.boilerplate + 3 * links, self.article + (1 - links) * min(chars / 100, 3.0)


def _hints(tag: str, more: str, inside: bool, begun: bool, named: float) -> tuple[float, float, float]:
    """Evidence for article and for boilerplate in an element's name, class, id and role.

    The last number is the evidence for boilerplate that also holds for an
    article or main element inside. A form or a name such as has-sidebar may
    wrap the page's article, so it does not. Forms and names count for ``named``.
    """
    article = MARKED / 4 if tag in ARTICLE else 0.0
    boilerplate = MARKED if tag in BOILERPLATE and not (inside and tag == "header") else 0.0
    firm = boilerplate
    if tag in ("form", "fieldset"):
        boilerplate, firm = named, 0.0
    if more:
        words = {w.lower() for names in NAMES.findall(more) for w in NAME.findall(STATE.sub(" ", names.strip("\"'")))}
        if words & BOILERPLATE_NAMES and tag not in WHOLE:
            boilerplate = max(boilerplate, named)
            if begun and words & ELSEWHERE:
                firm = MARKED
        elif words & ARTICLE_NAMES:
            article = max(article, MARKED / 8)
    return article, boilerplate, firm


class Open(NamedTuple):
    """An element that is not closed yet, with the evidence it and those around it give."""

    tag: str
    article: float
    boilerplate: float
    firm: float  # evidence for boilerplate that also holds in articles inside
    section: int
    parent: int


def sections(html: str, named: float = MARKED) -> list[Section]:
    """The text of a page, block by block, grouped by the element it stands in."""
    found: list[Section] = []
    stack = [Open("", 0.0, 0.0, 0.0, 0, -1)]
    opened: Counter[str] = Counter()
    begun = False
    text, linked, number, at, links = [], 0, 0, 0, 0

    def flush() -> None:
        nonlocal linked
        block = " ".join("".join(text).split())
        if block:
            top = stack[-1]
            if not found or found[-1].element != top.section or found[-1].boilerplate != top.boilerplate:
                found.append(Section(top.section, top.parent, top.article, top.boilerplate))
            found[-1].blocks.append(block)
            found[-1].linked += min(linked, len(block))
        text.clear()
        linked = 0

    def add(piece: str) -> None:
        nonlocal linked
        piece = unescape(piece) if "&" in piece else piece
        text.append(piece)
        linked += len(piece) * (links > 0)

    for m in MARKUP.finditer(html):
        if m.start() > at:
            add(html[at : m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag == "a":
            links = int(not m["end"])
        if tag in INLINE:
            if tag == "br":
                text.append(" ")
            continue
        flush()
        if m["end"]:
            begun = begun or tag == "main"
            # Everything inside the element ends with it; an end without a start ends nothing.
            while opened[tag]:
                closed = stack.pop().tag
                opened[closed] -= 1
                if closed == tag:
                    break
        elif tag not in VOID:
            links = 0
            if tag in ("p", "li", "td", "th", "tr", "dd", "dt", "option") and stack[-1].tag == tag or stack[-1].tag == "p":
                opened[stack.pop().tag] -= 1
            number += 1
            top = stack[-1]
            article, boilerplate, firm = _hints(tag, m["more"], top.article > 0, begun, named)
            begun = begun or tag == "article"
            inherited = top.firm if tag in ARTICLE else top.boilerplate
            place = (number, top.section) if tag in SECTIONS else (top.section, top.parent)
            stack.append(Open(tag, max(article, top.article), max(boilerplate, inherited), max(firm, top.firm), *place))
            opened[tag] += 1
    add(html[at:])
    flush()
    return found


def minimum_cut(costs: list[tuple[float, float]], edges: list[tuple[int, int, float]]) -> list[bool]:
    """For each node, whether it takes the first label at the least total cost.

    ``costs`` has each node's cost of the first and the second label, ``edges``
    the cost of giving two nodes different labels. Nodes that still reach the
    first terminal when no more flow fits take its label.
    """
    n = len(costs)
    ahead: list[list[int]] = [[] for _ in range(n + 2)]
    to, room = [], []

    def join(a: int, b: int, forth: float, back: float) -> None:
        for x, y, r in ((a, b, forth), (b, a, back)):
            ahead[x].append(len(to))
            to.append(y)
            room.append(r)

    for i, (first, second) in enumerate(costs):
        if second > first:
            join(n, i, second - first, 0.0)
        elif first > second:
            join(i, n + 1, first - second, 0.0)
    for a, b, cost in edges:
        join(a, b, cost, cost)
    while True:
        level = {n: 0}
        queue = deque([n])
        while queue:
            x = queue.popleft()
            for e in ahead[x]:
                if room[e] > 1e-9 and to[e] not in level:
                    level[to[e]] = level[x] + 1
                    queue.append(to[e])
        if n + 1 not in level:
            return [i in level for i in range(n)]
        tried, path, x = [0] * (n + 2), [], n
        while True:
            if x == n + 1:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                path, x = [], n
            while tried[x] < len(ahead[x]):
                e = ahead[x][tried[x]]
                if room[e] > 1e-9 and level.get(to[e]) == level[x] + 1:
                    path.append(e)
                    x = to[e]
                    break
                tried[x] += 1
            else:
                if not path:
                    break
                x = to[path.pop() ^ 1]
                tried[x] += 1


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in order, one on each line.

    If forms and names speak against every section, they describe the page's
    layout. They then count for less than a long text, and the page is judged again.
    """
    for named in (MARKED, WEAK):
        parts = sections(html or "", named)
        edges = [(i, i + 1, TOUCH) for i in range(len(parts) - 1) if parts[i].boilerplate == parts[i + 1].boilerplate]
        last: dict[int, int] = {}
        for i, part in enumerate(parts):
            if part.parent in last:
                edges.append((last[part.parent], i, PARENT))
            last[part.parent] = i
        kept = minimum_cut([p.costs() for p in parts], edges)
        if any(kept):
            break
    return "\n".join(block for part, keep in zip(parts, kept, strict=True) if keep for block in part.blocks)


def extract_pages(pages: DataFrame, id_column: str = "page_id") -> DataFrame:
    """The main text of every page.

    Returns one row for each row of ``pages``: the id, ``url`` and ``text``.
    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by a line break; nothing else is dropped. The
    text is empty for null pages and for pages without an article. Other
    columns are ignored.
    """
    ship_package(pages.sparkSession)

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in text_batches(frames, "html", 4_000_000):
            yield pd.DataFrame({"id": frame["id"], "url": frame["url"], "text": [main_text(h) for h in frame["html"]]})

    rows = pages.select(F.col(id_column).alias("id"), "url", "html")
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(extract, f"id {kind}, url string, text string").withColumnRenamed("id", id_column)
