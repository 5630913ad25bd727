"""Main text of web pages by a minimum cut between content and boilerplate.

A page is read into blocks of text. A classifier prices each block's two labels by its place in
the markup, its length and its links. These prices are capacities from a source (content) and to
a sink (boilerplate); neighbouring blocks are tied by further capacities, stronger the closer they
stand in the element tree. The minimum cut is the cheapest labelling of the whole page.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

# A quote counts only right after an equals sign, and only if it is closed.
TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|"
                 r"<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>", re.S)
NAMES = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

UNSEEN = {"script", "style", "noscript", "template", "svg", "iframe", "object", "textarea", "title", "canvas",
          "select", "annotation", "annotation-xml"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "dfn", "del", "em", "font", "i",
          "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
          "time", "tt", "u", "var", "wbr",
          # Formulas.
          "math", "menclose", "mfrac", "mi", "mmultiscripts", "mn", "mo", "mover", "mpadded", "mroot", "mrow", "ms", "mspace",
          "msqrt", "mstyle", "msub", "msubsup", "msup", "mtable", "mtd", "mtext", "mtr", "munder", "munderover", "semantics"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track",
         "wbr"}
CONTENT = {"article": 6, "main": 4}
BOILERPLATE = {"nav": 12, "header": 5, "footer": 12, "aside": 12, "form": 12, "button": 12, "menu": 12, "dialog": 12}
# Whole class, id and role names. A page names its layout with the same words (has-sidebar), so a part is not enough.
PLACE = r"(?:(?:site|page|main|global|top|bottom|left|right|primary|secondary|post|article|entry|blog)[_-])?"
KIND = (r"(?:[_-](?:area|bar|block|box|button|buttons|container|content|footer|form|header|inner|item|items|left|links?|list|"
        r"menu|message|nav|notice|banner|popup|posts|articles|right|section|signup|text|title|widget|wrap|wrapper|\d+))*")
# What these hold may be articles of their own, but not this page's.
OTHERS = re.compile(
    rf"(?:^|\s){PLACE}(?:ad|ads|advert\w*|sponsor\w*|promo\w*|sidebar|widget|related|recommended|recommendations|comments?|"
    rf"disqus|replies|complementary){KIND}(?=$|\s)", re.I)
MARKS = re.compile(
    rf"(?:^|\s){PLACE}(?:banner|nav|navbar|navigation|menu|menubar|breadcrumbs?|footer|header|masthead|cookies?|consent|notice|"
    rf"popup|modal|newsletter|subscribe|share|sharing|social|login|search|pagination|pager|copyright|contentinfo){KIND}(?=$|\s)",
    re.I)
# Their ids are made from titles.
TITLED = {"h1", "h2", "h3", "h4", "h5", "h6", "section"}

# Elements that a new element closes when it opens.
CLOSED_BY = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
             "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}


def read_blocks(page: str) -> list[tuple[str, float, int, tuple[int, ...]]]:
    """``(text, price, characters in links, element path)`` of each block in page order; the price is
    what the block's place says for content, less what it says against."""
    blocks, parts = [], []
    # Open elements: name, number, price from here inwards, whether articles in here are boilerplate too.
    path: list[tuple[str, int, float, bool]] = [("", 0, 0.0, False)]
    linked = in_link = 0
    count = 0

    def close_block():
        nonlocal linked, in_link
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append((text, path[-1][2], linked, tuple(x[1] for x in path)))
        parts.clear()
        linked = in_link = 0

    # No tag ends after the last >, so none is looked for there.
    at, end, closed = 0, len(page), page.rfind(">") + 1
    while at < end:
        tag = TAG.search(page, at, closed) if at < closed else None
        upto = tag.start() if tag else end
        if upto > at:
            parts.append(page[at:upto])
            if in_link:
                linked += upto - at
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            if tag[0].startswith("<!--") and not tag[0].endswith("-->"):
                break
            continue
        name = tag[2].lower()
        if name == "br":
            parts.append(" ")
        elif name in INLINE:
            if name == "a":
                in_link = 0 if tag[1] else 1
        elif name in UNSEEN:
            if not tag[1] and not tag[3].endswith("/"):
                shut = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(page, at)
                at = shut.end() if shut else end
        else:
            close_block()
            if tag[1]:
                if any(x[0] == name for x in path):
                    while path.pop()[0] != name:
                        pass
            elif name not in EMPTY:
                shuts = CLOSED_BY.get(name, {"p"})
                while path[-1][0] in shuts:
                    path.pop()
                count += 1
                outer, aside = path[-1][2:]
                # The page's own article counts as such whatever the layout around it is called.
                if name in CONTENT and not aside:
                    outer = max(outer, 0)
                price = outer + CONTENT.get(name, 0) - BOILERPLATE.get(name, 0)
                # A header inside the article is the article's own.
                if name == "header" and outer > 0:
                    price = outer
                # A form or header around an article is the whole page's.
                aside = aside or name in BOILERPLATE and name not in ("form", "header")
                if name not in ("body", "html", "article", "main"):
                    marks = " ".join(x for kind, *values in NAMES.findall(tag[3]) for x in values
                                     if not (name in TITLED and kind.lower() == "id"))
                    others = bool(OTHERS.search(marks))
                    if others or MARKS.search(marks):
                        price -= 12
                    aside = aside or others
                path.append((name, count, price, aside))
    close_block()
    return blocks


def content(blocks: list[tuple[str, float, int, tuple[int, ...]]]) -> list[bool]:
    """Which blocks the minimum cut leaves on the side of the content."""
    prices = []
    # Where a page marks its article, short blocks elsewhere are not part of it. Else they are, unless something speaks
    # against them.
    usual = -1 if any(place > 0 for _, place, _, _ in blocks) else 0.25
    for text, place, linked, _ in blocks:
        price = place + min(len(text) / 80, 3) + usual - 5 * min(linked / len(text), 1)
        prices.append(round(100 * price))
    ties: list[dict[int, int]] = [{} for _ in blocks]
    last: dict[int, int] = {}
    for i, (_, _, _, path) in enumerate(blocks):
        near = {}
        if i:
            other = blocks[i - 1][3]
            shared = sum(a == b for a, b in zip(path, other))
            near[i - 1] = 50 + round(100 * shared / max(len(path), len(other)))
        parent = path[-2] if len(path) > 1 else path[-1]
        if parent in last:
            near[last[parent]] = near.get(last[parent], 0) + 50
        last[parent] = i
        for j, capacity in near.items():
            ties[i][j] = ties[j][i] = capacity
    return source_side(prices, ties)


def source_side(prices: list[int], ties: list[dict[int, int]]) -> list[bool]:
    """Minimum cut of a graph whose nodes hang on the source by their positive price or on the sink by
    their negative one, with ``ties`` between them: True for nodes cut off from the sink.

    Flow is sent along shortest paths, many per search, until no path is left.
    """
    left, n = list(prices), len(prices)
    near = [list(t) for t in ties]
    while True:
        # Steps to the nearest node that can still pass flow to the sink; -2 where there is none.
        depth = [0 if x < 0 else -2 for x in left]
        queue = deque(i for i in range(n) if left[i] < 0)
        while queue:
            i = queue.popleft()
            for j in near[i]:
                if depth[j] < 0 and ties[j][i] > 0:
                    depth[j] = depth[i] + 1
                    queue.append(j)
        starts = [i for i in range(n) if left[i] > 0 and depth[i] > 0]
        if not starts:
            return [d < 0 for d in depth]
        tried = [0] * n
        for start in starts:
            way = [start]
            while way and left[start] > 0:
                i = way[-1]
                if depth[i] == 0 and left[i] < 0:
                    steps = list(zip(way, way[1:]))
                    flow = min(left[start], -left[i], *(ties[a][b] for a, b in steps))
                    left[start] -= flow
                    left[i] += flow
                    for a, b in steps:
                        ties[a][b] -= flow
                        ties[b][a] += flow
                    way = [start]
                    continue
                while tried[i] < len(near[i]):
                    j = near[i][tried[i]]
                    if depth[j] == depth[i] - 1 and ties[i][j] > 0:
                        way.append(j)
                        break
                    tried[i] += 1
                else:
                    way.pop()
                    if way:
                        tried[way[-1]] += 1


def main_text(page: str) -> str:
    """The page's content blocks in page order, one per line."""
    blocks = read_blocks(page)
    return "\n".join(b[0] for b, keep in zip(blocks, content(blocks)) if keep)


def extract_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)``, one row per row of ``pages(page_id, url, html)``.

    White space inside a block becomes one space and character references are decoded. The text is
    empty for a null or empty page and for one without content. Other columns are ignored.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x or "") for x in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    rows = pages.select("page_id", "url", "html")
    return rows.mapInArrow(extract, f"page_id {rows.schema['page_id'].dataType.simpleString()}, url string, text string")
