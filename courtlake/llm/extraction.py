"""Main text of web pages by composite text density."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.llm.words import slices

# Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that start a block of text of their own.
BLOCKS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot "
    "th thead tr ul".split()
)
# Elements that never hold main text.
SKIPPED = set(
    "aside button canvas dialog footer form head header iframe input menu nav noscript object script select style "
    "svg template textarea title".split()
)
# Words of a class, id or role that mark menus, adverts, notices, sidebars and readers' comments.
MARKS = set(
    "ad ads adsense advert advertisement alert banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies responses share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Those that mean other things at the end of a name, as in "market-share", so they count at its start only.
LEADING = set("ad alert related replies responses share social widget".split())
# From so many links on, a block that is links for the most part is a menu.
MENU_LINKS = 3
# Starting one of these ends an open one of the listed elements.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# An implied end never reaches outside of these.
SCOPES = set("article aside body div dl footer header html main nav ol section table td th ul".split())


@dataclass
class Node:
    """An element with its text and elements in page order, and counts over all it holds."""

    tag: str
    skipped: bool = False
    parts: list[str | Node] = field(default_factory=list)
    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0
    density: float = 0.0

    def elements(self) -> list[Node]:
        return [part for part in self.parts if isinstance(part, Node)]


def marked(names: str) -> bool:
    """Whether a class, id or role says that its element isn't main text."""
    for name in names.lower().split():
        first, *others = re.split("[_-]+", name)
        if first in MARKS or not MARKS.isdisjoint(set(others) - LEADING):
            return True
    return False


class TreeBuilder(HTMLParser):
    """Builds the tree of a page, closing elements that authors leave open."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("html")
        self.open = [self.root]

    def _close(self, tags: set[str], within: set[str]) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                del self.open[depth:]
                return
            if self.open[depth].tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._close({"p"}, SCOPES)
        if tag in CLOSES:
            self._close(CLOSES[tag], SCOPES - CLOSES[tag])
        if tag == "body":
            self._close({"head"}, set())
        named = any(marked(value) for name, value in attrs if name in ("class", "id", "role") and value)
        hidden = any(name == "hidden" for name, _ in attrs)
        node = Node(tag, tag in SKIPPED or hidden or tag not in ("html", "body", "article", "main") and named)
        self.open[-1].parts.append(node)
        if tag not in VOID:
            self.open.append(node)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # browsers ignore the slash

    def handle_endtag(self, tag: str) -> None:
        self._close({tag}, set() if tag in BLOCKS else SCOPES)

    def handle_data(self, data: str) -> None:
        self.open[-1].parts.append(data)


def in_order(root: Node) -> list[Node]:
    """All nodes that may hold main text, each before those inside it."""
    found, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        found.append(node)
        waiting += [child for child in reversed(node.elements()) if not child.skipped]
    return found


def weigh(nodes: list[Node]) -> None:
    """Give every node its characters per tag, lowered by the part of them that is links."""
    for node in reversed(nodes):
        children = [child for child in node.elements() if not child.skipped]
        own = sum(len("".join(part.split())) for part in node.parts if isinstance(part, str))
        node.chars = own + sum(child.chars for child in children)
        node.tags = sum(child.tags + 1 for child in children)
        link = node.tag == "a"
        node.link_chars = node.chars if link else sum(child.link_chars for child in children)
        node.link_tags = sum(child.link_tags for child in children) + link
    body = nodes[0]
    part = body.link_chars / max(body.chars, 1)
    for node in nodes:
        tags, links = max(node.tags, 1), max(node.link_chars, 1)
        plain = max(node.chars - node.link_chars, 1)
        base = math.log(node.chars / plain * node.link_chars + part * node.chars + math.e)
        ratio = node.chars / links * tags / max(node.link_tags, 1)
        node.density = node.chars / tags * math.log(max(ratio, 1)) / base if node.chars else 0.0


def is_menu(node: Node) -> bool:
    return node.tag in BLOCKS and node.link_tags >= MENU_LINKS and 2 * node.link_chars > node.chars


def main_node(root: Node) -> Node:
    """The part of the page that holds its text, with what isn't main text marked as skipped.

    The node whose children's densities have the largest sum is text. Beside the path from there to the
    page, elements stay that are as dense as the sparsest node on the path, and headings and other text
    without links. Blocks of links go at every level. An article or main element around the text bounds it.
    """
    nodes = in_order(root)
    weigh(nodes)
    parents = {id(child): node for node in nodes for child in node.elements()}

    def total(node: Node) -> float:
        return sum(child.density for child in node.elements() if not child.skipped)

    path = [max(nodes, key=total)]
    while id(path[-1]) in parents:
        path.append(parents[id(path[-1])])
    threshold = min(node.density for node in path)
    bounds = [place for tag in ("article", "main") for place, node in enumerate(path) if node.tag == tag]
    path = path[: bounds[-1] + 1] if bounds else path
    for inner, parent in zip(path, path[1:], strict=False):
        for node in parent.elements():
            if node is not inner and node.link_chars and node.density < threshold:
                node.skipped = True
    on_path = set(map(id, path))
    for node in nodes:
        if id(node) not in on_path and is_menu(node):
            node.skipped = True
    return path[-1]


def blocks(node: Node) -> list[str]:
    """The node's text, one entry for each block, white space turned into single spaces."""
    found: list[list[str]] = [[]]
    waiting: list[str | Node | None] = [node]
    while waiting:
        part = waiting.pop()
        if part is None:
            found.append([])
        elif isinstance(part, str):
            found[-1].append(part)
        elif not part.skipped or part is node:
            edge = [None] if part.tag in BLOCKS else []
            waiting += [*edge, *reversed(part.parts), *([" "] if part.tag == "br" else []), *edge]
    texts = (" ".join("".join(parts).split()) for parts in found)
    return [text for text in texts if text]


def main_text(html: str) -> str:
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return "\n".join(blocks(main_node(builder.root)))


def extract(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text, n_chars.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
    readers' comments are left out. Each block of text is a line. A null or empty page has an empty
    text; broken markup is repaired as browsers do it, not rejected. Repeated rows
    are extracted each.
    """
    schema = "page_id bigint, url string, text string, n_chars bigint"

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches, "html"):
            found = [main_text(text.decode()) for text in texts]
            yield pa.record_batch(
                [rows.column("page_id"), rows.column("url"), pa.array(found, pa.string()), pa.array(list(map(len, found)), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    columns = [F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.col("html").cast("string")]
    return pages.select(*columns).mapInArrow(extracted, schema)
