"""Main text of web pages by composite text density.

A page is parsed into a tree of block elements. The density of a node is its
number of characters per tag, lowered by the share of characters and tags that
belong to links. The node whose children have the largest sum of densities is
the core of the page. On the path from there to the body, the highest node that
is at least as dense as the whole body is the selected subtree. Elements that
never hold an article (menus, footers and so on) are left out of the tree, and
so are forms and elements named like adverts or comments, unless they turn out
to be wrappers around the article or most of the text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.session import ship_library

#: Comments, declarations, tags (closing slash, name, attributes), and a tag cut off by the end of the page.
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp", "noframes"}
#: Elements without content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that end a run of text.
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that never belong to the main text.
ASIDE = set("aside button datalist dialog footer head input menu nav object select svg template".split())
#: Words in class, id or role that mark elements as probably not main text, as being a form does.
ASIDE_NAMES = set(
    "ad ads adbox advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies"
    " disqus footer masthead menu nav navbar navigation newsletter notice notices pagination popup promo related search share sharing sidebar social sponsor"
    " sponsored subscribe toolbar".split()
)
#: What a start tag ends if it is still open.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "tbody": {"thead", "tbody", "tr", "td", "th"}, "tfoot": {"tbody", "tr", "td", "th"}, "option": {"option"},
}
#: Elements that such an implied end does not reach beyond.
SCOPES = {"ul", "ol", "dl", "table", "body", "html", "td", "th", "div", "article", "section", "main"}


class Node:
    """A block element with its own runs of text and its child blocks, in page order."""

    __slots__ = ("tag", "parent", "parts", "chars", "tags", "link_chars", "link_tags", "density", "total", "marked", "covered", "plain")

    def __init__(self, tag: str, parent: Node | None, marked: bool = False):
        self.tag, self.parent, self.parts, self.marked = tag, parent, [], marked
        self.covered = marked + (parent.covered if parent else 0)  # marked elements around its text
        self.plain = 0
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0


def parse(html: str) -> tuple[Node, list[Node]]:
    """The tree of blocks below the body, and its nodes with parents first."""
    root = Node("body", None)
    nodes, node, open_tags, skipped, links, at = [root], root, [], 0, 0, 0
    places: dict[str, list[int]] = defaultdict(list)  # where in open_tags each tag stands
    scopes: list[int] = []

    def opened(tag: str, is_node: bool, skips: int) -> None:
        places[tag].append(len(open_tags))
        if tag in SCOPES:
            scopes.append(len(open_tags))
        open_tags.append((tag, is_node, skips))

    def close(upto: int) -> None:
        nonlocal node, skipped, links
        while len(open_tags) > upto:
            tag, is_node, skips = open_tags.pop()
            places[tag].pop()
            if tag in SCOPES:
                scopes.pop()
            skipped -= skips
            links -= tag == "a"
            if is_node:
                node = node.parent

    def text(piece: str) -> None:
        if not skipped and piece:
            node.parts.append(piece)
            size = len(piece) - piece.count(" ")
            node.chars += size
            node.link_chars += size * (links > 0)

    while found := _MARKUP.search(html, at):
        text(html[at : found.start()])
        at = found.end()
        closing, tag, attributes = found.group(1, 2, 3) if found[2] else found.group(4, 5, 6)
        if not tag or not found[0].endswith(">"):
            continue
        tag = tag.lower()
        if closing:
            if places[tag]:
                close(places[tag][-1])
            continue
        if tag in ("html", "body"):
            if tag == "body":  # an unclosed head ends here
                close(0)
            continue
        if tag in RAW:
            end = re.compile(rf"</{tag}[\s/>]", re.I).search(html, at)
            at = end.start() if end else len(html)
            opened(tag, False, 1)
            skipped += 1
            continue
        ends = {"p"} if tag in BLOCKS else CLOSES.get(tag, ())
        for wanted in (ends, CLOSES.get(tag, ())):
            last = max((places[t][-1] for t in wanted if places[t]), default=-1)
            if last >= max(0, scopes[-1] if scopes else 0):
                close(last)
        if not skipped:
            node.tags += 1
            node.link_tags += tag == "a"
        if tag in VOID:
            if not skipped:
                node.parts.append(" " if tag != "hr" else Node("hr", node))
            continue
        names = {w for m in _NAMES.findall(attributes) for w in re.split(r"[^a-z0-9]+", "".join(m).lower())} if attributes else set()
        skips = int(tag in ASIDE or (tag == "header" and not places["article"]))
        marked = tag == "form" or (tag not in ("article", "main") and not names.isdisjoint(ASIDE_NAMES))
        is_node = (tag in BLOCKS or marked) and not skipped and not skips
        if is_node:
            node.parts.append(child := Node(tag, node, marked))
            node = child
            nodes.append(node)
        elif tag in BLOCKS and not skipped:  # a left-out block still ends the text before it
            node.parts.append(Node(tag, node))
        opened(tag, is_node, skips)
        skipped += skips
        links += tag == "a"
    text(html[at:])
    return root, without_asides(nodes)


def without_asides(nodes: list[Node]) -> list[Node]:
    """Empty the marked elements, except wrappers, and return the nodes that remain.

    A wrapper holds the article: of the article and main elements within the
    fewest marked ones, the largest, unless the page has more text outside all
    marked ones. On a page without an article, a wrapper holds more than half of
    the text. Text in links does not count.
    """
    if not any(node.marked for node in nodes):
        return nodes
    outside = sum(node.chars - node.link_chars for node in nodes if not node.covered)
    for node in reversed(nodes):
        node.plain += node.chars - node.link_chars
        if node.parent:
            node.parent.plain += node.plain
    whole = nodes[0].plain
    article = max((n for n in nodes if n.tag in ("article", "main") and n.plain), key=lambda n: (-n.covered, n.plain), default=None)
    if article and article.covered and article.plain < outside:
        article = None
    around = set()
    while article:
        around.add(article)
        article = article.parent
    left, remaining = set(), []
    for node in nodes:
        if node.parent in left:
            left.add(node)
        elif node.marked and (node not in around if around else 2 * node.plain <= whole):
            left.add(node)
            node.parts = []
            node.chars = node.tags = node.link_chars = node.link_tags = 0
        else:
            remaining.append(node)
    return remaining


def main_node(root: Node, nodes: list[Node]) -> Node:
    """The subtree with the main text."""
    for node in reversed(nodes):
        if node.parent:
            for field in ("chars", "tags", "link_chars", "link_tags"):
                setattr(node.parent, field, getattr(node.parent, field) + getattr(node, field))
    balance = root.link_chars / max(1, root.chars)
    for node in reversed(nodes):
        if node.chars:
            plain = max(1, node.chars - node.link_chars)
            base = log(node.chars * node.link_chars / plain + balance * node.chars + e)
            node.density = node.chars / max(1, node.tags) * log(max(1.0, node.chars / max(1, node.link_chars) * max(1, node.tags) / max(1, node.link_tags)) + e) / log(base + e)
        if not any(isinstance(p, Node) and p.chars for p in node.parts):
            node.total = node.density / 2  # text without blocks counts less than the block around it
        if node.parent:
            node.parent.total += node.density
    core = max(nodes, key=lambda n: n.total)
    best = core
    while core.parent:
        core = core.parent
        if core.density >= root.density:
            best = core
    return best


def main_text(html: str | None) -> str:
    """The blocks of the main text, one on a line."""
    if not html:
        return ""
    blocks: list[list[str]] = [[]]
    work: list[str | Node | None] = [main_node(*parse(html))]
    while work:
        part = work.pop()
        if isinstance(part, str):
            blocks[-1].append(part)
            continue
        if part and part.tag not in BLOCKS:
            work.extend(reversed(part.parts))
            continue
        blocks.append([])
        if part:
            work.append(None)  # the text behind a block is a block of its own
            work.extend(reversed(part.parts))
    return "\n".join(t for b in blocks if (t := " ".join(unescape("".join(b)).split())))


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, batch.num_rows, 500):
            part = batch.slice(i, 500)
            texts = pa.array([main_text(x.as_py()) for x in part.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), texts], ["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url, text and n_chars (its code points).

    White space inside a block becomes one space, blocks are joined by line
    feeds in page order, and character references are decoded. A null or empty
    page, or one without text, gives an empty text. Broken markup and cut-off
    pages are read as far as they go; rows are independent of each other.
    """
    ship_library(pages.sparkSession)
    read = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return read.mapInArrow(_extracted, "page_id long, url string, text string").withColumn("n_chars", F.length("text").cast("long"))


def main_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of the pages table."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
