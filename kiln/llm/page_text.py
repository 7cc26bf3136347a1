"""Main text of web pages by composite text density.

Every node of a page's tree gets the characters it has per tag, adjusted for how
much of them is link text. The subtree whose children's densities sum up highest
holds the article or its longest part. What encloses it is taken as a whole if it
is an article or main element, or if its other parts are mostly plain text. Further
parts on the way from the body are added if they are at least as dense as the
sparsest node on that way.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.corpus import body, read_corpus

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
BLOCKS = {
    "address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "html", "li", "main", "ol",
    "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that are never part of an article.
APART = {
    "aside", "audio", "button", "canvas", "datalist", "dialog", "footer", "head", "iframe", "input", "map", "menu",
    "nav", "noscript", "object", "script", "select", "style", "svg", "template", "textarea", "title", "video"}
ROLES = {"alert", "alertdialog", "banner", "complementary", "contentinfo", "dialog", "menu", "menubar",
         "navigation", "search", "toolbar"}
#: Class and id names of menus, notices, adverts, comments and the like. Other words may only say where one stands
#: or what kind of box it is, so "post-share-buttons" is meant and "share-price" isn't.
ASIDES = re.compile(
    r"(?:^|\s)(?:(?:article|blog|entry|footer|global|header|left|main|page|post|primary|right|secondary|site|sticky|top)[-_])*"
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|login|masthead|menu|modal|nav|navbar|"
    r"navigation|newsletter|notices?|popup|promo\w*|related|respond|share|sharing|sidebar|sign-?up|social|sponsor\w*|"
    r"subscribe|toolbar|widget)"
    r"(?:[-_](?:area|articles?|bar|block|box|buttons?|container|content|form|icons?|inner|items?|links?|list|menu|module|"
    r"notice|overlay|panel|posts?|section|stories|thread|widget|wrap|wrapper|\d+))*(?:$|\s)", re.IGNORECASE)
#: Names of discussions, which can be longer than the article but never hold it.
DISCUSSIONS = re.compile(r"(?:^|\s)(?:comments?|comments?-(?:area|list|section)|disqus_thread|respond)(?:$|\s)", re.IGNORECASE)
#: Elements that a name can mark. Headings, paragraphs, sections and other parts of a text are often named by what they say.
BOXES = {"center", "div", "dl", "form", "ol", "span", "table", "ul"}
#: What readers' comments have in them, but a section about comments doesn't.
REPLIES = {"article", "form", "textarea", "time"}
#: Open elements that a start tag ends, where their end tags may be left out.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"}} | {tag: {"p"} for tag in BLOCKS - {"li", "dt", "dd", "tr", "td", "th", "body", "html"}}
#: Elements beyond which a start tag ends nothing.
SCOPES = {"table", "ul", "ol", "dl", "div", "article", "section", "main", "blockquote", "body", "html", "td", "th"}


class Node:
    __slots__ = ("tag", "parent", "parts", "apart", "marked", "doubtful", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, tag: str, parent: Node | None, apart: bool = False, marked: bool = False):
        self.tag, self.parent, self.apart, self.marked = tag, parent, apart, marked
        self.doubtful = False
        self.parts: list[Node | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0


class TreeBuilder(HTMLParser):
    """Builds the node tree of a page and tolerates missing and stray end tags."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", None)
        self.nodes = [self.root]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        if tag == "body":
            self.at = self.root
        ends, open_node = CLOSES.get(tag, ()), self.at
        while ends and open_node.parent:
            if open_node.tag in ends:
                self.at = open_node.parent
                break
            if open_node.tag in SCOPES:
                break
            open_node = open_node.parent
        names = dict(attrs)
        role, labels = (names.get("role") or "").lower(), [names.get(name) or "" for name in ("class", "id")]
        whole = tag in ("body", "article", "main")
        discussion = any(map(DISCUSSIONS.search, labels))
        apart = tag in APART or role in ROLES or tag in BOXES and discussion
        marked = not whole and (tag == "form" or role == "form" or tag in BOXES and any(map(ASIDES.search, labels)))
        if tag == "header":  # the header of an article holds its title
            above = self.at
            while above and above.tag not in ("article", "main"):
                above = above.parent
            apart = apart or above is None
        node = Node(tag, self.at, apart, marked)
        node.doubtful = tag == "section" and discussion
        self.at.parts.append(node)
        self.nodes.append(node)
        if tag not in VOID:
            self.at = node

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        node = self.at
        while node.parent and node.tag != tag:
            node = node.parent
        if node.parent:
            self.at = node.parent

    def handle_data(self, data: str) -> None:
        self.at.parts.append(data)


def ancestors(node: Node | None) -> Iterator[Node]:
    """The node and all that hold it."""
    while node:
        yield node
        node = node.parent


def settle_marks(nodes: list[Node]) -> None:
    """Set marked elements apart, unless one holds most of the page's plain text.

    A name such as "no-sidebar" or a form can belong to the container of the whole page,
    but not where an article or main element with text stands beside it. A section named
    after comments is only set apart if it holds replies or a form for them.
    """
    if any(node.doubtful for node in nodes):
        for node in nodes:
            if node.tag in REPLIES:
                for above in ancestors(node.parent):
                    above.apart = above.apart or above.doubtful
    if not any(node.marked for node in nodes):
        return
    hidden: set[int] = set()
    for node in nodes:
        if node.apart or node.parent and id(node.parent) in hidden:
            hidden.add(id(node))
    plain: dict[int, int] = {}
    for node in reversed(nodes):  # children come after their parents
        if id(node) not in hidden and node.tag != "a":
            own = plain.get(id(node), 0) + sum(len(p) for p in node.parts if isinstance(p, str) and not p.isspace())
            plain[id(node)] = own
            if node.parent and not node.marked:
                plain[id(node.parent)] = plain.get(id(node.parent), 0) + own
    holder = max((node for node in nodes if node.marked), key=lambda node: plain.get(id(node), 0))
    around = {id(node) for node in ancestors(holder)}
    beside = any(node.tag in ("article", "main") and plain.get(id(node)) and id(node) not in around
                 and not any(above.marked for above in ancestors(node)) for node in nodes)
    if not beside and plain.get(id(holder), 0) > plain.get(id(nodes[0]), 0):  # more than all that isn't marked
        for node in ancestors(holder):
            node.marked = False
    for node in nodes:
        node.apart = node.apart or node.marked


def measure(nodes: list[Node]) -> None:
    """Set the composite text density of every node and the sum of its children's.

    Formatting inside a block, such as bold type, counts neither as a tag nor as a child.
    """
    for node in reversed(nodes):  # children come after their parents
        node.chars += sum(len(p) for p in node.parts if isinstance(p, str) and not p.isspace())
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1
        if node.parent and not node.apart:
            up = node.parent
            up.chars, up.tags = up.chars + node.chars, up.tags + node.tags + (node.tag in BLOCKS or node.tag == "a")
            up.link_chars, up.link_tags = up.link_chars + node.link_chars, up.link_tags + node.link_tags
    body_chars, body_links = max(1, nodes[0].chars), nodes[0].link_chars
    for node in nodes:
        if node.chars:
            plain = max(1, node.chars - node.link_chars)
            # Kept above 1, so that its own logarithm can divide.
            base = math.log(node.chars * node.link_chars / plain + body_links * node.chars / body_chars + math.e) + 1
            ratio = node.chars / max(1, node.link_chars) * max(1, node.tags) / max(1, node.link_tags)
            node.density = node.chars / max(1, node.tags) * max(0.0, math.log(ratio)) / math.log(base)
        if node.parent and not node.apart and node.tag in BLOCKS:
            node.parent.total += node.density


def whole_article(way: list[Node]) -> int:
    """Place of the whole article on the ``way`` from its densest subtree up to the root."""
    for tag in ("article", "main"):
        if places := [i for i, node in enumerate(way) if node.tag == tag]:
            return places[-1]
    top = 0
    for i, (below, above) in enumerate(zip(way, way[1:]), 1):
        chars, links = above.chars - below.chars, above.link_chars - below.link_chars
        if chars > 2 * links:
            top = i
    return top


def main_parts(nodes: list[Node]) -> set[int]:
    """Ids of the subtrees that make up the article."""
    usable: set[int] = set()
    for node in nodes:
        if not node.apart and (node.parent is None or id(node.parent) in usable):
            usable.add(id(node))
    best = nodes[0]
    for node in nodes:
        if id(node) in usable and node.tag in BLOCKS and node.total > best.total:
            best = node
    way = [best]
    while way[-1].parent:
        way.append(way[-1].parent)
    threshold = min(node.density for node in way)
    way = way[whole_article(way):]
    chosen = {id(way[0])}
    for below, above in zip(way, way[1:]):
        chosen |= {id(p) for p in above.parts if isinstance(p, Node) and p is not below and p.chars
                   and (p.density >= threshold or p.tag in HEADINGS)}
    return chosen


def main_text(html: str) -> str:
    """The article of a page: blocks in page order, joined by an empty line."""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    settle_marks(builder.nodes)
    measure(builder.nodes)
    chosen = main_parts(builder.nodes)
    blocks, line = [], []

    def end_block() -> None:
        if text := " ".join("".join(line).split()):
            blocks.append(text)
        line.clear()

    # An explicit stack, since pages may nest deeper than Python's calls.
    stack: list[tuple[Node | str | None, bool]] = [(builder.root, False)]
    while stack:
        part, inside = stack.pop()
        if part is None:
            end_block()
        elif isinstance(part, str):
            if inside:
                line.append(part)
        elif not part.apart:
            inside = inside or id(part) in chosen
            if part.tag == "br":
                line.append(" ")
            if part.tag in BLOCKS:
                end_block()
                stack.append((None, inside))
            stack.extend((p, inside) for p in reversed(part.parts))
    end_block()
    return "\n\n".join(blocks)


def extract_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` by the page's main ``text``; all other columns are kept.

    A null or empty page has an empty text, and so has one without an article. A ``text`` that
    the table has already is replaced.
    """
    pages = pages.drop("text")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index("html")
            texts = pa.array([main_text(page.as_py() or "") for page in batch.column(place)], pa.string())
            yield pa.RecordBatch.from_arrays([texts if i == place else c for i, c in enumerate(batch.columns)],
                                             ["text" if i == place else n for i, n in enumerate(batch.schema.names)])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" if f.name != "html" else "text string"
                       for f in pages.schema.fields)
    return pages.mapInArrow(extract, fields)


def extract_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of all pages."""
    pages = read_corpus(spark, base_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length(body("text")).cast("long").alias("n_chars"))
