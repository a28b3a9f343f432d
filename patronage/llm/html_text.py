"""Main text of web pages by composite text density.

A page is read into a tree of its block elements; inline markup belongs to the
text of the block around it. Parts that are never content by their element or
by what their class or id calls them (menus, notices, adverts, comments, ...)
are left out, unless they turn out to be a wrapper around the article. A node's density is its characters per tag, lowered by the share
of its characters that are link text. The node with the largest sum of its
children's densities is the core of the article. The extraction then widens to
the highest ancestor below the body that is still denser than the body as a
whole, so that an article in several sections is kept together.
"""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import DataFrame, functions as F

# A quote opens a value only after "="; elsewhere it is an ordinary character of a broken attribute.
_VALUE = r"""=\s*(?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z)|[^\s>"'][^\s>]*)"""
_MARKUP = re.compile(rf"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:{_VALUE}|[^>])*)(?:>|\Z)", re.S)
_NAMED = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_SPACE = re.compile(r"\s+")

# Elements whose content is text for the parser, not markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong",
          "sub", "sup", "time", "tt", "u", "var", "wbr", "img"}
# Elements that hold no article text.
BOILERPLATE = {"head", "nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select", "script",
               "style", "noscript", "template", "iframe", "object", "svg", "canvas", "textarea", "title"}
# Words of a class, id or role that mark a part as something else than the article.
BOILERPLATE_NAMES = {"ad", "ads", "advert", "advertisement", "adverts", "advertising", "banner", "breadcrumb",
                     "breadcrumbs", "comment", "comments", "complementary", "consent", "contentinfo", "cookie",
                     "cookies", "disqus", "footer", "gdpr", "masthead", "menu", "nav", "navbar", "navigation",
                     "newsletter", "notice", "pagination", "popup", "promo", "promoted", "related", "replies",
                     "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe",
                     "toolbar", "widget"}
# Words that leave the meaning of such a name as it is, as in "site-footer" or "comment-list".
PLACES = {"area", "bar", "block", "body", "bottom", "box", "button", "buttons", "col", "column", "container", "content",
          "form", "global", "group", "header", "inner", "item", "items", "left", "link", "links", "list", "main", "mobile",
          "outer", "page", "panel", "post", "posts", "primary", "right", "row", "secondary", "section", "site", "slot",
          "thread", "title", "top", "unit", "wrap", "wrapper"}
# Parts of these names may well be longer than the article.
LONG_NAMES = {"ad", "ads", "advert", "advertisement", "adverts", "advertising", "comment", "comments", "consent",
              "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "replies", "sponsored"}
ARTICLE = {"article", "main"}
# An opening tag of the first kind ends an open element of the second kind.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
SCOPES = {"ul", "ol", "dl", "table", "body", "article", "section", "div", "td", "th", "blockquote", "main"}


class Node:
    """A block element: text parts and child blocks in page order."""
    __slots__ = ("name", "parent", "parts", "chars", "linked", "tags", "skipped", "apart", "density")

    def __init__(self, name: str, parent: "Node | None", skipped: bool, apart: bool):
        self.name, self.parent, self.skipped, self.apart = name, parent, skipped, apart
        self.parts: list[str | "Node"] = []
        self.chars = self.linked = self.tags = 0
        self.density = 0.0


def parse(page: str) -> Node:
    """Tree of the block elements of a page, however broken its markup."""
    root = Node("", None, False, False)
    node, links, at = root, 0, 0
    while at < len(page):
        tag = _MARKUP.search(page, at)
        text = page[at:tag.start() if tag else len(page)]
        if text:
            text = html.unescape(text)
            node.parts.append(text)
            size = len("".join(text.split()))
            node.chars += size
            node.linked += size if links else 0
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if tag[1]:
            if name in INLINE:
                links -= name == "a" and links > 0
                continue
            end = node
            while end.parent and end.name != name:
                end = end.parent
            if end.parent:
                node, links = end.parent, 0
            continue
        if name in INLINE or name in VOID:
            node.tags += 1
            if name in ("br", "hr"):
                node.parts.append(" ")
            links += name == "a"
            continue
        closing = CLOSES.get(name, set())
        end = node
        while end.parent and end.name not in SCOPES - closing and end.name not in closing and end.name != "p":
            end = end.parent
        if end.parent and (end.name == "p" or end.name in closing):
            node = end.parent
        named = _names(tag[3]) if name not in ("html", "body") else set()
        skipped = (name in BOILERPLATE and not (name == "header" and _within_article(node))) or bool(named)
        apart = node.apart or bool(named & LONG_NAMES) or (name in BOILERPLATE and name not in ("form", "head"))
        child = Node(name, node, skipped, apart)
        node.parts.append(child)
        if name in RAW:
            close = re.compile(rf"</{re.escape(name)}\b[^>]*(?:>|\Z)", re.I).search(page, at)
            at = close.end() if close else len(page)
        elif not (tag[3] or "").endswith("/") or name not in ("svg", "path"):
            node, links = child, 0
    _keep_wrapper(root)
    return root


def _names(attributes: str) -> set[str]:
    """Words in a tag's class, id and role that mark it as something else than the article.

    A compound name counts only if its other words tell a place or a part, so
    "menu-list" does and "menu-planning" does not.
    """
    found = set()
    for match in _NAMED.finditer(attributes):
        for token in (match[1] or match[2] or match[3] or "").lower().split():
            words = set(re.split(r"[^a-z]+", token)) - {""}
            if words <= BOILERPLATE_NAMES | PLACES:
                found |= words & BOILERPLATE_NAMES
    return found


def _keep_wrapper(root: Node) -> None:
    """Keep a part marked for exclusion, and those around it, if it has more text than all that would stay.

    Of parts that may well be longer than the article, only an article or main element in them counts.
    """
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        order.append(node)
        stack += [x for x in node.parts if isinstance(x, Node)]
    text: dict[Node, int] = {}
    article: dict[Node, int] = {}
    for node in reversed(order):
        inner = [x for x in node.parts if isinstance(x, Node) and not x.skipped]
        text[node] = node.chars - node.linked + sum(text[x] for x in inner)
        article[node] = text[node] if node.name in ARTICLE else max((article[x] for x in inner), default=0)
    size = {node: (article if node.apart else text)[node] for node in order if node.skipped}
    node = max(size, key=size.get, default=None)
    if node and size[node] > text[root]:
        while node:
            node.skipped, node = False, node.parent
    for node in order:
        if node.skipped:
            node.chars = node.linked = 0


def _within_article(node: Node | None) -> bool:
    """Whether a node is part of an article or main element, whose own header holds its title."""
    while node and node.name not in ARTICLE:
        node = node.parent
    return node is not None


def _walk(root: Node) -> list[Node]:
    """All nodes that are not left out, parents first."""
    out, stack = [], [root]
    while stack:
        node = stack.pop()
        out.append(node)
        stack += [x for x in reversed(node.parts) if isinstance(x, Node) and not x.skipped]
    return out


def main_text(page: str | None) -> str:
    """Article text of a page; blocks are joined by one space, white space within them is collapsed."""
    nodes = _walk(parse(page or ""))
    for node in reversed(nodes):
        for child in node.parts:
            if isinstance(child, Node):
                node.tags += 1 + child.tags
                node.chars += child.chars
                node.linked += child.linked
        free = node.chars - node.linked
        node.density = free * free / max(1, node.chars) / max(1, node.tags)
    sums = [sum(x.density for x in node.parts if isinstance(x, Node)) for node in nodes]
    core = nodes[max(range(len(nodes)), key=lambda i: (sums[i], -i))]
    body = next((x for x in nodes if x.name == "body"), nodes[0])
    top, at = core, core
    while at.parent and at is not body and top.name != "main":
        # Beyond an article only the main element counts, which may hold several.
        if at.density >= body.density and (top.name != "article" or at.name == "main"):
            top = at
        at = at.parent
    pieces: list[str] = []
    stack: list[str | Node] = [top]
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            pieces.append(part)
        elif not part.skipped:
            stack += [" ", *reversed(part.parts), " "]
    return _SPACE.sub(" ", "".join(pieces)).strip()


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` (all columns, with ``html``) and the article ``text`` of each; null pages and pages without one give ''."""
    @F.pandas_udf("string")
    def text(columns: pd.Series) -> pd.Series:
        return columns.map(main_text)

    return pages.withColumn("text", text("html"))
