"""The main text of web pages by composite text density."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Elements without content of their own.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that run on within a line of text; all others start a new block.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark", "q",
    "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: Elements that never hold the main text.
BOILERPLATE = {
    "aside", "button", "canvas", "datalist", "dialog", "embed", "footer", "head", "header", "iframe", "input", "menu", "nav", "noscript",
    "object", "option", "script", "select", "style", "svg", "template", "textarea", "title",
}
#: Classes, ids and roles that mark menus, notices, adverts, sidebars and comments.
BOILERPLATE_NAMES = {
    "ad", "ads", "advert", "advertisement", "advertising", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary",
    "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "header", "masthead", "menu", "modal", "nav", "navbar", "navigation",
    "newsletter", "notice", "popup", "promo", "promoted", "related", "replies", "reply", "search", "share", "sharing", "sidebar", "social", "sponsor",
    "sponsored", "subscribe", "toolbar", "widget",
}
#: Those that mark what readers wrote, which may be longer than the main text.
COMMENT_NAMES = {"comment", "comments", "disqus", "replies", "reply"}
#: Words that only say which part of such a block it is, as in comments-area.
PART_NAMES = {"area", "bar", "body", "box", "item", "links", "list", "section"}
#: Elements that end when one of the same set starts.
SIBLINGS = [{"li"}, {"dt", "dd"}, {"option"}, {"tr"}, {"td", "th"}, {"thead", "tbody", "tfoot"}]
ARTICLE = {"article", "main"}


def boilerplate_name(names: str) -> str | None:
    """``comment`` or ``layout`` if one of the ``names`` marks such a block as a whole, else null.

    All words of a name have to fit: has-sidebar and no-comments tell of the page, not of the block.
    """
    for name in names.lower().split():
        words = set(re.findall(r"[a-z]+", name))
        if words & BOILERPLATE_NAMES and words <= BOILERPLATE_NAMES | PART_NAMES:
            return "comment" if words & COMMENT_NAMES else "layout"
    return None


class Node:
    """A block of the page: its text and child blocks in order, with what its density needs."""

    __slots__ = ("tag", "parent", "parts", "chars", "link_chars", "tags", "link_tags", "skipped", "named")

    def __init__(self, tag: str, parent: Node | None, skipped: bool = False, named: str | None = None):
        self.tag, self.parent, self.skipped, self.named = tag, parent, skipped, named
        self.parts: list[str | Node] = []
        self.chars = self.link_chars = self.tags = self.link_tags = 0

    def density(self) -> float:
        """Characters for each tag, less the share of them that is link text."""
        return (self.chars - self.link_chars) / max(1, self.tags - self.link_tags) if self.chars else 0.0

    def children(self) -> Iterator[Node]:
        return (p for p in self.parts if isinstance(p, Node) and not p.skipped)

    def density_sum(self) -> float:
        """The densities of the blocks below, or its own where there are none."""
        return sum(child.density() for child in self.children()) if any(self.children()) else self.density()


class PageParser(HTMLParser):
    """Builds the tree of blocks; forgives missing and misplaced end tags."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.node = Node("html", None)
        self.links = 0
        self.body: Node | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            self.node.tags += 1
            self.node.link_tags += tag == "a" or self.links > 0
            self.links = 1 if tag == "a" else self.links
            return
        if tag in VOID:
            self.node.parts.append(" ")
            return
        self._end_implied(tag)
        page = tag in ("body", "html")
        hidden = any(k == "hidden" or (k == "aria-hidden" and v == "true") for k, v in attrs)
        named = boilerplate_name(" ".join(v for k, v in attrs if k in ("class", "id", "role") and v)) or ("layout" if tag == "form" else None)
        skipped = self.node.skipped or tag in BOILERPLATE or (hidden and not page)
        node = Node(tag, self.node, skipped, None if page else named)
        self.node.parts.append(node)
        self.node, self.links = node, 0
        if tag == "body" and self.body is None:
            self.body = node

    def _end_implied(self, tag: str) -> None:
        """Close a paragraph before any block, and a list item or cell before the next."""
        if self.node.tag == "p":
            self.node = self.node.parent
        for siblings in SIBLINGS:
            if tag in siblings and self.node.tag in siblings:
                self.node = self.node.parent

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = 0
        if tag in INLINE or tag in VOID:
            return
        node = self.node
        while node.parent and node.tag != tag:
            node = node.parent
        if node.parent:
            self.node, self.links = node.parent, 0

    def handle_data(self, data: str) -> None:
        self.node.parts.append(data)
        size = len(data) - data.count(" ")
        self.node.chars += size
        self.node.link_chars += size if self.links else 0


def _blocks_below(top: Node) -> list[Node]:
    """All wanted blocks of a subtree, parents first."""
    found = [top]
    for node in found:
        found.extend(node.children())
    return found


def _skip_named(body: Node) -> None:
    """Skip the blocks that a name or a form marks as boilerplate, but none that holds the main text.

    That is a block with an article or main element in it or, on a page without any, with most of
    the text outside links.
    Comments may have both, so they stay only where the page has nothing else.
    """
    for kind in ("comment", "layout"):
        blocks = _blocks_below(body)
        if not any(n.named == kind for n in blocks):
            continue
        text = {id(n): n.chars - n.link_chars for n in blocks}
        articles = dict.fromkeys(text, 0)
        for node in reversed(blocks[1:]):
            text[id(node.parent)] += text[id(node)]
            articles[id(node.parent)] += articles[id(node)] + (node.tag in ARTICLE and node.named != "comment")
        whole, all_articles = text[id(body)], articles[id(body)]
        for node in blocks:
            held, inside = text[id(node)], articles[id(node)]
            if node.named == "comment" == kind:
                node.skipped = held < whole and not 0 < inside == all_articles
            elif node.named == "layout" == kind:
                node.skipped = not inside and (all_articles > 0 or 2 * held <= whole)


def _main_nodes(body: Node) -> list[Node]:
    """The subtree with the highest sum of child densities, and what is as dense beside the way to it."""
    blocks = _blocks_below(body)
    for node in reversed(blocks):
        for child in node.children():
            node.chars += child.chars
            node.link_chars += child.link_chars
            node.tags += child.tags + 1
            node.link_tags += child.link_tags
    best = max(blocks, key=Node.density_sum)
    path, node = [], best
    while node is not body:
        path.append(node)
        node = node.parent
    threshold = min(n.density() for n in [*path, body])
    on_path, chosen = {id(n) for n in path}, []
    if best is body:
        return [body]
    for level in [body, *reversed(path[1:])]:
        chosen += [c for c in level.children() if c is best or (id(c) not in on_path and c.density() >= threshold)]
    return chosen


def _text_of(body: Node, chosen: list[Node]) -> str:
    """The text of the chosen subtrees in page order: one space for white space and between blocks."""
    wanted, pieces = {id(n) for n in chosen}, []
    stack: list[tuple[str | Node, bool]] = [(body, False)]
    while stack:
        part, inside = stack.pop()
        if isinstance(part, str):
            if inside:
                pieces.append(part)
        elif not part.skipped:
            inside = inside or id(part) in wanted
            stack.append((" ", inside))
            stack.extend((p, inside) for p in reversed(part.parts))
            stack.append((" ", inside))
    return " ".join("".join(pieces).split())


def main_text(html: str | None) -> str:
    """The article of a page as plain text; empty for null, empty and textless pages."""
    parser = PageParser()
    parser.feed(html or "")
    parser.close()
    body = parser.body or parser.root
    if body.skipped:
        return ""
    _skip_named(body)
    return _text_of(body, _main_nodes(body))


def extract_main_text(html: Column) -> Column:
    """``main_text`` of a column, in Arrow batches."""

    @F.pandas_udf("string")
    def batches(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in series:
            yield pages.map(main_text, na_action=None)

    return batches(html)


def extract_pages(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with the main ``text`` instead of the page source; all other columns and rows stay.

    An earlier column named text is replaced.
    """
    others = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in (html_col.lower(), "text")]
    return pages.select(*others, extract_main_text(F.col(html_col)).alias("text"))
