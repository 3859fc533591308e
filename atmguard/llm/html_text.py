"""Main text of web pages by scoring the element tree.

Paragraphs give points for their length and commas to the elements that hold them, less with every
level up, and an element loses what share of its text is links. The element with the most points
is the article's container, or the <article> or <main> around it; without these, its siblings that
look like text of the same article are kept too.
Menus, headers, footers, sidebars, notices, adverts, forms and comments never take part.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*)(?:>|\Z)""", re.S)
_HINTS = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)

# Elements whose content is not markup, or not shown.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "select"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "br",
}  # fmt: keep
# A start tag of the key ends an open element of these, up to the nearest container.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
CONTAINERS = {"ul", "ol", "dl", "table", "body", "html"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
CORE = {"article", "main", "h1"}
WHOLE = {"article", "main"}
# Never part of an article; a header inside an article is its title and stays.
ASIDE_TAGS = {"nav", "footer", "aside", "form", "button", "dialog", "menu"}
# Words in class names, ids and roles that mark the same things.
ASIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice notification pager "
    "pagination popup promo promotion recommended related replies reply respond search share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget".split()
)
# Words that may stand beside those. Inside an article, a name with any other word is taken for the article's own, such
# as "share-price".
NEUTRAL_WORDS = set(
    "area article bar block body bottom box button buttons card container content entry form group header icons inline inner item items "
    "left link links list main page panel post posts right row section site slot stories thread title top unit wrap wrapper".split()
)
SIBLING_SHARE = 0.2


class _Element:
    __slots__ = ("tag", "parent", "aside", "marked", "core", "prose", "points", "chars", "link_chars")

    def __init__(self, tag: str, parent: _Element | None, aside: bool):
        self.tag, self.parent, self.aside, self.marked, self.core, self.prose = tag, parent, aside, aside, False, False
        self.points, self.chars, self.link_chars = 0.0, 0, 0

    def up(self) -> Iterator[_Element]:
        node = self
        while node:
            yield node
            node = node.parent


def _is_aside(tag: str, attributes: str, inside: _Element) -> bool:
    if tag in ASIDE_TAGS:
        return True
    if tag == "header":
        return not any(x.tag in WHOLE for x in inside.up())
    if tag in ("html", "body", "article", "main") or not attributes:
        return False
    names = [re.findall(r"[a-z]+", name) for m in _HINTS.finditer(attributes) for name in m[1].lower().split()]
    if any(x.tag in WHOLE for x in inside.up()):
        names = [words for words in names if ASIDE_WORDS | NEUTRAL_WORDS >= set(words)]
    return any(w in ASIDE_WORDS for words in names for w in words)


def _blocks(page: str) -> tuple[list[_Element], list[tuple[_Element, str, int]]]:
    """The elements in page order, and the blocks of text as (element, text, characters of links)."""
    node = _Element("html", None, False)
    elements, blocks, parts = [node], [], []
    links = at = 0

    def end_block() -> None:
        nonlocal links
        if text := " ".join(html.unescape("".join(parts)).split()):
            blocks.append((node, text, min(links, len(text))))
        parts.clear()
        links = 0

    while at < len(page):
        tag = _TAG.search(page, at)
        text = page[at : tag.start() if tag else len(page)]
        parts.append(text)
        if text.strip() and any(x.tag == "a" for x in node.up()):
            links += len(text)
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name == "br":
            parts.append(" ")
        if name in VOID | {"br"}:
            if name not in INLINE:
                end_block()
            continue
        if tag[1]:
            if any(x.tag == name for x in node.up()):
                if name not in INLINE:
                    end_block()
                while node.tag != name:
                    node = node.parent
                node = node.parent or node
            continue
        if name in RAW:
            close = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = close.end() if close else len(page)
            continue
        if name not in INLINE:
            end_block()
            ends = ENDS.get(name, set()) | {"p"}
            for open_one in node.up():
                if open_one.tag in ends:
                    node = open_one.parent
                    break
                if open_one.tag in CONTAINERS or open_one.tag not in INLINE | ends:
                    break
        node = _Element(name, node, _is_aside(name, tag[3], node))
        elements.append(node)
        if name in CORE:
            for x in node.up():
                x.core = True
    end_block()
    return elements, blocks


def main_text(page: str | None) -> str:
    """The article of a page: its blocks in page order, joined by blank lines, each with character
    references decoded and white space made single. Empty for null, empty and text-free pages."""
    elements, blocks = _blocks(page or "")
    for node in elements:  # parents come first
        node.aside = bool(node.parent and node.parent.aside) or (node.aside and (node.tag in ASIDE_TAGS or not node.core))
    blocks = [b for b in blocks if not b[0].aside]
    if not blocks:
        return ""
    for node, text, links in blocks:
        holders = [x for x in node.up() if x.tag not in INLINE]
        prose = holders[0].tag in HEADINGS | {"p"}
        for x in holders:
            x.chars += len(text)
            x.link_chars += links
            x.prose |= prose
        if holders[0].tag in ("p", "pre", "blockquote", "li", "td") and len(holders) > 1:
            holders = holders[1:]
        if node.tag not in HEADINGS:
            points = 1 + text.count(",") + min(len(text) / 100, 3)
            for level, x in enumerate(holders):
                x.points += points / (1, 2)[level] if level < 2 else points / (3 * level)
    for x in elements:
        x.points *= 1 - x.link_chars / max(x.chars, 1)
    best = max((x for x in elements if x.chars), key=lambda x: x.points)
    best = next((x for x in best.up() if x.tag in WHOLE), best)
    while best.tag not in WHOLE and best.parent and best.parent.chars == best.chars:  # nothing else in there
        best = best.parent

    def same_article(x: _Element) -> bool:
        """A sibling of the container that holds a heading or a paragraph with few links, or has many points
        itself. The site's own header is none."""
        return x.prose and not x.marked and x.link_chars * 2 < x.chars or x.points >= SIBLING_SHARE * best.points > 0

    kept = {id(x) for x in elements if x is best or best.tag not in WHOLE and x.parent is best.parent and same_article(x)}
    return "\n\n".join(text for node, text, _ in blocks if any(id(x) in kept for x in node.up()))


def extract_main_text(page: Column) -> Column:
    """:func:`main_text` of a column of whole pages."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(main_text)

    return extract(page)
