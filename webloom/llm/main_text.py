"""The main text of web pages, found by scoring the elements of the page tree.

Paragraphs earn points for their length and their commas. They pass them to the
elements around them, less with each step up, and less for text made of links. The
best element and its better siblings are the article.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webloom.functions.html5 import Element, parse
from webloom.llm.common import values

#: Elements that never hold article text.
DROPPED = frozenset(
    """script style noscript template iframe object embed svg math canvas audio video nav footer aside button input
    select textarea dialog menu title head meta link map""".split()
)
#: Elements whose text runs on with the text around them; all others begin a new block.
INLINE = frozenset(
    """a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small
    span strike strong sub sup time tt u var wbr""".split()
)
PARAGRAPHS = frozenset("p pre blockquote li dt dd td th h1 h2 h3 h4 h5 h6 figcaption".split())
#: Words in a class, id or role that mark menus, notices, adverts and the like.
MARKS = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs consent contentinfo cookie cookies
    disclaimer footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup
    promo promoted promotion related search share sharing sidebar signup skip social sponsor sponsored subscribe subscription
    toolbar widget widgets""".split()
)
#: Words that mark what readers wrote.
COMMENTS = frozenset("comment comments commentlist disqus replies reply respond".split())
ARTICLE = ("article", "main")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def main_elements(root: Element) -> set[int]:
    """Elements that hold an article or nearly all of the page's text, whatever they are called."""
    texts: dict[int, int] = {}
    free: dict[int, int] = {}  # text that no name marks as something else
    main: set[int] = set()
    todo: list[tuple[Element, bool]] = [(root, False)]
    while todo:
        el, seen = todo.pop()
        children = [c for c in el.children if not isinstance(c, str) and c.tag not in DROPPED]
        if not seen:
            todo.append((el, True))
            todo.extend((c, False) for c in children if not marked(c, COMMENTS))
            continue
        own = sum(len(c.strip()) for c in el.children if isinstance(c, str))
        texts[id(el)] = own + sum(texts.get(id(c), 0) for c in children)
        free[id(el)] = own + sum(free.get(id(c), 0) for c in children if c.tag != "form" and not marked(c, MARKS))
        if el.tag in ARTICLE or any(id(c) in main for c in children):
            main.add(id(el))
    return main | {el for el, n in texts.items() if 2 * n > texts[id(root)] and n >= 9 * free[id(root)]}


def marked(el: Element, words: frozenset[str]) -> bool:
    """Whether one of ``words`` is part of an element's class, id or role. Parts of a line, such as words in code, have no such names."""
    names = " ".join(el.attrs.get(k, "") for k in ("class", "id", "role"))
    return bool(names) and el.tag not in INLINE and any(part.lower() in words for part in _NAME_PARTS.findall(names))


def is_boilerplate(el: Element, in_article: bool, main: set[int]) -> bool:
    """Whether an element holds something else than article text, by its tag and its names."""
    attrs = el.attrs
    if el.tag in DROPPED or (el.tag == "header" and not in_article) or "hidden" in attrs or attrs.get("aria-hidden") == "true":
        return True
    if "display:none" in attrs.get("style", "").replace(" ", "").lower():
        return True
    if el.tag in ("body", "html", "main"):
        return False
    return marked(el, COMMENTS) or (id(el) not in main and (el.tag == "form" or marked(el, MARKS)))


class Block:
    """A run of text without a block boundary inside, and the elements around it, innermost last."""

    __slots__ = ("text", "linked", "around")

    def __init__(self, text: str, linked: int, around: tuple):
        self.text, self.linked, self.around = text, linked, around


def blocks_of(root: Element) -> list[Block]:
    """The page's text blocks in page order, without boilerplate elements."""
    blocks: list[Block] = []
    parts: list[str] = []
    linked, around = 0, (root,)
    main = main_elements(root)

    def end() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            blocks.append(Block(text, linked, around))
        parts.clear()
        linked = 0

    todo: list[tuple] = [(child, (root,), False, False) for child in reversed(root.children)]
    while todo:
        node, path, link, in_article = todo.pop()
        if path is not around:
            end()
            around = path
        if isinstance(node, str):
            parts.append(node)
            linked += len(node) * link
        elif node is None:
            continue
        elif node.tag == "br":
            parts.append("\n")
        elif not is_boilerplate(node, in_article, main):
            inside = path if node.tag in INLINE else (*path, node)
            if inside is not path:
                todo.append((None, (*path,), link, in_article))
            inner = (inside, link or node.tag == "a", in_article or node.tag in ARTICLE)
            todo.extend((child, *inner) for child in reversed(node.children))
    end()
    return blocks


def article(blocks: list[Block]) -> list[Block]:
    """The blocks that belong to the main text."""
    score: dict[int, float] = {}
    lengths: dict[int, list[int]] = {}
    paths: dict[int, tuple] = {}
    for block in blocks:
        for depth, el in enumerate(block.around):
            paths[id(el)] = block.around[: depth + 1]
            length = lengths.setdefault(id(el), [0, 0])
            length[0] += len(block.text)
            length[1] += min(block.linked, len(block.text))
        points = 1 + block.text.count(",") + min(len(block.text) / 100, 3)
        # A paragraph gives its points to the elements around it; bare text counts for the element it lies in.
        around = block.around[:-1] if block.around[-1].tag in PARAGRAPHS and len(block.around) > 1 else block.around
        for up, el in enumerate(reversed(around)):
            score[id(el)] = score.get(id(el), 0) + points / (up + 1 if up < 2 else 3 * up)
    if not score:
        return []
    rated = {k: s * (1 - lengths[k][1] / lengths[k][0]) for k, s in score.items()}
    path = paths[max(rated, key=lambda k: (rated[k], -len(paths[k])))]
    marked = [depth for depth, el in enumerate(path) if el.tag in ARTICLE]
    if marked:
        top = path[marked[0]]
        return [b for b in blocks if top in b.around]
    depth, top = len(path) - 1, path[-1]
    least = 0.2 * rated[id(top)]

    def belongs(block: Block) -> bool:
        if len(block.around) <= depth or block.around[:depth] != path[:-1]:
            return False
        sibling = block.around[depth]
        if sibling.tag in PARAGRAPHS:
            return 4 * block.linked < len(block.text)
        return sibling is top or rated.get(id(sibling), 0) >= max(1.0, least)

    return [b for b in blocks if belongs(b)]


def main_text(html: str | None) -> str:
    """The main text of one page: its blocks in page order, an empty line between them."""
    if not html:
        return ""
    return "\n\n".join(b.text for b in article(blocks_of(parse(html))))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text of every page of ``pages (page_id, url, html)``.

    Returns one row per row of ``pages``: ``page_id``, ``url``, ``text`` and
    ``n_chars`` (its code points). Null and empty pages, and pages without any text
    outside menus and the like, have an empty text.
    """

    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(html) for html in values(pages, 32)], pa.string())

    text = F.arrow_udf(extract, "string")("html")
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
