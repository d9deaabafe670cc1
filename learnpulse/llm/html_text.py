"""The main text of web pages, found by scoring the page's tree.

Paragraphs earn points for their length and their commas, less what is link
text, and pass them to the elements around them.  The element with the most
points holds the article; what is around it and also reads like text belongs to
it.  Menus, footers and the like are left out by their tag.  Forms, and elements
whose role or class names a comment, an advert or another side matter, are left out
too, unless most of the page's text is inside: page builders and site frameworks
give such names to elements that hold the whole page.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F

#: Elements whose content is not text of the page.
RAW = "script|style|noscript|template|textarea|iframe|svg|math|object|title|xmp|noembed|noframes"
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
LEFT_OUT = frozenset("head nav footer aside button select datalist dialog menu".split())
LEFT_OUT_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar".split())
LEFT_OUT_NAMES = frozenset(
    "ad ads adv advert advertisement advertising banner sponsor sponsored promo promotion sidebar side rail menu nav navbar"
    " navigation breadcrumb breadcrumbs pagination pager footer masthead comment comments commentlist disqus replies cookie"
    " cookies consent gdpr notice popup modal overlay newsletter subscribe subscription signup login share sharing social"
    " related recommended recommendations widget toolbar hidden".split()
)
#: Names of what readers add, which can be longer than the article.
READERS_NAMES = frozenset("comment comments commentlist disqus replies".split())
ARTICLE_TAGS = frozenset("article main h1".split())
BLOCKS = frozenset(
    "address article aside blockquote body br caption center dd details div dl dt fieldset figcaption figure footer form h1 h2"
    " h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Start tags that end an open element of these kinds, up to the nearest container.
_PARAGRAPH_ENDERS = BLOCKS - {"br", "html", "body", "caption", "td", "th", "tr", "tbody", "thead", "tfoot"}
_CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}

TOKEN = re.compile(
    rf"<!--(?:>|->|.*?(?:-->|\Z))"
    rf"|<(?P<raw>{RAW})(?=[\s/>])[^>]*+(?:>.*?(?:</(?P=raw)(?=[\s/>])[^>]*+(?:>|\Z)|\Z)|\Z)"
    rf"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*+)(?:>|\Z)"
    rf"|<[!?/][^>]*+(?:>|\Z)",
    re.I | re.S,
)
ATTRIBUTE = re.compile(r"(?<![^\s\"'/])(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?(?=[\s/\"']|\Z)", re.I)
NAME_PART = re.compile(r"[A-Za-z][a-z]*|[A-Z]+")

#: Text of which a page's doubtful element must hold more to be taken for its article.
LEAST_ARTICLE = 140
#: An article beside the best one belongs to it if it has this share of its score.
LEAST_SCORE = 0.5
#: Points that reach an ancestor at less than this share are not worth following.
LEAST_SHARE = 0.01
#: Text around the best element belongs to the article if less than this share of it is links.
MOST_LINKS = 0.3


class Element:
    """A node of the page.  ``chars`` and ``link_chars`` first count its own text, then all inside it."""

    __slots__ = ("tag", "parent", "left_out", "doubt", "in_link", "in_article", "holds_article", "points", "chars", "link_chars", "kept")

    def __init__(self, tag: str, parent: Element | None, left_out: bool, doubt: str | None):
        self.tag, self.parent, self.left_out, self.doubt = tag, parent, left_out, doubt
        self.in_link = tag == "a" or (parent is not None and parent.in_link)
        self.in_article = tag in ("article", "main") or (parent is not None and parent.in_article)
        self.holds_article = tag in ARTICLE_TAGS
        self.points = 0.0
        self.chars = self.link_chars = 0
        self.kept = False

    @property
    def score(self) -> float:
        return self.points * (1 - self.link_chars / max(self.chars, 1))

    @property
    def reads_like_text(self) -> bool:
        return self.link_chars < MOST_LINKS * self.chars


def judge_element(tag: str, attributes: str, inside_article: bool) -> tuple[bool, str | None]:
    """(whether an element is left out for certain, the doubt about it: ``side``, ``readers`` or None)."""
    if tag in LEFT_OUT or (tag == "header" and not inside_article):
        return True, None
    doubt = "side" if tag == "form" else None
    if not attributes.strip(" /") or tag in ("html", "body", "article", "main"):
        return False, doubt
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name == "hidden" or (name == "aria-hidden" and value.lower() == "true"):
            return True, None
        if name == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value, re.I):
            return True, None
        if name == "role" and value.lower() in LEFT_OUT_ROLES:
            doubt = doubt or "side"
        if name in ("class", "id"):
            parts = {part.lower() for part in NAME_PART.findall(value)}
            if parts & READERS_NAMES:
                doubt = "readers"
            elif parts & LEFT_OUT_NAMES:
                doubt = doubt or "side"
    # Doubts about a few words inside a paragraph are not put off.
    return (doubt is not None and tag not in BLOCKS), doubt


def read_blocks(page: str) -> tuple[list[Element], list[tuple[Element, str]]]:
    """The page's elements, and its blocks of text with the element that holds each, in order."""
    root = Element("#root", None, False, None)
    here, end = root, 0
    elements, still_open = [root], Counter()
    blocks: list[tuple[Element, str]] = []
    pieces: list[str] = []
    holder = root
    link_chars = 0

    def text(raw: str) -> None:
        nonlocal link_chars
        if raw and not here.left_out:
            decoded = html.unescape(raw)
            pieces.append(decoded)
            if here.in_link:
                link_chars += len(decoded.strip())

    def finish() -> None:
        nonlocal link_chars, pieces
        block = " ".join("".join(pieces).split())
        if block:
            blocks.append((holder, block))
            holder.chars += len(block)
            holder.link_chars += min(link_chars, len(block))
        pieces, link_chars = [], 0

    def leave(tags: set[str] | frozenset[str], stop: set[str] | frozenset[str]) -> None:
        """Close the nearest open element of these tags, unless a stop tag is nearer."""
        nonlocal here
        if not any(still_open[tag] for tag in tags):
            return
        node = here
        while node is not root and node.tag not in tags:
            if node.tag in stop:
                return
            node = node.parent
        while here is not node.parent:
            still_open[here.tag] -= 1
            here = here.parent

    for token in TOKEN.finditer(page):
        text(page[end : token.start()])
        end = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag in BLOCKS:
            finish()
        if token["close"]:
            leave({tag}, frozenset({"td", "th", "table"}) if tag not in BLOCKS else frozenset())
        else:
            if tag in _PARAGRAPH_ENDERS:
                leave({"p"}, {"td", "th", "table", "button"})
            if tag in _CLOSES:
                leave(*_CLOSES[tag])
            if tag not in VOID:
                left_out, doubt = judge_element(tag, token["attributes"], here.in_article)
                here = Element(tag, here, here.left_out or left_out, doubt)
                elements.append(here)
                still_open[tag] += 1
        if tag in BLOCKS:
            holder = here
            while holder.parent is not None and holder.tag not in BLOCKS:
                holder = holder.parent
    text(page[end:])
    finish()
    return elements, blocks


def _ancestors(node: Element | None) -> Iterator[Element]:
    while node is not None:
        yield node
        node = node.parent


def _add_up(elements: list[Element]) -> None:
    """Let every element count all text inside it.  Children come after their parents."""
    for node in reversed(elements[1:]):
        node.parent.chars += node.chars
        node.parent.link_chars += node.link_chars
        node.parent.holds_article |= node.holds_article


def without_side_matter(elements: list[Element], blocks: list[tuple[Element, str]]) -> list[tuple[Element, str]]:
    """The blocks outside doubtful elements, except those that hold most of the page's text."""
    own = [(node.chars, node.link_chars) for node in elements]
    _add_up(elements)
    most = max((elements[0].chars - elements[0].link_chars) / 2, LEAST_ARTICLE)
    for node in elements[1:]:
        holds_page = node.chars - node.link_chars > most and (node.doubt != "readers" or node.holds_article)
        node.left_out = node.parent.left_out or (node.doubt is not None and not holds_page)
    for node, (chars, link_chars) in zip(elements, own):
        node.chars, node.link_chars = (0, 0) if node.left_out else (chars, link_chars)
    return [(holder, block) for holder, block in blocks if not holder.left_out]


def main_text(page: str) -> str:
    """The article's blocks, joined by single spaces."""
    elements, blocks = read_blocks(page)
    blocks = without_side_matter(elements, blocks)
    if not blocks:
        return ""
    for holder, block in blocks:
        plain = 1 - holder.link_chars / max(holder.chars, 1)
        points = (min(len(block) / 100, 3) + block.count(",") + min(len(block) / 25, 1)) * plain
        share = 1.0
        # A paragraph's points go to what is around it; text directly in a container counts for that.
        node = holder if holder.tag not in ("p", "pre", "li", "h1", "h2", "h3", "h4", "h5", "h6", "td", "blockquote") else holder.parent
        while node is not None and share > LEAST_SHARE:
            node.points += points * share
            share /= 2 if share == 1 else 1.5
            node = node.parent
    _add_up(elements)
    best = max((node for node in elements if node.chars), key=lambda node: node.score)
    around = list(_ancestors(best))
    article = next((node for node in around if node.tag == "article"), None)
    if article is not None:
        for node in elements[1:]:
            beside = node.tag == "article" and node.parent is article.parent and node.score >= LEAST_SCORE * article.score
            node.kept = node.parent.kept or node is article or beside
        return " ".join(block for holder, block in blocks if holder.kept)

    # Everything in <main>, or on the page, that reads like text; ``kept`` goes down the tree from where that holds.
    whole = next((node for node in around if node.tag == "main"), elements[0])
    path, within = set(around[1:]), {whole}
    for node in elements:
        if node.parent in within:
            within.add(node)
        if node in within and node not in path:
            node.kept = node is best or (node.parent is not None and node.parent.kept and node.parent not in path) or node.reads_like_text
    text_of = lambda holder: holder in within and (holder.reads_like_text if holder in path else holder.kept)
    return " ".join(block for holder, block in blocks if text_of(holder))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages``.

    A null or empty page, and one without an article, has an empty text.
    Broken markup is read as browsers do as far as it matters for text:
    unclosed elements end with their container or the page.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": [main_text(page or "") for page in batch["html"]]})

    found = pages.select("page_id", "url", "html").mapInPandas(rows, "page_id long, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))
