"""Main text of web pages by tag-path ratios.

The path of a text is the chain of tags from the page's root down to it.  Texts of an article share
few paths and are long and full of punctuation; menus and notices are short.  So text length and
punctuation are summed up per path, smoothed over the page, and multiplied; names that are usual for menus and
adverts lower the product.  The paths that stand out mark the article's element: the nearest one that holds most
of them.  Its blocks are taken whole, but for those that are named like a menu and don't stand out.  Blocks beside it
whose paths stand out too belong to the article, with all that lies between.
"""

from __future__ import annotations

import re
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that never hold main text.
BOILERPLATE_TAGS = frozenset(
    "head title script style noscript template footer aside form button select textarea iframe object svg canvas dialog".split()
)
#: Elements that seldom hold main text; so do those named by the words below.
FAINT_TAGS = frozenset("nav menu header".split())
#: What the score of a text in them is multiplied by.
FAINT = 0.2
#: Words in a class, an id or a role that mark menus, adverts, notices, reader comments and the like.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent notice notices popup modal "
    "nav navbar navigation menu breadcrumb breadcrumbs sidebar widget related recommended share sharing social newsletter subscribe "
    "signup login comment comments reply replies discussion footer masthead pagination pager toolbar alert disclaimer".split()
)
#: Those of them whose blocks are often longer than the article.
LONG_WORDS = frozenset("cookie cookies consent disclaimer comment comments reply replies discussion related recommended".split())
ARTICLE_WORDS = frozenset("article content post entry story main body text".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that hold a part of a text, never all of it.
TEXT_TAGS = INLINE_TAGS | frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li ul ol dl dt dd td th tr tbody table figure figcaption".split())
RAW_TAGS = frozenset("script style textarea title noscript iframe".split())
#: Tags that a start tag closes if they are open: a new item ends the one before.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("ul ol dl table div article section main body html td th".split())

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([A-Za-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|\Z)", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORDS = re.compile(r"[a-z]+")
_PUNCTUATION = re.compile(r"[.,;:!?…。，、]")


class Element:
    __slots__ = ("tag", "parent", "path", "dropped", "faint", "article", "mark")

    def __init__(self, tag: str, parent: Element | None, path: int, dropped: bool, faint: bool, article: bool, mark: Mark | None = None):
        self.tag, self.parent, self.path, self.dropped, self.faint = tag, parent, path, dropped, faint
        self.article, self.mark = article, mark


class Mark:
    """An element with listed words in its names; ``outer`` is the nearest one around it."""

    __slots__ = ("outer", "words", "long", "own", "size", "article", "open", "dropped", "faint")

    def __init__(self, outer: Mark | None, words: frozenset[str], long: bool):
        self.outer, self.words, self.long = outer, words, long
        self.own = self.size = 0
        self.article = self.dropped = self.faint = False
        self.open: frozenset[frozenset[str]] = frozenset()


def _drop_marked(marks: list[Mark], out: list[tuple[Element, str]], free_article: bool) -> None:
    """Decides which marked elements are boilerplate: what is often longer than an article is dropped, all else is faint.

    A listed word may also describe a page's layout, as in ``has-sidebar``.  So it does not count on an element
    that holds an article element.  On a page without one elsewhere, it does not count either on an element, or on
    all elements marked by the same words together, that hold most of the text.
    """
    total = 0
    for node, text in out:
        if not node.dropped:
            size = len(text.strip())
            total += size
            if node.mark:
                node.mark.own += size
    for mark in reversed(marks):  # inner ones first
        mark.size += mark.own
        if mark.outer:
            mark.outer.size += mark.size
            mark.outer.article |= mark.article
    together: dict[frozenset[str], int] = {}
    for mark in marks:
        around = mark.outer.open if mark.outer else frozenset()
        layout = mark.article or (not free_article and not mark.long and 2 * mark.size > total)
        mark.open = around if layout else around | {mark.words | {"long"} if mark.long else mark.words}
        for words in mark.open:
            together[words] = together.get(words, 0) + mark.own
    layouts = {w for w, size in together.items() if not free_article and "long" not in w and 2 * size > total}
    for mark in marks:
        mark.faint = not mark.open <= layouts
        mark.dropped = any("long" in words for words in mark.open - layouts)
    for node, _ in out:
        if node.mark:
            node.dropped, node.faint = node.dropped or node.mark.dropped, node.faint or node.mark.faint


def text_nodes(html: str) -> list[tuple[Element, str]]:
    """Decoded texts of a page in order, each with its element; a block's border is a text of one line break."""
    paths: dict[tuple[int, str], int] = {}
    here = Element("", None, 0, False, False, False)
    out: list[tuple[Element, str]] = []
    marks: list[Mark] = []
    free_article = False
    at, size = 0, len(html)
    while at < size:
        found = _MARKUP.search(html, at)
        start = found.start() if found else size
        if start > at and not here.dropped:
            out.append((here, unescape(html[at:start])))
        if not found:
            break
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if tag not in INLINE_TAGS:
            out.append((here, "\n"))
        if found[1]:
            node = here
            while node.parent and node.tag != tag:
                node = node.parent
            if node.parent:
                here = node.parent
            continue
        if tag in VOID_TAGS:
            continue
        closes = CLOSED_BY.get(tag) or (set() if tag in INLINE_TAGS else {"p"})
        node, last = here, None
        while node.parent and (node.tag not in SCOPES or node.tag in closes):
            if node.tag in closes:
                last = node
            node = node.parent
        if last:
            here = last.parent
        names = [n.lower() for own in _NAMES.findall(found[3]) for n in "".join(own).split()]
        words = {w for name in names for w in _WORDS.findall(name)}
        in_article = here.article
        dropped = here.dropped or tag in BOILERPLATE_TAGS
        faint = here.faint or (tag in FAINT_TAGS and not (tag == "header" and in_article))
        listed, mark = words & BOILERPLATE_WORDS, here.mark
        if tag in ("article", "main"):
            if not dropped and not listed:
                free_article = free_article or not mark
                if mark:
                    mark.article = True
        elif listed and not dropped and tag not in ("html", "body"):
            # A sidebar is told apart from what only has one.
            mark = Mark(mark, frozenset(listed | {"whole" for n in names if n in listed}), bool(listed & LONG_WORDS) and not words & ARTICLE_WORDS)
            marks.append(mark)
        article = in_article or tag in ("article", "main")
        path = paths.setdefault((here.path, tag), len(paths) + 1)
        if found[3].endswith("/") and tag in ("svg", "iframe"):
            continue
        here = Element(tag, here, path, dropped, faint, article or bool(words & ARTICLE_WORDS and tag in ("div", "section")), mark)
        if tag in RAW_TAGS:  # what looks like markup in here is none
            end = re.compile(rf"</{tag}[^>]*+(?:>|\Z)", re.I).search(html, at)
            at = end.end() if end else size
            here = here.parent
    if marks:
        _drop_marked(marks, out, free_article)
    return out


def path_scores(found: list[tuple[Element, str]], width: int = 2) -> np.ndarray:
    """Fused ratio of each text's path: characters times punctuation per text, smoothed along the page, less where names speak against it."""
    path = np.array([e.path for e, _ in found])
    texts = np.bincount(path)
    length = np.bincount(path, [len(t) for _, t in found])
    signs = np.bincount(path, [len(_PUNCTUATION.findall(t)) for _, t in found])
    kernel = np.exp(-np.linspace(-2, 2, 2 * width + 1) ** 2 / 2)
    smooth = lambda x: np.convolve(x, kernel / kernel.sum(), "full")[width:-width]
    named = np.where([e.faint for e, _ in found], FAINT, 1)
    return named * smooth((length / np.maximum(texts, 1))[path]) * (1 + smooth((signs / np.maximum(texts, 1))[path]))


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in order, joined by one space; empty if there is none."""
    everything = text_nodes(html or "")
    solid = [(e, t) for e, t in everything if not e.dropped and not t.isspace()]
    if not solid:
        return ""
    scores = path_scores(solid)
    limit = scores.mean() + 0.5 * scores.std() if len(solid) > 2 else 0
    strong = [(s, e) for s, (e, _) in zip(scores, solid) if s >= min(limit, scores.max())]
    # The article is the nearest element that holds most of what stands out.
    weight: dict[int, float] = {}
    element: dict[int, Element] = {}
    for score, node in strong:
        while node:
            weight[id(node)] = weight.get(id(node), 0) + score
            element[id(node)] = node
            node = node.parent
    total = sum(s for s, _ in strong)
    holding = [element[i] for i, w in weight.items() if w >= 0.6 * total]
    top = max(holding, key=_depth)
    while top.parent and top.tag in TEXT_TAGS:
        top = top.parent
    # Where a text outside that element stands out by its path, its block is taken too: the child of the nearest
    # common ancestor that holds it.
    around = set()
    node = top
    while node:
        around.add(id(node))
        node = node.parent
    passing = {e.path for _, e in strong}
    inside: dict[int, bool] = {id(top): True}
    seen = {id(top)}
    for node, _ in solid:
        if node.path in passing:
            block = None
            while node and id(node) not in seen and id(node) not in around:
                seen.add(id(node))
                block, node = node, node.parent
            if block and id(node) in around and id(node) != id(top):
                inside[id(block)] = True
    within = []
    for node, _ in everything:
        chain, at = [], node
        while at and id(at) not in inside:
            chain.append(id(at))
            at = at.parent
        own = bool(at) and inside[id(at)]
        inside.update(dict.fromkeys(chain, own))
        # A text right in a common ancestor is a block of its own.
        within.append(own or (id(node) in around and node.path in passing and not node.dropped))
    if top.tag in ("body", "html", ""):
        # Nothing but the page itself holds the article: it begins and ends with paths that stand out, or with a heading.
        ends = [own and (e.path in passing or _in_heading(e)) and not t.isspace() for own, (e, t) in zip(within, everything)]
        within = ends if any(ends) else within
    first, last = within.index(True), len(within) - within[::-1].index(True)
    left_out = lambda e: e.dropped or (e.faint and e.path not in passing)
    return " ".join("".join("\n" if left_out(e) else t for e, t in everything[first:last]).split())


def _in_heading(node: Element) -> bool:
    while node.parent and node.tag in INLINE_TAGS:
        node = node.parent
    return node.tag in ("h1", "h2", "h3")


def _depth(node: Element) -> int:
    depth = 0
    while node.parent:
        node, depth = node.parent, depth + 1
    return depth


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` (the main text) of every page, from its whole ``html``.

    Menus, headers, footers, sidebars, notices, adverts, forms and reader comments are left out.  A null
    or empty page has an empty text.  An empty table gives an empty result.
    """

    @F.pandas_udf("string")
    def text(html: pd.Series) -> pd.Series:
        return pd.Series([main_text(h) for h in html], dtype=object)

    return pages.select("page_id", "url", text(F.col("html").cast("string")).alias("text"))
