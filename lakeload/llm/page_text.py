"""Main text of web pages by tag-path ratios.

Every text node of a page belongs to the path of tags from the root to it.
Article paragraphs share one path that holds much text with punctuation;
menus and notices have paths with little text in each node. For each path the
text length and the punctuation of its nodes are added up and divided by the
number of nodes. The two ratios are smoothed along the page and multiplied.
Markup that names a part as something else (menus, adverts, comments, forms), or
another part as the article, lowers a path's ratio; it does not decide alone, so an article in
a wrongly named element is found as well. Paths that reach a threshold are content. Short
headings and lists go with the content around them.
"""

from __future__ import annotations

import html
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm.rows import map_rows

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:"[^"]*+"|'[^']*+'|[^'">])*+)>"""
    r"""|<(?P<end2>/?)(?P<name2>[a-zA-Z][^\s/>]*)(?P<rest2>[^>]*+)(?:>|\Z)""",
    re.S,
)
_MARK = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_PUNCTUATION = re.compile(r"[.,;:!?…。，、！？؟]")

#: Elements whose content is never page text.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "select", "button", "object"}
#: Elements that hold something other than the article.
ASIDE = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "head", "fieldset"}
#: Words in class, id or role that say the same of any element.
ASIDE_WORDS = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "disqus", "footer", "header", "login", "masthead", "menu", "modal", "nav", "navbar",
    "navigation", "newsletter", "notice", "popup", "promo", "promoted", "promotion", "related", "replies", "search",
    "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
#: Words in a class name by which it tells how a page looks, not what an element is ("has-sidebar").
LOOKS = {"has", "no", "with", "without", "is", "not", "fixed", "sticky", "open", "closed", "enabled", "disabled", "layout", "below", "above"}
#: Content paths have at least this part of the page's mean ratio.
THRESHOLD = 0.1
#: What is left of a path's ratio if its markup speaks against it.
DOUBT = 0.02
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that run on within a line of text; they are no part of a path.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins",
    "kbd", "label", "mark", "nobr", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub",
    "sup", "time", "tt", "u", "var", "wbr",
}
#: Start tags that end an open element of the same kind.
SIBLINGS = {
    "li": {"li"}, "p": {"p"}, "option": {"option"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "dt": {"dt", "dd"}, "dd": {"dt", "dd"},
}
#: Elements nested deeper become siblings, as in browsers.
DEEPEST = 500
_SCOPES = {"ul", "ol", "dl", "table", "article", "section", "div", "main", "body", "blockquote"}
_CONTAINERS = {"article", "main", "section", "div", "td", "blockquote"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}


class Node:
    __slots__ = ("name", "parent", "aside", "path", "depth", "article", "container")

    def __init__(self, name: str, parent: Node | None, aside: bool):
        self.name, self.parent, self.aside = name, parent, aside
        self.path = hash((parent.path if parent else 0, name, aside))  # stands for the tags from the root to here
        self.depth = parent.depth + 1 if parent else 0
        # the outermost article or main element, and the innermost container
        self.article: Node | None = (parent.article if parent else None) or (self if name in ("article", "main") else None)
        self.container: Node | None = self if name in _CONTAINERS else parent.container if parent else None


def is_aside(name: str, attributes: str) -> bool:
    if name in ASIDE:
        return True
    if name in ("html", "body", "article", "main") or "=" not in attributes:
        return False
    names = (name for m in _MARK.finditer(attributes) for name in "".join(x or "" for x in m.groups()).lower().split())
    words = (set(re.split(r"[^a-z]+", name)) for name in names)
    return any(not ASIDE_WORDS.isdisjoint(w) and LOOKS.isdisjoint(w) for w in words)


def blocks(page: str) -> list[tuple[Node, str]]:
    """The page's text blocks in order, each with the element that holds it.

    Unclosed and wrongly nested tags are tolerated: an end tag closes the
    nearest open element of its name, and one without such is ignored.
    """
    node = Node("", None, False)
    found: list[tuple[Node, str]] = []
    parts: list[str] = []
    at, skip = 0, None
    inline: list[bool] = []  # for open inline elements: whether they hold something else than text of the page

    def flush() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            found.append((node, text))

    for token in _TOKEN.finditer(page):
        if token.start() < at:
            continue
        if skip is None and not any(inline):
            parts.append(page[at : token.start()])
        at = token.end()
        name = (token["name"] or token["name2"] or "").lower()
        if not name:
            continue
        ending, rest = token["end"] or token["end2"], token["rest"] or token["rest2"] or ""
        if name in RAW and not ending and not rest.endswith("/"):
            close = re.compile(rf"</{re.escape(name)}(?=[\s/>])[^>]*>?", re.I).search(page, at)
            at = close.end() if close else len(page)
        elif name == "br":
            parts.append(" ")
        elif name in INLINE:
            if not ending:
                inline.append(is_aside(name, rest))
            elif inline:
                inline.pop()
        elif name in VOID:
            flush()
        elif ending:
            flush()
            inline.clear()
            to = node
            while to.parent and to.name != name:
                to = to.parent
            node = to.parent or node
        else:
            flush()
            inline.clear()
            up = node
            while up.parent and up.name not in _SCOPES:
                if up.name in SIBLINGS.get(name, ()) or up.name == "p":
                    node = up.parent
                up = up.parent
            if node.depth == DEEPEST:
                node = node.parent or node
            node = Node(name, node, node.aside or is_aside(name, rest))
    if not any(inline):
        parts.append(page[at:])
    flush()
    return found


def smooth(values: list[float]) -> list[float]:
    """Weighted mean of each value with two neighbours on either side."""
    weights = {-2: 0.05, -1: 0.25, 0: 0.4, 1: 0.25, 2: 0.05}
    out = []
    for i in range(len(values)):
        near = [(w, values[i + d]) for d, w in weights.items() if 0 <= i + d < len(values)]
        out.append(sum(w * v for w, v in near) / sum(w for w, _ in near))
    return out


def path_ratios(found: list[tuple[Node, str]]) -> dict[int, float]:
    """The fused ratio of each path: how much text with punctuation its nodes and their neighbours hold."""
    totals: dict[int, list[float]] = {}
    for node, text in found:
        total = totals.setdefault(node.path, [0, 0, 0])
        total[0] += len(text)
        total[1] += len(_PUNCTUATION.findall(text))
        total[2] += 1
    length = smooth([totals[n.path][0] / totals[n.path][2] for n, _ in found])
    points = smooth([(1 + totals[n.path][1]) / totals[n.path][2] for n, _ in found])
    by_path: dict[int, list[float]] = {}
    for (node, _), a, b in zip(found, length, points):
        by_path.setdefault(node.path, []).append(a * b)
    return {path: sum(scores) / len(scores) for path, scores in by_path.items()}


def main_text(page: str | None, threshold: float = THRESHOLD) -> str:
    """The article's blocks joined by spaces; empty for a null, empty or textless page."""
    found = blocks(page or "")
    if not found:
        return ""
    ratio = path_ratios(found)
    aside = all(node.aside for node, _ in found)  # then this tells nothing
    plain = [(len(text), node.article) for node, text in found if node.aside == aside]
    named = sum(size for size, article in plain if article) >= 0.3 * sum(size for size, _ in plain)
    doubts = [node.aside + (named and not node.article) for node, _ in found]
    scores = [ratio[node.path] * DOUBT**doubt for (node, _), doubt in zip(found, doubts)]
    chars = [len(text) for _, text in found]
    least = threshold * sum(s * c for s, c in zip(scores, chars)) / sum(chars)
    content = [score >= least for score in scores]

    # What lies in a container of mostly content belongs to it, as short lists do; outside containers, what lies between content.
    inside: dict[Node | None, int] = {}
    for (node, text), chosen in zip(found, content):
        inside[node.container] = inside.get(node.container, 0) + (len(text) if chosen else -len(text))
    doubt = min((d for d, chosen in zip(doubts, content) if chosen), default=0)
    first, last = content.index(True), len(content) - content[::-1].index(True)
    for i, (node, _) in enumerate(found):
        if doubts[i] <= doubt and inside[node.container] > 0 and (node.container or first <= i < last):
            content[i] = True
    for i in reversed(range(len(found) - 1)):  # a heading goes with what follows it
        if found[i][0].name in _HEADINGS and doubts[i] <= doubt:
            content[i] |= content[i + 1]
    return " ".join(text for (_, text), chosen in zip(found, content) if chosen)


def extract(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The main text of each page: page_id, url, text and its length n_chars.

    A null or empty page gives an empty text. Rows keep their page_id and url,
    null or repeated; other columns are not used.
    """

    def each(page_id, url, page):
        text = main_text(page, threshold)
        yield page_id, url, text, len(text)

    return map_rows(pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")),
                    lambda: each, "page_id long, url string, text string, n_chars long")
