"""A small, forgiving HTML reader: element tree, text blocks and node features."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from math import log1p

import numpy as np

_COMMENT = r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
#: A comment, declaration or tag; a ``>`` inside quotes does not end a tag.
_TOKEN = re.compile(_COMMENT + r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>", re.S)
#: The same for pages whose quotes do not close.
_ROUGH_TOKEN = re.compile(_COMMENT + r"|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>", re.S)
_ATTRIBUTE = re.compile(r"""(class|id|role|itemprop|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_ANY_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
_NOT_SHOWN = re.compile(r"(?<![\w-])display\s*:\s*none\b", re.I)
_PART, _HUMP = re.compile(r"[a-z]+"), re.compile(r"([a-z])([A-Z])")
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is never text of the page.
HIDDEN = frozenset("head script style noscript template svg iframe object select textarea button title canvas "
                   "annotation annotation-xml".split())
#: Elements read up to their end tag without looking at markup inside.
RAW = frozenset("script style textarea title noscript iframe template".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr math mfrac mi mn mo mover mroot mrow ms msqrt msub msubsup msup mtext munder "
    "munderover semantics annotation annotation-xml".split())
#: Any other start tag ends an open head.
_HEAD_PARTS = frozenset("base head link meta noscript script style template title".split())
#: A start tag ends open elements of these kinds, up to the nearest container.
_CLOSES = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
    "option": ("option",), "thead": ("tr", "td", "th"), "tbody": ("thead", "tbody", "tr", "td", "th"),
}
_CONTAINERS = frozenset("ul ol dl table body html article section main div nav aside footer header form blockquote".split())


BREAK = -1


@dataclass
class Node:
    tag: str
    parent: int
    depth: int
    tokens: tuple[str, ...] = ()
    hidden: bool = False
    children: list[int] = field(default_factory=list)


@dataclass
class Page:
    """Elements in page order (0 is the root) and pieces of text with their element.

    ``BREAK`` instead of an element marks where a block begins or ends.
    """

    nodes: list[Node]
    texts: list[tuple[int, str]]


def _hides(attributes: str) -> bool:
    """Whether an element has the attribute ``hidden`` or a style that does not display it."""
    lower = attributes.lower()
    if "hidden" not in lower and "display" not in lower:
        return False
    return any(name.lower() == "hidden" or (name.lower() == "style" and _NOT_SHOWN.search(value))
               for name, value in _ANY_ATTRIBUTE.findall(attributes))


def parse(html: str) -> Page:
    """Reads any string; unclosed and stray tags do no harm."""
    nodes = [Node("", -1, 0)]
    texts: list[tuple[int, str]] = []
    at, open_ = 0, [0]
    hide = lambda tag, parent, attributes: tag in HIDDEN or nodes[parent].hidden or _hides(attributes)

    def close(i: int) -> None:
        del open_[i:]

    token, last, start = _TOKEN, html.rfind(">"), -1
    while (start := html.find("<", max(at, start + 1))) >= 0:
        if start > last and not html.startswith("<!--", start):
            continue
        m = token.match(html, start)
        if m is None and token is _TOKEN and _ROUGH_TOKEN.match(html, start):
            token = _ROUGH_TOKEN
            m = token.match(html, start)
        if m is None:
            continue
        if m.start() > at:
            texts.append((open_[-1], html[at:m.start()]))
        at = m.end()
        if m[2] is None:
            continue
        tag = m[2].lower()
        if m[1]:
            for i in range(len(open_) - 1, 0, -1):
                if nodes[open_[i]].tag == tag:
                    close(i)
                    if tag not in INLINE:
                        texts.append((BREAK, ""))
                    break
                if tag in INLINE and nodes[open_[i]].tag not in INLINE:
                    break
            continue
        if tag not in _HEAD_PARTS:
            for i, above in enumerate(open_[:3]):
                if nodes[above].tag == "head":
                    close(i)
                    break
        if tag not in INLINE:
            closes = _CLOSES.get(tag, ())
            for i in range(len(open_) - 1, 0, -1):
                there = nodes[open_[i]].tag
                if there in closes or there == "p":
                    close(i)
                    if there == "p":
                        break
                elif there in _CONTAINERS:
                    break
        parent = open_[-1]
        if tag == "br":
            texts.append((parent, " "))
        elif tag not in INLINE and tag not in HIDDEN:
            texts.append((BREAK, ""))
        values = " ".join(v for _, v in _ATTRIBUTE.findall(m[3])) if "=" in m[3] else ""
        tokens = tuple(_PART.findall(_HUMP.sub(r"\1 \2", values).lower())) if values else ()
        node = Node(tag, parent, nodes[parent].depth + 1, tokens, hide(tag, parent, m[3]))
        nodes[parent].children.append(len(nodes))
        nodes.append(node)
        if tag in RAW:
            end = re.compile(rf"</{tag}\b", re.I).search(html, at)
            at = html.find(">", end.end()) + 1 or len(html) if end else len(html)
        elif tag not in VOID and not m[3].endswith("/"):
            open_.append(len(nodes) - 1)
    if at < len(html):
        texts.append((open_[-1], html[at:]))
    return Page(nodes, texts)


def blocks(page: Page) -> list[tuple[int, str]]:
    """Text blocks in page order, each with its nearest element that is not inline.

    Character references are decoded and white space becomes single blanks.
    """
    home = [0] * len(page.nodes)
    for i, node in enumerate(page.nodes[1:], 1):
        home[i] = home[node.parent] if node.tag in INLINE else i
    out, parts, at = [], [], 0
    for i, piece in [*page.texts, (BREAK, "")]:
        if i == BREAK:
            if text := " ".join(unescape("".join(parts)).split()):
                out.append((at, text))
            parts = []
        elif not page.nodes[i].hidden:
            at = home[i]
            parts.append(piece)
    return out


#: Names of the columns that ``features`` returns.
FEATURES = ("tag", "tokens", "worst token above", "depth", "text", "share of page", "share of parent", "links", "link share",
            "tags per character", "children", "place among siblings", "like siblings", "marks", "paragraph text", "tag above")


def features(page: Page, found: list[tuple[int, str]], tag_odds: dict[str, float], token_odds: dict[str, float]) -> np.ndarray:
    """One row per element: subtree densities, attribute tokens, depth and siblings."""
    nodes = page.nodes
    n = len(nodes)
    # Plain lists: most pages have a few dozen elements.
    text, linked, marks, prose, size, links = ([0] * n for _ in range(6))
    in_link = [False] * n
    for i, node in enumerate(nodes):
        in_link[i] = node.tag == "a" or (i > 0 and in_link[node.parent])
        links[i] = int(node.tag == "a")
        size[i] = 1
    for at, piece in found:
        text[at] += len(piece)
        marks[at] += piece.count(".") + piece.count(",")
        if nodes[at].tag == "p":
            prose[at] += len(piece)
    for at, piece in page.texts:
        if at != BREAK and in_link[at] and not nodes[at].hidden:
            linked[at] += len(piece)
    place, alike = [1] * n, [1] * n
    for i in range(n - 1, -1, -1):
        if i:
            above = nodes[i].parent
            text[above] += text[i]
            linked[above] += linked[i]
            marks[above] += marks[i]
            prose[above] += prose[i]
            size[above] += size[i]
            links[above] += links[i]
        if below := nodes[i].children:
            kinds = Counter([nodes[c].tag for c in below])
            for at, c in enumerate(below, 1):
                place[c], alike[c] = at / (len(below) + 1), kinds[nodes[c].tag]
    rows, own, worst = [], [0.0] * n, [0.0] * n
    for i, node in enumerate(nodes):
        above = max(node.parent, 0)
        own[i] = tag_odds.get(node.tag, 0.0)
        odds = [token_odds[t] for t in node.tokens if t in token_odds] if node.tokens else []
        worst[i] = min(worst[above], own[i], *odds) if i else 0.0
        length = text[i]
        rows.append((own[i], sum(odds), worst[i], node.depth, log1p(length), length / max(text[0], 1), length / max(text[above], 1),
                     links[i], linked[i] / max(length, 1), size[i] / (length + 1), len(node.children), place[i], alike[i],
                     marks[i] / (length + 1), prose[i] / max(length, 1), own[above]))
    return np.array(rows, float)
