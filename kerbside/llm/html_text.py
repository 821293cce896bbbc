"""The main text of web pages, separated from boilerplate by a minimum cut.

A page's text blocks are the nodes of a graph.  A classifier's cost of
calling a block content or boilerplate is the capacity to one of two
terminals; blocks that follow each other, or that share a parent, are tied
by edges that cost something to cut.  The minimum cut is the labelling of
least total cost.  Scripts, styles, markup and form fields are never text.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, deque
from dataclasses import dataclass, field
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TAG = re.compile(r"""<!--(?:.*?-->|.*)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+'){0,500}+>|[^>]*+>)|<[!?][^>]*+>""", re.S)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|style|hidden|aria-hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)

#: Elements whose content is no text to read.
_SKIPPED = frozenset("script style noscript template head title iframe object svg math select textarea button canvas audio video datalist".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var label img wbr br input".split())
#: Elements that hold running text.
_TEXT = frozenset("p h1 h2 h3 h4 h5 h6 li dd dt blockquote pre td th figcaption".split())
#: How each element speaks for content (above 0) or boilerplate.
_ELEMENTS = {"article": 4.0, "main": 3.0, "nav": -9.0, "footer": -9.0, "aside": -9.0, "form": -9.0, "menu": -9.0, "dialog": -9.0, "header": -6.0, "address": -3.0}
_BOILERPLATE = re.compile(
    r"\b(ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|breadcrumbs?|sidebar|side|widget\w*|footer|foot|header|masthead|cookies?|consent|gdpr|notices?|alert|popup|modal|"
    r"overlay|newsletter|subscri\w*|signup|login|comments?|respond|replies|disqus|discussion|share|sharing|social|related|recommend\w*|trending|popular|pagination|pager|toolbar|search|form|"
    r"navigation|complementary|contentinfo|search|dialog|copyright|legal|disclaimer|outbrain|taboola|teasers?)\b")
_CONTENT = re.compile(r"\b(article|content|story|post|entry|main|body|text)\b")
#: What stands beside the main text, even where it is long or made of articles.
_BESIDE = re.compile(r"\b(ads?|advert\w*|sponsor\w*|promo\w*|comments?|respond|replies|disqus|discussion|related|recommend\w*|trending|popular|outbrain|taboola|teasers?|"
                     r"cookies?|consent|gdpr|legal|disclaimer|newsletter|popup|modal)\b")
#: Of these names, those that still speak against a part of an article.  Its sections also have names
#: like "discussion", "related-work" or "search", and its own header holds the title.
_APART = re.compile(r"\b(ads?|advert\w*|sponsor\w*|promo\w*|comments?|respond|replies|disqus|cookies?|consent|gdpr|notices?|newsletter|subscri\w*|popup|modal|signup|form|"
                    r"sidebar|widget\w*|nav|navigation|menu\w*|breadcrumbs?|share|sharing|social|pagination|outbrain|taboola|teasers?)\b")
#: Names like "no-sidebar" tell of the page's layout, not of the element.
_STATE = re.compile(r"(?<![\w-])(has|no|with|without)[-_][\w-]+")
#: Elements that never wrap a whole page.
_NO_WRAPPER = frozenset("nav footer aside menu dialog".split())
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

#: The hint of an element that isn't shown.
HIDDEN = -12.0
#: What another name of boilerplate takes from an article's hint.
DOUBT = -3.0
#: What it costs to part neighbours in the page, and siblings under one parent.
NEXT_TO, SIBLING = 0.6, 0.4


@dataclass
class Element:
    parent: int
    tag: str
    hint: float
    beside: bool
    doubt: bool = False
    size: int = 0
    central: int = 0


@dataclass
class Block:
    parent: int
    inside: int
    tag: str
    hint: float = 0.0
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    @cached_property
    def text(self) -> str:
        return " ".join("".join(self.parts).split())


def _element(parent: int, tag: str, attributes: str, inside_article: bool) -> Element:
    hint, beside, doubt = _ELEMENTS.get(tag, 0.0), tag in _NO_WRAPPER, False
    if inside_article and tag == "header":
        hint = 0.0
    for name, value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and _HIDDEN.search(value):
            # A page that is hidden as a whole is shown by a script.
            hint = min(hint, HIDDEN) if tag not in ("body", "html") else hint
        elif name in ("class", "role") or name == "id" and tag not in _TEXT:  # a heading's id is made of its words
            value = re.sub(r"[-_]+", " ", _STATE.sub(" ", value))
            named = _BOILERPLATE.search(value)
            if named and inside_article and not _APART.search(value):
                doubt = True
                continue
            beside |= bool(_BESIDE.search(value))
            if named and tag not in ("body", "html", "article", "main"):
                hint = min(hint, -9.0)
            elif _CONTENT.search(value):
                hint = max(hint, 2.0)
    return Element(parent, tag, hint, beside, doubt)


def _give_hints(elements: list[Element], found: list[Block]) -> None:
    """Set what the elements around each block suggest.

    Inside boilerplate all is boilerplate, with two exceptions.  An element
    that holds most of the page's text is a wrapper, whatever its name: its
    hint fades from half of the text on.  And <article> and <main> start
    afresh, unless they are among comments, teasers and the like.
    """
    beside = [False]
    for e in elements[1:]:
        beside.append(beside[e.parent] or e.hint < 0 and (e.beside or e.hint <= HIDDEN))
    for b in found:
        size = max(len(b.text) - b.linked, 0)
        elements[b.inside].size += size
        elements[b.inside].central += size * (not beside[b.inside])
    for e in reversed(elements[1:]):
        elements[e.parent].size += e.size
        elements[e.parent].central += e.central
    page = elements[0]
    # Long comments are no wrapper where there is other text; where there is next to none, their name misleads.
    other = page.central >= 0.05 * page.size
    hints, shut = [0.0], [False]
    for e in elements[1:]:
        own, around = e.hint, hints[e.parent]
        if HIDDEN < own < 0 and e.tag not in _NO_WRAPPER:
            share = e.central / max(page.central, 1) if other else e.size / max(page.size, 1)
            own *= min(1.0, max(0.0, (0.8 - share) / 0.3))
        shut.append(shut[e.parent] or own < 0 and (e.beside or own <= HIDDEN))
        if e.tag in ("article", "main") and own > 0 and not shut[e.parent]:
            hints.append(own)
        else:
            hints.append((min(around, own) if own < 0 or around < 0 else max(around, own)) + DOUBT * (e.doubt and around > 0))
    for b in found:
        b.hint = hints[b.inside]


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, with their parent element and what the elements around them suggest."""
    out: list[Block] = []
    elements = [Element(0, "", 0.0, False)]
    stack = [("", 0)]  # tag and number
    opened: Counter[str] = Counter()  # how many of each tag are on the stack
    endless: set[str] = set()  # skipped tags that nothing closes from here on
    at, links = 0, 0
    # Behind the last ">" no tag is whole.  So a stray "<" finds its end, and isn't searched for again and again.
    whole = page.rfind(">") + 1
    block: Block | None = None

    def add(raw: str) -> None:
        nonlocal block
        if not raw or block is None and raw.isspace():
            return
        if block is None:
            tag, number = stack[-1]
            # A paragraph's siblings are those of its parent.
            block = Block(stack[-2][1] if len(stack) > 1 and tag in _TEXT else number, number, tag)
            out.append(block)
        raw = html.unescape(raw)
        block.parts.append(raw)
        if links:
            block.linked += len(raw.strip())

    def close(k: int) -> None:
        opened.subtract(x for x, _ in stack[k:])
        del stack[k:]

    while at < whole and (m := _TAG.search(page, at, whole)):
        add(page[at : m.start()])
        at = m.end()
        if not m[2]:
            if m[0].startswith("<!--") and not m[0].endswith("-->"):
                at = len(page)  # an open comment hides the rest
            continue
        closes, tag = bool(m[1]), m[2].lower()
        if tag in _SKIPPED:
            if not closes and not m[3].endswith("/>"):
                end = None if tag in endless else re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
                # An unclosed head ends where the body begins; anything else unclosed hides the rest, as browsers do.
                if tag == "head":
                    body = None if tag in endless else re.compile(r"<body\b", re.I).search(page, at)
                    if not end and not body:
                        endless.add(tag)
                    at = min([x for x in (end and end.end(), body and body.start()) if x] or [at])
                else:
                    at = end.end() if end else len(page)
            if tag not in _INLINE and block is not None and tag != "button":
                block.parts.append(" ")
            continue
        if tag in _INLINE:
            if tag == "a":
                links = 0 if closes else 1
            elif tag == "br":
                add(" ") if block is not None else None
            continue
        block, links = None, 0
        if closes:
            if opened[tag]:
                close(next(k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag))
            continue
        while len(stack) > 1 and (stack[-1][0] == "p" or tag == stack[-1][0] and tag in ("li", "dt", "dd", "tr", "td", "th", "option")):
            close(len(stack) - 1)
        if tag in _VOID:
            continue
        elements.append(_element(stack[-1][1], tag, m[3], opened["article"] + opened["main"] > 0))
        stack.append((tag, len(elements) - 1))
        opened[tag] += 1
    add(page[at:].partition("<!--")[0])
    out = [b for b in out if b.text]
    _give_hints(elements, out)
    return out


def leaning(block: Block) -> float:
    """The classifier: log odds that a block is content, from its elements, length, links and punctuation."""
    text = block.text
    n = text.count(" ") + 1
    linked = min(1.0, block.linked / len(text))
    z = block.hint + 0.5 * math.log(n) - 0.6 - 3.5 * linked
    if block.tag in _TEXT and block.tag not in ("li", "td", "th"):
        z += 0.8
    if text[-1] in ".!?:;\"'”»…":
        z += 0.4
    return z


def minimum_cut(leanings: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Label nodes True or False at least cost.

    Calling a node True costs ``-leaning`` where that is positive, calling it
    False costs ``leaning``; each tie whose ends differ costs its weight.
    Found by maximum flow from the nodes that lean to True to the others,
    along shortest paths first.  True: what the source still reaches.
    """
    n = len(leanings)
    if min(leanings, default=0) > 0 or max(leanings, default=0) <= 0:
        return [x > 0 for x in leanings]
    supply, need = [max(x, 0.0) for x in leanings], [max(-x, 0.0) for x in leanings]
    ends, room, out = [], [], [[] for _ in range(n)]
    for a, b, w in ties:
        out[a].append(len(ends))
        out[b].append(len(ends) + 1)
        ends += [b, a]
        room += [w, w]
    while True:
        level = [0 if x > 1e-9 else -1 for x in supply]
        queue, found = deque(k for k in range(n) if level[k] == 0), False
        while queue:
            a = queue.popleft()
            found |= need[a] > 1e-9
            for e in out[a]:
                if room[e] > 1e-9 and level[ends[e]] < 0:
                    level[ends[e]] = level[a] + 1
                    queue.append(ends[e])
        if not found:
            return [x >= 0 for x in level]
        tried = [0] * n
        for start in range(n):
            while supply[start] > 1e-9:
                path, a = [], start
                while need[a] <= 1e-9:
                    while tried[a] < len(out[a]) and not (room[e := out[a][tried[a]]] > 1e-9 and level[ends[e]] == level[a] + 1):
                        tried[a] += 1
                    if tried[a] < len(out[a]):
                        path.append(e)
                        a = ends[e]
                    elif path:
                        a = ends[path.pop() ^ 1]
                        tried[a] += 1
                    else:
                        a = -1
                        break
                if a < 0:
                    break
                flow = min([supply[start], need[a], *(room[e] for e in path)])
                supply[start] -= flow
                need[a] -= flow
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow


def main_text(page: str | None) -> str:
    """The content blocks of a page, a line each."""
    found = blocks(page or "")
    ties = [(k, k + 1, NEXT_TO if found[k].parent == found[k + 1].parent else NEXT_TO / 4) for k in range(len(found) - 1)]
    last: dict[int, int] = {}
    for k, b in enumerate(found):
        if b.parent in last:
            ties.append((last[b.parent], k, SIBLING))
        last[b.parent] = k
    labels = minimum_cut([leaning(b) for b in found], ties)
    return "\n".join(b.text for b, keep in zip(found, labels, strict=True) if keep)


def extract(pages: DataFrame, column: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the main text of ``column`` as ``into``; a null page is an empty one, without text."""

    @F.arrow_udf("string")
    def text(page: pa.Array) -> pa.Array:
        return pa.array([main_text(x.as_py()) for x in page], pa.string())

    return pages.withColumn(into, text(F.col(column).cast("string")))
