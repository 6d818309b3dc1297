"""Extracting the main text of web pages by a minimum cut.

A page is cut into blocks of text. What stands around a block and how it looks
gives a cost for calling it content and one for calling it boilerplate; these
are the capacities from and to the terminals of a graph. Neighbouring blocks
are tied together, more so the more of their enclosing elements they share. The
minimum cut then labels all blocks at the least total cost, so a short line
inside an article stays with it.
"""

from __future__ import annotations

import re
from collections import deque
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_ATTRIBUTES = r"""((?:[^>"']++|"[^"]*"|'[^']*')*+)[^>]*+"""
_TAG = re.compile(rf"<(?:!--.*?(?:--!?>|\Z)|(/?)([a-zA-Z][^\s/>]*+){_ATTRIBUTES}>|[!?/][^>]*+>)", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORDS = re.compile(r"[a-z]+|[A-Z][a-z]*")
_HIDDEN = re.compile(r"""\bhidden\b(?!\s*=)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)

# Elements whose content is never text to read.
SKIPPED = frozenset("script style noscript template title textarea select svg iframe object math canvas button".split())
# Of these, the ones that hold no elements: without an end tag the rest of the page is theirs.
RAW = frozenset("script style title textarea iframe".split())
# A tag of these may close itself.
FOREIGN = frozenset(("svg", "math"))
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small source span "
                   "strike strong sub sup time tt u var wbr".split())
ENCLOSING = frozenset("html body div section article main nav header footer aside form fieldset dialog figure table tbody "
                      "ul ol dl li td details menu blockquote".split())
# What an element's name says about the text in it, in units of log-odds for content.
ELEMENTS = {"nav": -8.0, "footer": -8.0, "aside": -8.0, "form": -8.0, "fieldset": -8.0, "dialog": -8.0, "menu": -8.0,
            "header": -5.0, "article": 4.0, "main": 3.0}
# What words in an element's class, id or role say.
BAD_NAMES = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent "
                      "cookie cookies disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice "
                      "pager pagination popup promo promoted recommended related replies reply search share sharing sidebar "
                      "signup social sponsor sponsored subscribe tags toolbar widget".split())
GOOD_NAMES = frozenset("article content entry main post story".split())
# With one of these, a name such as "no-sidebar" or "comments-open" tells how a page is laid out, not what an element holds.
LAYOUT_WORDS = frozenset("no not non without with has is open closed enabled disabled on off show hide left right layout".split())
# These hold the page or its article, so no name on them speaks against what is inside.
PAGE = frozenset(("html", "body", "main", "article"))
# A form with more text than this for each field is a page wrapped in a form.
TEXT_PER_FIELD = 300
_FIELD = re.compile(r"<(?:input|select|textarea|button)\b", re.I)


class _Block:
    __slots__ = ("text", "odds", "path", "linked")


def _ends(html: str, name: str) -> dict[int, int]:
    """Where each element of that name ends, by where it begins. One that is never closed ends with its start tag."""
    ends: dict[int, int] = {}
    open_: list[int] = []
    for tag in re.finditer(rf"<(?:!--.*?(?:--!?>|\Z)|(/?)({name})(?=[\s/>]|\Z){_ATTRIBUTES}(?:>|\Z))", html, re.S | re.I):
        if tag[1]:
            if open_:
                ends[open_.pop()] = tag.end()
        elif tag[2]:
            ends[tag.start()] = tag.end()
            if name not in FOREIGN or not tag[3].endswith("/"):
                open_.append(tag.start())
    return ends


def _name_odds(element: str, attributes: str) -> float:
    """What the class, id and role of an element say about the text in it."""
    good = False
    for found in _NAMES.finditer(attributes):
        for name in (found[1] or found[2] or found[3] or "").split():
            words = {w.lower() for w in _WORDS.findall(name)}
            if words & BAD_NAMES and not words & LAYOUT_WORDS and element not in PAGE:
                return -8.0
            good |= bool(words & GOOD_NAMES)
    return 2.0 if good else 0.0


def _is_page(form: str) -> bool:
    """Whether a form holds so much text that it isn't there to be filled in."""
    return len(re.sub(r"<[^>]*+>?", "", form)) > TEXT_PER_FIELD * max(1, len(_FIELD.findall(form)))


def _blocks(html: str) -> list[_Block]:
    """The text between elements that begin a new line, with what is known about it."""
    out: list[_Block] = []
    # Enclosing elements: name, log-odds, number.
    stack: list[tuple[str, float, int]] = [("", 0.0, 0)]
    pieces: list[str] = []
    linked = link = number = at = 0
    ends: dict[str, dict[int, int]] = {}

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split()) if pieces else ""
        if text:
            block = _Block()
            block.text, block.odds, block.path = text, stack[-1][1], [n for _, _, n in stack]
            block.linked = min(linked / len(text), 1.0)
            out.append(block)
        pieces.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        pieces.append(text)
        if link:
            linked += len(text)

    while found := _TAG.search(html, at):
        if found.start() > at:
            add(html[at:found.start()])
        at = found.end()
        name = (found[2] or "").lower()
        if not name:
            continue
        if found[1]:
            if name == "a":
                link = 0
            elif name not in INLINE:
                close()
                if name in ENCLOSING and any(n == name for n, _, _ in stack):
                    while stack.pop()[0] != name:
                        pass
            continue
        if name in SKIPPED:
            if name in RAW:
                end = re.compile(rf"</{name}\b[^>]*>?", re.I).search(html, at)
                at = end.end() if end else len(html)
            else:
                if name not in ends:
                    ends[name] = _ends(html, name)
                at = ends[name].get(found.start(), at)
            pieces.append(" ")
        elif name == "a":
            link = 1
        elif name == "br":
            pieces.append(" ")
        elif name not in INLINE:
            close()
            if name in ENCLOSING:
                number += 1
                attributes = found[3] or ""
                says = ELEMENTS.get(name, 0.0)
                if name == "header" and any(n == "article" for n, _, _ in stack):
                    says = 0.0  # the heading of the article, not of the site
                elif name == "form":
                    if name not in ends:
                        ends[name] = _ends(html, name)
                    if _is_page(html[at:ends[name].get(found.start(), at)]):
                        says = 0.0
                odds = stack[-1][1] + says
                if attributes:
                    odds += _name_odds(name, attributes)
                    odds -= 20.0 if _HIDDEN.search(attributes) else 0.0
                stack.append((name, odds, number))
    if at < len(html):
        add(html[at:])
    close()
    return out


def minimum_cut(odds: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source when the cheapest set of arcs is cut.

    A node with positive ``odds`` hangs on the source with that capacity, one
    with negative odds on the sink; ``ties`` connect two nodes both ways.
    """
    room: list[dict[int, float]] = [{} for _ in odds]
    for a, b, weight in ties:
        room[a][b] = room[a].get(b, 0.0) + weight
        room[b][a] = room[b].get(a, 0.0) + weight
    supply, demand = [max(o, 0.0) for o in odds], [max(-o, 0.0) for o in odds]
    while True:
        via = {i: -1 for i, s in enumerate(supply) if s > 1e-9}
        queue, end = deque(via), -1
        while queue and end < 0:
            at = queue.popleft()
            if demand[at] > 1e-9:
                end = at
                break
            for to, left in room[at].items():
                if left > 1e-9 and to not in via:
                    via[to] = at
                    queue.append(to)
        if end < 0:
            return [i in via for i in range(len(odds))]
        path = [end]
        while via[path[-1]] >= 0:
            path.append(via[path[-1]])
        flow = min(supply[path[-1]], demand[end], *(room[a][b] for b, a in zip(path, path[1:])))
        supply[path[-1]] -= flow
        demand[end] -= flow
        for b, a in zip(path, path[1:]):
            room[a][b] -= flow
            room[b][a] += flow


def extract(html: str) -> str:
    """The blocks that are content, in the order of the page, joined by a space."""
    blocks = _blocks(html)
    # Runs of blocks with the same surroundings are one node.
    nodes: list[list] = []
    for block in blocks:
        # Long text is likely content, links and short lines are not.
        odds = block.odds + min(len(block.text) / 100, 5.0) - 1.0 - 4.0 * block.linked
        if nodes and nodes[-1][1] == block.path and (odds > 0) == (nodes[-1][0] > 0):
            nodes[-1][0] += odds
            nodes[-1][2].append(block.text)
        else:
            nodes.append([odds, block.path, [block.text]])
    ties, last = [], {}
    for i, (_, path, _) in enumerate(nodes):
        if i:
            other = nodes[i - 1][1]
            shared = sum(a == b for a, b in zip(path, other))
            ties.append((i - 1, i, 2.0 * shared / max(len(path), len(other))))
        # Also tie text to the one before it in the same element, across what stands between them.
        if last.get(path[-1], i - 1) != i - 1:
            ties.append((last[path[-1]], i, 1.0))
        last[path[-1]] = i
    content = minimum_cut([n[0] for n in nodes], ties)
    return " ".join(text for keep, node in zip(content, nodes) if keep for text in node[2])


def main_text(html: Column) -> Column:
    """The main text of a page; empty for null, for an empty page and for one without content."""
    @F.arrow_udf("string")
    def read(pages: pa.Array) -> pa.Array:
        return pa.array([extract(page.as_py() or "") for page in pages], pa.string())

    return read(html)
