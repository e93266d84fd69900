"""Split a web page into its leaf blocks: runs of text with no block element inside.

Every block carries the features of its ancestors, by tag name and by the words
of their ``class``, ``id``, ``role`` and ``itemprop`` attributes. Unclosed tags,
stray end tags and unquoted attributes are taken as browsers take them.
"""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>\"']++|\"[^\"<]*+\"|'[^'<]*+')*+)>|<(/?)([a-zA-Z][^\s/<>]*)([^<>]*+)>|<[!?][^<>]*+>",
    re.S,
)
NAMED = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
NAME_WORD = re.compile(r"[a-z]+")

#: Elements whose content is not page text.
SKIPPED = frozenset("script style noscript template title iframe textarea svg math object select".split())
#: Those of them that run to the end of the page if nothing closes them.
RAW = frozenset("script style noscript title iframe textarea".split())
#: Those that a slash before the bracket closes at once.
FOREIGN = frozenset(("svg", "math"))
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that stay within a block.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split()
)
#: Elements that end an open element of the same group.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("ul ol dl table".split())


class Block(NamedTuple):
    text: str
    ancestors: frozenset[str]
    linked: int
    """Characters of the text that stand in links."""


def _names(tag: str, attributes: str) -> set[str]:
    found = {f"<{tag}>"}
    for m in NAMED.finditer(attributes):
        found.update(NAME_WORD.findall((m[1] or m[2] or m[3] or "").lower()))
    return found


def blocks(html: str, known: frozenset[str] | None = None) -> list[Block]:
    """The non-empty blocks of a page in page order; with ``known``, only those ancestor features are kept."""
    found: list[Block] = []
    stack: list[tuple[str, frozenset[str]]] = [("", frozenset())]
    parts: list[str] = []
    linked = 0

    def flush() -> None:
        nonlocal linked
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                found.append(Block(text, stack[-1][1], linked))
            parts.clear()
        linked = 0

    at = 0
    in_link = 0
    while True:
        m = TOKEN.search(html, at)
        text = html[at : m.start() if m else len(html)]
        if text:
            parts.append(text)
            linked += len(text) if in_link else 0
        if not m:
            break
        at = m.end()
        tag = (m[2] or m[5] or "").lower()
        if not tag:
            continue
        closing = bool(m[1] or m[4])
        if tag in INLINE:
            in_link = int(not closing) if tag == "a" else in_link
            continue
        if tag == "br":
            parts.append(" ")
            continue
        if tag in VOID:
            if tag == "hr":
                flush()
            continue
        flush()
        in_link = 0
        if tag in SKIPPED:
            closed = tag in FOREIGN and (m[3] or m[6] or "").endswith("/")
            if not closing and not closed:
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(html, at)
                at = end.end() if end else len(html) if tag in RAW else at
            continue
        if closing:
            if any(s[0] == tag for s in stack):
                while stack.pop()[0] != tag:
                    pass
            continue
        if stack[-1][0] == "p":
            stack.pop()
        if tag in SIBLINGS:
            depth = len(stack) - 1
            while depth > 0 and stack[depth][0] not in SCOPES and stack[depth][0] not in SIBLINGS[tag]:
                depth -= 1
            if stack[depth][0] in SIBLINGS[tag]:
                del stack[depth:]
        names = _names(tag, m[3] or m[6] or "")
        above = stack[-1][1]
        new = (names if known is None else names & known) - above
        stack.append((tag, above | new if new else above))
    flush()
    return found
