"""Leaf blocks of an HTML page: runs of text with the elements around them."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z)|[^\"'>])*)(>|\Z)",
    re.DOTALL,
)
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is not text of the page.
_RAW = frozenset("title script style noscript template textarea svg iframe object".split())
#: An opening tag closes an open element of these names.
_CLOSES = {
    "li": frozenset({"li"}),
    "dt": frozenset({"dt", "dd"}),
    "dd": frozenset({"dt", "dd"}),
    "tr": frozenset({"tr"}),
    "td": frozenset({"td", "th"}),
    "th": frozenset({"td", "th"}),
    "option": frozenset({"option"}),
}
_LISTS = frozenset({"ul", "ol", "dl", "table", "select"})


class Block(NamedTuple):
    """text: characters with single spaces; path: marks of the elements around it; links: characters in links."""

    text: str
    path: tuple[str, ...]
    links: int


def leaf_blocks(html: str) -> list[Block]:
    """Blocks of a page in order, without empty ones.  Unclosed and cut-off markup is read as browsers do."""
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    text: list[str] = []
    links: list[str] = []

    def flush() -> None:
        if text:
            joined = " ".join(unescape("".join(text)).split())
            if joined:
                path = tuple(dict.fromkeys(m for _, marks in stack for m in marks))
                blocks.append(Block(joined, path, len(" ".join(unescape("".join(links)).split()))))
            text.clear()
            links.clear()

    def add(piece: str) -> None:
        if piece:
            text.append(piece)
            if any(name == "a" for name, _ in stack):
                links.append(piece)

    def close(names: frozenset[str], within: frozenset[str] = frozenset()) -> None:
        """Closes the innermost element of these names and what is open in it, but none around ``within``."""
        for i in range(len(stack) - 1, -1, -1):
            if stack[i][0] in names:
                del stack[i:]
                return
            if stack[i][0] in within:
                return

    at, end = 0, len(html)
    while at < end:
        tag = _TOKEN.search(html, at)
        if tag is None:
            add(html[at:])
            break
        add(html[at : tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        block = name not in _INLINE
        if name == "br":
            add(" ")
            continue
        if block:
            flush()
        if tag[1]:
            close(frozenset({name}))
            continue
        if not tag[4]:  # the page ends inside this tag
            break
        if name in _RAW:
            stop = re.compile(rf"</{name}\b[^>]*>", re.IGNORECASE).search(html, at)
            at = stop.end() if stop else end
            continue
        if block and any(n == "p" for n, _ in stack):
            close(frozenset({"p"}))
        if name in _CLOSES:
            close(_CLOSES[name], _LISTS)
        if name not in _VOID and not tag[3].endswith("/"):
            words = {w for m in _NAMES.findall(tag[3].lower()) for w in _WORD.findall(" ".join(m))}
            stack.append((name, (f"<{name}>", *sorted(words))))
    flush()
    return blocks
