"""Web pages as sequences of text blocks.

A block is the text between two tags that break the line, with the tags it stands in. This
reads what browsers accept: unclosed tags, attributes without quotes, tags in any case.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

#: Tags that stand inside a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture "
    "q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Tags without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags whose content is no text of the page.
HIDDEN = frozenset("script style title textarea template noscript iframe svg math object canvas audio video".split())
#: Tags that end where another one of the same kind starts, unless one of the others stands between.
ENDED_BY_NEXT = {
    "li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "option": {"select"}, "tr": {"table"},
    "td": {"tr", "table"}, "th": {"tr", "table"},
}

_TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?|(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:"[^"]*"|'[^']*')|[^>])*+)>?)""", re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_WORD = re.compile("[a-z]+")


@dataclass
class Block:
    """One block: the tags around it from the outside in, each with the words of its class, id and
    role; its text; and how many of its characters are links."""

    path: tuple[tuple[str, ...], ...]
    text: str
    linked: int


def _described(tag: str, attributes: str) -> tuple[str, ...]:
    names = " ".join("".join(found) for found in _NAMES.findall(attributes)) if "=" in attributes else ""
    return (tag, *_WORD.findall(re.sub(r"(?<=[a-z])(?=[A-Z])", " ", names).lower()))


def blocks(page: str) -> list[Block]:
    """The blocks of a page that have text. References are decoded, white space is one space."""
    found: list[Block] = []
    opened: list[tuple[str, ...]] = []
    texts: list[tuple[str, bool]] = []
    open_tags: Counter[str] = Counter()

    def finish() -> None:
        text = " ".join("".join(text for text, _ in texts).split())
        if text:
            linked = sum(len(text) for text, in_link in texts if in_link)
            found.append(Block(tuple(opened), text, linked))
        texts.clear()

    def last_open(tag: str) -> int | None:
        return next(i for i in range(len(opened) - 1, -1, -1) if opened[i][0] == tag) if open_tags[tag] else None

    def close(upto: int | None) -> None:
        if upto is not None:
            open_tags.subtract(name[0] for name in opened[upto:])
            del opened[upto:]

    def add(text: str) -> None:
        if text:
            texts.append((html.unescape(text) if "&" in text else text, open_tags["a"] > 0))

    at = 0
    while match := _TAG.search(page, at):
        add(page[at : match.start()])
        at = match.end()
        if not match[2]:
            continue
        tag = match[2].lower()
        if tag == "br":
            add(" ")
        elif tag not in INLINE:
            finish()
        if match[1]:
            close(last_open(tag))
        elif tag in HIDDEN:
            end = re.compile(f"</{tag}\\b[^>]*>?", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID:
            last = last_open(tag) if tag in ENDED_BY_NEXT else None
            if last is not None and not any(name[0] in ENDED_BY_NEXT[tag] for name in opened[last:]):
                close(last)
            if tag not in INLINE:
                close(last_open("p"))
            opened.append(_described(tag, match[3]))
            open_tags[tag] += 1
    add(page[at:])
    finish()
    return found
