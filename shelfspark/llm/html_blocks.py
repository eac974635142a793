"""Cut HTML into its text blocks, each with the path of elements it lies in.

Block elements end a block; inline ones do not, and a ``br`` is white space.
Scripts, styles, comments and the page title are left out.  Wrong or missing
end tags close what they can, so cut-off pages give the text they hold.
"""

from __future__ import annotations

import html
import re
from typing import NamedTuple

INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end when one of their own kind begins, unless one of the second set lies between.
SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"},
                "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("ul ol dl table article section div aside nav main header footer form blockquote".split())
#: A block's path holds its innermost elements, so many at most.
MAX_DEPTH = 32

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<skipped>script|style|template|noscript|title)\b[^>]*+>.*?(?:</(?P=skipped)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>"']++|"[^"<]*+"|'[^'<]*+')*+)>"""
    r"|<(?P<odd_end>/?)(?P<odd_name>[a-z][^\s/>]*+)[^>]*+>"
    r"|<[!?][^>]*+>", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")


class Block(NamedTuple):
    text: str
    #: For each element around the block, its name and the words of its class, id and role.
    path: tuple[tuple[str, ...], ...]
    #: Share of the characters that are link text.
    linked: float


def _element(name: str, attributes: str) -> tuple[str, ...]:
    words = [w for m in _NAMES.finditer(attributes) for w in _WORD.findall("".join(filter(None, m.groups())).lower())] \
        if attributes else []
    return (name, *("." + w for w in words))


def text_blocks(page: str) -> list[Block]:
    """The blocks of a page that hold text, in page order, white space runs as one space."""
    blocks: list[Block] = []
    open_: list[tuple[str, ...]] = []
    path: tuple[tuple[str, ...], ...] = ()
    pieces: list[str] = []
    links, linked, at = 0, 0, 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            blocks.append(Block(text, path, min(1.0, linked / len(text))))
        pieces.clear()
        linked = 0

    for m in _MARKUP.finditer(page):
        piece = page[at:m.start()]
        at = m.end()
        if piece:
            pieces.append(piece)
            linked += len(piece) if links else 0
        name = (m["name"] or m["odd_name"] or "").lower()
        if not name:
            continue
        ends = m["end"] or m["odd_end"]
        if name in INLINE:
            if name == "a":
                links = 0 if ends else 1
            elif name == "br":
                pieces.append(" ")
            continue
        close_block()
        if ends:
            place = next((i for i in range(len(open_) - 1, -1, -1) if open_[i][0] == name), None)
            if place is not None:
                del open_[place:]
        elif name not in VOID:
            closed = SELF_CLOSING.get(name, ("p",) if name in SCOPES or name[0] == "h" and name[1:].isdigit() else ())
            for i in range(len(open_) - 1, -1, -1):
                if open_[i][0] in closed:
                    del open_[i:]
                    break
                if open_[i][0] in SCOPES:
                    break
            open_.append(_element(name, m["attributes"] or ""))
        links = 0
        path = tuple(open_[-MAX_DEPTH:])
    pieces.append(page[at:])
    close_block()
    return blocks
