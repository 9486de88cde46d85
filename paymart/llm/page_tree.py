"""Web pages as trees of blocks, with a row of numbers for each block."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

import numpy as np

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?>[^>"']+|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>""",
    re.DOTALL,
)
NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
WORD = re.compile(r"[a-z]+")
# Elements whose contents are no text of the page: those that hold no tags, and those that hold other elements.
RAW = frozenset("script style title iframe textarea".split())
HIDDEN = frozenset("noscript template svg object canvas select annotation annotation-xml".split())
# The end of a tag such as <svg/>, but not of <object data=/a/>, where the slash belongs to the value.
SELF_CLOSED = re.compile(r"""(?:^|[\s"'])[^\s"'=]*/$""")
# Elements that stand within a line of text.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark meta link q s samp "
    "small span strike strong sub sup time tt u var wbr "
    # Formulas
    "math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow "
    "ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An element that begins ends these open ones, as their end tags may be left out.
ENDS = {t: frozenset(e.split()) for t, e in {"li": "li p", "dt": "dt dd p", "dd": "dt dd p", "tr": "tr td th p", "td": "td th p", "th": "td th p"}.items()}
PARAGRAPH = frozenset(["p"])


@dataclass
class Block:
    """An element of a page: what it is, where it stands, and what its own lines hold."""

    tag: str
    words: list[str]
    parent: int
    depth: int
    index: int
    chars: int = 0
    links: int = 0
    stops: int = 0
    inside: int = 1
    children: int = 0


@dataclass
class Page:
    blocks: list[Block] = field(default_factory=list)
    #: The page's lines of text in order, each with the number of its block.
    lines: list[tuple[int, str]] = field(default_factory=list)


def _raw_end(html: str, tag: str, place: int) -> int:
    """Where an element without tags in it ends. Without an end tag, all that follows is code, but not a title."""
    end = re.compile(rf"</{re.escape(tag)}[^>]*>", re.IGNORECASE).search(html, place)
    return end.end() if end else len(html) if tag in ("script", "style") else place


def _hidden_ends(html: str) -> dict[int, int]:
    """Where hidden elements end, by where their start tags end.

    One that isn't closed before the element around it has no entry: it would hide what isn't its own.
    """
    ends, open_, place = {}, [], 0
    while found := TAG.search(html, place):
        place = found.end()
        tag = (found[2] or found[5] or "").lower()
        if not tag or tag in INLINE or tag in VOID:
            continue
        if found[1] or found[4]:
            depth = next((d for d in range(len(open_) - 1, -1, -1) if open_[d][0] == tag), None)
            if depth is not None:
                if tag in HIDDEN:
                    ends[open_[depth][1]] = place
                del open_[depth:]
        elif not SELF_CLOSED.search(found[3] or found[6] or ""):
            if tag in RAW:
                place = _raw_end(html, tag, place)
            else:
                open_.append((tag, place))
    return ends


def parse(html: str) -> Page:
    """The blocks and lines of a page; broken markup closes what it can."""
    page = Page([Block("html", [], -1, 0, 0)])
    open_, text, link, place, hidden = [0], [], [0, 0], 0, None

    def end_line() -> None:
        line = " ".join("".join(text).split()) if text else ""
        if line:
            own = page.blocks[open_[-1]]
            own.chars += len(line)
            own.links += min(link[1], len(line))
            own.stops += line.count(".") + line.count(",")
            page.lines.append((open_[-1], line))
        text.clear()
        link[1] = 0

    def add(piece: str) -> None:
        if piece:
            piece = unescape(piece) if "&" in piece else piece
            text.append(piece)
            link[1] += len(piece) if link[0] else 0

    while found := TAG.search(html, place):
        add(html[place : found.start()])
        place = found.end()
        name = found[2] or found[5]
        if not name:
            continue
        tag, closing = name.lower(), bool(found[1] or found[4])
        if tag in RAW or tag in HIDDEN:
            if closing or SELF_CLOSED.search(found[3] or found[6] or ""):
                continue
            if tag in RAW:
                place = _raw_end(html, tag, place)
            else:
                hidden = _hidden_ends(html) if hidden is None else hidden
                place = hidden.get(place, place)
            continue
        if tag in INLINE:
            if tag == "a":
                link[0] = int(not closing)
            elif tag == "br":
                text.append(" ")
            continue
        end_line()
        if closing:
            depth = next((d for d in range(len(open_) - 1, 0, -1) if page.blocks[open_[d]].tag == tag), 0)
            if depth:
                del open_[depth:]
            continue
        if tag in ("html", "body"):
            continue
        while len(open_) > 1 and page.blocks[open_[-1]].tag in ENDS.get(tag, PARAGRAPH):
            open_.pop()
        if tag in VOID:
            continue
        attributes = found[3] or found[6]
        names = " ".join(a or b or c for a, b, c in NAMES.findall(attributes)).lower() if attributes else ""
        parent = page.blocks[open_[-1]]
        page.blocks.append(Block(tag, WORD.findall(names), open_[-1], len(open_), parent.children))
        parent.children += 1
        open_.append(len(page.blocks) - 1)
        link[0] = 0
    add(html[place:])
    end_line()
    return page


FEATURES = 22


def features(page: Page, known: dict[str, float]) -> np.ndarray:
    """A row for each block: its names, subtree, place, and how it compares with its siblings.

    ``known`` tells how much each tag (as ``<tag>``) and each attribute word speaks for main text.
    """
    blocks = page.blocks
    n = len(blocks)
    own = np.array([(b.chars, b.links, b.stops, 1, b.tag == "p") for b in blocks], np.float64)
    total = own.copy()
    parent = np.array([b.parent for b in blocks])
    for i in range(n - 1, 0, -1):  # children stand after their parents
        total[parent[i]] += total[i]
    tag = np.array([known.get(f"<{b.tag}>", 0.0) for b in blocks])
    word = np.array([min((known.get(w, 0.0) for w in b.words), key=lambda v: (-abs(v), v), default=0.0) for b in blocks])
    low = np.minimum(tag, word)
    high = np.maximum(tag, word)
    for i in range(1, n):
        low[i], high[i] = min(low[i], low[parent[i]]), max(high[i], high[parent[i]])
    up = np.maximum(parent, 0)
    chars, links, stops, inside, paragraphs = total.T
    siblings = np.array([b.children for b in blocks])[up]
    index = np.array([b.index for b in blocks])
    before = np.cumsum(own[:, 0]) - own[:, 0]
    whole = max(chars[0], 1)
    return np.stack(
        [
            tag, word, low, high, low[up], high[up],
            np.log1p(chars), np.log1p(own[:, 0]), links / (chars + 1), stops / (chars + 1), chars / inside,
            paragraphs, paragraphs / inside, np.log1p(inside),
            np.array([b.depth for b in blocks]), index, siblings, index / np.maximum(siblings, 1),
            chars / (chars[up] + 1), chars / whole, before / whole, links[up] / (chars[up] + 1),
        ],
        axis=1,
    )
