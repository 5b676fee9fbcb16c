"""Text blocks of an HTML page, with what is known of the place of each in the page."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

SPACE, OTHER = r"[ \t\n\f\r]", r"[^ \t\n\f\r/>]"
#: Quotes delimit a value only directly after "="; anywhere else they are ordinary characters, as in browsers.
VALUE = rf"""(?:"[^"]*+"|'[^']*+'|(?!["']){OTHER}[^ \t\n\f\r>]*+|/[^ \t\n\f\r>]*+|(?=>))"""
ATTRIBUTE = rf"{OTHER}[^ \t\n\f\r/>=]*+(?:{SPACE}*+={SPACE}*+{VALUE}|(?!{SPACE}*+=))"
TAG = re.compile(rf"<(/?)([a-zA-Z]{OTHER}*+)((?:{SPACE}++|/|{ATTRIBUTE})*+)>")
OPENING = re.compile(r"<(?=[a-zA-Z/!?])")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements whose content is no text of the page.
RAW = {"script", "style", "title", "noscript", "template", "textarea", "iframe", "svg", "math", "object"}
BREAKING = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre search section select summary table tbody td "
    "tfoot th thead tr ul".split()
)
#: Elements that a start tag of the same kind closes.
UNNESTED = {"p", "option", "h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that a start tag closes with all that is open in them, and those beyond which it closes nothing.
CELLS, SECTIONS, PASSED = {"td", "th"}, {"tbody", "thead", "tfoot"}, {"address", "div", "p"}
IMPLIED_ENDS = {
    "li": ({"li"}, BREAKING - PASSED - {"li"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, BREAKING - PASSED - {"dt", "dd"})),
    **dict.fromkeys(CELLS, (CELLS, {"table"})),
    "tr": (CELLS | {"tr"}, {"table"}),
    **dict.fromkeys(SECTIONS, (CELLS | {"tr"} | SECTIONS, {"table"})),
}
#: Parts of class names that tell of a state or of something elsewhere on the page, like has-sidebar or comments-open.
STATES = frozenset("has no not with without is open opened closed enabled disabled on off status".split())
EMPTY = {"hr", "br", "img", "input", "meta", "link", "wbr", "source", "area", "base", "col", "embed", "track"}


def name_words(attributes: str) -> frozenset[str]:
    """Words of an element's classes, id and role, whole and by their parts, less names that tell of a state."""
    found = set()
    for whole in " ".join(a or b or c for a, b, c in NAMES.findall(attributes)).lower().split():
        parts = re.split("[_-]+", whole)
        if not STATES.intersection(parts):
            found.update((whole, *parts))
    return frozenset(found)


@dataclass(slots=True)
class Element:
    name: str
    words: frozenset[str]
    parent: Element | None


@dataclass(slots=True)
class Block:
    text: str
    linked_chars: int
    element: Element


@dataclass(slots=True)
class _Reader:
    element: Element = field(default_factory=lambda: Element("", frozenset(), None))
    blocks: list[Block] = field(default_factory=list)
    pieces: list[str] = field(default_factory=list)
    links: int = 0
    linked_chars: int = 0
    hidden: str = ""
    depth: int = 0

    def inline(self, closes: str, name: str, hides: bool) -> None:
        """Leave out the text of an inline element that hides it, up to its end or that of the block."""
        if self.hidden:
            if name == self.hidden:
                self.depth += -1 if closes else 1
                self.hidden = name if self.depth else ""
        elif hides and not closes:
            self.hidden, self.depth = name, 1

    def text(self, raw: str) -> None:
        if raw and not self.hidden:
            text = unescape(raw) if "&" in raw else raw
            self.pieces.append(text)
            if self.links:
                self.linked_chars += len(text.strip())

    def end_block(self) -> None:
        if self.pieces:
            text = " ".join("".join(self.pieces).split())
            if text:
                self.blocks.append(Block(text, self.linked_chars, self.element))
            self.pieces, self.linked_chars = [], 0
        self.hidden = ""

    def open(self, name: str, attributes: str) -> None:
        self.end_block()
        if name in UNNESTED and self.element.name == name or self.element.name == "p":
            self.element = self.element.parent
        if name in IMPLIED_ENDS:
            ended, limits = IMPLIED_ENDS[name]
            found = self.element
            while found.parent is not None and found.name not in limits:
                if found.name in ended:
                    self.element = found.parent
                found = found.parent
        if name not in EMPTY:
            self.element = Element(name, name_words(attributes) if attributes else frozenset(), self.element)

    def close(self, name: str) -> None:
        self.end_block()
        found = self.element
        while found.parent is not None and found.name != name:
            found = found.parent
        if found.parent is not None:
            self.element = found.parent


def page_blocks(html: str, hides: frozenset[str] = frozenset()) -> list[Block]:
    """The page's text blocks in order, markup removed and white space inside a block made one space.

    Inline elements with one of the names in ``hides``, or with a class of that name, are left out.

    A tag that never ends takes the rest of the page with it, as in browsers, and so does a comment.
    """
    page, at, end = _Reader(), 0, len(html)
    while at < end:
        opening = OPENING.search(html, at)
        if opening is None:
            page.text(html[at:])
            break
        start = opening.start()
        page.text(html[at:start])
        if html[start + 1] in "!?":
            comment = html.startswith("<!--", start)
            closing = html.find("-->" if comment else ">", start + 2)
            at = end if closing < 0 else closing + (3 if comment else 1)
            continue
        tag = TAG.match(html, start)
        if tag is None:
            if html.startswith("</", start) and (closing := html.find(">", start)) >= 0:
                at = closing + 1
                continue
            break
        closes, name, attributes = tag[1], tag[2].lower(), tag[3]
        at = tag.end()
        if name in RAW and not closes:
            closing = re.compile(rf"</{re.escape(name)}\s*[^>]*>", re.I).search(html, at)
            at = closing.end() if closing else end
        elif name in BREAKING:
            page.close(name) if closes else page.open(name, attributes)
        elif name == "br":
            page.text(" ")
        else:
            if name == "a":
                page.links = 0 if closes else 1
            if hides and name not in EMPTY:
                page.inline(closes, name, name in hides or bool(attributes) and not hides.isdisjoint(name_words(attributes)))
    page.end_block()
    return page.blocks
