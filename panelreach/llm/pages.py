"""Blocks of text in HTML pages, with the elements that they stand in."""

from __future__ import annotations

import re
from html.parser import HTMLParser
from typing import NamedTuple

#: Elements whose text isn't shown or isn't text.
HIDDEN = {"script", "style", "noscript", "template", "head", "title", "iframe", "object", "svg", "math", "textarea", "select", "canvas", "audio", "video"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that stay within a line of text.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark",
    "q", "ruby", "rp", "rt", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "br", "button",
}
#: What a new element of the first kind ends, if it is still open.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    text: str
    #: Names of the open elements, outermost first, and the words of their classes and ids ("tag", ".word"), each once.
    around: tuple[str, ...]
    #: Characters of the text that are in links.
    linked: int


class _Reader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, tuple[str, ...]]] = [("", ())]
        self.parts: list[str] = []
        self.linked = self.links = self.hidden = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(text, self.open[-1][1], min(self.linked, len(text))))
        self.parts, self.linked = [], 0

    def leave(self, upto: int) -> None:
        for tag, _ in self.open[upto:]:
            self.hidden -= tag in HIDDEN
            self.links -= tag == "a"
        del self.open[upto:]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in INLINE:
            self.end_block()
            ends = ENDS.get(tag, ()) if tag in ENDS else {"p"}
            for k in range(len(self.open) - 1, 0, -1):
                name = self.open[k][0]
                if name in ends:
                    self.leave(k)
                    break
                if name not in INLINE and name != "p":
                    break
            if tag == "body":
                self.leave(1)
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        self.hidden += tag in HIDDEN
        self.links += tag == "a"
        around = self.open[-1][1]
        if tag not in INLINE:
            words = ("." + w.lower() for k, v in attrs if v and k in ("class", "id", "role") for w in _NAME.findall(v))
            # Elements that add no name share the list of those around them, however deep they lie.
            around += tuple(name for name in dict.fromkeys((tag, *words)) if name not in around)
        self.open.append((tag, around))

    def handle_endtag(self, tag: str) -> None:
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] == tag:
                if any(name not in INLINE for name, _ in self.open[k:]):
                    self.end_block()
                self.leave(k)
                return

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)


def blocks(html: str | None) -> list[Block]:
    """The page's blocks of visible text in page order: white space is one space, references are decoded."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    return reader.blocks
