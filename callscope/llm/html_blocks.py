"""Split web pages into text blocks, each with the elements it lies in."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

#: Elements that do not break a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i ins kbd label maction mark math menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover nobr q rp rt ruby s samp semantics small span strike strong sub sup time tt u var wbr".split()
)
#: Elements without content; those that show something stand for a space.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content a browser does not show as text: code, pictures, and what stands in for media.
UNSEEN = frozenset("script style template noscript iframe object svg canvas audio video annotation annotation-xml".split())
#: Elements that a new element of the same group ends, and the containers that such an end never leaves.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
HOLDS = frozenset("ul ol dl table".split())
NAME = re.compile(r"[a-z]+")


class Block(NamedTuple):
    """A run of text: names of its elements and of their classes, the text, and the share of it in links."""

    path: tuple[str, ...]
    text: str
    linked: float


class _Reader(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.text: list[str] = []
        self.unseen: list[str] = []
        self.inline: Counter[str] = Counter()
        self.in_links = 0

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            path = tuple(name for _, names in self.open for name in names)
            self.blocks.append(Block(path, text, min(1.0, self.in_links / len(text))))
        self.text, self.in_links = [], 0

    def _ends_parent(self, tag: str) -> bool:
        """Whether a new list item or table cell ends the one that an unseen element was left open in."""
        return bool(self.open) and self.open[-1][0] in ENDS.get(tag, ()) and not HOLDS & {*self.unseen}

    def handle_starttag(self, tag, attrs):
        if self.unseen and self._ends_parent(tag):
            self.unseen.clear()
        if self.unseen or tag in UNSEEN:
            self.unseen += [tag] * (tag not in VOID)
            return
        if tag in VOID and tag != "hr":
            self.text += [" "] * (tag != "wbr")
        elif tag in INLINE:
            self.inline[tag] += 1
        else:
            self.flush()
            if tag == "hr":
                return
            while self.open and self.open[-1][0] == "p":
                self.open.pop()
            for k in range(len(self.open) - 1, -1, -1):
                if tag not in ENDS or self.open[k][0] in HOLDS:
                    break
                if self.open[k][0] in ENDS[tag]:
                    del self.open[k:]
                    break
            marks = " ".join(v for n, v in attrs if v and n in ("class", "id", "role"))
            self.open.append((tag, (tag, *(f".{n}" for n in NAME.findall(marks.lower())))))

    def handle_startendtag(self, tag, attrs):
        if tag in VOID:
            self.handle_starttag(tag, attrs)
        elif tag not in UNSEEN and not self.unseen:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in self.unseen:
            del self.unseen[len(self.unseen) - 1 - self.unseen[::-1].index(tag) :]
            return
        if self.unseen and not self.inline[tag] and all(name != tag for name, _ in self.open):
            return
        self.unseen.clear()  # what was left open ends with its parent
        if tag in INLINE:
            self.inline[tag] = max(0, self.inline[tag] - 1)
        elif tag not in VOID:
            self.flush()
            for k in range(len(self.open) - 1, -1, -1):
                if self.open[k][0] == tag:
                    del self.open[k:]
                    break

    def handle_data(self, data):
        if not self.unseen:
            self.text.append(data)
            self.in_links += len(data) if self.inline["a"] else 0


def page_blocks(html: str | None) -> list[Block]:
    """The page's text blocks in order, white space made single, character references decoded.

    Scripts, styles, comments and pictures have no text; formulas and buttons stand in
    their line. Unclosed elements end with their parent, or with the page.
    """
    reader = _Reader()
    reader.feed((html or "").replace("<![", "<! ["))
    reader.close()
    reader.flush()
    return reader.blocks
