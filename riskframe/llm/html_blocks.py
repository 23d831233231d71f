"""Leaf text blocks of HTML pages with their tag paths, and numeric features of both."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from zlib import crc32

import numpy as np

INLINE = frozenset("a abbr b bdi bdo big br cite code data dfn del em font i img ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SILENT = frozenset("head script style noscript template svg iframe object textarea select datalist".split())
HEAD = frozenset("base link meta script style title noscript template".split())
REPEATING = frozenset("p li dt dd tr td th option".split())
NAME = re.compile("[a-z]+")
TAG_OPEN = re.compile("<[A-Za-z/!?]")

PATH_SLOTS, WORD_SLOTS, NUMBERS = 256, 128, 4
WIDTH = 2 * PATH_SLOTS + WORD_SLOTS + NUMBERS


@lru_cache(50_000)
def name_slots(names: str) -> tuple[int, ...]:
    """Slots of an element's tag and of the words in its class, id and role."""
    tag, _, rest = names.partition(" ")
    return tuple({crc32(name.encode()) % PATH_SLOTS for name in [f"<{tag}>", *NAME.findall(rest)]})


@dataclass
class Block:
    text: str
    path: frozenset[int]
    outer: tuple[int, ...]
    linked: int


@dataclass
class Element:
    """An open element, with the slots of all names on the path to it and those of its own or nearest block-level element."""

    tag: str
    path: frozenset[int]
    outer: tuple[int, ...]


class BlockParser(HTMLParser):
    """Collects blocks: the text between two block-level tags, references decoded and white space normalised.

    Broken pages take no longer than others of their size.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[Element] = []
        self.tags: Counter[str] = Counter()
        self.parts: list[str] = []
        self.linked = 0
        self.unclosed = False

    def parse_comment(self, i: int, report: bool = True) -> int:
        """As the standard parser, but the search for a comment's end that failed once is not repeated."""
        end = -1 if self.unclosed else super().parse_comment(i, report)
        self.unclosed = end < 0
        return end

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        return self.parse_bogus_comment(i, False)

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            at = self.open[-1] if self.open else Element("", frozenset(), ())
            self.blocks.append(Block(text, at.path, at.outer, self.linked))
        self.parts, self.linked = [], 0

    def silent(self) -> bool:
        return any(self.tags[tag] for tag in SILENT)

    def close_to(self, depth: int) -> None:
        self.tags.subtract(element.tag for element in self.open[depth:])
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.open and self.open[-1].tag == "head" and tag not in HEAD:
            self.close_to(len(self.open) - 1)
        if tag not in INLINE:
            self.flush()
            depth = len(self.open) - 1
            while depth >= 0 and self.open[depth].tag in INLINE:
                depth -= 1
            if depth >= 0 and self.open[depth].tag in REPEATING and (self.open[depth].tag in ("p", tag)):
                self.close_to(depth)
        elif tag == "br":
            self.parts.append(" ")
        if tag not in VOID:
            names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
            own = name_slots(f"{tag} {names.lower()}")
            above = self.open[-1] if self.open else Element("", frozenset(), ())
            self.open.append(Element(tag, above.path.union(own), above.outer if tag in INLINE else own))
            self.tags[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag in VOID:
            return
        if tag not in ("div", "p", "span", "section", "article"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        if not self.tags[tag]:
            return
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth].tag == tag:
                self.close_to(depth)
                break
            if tag in INLINE and self.open[depth].tag not in INLINE:
                break

    def handle_data(self, data: str) -> None:
        if not self.silent():
            self.parts.append(data)
            self.linked += len(data) if self.tags["a"] else 0


def page_blocks(html: str | None) -> list[Block]:
    """The blocks of a page in order; none for null or empty pages. A tag that the page breaks off in is no text."""
    html = html or ""
    cut = TAG_OPEN.search(html, html.rfind(">") + 1)
    parser = BlockParser()
    parser.feed(html[:cut.start()] if cut else html)
    parser.close()
    parser.flush()
    return parser.blocks


def block_features(blocks: list[Block]) -> np.ndarray:
    """One row per block: tag path, own element, hashed words, size, share of linked text and place in the page."""
    rows = np.zeros((len(blocks), WIDTH), np.float32)
    for k, block in enumerate(blocks):
        rows[k, list(block.path)] = 1
        rows[k, [PATH_SLOTS + slot for slot in block.outer]] = 1
        words = block.text.lower().split()
        slots = np.bincount([crc32(word.encode()) % WORD_SLOTS for word in words], minlength=WORD_SLOTS)
        rows[k, 2 * PATH_SLOTS:-NUMBERS] = slots / len(words)
        rows[k, -NUMBERS:] = (np.log1p(len(words)) / 5, min(block.linked / len(block.text), 1), k / len(blocks), 1 / (k + 1))
    return rows
