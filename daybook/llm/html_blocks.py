"""Split an HTML page into text blocks, each with a reference to its containing element."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

from daybook.llm.html_marks import (
    AD_KEYWORDS,
    BOILERPLATE_KEYWORDS,
    is_hidden,
    extract_element_keywords,
)

# Elements that begin and end a block.
BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    section summary table td th tr ul""".split()
)
# Elements whose content isn't rendered as body text.
NON_CONTENT_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
# Inline elements that are skipped if they are hidden or marked as ads.
INLINE_TAGS = frozenset("a b em font i ins label small span strong sup".split())
# Maps a start tag to the open elements it implicitly closes (besides <p>); their end tags are optional.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}


@dataclass(eq=False)
class Element:
    """A block-level element spanning the page's blocks from ``start`` to ``end`` (exclusive).

    ``in_article`` is true for an ``article`` and its descendants; ``in_main`` works the same way.
    """

    tag: str
    attributes: dict[str, str | None]
    parent: "Element | None"
    start: int
    end: int = 0

    def __post_init__(self):
        self.is_main = self.tag == "main" or self.attributes.get("role") == "main"
        self.in_main = self.is_main or bool(self.parent and self.parent.in_main)
        self.in_article = self.tag == "article" or bool(
            self.parent and self.parent.in_article
        )

    def holds(self, index: int) -> bool:
        """Return whether this element contains the block at ``index``."""
        return self.start <= index < self.end


@dataclass
class Block:
    """A run of text with collapsed whitespace. ``link_density`` is the fraction inside links."""

    text: str
    link_density: float
    element: Element


def split_page(html: str) -> tuple[list[Block], list[Element]]:
    """Return the page's blocks and elements in document order. The first element is the root."""
    parser = _BlockParser()
    # The parser fails on character references with thousands of digits, which are invalid anyway.
    parser.feed(re.sub(r"&#\d{100,};?", "\ufffd", html))
    parser.close()
    return parser.blocks, parser.elements


def _is_non_content(tag: str, attributes: dict[str, str | None]) -> bool:
    if tag in INLINE_TAGS and attributes.keys() - {"href"}:
        return is_hidden(attributes) or bool(
            extract_element_keywords(tag, attributes) & AD_KEYWORDS
        )
    return tag in NON_CONTENT_TAGS


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.current = Element("body", {}, None, 0)
        self.blocks, self.elements = [], [self.current]
        self.open_tags = Counter()
        # The tag of the element being skipped, and open-tag counts for it and its descendants.
        self.unseen, self.unseen_tags = None, Counter()
        self.pieces, self.link_chars = [], 0
        self.link_within, self.after_break = None, False

    def handle_starttag(self, tag, attrs):
        if self.unseen in INLINE_TAGS and tag in BLOCK_TAGS and self.current.tag == "p":
            self.unseen = None
        if self.unseen:
            self.unseen_tags[tag] += 1
        elif _is_non_content(tag, dict(attrs)):
            self.unseen, self.unseen_tags = tag, Counter([tag])
        elif tag in BLOCK_TAGS or (
            "-" in tag
            and extract_element_keywords(tag, dict(attrs)) & BOILERPLATE_KEYWORDS
        ):
            while self.current.tag in ("p", *IMPLIED_END_TAGS.get(tag, ())):
                self._leave()
            self._end_block()
            self.current = Element(tag, dict(attrs), self.current, len(self.blocks))
            self.elements.append(self.current)
            self.open_tags[tag] += 1
        elif tag == "a":
            self.link_within = self.current if "href" in dict(attrs) else None
        elif tag == "hr" or (tag == "br" and self.after_break):
            self._end_block()
        elif tag == "br":
            self.pieces.append(" ")
            self.after_break = True

    def handle_endtag(self, tag):
        if self.unseen and self.unseen_tags[tag]:
            self.unseen_tags[tag] -= 1
            if not self.unseen_tags[self.unseen]:
                self.unseen = None
        elif tag == "a":
            self.link_within = None
        elif self.open_tags[tag]:
            self.unseen = None
            while self._leave() != tag:
                pass

    def handle_data(self, data):
        if not self.unseen:
            self.pieces.append(data)
            self.after_break &= data.isspace()
            if self.link_within:
                self.link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i, report=True):
        """Treat ``<![`` as the start of a comment, as browsers do, instead of raising an error."""
        return self.parse_bogus_comment(i, report)

    def close(self):
        super().close()
        while self.current:
            self._leave()

    def _leave(self) -> str:
        self._end_block()
        closed, self.current = self.current, self.current.parent
        closed.end = len(self.blocks)
        self.open_tags[closed.tag] -= 1
        if self.link_within is closed:
            self.link_within = None
        return closed.tag

    def _end_block(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            self.blocks.append(Block(text, self.link_chars / len(text), self.current))
        self.pieces, self.link_chars, self.after_break = [], 0, False
