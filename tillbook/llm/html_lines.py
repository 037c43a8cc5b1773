"""Convert events from the standard library's HTML parser into lines of text.

A *line* is the text between two block boundaries, along with its tag and link character counts.
Parsing does not build a DOM tree; it only tracks the open block elements.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that contain or structure body text.
_TEXT_BLOCK_TAGS = HEADINGS | set(
    "p pre blockquote address ul ol li dl dt dd table thead tbody tfoot tr td th caption "
    "figure figcaption details summary hgroup".split()
)
# Semantic elements that mark boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("header footer nav aside menu dialog form".split())
_BLOCK_TAGS = (
    _TEXT_BLOCK_TAGS
    | _BOILERPLATE_TAGS
    | set("div section article main center fieldset".split())
)
# Elements whose content is not rendered as page text.
_NON_CONTENT_TAGS = frozenset(
    "script style title template noscript svg canvas iframe object audio video "
    "select textarea button".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Start tags that implicitly close an open element.
_IMPLIED_END_TAGS = {
    "li": ["li"],
    "dt": ["dt", "dd"],
    "dd": ["dt", "dd"],
    "td": ["td", "th"],
    "th": ["td", "th"],
    "tr": ["td", "th", "tr"],
}

# Keywords in a class, id or role that identify menus, notices, ads and user comments.
_BOILERPLATE_KEYWORDS = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination masthead header banner footer "
    "contentinfo copyright sidebar aside complementary widget related share sharing social "
    "newsletter subscribe signup login cookie cookies consent notice alert dialog popup modal "
    "ad ads advert adverts advertisement advertising promo sponsor sponsored "
    "comment comments reply replies".split()
)
# Class names that describe layout or topic rather than the element's role, e.g. "has-sidebar".
_DESCRIPTIVE_NAME = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Za-z][a-z]*")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

_FEED_CHUNK_CHARS = 1 << 20


@dataclass(eq=False, slots=True)
class Element:
    """A block element spanning line indices ``first`` (inclusive) to ``end`` (exclusive)."""

    tag: str
    classes: str
    parent: "Element | None"
    first: int
    end: int = 0
    is_furniture: bool = False
    has_blocks: bool = False

    @property
    def is_container(self) -> bool:
        """Whether this element is a layout container rather than a text block."""
        return self.tag not in _TEXT_BLOCK_TAGS or (
            self.tag == "td" and self.has_blocks
        )


class Line(NamedTuple):
    """A block's text, its link character count, and the number of tags since the previous line."""

    text: str
    link_chars: int
    tags: int
    element: Element


def parse_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Parse a page into lines and block elements in document order, tolerating malformed HTML."""
    parser = _LineParser()
    for start in range(0, len(html), _FEED_CHUNK_CHARS):
        parser.feed(html[start : start + _FEED_CHUNK_CHARS])
    parser.close()
    return parser.lines, parser.elements


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self._current = Element("body", "", None, 0)
        self.lines, self.elements = [], [self._current]
        self._open = Counter()
        self._parts = []
        self._link_chars = 0
        self._tags = 0
        self._in_link = self._after_break = False
        self._unseen_tag, self._unseen_depth = None, 0

    def handle_starttag(self, tag, attrs):
        if self._unseen_depth:
            self._unseen_depth += tag == self._unseen_tag
            return
        attributes = {name: value or "" for name, value in attrs}
        is_hidden = "hidden" in attributes or bool(
            _HIDING_STYLE.search(attributes.get("style", ""))
        )
        if tag in _BLOCK_TAGS:
            self._begin(tag, attributes, is_hidden)
        elif tag == "hr" or (tag == "br" and self._after_break):
            self._end_line()
        elif tag == "br":
            self._parts.append(" ")
            self._after_break = True
        elif tag in _NON_CONTENT_TAGS or (is_hidden and tag not in _VOID_TAGS):
            self._unseen_tag, self._unseen_depth = tag, 1
        elif tag == "a":
            self._in_link = "href" in attributes
        self._tags += 1

    def handle_endtag(self, tag):
        if self._open[tag]:
            self._unseen_depth, self._in_link = 0, False
            while self._close() != tag:
                pass
        elif self._unseen_depth:
            self._unseen_depth -= tag == self._unseen_tag
        elif tag == "a":
            self._in_link = False

    def handle_data(self, data):
        if not self._unseen_depth:
            self._parts.append(data)
            self._link_chars += len(" ".join(data.split())) if self._in_link else 0
            self._after_break &= data.isspace()

    def parse_marked_section(self, i, report=1):
        """Skip ``<![...]>`` as browsers do; some Python versions raise on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self):
        super().close()
        while self._current:
            self._close()

    def _begin(self, tag: str, attributes: dict[str, str], is_hidden: bool) -> None:
        self._end_line()
        tags_to_close = {"p", *_IMPLIED_END_TAGS.get(tag, ()), *HEADINGS}
        while self._current.tag in tags_to_close:
            self._close()
        names = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
        words = map(str.lower, _NAME_WORD.findall(_DESCRIPTIVE_NAME.sub("", names)))
        element = Element(
            tag, attributes.get("class", ""), self._current, len(self.lines)
        )
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS or not _BOILERPLATE_KEYWORDS.isdisjoint(words)
        )
        element.is_furniture = is_hidden or is_boilerplate
        self._current.has_blocks = True
        self._current = element
        self._open[tag] += 1
        self.elements.append(element)

    def _close(self) -> str:
        self._end_line()
        element, self._current = self._current, self._current.parent
        element.end = len(self.lines)
        self._open[element.tag] -= 1
        return element.tag

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.lines.append(Line(text, self._link_chars, self._tags, self._current))
            self._tags = 0
        self._parts, self._link_chars, self._after_break = [], 0, False
