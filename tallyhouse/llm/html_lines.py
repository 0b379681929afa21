"""Parse HTML into lines of text with tag counts, using the standard library's HTML parser.

Pages are often minified, so lines break at block elements, as they do in a browser, rather than at line feeds.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that contain body text, as opposed to layout containers.
TEXT_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """p pre blockquote address ul ol li dl dt dd figure figcaption
    table caption thead tbody tfoot tr th details summary""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "title script style noscript template svg iframe object canvas video audio select textarea button".split()
)
# Boilerplate is identified by tag, by ARIA role or by a keyword in the class or id.
_BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
_BOILERPLATE_ROLES = frozenset(
    "navigation menu menubar banner contentinfo complementary search form dialog alertdialog alert comment".split()
)
_BOILERPLATE_WORDS = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs crumbs pagination pager topbar toolbar masthead header footer
    foot sidebar side aside rail widget related recommended popular trending teaser share sharing social tags cookie
    cookies consent gdpr notice banner alert modal popup overlay newsletter subscribe signup login copyright legal
    ad ads adv advert adverts advertisement advertising sponsor sponsored promo comment comments reply replies
    discussion disqus respond""".split()
)
_CONTENT_WORDS = frozenset("article articlebody main content post story entry".split())
# A class such as "has-sidebar" or "category-social" describes an element's context or topic, not the element itself.
_MODIFIER_WORDS = frozenset("has with without no category tag".split())
_CONTAINER_TAGS = frozenset(
    "html body main article section div center td fieldset hgroup hr".split()
)
_BLOCK_TAGS = TEXT_BLOCK_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS
# Start tags that implicitly close an open element whose end tag is optional.
_TERMS, _CELLS = {"dt", "dd"}, {"td", "th"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": _TERMS,
    "dd": _TERMS,
    "td": _CELLS,
    "th": _CELLS,
    "tr": {"tr", *_CELLS},
}

# Python rejects integer strings with thousands of digits, and eight digits already exceed the Unicode range.
_OVERLONG_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Letters between separators, with an optional numeric suffix.
_NAME_PART = re.compile(r"(?<![A-Za-z\d])([A-Za-z]+)\d*(?![A-Za-z\d])")


@dataclass(eq=False)
class Element:
    """A block element spanning the lines from ``start`` (inclusive) to ``stop`` (exclusive)."""

    tag: str
    classes: str
    parent: Element | None
    start: int
    stop: int = 0
    is_furniture: bool = False
    is_content: bool = False


@dataclass
class Line:
    """The text of one block, with the tag count since the previous line and the number of characters in links."""

    text: str
    tags: int
    link_chars: int
    element: Element


def parse_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return the lines with visible text and all block elements, parents first. Malformed markup is tolerated."""
    parser = _LineParser()
    parser.feed(_OVERLONG_REFERENCE.sub(r"&#\1", html))
    parser.close()
    return parser.lines, parser.elements


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.elements = [Element("", "", None, 0)]
        self._block = self.elements[0]
        self._open_blocks = Counter()
        self._parts: list[str] = []
        self._tags = self._link_chars = 0
        self._in_link = False
        # State of the non-text element being skipped: its tag, same-tag nesting depth and enclosing block.
        self._unseen_tag, self._unseen_depth, self._unseen_in = "", 0, self._block

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._tags += 1
        if self._unseen_depth:
            self._unseen_depth += tag == self._unseen_tag
        elif tag == "br":
            self._parts.append(" ")
        attributes = {name: value or "" for name, value in attrs} if attrs else {}
        if tag in _BLOCK_TAGS:
            self._open(tag, attributes)
        elif tag == "a":
            self._in_link = "href" in attributes
        if (
            not self._unseen_depth
            and tag not in _VOID_TAGS
            and _is_non_text(tag, attributes)
        ):
            self._unseen_tag, self._unseen_depth, self._unseen_in = tag, 1, self._block

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if self._unseen_depth and tag == self._unseen_tag:
            self._unseen_depth -= 1
        if tag == "a":
            self._in_link = False
        elif self._open_blocks[tag]:
            while self._close() != tag:
                pass
        elif tag in _BLOCK_TAGS:
            self._end_line()

    def handle_data(self, data: str) -> None:
        if not self._unseen_depth:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if self._in_link else 0

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Parse ``<![...`` as a comment, as browsers do. Some versions of the base parser raise instead."""
        return self.parse_bogus_comment(start, report)

    def updatepos(self, start: int, stop: int) -> int:
        """Skip line number tracking, since source positions are never used."""
        return stop

    def close(self) -> None:
        super().close()
        while self._block.parent:
            self._close()
        self._end_line()
        self._block.stop = len(self.lines)

    def _open(self, tag: str, attributes: dict[str, str]) -> None:
        self._end_line()
        while self._block.tag == "p" or self._block.tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._close()
        if tag in _VOID_TAGS:
            return
        is_boilerplate = tag in _BOILERPLATE_TAGS
        is_content = tag in _CONTENT_WORDS
        if attributes:
            words = _extract_class_and_id_words(attributes)
            role = attributes.get("role")
            is_boilerplate |= (
                role in _BOILERPLATE_ROLES or not _BOILERPLATE_WORDS.isdisjoint(words)
            )
            is_content |= role in _CONTENT_WORDS or not _CONTENT_WORDS.isdisjoint(words)
        start = len(self.lines)
        self._block = Element(
            tag,
            attributes.get("class", ""),
            self._block,
            start,
            start,
            is_boilerplate,
            is_content,
        )
        self.elements.append(self._block)
        self._open_blocks[tag] += 1

    def _close(self) -> str:
        self._end_line()
        closed, self._block = self._block, self._block.parent
        closed.stop = len(self.lines)
        self._open_blocks[closed.tag] -= 1
        self._in_link = False
        if closed is self._unseen_in:
            self._unseen_depth = 0
        return closed.tag

    def _end_line(self) -> None:
        if not self._parts:
            return
        # Split as bytes to collapse only ASCII whitespace and preserve non-breaking spaces.
        text = b" ".join("".join(self._parts).encode(errors="replace").split()).decode()
        if text.strip():
            self.lines.append(
                Line(text, self._tags, min(self._link_chars, len(text)), self._block)
            )
            self._tags = 0
        self._parts, self._link_chars = [], 0


def _is_non_text(tag: str, attributes: dict[str, str]) -> bool:
    """Return whether the element is a non-text tag, is hidden, or is inline boilerplate such as an ad."""
    if tag in _NON_TEXT_TAGS or not attributes or tag in ("html", "body"):
        return tag in _NON_TEXT_TAGS
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
        attributes.get("style", "")
    )
    return bool(
        is_hidden
        or (
            tag in ("span", "ins")
            and _extract_class_and_id_words(attributes)
            & (_BOILERPLATE_WORDS - {"comment"})
        )
    )


def _extract_class_and_id_words(attributes: dict[str, str]) -> set[str]:
    """Tokenize an element's class, id and itemprop into words, ignoring generated names such as ``x3ad9f``."""
    all_words = set()
    for name in " ".join(
        attributes.get(key, "") for key in ("class", "id", "itemprop")
    ).split():
        words = [
            word.lower()
            for part in _NAME_PART.findall(name)
            for word in _NAME_WORD.findall(part)
        ]
        if _MODIFIER_WORDS.isdisjoint(words[:-1]):
            all_words.update(words)
    return all_words
