"""Split a page into lines using the standard library's streaming HTML parser.

A line is a block of text as a browser would render it, so minified and indented pages produce the same lines.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from html.parser import HTMLParser

from dialweave.llm.extraction import markup

# The parser fails on character references with thousands of digits. Eight digits already exceed the Unicode range.
_LONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element covering the lines from ``first`` to ``end`` (exclusive).

    ``block`` is the nearest element that forms a line, and ``container`` is the nearest that can be a region. Each is
    the element itself or an ancestor. ``unseen`` is set inside scripts, hidden elements and inline boilerplate,
    ``clickable`` inside links, and ``declared`` inside elements marked up as the article or main content.
    """

    tag: str
    parent: Element | None = None
    classes: str = ""
    claim: markup.BoilerplateLevel = markup.BoilerplateLevel.NONE
    main: bool = False
    declared: bool = False
    unseen: bool = False
    clickable: bool = False
    block: Element | None = None
    container: Element | None = None
    first: int = 0
    end: int = 0

    @property
    def look(self) -> tuple[str, str]:
        return self.tag, self.classes

    def lineage(self) -> Iterator[Element]:
        """Yield this element and its ancestor blocks, innermost first."""
        element = self
        while element:
            yield element
            element = element.parent

    def holds_any(self, sorted_line_indices: Sequence[int]) -> bool:
        return bisect_left(sorted_line_indices, self.end) > bisect_left(
            sorted_line_indices, self.first
        )


@dataclass(slots=True)
class Line:
    """A line of text. ``tags`` counts the tags since the previous line, and ``plain`` counts non-link characters.

    ``is_running_text`` marks body text in paragraphs, headings, list items and table cells, as opposed to text in
    generic containers.
    """

    text: str
    tags: int
    plain: int
    block: Element
    is_running_text: bool


def parse(html: str) -> tuple[list[Line], list[Element]]:
    """Parse a page into lines and block elements. Blocks start with the root, and parents precede their children."""
    parser = _LineParser()
    parser.feed(_LONG_CHARREF_PATTERN.sub(r"&#\1", html))
    parser.close()
    return parser.lines, parser.blocks


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        root = Element("")
        root.block = root.container = root
        self.lines: list[Line] = []
        self.blocks = [root]
        self._open = [root]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._tags = self._clickable = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in markup.BLOCK_TAGS:
            self._end_line()
            while (
                block_tag := self._open[-1].block.tag
            ) == "p" or block_tag in markup.CLOSED_BY.get(tag, ()):
                self._close(block_tag)
        elif tag == "br":
            self._break()
        self._tags += 1
        if tag not in markup.VOID_TAGS:
            self._start(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if (
            tag in markup.HEADING_TAGS
            and self._open[-1].block.tag in markup.HEADING_TAGS
        ):
            tag = self._open[-1].block.tag
        if self._open_tags[tag]:
            self._close(tag)
        elif tag == "p":
            self._end_line()

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.unseen:
            self._pieces.append(data)
            self._clickable += len(" ".join(data.split())) if element.clickable else 0
            self._after_break = self._after_break and data.isspace()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![...>`` as a comment, as browsers do. Some versions of the base parser raise an error instead."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._close("")

    def _break(self) -> None:
        """Treat a single ``<br>`` as whitespace and a second consecutive one as a paragraph break."""
        if self._after_break:
            self._end_line()
        self._pieces.append(" ")
        self._after_break = True

    def _start(self, tag: str, attributes: markup.Attributes) -> None:
        parent = self._open[-1]
        level = (
            markup.BoilerplateLevel.NONE
            if self._is_inside(markup.CODE_TAGS)
            else markup.classify_element(tag, attributes)
        )
        element = Element(
            tag,
            parent.block,
            attributes.get("class", ""),
            level,
            markup.is_main(tag, attributes),
        )
        element.declared = parent.declared or markup.declares_article(tag, attributes)
        is_inline_boilerplate = (
            level is markup.BoilerplateLevel.FURNITURE and tag not in markup.BLOCK_TAGS
        )
        element.unseen = (
            parent.unseen or is_inline_boilerplate or markup.is_hidden(tag, attributes)
        )
        element.first = len(self.lines)
        if tag in markup.BLOCK_TAGS:
            element.block, element.clickable = element, parent.clickable
            element.container = (
                parent.container if tag in markup.TEXT_BLOCK_TAGS else element
            )
            self.blocks.append(element)
        else:
            # A hidden element acts as its own block, so blocks nested in it do not close the open paragraph.
            element.block, element.container = (
                element if element.unseen else parent.block
            ), parent.container
            element.clickable = parent.clickable or (
                tag == "a" and "href" in attributes
            )
        self._open.append(element)
        self._open_tags[tag] += 1

    def _is_inside(self, tags: frozenset[str]) -> bool:
        return any(map(self._open_tags.get, tags))

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and any unclosed elements inside it."""
        while True:
            element = self._open[-1]
            if element.block is element:
                self._end_line()
            element.end = len(self.lines)
            self._open.pop()
            self._open_tags[element.tag] -= 1
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if self._open[-1].unseen:
            return
        if text := " ".join("".join(self._pieces).split()):
            block = self._open[-1].block
            is_body_text = block.tag in markup.BODY_TEXT_TAGS or self._is_inside(
                markup.TEXT_CONTAINER_TAGS
            )
            self.lines.append(
                Line(
                    text,
                    self._tags,
                    max(len(text) - self._clickable, 0),
                    block,
                    is_body_text,
                )
            )
            self._tags = 0
        self._pieces.clear()
        self._clickable = 0
