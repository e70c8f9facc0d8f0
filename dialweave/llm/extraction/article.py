"""Assemble an article from a page's dense regions: the core container, its title, and blocks that continue its text."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import takewhile
from typing import NamedTuple

import numpy as np

from dialweave.llm.extraction import markup
from dialweave.llm.extraction.lines import Element, Line

# Multiplier for text that the markup declares as the article, applied when selecting the core container.
_DECLARED_ARTICLE_WEIGHT = 4


class LineClassification(NamedTuple):
    """Per-line labels derived from text-to-tag ratios and markup.

    ``is_content`` marks lines that are dense after smoothing, and ``is_prose`` marks lines that are dense by their
    unsmoothed ratio. ``is_aside`` marks lines in a menu or comment thread.
    """

    stays: np.ndarray
    is_content: np.ndarray
    is_prose: np.ndarray
    is_suspect: np.ndarray
    is_aside: np.ndarray
    region: np.ndarray


class Article:
    """Selects the article text around a page's core, the container with the most dense text."""

    def __init__(
        self, lines: Sequence[Line], classification: LineClassification
    ) -> None:
        self._lines = lines
        self._judged = classification
        self._region = classification.region
        self._homes = {
            idx: _enclosing_container(lines[idx])
            for idx in np.flatnonzero(classification.is_content).tolist()
        }
        self._dense_text: Counter[Element] = Counter()
        for idx, container in self._homes.items():
            self._dense_text[container] += lines[idx].plain * (
                _DECLARED_ARTICLE_WEIGHT if container.declared else 1
            )
        self._core = self._outermost(max(self._dense_text, key=self._dense_text.get))

    def places(self) -> list[int]:
        """Return the article's line indices. If an ``article`` element contains the core, ignore regions outside it."""
        title_idx = self._title()
        if element := next(
            (
                ancestor
                for ancestor in self._core.lineage()
                if ancestor.tag == "article"
            ),
            None,
        ):
            article_indices = self._staying(element.first, element.end)
            is_title_above = title_idx is not None and self._staying(
                title_idx, element.first
            ) == [title_idx]
            return (
                [title_idx, *article_indices]
                if is_title_above and self._lines[title_idx].block.declared
                else article_indices
            )
        selected = self._core_and_boxes(title_idx)
        boundaries = [
            position
            for position, idx in enumerate(selected)
            if idx == title_idx or self._is_beside_text(idx)
        ]
        return selected[boundaries[0] : boundaries[-1] + 1]

    def _core_and_boxes(self, title_idx: int | None) -> list[int]:
        """Select lines from any region in the scope set by the title or markup, otherwise only from the core's regions."""
        core = self._core
        regions = self._own_regions()
        selected = {title_idx} - {None}
        is_aside = self._judged.is_aside
        scope = next(
            ancestor
            for ancestor in (core.parent or core).lineage()
            if title_idx is None or ancestor.first <= title_idx
        )
        if title_idx is None or core.tag in markup.ROOT_TAGS:
            start = scope.first if title_idx is None else title_idx
            scope_end = 0
        else:
            has_article_wrapper = (
                title_idx < core.first and scope.tag not in markup.ROOT_TAGS
            )
            start = min(title_idx, core.first)
            scope_end = scope.end if has_article_wrapper else core.end
        for block in self._boxes(start, scope.end):
            in_scope, retained = (
                scope.declared or block.end <= scope_end,
                self._staying(max(start, block.first), block.end),
            )
            candidates = [
                idx
                for idx in retained
                if self._region[idx] in regions or (in_scope and not is_aside[idx])
            ]
            if (
                block is core
                or title_idx in candidates
                or self._continues(block, candidates, in_scope)
            ):
                selected.update(candidates)
        return sorted(selected)

    def _outermost(self, core: Element) -> Element:
        """Expand ``core`` to the enclosing containers whose text it interrupts, stopping below the page root."""
        text_containers = {line.block.container for line in self._lines}
        while (
            core.parent
            and core.tag != "article"
            and (ancestor := core.parent.container).tag not in markup.ROOT_TAGS
        ):
            if ancestor not in (
                text_containers if ancestor.look == core.look else self._dense_text
            ):
                break
            core = ancestor
        return core

    def _own_lines(self) -> list[int]:
        """Return the indices of dense lines directly in the core, falling back to those in nested containers."""
        core = self._core
        core_indices = [idx for idx in self._homes if core.first <= idx < core.end]
        if core.tag in markup.ROOT_TAGS:
            return [
                idx for idx in core_indices if self._lines[idx].block.container is core
            ] or core_indices
        return [idx for idx in core_indices if self._homes[idx] is core] or core_indices

    def _own_regions(self) -> set[int]:
        """Return the ids of regions containing dense text from the core or a related section."""
        section_indices = [
            idx
            for idx, container in self._homes.items()
            if _are_related_sections(container, self._core)
        ]
        return set(self._region[self._own_lines() + section_indices].tolist())

    def _title(self) -> int | None:
        """Return the index of the last ``h1`` up to the core's text, unless it is isolated from content like a site name."""
        headings = [
            idx
            for idx in self._staying(0, self._own_lines()[0] + 1)
            if self._lines[idx].block.tag == "h1"
        ]
        if not headings:
            return None
        is_in_core = (
            headings[-1] >= self._core.first and self._core.tag not in markup.ROOT_TAGS
        )
        return (
            headings[-1]
            if is_in_core
            or self._region[headings[-1]] in self._region[list(self._homes)]
            else None
        )

    def _boxes(self, start: int, end: int) -> Iterator[Element]:
        """Split a line range into the core and the largest elements beside it. Unwrapped text gets a synthetic element."""
        core, idx = self._core, start
        while idx < end:
            ancestors = self._lines[idx].block.lineage()
            outside_core = takewhile(
                lambda ancestor: ancestor.end <= core.first
                or ancestor.first >= core.end,
                ancestors,
            )
            block = (
                core
                if core.first <= idx < core.end
                else [Element("", first=idx, end=idx + 1), *outside_core][-1]
            )
            yield block
            idx = max(block.end, idx + 1)

    def _continues(
        self, block: Element, candidates: Sequence[int], in_scope: bool
    ) -> bool:
        """Return whether ``block`` continues the article.

        A block with a menu or comment thread is treated as a sidebar. Outside the article's scope, unwrapped text or a
        suspected boilerplate class or id indicates a notice.
        """
        has_paragraphs = any(
            self._lines[idx].is_running_text and not self._judged.is_suspect[idx]
            for idx in candidates
        )
        is_article_text = (in_scope or has_paragraphs) and not self._judged.is_aside[
            block.first : block.end
        ].any()
        return is_article_text or _are_related_sections(block, self._core)

    def _is_beside_text(self, idx: int) -> bool:
        """Return whether a line can start or end the article: it must be dense or share a container with dense lines."""
        block, core = self._lines[idx].block, self._core
        container = (block.parent or block).container
        is_dense = self._judged.is_content[idx] or self._judged.is_prose[idx]
        return (
            is_dense
            or core in (block, container)
            or container in self._dense_text
            or _are_related_sections(container, core)
        )

    def _staying(self, start: int, end: int) -> list[int]:
        return (start + np.flatnonzero(self._judged.stays[start:end])).tolist()


def _enclosing_container(line: Line) -> Element:
    """Return the line's nearest container, treating a single-line container as a paragraph of its parent."""
    container = line.block.container
    while (
        container.end - container.first == 1
        and container.parent
        and container.tag != "article"
    ):
        container = container.parent.container
    return container


def _are_related_sections(left: Element, right: Element) -> bool:
    """Return whether two containers are sections of one text. Generic blocks without classes match only by chance."""
    return (
        left.parent is right.parent
        and left.look == right.look
        and (left.tag == "section" or bool(left.classes))
    )
