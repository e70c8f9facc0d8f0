"""Derive per-line weights for the text-to-tag ratio from the markup.

Comments and notices are as dense as article text, so ratios alone cannot distinguish them from it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from dialweave.llm.common.arrays import lengths_to_offsets
from dialweave.llm.extraction import markup
from dialweave.llm.extraction.lines import Element, Line
from dialweave.llm.extraction.markup import BoilerplateLevel

_SUSPECT_WEIGHT = 0.3
# This many similar sibling blocks, each starting with a short non-heading line, form a thread of comments or teasers.
_MIN_THREAD_BLOCKS = 2
_SIGNATURE_CHAR_THRESHOLD = 60
# A form with at least this much non-link text may be a page wrapper rather than an input form.
_ARTICLE_CHAR_THRESHOLD = 500


class MarkupSignals(NamedTuple):
    """Per-line ``weight`` (zero for boilerplate) and flags for lines in an article header or comment thread."""

    weight: np.ndarray
    in_header: np.ndarray
    in_thread: np.ndarray


def compute_markup_signals(
    lines: Sequence[Line], blocks: Sequence[Element]
) -> MarkupSignals:
    """Compute the markup signals for each line.

    An element that contains the page's title or main element and most of its text is treated as a wrapper, even if its
    name suggests boilerplate.
    """
    text_offsets = lengths_to_offsets([line.plain for line in lines])
    title_starts = [
        element.first
        for element in blocks
        if (element.main or element.tag == "h1") and element.first < element.end
    ]
    article_starts = [
        element.first
        for element in blocks
        if element.tag == "article" and element.first < element.end
    ]
    threads = _find_comment_threads(lines, blocks)

    def is_wrapper(block: Element) -> bool:
        text_length = text_offsets[block.end] - text_offsets[block.first]
        is_page_form = block.tag == "form" and (
            text_length >= _ARTICLE_CHAR_THRESHOLD or block.holds_any(article_starts)
        )
        return (
            block.tag != "header"
            and 2 * text_length > text_offsets[-1]
            and (is_page_form or block.holds_any(title_starts))
        )

    blocks_by_level: dict[BoilerplateLevel, list[Element]] = {
        level: [] for level in BoilerplateLevel
    }
    for block in blocks:
        if block.claim is BoilerplateLevel.HEADER and block.declared:
            blocks_by_level[BoilerplateLevel.HEADER].append(block)
        elif block.claim is not BoilerplateLevel.NONE and not is_wrapper(block):
            is_suspect = block.claim is BoilerplateLevel.SUSPECT and (
                block.tag == "article" or block not in threads
            )
            blocks_by_level[
                BoilerplateLevel.SUSPECT if is_suspect else BoilerplateLevel.FURNITURE
            ].append(block)
    masks = {
        level: _line_coverage_mask(level_blocks, len(lines))
        for level, level_blocks in blocks_by_level.items()
    }
    weight = (
        np.where(masks[BoilerplateLevel.SUSPECT], _SUSPECT_WEIGHT, 1)
        * ~masks[BoilerplateLevel.FURNITURE]
    )
    return MarkupSignals(
        weight,
        masks[BoilerplateLevel.HEADER],
        _line_coverage_mask(list(threads), len(lines)),
    )


def _find_comment_threads(
    lines: Sequence[Line], blocks: Sequence[Element]
) -> set[Element]:
    containers = (
        block
        for block in blocks
        if block.container is block
        and block.tag != "td"
        and block.end - block.first > 1
    )
    candidates = (
        block
        for block in containers
        if len(lines[block.first].text) <= _SIGNATURE_CHAR_THRESHOLD
    )
    sibling_counts = Counter(
        (block.parent, block.look)
        for block in candidates
        if lines[block.first].block.tag not in markup.HEADING_TAGS
    )
    return {
        parent
        for (parent, _), count in sibling_counts.items()
        if count >= _MIN_THREAD_BLOCKS
    }


def _line_coverage_mask(blocks: Sequence[Element], line_count: int) -> np.ndarray:
    depth_deltas = np.zeros(line_count + 1, int)
    for block in blocks:
        depth_deltas[block.first] += 1
        depth_deltas[block.end] -= 1
    return np.cumsum(depth_deltas[:-1]) > 0
