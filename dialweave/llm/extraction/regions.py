"""Select a page's content using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Per-line ratios are smoothed with a Gaussian kernel and split into two clusters by a threshold. Dense lines are content.
Sparse lines are boilerplate and split the page into regions, unless they are body text, such as a heading or a short
paragraph. The article consists of the densest region and every region that continues it.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import compress, groupby

import numpy as np

from dialweave.llm.extraction import markup
from dialweave.llm.extraction.article import Article, LineClassification
from dialweave.llm.extraction.evidence import compute_markup_signals
from dialweave.llm.extraction.lines import Element, Line

# Minimum number of consecutive sparse or link lines that separates two regions.
_REGION_GAP_LINES = 3
# An article header line counts as the lead, not a byline or date, if it reaches this length or ends like a sentence.
_MIN_LEAD_CHARS = 40
_SENTENCE_TERMINATORS = tuple(".!?…。！？")


def select_content_lines(
    lines: Sequence[Line], blocks: Sequence[Element], sigma: float
) -> list[Line]:
    """Return the article's lines in page order."""
    weight, in_header, in_thread = compute_markup_signals(lines, blocks)
    is_link_line = np.array([2 * line.plain < len(line.text) for line in lines], bool)
    # Log-scale the ratios so that one very long paragraph does not form its own cluster.
    ratios = np.log1p(
        np.array([line.plain / max(line.tags, 1) for line in lines])
        * weight
        * ~is_link_line
    )
    if not ratios.any():
        return []
    density = smoothed(ratios, sigma)
    threshold = min(two_means_threshold(density), density[ratios > 0].max())
    is_dense = density >= threshold
    is_content = is_dense & (ratios > 0)

    is_menu = _link_list_mask(lines, is_link_line & (weight > 0), is_dense)
    is_retained = (
        (weight > 0) & ~is_menu & (is_dense | _body_text_mask(lines, is_content))
    )
    for idx in np.flatnonzero(in_header):
        is_retained[idx] &= _is_title_or_lead(lines[idx])
    if not (is_content := is_content & is_retained).any():
        return []
    classification = LineClassification(
        is_retained,
        is_content,
        is_prose=ratios >= density[is_dense].mean(),
        is_suspect=(weight > 0) & (weight < 1),
        is_aside=is_menu | in_thread,
        region=_assign_regions(is_retained, weight > 0, is_menu),
    )
    return [lines[idx] for idx in Article(lines, classification).places()]


def smoothed(values: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth ``values`` with a Gaussian kernel, zero-padding both ends."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius:-radius]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the minimum of the upper 2-means cluster. A zero is appended so that all values can fall in that cluster."""
    sorted_values = np.sort(np.append(values, 0))
    lower_counts = np.arange(1, len(sorted_values))
    prefix_sums = np.cumsum(sorted_values)
    split_scores = (
        prefix_sums[:-1] ** 2 / lower_counts
        + (prefix_sums[-1] - prefix_sums[:-1]) ** 2 / lower_counts[::-1]
    )
    return sorted_values[np.argmax(split_scores) + 1]


def _body_text_mask(lines: Sequence[Line], is_content: np.ndarray) -> np.ndarray:
    """Flag body text lines and lines whose block has the same tag and classes as a dense block."""
    content_signatures = {line.block.look for line in compress(lines, is_content)}
    return np.array(
        [
            line.is_running_text or line.block.look in content_signatures
            for line in lines
        ],
        bool,
    )


def _link_list_mask(
    lines: Sequence[Line], is_link_line: np.ndarray, is_dense: np.ndarray
) -> np.ndarray:
    """Flag runs of link lines that are not all dense after smoothing, except headings and short runs in body text."""
    non_link_keys = {
        (line.block.parent, line.block.tag)
        for line, is_link in zip(lines, is_link_line)
        if not is_link
    }
    mask = np.zeros(len(lines), bool)
    for is_link, run in groupby(range(len(lines)), is_link_line.tolist().__getitem__):
        if is_link and not is_dense[run := list(run)].all():
            for idx in run:
                block = lines[idx].block
                in_body_text = block.tag in markup.TEXT_BLOCK_TAGS and (
                    block.declared or (block.parent, block.tag) in non_link_keys
                )
                mask[idx] = block.tag not in markup.HEADING_TAGS and not (
                    in_body_text and len(run) < _REGION_GAP_LINES
                )
    return mask


def _is_title_or_lead(line: Line) -> bool:
    return (
        line.block.tag in markup.HEADING_TAGS
        or line.plain >= _MIN_LEAD_CHARS
        or line.text.endswith(_SENTENCE_TERMINATORS)
    )


def _assign_regions(
    is_retained: np.ndarray, counts: np.ndarray, is_menu: np.ndarray
) -> np.ndarray:
    """Return each line's region id. Explicit boilerplate never splits a region, since ads can appear mid-article."""
    cumulative_sparse = np.cumsum(counts & ~is_retained)
    consecutive_sparse = cumulative_sparse - np.maximum.accumulate(
        cumulative_sparse * is_retained
    )
    return np.cumsum((consecutive_sparse >= _REGION_GAP_LINES) | is_menu)
