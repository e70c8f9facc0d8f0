"""Select an anchor symbol for each window of words using recompression (Jeż, 2016).

Each round replaces every run of equal symbols with a new symbol (block compression), then does the same for every left
symbol followed by a right symbol (pair compression). New symbols and left/right assignments are content hashes, so they
are consistent across tasks without a shared dictionary.

A symbol at a window boundary is trimmed if it could pair with one outside the window. The remainder is the window's
interior, which compresses identically wherever the window occurs. Once the interior contains a long symbol or is nearly
exhausted, its longest symbol becomes the window's anchor. Identical windows therefore have identical anchors, and
adjacent windows usually share one.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from dialweave.llm.common.arrays import lengths_to_offsets

# Odd multipliers with well-mixed bits, from the SplitMix64 generator.
_FIRST_MIXER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MIXER = np.uint64(0x94D049BB133111EB)
# A symbol is long if it spans at least this fraction of a window. Shorter symbols recur by chance; longer ones are
# shared by fewer windows.
_LONG_SYMBOL_FRACTION = 0.2
_LIKE_PREVIOUS, _CUTS_A_RUN = -1, -2


class Anchors(NamedTuple):
    """The anchor ``symbol`` of each window and the offset (``place``) of that symbol's first word."""

    symbol: np.ndarray
    place: np.ndarray


def word_symbols(words: pa.Array) -> np.ndarray:
    """Hash each word to a 64-bit terminal symbol."""
    encoded = words.cast(pa.binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))[
        encoded.indices.to_numpy()
    ]


def hash_pairs(left: np.ndarray, right: np.ndarray | np.uint64) -> np.ndarray:
    """Hash each pair of symbols, or each (symbol, run length) pair, to a new symbol."""
    hashes = left * _FIRST_MIXER + right
    hashes ^= hashes >> 31
    hashes *= _SECOND_MIXER
    hashes ^= hashes >> 29
    return hashes


def hash_windows(words: np.ndarray, window: int) -> np.ndarray:
    """Hash every sliding window of ``window`` words using prefix doubling."""
    hashes, span = words, 1
    while span < window:
        step = min(span, window - span)
        hashes = hash_pairs(hashes[:-step], hashes[step:])
        span = span + step
    return hashes


def anchors(words: np.ndarray, starts: np.ndarray, window: int) -> Anchors:
    """Compute the anchors of the windows at the offsets ``starts``, which must be in ascending order.

    The words are compressed once for all windows. A window is recompressed in isolation only if a boundary of its
    interior splits a run, because its symbols then differ from those of the full text.
    """
    result = _RecompressionState(words, starts, window, apart=False).anchors()
    split_idx = np.flatnonzero(result.place == _CUTS_A_RUN)
    local_starts = np.arange(len(split_idx)) * window
    local = _RecompressionState(
        words[starts[split_idx, None] + np.arange(window)].ravel(),
        local_starts,
        window,
        apart=True,
    ).anchors()
    result.symbol[split_idx], result.place[split_idx] = (
        local.symbol,
        local.place - local_starts + starts[split_idx],
    )
    return result


class _RecompressionState:
    """The symbols at the current level and the active window interiors, as half-open ranges ``[_low, _high)``.

    Consecutive windows with the same interior are tracked once, under the index of the first window (``_head``).
    """

    def __init__(
        self, words: np.ndarray, window_starts: np.ndarray, window: int, apart: bool
    ) -> None:
        self._symbols = words
        self._starts = np.arange(len(words) + 1)
        self._low = window_starts
        self._high = window_starts + window
        self._head = np.arange(len(window_starts))
        self._long = math.ceil(window * _LONG_SYMBOL_FRACTION)
        self._apart = apart
        self._found = Anchors(
            np.zeros(len(window_starts), np.uint64),
            np.full(len(window_starts), _LIKE_PREVIOUS),
        )

    def anchors(self) -> Anchors:
        level = 0
        while len(self._head):
            self._name_runs()
            self._name_pairs(
                is_left=hash_pairs(self._symbols, ~np.uint64(level)).view(np.int64) < 0
            )
            level += 1
        symbols, offsets = self._found
        heads = np.maximum.accumulate(
            np.arange(len(offsets)) * (offsets != _LIKE_PREVIOUS)
        )
        return Anchors(symbols[heads], offsets[heads])

    def _name_runs(self) -> None:
        is_boundary = np.ones(len(self._starts), bool)
        is_boundary[1:-1] = self._symbols[1:] != self._symbols[:-1]
        if self._apart:
            is_boundary[self._low] = is_boundary[self._high] = True
        if is_boundary.all():
            return
        is_aligned = is_boundary[self._low] & is_boundary[self._high]
        self._found.place[self._head[~is_aligned]] = _CUTS_A_RUN
        self._follow(is_aligned)
        lengths = np.diff(self._join(is_boundary))
        runs = np.flatnonzero(lengths > 1)
        self._symbols[runs] = hash_pairs(
            self._symbols[runs], lengths[runs].astype(np.uint64)
        )

    def _name_pairs(self, is_left: np.ndarray) -> None:
        low = self._low + ~is_left[self._low]
        high = self._high - is_left[self._high - 1]
        long_prefix_counts = lengths_to_offsets(np.diff(self._starts) >= self._long)
        is_active = long_prefix_counts[self._low] == long_prefix_counts[self._high]
        is_active &= self._starts[high] - self._starts[low] >= self._long
        self._settle(np.flatnonzero(~is_active))
        is_active[1:] &= ~(
            is_active[:-1] & (low[1:] == low[:-1]) & (high[1:] == high[:-1])
        )
        self._low, self._high = low, high
        self._follow(is_active)

        pair_starts = np.flatnonzero(is_left[:-1] & ~is_left[1:])
        pair_symbols = hash_pairs(
            self._symbols[pair_starts], self._symbols[pair_starts + 1]
        )
        is_boundary = np.ones(len(self._starts), bool)
        is_boundary[pair_starts + 1] = False
        self._join(is_boundary)
        self._symbols[pair_starts - np.arange(len(pair_starts))] = pair_symbols

    def _settle(self, finished: np.ndarray) -> None:
        """Record the longest symbol of each ``finished`` interior as its anchor, choosing the leftmost on ties."""
        if not len(finished):
            return
        num_boundaries = len(self._starts)
        scores = np.diff(self._starts, append=0) * num_boundaries - np.arange(
            num_boundaries
        )
        bounds = np.column_stack([self._low[finished], self._high[finished]]).ravel()
        best_idx = -np.maximum.reduceat(scores, bounds)[::2] % num_boundaries
        heads = self._head[finished]
        self._found.symbol[heads], self._found.place[heads] = (
            self._symbols[best_idx],
            self._starts[best_idx],
        )

    def _follow(self, is_active: np.ndarray) -> None:
        active_idx = np.flatnonzero(is_active)
        self._low, self._high, self._head = (
            self._low[active_idx],
            self._high[active_idx],
            self._head[active_idx],
        )

    def _join(self, is_boundary: np.ndarray) -> np.ndarray:
        """Keep the boundaries marked in ``is_boundary`` and the symbol after each, and return their old indices."""
        old_indices = np.flatnonzero(is_boundary)
        new_indices = np.cumsum(is_boundary) - 1
        self._symbols, self._starts = (
            self._symbols[old_indices[:-1]],
            self._starts[old_indices],
        )
        self._low, self._high = new_indices[self._low], new_indices[self._high]
        return old_indices
