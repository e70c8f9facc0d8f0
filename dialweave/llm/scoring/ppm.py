"""Prediction by partial matching (PPM) over bytes, with escape method C and exclusion (Moffat, 1990).

An n-gram packs a symbol and its context into one integer: the symbol in the lowest byte, the preceding byte in the
next, and so on. Masking off high bytes shortens the context, which moves towards the root of the trie.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from dialweave.llm.common.arrays import lengths_to_offsets, find, ranges

# This byte never occurs in valid UTF-8. It pads the context before a text and is encoded once as the end marker.
BOUNDARY = b"\xff"
ALPHABET_SIZE = 256

_WINDOW_BYTES = 8


def extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return an n-gram with ``order`` context bytes for each byte and end marker, plus the per-text offsets."""
    encoded = texts.cast(pa.binary()).to_pylist()
    counts = np.array([len(text) + 1 for text in encoded], np.int64)
    stream = (BOUNDARY * _WINDOW_BYTES).join([b"", *encoded, b""])
    windows = np.ndarray(len(stream) - _WINDOW_BYTES + 1, ">i8", stream, strides=1)
    starts = lengths_to_offsets(counts + _WINDOW_BYTES - 1)[:-1] + 1
    return windows[ranges(starts, counts)].astype(np.int64) & low_bytes_mask(
        order + 1
    ), lengths_to_offsets(counts)


def low_bytes_mask(num_bytes: int) -> int:
    return ALPHABET_SIZE**num_bytes - 1


class _TrieLevel(NamedTuple):
    """The trie nodes at one depth, stored as sorted arrays.

    For each context, ``totals`` is the sum of its symbol counts and ``kinds`` is its number of distinct symbols.
    ``in_parent`` is the total count of those symbols in the parent context, which is excluded after an escape.
    """

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray
    in_parent: np.ndarray


class ContextTrie(NamedTuple):
    """Symbol counts by context. Level k holds the contexts of k bytes, each a child of its last k - 1 bytes."""

    levels: tuple[_TrieLevel, ...] = ()

    def grown(self, ngrams: np.ndarray, counts: np.ndarray, order: int) -> ContextTrie:
        """Return this trie extended to depth ``order``, aggregating the new levels from n-gram counts of that order.

        Given the n-grams of only one branch, the result still gives exact probabilities for that branch.
        """
        levels = list(self.levels)
        for depth in range(len(levels), order + 1):
            keys, key_idx = np.unique(
                ngrams & low_bytes_mask(depth + 1), return_inverse=True
            )
            key_counts = np.bincount(key_idx, counts)
            contexts, node, num_symbols = np.unique(
                keys // ALPHABET_SIZE, return_inverse=True, return_counts=True
            )
            parent_counts = (
                levels[-1].counts[find(levels[-1].grams, keys & low_bytes_mask(depth))]
                if depth
                else key_counts
            )
            levels.append(
                _TrieLevel(
                    keys,
                    key_counts,
                    contexts,
                    np.bincount(node, key_counts),
                    num_symbols,
                    np.bincount(node, parent_counts),
                )
            )
        return ContextTrie(tuple(levels))

    def log10_chances(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each n-gram's symbol given its context.

        The longest known context encodes either the symbol or an escape, whose count is the number of distinct
        non-excluded symbols. After an escape, those symbols are excluded from shorter contexts. An escape from the
        root falls back to a uniform distribution over the remaining symbols.
        """
        probs = np.ones(len(ngrams))
        excluded_total = np.zeros(len(ngrams))
        num_excluded = np.zeros(len(ngrams), np.int64)
        unmatched = np.ones(len(ngrams), bool)
        for depth, level in reversed(list(enumerate(self.levels))):
            truncated = ngrams & low_bytes_mask(depth + 1)
            node = find(level.contexts, truncated // ALPHABET_SIZE)
            active_idx = np.flatnonzero(unmatched & (node >= 0))
            node = node[active_idx]
            ngram_idx = find(level.grams, truncated[active_idx])
            num_candidates = level.kinds[node] - num_excluded[active_idx]
            escape_counts = np.where(
                level.kinds[node] < ALPHABET_SIZE, num_candidates, 0
            )
            numerator = np.where(ngram_idx >= 0, level.counts[ngram_idx], escape_counts)
            denominator = (
                level.totals[node] - excluded_total[active_idx] + escape_counts
            )
            probs[active_idx] *= np.divide(
                numerator,
                denominator,
                out=np.ones(len(active_idx)),
                where=num_candidates > 0,
            )
            unmatched[active_idx] = ngram_idx < 0
            excluded_total[active_idx], num_excluded[active_idx] = (
                level.in_parent[node],
                level.kinds[node],
            )
        probs[unmatched] /= ALPHABET_SIZE - num_excluded[unmatched]
        return np.log10(probs)
