"""Gap-weighted subsequence kernel (Lodhi et al., 2002) between arbitrary words and a small set of landmark words.

A word's features are its three-character subsequences, with both word boundaries counted as characters. Each occurrence
is weighted by ``decay`` raised to the number of skipped characters, so inserted letters weaken a match without breaking
it. The kernel is the cosine similarity of two feature vectors, raised to a power to suppress spurious matches.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache, reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dialweave.llm.common.arrays import lengths_to_offsets, ranges

SUBSEQUENCE_LENGTH = 3

# Each occurrence is packed into one integer: its code points (all below 2 ** 18), followed by its skip count.
_CHAR_BITS = 18
_SKIP_BITS = 8
_WORD_BATCH_SIZE = 512


class _SparseFeatures(NamedTuple):
    """L2-normalized features of the words at indices ``places``, in COO format: batch row, subsequence code, weight."""

    places: np.ndarray
    rows: np.ndarray
    codes: np.ndarray
    weights: np.ndarray


class LandmarkKernel:
    """Computes the similarity of words to ``landmarks`` using an inverted index of landmark subsequences.

    Occurrences that skip more than ``most_skipped`` characters are ignored.
    """

    def __init__(
        self, landmarks: Sequence[str], decay: float, power: int, most_skipped: int
    ) -> None:
        self.landmarks = list(landmarks)
        self.power = power
        self._decays = decay ** np.arange(most_skipped + 1)
        batches = self._features(pa.array(self.landmarks, pa.string()))
        entries = (
            (batch.places[batch.rows], batch.codes, batch.weights) for batch in batches
        )
        landmark_ids, codes, weights = map(np.concatenate, zip(*entries))
        order = np.argsort(codes, kind="stable")
        self._codes, self._sizes = np.unique(codes, return_counts=True)
        self._starts = lengths_to_offsets(self._sizes)
        self._owners = landmark_ids[order]
        self._weights = weights[order]

    def project(self, words: pa.Array, projection: np.ndarray) -> np.ndarray:
        """Multiply the word-landmark kernel matrix by ``projection`` without materializing the full matrix."""
        projected = np.zeros((len(words), *projection.shape[1:]))
        for batch in self._features(words):
            projected[batch.places] = (
                reduce(np.multiply, [self._cosines(batch)] * self.power) @ projection
            )
        return projected

    def _cosines(self, features: _SparseFeatures) -> np.ndarray:
        code_indices = (
            pc.index_in(features.codes, value_set=pa.array(self._codes))
            .fill_null(-1)
            .to_numpy()
        )
        matched = np.flatnonzero(code_indices >= 0)
        sizes = self._sizes[code_indices[matched]]
        postings = ranges(self._starts[code_indices[matched]], sizes)
        flat_indices = (
            np.repeat(features.rows[matched] * len(self.landmarks), sizes)
            + self._owners[postings]
        )
        products = np.repeat(features.weights[matched], sizes) * self._weights[postings]
        return np.bincount(
            flat_indices, products, len(features.places) * len(self.landmarks)
        ).reshape(len(features.places), -1)

    def _features(self, words: pa.Array) -> Iterator[_SparseFeatures]:
        for word_indices, chars in _batch_by_length(words):
            positions, skip_counts = _subsequence_positions(
                chars.shape[1], len(self._decays) - 1
            )
            bit_fields = (
                (chars << (_CHAR_BITS * i + _SKIP_BITS))[:, positions[:, i]]
                for i in range(SUBSEQUENCE_LENGTH)
            )
            occurrences = np.sort(sum(bit_fields, skip_counts), axis=1)
            codes = occurrences >> _SKIP_BITS
            run_starts = np.flatnonzero(np.diff(codes, axis=1, prepend=-1))
            weights = np.add.reduceat(
                self._decays[occurrences.ravel() & ((1 << _SKIP_BITS) - 1)], run_starts
            )
            rows = run_starts // len(positions)
            yield _SparseFeatures(
                word_indices,
                rows,
                codes.ravel()[run_starts],
                weights / np.sqrt(np.bincount(rows, weights**2))[rows],
            )


def code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all words, separated and surrounded by spaces, and the length of each word."""
    padded = f" {' '.join(words.to_numpy(zero_copy_only=False))} "
    return (
        np.frombuffer(padded.encode("utf-32-le"), "<u4"),
        pc.utf8_length(words).to_numpy(),
    )


@cache
def _subsequence_positions(
    length: int, most_skipped: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the character positions and skip count of each subsequence in a word of the given length."""
    candidates = {
        first: range(first + 1, min(first + SUBSEQUENCE_LENGTH + most_skipped, length))
        for first in range(length)
    }
    positions = np.array(
        [
            (first, *rest)
            for first in candidates
            for rest in combinations(candidates[first], SUBSEQUENCE_LENGTH - 1)
        ]
    )
    return positions, positions[:, -1] - positions[:, 0] - (SUBSEQUENCE_LENGTH - 1)


def _batch_by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices and space-padded code points of non-empty words, batched by word length."""
    chars, lengths = code_points(words)
    offsets = lengths_to_offsets(lengths + 1)
    for length in np.unique(lengths[lengths > 0]).tolist():
        indices = np.flatnonzero(lengths == length)
        for batch in np.split(
            indices, range(_WORD_BATCH_SIZE, len(indices), _WORD_BATCH_SIZE)
        ):
            yield batch, chars[offsets[batch, None] + np.arange(length + 2)].astype(
                np.int64
            )
