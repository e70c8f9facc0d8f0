"""An inverted multi-index (Babenko and Lempitsky, 2012) for exact top-k search within a score range.

Each vector is split into two subvectors, and their nearest centroids in the two codebooks identify its cell. A
subvector's partial score differs from its centroid's by at most the query subvector's norm times the centroid's radius.
Cells are scanned by descending upper bound, and the search stops once no remaining cell can change any window's results.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import count, islice

import numpy as np

from dialweave.llm.common.arrays import lengths_to_offsets, ranges

_KMEANS_ITERATIONS = 10
_INITIAL_CELL_COUNT = 4
# Bounds are widened by this fraction of the maximum possible score, well above any floating-point rounding error.
_BOUND_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Codebooks:
    """Centroids for a vector's leading dimensions (``front``) and its remaining dimensions (``back``)."""

    front: np.ndarray
    back: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, centroids: int) -> Codebooks:
        """Fit both codebooks with k-means. Search is exact for any sample, but faster for a representative one."""
        return cls(
            *(
                _k_means(half, centroids)
                for half in np.hsplit(sample.astype(float), [sample.shape[1] // 2])
            )
        )

    @property
    def dimensions(self) -> int:
        return self.front.shape[1] + self.back.shape[1]

    def halves(self, vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Split ``vectors`` in two and pair each half with its centroids, zero-padded to the same width.

        The vectors must have at least as many dimensions as the codebooks.
        """
        back = np.pad(self.back, [(0, 0), (0, vectors.shape[1] - self.dimensions)])
        return list(
            zip(
                np.hsplit(vectors.astype(float), [self.front.shape[1]]),
                (self.front, back),
            )
        )


@dataclass
class ScoreWindow:
    """The top ``size`` (score, row) pairs with a score in [``least``, ``most``]. Ties go to the lower row index."""

    size: int
    least: float = -math.inf
    most: float = math.inf
    best: list[tuple[int, int]] = field(default_factory=list)

    @property
    def floor(self) -> float:
        """The minimum score a row currently needs to enter the window."""
        return self.best[-1][0] if len(self.best) == self.size else self.least

    def may_take_from(self, lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
        """Return a mask of the cells that may contain a qualifying row, given their score bounds."""
        return (
            (upper >= float(self.floor))
            & (lower <= float(self.most))
            & (self.floor <= self.most)
        )

    def offer(self, scores: np.ndarray, rows: np.ndarray) -> None:
        eligible = np.flatnonzero((scores >= self.floor) & (scores <= self.most))
        if not len(eligible):
            return
        if len(eligible) > self.size:
            eligible = eligible[
                scores[eligible]
                >= np.partition(scores[eligible], -self.size)[-self.size]
            ]
            eligible = eligible[
                np.lexsort((rows[eligible], -scores[eligible]))[: self.size]
            ]
        candidates = zip(map(int, scores[eligible]), rows[eligible].tolist())
        self.best = sorted(
            [*self.best, *candidates], key=lambda entry: (-entry[0], entry[1])
        )[: self.size]


class MultiIndex:
    """An index of one or more integer ``vectors``, grouped by cell. Radii are computed from the indexed vectors."""

    def __init__(self, vectors: np.ndarray, codebooks: Codebooks) -> None:
        self._split = codebooks.front.shape[1]
        self._front, self._back = (
            _Subspace(*half) for half in codebooks.halves(vectors)
        )
        num_front = self._front.codes.max() + 1
        num_back = self._back.codes.max() + 1
        cells = self._front.codes * num_back + self._back.codes
        self._sizes = np.bincount(cells, minlength=num_front * num_back).reshape(
            num_front, num_back
        )
        self._starts = lengths_to_offsets(self._sizes.ravel())[:-1].reshape(
            self._sizes.shape
        )
        self._rows = np.argsort(cells, kind="stable")
        self._largest = np.abs(vectors.astype(float)).max(initial=0)
        self._vectors = vectors[self._rows].astype(
            np.int16 if self._largest < 2**15 else np.int64
        )

    def fill(
        self,
        windows: Sequence[ScoreWindow],
        query: np.ndarray,
        row_filter: Callable[[np.ndarray], np.ndarray],
    ) -> int:
        """Fill ``windows`` from the rows that pass ``row_filter``, and return the number of rows scored."""
        front_query, back_query = np.split(query.astype(float), [self._split])
        (front_lower, front_upper), (back_lower, back_upper) = self._front.bounds(
            front_query
        ), self._back.bounds(back_query)
        query = query.astype(
            _select_exact_dtype(self._largest * np.abs(query.astype(float)).sum())
        )
        cells = multi_sequence(front_upper, back_upper)
        num_scored = 0
        for step in count():
            front, back = (
                np.array(list(islice(cells, _INITIAL_CELL_COUNT << step)), np.int64)
                .reshape(-1, 2)
                .T
            )
            lower, upper = (
                front_lower[front] + back_lower[back],
                front_upper[front] + back_upper[back],
            )
            windows = [
                window
                for window in windows
                if len(upper) and window.floor <= min(upper[0].item(), window.most)
            ]
            if not windows:
                break
            cell_mask = np.any(
                [window.may_take_from(lower, upper) for window in windows], axis=0
            )
            indices = ranges(
                self._starts[front, back][cell_mask],
                self._sizes[front, back][cell_mask],
            )
            indices = indices[row_filter(self._rows[indices])]
            scores = self._vectors.take(indices, axis=0).astype(query.dtype) @ query
            rows = self._rows[indices]
            num_scored += len(rows)
            for window in windows:
                window.offer(scores, rows)
        return num_scored


def multi_sequence(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield all index pairs by descending sum of their values. The heap holds only the frontier of unvisited pairs."""
    first_order = np.argsort(-first).tolist()
    second_order = np.argsort(-second).tolist()
    first_sorted = first[first_order].tolist()
    second_sorted = second[second_order].tolist()
    frontier = [(-first_sorted[0] - second_sorted[0], 0, 0)]
    while frontier:
        _, i, j = heapq.heappop(frontier)
        yield first_order[i], second_order[j]
        if j + 1 < len(second_sorted):
            heapq.heappush(
                frontier, (-first_sorted[i] - second_sorted[j + 1], i, j + 1)
            )
        if j == 0 and i + 1 < len(first_sorted):
            heapq.heappush(
                frontier, (-first_sorted[i + 1] - second_sorted[0], i + 1, 0)
            )


def assign_to_centroids(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centroid and the distance to it."""
    codes = _nearest_centroid(points, centroids)
    return codes, np.linalg.norm(points - centroids[codes], axis=1)


def widened(radii: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Pad ``radii`` so that score bounds remain valid under floating-point rounding."""
    return radii + _BOUND_TOLERANCE * (radii + np.linalg.norm(centroids, axis=1))


class _Subspace:
    """Centroid assignments and cluster radii for one half of the vectors. Unused centroids are dropped."""

    def __init__(self, points: np.ndarray, centroids: np.ndarray) -> None:
        codes, distances = assign_to_centroids(points, centroids)
        used_codes, self.codes = np.unique(codes, return_inverse=True)
        self._centroids = centroids[used_codes]
        radii = np.zeros(len(used_codes))
        np.maximum.at(radii, self.codes, distances)
        self._radii = widened(radii, self._centroids)

    def bounds(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the partial scores of each centroid's points."""
        centroid_scores = self._centroids @ query
        margins = np.linalg.norm(query) * self._radii
        return centroid_scores - margins, centroid_scores + margins


def _select_exact_dtype(max_score: float) -> type:
    """Return the fastest dtype that represents every integer up to ``max_score`` exactly."""
    return (
        np.float32 if max_score < 2**23 else np.float64 if max_score < 2**52 else object
    )


def _k_means(points: np.ndarray, max_centroids: int) -> np.ndarray:
    """Run Lloyd's algorithm on deduplicated points, so that duplicates use only one centroid."""
    if not points.size:
        return np.zeros((1, points.shape[1]))
    points = np.unique(points, axis=0)
    centroids = np.random.default_rng(0).permutation(points)[:max_centroids]
    for _ in range(_KMEANS_ITERATIONS):
        codes = _nearest_centroid(points, centroids)
        centroids = np.array(
            [points[codes == code].mean(axis=0) for code in np.unique(codes)]
        )
    return centroids


def _nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(
        points @ centroids.T - np.square(centroids).sum(axis=1) / 2, axis=1
    )
