"""BK-trees (Burkhard and Keller, 1973) over 64-bit fingerprints, with construction and search vectorized per level."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from dialweave.llm.common.arrays import find, ranges

# Edges are encoded as parent * _NUM_DISTANCES + distance, where distance ranges from 0 to 64.
_NUM_DISTANCES = 65
# Maximum number of (query, node) pairs expanded in one step.
_MAX_FRONTIER_SIZE = 1 << 15


def hamming(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


class BKForest(NamedTuple):
    """One BK-tree per key. Child nodes are indexed by their Hamming distance to the parent.

    Nodes are stored in breadth-first order: roots sorted by key, then the rest by parent and distance. ``edges`` is
    therefore sorted, and a node's children within a distance range are contiguous. Roots have an edge value of -1.
    """

    keys: np.ndarray
    fingerprints: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, fingerprints: np.ndarray) -> BKForest:
        """Build one tree per distinct key. Requires at least one fingerprint."""
        pending, slots = np.arange(len(keys)), keys
        nodes, edges, num_inserted = [], [], 0
        while len(pending):
            # Insert the first pending fingerprint for each slot; the rest descend into its subtree.
            unique_slots, first_idx, slot_idx = np.unique(
                slots, return_index=True, return_inverse=True
            )
            edges.append(unique_slots if nodes else np.full(len(unique_slots), -1))
            nodes.append(pending[first_idx])
            distance = hamming(fingerprints[pending], fingerprints[nodes[-1][slot_idx]])
            slots = np.delete(
                (num_inserted + slot_idx) * _NUM_DISTANCES + distance, first_idx
            )
            pending = np.delete(pending, first_idx)
            num_inserted += len(first_idx)
        order = np.concatenate(nodes)
        return cls(keys[order], fingerprints[order], np.concatenate(edges))

    def search(
        self, keys: np.ndarray, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, node) indices for all nodes within ``radius`` of a query that share its key.

        By the triangle inequality, only edges within ``radius`` of the query-to-parent distance can lead to a match.
        """
        roots = find(self.keys[self.edges < 0], keys)
        stack = [(np.flatnonzero(roots >= 0), roots[roots >= 0])]
        while stack:
            query_idx, node_idx = stack.pop()
            if len(query_idx) > _MAX_FRONTIER_SIZE:
                stack.append(
                    (query_idx[_MAX_FRONTIER_SIZE:], node_idx[_MAX_FRONTIER_SIZE:])
                )
                query_idx = query_idx[:_MAX_FRONTIER_SIZE]
                node_idx = node_idx[:_MAX_FRONTIER_SIZE]
            distance = hamming(queries[query_idx], self.fingerprints[node_idx])
            yield query_idx[distance <= radius], node_idx[distance <= radius]
            start = np.searchsorted(
                self.edges, node_idx * _NUM_DISTANCES + np.maximum(distance - radius, 0)
            )
            end = np.searchsorted(
                self.edges,
                node_idx * _NUM_DISTANCES
                + np.minimum(distance + radius + 1, _NUM_DISTANCES),
            )
            if (end > start).any():
                stack.append(
                    (np.repeat(query_idx, end - start), ranges(start, end - start))
                )
