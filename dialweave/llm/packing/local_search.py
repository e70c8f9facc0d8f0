"""Bin packing by local search, initialized with best-fit decreasing.

A swap shifts load from a bin to one that is at least as full, either by moving items or by exchanging one or two items
for one or two with a smaller total length. Each swap increases the sum of squared loads, so the search terminates, and
concentrates free space in the emptiest bins until they can be removed (Fleszar and Hindi, 2002).
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Sequence
from itertools import combinations

# The lower bound considers items large enough that at most this many fit in a bin.
_MAX_LARGE_ITEMS = 8


def pack(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into bins, and return each bin as a list of indices into ``lengths``."""
    return improve_packing(best_fit_decreasing(lengths, capacity), lengths, capacity)


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Assign each item, longest first, to the bin where it leaves the least free space."""
    bins: list[list[int]] = []
    bins_by_free_space: list[tuple[int, int]] = []
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        position = bisect_left(bins_by_free_space, (lengths[item], 0))
        if position == len(bins_by_free_space):
            bins_by_free_space.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_index = bins_by_free_space.pop(position)
        bins[bin_index].append(item)
        insort(bins_by_free_space, (free_space - lengths[item], bin_index))
    return bins


def lower_bound(lengths: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the number of bins.

    The bins must hold the total length, and each fits at most k items longer than ``capacity / (k + 1)``.
    """
    large_counts = {
        k: sum(length * (k + 1) > capacity for length in lengths)
        for k in range(1, _MAX_LARGE_ITEMS + 1)
    }
    return max(
        -(-sum(lengths) // capacity),
        *(-(-count // k) for k, count in large_counts.items()),
    )


def improve_packing(
    initial_bins: Iterable[Iterable[int]], lengths: Sequence[int], capacity: int
) -> list[list[int]]:
    """Swap items between underfull bins, emptiest first, until no swap remains or the lower bound is reached."""
    bins = [_Bin(items, lengths, capacity) for items in initial_bins]
    min_bins = lower_bound(lengths, capacity)
    changed = True
    while changed and len(bins) > min_bins:
        underfull = sorted(
            (bin_ for bin_ in bins if bin_.room), key=lambda bin_: -bin_.room
        )
        changed = False
        for position, source in enumerate(underfull):
            for target in underfull[:position:-1]:
                while source.offers & target.accepts and target.room <= source.room:
                    _apply_best_swap(source, target)
                    changed = True
        bins = [bin_ for bin_ in bins if bin_.items]
    return [bin_.items for bin_ in bins]


class _Bin:
    """A bin that tracks its feasible swaps as bitsets, so a single AND checks whether two bins can swap.

    ``lots`` maps each total length to a subset of up to two items. ``offers`` is the bitset of those totals, and
    ``accepts`` is the bitset of totals that the bin can fit in exchange for a smaller subset of its own.
    """

    def __init__(
        self, items: Iterable[int], lengths: Sequence[int], capacity: int
    ) -> None:
        self._lengths = lengths
        self._capacity = capacity
        self.items: list[int] = []
        self.trade((), tuple(items))

    def trade(self, outgoing: tuple[int, ...], incoming: tuple[int, ...]) -> None:
        self.items = [item for item in self.items if item not in outgoing] + list(
            incoming
        )
        self.room = self._capacity - sum(self._lengths[item] for item in self.items)
        self.lots = self._lots() if self.room else {}
        self.offers = self.accepts = 0
        for total in self.lots:
            self.offers |= 1 << total
            self.accepts |= ((1 << self.room) - 1) << (total + 1)

    def _lots(self) -> dict[int, tuple[int, ...]]:
        by_length: dict[int, list[int]] = {}
        for item in self.items:
            by_length.setdefault(self._lengths[item], []).append(item)
        unequal_pairs = {
            a + b: (by_length[a][0], by_length[b][0])
            for a, b in combinations(by_length, 2)
        }
        equal_pairs = {
            2 * length: tuple(items[:2])
            for length, items in by_length.items()
            if len(items) > 1
        }
        return (
            unequal_pairs
            | equal_pairs
            | {length: (items[0],) for length, items in by_length.items()}
            | {0: ()}
        )


def _apply_best_swap(source: _Bin, target: _Bin) -> None:
    """Apply the swap that shifts the most load from ``source`` to ``target``."""
    target_totals = sorted(target.lots)
    swaps = (
        (sent, target_totals[bisect_left(target_totals, sent - target.room)])
        for sent in source.lots
        if target.accepts >> sent & 1
    )
    sent, received = max(swaps, key=lambda swap: swap[0] - swap[1])
    outgoing = source.lots[sent]
    incoming = target.lots[received]
    source.trade(outgoing, incoming)
    target.trade(incoming, outgoing)
