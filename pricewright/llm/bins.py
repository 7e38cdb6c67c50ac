"""Bin packing within a single task: best-fit decreasing, then a local search that swaps items between underfull bins.

Items of equal size are interchangeable, so a bin is represented as a list of sizes.
"""

from __future__ import annotations

import heapq
import itertools
from collections import Counter, OrderedDict, defaultdict
from collections.abc import Iterable, Iterator

type Bin = list[int]


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Place each item, largest first, in the bin where it leaves the least free space."""
    bins: list[Bin] = []
    bins_by_free_space = _BinsBySize()
    for size in sorted(sizes, reverse=True):
        if free_space := bins_by_free_space.at_least(size):
            bin_id = bins_by_free_space.last_filed(free_space)
        else:
            bin_id, free_space = len(bins), capacity
            bins.append([])
        bins[bin_id].append(size)
        bins_by_free_space.file(
            bin_id, [free_space - size] if free_space > size else []
        )
    return bins


def improve_packing(bins: list[Bin], capacity: int) -> list[Bin]:
    """Fill underfull bins by exchanging up to two of their items for one or two from an emptier bin, until convergence.

    Each exchange increases the sum of squared bin loads, so the search terminates. Free space accumulates
    in the emptiest bins, and bins that become empty are dropped from the result.
    """
    bins = [list(items) for items in bins]
    while _run_exchange_pass(
        [items for items in bins if 0 < sum(items) < capacity], capacity
    ):
        pass
    return [items for items in bins if items]


def _run_exchange_pass(bins: list[Bin], capacity: int) -> bool:
    """Fill each bin, fullest first, by exchanging items with unvisited bins. Return True if any bin changed."""
    heap = sorted((-sum(items), bin_id) for bin_id, items in enumerate(bins))
    donors_by_size = _BinsBySize()
    for _, bin_id in heap:
        donors_by_size.file(bin_id, map(sum, _iter_singles_and_pairs(bins[bin_id])))
    has_changed = False
    while heap:
        priority, bin_id = heapq.heappop(heap)
        receiver = bins[bin_id]
        if priority != -sum(receiver):
            heapq.heappush(heap, (-sum(receiver), bin_id))
            continue
        donors_by_size.file(bin_id, [])
        while exchange := _find_best_exchange(
            receiver, capacity - sum(receiver), donors_by_size
        ):
            incoming_size, outgoing_items = exchange
            donor_id = donors_by_size.last_filed(incoming_size)
            _move_items(
                next(
                    subset
                    for subset in _iter_singles_and_pairs(bins[donor_id])
                    if sum(subset) == incoming_size
                ),
                bins[donor_id],
                receiver,
            )
            _move_items(outgoing_items, receiver, bins[donor_id])
            donors_by_size.file(
                donor_id, map(sum, _iter_singles_and_pairs(bins[donor_id]))
            )
            has_changed = True
    return has_changed


def _iter_singles_and_pairs(items: Bin) -> Iterator[tuple[int, ...]]:
    """Yield each distinct item in a bin, then each distinct pair of items."""
    counts = Counter(items)
    yield from zip(counts)
    yield from (
        (a, b)
        for a, b in itertools.combinations_with_replacement(counts, 2)
        if a != b or counts[a] > 1
    )


def _find_best_exchange(
    items: Bin, free_space: int, donors_by_size: _BinsBySize
) -> tuple[int, tuple[int, ...]] | None:
    """Return the (incoming size, outgoing items) that add the most load, or None if no exchange adds any.

    Ties favor more outgoing items, since small items are easier to place elsewhere.
    """
    best_exchange, best_gain = None, 0
    for outgoing_items in reversed([(), *_iter_singles_and_pairs(items)]):
        if best_gain == free_space:
            break
        incoming_size = donors_by_size.at_most(sum(outgoing_items) + free_space)
        if incoming_size - sum(outgoing_items) > best_gain:
            best_exchange = (incoming_size, outgoing_items)
            best_gain = incoming_size - sum(outgoing_items)
    return best_exchange


def _move_items(sizes: Iterable[int], source: Bin, target: Bin) -> None:
    for size in sizes:
        source.remove(size)
        target.append(size)


class _BinsBySize:
    """An index from positive sizes to bin ids. Nearest-size lookups use a bitset and return 0 if nothing matches."""

    def __init__(self) -> None:
        self._numbers: defaultdict[int, OrderedDict[int, None]] = defaultdict(
            OrderedDict
        )
        self._sizes: dict[int, set[int]] = {}
        self._in_use = 0

    def at_most(self, size: int) -> int:
        lower_bits = self._in_use & ((2 << size) - 1)
        return max(0, lower_bits.bit_length() - 1)

    def at_least(self, size: int) -> int:
        upper_bits = self._in_use >> size
        return size + (upper_bits & -upper_bits).bit_length() - 1 if upper_bits else 0

    def last_filed(self, size: int) -> int:
        return next(reversed(self._numbers[size]))

    def file(self, bin_id: int, sizes: Iterable[int]) -> None:
        """Index a bin under the given sizes, replacing its previous entries."""
        old_sizes = self._sizes.get(bin_id, set())
        new_sizes = set(sizes)
        for size in old_sizes - new_sizes:
            del self._numbers[size][bin_id]
            if not self._numbers[size]:
                self._in_use ^= 1 << size
        for size in new_sizes - old_sizes:
            self._numbers[size][bin_id] = None
            self._in_use |= 1 << size
        self._sizes[bin_id] = new_sizes
