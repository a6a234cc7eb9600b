"""Per-task bin packing for a bounded set of lengths: best-fit decreasing, then swap-based local search.

A bin is a list of lengths. Items of equal length are interchangeable, so the search does not track item identity.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations_with_replacement

Bin = list[int]
Bundle = tuple[int, ...]

# (outgoing, incoming) item counts for a bin: a plain move, then 1-for-1, 2-for-1 and 1-for-2 swaps.
SWAP_SIZES = ((0, 1), (1, 1), (2, 1), (1, 2))


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Assign each length, longest first, to the fullest bin with enough free space."""
    bins, open_bins = [], []
    for length in sorted(lengths, reverse=True):
        pos = bisect_left(open_bins, (length, 0))
        free_space, bin_id = (
            open_bins.pop(pos) if pos < len(open_bins) else (capacity, len(bins))
        )
        if bin_id == len(bins):
            bins.append([])
        bins[bin_id].append(length)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return bins


def improve_by_swaps(bins: list[Bin], capacity: int) -> list[Bin]:
    """Swap items between partially filled bins until no improving swap remains, then drop empty bins.

    Every swap moves load from an emptier bin to a fuller one. This increases the sum of squared loads, which
    guarantees termination and consolidates the free space into fewer bins.
    """
    bins = [list(items) for items in bins]
    while _run_swap_pass(
        sorted(
            (items for items in bins if 0 < sum(items) < capacity),
            key=sum,
            reverse=True,
        ),
        capacity,
    ):
        pass
    return [items for items in bins if items]


class _SwapIndex:
    """Index from total length to the bins that can supply it with one or two items."""

    def __init__(self) -> None:
        self._holders = {1: defaultdict(dict), 2: defaultdict(dict)}
        # Bitsets: bit n is set while some bin has a bundle of total length n.
        self._totals = {1: 0, 2: 0}

    def add(self, bin_id: int, items: Bin) -> None:
        for count, bins_by_total in self._holders.items():
            for total, bundle in _bundles_by_total(items, count).items():
                bins_by_total[total][bin_id] = bundle
                self._totals[count] |= 1 << total

    def withdraw(self, bin_id: int, items: Bin) -> None:
        for count, bins_by_total in self._holders.items():
            for total in _bundles_by_total(items, count):
                del bins_by_total[total][bin_id]
                if not bins_by_total[total]:
                    self._totals[count] ^= 1 << total

    def best_exchange(
        self, items: Bin, free_space: int
    ) -> tuple[Bundle, int, Bundle] | None:
        """Return the (outgoing, donor bin, incoming) swap that fills the most of `free_space`, or None."""
        best_swap, best_gain = None, 0
        for n_outgoing, n_incoming in SWAP_SIZES:
            for outgoing_total, outgoing in _bundles_by_total(
                items, n_outgoing
            ).items():
                incoming_total = (
                    self._totals[n_incoming]
                    & ((2 << (outgoing_total + free_space)) - 1)
                ).bit_length() - 1
                if incoming_total - outgoing_total > best_gain:
                    # Prefer the most recently added bin: it is either the emptiest or the latest donor.
                    donor_id, incoming = next(
                        reversed(self._holders[n_incoming][incoming_total].items())
                    )
                    best_swap = (outgoing, donor_id, incoming)
                    best_gain = incoming_total - outgoing_total
        return best_swap


def _run_swap_pass(sorted_bins: list[Bin], capacity: int) -> bool:
    """Fill each of `sorted_bins` (fullest first) by swapping with later bins. Return whether anything changed."""
    swap_index, changed = _SwapIndex(), False
    for bin_id, items in enumerate(sorted_bins):
        swap_index.add(bin_id, items)
    for bin_id, items in enumerate(sorted_bins):
        swap_index.withdraw(bin_id, items)
        while items and (
            swap := swap_index.best_exchange(items, capacity - sum(items))
        ):
            outgoing, donor_id, incoming = swap
            if sum(items) + sum(incoming) - sum(outgoing) <= sum(sorted_bins[donor_id]):
                break
            swap_index.withdraw(donor_id, sorted_bins[donor_id])
            _move_items(outgoing, items, sorted_bins[donor_id])
            _move_items(incoming, sorted_bins[donor_id], items)
            swap_index.add(donor_id, sorted_bins[donor_id])
            changed = True
    return changed


def _bundles_by_total(items: Bin, count: int) -> dict[int, Bundle]:
    """Map each achievable total length to one combination of `count` items. `count` must be at most 2."""
    if count < 2:
        return {item: (item,) for item in items} if count else {0: ()}
    item_counts = Counter(items)
    pairs = combinations_with_replacement(item_counts, 2)
    return {a + b: (a, b) for a, b in pairs if a != b or item_counts[a] > 1}


def _move_items(bundle: Bundle, source: Bin, target: Bin) -> None:
    for item in bundle:
        source.remove(item)
        target.append(item)
