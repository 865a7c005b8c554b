"""Best-fit-decreasing bin packing, with a segment tree to find the best bin (Ding et al., 2024)."""

from collections import defaultdict
from collections.abc import Sequence


class BinCapacityTree:
    """Segment tree that indexes bins by remaining capacity.

    Leaf ``r`` stores ``r`` if some bin has exactly that remaining capacity, and each internal node stores
    the maximum of its children. Tree size depends on the bin capacity, not the number of bins.
    """

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._first_leaf)
        self._bins: dict[int, list[int]] = defaultdict(list)

    def put(self, bin_id: int, remaining: int) -> None:
        if remaining:
            self._bins[remaining].append(bin_id)
            self._set(remaining, remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``length`` and return its ID and remaining capacity, or None if none fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._most_room[2 * node] < length)
        remaining = node - self._first_leaf
        bin_id = self._bins[remaining].pop()
        if not self._bins[remaining]:
            self._set(remaining, 0)
        return bin_id, remaining

    def _set(self, leaf: int, value: int) -> None:
        node = self._first_leaf + leaf
        while node and self._most_room[node] != value:
            self._most_room[node] = value
            value = max(value, self._most_room[node ^ 1])
            node //= 2


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Return the item indices packed into each bin. Lengths must be from 1 to ``capacity``; ties keep input order."""
    bins: list[list[int]] = []
    open_bins = BinCapacityTree(capacity)
    for item_index in sorted(
        range(len(lengths)), key=lengths.__getitem__, reverse=True
    ):
        bin_id, remaining = open_bins.take_tightest(lengths[item_index]) or (
            len(bins),
            capacity,
        )
        if bin_id == len(bins):
            bins.append([])
        bins[bin_id].append(item_index)
        open_bins.put(bin_id, remaining - lengths[item_index])
    return bins
