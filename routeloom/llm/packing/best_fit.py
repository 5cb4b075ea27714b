"""Best-fit-decreasing bin packing, with a segment tree over the bins' free capacities (Ding et al., 2024)."""

from collections.abc import Sequence


class _CapacityTree:
    """Segment tree with a leaf per free capacity. Each node stores the largest in its range that has a bin, or 0."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._bins: dict[int, list[int]] = {}

    def put(self, free_capacity: int, bin_index: int) -> None:
        self._bins.setdefault(free_capacity, []).append(bin_index)
        self._set(free_capacity, free_capacity)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove the fullest bin that fits `size` and return its free capacity and index, or None if none fits."""
        if self._largest[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < size)
        free_capacity = node - self._leaves
        bin_index = self._bins[free_capacity].pop()
        if not self._bins[free_capacity]:
            self._set(free_capacity, 0)
        return free_capacity, bin_index

    def _set(self, free_capacity: int, value: int) -> None:
        node = self._leaves + free_capacity
        while node and self._largest[node] != value:
            self._largest[node] = value
            value = max(value, self._largest[node ^ 1])
            node //= 2


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Return the item indices in each bin. Sizes must be from 1 to `capacity`; ties are placed in input order."""
    bins, tree = [], _CapacityTree(capacity)
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        free_capacity, bin_index = tree.take(sizes[item]) or (capacity, len(bins))
        if bin_index == len(bins):
            bins.append([])
        bins[bin_index].append(item)
        if free_capacity > sizes[item]:
            tree.put(free_capacity - sizes[item], bin_index)
    return bins
