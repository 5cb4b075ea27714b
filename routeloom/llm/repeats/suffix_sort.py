"""Suffix merge sort that compares suffixes by binary search over polynomial prefix hashes.

All merges at a level are vectorized together. The final order is verified against the raw bytes,
so a hash collision triggers a retry with another base and never produces a wrong result.
"""

from collections.abc import Sequence

import numpy as np

_MODULUS = (1 << 40) - 87
BASES = (0x5DEECE66D, 0x9E3779B97F, 0x6A09E667F3, 0xBB67AE8584)


def sort_suffixes(
    suffixes: np.ndarray,
    lengths: np.ndarray,
    groups: np.ndarray,
    bases: Sequence[int] = BASES,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the rows of a byte matrix, truncated to `lengths`, within each run of equal `groups` values.

    Returns the sort order and the longest common prefix (LCP) length of each sorted row with the
    previous one, or -1 for the first row of a group.
    """
    is_group_start = np.append(True, groups[1:] != groups[:-1])
    non_first = np.flatnonzero(~is_group_start)
    for base in bases:
        hashed = _HashedSuffixes(suffixes, lengths, base)
        order = _merge_sort_suffixes(hashed, is_group_start)
        previous = order[non_first - 1]
        current = order[non_first]
        lcp = np.full(len(order), -1)
        lcp[non_first] = hashed.common_extension(previous, current)
        if hashed.verifies(previous, current, lcp[non_first]):
            return order, lcp
    raise ArithmeticError("The prefix hashes collided under every base")


class _HashedSuffixes:
    def __init__(self, suffixes: np.ndarray, lengths: np.ndarray, base: int):
        self._suffixes = suffixes
        self._lengths = lengths
        self._width = suffixes.shape[1]
        powers = np.array(
            [pow(base, exponent, _MODULUS) for exponent in range(self._width)],
            np.uint64,
        )
        # The sums are not reduced modulo _MODULUS; skipping this does not make collisions more likely.
        terms = suffixes * powers
        self._prefix_hashes = np.cumsum(terms, axis=1, out=terms).ravel()

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair of rows, based on their prefix hashes."""
        limit = np.minimum(self._lengths[left], self._lengths[right])
        left = left * self._width - 1
        right = right * self._width - 1
        lcp = np.zeros_like(limit)
        for bit in reversed(range(self._width.bit_length())):
            probe = np.minimum(lcp + (1 << bit), limit)
            lcp = np.where(
                self._prefix_hashes[left + probe] == self._prefix_hashes[right + probe],
                probe,
                lcp,
            )
        return lcp

    def compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a negative, zero or positive value where `left` is less than, equal to or greater than `right`."""
        lcp = self.common_extension(left, right)
        return self._byte_at(left, lcp) - self._byte_at(right, lcp)

    def verifies(
        self, previous: np.ndarray, current: np.ndarray, lcp: np.ndarray
    ) -> bool:
        """Check the row order and the hash-based LCP lengths against the raw bytes."""
        mismatches = (self._suffixes[previous] != self._suffixes[current]) & (
            np.arange(self._width) < lcp[:, None]
        )
        return not mismatches.any() and bool(
            (self._byte_at(previous, lcp) <= self._byte_at(current, lcp)).all()
        )

    def _byte_at(self, rows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        values = self._suffixes[rows, np.minimum(offsets, self._width - 1)].astype(
            np.int16
        )
        return np.where(offsets < self._lengths[rows], values, -1)


def _merge_sort_suffixes(
    suffixes: _HashedSuffixes, is_group_start: np.ndarray
) -> np.ndarray:
    """Merge sort bottom-up, binary searching the left run for the insertion point of each row in the right run."""
    positions = np.arange(len(is_group_start))
    offsets = positions - np.maximum.accumulate(np.where(is_group_start, positions, 0))
    order = positions.copy()
    for level in range(int(offsets.max()).bit_length()):
        run_length = 1 << level
        right_positions = np.flatnonzero(offsets & run_length)
        right_rows = order[right_positions]
        left_starts = right_positions - offsets[right_positions] % (2 * run_length)
        insert_offsets = np.zeros_like(right_positions)
        for step in (*(1 << bit for bit in reversed(range(level))), 1):
            insert_offsets += step * (
                suffixes.compare(
                    order[left_starts + insert_offsets + step - 1], right_rows
                )
                <= 0
            )
        targets = right_positions - run_length + insert_offsets
        is_free = np.ones(len(order), bool)
        is_free[targets] = False
        order[is_free] = order[offsets & run_length == 0]
        order[targets] = right_rows
    return order
