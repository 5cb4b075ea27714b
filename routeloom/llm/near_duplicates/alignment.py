"""Edit similarity between two k-mer sequences.

Edit similarity is the fraction of matching columns in the optimal alignment using insertions and deletions.
It equals Jaccard similarity when the shared k-mers appear in the same order; reordered passages lower it.
"""

from bisect import bisect_left

import numpy as np

# Band widths to try in order, measured outward from the diagonals through the alignment matrix's two corners.
_BAND_WIDTHS = 8 ** np.arange(2, 12)
_UNREACHABLE = np.iinfo(np.int64).max


def allowed_edits(total_length: np.ndarray | int, threshold: float) -> np.ndarray:
    """Return the maximum number of insertions and deletions that meets `threshold`, given a pair's combined length."""
    return np.floor(total_length * (1 - threshold) / (1 + threshold) + 1e-9).astype(
        np.int64
    )


def is_similar(left: np.ndarray, right: np.ndarray, threshold: float) -> bool:
    """Return whether the edit similarity is at least `threshold`. The result is exact."""
    total_length = len(left) + len(right)
    min_matches = (total_length - int(allowed_edits(total_length, threshold)) + 1) // 2
    # K-mers found in only one sequence cannot match. Dropping them narrows the band.
    left, right = left[_is_in(left, right)], right[_is_in(right, left)]
    prefix_len = _common_prefix_length(left, right)
    left = left[prefix_len:][::-1]
    right = right[prefix_len:][::-1]
    suffix_len = _common_prefix_length(left, right)
    return _can_align(
        left[suffix_len:], right[suffix_len:], min_matches - prefix_len - suffix_len
    )


def _can_align(left: np.ndarray, right: np.ndarray, min_matches: int) -> bool:
    """Return whether an alignment with at least `min_matches` matches exists.

    Narrow bands are tried first. The last band is wide enough to contain any such alignment.
    """
    min_len = min(len(left), len(right))
    width = len(right)
    if not 0 < min_matches <= min_len:
        return min_matches <= 0
    # Sort columns by symbol, then index, so that each row's matches within a band form a contiguous slice.
    symbols = np.unique(np.concatenate([right, left]), return_inverse=True)[1] * width
    columns = np.sort(symbols[:width] + np.arange(width))
    rows = np.arange(len(left))
    for band_width in np.unique(np.minimum(_BAND_WIDTHS, min_len - min_matches)):
        band = (
            rows - (len(left) - min_len + band_width),
            rows + (width - min_len + band_width) + 1,
        )
        starts, ends = (
            np.searchsorted(columns, symbols[width:] + bound.clip(0, width))
            for bound in band
        )
        if _can_align_in_band(columns % width, starts, ends, min_matches):
            return True
    return False


def _can_align_in_band(
    columns: np.ndarray, starts: np.ndarray, ends: np.ndarray, min_matches: int
) -> bool:
    """Check for `min_matches` matches within a band using sparse dynamic programming (Hunt and Szymanski, 1977).

    Only each row's matching cells, `columns[start:end]`, are visited. For prose that is about one cell
    per row, regardless of band width.
    """
    # min_end[i] is the first column at which an alignment of the rows seen so far has i + 1 matches.
    min_end = np.full(min_matches, _UNREACHABLE)
    max_skips = len(starts) - min_matches
    min_end_view = memoryview(min_end)
    columns_view = memoryview(columns)
    for row, (start, end) in enumerate(zip(memoryview(starts), memoryview(ends))):
        if end == start + 1:
            min_end_view[bisect_left(min_end_view, columns_view[start])] = columns_view[
                start
            ]
        elif end > start:
            np.minimum.at(
                min_end, min_end.searchsorted(columns[start:end]), columns[start:end]
            )
        if min_end_view[-1] != _UNREACHABLE:
            return True
        if row >= max_skips and min_end_view[row - max_skips] == _UNREACHABLE:
            break
    return False


def _is_in(values: np.ndarray, lookup: np.ndarray) -> np.ndarray:
    sorted_lookup = np.sort(lookup)
    return (
        sorted_lookup.take(np.searchsorted(sorted_lookup, values), mode="clip")
        == values
    )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.argmin(np.append(left[:length] == right[:length], False)))
