"""Minimizer-based selection of the suffixes to sort.

A window is a substring of the minimum repeat length. Its anchor (minimizer) is the position, among its
first few dozen, where the following bytes have the lowest hash. This depends only on the window's
content, so identical windows have anchors at the same offset, and adjacent windows usually share one.
Sorting only the suffixes at anchors therefore finds every repeated window with 1/30 of a full suffix array.
"""

from dataclasses import dataclass

import numpy as np

from routeloom.llm.support.words import GOLDEN, mix64

MIN_WINDOW = 16

_LOW_32_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class Pieces:
    """Text spans, each covering the consecutive windows that share an anchor."""

    texts: np.ndarray
    starts: np.ndarray
    anchors: np.ndarray
    ends: np.ndarray
    # Hash of the bytes after the anchor that are common to all windows with this anchor.
    keys: np.ndarray


def count_anchor_candidates(window_size: int) -> int:
    """Return how many leading positions can be the anchor: the largest power of two up to 2/3 of the window size."""
    return 1 << (2 * window_size // 3).bit_length() - 1


def split_into_pieces(data: np.ndarray, bounds: np.ndarray, window_size: int) -> Pieces:
    """Split the texts delimited by `bounds`, each at least a window long, into pieces. Positions index into `data`."""
    num_candidates = count_anchor_candidates(window_size)
    ngrams = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    min_hashes = (ngrams * GOLDEN) & ~_LOW_32_MASK | np.arange(
        len(ngrams), dtype=np.uint64
    )
    for level in range(num_candidates.bit_length() - 1):
        min_hashes = np.minimum(min_hashes[: -(1 << level)], min_hashes[1 << level :])
    window_anchors = min_hashes[: len(data) - window_size + 1].astype(np.int32)
    for end in bounds[1:-1]:
        window_anchors[end - window_size + 1 : end] = -1

    starts = np.flatnonzero(np.append(True, window_anchors[1:] != window_anchors[:-1]))
    ends = np.append(starts[1:], len(window_anchors)) - 1 + window_size
    within_text = window_anchors[starts] >= 0
    starts = starts[within_text]
    ends = ends[within_text]
    anchors = window_anchors[starts].astype(np.int64)
    keys = np.zeros(len(anchors), np.uint64)
    last_offset = window_size - num_candidates + 1 - 8
    for offset in (*range(0, last_offset, 8), last_offset):
        keys = mix64(keys + ngrams[anchors + offset])
    return Pieces(
        np.searchsorted(bounds, starts, side="right") - 1,
        starts,
        anchors,
        ends,
        keys.view(np.int64),
    )
