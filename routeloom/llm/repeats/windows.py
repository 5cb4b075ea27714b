"""Detect windows that duplicate an earlier window within a bounded set of pieces."""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from routeloom.llm.repeats.suffix_sort import sort_suffixes
from routeloom.llm.support.batches import to_binary_array


def find_repeated_windows(
    data: np.ndarray,
    piece_offsets: np.ndarray,
    lead_lengths: np.ndarray,
    keys: np.ndarray,
    window: int,
) -> np.ndarray:
    """Return a (piece, offset) mask of the windows that also occur in an earlier piece.

    Each window starts `offset` bytes before its piece's anchor. Pieces are delimited by `piece_offsets`,
    with anchors `lead_lengths` bytes from their start, and must be sorted by key, then by corpus position.
    Two windows are equal if the suffixes at their anchors share a long enough prefix in both the
    forward and the reversed text.
    """
    anchors = piece_offsets[:-1] + lead_lengths
    tail_lengths = np.diff(piece_offsets) - lead_lengths
    forward = _SuffixArray(data, anchors, tail_lengths, keys)
    backward = _SuffixArray(data[::-1], len(data) - anchors, lead_lengths, keys)
    repeated = np.zeros((lead_lengths.max() + 1, len(lead_lengths)), bool)
    for offset, mask in enumerate(repeated):
        pieces = np.flatnonzero(
            (offset <= lead_lengths) & (window - offset <= tail_lengths)
        )
        content_ids = backward.intervals(pieces, offset) * (
            len(lead_lengths) + 1
        ) + forward.intervals(pieces, window - offset)
        mask[pieces] = ~_factorize(pa.array(content_ids))[1]
    return repeated.T


class _SuffixArray:
    """Suffixes of `data` at `starts`, truncated to `lengths`, then deduplicated and sorted within each key."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        keys: np.ndarray,
    ):
        width = max(int(lengths.max()), 1)
        suffixes = sliding_window_view(np.pad(data, (0, width)), width)[starts]
        suffixes *= np.arange(width) < lengths[:, None]
        records = np.hstack(
            [np.stack([keys, lengths], axis=1).view(np.uint8), suffixes]
        )
        codes, is_first = _factorize(
            to_binary_array(records, np.arange(len(records) + 1) * records.shape[1])
        )
        order, self._common = sort_suffixes(
            suffixes[is_first], lengths[is_first], keys[is_first]
        )
        self._ranks = np.argsort(order)[codes]

    def intervals(self, pieces: np.ndarray, depth: int) -> np.ndarray:
        """Return each piece's LCP interval id, shared by pieces whose suffixes match in the first `depth` bytes."""
        return np.cumsum(self._common < depth)[self._ranks[pieces]]


def _factorize(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return integer codes assigned in order of first occurrence, and a mask of those first occurrences."""
    codes = values.dictionary_encode().indices.to_numpy()
    return codes, np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
