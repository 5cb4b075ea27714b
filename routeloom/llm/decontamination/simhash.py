"""Sliding-window SimHash fingerprints and exact Hamming radius search."""

import numpy as np

from routeloom.llm.support.batches import lengths_to_offsets, concat_ranges

# Each per-bit count in a window must fit in one byte.
MAX_FEATURES = 255

_BLOCKS = 4
_BLOCK_VALUES = np.arange(1 << 16, dtype=np.uint16)


class SlidingSimHash:
    """Prefix sums over each of the 64 feature bits, so any window's fingerprint takes one subtraction."""

    def __init__(self, features: np.ndarray):
        # Pack eight one-byte counters per uint64. Carries between them cancel when prefix sums are subtracted.
        feature_bits = (
            np.unpackbits(features.view(np.uint8)).view(np.uint64).reshape(-1, 8)
        )
        self._totals = np.zeros((len(features) + 1, 8), np.uint64)
        np.cumsum(feature_bits, axis=0, out=self._totals[1:])

    def fingerprints(self, window_size: int) -> np.ndarray:
        """Return the SimHash (bitwise majority) of every window of `window_size` features."""
        counts = (self._totals[window_size:] - self._totals[:-window_size]).view(
            np.uint8
        )
        return np.packbits(counts > window_size // 2).view(np.uint64)


class HammingIndex:
    """Multi-index hashing (Norouzi et al., 2012).

    Fingerprints within `radius` bits differ by at most `radius // 4` bits in at least one of their four blocks.
    Each is indexed under all block values within that distance of its own, so there are no false negatives.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        flip_masks = _BLOCK_VALUES[np.bitwise_count(_BLOCK_VALUES) <= radius // _BLOCKS]
        for block in _split_blocks(fingerprints):
            bucket_keys = (block[:, None] ^ flip_masks).ravel()
            counts = np.bincount(bucket_keys, minlength=len(_BLOCK_VALUES))
            entries = (
                np.argsort(bucket_keys, kind="stable") // len(flip_masks)
            ).astype(np.int32)
            self._tables.append(
                (counts > 0, lengths_to_offsets(counts).astype(np.int32), entries)
            )

    def search(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query positions and index positions of all pairs within the radius. May contain duplicates."""
        pairs = []
        for block, (is_occupied, offsets, entries) in zip(
            _split_blocks(fingerprints), self._tables
        ):
            query_idx = np.flatnonzero(is_occupied.take(block))
            bucket_keys = block[query_idx].astype(np.intp)
            starts = offsets.take(bucket_keys)
            counts = offsets[1:].take(bucket_keys) - starts
            query_idx = np.repeat(query_idx, counts)
            entry_idx = entries.take(concat_ranges(starts, counts))
            within_radius = (
                np.bitwise_count(
                    fingerprints.take(query_idx) ^ self._fingerprints.take(entry_idx)
                )
                <= self._radius
            )
            pairs.append((query_idx[within_radius], entry_idx[within_radius]))
        query_idx, entry_idx = zip(*pairs)
        return np.concatenate(query_idx), np.concatenate(entry_idx)


def _split_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T
