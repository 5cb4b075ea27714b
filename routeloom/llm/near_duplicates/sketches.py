"""Order MinHash (Marçais et al., 2019): sketches that collide when two texts share k-mers in the same order."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from routeloom.llm.support.batches import lengths_to_offsets, concat_ranges
from routeloom.llm.support.words import GOLDEN, mix64, shingles, split_words

_LOW_32_MASK = np.uint64(0xFFFFFFFF)
_MIN_BITMAP_SIZE = 512


@dataclass(frozen=True)
class OrderMinHash:
    """Order MinHash parameters and sketch computation.

    Each sketch samples `sampled` k-mers of `words` words, and two texts are compared if any of their
    `sketches` collide. The collision probability per sketch is about similarity ** `sampled`, so the
    defaults give a false negative rate of three per million pairs at the threshold, and less above it.
    """

    words: int = 5
    threshold: float = 0.8
    sampled: int = 4
    sketches: int = 24

    def kmers(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return all k-mers in order, and the per-text offsets. A text with fewer than k words yields one k-mer."""
        words = split_words(texts, keep_punctuation=True)
        # Pad each text with zeros so that its k-mers do not extend into the next text.
        padded = np.insert(words.hashes, np.repeat(words.bounds[1:], self.words), 0)
        counts = np.maximum(np.diff(words.bounds) - self.words + 1, 1)
        starts = words.bounds[:-1] + self.words * np.arange(len(texts))
        return shingles(padded, self.words)[
            concat_ranges(starts, counts)
        ], lengths_to_offsets(counts)

    def sequences(self, texts: Sequence[str]) -> list[np.ndarray]:
        kmers, offsets = self.kmers(texts)
        return np.split(kmers, offsets[1:-1])

    def sketch(self, labelled: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row per text, hashing its smallest labelled k-mers under each permutation in text order."""
        seeds = mix64(
            np.arange(1, self.sketches + 1, dtype=np.uint64) * GOLDEN
        ) | np.uint64(1)
        positions = np.arange(len(labelled), dtype=np.uint64)
        sampled_positions = np.empty(
            (self.sampled, len(offsets) - 1, self.sketches), np.int64
        )
        for sketch_idx, seed in enumerate(seeds):
            # Pack the position into the low 32 bits so that the minimum also gives the argmin.
            ranks = (labelled * seed) & ~_LOW_32_MASK | positions
            for selected in sampled_positions[:, :, sketch_idx]:
                selected[:] = np.minimum.reduceat(ranks, offsets[:-1]) & _LOW_32_MASK
                ranks[selected] |= ~_LOW_32_MASK
        result = seeds
        for selected in np.sort(sampled_positions, axis=0):
            result = mix64(result + labelled[selected])
        return result.view(np.int64)


def with_occurrence_labels(kmers: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each k-mer with its occurrence index within its text, so that repeated k-mers become distinct."""
    text_indices = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    order = np.argsort(kmers, kind="stable")
    is_repeat = np.append(
        False, (np.diff(kmers[order]) == 0) & (np.diff(text_indices[order]) == 0)
    )
    positions = np.arange(len(kmers))
    occurrences = np.empty_like(kmers)
    occurrences[order] = positions - np.maximum.accumulate(
        np.where(is_repeat, 0, positions)
    )
    return mix64(kmers + occurrences * GOLDEN)


def build_parity_bitmaps(
    labelled: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return packed per-text bitmaps, in which each labelled k-mer flips one bit, and their byte offsets.

    The Hamming distance between two bitmaps is a lower bound on the number of differing k-mers, so it
    filters out most false positives without dropping a true match. Each width is a power of two and at
    least twice the number of k-mers.
    """
    counts = np.diff(offsets)
    widths = 1 << np.ceil(np.log2(np.maximum(2 * counts, _MIN_BITMAP_SIZE))).astype(
        np.int64
    )
    bit_offsets = lengths_to_offsets(widths)
    bits = np.repeat(bit_offsets[:-1], counts) + (
        labelled.view(np.int64) & np.repeat(widths - 1, counts)
    )
    return (
        np.packbits(np.bincount(bits, minlength=bit_offsets[-1]).astype(np.uint8) & 1),
        bit_offsets // 8,
    )


def fold_bitmap(bitmap: bytes, size: int) -> np.ndarray:
    """XOR-fold a bitmap down to `size` bytes, which is equivalent to building it at that width."""
    return np.bitwise_xor.reduce(
        np.frombuffer(bitmap, np.uint64).reshape(-1, size // 8)
    )
