"""Match texts against a single bounded block of benchmark items."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from routeloom.llm.decontamination.simhash import (
    MAX_FEATURES,
    HammingIndex,
    SlidingSimHash,
)
from routeloom.llm.support.words import shingles, split_words

# Fingerprints use word bigrams because a changed word affects fewer bigrams than longer shingles.
_FEATURE_WORDS = 2
# Window sizes grow by 25% per step, so items of similar length share one pass over the text.
_WINDOW_SIZES = np.unique(
    np.round(MAX_FEATURES / 1.25 ** np.arange(26)).astype(int) | 1
)
_WINDOWS_PER_SEARCH = 1 << 14


@dataclass(frozen=True)
class WindowMatching:
    """Settings for matching text windows against benchmark items.

    A window within Hamming distance `radius` of an item is a leak if it contains at least a `threshold`
    fraction of the item's total shingle weight.

    Search cost is linear in the benchmark size. Compared with a radius of 11, a radius of 7 is 8x cheaper
    and a radius of 3 is 137x cheaper, but recall drops for items with a changed word.
    """

    words: int = 5
    threshold: float = 0.8
    radius: int = 11


@dataclass(frozen=True)
class Item:
    """A benchmark item's word hashes, distinct shingles in ascending order, and shingle weights."""

    item_id: int | None
    words: np.ndarray
    shingles: np.ndarray
    weights: np.ndarray

    def similarity(self, window_shingles: np.ndarray) -> float:
        positions = np.searchsorted(self.shingles, window_shingles)
        is_present = np.zeros(len(self.shingles), bool)
        is_present[
            positions[self.shingles.take(positions, mode="clip") == window_shingles]
        ] = True
        return round(float(self.weights[is_present].sum() / self.weights.sum()), 12)


class Matcher:
    """Finds items in texts by indexing each item's start, middle and end with the largest window size that fits."""

    def __init__(self, items: Sequence[Item], method: WindowMatching):
        self._items, self._method = items, method
        entries_by_size = defaultdict(list)
        for item_idx, item in enumerate(items):
            features = shingles(item.words, _FEATURE_WORDS)
            size = int(_WINDOW_SIZES[_WINDOW_SIZES <= len(features)][-1])
            fingerprints = SlidingSimHash(features).fingerprints(size)
            for offset in set(
                np.linspace(0, len(features) - size, 2 + len(features) // size).astype(
                    int
                )
            ):
                entries_by_size[size].append((fingerprints[offset], item_idx, offset))
        self._indexes = {}
        for size, entries in entries_by_size.items():
            fingerprints, item_indices, offsets = map(np.array, zip(*entries))
            self._indexes[size] = (
                HammingIndex(fingerprints, method.radius),
                item_indices,
                offsets,
            )

    def leaks(
        self, texts: Sequence[str]
    ) -> list[tuple[int, int | None, float, int, int]]:
        """Return the best match per text and item as (text index, item ID, similarity, start, end).

        Ties go to the earliest window.
        """
        words, best_matches = split_words(texts), {}
        for item_idx, start, text_idx in sorted(
            set(self._candidates(words.hashes, words.texts))
        ):
            item = self._items[item_idx]
            best_similarity = best_matches.get((text_idx, item_idx), (0.0,))[0]
            if best_similarity < 1:
                start, end = max(start, words.bounds[text_idx]), min(
                    start + len(item.words), words.bounds[text_idx + 1]
                )
                similarity = item.similarity(
                    shingles(words.hashes[start:end], self._method.words).view(np.int64)
                )
                if (
                    similarity >= self._method.threshold
                    and similarity > best_similarity
                ):
                    best_matches[text_idx, item_idx] = (
                        similarity,
                        words.starts[start],
                        words.ends[end - 1],
                    )
        return [
            (text_idx, self._items[item_idx].item_id, *match)
            for (text_idx, item_idx), match in best_matches.items()
        ]

    def _candidates(
        self, word_hashes: np.ndarray, text_indices: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (item index, implied start word, text index) for each window within the Hamming radius of an item."""
        features = shingles(word_hashes, _FEATURE_WORDS)
        for chunk_start in range(0, len(features), _WINDOWS_PER_SEARCH):
            hasher = SlidingSimHash(
                features[chunk_start : chunk_start + _WINDOWS_PER_SEARCH + MAX_FEATURES]
            )
            for size, (index, item_indices, offsets) in self._indexes.items():
                windows, entries = index.search(
                    hasher.fingerprints(size)[:_WINDOWS_PER_SEARCH]
                )
                within_text = (
                    text_indices[chunk_start + windows]
                    == text_indices[chunk_start + windows + size]
                )
                windows = chunk_start + windows[within_text]
                entries = entries[within_text]
                starts = windows - offsets[entries]
                yield from zip(
                    item_indices[entries].tolist(),
                    starts.tolist(),
                    text_indices[windows].tolist(),
                )
