"""Vectorized tokenization of texts into case-insensitive 64-bit word hashes."""

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, lru_cache

import numpy as np

from routeloom.llm.support.batches import lengths_to_offsets, runs

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_GOLDEN_INVERSE = np.uint64(pow(int(GOLDEN), -1, 1 << 64))
_BLOCK_BITS = 18


@dataclass(frozen=True)
class TokenizedTexts:
    """A tokenized batch of texts. The words of text `i` are at indices `bounds[i]:bounds[i + 1]`."""

    hashes: np.ndarray
    bounds: np.ndarray
    # Per word: the index of its text, and its start and end offsets in that text, in code points.
    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    # The lowercased characters of all texts, with zeros between words, and each word's start offset in that array.
    symbols: np.ndarray
    places: np.ndarray

    def stems(self, prefix_length: int) -> np.ndarray:
        """Hash the first `prefix_length` characters of each word. These hashes are distinct from whole-word hashes."""
        combined = np.zeros(len(self.places), np.uint64)
        lengths = self.ends - self.starts
        for offset in range(prefix_length):
            combined = (
                combined + self.symbols.take(self.places + np.minimum(offset, lengths))
            ) * _MIX_1
        return mix64(combined)


def split_words(texts: Sequence[str], keep_punctuation: bool = False) -> TokenizedTexts:
    """Tokenize texts into runs of alphanumeric characters, or of non-whitespace if `keep_punctuation` is set."""
    code_points = np.frombuffer(
        " ".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
    )
    symbols = _build_symbol_table(keep_punctuation).take(code_points)
    is_word_char = symbols != 0
    word_boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
    starts = word_boundaries[::2]
    ends = word_boundaries[1::2]
    hashes = mix64(_polynomial_hashes(symbols, starts, ends))
    text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
    bounds = np.searchsorted(starts, text_starts)
    text_indices = np.repeat(np.arange(len(texts)), np.diff(bounds))
    return TokenizedTexts(
        hashes,
        bounds,
        text_indices,
        starts - text_starts[text_indices],
        ends - text_starts[text_indices],
        symbols,
        starts,
    )


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return an order-sensitive hash for each shingle of `size` consecutive values."""
    count = max(len(hashes) - size + 1, 0)
    combined = np.zeros(count, np.uint64)
    for offset in range(size):
        combined *= GOLDEN
        combined += hashes[offset : offset + count]
    return mix64(combined)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def _polynomial_hashes(
    symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a polynomial hash of each word, working in blocks to keep the power tables small for long texts."""
    hashes = np.empty(len(starts), np.uint64)
    for first, end in runs(starts >> _BLOCK_BITS):
        block = symbols[starts[first] : ends[end - 1]]
        offsets = starts[first:end] - starts[first]
        powers, inverse_powers = _build_power_tables(
            max(len(block).bit_length(), _BLOCK_BITS + 1)
        )
        hashes[first:end] = (
            np.add.reduceat(block * powers[: len(block)], offsets)
            * inverse_powers[offsets]
        )
    return hashes


@cache
def _build_symbol_table(keep_punctuation: bool) -> np.ndarray:
    """Map each code point to zero if it is a word separator, otherwise to its lowercase code point plus one."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = code_points.view("U1")
    is_word_char = (
        ~np.char.isspace(characters)
        if keep_punctuation
        else np.char.isalnum(characters)
    )
    uppercase = np.flatnonzero(np.char.isupper(characters))
    code_points[uppercase] = [
        ord(chr(code_point).lower()[0]) for code_point in uppercase
    ]
    return (code_points + 1) * is_word_char


@lru_cache(maxsize=1)
def _build_power_tables(bits: int) -> tuple[np.ndarray, np.ndarray]:
    return np.cumprod(np.full(1 << bits, GOLDEN)), np.cumprod(
        np.full(1 << bits, _GOLDEN_INVERSE)
    )
