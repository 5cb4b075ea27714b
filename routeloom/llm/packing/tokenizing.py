"""Tokenization with a pretrained vocabulary: tiktoken ranks, `tokenizers` JSON or a SentencePiece model."""

import base64
from array import array
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import PurePosixPath

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import SparkSession

from routeloom.llm.support.batches import (
    to_binary_array,
    lengths_to_offsets,
    decode_utf8,
    flatten_binary,
)
from routeloom.storage.location import Location

# Pre-tokenization pattern that GPT-2-style byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_END_OF_TEXT = "<|endoftext|>"
_WORD_CACHE_SIZE = 300_000
_MAX_CACHED_WORD_LENGTH = 32
# The regex engine overflows its stack on a run of about a million characters, so words
# longer than this are encoded in chunks. The ids still decode to the same text.
_MAX_RUN_LENGTH = 100_000


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file's content and its suffix, which identifies the format."""

    suffix: str
    content: bytes


def read_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Read a vocabulary from any file system Spark supports. Executors do not need access to the file."""
    file_system, resolved_path = Location(spark, str(path)).resolve()
    stream = file_system.open(resolved_path)
    try:
        return Vocabulary(PurePosixPath(path).suffix, bytes(stream.readAllBytes()))
    finally:
        stream.close()


class Encoder:
    """Tokenizer that treats special-token strings as plain text. Ids are uint16 if they fit, otherwise uint32."""

    def __init__(self, encode: Callable[[str], Sequence[int]], size: int, end_id: int):
        self._encode, self.end_id = encode, end_id
        self.dtype = np.dtype("<u2" if max(size, end_id + 1) <= 1 << 16 else "<u4")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize a binary column and return the concatenated token ids and the offsets delimiting each text."""
        encoded = [
            np.array(self._encode(text), self.dtype) for text in decode_utf8(texts)
        ]
        return np.concatenate(encoded), lengths_to_offsets(
            [len(ids) for ids in encoded]
        )


class _WordwiseEncoder(Encoder):
    """Encoder that tokenizes each distinct word once and caches the result.

    Under `SPLIT_PATTERN`, a space next to a visible character always starts a token, so splitting there preserves ids.
    """

    def __init__(self, encode: Callable[[str], Sequence[int]], size: int, end_id: int):
        super().__init__(encode, size, end_id)
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_binary(texts)
        is_visible = np.pad((data > ord(" ")) & (data <= ord("~")), 1)
        is_boundary = np.append(
            (data == ord(" ")) & (is_visible[:-2] | is_visible[2:]), True
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        get_cached = self._known.get
        encoded = [
            get_cached(word) or self._learn(word)
            for word in words.dictionary.to_numpy(zero_copy_only=False)
        ]
        ids, word_offsets = flatten_binary(
            pa.array(encoded, pa.large_binary()).take(words.indices)
        )
        return (
            ids.view(self.dtype),
            word_offsets[np.searchsorted(boundaries, offsets)] // self.dtype.itemsize,
        )

    def _learn(self, word: bytes) -> bytes:
        ids = array(
            self.dtype.char, self._encode(word.decode(errors="replace"))
        ).tobytes()
        if len(self._known) < _WORD_CACHE_SIZE and len(word) <= _MAX_CACHED_WORD_LENGTH:
            self._known[word] = ids
        return ids


@lru_cache(maxsize=1)
def load_encoder(vocabulary: Vocabulary) -> Encoder:
    """Build an encoder for the vocabulary. If it has no EOS token, the first unused id is used instead."""
    if vocabulary.suffix == ".tiktoken":
        return _build_rank_encoder(vocabulary.content)
    if vocabulary.suffix == ".json":
        tokenizer = tokenizers.Tokenizer.from_buffer(vocabulary.content)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        size = tokenizer.get_vocab_size()
        end_id = tokenizer.get_vocab().get(_END_OF_TEXT, size)
        return Encoder(
            lambda text: tokenizer.encode(text, add_special_tokens=False).ids,
            size,
            end_id,
        )
    if vocabulary.suffix == ".model":
        model = sentencepiece.SentencePieceProcessor(model_proto=vocabulary.content)
        return Encoder(
            model.encode,
            len(model),
            model.eos_id() if model.eos_id() >= 0 else len(model),
        )
    raise ValueError(
        f"A vocabulary file ends in .tiktoken, .json or .model, not in {vocabulary.suffix!r}"
    )


def _build_rank_encoder(content: bytes) -> Encoder:
    fields = content.split()
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in zip(fields[::2], fields[1::2])
    }
    encoding = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def encode(word: str) -> list[int]:
        if len(word) <= _MAX_RUN_LENGTH:
            return encoding.encode_ordinary(word)
        chunks = (
            word[start : start + _MAX_RUN_LENGTH]
            for start in range(0, len(word), _MAX_RUN_LENGTH)
        )
        return list(chain.from_iterable(map(encoding.encode_ordinary, chunks)))

    size = max(ranks.values()) + 1
    return _WordwiseEncoder(encode, size, size)
