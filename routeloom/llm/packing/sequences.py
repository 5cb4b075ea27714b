"""Sequence packing: one shuffle distributes documents evenly, then each shard is packed independently."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom.llm.packing.best_fit import best_fit_decreasing
from routeloom.llm.packing.tokenizing import Encoder, Vocabulary, load_encoder
from routeloom.llm.support.batches import (
    BATCH_BYTES,
    flatten_binary,
    iter_batches,
    map_batches,
    slices,
)
from routeloom.llm.support.frames import text_bytes, total
from routeloom.session import get_shuffle_partitions

# Bin packing buffers this many tokens or segments at a time, which bounds task memory.
POOL_TOKENS = 1 << 23
POOL_SEGMENTS = 1 << 17

_MIN_SHARD_BYTES = 1 << 20
_TOKENS_PER_BATCH = 1 << 20
_PACKED_SCHEMA = (
    "shard int, sequence long, length int, input_ids binary, position_ids binary, cu_seqlens array<int>, "
    "doc_ids array<long>, doc_numbers array<long>, doc_offsets array<long>"
)


@dataclass(frozen=True, slots=True)
class _Segment:
    doc_id: int | None
    doc_number: int
    offset: int
    ids: np.ndarray


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    length: int = 2048,
    shard_bytes: int = 256 << 20,
) -> DataFrame:
    """Pack documents into training sequences of `length` tokens, one row each, keyed by `shard` and `sequence`.

    An EOS token is appended to each document. Documents longer than `length` are split into full
    sequences and a remainder; other documents are never split, and no tokens are dropped.

    - `input_ids` and `position_ids` are rows of little-endian unsigned matrices; see `as_matrices`.
      Positions restart at 0 in each segment. Padding uses the EOS token with position 0.
    - `cu_seqlens` holds the cumulative segment lengths from 0. Its last entry is where padding starts.
    - `doc_ids`, `doc_numbers` and `doc_offsets` hold each segment's document id, the document's index
      within the shard, and the segment's token offset within the document.

    All rows are packed, including duplicates and rows with a null id. Null or empty text yields only
    the EOS token. A shard holds at most about `shard_bytes` of text. Duplicates are distributed across
    shards; output is deterministic for the same files and settings.
    """
    if length < 1:
        raise ValueError("length must be positive")
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes()).toDF(
        "doc_id", "text"
    )
    size = total(texts, F.length("text") + 1)
    num_shards = max(
        math.ceil(size / shard_bytes),
        min(get_shuffle_partitions(spark), size // _MIN_SHARD_BYTES),
        1,
    )
    sharded = texts.repartition(num_shards).sortWithinPartitions(
        F.xxhash64("doc_id", "text"), "doc_id"
    )
    return map_batches(
        sharded,
        _pack_shard,
        _PACKED_SCHEMA,
        spark.sparkContext.broadcast(vocabulary),
        length,
    )


def write_packed(packed: DataFrame, output_dir: str) -> None:
    """Write packed sequences to a new directory, one Parquet file per shard."""
    packed.write.option("parquet.enable.dictionary", "false").parquet(
        output_dir, compression="zstd"
    )


def as_matrices(packed: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the token id and position matrices for one or more packed rows, such as a batch of an output file."""
    shape = (len(packed), packed["length"][0].as_py())
    matrices = []
    for name in ("input_ids", "position_ids"):
        data, _ = flatten_binary(packed[name].combine_chunks())
        matrices.append(data.view(f"<u{len(data) // math.prod(shape)}").reshape(shape))
    return tuple(matrices)


def _pack_shard(
    batches: Iterator[pa.RecordBatch], vocabulary: Broadcast, length: int
) -> Iterator[list]:
    encoder = load_encoder(vocabulary.value)
    shard = TaskContext.get().partitionId()
    position_range = np.arange(length, dtype="<u2" if length <= 1 << 16 else "<u4")
    sequences = (
        [pool[index] for index in indices]
        for pool in _iter_pools(_iter_segments(batches, encoder, length))
        for indices in best_fit_decreasing(
            [len(segment.ids) for segment in pool], length
        )
    )
    rows = (
        (shard, i, length, *_build_packed_row(seq, encoder, position_range))
        for i, seq in enumerate(sequences)
    )
    return iter_batches(rows, _TOKENS_PER_BATCH // length + 1)


def _iter_segments(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, length: int
) -> Iterator[_Segment]:
    doc_number = 0
    for batch in slices(batches, "text", BATCH_BYTES):
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], encoder.end_id)
        offsets = (offsets + np.arange(len(offsets))).tolist()
        for doc_id, doc_start, doc_end in zip(
            batch["doc_id"].to_pylist(), offsets, offsets[1:]
        ):
            for start in range(doc_start, doc_end, length):
                yield _Segment(
                    doc_id,
                    doc_number,
                    start - doc_start,
                    ids[start : min(start + length, doc_end)],
                )
            doc_number += 1


def _iter_pools(segments: Iterator[_Segment]) -> Iterator[list[_Segment]]:
    pool, num_tokens = [], 0
    for segment in segments:
        pool.append(segment)
        num_tokens += len(segment.ids)
        if num_tokens >= POOL_TOKENS or len(pool) >= POOL_SEGMENTS:
            yield pool
            pool, num_tokens = [], 0
    yield pool


def _build_packed_row(
    segments: list[_Segment], encoder: Encoder, position_range: np.ndarray
) -> tuple:
    ids = np.full(len(position_range), encoder.end_id, encoder.dtype)
    positions = np.zeros_like(position_range)
    cu_seqlens = [0, *accumulate(len(segment.ids) for segment in segments)]
    for segment, start, end in zip(segments, cu_seqlens, cu_seqlens[1:]):
        ids[start:end], positions[start:end] = (
            segment.ids,
            position_range[: end - start],
        )
    provenance = zip(
        *((segment.doc_id, segment.doc_number, segment.offset) for segment in segments)
    )
    return ids.tobytes(), positions.tobytes(), cu_seqlens, *provenance
