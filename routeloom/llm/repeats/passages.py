"""Remove duplicate passages from a corpus, keeping the first occurrence.

1. Split each text into pieces around anchors. Only the anchor keys are shuffled and counted.
2. Group the pieces with a recurring key by that key, and sort their suffixes.
3. Salt hot keys that have too many pieces for one group. Each group drops its fully duplicated pieces.
   The rest are split further, which gives them longer keys, and go through step 2 again.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.llm.repeats.anchors import (
    MIN_WINDOW,
    count_anchor_candidates,
    split_into_pieces,
)
from routeloom.llm.repeats.windows import find_repeated_windows
from routeloom.llm.support.batches import (
    SLICE_BYTES,
    to_binary_array,
    lengths_to_offsets,
    flatten_binary,
    to_list_array,
    map_batches,
    concat_ranges,
    slices,
)
from routeloom.llm.support.frames import stored, text_bytes, total, temp_column_name
from routeloom.session import get_shuffle_partitions
from routeloom.storage.scratch import Scratch

# Approximate maximum number of pieces per (key, salt) pair.
GROUP_PIECES = 4096
# Number of pieces held in memory at a time, across multiple keys.
SORTED_TOGETHER = 1 << 14

_REFINEMENT_FACTOR = 8
# Document sort keys. `twin` breaks ties between different texts with the same id.
_DOCUMENT_KEYS = ["doc", "twin"]
_SECTION_KEYS = [*_DOCUMENT_KEYS, "origin"]
_PIECE_SCHEMA = (
    "key long, salts long, doc long, twin long, anchor long, lead long, piece binary"
)
_MATCH_SCHEMA = (
    "doc long, twin long, start long, end long, anchor long, lead long, piece binary"
)
_RESULT_SCHEMA = "removed array<struct<start: long, end: long>>, kept binary"


def remove_repeats(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Add `removed` (the merged duplicate byte spans) and `kept` (the remaining bytes of the UTF-8 text).

    A byte is removed if it belongs to a substring of `min_bytes` bytes that also occurs earlier, either in
    a document with a smaller id or in the same one. Substrings may overlap, never cross documents, and are
    matched against the original input. The result is exact. `kept` is binary because a span can end
    inside a multi-byte character.

    Null texts are treated as empty, and null ids sort last. Rows with the same id and text count as one
    document and get the same result. Different texts with the same id are ordered by hash.
    """
    if min_bytes < MIN_WINDOW:
        raise ValueError(f"min_bytes must be at least {MIN_WINDOW}")
    doc_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(np.iinfo(np.int64).max))
    tiebreaker = F.shiftrightunsigned(F.xxhash64(text_bytes()), 2) + F.col(
        "doc_id"
    ).isNull().cast("long") * (1 << 62)
    texts = docs.select(
        doc_key.alias("doc"), tiebreaker.alias("twin"), text_bytes().alias("text")
    )
    spans_col = temp_column_name()
    result_col = temp_column_name()
    with Scratch(docs.sparkSession) as scratch:
        spans = _find_repeated_spans(
            _split_into_sections(texts, min_bytes), min_bytes, scratch
        )
        span_aggs = F.collect_list("start").alias("starts"), F.collect_list(
            "end"
        ).alias("ends")
        spans = stored(
            spans.groupBy(_DOCUMENT_KEYS)
            .agg(*span_aggs)
            .select(F.struct("*").alias(spans_col))
        )
    joined = docs.join(
        spans,
        (doc_key == F.col(spans_col).doc) & (tiebreaker == F.col(spans_col).twin),
        "left",
    )
    remove_spans_udf = F.arrow_udf(_remove_spans, _RESULT_SCHEMA).asNondeterministic()
    deduped = joined.withColumn(
        result_col,
        remove_spans_udf(text_bytes(), F.col(spans_col).starts, F.col(spans_col).ends),
    )
    return deduped.withColumns(
        {"removed": F.col(result_col).removed, "kept": F.col(result_col).kept}
    ).drop(spans_col, result_col)


def _split_into_sections(texts: DataFrame, window: int) -> DataFrame:
    """Split long texts into sections that overlap by `window - 1` bytes, so each window lies in exactly one."""
    origins = F.sequence(F.lit(0), F.length("text") - window, F.lit(SLICE_BYTES))
    sections = F.transform(
        origins,
        lambda origin: F.struct(
            origin.cast("long").alias("origin"),
            F.substring("text", origin + 1, SLICE_BYTES + window - 1).alias("text"),
        ),
    )
    return texts.filter(F.length("text") >= window).select(
        *_DOCUMENT_KEYS, F.inline(sections)
    )


def _find_repeated_spans(
    sections: DataFrame, window: int, scratch: Scratch
) -> DataFrame:
    """Return per-document (`start`, `end`) spans whose union covers exactly the repeated windows."""
    recurring_anchors = _find_recurring_anchors(sections, window, scratch)
    pieces = map_batches(
        sections.dropDuplicates(_SECTION_KEYS).join(recurring_anchors, _SECTION_KEYS),
        _wanted_pieces,
        _PIECE_SCHEMA,
        window,
    )
    num_pieces = total(recurring_anchors, F.size("wanted"))
    band_width = count_anchor_candidates(window)
    spans = []
    while True:
        matches = stored(_find_repeats_by_group(pieces, num_pieces, window), scratch)
        spans.append(
            matches.filter("start IS NOT NULL").select(*_DOCUMENT_KEYS, "start", "end")
        )
        unresolved = matches.filter("piece IS NOT NULL")
        if unresolved.isEmpty():
            return reduce(DataFrame.union, spans)
        band_width = max(band_width // _REFINEMENT_FACTOR, 1)
        refined = stored(_split_pieces_by_band(unresolved, band_width, window), scratch)
        pieces = refined.join(stored(_find_recurring_keys(refined), scratch), "key")
        num_pieces = refined.count()


def _find_recurring_anchors(
    sections: DataFrame, window: int, scratch: Scratch
) -> DataFrame:
    """Collect each section's anchor keys that occur more than once in the corpus, omitting sections with none."""
    with Scratch(sections.sparkSession) as temp_scratch:
        schema = "doc long, twin long, origin long, keys array<long>"
        anchors = stored(
            map_batches(sections, _anchor_keys, schema, window), temp_scratch
        )
        anchors = anchors.select(*_SECTION_KEYS, F.explode("keys").alias("key"))
        recurring = anchors.join(
            stored(_find_recurring_keys(anchors), temp_scratch), "key"
        )
        return stored(
            recurring.groupBy(_SECTION_KEYS).agg(
                F.collect_set(F.struct("key", "salts")).alias("wanted")
            ),
            scratch,
        )


def _find_recurring_keys(df: DataFrame) -> DataFrame:
    key_counts = df.groupBy("key").count().filter("count > 1")
    return key_counts.select(
        "key", F.ceil(F.col("count") / GROUP_PIECES).alias("salts")
    )


def _find_repeats_by_group(
    pieces: DataFrame, num_pieces: int, window: int
) -> DataFrame:
    def find_repeats(group: pa.Table) -> pa.Table:
        return _find_group_matches(group, window)

    salt = F.pmod(F.xxhash64(*_DOCUMENT_KEYS, "anchor", "salts"), "salts")
    group_id = F.pmod(
        F.xxhash64("key", salt), F.lit(num_pieces // SORTED_TOGETHER + 1)
    ).cast("int")
    # Groups are already balanced. Hash partitioning on the group id would give some tasks twice their share.
    partitioned = pieces.withColumn("group", group_id).repartitionById(
        get_shuffle_partitions(pieces.sparkSession), "group"
    )
    return partitioned.groupBy("group").applyInArrow(find_repeats, _MATCH_SCHEMA)


def _split_pieces_by_band(pieces: DataFrame, band_width: int, window: int) -> DataFrame:
    """Split pieces into bands of `band_width` window-to-anchor offsets, keyed by the bytes a band's windows share."""

    def slice_around_anchor(bytes_before: Column, length: Column | int) -> Column:
        return F.substring(
            "piece",
            (F.col("lead") - bytes_before + 1).cast("int"),
            F.lit(length).cast("int"),
        )

    min_offset = window - F.length("piece") + F.col("lead")
    bands = F.sequence(min_offset - min_offset % band_width, "lead", F.lit(band_width))
    band_min = F.greatest("band", min_offset)
    band_max = F.least(F.col("band") + band_width - 1, "lead")
    return pieces.withColumn("band", F.explode(bands)).select(
        F.xxhash64(
            slice_around_anchor(F.col("band"), window - band_width + 1), "band"
        ).alias("key"),
        *_DOCUMENT_KEYS,
        "anchor",
        slice_around_anchor(band_max, window + band_max - band_min).alias("piece"),
        band_max.alias("lead"),
    )


def _anchor_keys(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[dict]:
    for batch in slices(batches, "text"):
        pieces = split_into_pieces(*flatten_binary(batch["text"]), window)
        keys = to_list_array(
            pieces.keys, np.searchsorted(pieces.texts, np.arange(len(batch) + 1))
        )
        yield {name: batch[name] for name in _SECTION_KEYS} | {"keys": keys}


def _wanted_pieces(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[dict]:
    for batch in slices(batches, "text"):
        data, offsets = flatten_binary(batch["text"])
        pieces = split_into_pieces(data, offsets, window)
        keys, salts = (
            field.to_numpy()
            for field in batch["wanted"].flatten().sort(by="key").flatten()
        )
        key_indices = np.searchsorted(keys, pieces.keys).clip(max=len(keys) - 1)
        candidates = np.flatnonzero(keys[key_indices] == pieces.keys)
        shifts = batch["origin"].to_numpy() - offsets[:-1]
        for chunk in np.array_split(candidates, len(candidates) // SORTED_TOGETHER + 1):
            text_indices, starts, anchors = (
                pieces.texts[chunk],
                pieces.starts[chunk],
                pieces.anchors[chunk],
            )
            lengths = pieces.ends[chunk] - starts
            yield {name: batch[name].take(text_indices) for name in _DOCUMENT_KEYS} | {
                "key": pieces.keys[chunk],
                "salts": salts[key_indices[chunk]],
                "anchor": anchors + shifts[text_indices],
                "lead": anchors - starts,
                "piece": to_binary_array(
                    data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
                ),
            }


def _find_group_matches(group: pa.Table, window: int) -> pa.Table:
    """Return each piece's repeated span, plus the piece if its other windows may occur earlier in another group."""
    group = group.sort_by(
        [(name, "ascending") for name in ("key", *_DOCUMENT_KEYS, "anchor")]
    )
    keys, salts, anchors, leads = (
        group[name].to_numpy() for name in ("key", "salts", "anchor", "lead")
    )
    data, piece_offsets = flatten_binary(group["piece"].combine_chunks())
    repeated = find_repeated_windows(data, piece_offsets, leads, keys, window)
    repeat_counts = repeated.sum(axis=1)
    is_resolved = (salts == 1) | (repeat_counts == np.diff(piece_offsets) - window + 1)
    # All windows of a piece overlap, so the repeated ones form a single contiguous span.
    min_offset = repeated.argmax(axis=1)
    max_offset = repeated.shape[1] - 1 - repeated[:, ::-1].argmax(axis=1)
    unresolved_indices = pa.array(np.arange(len(group)), mask=is_resolved)
    columns = {name: group[name] for name in _DOCUMENT_KEYS} | {
        "start": pa.array(anchors - max_offset, mask=repeat_counts == 0),
        "end": pa.array(anchors - min_offset + window, mask=repeat_counts == 0),
        **{
            name: group[name].take(unresolved_indices)
            for name in ("anchor", "lead", "piece")
        },
    }
    return pa.table(columns).filter((repeat_counts > 0) | ~is_resolved)


def _remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    all_starts, all_ends, span_counts, kept = [], [], [], []
    for text, span_starts, span_ends in zip(texts, starts, ends):
        text, (span_starts, span_ends) = text.as_py(), _merge_spans(
            span_starts, span_ends
        )
        all_starts += span_starts
        all_ends += span_ends
        span_counts.append(len(span_starts))
        kept.append(
            b"".join(
                text[start:end]
                for start, end in zip([0, *span_ends], [*span_starts, len(text)])
            )
        )
    span_fields = [
        pa.array(positions, pa.int64()) for positions in (all_starts, all_ends)
    ]
    removed = to_list_array(
        pa.StructArray.from_arrays(span_fields, ["start", "end"]),
        lengths_to_offsets(span_counts),
    )
    return pa.StructArray.from_arrays(
        [removed, pa.array(kept, pa.binary())], ["removed", "kept"]
    )


def _merge_spans(
    starts: pa.ListScalar, ends: pa.ListScalar
) -> tuple[list[int], list[int]]:
    """Merge overlapping or adjacent spans and return the resulting starts and ends."""
    if not starts.is_valid:
        return [], []
    starts = np.sort(starts.values.to_numpy())
    ends = np.sort(ends.values.to_numpy())
    gaps = starts[1:] > ends[:-1]
    return starts[np.append(True, gaps)].tolist(), ends[np.append(gaps, True)].tolist()
