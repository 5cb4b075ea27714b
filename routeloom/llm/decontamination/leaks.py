"""Detect benchmark leaks in a corpus by broadcasting the benchmark in blocks of bounded size."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom.llm.decontamination.matching import Item, Matcher, WindowMatching
from routeloom.llm.support.batches import decode_utf8, map_batches, slices
from routeloom.llm.support.frames import (
    broadcast_if_small,
    stored,
    text_bytes,
    text_digest,
    total,
    temp_column_name,
    with_exclusive_prefix_sum,
)
from routeloom.llm.support.words import shingles, split_words

# Word limit per benchmark block, which may be exceeded by one item. Each block requires a full corpus scan.
BLOCK_WORDS = 500_000

_ITEM_SCHEMA = "item_id long, item binary, words binary, shingles array<long>"
_LEAK_SCHEMA = "digest binary, item_id long, similarity double, start long, end long"


def mark_leaks(
    docs: DataFrame, benchmark: DataFrame, method: WindowMatching = WindowMatching()
) -> DataFrame:
    """Add a `leaks` array with each matched item's `item_id`, `similarity`, and `start` and `end` code point offsets.

    `benchmark` must have `item_id` and `text`. Every window of every text is looked up, and each candidate
    within the Hamming radius is verified. Similarity is the fraction of an item's shingles found in a span
    of the same length, weighted by IDF over the benchmark so that shared templates contribute little.
    Case, punctuation and whitespace are ignored; an item that differs only in these is always found.

    Null and empty texts have no leaks, and duplicate rows get identical results. Items that are null or
    shorter than a shingle never match. Duplicate items are deduplicated, keeping the smallest ID.
    """
    if method.words < 2:
        raise ValueError("A shingle needs at least two words")
    items = _build_idf_weighted_items(benchmark, method.words)
    word_count = F.length("words").cast("long") / 8
    block_ids = range(int(total(items, word_count)) // BLOCK_WORDS + 1)
    items = with_exclusive_prefix_sum(
        items, "words_before", word_count.cast("long"), ["item"]
    )
    texts = docs.select(text_digest().alias("digest"), text_bytes().alias("text"))
    block_matches = [
        _scan(
            texts,
            items.filter(F.floor(F.col("words_before") / BLOCK_WORDS) == n),
            method,
        )
        for n in block_ids
    ]

    digest_col = temp_column_name()
    leaks_col = temp_column_name()
    leaks_agg = F.sort_array(
        F.collect_set(F.struct("item_id", "similarity", "start", "end"))
    )
    leaks_by_text = stored(
        reduce(DataFrame.union, block_matches)
        .groupBy("digest")
        .agg(leaks_agg)
        .toDF(digest_col, leaks_col)
    )
    joined = docs.join(
        broadcast_if_small(leaks_by_text, 64 + 48 * F.size(leaks_col)),
        text_digest() == F.col(digest_col),
        "left",
    )
    return joined.withColumn("leaks", F.coalesce(leaks_col, F.array())).drop(
        digest_col, leaks_col
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, method: WindowMatching = WindowMatching()
) -> DataFrame:
    """Drop rows in which `mark_leaks` finds a leak, preserving the input columns."""
    wrapped = docs.select("text", F.struct("*").alias("row"))
    return (
        mark_leaks(wrapped, benchmark, method)
        .filter(F.size("leaks") == 0)
        .select("row.*")
    )


def _build_idf_weighted_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Return each distinct item with its `words`, its shingles and their inverse document frequency (IDF) weights."""
    grouped = benchmark.groupBy(text_digest().alias("item"), text_bytes().alias("text"))
    items = stored(
        map_batches(
            grouped.agg(F.min("item_id").alias("item_id")),
            _shingle_items,
            _ITEM_SCHEMA,
            shingle_words,
        )
    )
    item_shingles = items.select("item", F.explode("shingles").alias("shingle"))
    weights = item_shingles.groupBy("shingle").agg(
        F.log1p(items.count() / F.count("*")).alias("weight")
    )
    weighted_shingles = F.sort_array(
        F.collect_list(F.struct("shingle", "weight"))
    ).alias("weighted")
    shingles_by_item = (
        item_shingles.join(stored(weights), "shingle")
        .groupBy("item")
        .agg(weighted_shingles)
    )
    return stored(
        items.join(shingles_by_item, "item").select(
            "item", "item_id", "words", "weighted.shingle", "weighted.weight"
        )
    )


def _scan(texts: DataFrame, block: DataFrame, method: WindowMatching) -> DataFrame:
    items = [
        Item(
            row.item_id,
            np.frombuffer(row.words, np.uint64),
            np.array(row.shingle),
            np.array(row.weight),
        )
        for row in block.collect()
    ]
    broadcast_items = texts.sparkSession.sparkContext.broadcast(items)
    matches = stored(
        map_batches(texts, _find_leaks, _LEAK_SCHEMA, broadcast_items, method)
    )
    broadcast_items.unpersist()
    return matches


def _shingle_items(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[list]:
    for batch in slices(batches, "text"):
        words = split_words(decode_utf8(batch["text"]))
        items = zip(
            batch["item_id"].to_pylist(),
            batch["item"].to_pylist(),
            np.split(words.hashes, words.bounds[1:-1]),
        )
        yield [
            (
                item_id,
                digest,
                hashes.tobytes(),
                np.unique(shingles(hashes, shingle_words)).view(np.int64),
            )
            for item_id, digest, hashes in items
            if len(hashes) >= shingle_words
        ]


def _find_leaks(
    batches: Iterator[pa.RecordBatch], items: Broadcast, method: WindowMatching
) -> Iterator[list]:
    matcher = Matcher(items.value, method)
    for batch in slices(batches, "text"):
        yield [
            (batch["digest"][text_idx].as_py(), *leak)
            for text_idx, *leak in matcher.leaks(decode_utf8(batch["text"]))
        ]
