"""First stage of edge detection: compare each text with the leaders of its buckets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom.llm.near_duplicates.alignment import allowed_edits, is_similar
from routeloom.llm.near_duplicates.corpus import EDGE_SCHEMA, SketchedCorpus
from routeloom.llm.near_duplicates.sketches import OrderMinHash, fold_bitmap
from routeloom.llm.support.batches import decode_utf8, map_batches, slices
from routeloom.llm.support.frames import broadcast_if_small


def get_bucket_members(corpus: SketchedCorpus) -> DataFrame:
    """Return `bucket`, `node` and `leader` for each non-leader member of each bucket.

    A bucket groups the nodes that share a sketch value. Its leader is the node with the smallest id.
    """
    entries = corpus.nodes.select("node", F.explode("sketches").alias("bucket"))
    leaders = entries.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.max("node").alias("last")
    )
    shared_buckets = corpus.keep(leaders.filter("leader < last").drop("last"))
    return corpus.keep(
        entries.join(broadcast_if_small(shared_buckets, 64), "bucket").filter(
            "node != leader"
        )
    )


def find_leader_edges(corpus: SketchedCorpus, members: DataFrame) -> DataFrame:
    """Return member-leader pairs that pass the bitmap prefilter and alignment, at most one per row of `members`."""
    # Each text has at most one leader per sketch, so this partitioning avoids skew. The first join reuses it.
    pairs = (
        members.select(F.col("node").alias("one"), F.col("leader").alias("other"))
        .repartition("one")
        .distinct()
    )
    for side in ("one", "other"):
        pairs = pairs.join(
            corpus.bitmaps().toDF(side, f"{side}_length", f"{side}_bitmap"), side
        )
    candidates = pairs.select(
        "one",
        "other",
        F.col("one_length") + F.col("other_length"),
        "one_bitmap",
        "other_bitmap",
    )
    pairs = corpus.keep(
        map_batches(candidates, _sift, EDGE_SCHEMA, corpus.method.threshold)
    )
    texts = corpus.keep(
        corpus.texts_of(pairs.select(F.explode(F.array("one", "other")).alias("node")))
    )
    for side in ("one", "other"):
        pairs = pairs.join(texts.toDF(side, f"{side}_text"), side)
    return map_batches(pairs, _align, EDGE_SCHEMA, corpus.method)


def _sift(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[dict]:
    for batch in batches:
        left, right, lengths, *bitmaps = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        mask = np.array(
            [_hamming_distance(*pair) for pair in zip(*bitmaps)]
        ) <= allowed_edits(lengths, threshold)
        yield {"one": left[mask], "other": right[mask]}


def _hamming_distance(left: bytes, right: bytes) -> int:
    size = min(len(left), len(right))
    return np.bitwise_count(fold_bitmap(left, size) ^ fold_bitmap(right, size)).sum()


def _align(batches: Iterator[pa.RecordBatch], method: OrderMinHash) -> Iterator[dict]:
    for batch in slices(batches, "one_text"):
        sequences = method.sequences(
            decode_utf8(batch["one_text"]) + decode_utf8(batch["other_text"])
        )
        mask = [
            is_similar(left, right, method.threshold)
            for left, right in zip(sequences, sequences[len(batch) :])
        ]
        yield {side: batch[side].filter(mask) for side in ("one", "other")}
