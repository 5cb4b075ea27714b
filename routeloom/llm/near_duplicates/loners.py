"""Prune oversized buckets of texts that share a passage but are otherwise dissimilar.

Comparing all pairs would take quadratic time. However, a text can only have a near duplicate if the
fraction of its k-mers that occur in other texts meets the threshold, and counting k-mers finds the
texts that fail this condition in linear time.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom.llm.near_duplicates.corpus import SketchedCorpus
from routeloom.llm.near_duplicates.sketches import OrderMinHash, with_occurrence_labels
from routeloom.llm.support.batches import (
    decode_utf8,
    to_list_array,
    map_batches,
    slices,
)
from routeloom.llm.support.frames import total

# Bytes of input text per partition when counting k-mers.
PART_BYTES = 8 << 20

_MULTIPLE_OWNERS = -1


def find_isolated_nodes(corpus: SketchedCorpus, candidates: DataFrame) -> DataFrame:
    """Return the `node` of each candidate with too many exclusive k-mers to be similar to any other candidate."""
    texts = corpus.keep(corpus.texts_of(candidates))
    parts = total(texts, F.length("text")) // PART_BYTES + 1
    kmers = map_batches(
        texts,
        _deal_kmers,
        "part long, kmers array<long>, nodes array<long>",
        corpus.method,
        parts,
    )
    exclusive_counts = (
        kmers.groupBy("part")
        .applyInArrow(_count_exclusive_kmers, "node long, own long")
        .groupBy("node")
        .agg(F.sum("own"))
    )
    node_stats = exclusive_counts.toDF("node", "own").join(corpus.bitmaps(), "node")
    is_isolated = (
        F.col("length") - F.col("own")
        < F.col("length") * corpus.method.threshold - 1e-9
    )
    return corpus.keep(node_stats.filter(is_isolated).select("node"))


def _find_unique_owners(
    kmers: np.ndarray, nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct k-mers and the node that contains each, or `_MULTIPLE_OWNERS` for shared k-mers."""
    distinct, first_indices, counts = np.unique(
        kmers, return_index=True, return_counts=True
    )
    return distinct, np.where(counts == 1, nodes[first_indices], _MULTIPLE_OWNERS)


def _deal_kmers(
    batches: Iterator[pa.RecordBatch], method: OrderMinHash, parts: int
) -> Iterator[dict]:
    for batch in slices(batches, "text", 1 << 21):
        kmers, text_offsets = method.kmers(decode_utf8(batch["text"]))
        labelled = with_occurrence_labels(kmers, text_offsets).view(np.int64)
        kmers, nodes = _find_unique_owners(
            labelled, np.repeat(batch["node"].to_numpy(), np.diff(text_offsets))
        )
        order = np.argsort(kmers % parts)
        part_ids, starts = np.unique(kmers[order] % parts, return_index=True)
        offsets = np.append(starts, len(order))
        yield {
            "part": part_ids,
            "kmers": to_list_array(kmers[order], offsets),
            "nodes": to_list_array(nodes[order], offsets),
        }


def _count_exclusive_kmers(part: pa.Table) -> pa.Table:
    _, owners = _find_unique_owners(
        *(pc.list_flatten(part[name]).to_numpy() for name in ("kmers", "nodes"))
    )
    nodes, counts = np.unique(owners[owners != _MULTIPLE_OWNERS], return_counts=True)
    return pa.table({"node": nodes, "own": counts})
