"""Sketch representation of a corpus. Texts are re-read and shuffled only for candidates."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom.llm.near_duplicates.sketches import (
    OrderMinHash,
    build_parity_bitmaps,
    with_occurrence_labels,
)
from routeloom.llm.support.batches import (
    to_binary_array,
    decode_utf8,
    to_list_array,
    map_batches,
    slices,
)
from routeloom.llm.support.frames import (
    broadcast_if_small,
    stored,
    text_bytes,
    text_digest,
)
from routeloom.storage.scratch import Scratch

EDGE_SCHEMA = "one long, other long"

_SKETCH_SCHEMA = (
    "doc_id long, digest binary, length long, bitmap binary, sketches array<long>"
)


class SketchedCorpus:
    """Document sketches, with exact duplicates collapsed into one node.

    Attributes:
        rows: Each input row's `doc_id` and `digest`.
        nodes: One row per distinct `digest`, with its `node` id, smallest `doc_id`, number of `copies`,
            `length` in k-mers, `bitmap` and `sketches`.
    """

    def __init__(self, docs: DataFrame, method: OrderMinHash, scratch: Scratch):
        self.method, self._scratch = method, scratch
        self._texts = docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            text_digest().alias("digest"),
            text_bytes().alias("text"),
        )
        sketched = self.keep(map_batches(self._texts, _sketch, _SKETCH_SCHEMA, method))
        sketch_aggs = (
            F.first(column).alias(column) for column in ("length", "bitmap", "sketches")
        )
        nodes = sketched.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), *sketch_aggs
        )
        self.rows = sketched.select("doc_id", "digest")
        self.nodes = self.keep(
            nodes.withColumn("node", F.monotonically_increasing_id())
        )

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize an intermediate result with the same lifetime as the sketches."""
        return stored(df, self._scratch)

    def bitmaps(self) -> DataFrame:
        return self.nodes.select("node", "length", "bitmap")

    def texts_of(self, df: DataFrame) -> DataFrame:
        """Return `node` and `text` for each distinct node in `df`."""
        node_digests = self.keep(
            self.nodes.join(df.select("node").distinct(), "node").select(
                "node", "digest"
            )
        )
        matched = self._texts.join(broadcast_if_small(node_digests, 64), "digest")
        return matched.select("node", "text").dropDuplicates(["node"])


def _sketch(batches: Iterator[pa.RecordBatch], method: OrderMinHash) -> Iterator[dict]:
    for batch in slices(batches, "text"):
        kmers, offsets = method.kmers(decode_utf8(batch["text"]))
        labelled = with_occurrence_labels(kmers, offsets)
        yield {
            "doc_id": batch["doc_id"],
            "digest": batch["digest"],
            "length": np.diff(offsets),
            "bitmap": to_binary_array(*build_parity_bitmaps(labelled, offsets)),
            "sketches": to_list_array(
                method.sketch(labelled, offsets).ravel(),
                np.arange(len(offsets)) * method.sketches,
            ),
        }
