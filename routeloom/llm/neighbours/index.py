"""Build the index: fit centroids on a bounded sample, then assign every vector to posting lists."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom.llm.neighbours.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    calibrate_ratio,
)
from routeloom.llm.support.batches import map_batches
from routeloom.llm.support.frames import stored, uniform_hash

_SAMPLE_PER_LIST = 16
_VECTORS_PER_BATCH = 2048


@dataclass(frozen=True)
class IndexSettings:
    # Target vectors per list, excluding replicas. Lists grow larger when the sample size caps the number of lists.
    list_size: int = 256
    # Maximum number of lists that a vector near cluster boundaries is assigned to.
    copies: int = 4
    # Maximum total number of vector components in the sample, e.g. 131,072 vectors of 64 dimensions.
    sample_components: int = 1 << 23
    # Target recall@k on the sample, with k = `neighbours`. Used to calibrate the pruning ratio.
    recall: float = 0.97
    neighbours: int = 10


@dataclass(frozen=True)
class PostingIndex:
    """An approximate nearest neighbour index of posting lists.

    `postings` has columns `list`, `vec_id`, `embedding` and `is_home`, which marks a vector's nearest list.
    """

    postings: DataFrame
    graph: Broadcast
    ratio: float
    dimensions: int
    # Vector counts per list, including and excluding replicas respectively.
    sizes: np.ndarray
    home_sizes: np.ndarray


def build_index(
    embeddings: DataFrame, settings: IndexSettings = IndexSettings()
) -> PostingIndex:
    """Index the rows that pass `filter_valid_vectors`, given a DataFrame with `vec_id` and `embedding`.

    If dimensions differ, only vectors with the most common dimension are indexed. Empty input gives an empty index.
    """
    length_counts = (
        filter_valid_vectors(embeddings)
        .groupBy(F.size("embedding").alias("length"))
        .count()
    )
    dimensions, count = length_counts.orderBy(F.desc("count"), "length").first() or (
        1,
        0,
    )
    vectors = filter_valid_vectors(embeddings).filter(F.size("embedding") == dimensions)
    sample = (
        _sample_vectors(
            vectors, count, max(settings.sample_components // dimensions, 1)
        )
        if count
        else np.zeros((1, 1))
    )
    num_lists = min(
        math.ceil(count / settings.list_size), len(sample) // _SAMPLE_PER_LIST
    )
    graph = CentroidGraph(fit_balanced_centroids(sample, num_lists))
    ratio = calibrate_ratio(
        graph, sample, settings.copies, settings.neighbours, settings.recall
    )

    broadcast_graph = embeddings.sparkSession.sparkContext.broadcast(graph)
    schema = f"list int, vec_id long, embedding {vectors.schema['embedding'].dataType.simpleString()}, is_home boolean"
    postings = stored(
        map_batches(vectors, _post, schema, broadcast_graph, settings.copies)
    )
    home_count = F.count_distinct(F.when(F.col("is_home"), F.col("vec_id")))
    sizes = np.zeros((len(graph.centroids), 2), np.int64)
    for list_id, *counts in (
        postings.groupBy("list").agg(F.count("*"), home_count).collect()
    ):
        sizes[list_id] = counts
    return PostingIndex(postings, broadcast_graph, ratio, dimensions, *sizes.T)


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a non-null, non-empty, non-zero vector whose components are all finite."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return embeddings.filter(is_valid).select(
        F.col("vec_id").cast("long").alias("vec_id"), "embedding"
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def _sample_vectors(vectors: DataFrame, total_count: int, size: int) -> np.ndarray:
    """Sample up to `size` distinct vectors, selected and ordered by hash."""
    hashed = vectors.select("embedding", uniform_hash("embedding").alias("draw"))
    fraction = size / total_count
    # If most vectors are duplicates, the initial fraction yields too few distinct ones.
    while (
        sampled := stored(hashed.filter(F.col("draw") < fraction).distinct())
    ).count() < size / 2 and fraction < 1:
        fraction *= 4
    return as_matrix(sampled.orderBy("draw").limit(size).toArrow()["embedding"])


def _post(
    batches: Iterator[pa.RecordBatch], graph: Broadcast, copies: int
) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _VECTORS_PER_BATCH):
            vectors = batch.slice(start, _VECTORS_PER_BATCH)
            list_ids = graph.value.assign(as_matrix(vectors["embedding"]), copies)
            rows, ranks = np.nonzero(list_ids >= 0)
            replicated = {
                name: vectors[name].take(rows) for name in ("vec_id", "embedding")
            }
            yield {"list": list_ids[rows, ranks], "is_home": ranks == 0} | replicated
