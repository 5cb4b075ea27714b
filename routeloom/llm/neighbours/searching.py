"""Index search. Queries are routed to posting lists, and large lists and query sets are split into bounded tiles."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routeloom.llm.neighbours.centroids import squared_distances
from routeloom.llm.neighbours.index import PostingIndex, as_matrix, filter_valid_vectors
from routeloom.llm.support.batches import ddl_to_arrow_schema, map_batches
from routeloom.llm.support.frames import create_local_dataframe, stored
from routeloom.session import get_shuffle_partitions

# Approximate number of vectors and queries per tile.
TILE_VECTORS = 4096
TILE_QUERIES = 1024

_TILE_KEYS = ["list", "part", "block"]
_HIT_SCHEMA = "query_id long, vec_id long, score double"


def search(index: PostingIndex, queries: DataFrame, k: int = 10) -> DataFrame:
    """Return each query's `k` approximate nearest neighbours: `query_id`, 1-based `rank`, `vec_id` and `score`.

    `queries` must have `vec_id` and `embedding`; invalid vectors and those that do not match the index's
    dimensions are skipped. The score is the double-precision Euclidean distance, with ties broken by the
    smaller id. A query's own id is excluded from its results. For duplicate ids, the nearest indexed
    vector and the lexicographically smallest query vector are used.
    """
    query_df = _deduplicate_queries(index, queries)
    schema = f"query_id long, query {query_df.schema['query'].dataType.simpleString()}, lists array<int>"
    probes = map_batches(
        query_df,
        _select_lists,
        schema,
        index.graph,
        index.ratio,
        index.home_sizes,
        k + 1,
    )
    return _find_top_k(index.postings, index.sizes, stored(probes), k)


def measure_recall(index: PostingIndex, queries: DataFrame, k: int = 10) -> float:
    """Return the recall@k of `search` against a brute-force scan, or 1 if there are no true neighbours."""
    all_lists = F.sequence(F.lit(0), F.lit(len(index.sizes) - 1))
    all_probes = _deduplicate_queries(index, queries).withColumn("lists", all_lists)
    exact = _find_top_k(
        index.postings.filter("is_home"), index.home_sizes, all_probes, k
    ).select("query_id", "vec_id")
    joined = exact.join(search(index, queries, k), ["query_id", "vec_id"], "left")
    return joined.agg(
        F.coalesce(F.try_divide(F.count("rank"), F.count("*")), F.lit(1.0))
    ).first()[0]


def _deduplicate_queries(index: PostingIndex, queries: DataFrame) -> DataFrame:
    valid_queries = filter_valid_vectors(queries).filter(
        F.size("embedding") == index.dimensions
    )
    repartitioned = valid_queries.repartition(
        get_shuffle_partitions(queries.sparkSession), "vec_id"
    )
    return (
        repartitioned.groupBy("vec_id")
        .agg(F.min("embedding"))
        .toDF("query_id", "query")
    )


def _find_top_k(
    postings: DataFrame, sizes: np.ndarray, probes: DataFrame, k: int
) -> DataFrame:
    probes = probes.select("query_id", "query", F.explode("lists").alias("list"))
    tile_counts = [
        (
            list_id,
            -(-int(sizes[list_id]) // TILE_VECTORS),
            -(-num_queries // TILE_QUERIES),
        )
        for list_id, num_queries in probes.groupBy("list").count().collect()
        if sizes[list_id]
    ]

    def group_by_tile(
        df: DataFrame, id_column: str, salt_column: str, replica_column: str
    ):
        joined = df.join(
            F.broadcast(
                create_local_dataframe(df, tile_counts, "list int, part int, block int")
            ),
            "list",
        )
        salted = joined.withColumn(
            salt_column, F.pmod(F.xxhash64(id_column), salt_column).cast("int")
        )
        replicated = salted.withColumn(
            replica_column, F.explode(F.sequence(F.lit(0), F.col(replica_column) - 1))
        )
        return replicated.repartition(
            get_shuffle_partitions(df.sparkSession), *_TILE_KEYS
        ).groupBy(_TILE_KEYS)

    hit_schema = ddl_to_arrow_schema(_HIT_SCHEMA)

    def scan_tile(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        hits = (
            list(_search_tile(vectors, queries, k))
            if len(vectors) and len(queries)
            else []
        )
        return pa.Table.from_struct_array(pa.array(hits, pa.struct(hit_schema)))

    tiles = group_by_tile(postings, "vec_id", "part", "block").cogroup(
        group_by_tile(probes, "query_id", "block", "part")
    )
    hits = (
        tiles.applyInArrow(scan_tile, _HIT_SCHEMA)
        .groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _select_lists(
    batches: Iterator[pa.RecordBatch],
    graph: Broadcast,
    ratio: float,
    sizes: np.ndarray,
    needed: int,
) -> Iterator[dict]:
    for batch in filter(len, batches):
        lists = [
            graph.value.select(query, ratio, sizes, needed).tolist()
            for query in as_matrix(batch["query"])
        ]
        yield {"query_id": batch["query_id"], "query": batch["query"], "lists": lists}


def _search_tile(
    vectors: pa.Table, queries: pa.Table, k: int
) -> Iterator[tuple[int, int, float]]:
    """Select candidates by fast distances, with a tolerance well above rounding error, then rerank by exact ones."""
    ids = vectors["vec_id"].to_numpy()
    matrix = as_matrix(vectors["embedding"])
    query_matrix = as_matrix(queries["query"])
    kth = min(k + len(ids) - len(np.unique(ids)), len(ids) - 1)
    for query_id, query, sq_dists in zip(
        queries["query_id"].to_pylist(),
        query_matrix,
        squared_distances(query_matrix, matrix),
    ):
        threshold = np.partition(sq_dists, kth)[kth] + 1e-10 * sq_dists.max()
        candidates = np.flatnonzero((sq_dists <= threshold) & (ids != query_id))
        scores = np.sqrt(((matrix[candidates] - query) ** 2).sum(axis=1))
        order = np.lexsort((ids[candidates], scores))
        top_k = order[
            np.sort(np.unique(ids[candidates][order], return_index=True)[1])[:k]
        ]
        yield from (
            (query_id, *hit)
            for hit in zip(ids[candidates][top_k].tolist(), scores[top_k].tolist())
        )
