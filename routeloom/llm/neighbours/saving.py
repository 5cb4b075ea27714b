"""Save and load an index so that later applications can search it without rebuilding it."""

from pyspark.sql import SparkSession

from routeloom.llm.neighbours.centroids import CentroidGraph
from routeloom.llm.neighbours.index import PostingIndex, as_matrix
from routeloom.llm.support.frames import create_local_dataframe

_LIST_SCHEMA = (
    "list int, ratio double, centroid array<double>, size long, home_size long"
)


def save_index(index: PostingIndex, path: str) -> None:
    """Write two new Parquet tables: `postings`, clustered by list, and `lists`, with one row per centroid.

    `lists` is written last so that a partially written index cannot be loaded.
    """
    index.postings.hint("rebalance", "list").sortWithinPartitions("list").write.parquet(
        f"{path}/postings"
    )
    list_metadata = zip(
        index.graph.value.centroids.tolist(),
        index.sizes.tolist(),
        index.home_sizes.tolist(),
    )
    lists = [
        (list_id, index.ratio, *metadata)
        for list_id, metadata in enumerate(list_metadata)
    ]
    create_local_dataframe(index.postings, lists, _LIST_SCHEMA).write.parquet(
        f"{path}/lists"
    )


def load_index(spark: SparkSession, path: str) -> PostingIndex:
    """Load an index written by `save_index`.

    Only the centroid table is read eagerly, and its size is bounded by the training sample.
    """
    lists = spark.read.parquet(f"{path}/lists").toArrow().sort_by("list")
    centroids = as_matrix(lists["centroid"])
    return PostingIndex(
        postings=spark.read.parquet(f"{path}/postings"),
        graph=spark.sparkContext.broadcast(CentroidGraph(centroids)),
        ratio=lists["ratio"][0].as_py(),
        dimensions=centroids.shape[1],
        sizes=lists["size"].to_numpy(),
        home_sizes=lists["home_size"].to_numpy(),
    )
