"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom.llm.support.frames import stored
from routeloom.operators.joins import lookup_join
from routeloom.storage.scratch import Scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of a two-column edge list with `component`, the smallest node in its component.

    Self-loops and edges with a null endpoint are ignored, so nodes with no other edges are omitted.
    The number of steps is logarithmic in the longest path. Each step computes minima, which are partially
    aggregated before the shuffle, and joins them back so a high-degree node's edges can be split across tasks.
    """
    high = F.greatest(*edges.columns).alias("high")
    low = F.least(*edges.columns).alias("low")
    with Scratch(edges.sparkSession) as scratch:
        current_edges = stored(edges.select(high, low).filter("high > low"), scratch)
        while not _is_star_forest(current_edges):
            current_edges = stored(_small_star(_large_star(current_edges)), scratch)
        return stored(
            current_edges.select(F.explode(F.array("high", "low")), "low")
            .toDF("node", "component")
            .distinct()
        )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, min_neighbours, ["low"]).select(
        "high", F.coalesce("smallest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its smallest neighbour."""
    high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = lookup_join(edges, _min_neighbours(edges), ["high"], "inner")
    return joined.select(high, "smallest").toDF("high", "low").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether each node's edges all share the same `low` endpoint."""
    endpoints = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
    return (
        endpoints.groupBy("node")
        .agg((F.min("low") < F.max("low")).alias("differs"))
        .filter("differs")
        .count()
        == 0
    )
