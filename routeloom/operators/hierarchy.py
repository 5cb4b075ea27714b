"""Resolve each node in a parent-child hierarchy to its root."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom.operators.joins import lookup_join
from routeloom.storage.scratch import Scratch


def resolve_roots(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Resolve unique `(node, parent)` edges to `(node, root, depth)` rows.

    A node whose parent is null or unknown is a root. Nodes that are in a cycle, or lead into one,
    have no root and are omitted.

    Uses pointer jumping: each iteration points an unresolved node at its ancestor's ancestor, so a
    chain of length n takes about log2(n) iterations. If an iteration resolves nothing, only cycles remain.
    """
    known_nodes = edges.select(
        F.col("node").alias("parent"), F.lit(True).alias("has_parent")
    )
    current = scratch.keep(
        lookup_join(edges, known_nodes, ["parent"]).select(
            "node",
            F.when(F.col("has_parent"), F.col("parent"))
            .otherwise(F.col("node"))
            .alias("ancestor"),
            F.col("has_parent").isNotNull().cast("long").alias("depth"),
            F.col("has_parent").isNull().alias("resolved"),
        )
    )
    resolved_dfs: list[DataFrame] = []
    while _is_partly_resolved(current):
        ancestors = reduce(DataFrame.union, resolved_dfs, current).toDF(
            "ancestor", "next", "steps", "resolved"
        )
        unresolved = current.filter("NOT resolved").drop("resolved")
        resolved_dfs.append(current.filter("resolved"))
        current = scratch.keep(
            lookup_join(unresolved, ancestors, ["ancestor"], "inner").selectExpr(
                "node", "next AS ancestor", "depth + steps AS depth", "resolved"
            )
        )
    resolved = reduce(DataFrame.union, resolved_dfs, current.filter("resolved"))
    return resolved.selectExpr(
        "node", "ancestor AS root", "CAST(depth AS int) AS depth"
    )


def _is_partly_resolved(nodes: DataFrame) -> bool:
    return bool(nodes.agg(F.bool_or("resolved") & ~F.bool_and("resolved")).first()[0])
