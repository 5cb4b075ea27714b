"""Sum over unions of sets without replicating a large set for every union that includes it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.operators.joins import lookup_join, anti_join


def sum_over_unions(
    members: DataFrame,
    elements: DataFrame,
    set_col: str,
    element_col: str,
    dedup_cols: Sequence[str],
    additive_cols: Sequence[str],
) -> DataFrame:
    """Return one row of sums for each group of sets that has at least one element.

    `members` has one row per group and set: `set_col` identifies the set and the other columns form the
    group key. `elements` has one row per set and `element_col`. Its `dedup_cols` describe the element and
    are summed once per distinct element in a group; its `additive_cols` are summed across every set.

    Each group starts from the pre-aggregated sums of its largest set, and only the elements of its other
    sets are processed individually. A huge set shared by thousands of groups is therefore summed only once.
    """
    group_key = F.struct(*(name for name in members.columns if name != set_col)).alias(
        "group"
    )
    group_sets = members.select(group_key, set_col)
    set_totals = elements.groupBy(set_col).agg(
        F.count("*").alias("size"), *_sum_aggs(*dedup_cols, *additive_cols)
    )
    groups = (
        lookup_join(group_sets, set_totals, [set_col], "inner")
        .groupBy("group")
        .agg(
            F.max(F.struct("size", set_col, *dedup_cols)).alias("largest"),
            *_sum_aggs(*additive_cols),
        )
    )
    largest_id = F.col(f"largest.{set_col}")
    smaller_sets = lookup_join(
        group_sets, groups.drop(*additive_cols), ["group"], "inner"
    ).filter(F.col(set_col) != largest_id)
    candidates = lookup_join(elements, smaller_sets, [set_col], "inner").withColumn(
        set_col, largest_id
    )
    extra_elements = (
        anti_join(candidates, elements.select(set_col, element_col))
        .select("group", element_col, *dedup_cols)
        .distinct()
    )
    partial_sums = groups.select("group", "largest.*", *additive_cols).unionByName(
        extra_elements, allowMissingColumns=True
    )
    return (
        partial_sums.groupBy("group")
        .agg(*_sum_aggs(*dedup_cols, *additive_cols))
        .select("group.*", *dedup_cols, *additive_cols)
    )


def _sum_aggs(*col_names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in col_names]
