"""Upsample or downsample documents so that each source gets its share of a token budget.

Uses only the DataFrame API. Sizes are partially aggregated per source before the shuffle, and the
documents are never shuffled as long as the sources table is small enough to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.llm.support.frames import (
    broadcast_if_small,
    stored,
    total,
    uniform_hash,
    temp_column_name,
    with_exclusive_prefix_sum,
)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(column: str = "text") -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(column, F.lit(_WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )


def compute_source_sizes(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Sum `size` (word count by default) per `source` as `source_size`. Null sources form their own group."""
    total_size = F.coalesce(F.sum(word_count() if size is None else size), F.lit(0))
    return stored(docs.groupBy("source").agg(total_size.alias("source_size")))


def with_cyclic_weights(sources: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in `cycle` round-robin to the sources, sorted by code point with nulls last."""
    ranked = with_exclusive_prefix_sum(
        sources, "weight", F.lit(1), [F.col("source").asc_nulls_last()]
    )
    return ranked.withColumn(
        "weight",
        F.lit([float(weight) for weight in cycle])[F.col("weight") % len(cycle)],
    )


def compute_source_targets(
    sources: DataFrame, budget_share: float = 1.5, max_repeats: float = 2.0
) -> DataFrame:
    """Add `target` and `rate` columns, given one row per source with `source_size` and `weight`.

    The budget is `budget_share` times the total size and is allocated by weight. Each target is capped
    at `max_repeats` times its source's size, and the excess is redistributed by weight to any sources
    still below their cap. A source without a positive weight gets a target of 0.
    """
    sources = stored(
        sources.withColumn(
            "weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0))
        )
    )
    budget = budget_share * total(sources, "source_size")
    cap = F.col("source_size") * float(max_repeats)
    weight = F.col("weight")
    per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (cap <= weight * per_weight)
        allocated, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, weight))
        ).first()
        next_per_weight = (
            (budget - (allocated or 0.0)) / uncapped_weight
            if uncapped_weight
            else per_weight
        )
        if next_per_weight <= per_weight:
            break
        per_weight = next_per_weight
    target = F.least(cap, weight * per_weight)
    return sources.withColumns(
        {
            "target": target,
            "rate": F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0)),
        }
    )


def mix_sources(
    docs: DataFrame, targets: DataFrame, seed: int = 0, keep_unused: bool = False
) -> DataFrame:
    """Emit each row floor(rate) times, plus once more with probability equal to the rate's fractional part.

    Adds a zero-based `copy` index and the source's `source_size` and `target`. Sampling uses a hash of
    `seed`, `doc_id` and `text`, so it is deterministic regardless of partitioning. Duplicate rows are
    not merged, and each gets the same number of copies. Null ids and null or empty texts are sampled
    normally. Unsampled rows, including those whose source has no target, are dropped unless
    `keep_unused` is set, in which case they have a null `copy`.
    """
    plan_col = temp_column_name()
    hash_col = temp_column_name()
    plans = targets.select(
        F.struct("source", "source_size", "target", "rate").alias(plan_col)
    )
    plans = broadcast_if_small(
        plans,
        F.coalesce(F.octet_length(F.col(plan_col).source.cast("string")), F.lit(0))
        + 64,
    )
    hashed = docs.withColumn(hash_col, uniform_hash(F.lit(seed), "doc_id", "text"))
    joined = hashed.join(
        plans, F.col("source").eqNullSafe(F.col(plan_col).source), "left"
    )
    rate = F.col(plan_col).rate
    copies = F.floor(rate).cast("int") + (F.col(hash_col) < rate - F.floor(rate)).cast(
        "int"
    )
    explode_fn = F.explode_outer if keep_unused else F.explode
    return (
        joined.withColumn(
            "copy", explode_fn(F.when(copies > 0, F.sequence(F.lit(0), copies - 1)))
        )
        .withColumns(
            {
                "source_size": F.col(plan_col).source_size,
                "target": F.col(plan_col).target,
            }
        )
        .drop(plan_col, hash_col)
    )


def resample(docs: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Return the rows sampled by `mix_sources` with only their original columns."""
    wrapped = docs.select("doc_id", "text", "source", F.struct("*").alias("row"))
    return mix_sources(wrapped, targets, seed).select("row.*")
