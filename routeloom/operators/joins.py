"""Joins that stay balanced when the join key is skewed.

Only the fixed-size Bloom filter has a broadcast hint. Dimension tables grow with the transit network,
so Spark chooses their join strategy from size statistics and falls back to a shuffle join.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.session import get_shuffle_partitions

PAIRS_PER_TASK = 1_000_000
# Bloom filter size in 64-bit words. With ten million keys, the false positive rate is about 1 in 15.
BLOOM_FILTER_WORDS = 1 << 20
# An IN list is embedded in the query plan and sent to every task, so it must stay short.
MAX_IN_LIST_VALUES = 2_000


def lookup_join(
    facts: DataFrame, dimension: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join dimension columns onto `facts` by `key`. Null keys never match.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a
    shuffle, and a dimension just grouped by the join key would reuse its partitioning. Null-safe
    equality hashes differently, which forces the required shuffle on that side.
    """
    return _join_null_safe(facts, dimension.dropna(subset=list(key)), key, how)


def semi_join(df: DataFrame, keys: DataFrame, *, unique: bool = False) -> DataFrame:
    """Return the rows of `df` that match a row of `keys` on all of its columns, using null-safe equality.

    `keys` is deduplicated first, only to avoid skew. If it is already unique, set `unique` to skip that shuffle.
    """
    return _join_null_safe(
        df, keys if unique else keys.distinct(), keys.columns, "left_semi"
    )


def anti_join(df: DataFrame, keys: DataFrame, *, unique: bool = False) -> DataFrame:
    """Return the rows of `df` with no match in `keys`: the complement of `semi_join`."""
    return _join_null_safe(
        df, keys if unique else keys.distinct(), keys.columns, "left_anti"
    )


def approx_semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Approximate `semi_join` with a Bloom filter. May return false positives, but never shuffles `df`."""
    key_hash = F.xxhash64(
        *(F.col(name).cast(df.schema[name].dataType) for name in keys.columns)
    )
    word_index = F.pmod(F.shiftright(key_hash, 18), F.lit(BLOOM_FILTER_WORDS))
    mask = reduce(
        Column.bitwiseOR,
        (
            _bit_mask(F.shiftright(key_hash, shift).bitwiseAND(63))
            for shift in (0, 6, 12)
        ),
    )
    bloom_filter = keys.groupBy(word_index.alias("filter_word")).agg(
        F.bit_or(mask).alias("filter_bits")
    )
    might_contain = (word_index == F.col("filter_word")) & (
        F.col("filter_bits").bitwiseAND(mask) == mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def build_pushdown_filter(keys: DataFrame, key_col: str) -> Column:
    """Build an IN predicate from the `key_col` values in `keys`, which lets a scan skip row groups.

    The match is null-safe. If there are more than `MAX_IN_LIST_VALUES` keys, the predicate is always true.
    """
    values = [value for (value,) in keys.select(key_col).take(MAX_IN_LIST_VALUES + 1)]
    if len(values) > MAX_IN_LIST_VALUES:
        return F.lit(True)
    predicate = F.col(key_col).isin([value for value in values if value is not None])
    return predicate | F.isnull(key_col) if None in values else predicate


def salted_join(
    left: DataFrame, right: DataFrame, key: str, pairs_per_task: int = PAIRS_PER_TASK
) -> DataFrame:
    """Perform a many-to-many left join, salted to balance tasks by output size rather than input size.

    Each key's left rows are hashed into as many salt buckets as its output size requires, and its right
    rows are replicated to every bucket. Keys with few output rows use one bucket and are not replicated.
    """
    left_counts = left.groupBy(key).agg(F.count("*").alias("left_rows"))
    right_counts = right.groupBy(key).agg(F.count("*").alias("right_rows"))
    required_buckets = F.ceil(F.col("left_rows") / pairs_per_task * F.col("right_rows"))
    skewed_keys = (
        left_counts.join(right_counts, key)
        .select(key, F.least(required_buckets, "left_rows").alias("slices"))
        .filter("slices > 1")
    )
    num_buckets = F.coalesce("slices", F.lit(1))
    salted_left = lookup_join(left, skewed_keys, [key]).select(
        *left.columns, F.pmod(F.xxhash64(*left.columns), num_buckets).alias("slice")
    )
    replicated_right = lookup_join(right, skewed_keys, [key]).select(
        *right.columns,
        F.explode(F.sequence(F.lit(0).cast("long"), num_buckets - 1)).alias("slice"),
    )
    # Set the partition count explicitly, or AQE would coalesce partitions based on their small input size.
    repartitioned_left = salted_left.repartition(
        get_shuffle_partitions(left.sparkSession), key, "slice"
    )
    return repartitioned_left.join(replicated_right, [key, "slice"], "left").drop(
        "slice"
    )


def _bit_mask(bit_index: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index.cast("int"))


def _join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    right_aliases = {name: f"right_{name}" for name in key}
    condition = " AND ".join(
        f"`{name}` <=> `{alias}`" for name, alias in right_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), F.expr(condition), how)
    return joined.drop(*right_aliases.values())
