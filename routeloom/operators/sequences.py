"""Lag operators that avoid processing a key's entire history in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routeloom.operators.dedup import first_per_key, last_per_key

# Time bucket width as a multiple of the maximum gap. About 1/12 of the rows are replicated to the next bucket.
_MAX_GAPS_PER_BUCKET = 12


def compute_positive_gaps(
    df: DataFrame,
    key: Sequence[str],
    time_col: str,
    tiebreak_col: str,
    max_gap: int,
    output_col: str,
) -> DataFrame:
    """Return the rows whose gap from the key's previous row is 1 to `max_gap`, with the gap in `output_col`.

    `time_col` must hold integers. Among a key's rows with the same timestamp, only the first by
    `tiebreak_col` has a positive gap, so the others are dropped before the shuffle. Rows are then split
    into time buckets, each overlapping the end of the previous one. A window partition therefore holds
    at most one row per timestamp in a bucket, however many rows the key has.
    """
    bucket_width = max_gap * _MAX_GAPS_PER_BUCKET
    timestamp = F.col(time_col)
    bucket = F.floor(timestamp / bucket_width)
    in_overlap = F.pmod(timestamp, F.lit(bucket_width)) >= bucket_width - max_gap
    bucket_window = Window.partitionBy("stretch", *key).orderBy(time_col)
    return (
        first_per_key(df, [time_col, *key], [tiebreak_col])
        .withColumn(
            "stretch",
            F.explode(
                F.when(in_overlap, F.array(bucket, bucket + 1)).otherwise(
                    F.array(bucket)
                )
            ),
        )
        .withColumn(output_col, timestamp - F.lag(time_col).over(bucket_window))
        .filter((F.col("stretch") == bucket) & (F.col(output_col) <= max_gap))
        .drop("stretch")
    )


def with_lag(
    df: DataFrame,
    key: str,
    bucket_col: str,
    order: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col` with the `value_col` of the key's previous row, even if that row is in an earlier bucket.

    Rows are sorted by `bucket_col`, then by `order`. `bucket_col` is a number that splits the rows into
    buckets small enough for one task. Each window partition covers one bucket of a key and starts with
    a boundary row carrying the last value from the key's previous bucket.
    """
    key_window = Window.partitionBy(key).orderBy(bucket_col)
    boundary_rows = last_per_key(df, [key, bucket_col], order).select(
        key,
        bucket_col,
        F.lag(value_col).over(key_window).alias(value_col),
        F.lit(True).alias("is_opener"),
    )
    bucket_window = Window.partitionBy(key, bucket_col).orderBy(
        F.desc("is_opener"), *order
    )
    return (
        df.unionByName(
            boundary_rows.filter(F.isnotnull(value_col)), allowMissingColumns=True
        )
        .withColumn(output_col, F.lag(value_col).over(bucket_window))
        .filter("is_opener IS NULL")
        .drop("is_opener")
    )
