"""Deduplicate rows by key.

Each map task reduces its input to one row per key before the shuffle, so even a key with a billion
duplicates does not skew the reduce side. Nulls sort lowest in every ordering.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Return the first row per key by `order`, which must break all ties between a key's distinct rows."""
    return _first_row_per_key(rows, key, [F.asc(name) for name in order or key])


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by `order`, which must break all ties between a key's distinct rows."""
    return _first_row_per_key(rows, key, [F.desc(name) for name in order])


def greatest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the greatest row per key by `order`, breaking ties on the remaining columns from left to right.

    This uses an aggregation. It is slightly slower than `last_per_key` when all columns are read, but
    when only the key columns are, the optimizer prunes the aggregate and scans only those columns.
    """
    sort_cols = [
        name for name in dict.fromkeys((*order, *rows.columns)) if name not in key
    ]
    max_per_key = rows.groupBy(*key).agg(F.max(F.struct(*sort_cols)).alias("chosen"))
    return max_per_key.select(
        *(name if name in key else f"chosen.{name}" for name in rows.columns)
    )


def _first_row_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Filter to row number 1, which Spark optimizes into a window group limit before and after the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return (
        rows.withColumn("place_in_key", row_number)
        .filter("place_in_key = 1")
        .drop("place_in_key")
    )
