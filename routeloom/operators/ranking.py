"""Top-k rankings and global aggregates that avoid a full sort or moving a table into one partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routeloom.functions.basics import ColumnOrName
from routeloom.session import get_shuffle_partitions


def top(
    df: DataFrame, order: Sequence[ColumnOrName], k: int, rank_col: str
) -> DataFrame:
    """Return the top `k` rows, ranked from 1. Each task keeps only its local top `k`."""
    top_rows = df.orderBy(*order).limit(k)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order)).alias(rank_col), "*"
    )


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[ColumnOrName],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `k` rows of each group, ranked from 1.

    For `k` up to `windowGroupLimitThreshold`, Spark limits each group on the map side before the shuffle.
    For larger `k`, a first top-k pass over salted groups has the same effect.
    """

    def rank_and_limit(
        candidates: DataFrame, *partition_cols: ColumnOrName
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return candidates.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)

    spark = df.sparkSession
    if k > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = rank_and_limit(
            df,
            *group_cols,
            F.pmod(F.xxhash64(*df.columns), F.lit(get_shuffle_partitions(spark)))
        )
    return rank_and_limit(df, *group_cols)


def scalar_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return a global aggregate as a scalar subquery, for use in another DataFrame's expressions."""
    return df.agg(aggregate).scalar()
