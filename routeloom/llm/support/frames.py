"""DataFrame utilities that stay distributed regardless of input size or skew."""

import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from routeloom.session import configure
from routeloom.storage.scratch import Scratch

BROADCAST_BYTES = 32 << 20

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(rows: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """Materialize `rows` to shared storage and read them back, so the result survives executor loss.

    The data is kept for the lifetime of `scratch`, or of the application if none is given.
    Spark cleans up the upstream shuffle files.
    """
    spark = configure(rows.sparkSession)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return (scratch or Scratch(spark)).keep(rows)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)


def total(rows: DataFrame, value: Column | str) -> int:
    return rows.agg(F.sum(value)).first()[0] or 0


def broadcast_if_small(rows: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Compute the size of a materialized join input, and broadcast it if it is at most `BROADCAST_BYTES`.

    Larger inputs use a shuffle join, where adaptive query execution splits skewed keys.
    """
    return (
        F.broadcast(rows) if total(rows, F.lit(row_bytes)) <= BROADCAST_BYTES else rows
    )


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def text_bytes(column: str = "text") -> Column:
    """Encode the text as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def text_digest(column: str = "text") -> Column:
    """Return a 16-byte digest of the text for use as a join key. Null and empty texts have the same digest."""
    return F.unhex(F.substring(F.sha2(text_bytes(column), 256), 1, 32))


def uniform_hash(*cols: Column | str) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(1 << 53)


def with_exclusive_prefix_sum(
    rows: DataFrame, name: str, value: Column, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add column `name` with the sum of `value` over all preceding rows in `order_by`, which must have no ties.

    Rows are range partitioned. Each partition is summed independently and offset by the total of earlier ones.
    """
    partition_col = temp_column_name()
    offset_col = temp_column_name()
    partitioned = stored(
        rows.repartitionByRange(*order_by).withColumn(
            partition_col, F.spark_partition_id()
        )
    )
    offsets, running_total = [], 0
    for partition_id, partition_sum in sorted(
        partitioned.groupBy(partition_col).agg(F.sum(value)).collect()
    ):
        offsets.append((partition_id, running_total))
        running_total += partition_sum
    window_spec = (
        Window.partitionBy(partition_col)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    joined = partitioned.join(
        F.broadcast(
            create_local_dataframe(
                rows, offsets, f"{partition_col} int, {offset_col} long"
            )
        ),
        partition_col,
    )
    return joined.withColumn(
        name, F.col(offset_col) + F.sum(value).over(window_spec) - value
    ).drop(partition_col, offset_col)


def create_local_dataframe(
    df: DataFrame, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame in `df`'s session via Arrow. Unlike a plain list, this needs no Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return df.sparkSession.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
