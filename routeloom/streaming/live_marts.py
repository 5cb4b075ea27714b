"""Refresh marts incrementally from the stream of landed reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from routeloom.marts.refresh import ALL_MARTS, Mart, refresh_marts
from routeloom.raw.merges import merge_departures
from routeloom.storage.warehouse import Warehouse
from routeloom.streaming.running import for_each_batch


def keep_marts_current(
    landed: DataFrame, warehouse: Warehouse, marts: Sequence[Mart] = ALL_MARTS
) -> DataStreamWriter:
    """Build a job that merges each batch into the raw table and propagates the changes to the marts.

    A streaming aggregation cannot retract a superseded report or compute an exact median, and its
    watermark would drop late reports. This job handles out-of-order and arbitrarily late reports.
    """

    def process_batch(batch_df: DataFrame) -> None:
        merge_departures(warehouse, batch_df)
        refresh_marts(warehouse, marts)

    return for_each_batch(landed, warehouse, "live_marts", process_batch)
