"""Helpers for building and running streaming jobs."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from routeloom.sources.streams import Stream
from routeloom.storage.versions import Marks
from routeloom.storage.warehouse import TableSpec, Warehouse


def run_available(
    job: Callable[..., DataStreamWriter],
    streams: Iterable[Stream],
    warehouse: Warehouse,
    *arguments
) -> None:
    """Run `job(df, warehouse, *arguments)` on the data added to each stream since its last run, then stop."""
    for df, source in streams:
        job(df, warehouse.following(source), *arguments).trigger(
            availableNow=True
        ).start().awaitTermination()


def for_each_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    checkpoint_name: str,
    process_batch: Callable[[DataFrame], None],
) -> DataStreamWriter:
    """Build a job that calls `process_batch` on each micro-batch. The last batch may be replayed after a restart."""
    writer = stream.writeStream.option(
        "checkpointLocation", warehouse.checkpoint(checkpoint_name)
    )
    return writer.foreachBatch(lambda batch_df, _: process_batch(batch_df))


def once_per_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    target_spec: TableSpec,
    process_batch: Callable[[DataFrame, Marks], None],
) -> DataStreamWriter:
    """Build a job that applies each micro-batch exactly once, for non-idempotent work such as incrementing counts.

    `process_batch` must commit the marks it receives together with its write to the `target_spec` table.
    They record the batch id, so a batch that is replayed after a restart is skipped.
    """
    mark_name = warehouse.progress_name("batch")

    def process_if_new(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > warehouse.table(target_spec).mark(mark_name, -1):
            process_batch(batch_df, {mark_name: batch_id})

    writer = stream.writeStream.option(
        "checkpointLocation", warehouse.checkpoint(target_spec.name)
    )
    return writer.foreachBatch(process_if_new)
