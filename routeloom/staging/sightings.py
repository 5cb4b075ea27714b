"""Tables that hold the latest observation per key from the polled files."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom.operators.dedup import last_per_key
from routeloom.operators.joins import anti_join
from routeloom.sources.documents import FILE_ORDER
from routeloom.storage.merge import get_high_watermark, find_existing_partitions, upsert
from routeloom.storage.scratch import Scratch
from routeloom.storage.warehouse import TableSpec, Warehouse


@dataclass(frozen=True)
class PolledModel:
    """Defines how a table is built from polled files.

    The key determines the partition, so a merge reads only the partitions it writes to.

    Attributes:
        source: Name of the input that holds the polled files.
        sightings: Flattens files into one row per observation.
        order: Columns that sort observations from earliest to latest.
        origin: Identifies this model's rows in a shared table. Keys from other origins are left unchanged.
    """

    table: TableSpec
    source: str
    sightings: Callable[[DataFrame], DataFrame]
    order: tuple[str, ...] = (*FILE_ORDER, "place_in_file")
    origin: str | None = None

    def rows(self, files: DataFrame) -> DataFrame:
        """Return the latest observation per key in `files`, without writing to the table."""
        return last_per_key(self.sightings(files), self.table.key, self.order)

    def merge(self, warehouse: Warehouse, files: DataFrame) -> None:
        """Upsert the observations in `files`, regardless of ingestion time."""
        table = warehouse.table(self.table)
        observations = self.sightings(files)
        if table.is_empty():
            upsert(table, observations, self.order)
            return
        with Scratch(warehouse.spark) as scratch:
            observations = scratch.keep(observations)
            partitions = find_existing_partitions(table, observations)
            if self.origin:
                other_origin_df = table.read(partitions).filter(
                    F.col("origin") != self.origin
                )
                observations = anti_join(
                    observations, other_origin_df.select(*self.table.key)
                )
            upsert(table, observations, self.order, partitions=partitions)

    def merge_newer(self, warehouse: Warehouse, files: DataFrame) -> None:
        """Incrementally upsert the files ingested since the last run.

        Ingestion timestamps can tie across runs, so files exactly at the high watermark are reprocessed.
        """
        table = warehouse.table(self.table)
        high_watermark = get_high_watermark(table)
        new_files = (
            files
            if high_watermark is None
            else files.filter(F.col("ingestion_timestamp") >= high_watermark)
        )
        upsert(
            table,
            self.sightings(new_files),
            self.order,
            partitions=find_existing_partitions(table, new_files),
        )
