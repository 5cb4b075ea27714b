"""Temporary storage for intermediate results that survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from routeloom.storage.location import Location


class Scratch:
    """A new folder inside the cluster's shared `spark.checkpoint.dir`.

    It is removed at the end of a `with` block, or else when the application ends.
    """

    def __init__(self, spark: SparkSession):
        self.location = (
            Location(spark, _get_checkpoint_dir(spark))
            / f"routeloom-{uuid.uuid4().hex}"
        )
        self._file_system, self._path = self.location.resolve()
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)

    def keep(self, rows: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Write `rows` to Parquet and read them back, truncating the lineage and providing size statistics."""
        path = (self.location / uuid.uuid4().hex).uri
        rows.write.parquet(path, partitionBy=partition_by)
        return self.location.spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in scratch storage for the lifetime of the application."""
    return Scratch(rows.sparkSession).keep(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for a block that runs several actions on them. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="routeloom-"))
    return sc.getCheckpointDir()
