"""A directory of versioned Parquet tables, organized by layer.

Plain Parquet has no MERGE, and overwriting a directory in place loses the table if the job fails. Each
change is therefore written to a new directory, and a small version manifest then lists the directories
that make up the table. Large tables are partitioned by date, and only affected partitions are rewritten.

    <root>/<layer>/<table>/data/<write>/part=<date>/*.parquet
    <root>/<layer>/<table>/versions/<number>.json

This module never deletes files; see `Warehouse.superseded_folders`.
"""

import hashlib
import logging
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from routeloom.functions.clock import epoch_date, midnight_before, utc_date
from routeloom.operators.joins import semi_join, approx_semi_join
from routeloom.session import configure
from routeloom.storage.location import Location
from routeloom.storage.scratch import Scratch
from routeloom.storage.versions import COMMITTED, Marks, Version, Versions

log = logging.getLogger(__name__)

_FIRST_PARTITION = date(2000, 1, 1)
_LAST_PARTITION = date(2100, 1, 1)
# Top-level directories that are not layers.
_FILES = "files"
_STREAMS = "_streams"
_COMMITS = "_commits"


@dataclass(frozen=True)
class TimePartitioning:
    """Partitions a table by the UTC day or week of a timestamp, date or epoch seconds column."""

    column: str
    weekly: bool = False
    is_epoch: bool = False

    def __call__(self) -> Column:
        day = epoch_date(self.column) if self.is_epoch else F.to_date(self.column)
        return F.trunc(day, "week") if self.weekly else day

    def is_from(self, day: date) -> Column:
        return F.col(self.column) >= (
            int(midnight_before(day, 0).timestamp()) if self.is_epoch else day
        )

    def start_of(self, day: date) -> date:
        return day - timedelta(day.weekday() if self.weekly else 0)


@dataclass(frozen=True)
class TableSpec:
    """A table definition.

    Attributes:
        schema: The declared schema. Defaults to the schema of the DataFrame being written.
        arrival: Name of the ingestion time column.
    """

    layer: str
    name: str
    schema: StructType | None = None
    key: tuple[str, ...] = ()
    partition: TimePartitioning | None = None
    arrival: str | None = None

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"


class TableSource(Protocol):
    """Read interface for reports: a `Warehouse`, or views that compute its tables from the inputs."""

    def read(self, spec: TableSpec, since: datetime | None = None) -> DataFrame:
        """Read a table, optionally filtered to rows ingested at or after `since`."""

    def read_from(self, spec: TableSpec, start_date: date) -> DataFrame:
        """Read the rows whose partitioning column is on or after `start_date`."""

    def stores(self, spec: TableSpec) -> bool:
        """Return whether a job has written the table to this source."""


@dataclass(frozen=True)
class Warehouse:
    root: Location
    open_transaction: str | None = None
    stream_source: str = ""

    @classmethod
    def at(cls, spark: SparkSession, path: str | None = None) -> "Warehouse":
        """Open the warehouse at `path`, or if omitted, an empty one that lasts until the application exits."""
        configure(spark)
        return cls(
            Scratch(spark).location if path is None else Location(spark, str(path))
        )

    @property
    def spark(self) -> SparkSession:
        return self.root.spark

    def table(self, spec: TableSpec) -> "Table":
        return Table(self, spec)

    def read(self, spec: TableSpec, since: datetime | None = None) -> DataFrame:
        table = self.table(spec)
        if since is None:
            return table.read()
        is_ingestion_partitioned = (
            spec.partition and spec.partition.column == spec.arrival
        )
        df = table.read(
            table.partitions_between(utc_date(since))
            if is_ingestion_partitioned
            else None
        )
        return df.filter(F.col(spec.arrival) >= since)

    def read_from(self, spec: TableSpec, start_date: date) -> DataFrame:
        table = self.table(spec)
        return table.read(table.partitions_between(start_date)).filter(
            spec.partition.is_from(start_date)
        )

    def stores(self, spec: TableSpec) -> bool:
        return self.table(spec).exists()

    def rebuild(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df` and return the stored result."""
        self.table(spec).overwrite(df)
        return self.read(spec)

    def create_layer(self, layer: str) -> None:
        (self.root / layer).make_folder()

    def files(self, name: str) -> Location:
        """Return a directory for plain files stored alongside the tables."""
        return self.root / _FILES / name

    def following(self, source: str) -> "Warehouse":
        """Return a copy scoped to the streaming `source`. Job progress is tracked separately per source."""
        return replace(self, stream_source=source)

    def progress_name(self, job: str) -> str:
        return f"{job}-{hashlib.sha256(self.stream_source.encode()).hexdigest()[:16]}"

    def checkpoint(self, job: str) -> str:
        """Return the checkpoint location for a streaming job that writes to this warehouse."""
        return (self.root / _STREAMS / self.progress_name(job)).uri

    @contextmanager
    def transaction(self) -> Iterator["Warehouse"]:
        """Yield a warehouse whose writes are committed atomically if the block succeeds."""
        if self.open_transaction:
            yield self
            return
        transaction_id = uuid.uuid4().hex
        yield replace(self, open_transaction=transaction_id)
        (self.root / _COMMITS / transaction_id).publish_text(COMMITTED)

    def tables(self) -> list["Table"]:
        """Return all existing tables, sorted by layer and name."""
        return [table for table in self._ever_written() if table.exists()]

    def create_views(self) -> None:
        """Register a snapshot of each table as the temporary view `<layer>_<name>`, and `<name>` if that is unique."""
        tables = self.tables()
        names = [table.spec.name for table in tables]
        for table in tables:
            df = table.read()
            df.createOrReplaceTempView(f"{table.spec.layer}_{table.spec.name}")
            if names.count(table.spec.name) == 1:
                df.createOrReplaceTempView(table.spec.name)

    def superseded_folders(self) -> list[str]:
        """Return data directories no longer referenced by any table. They may be deleted while no job is running."""
        tables = self._ever_written()
        referenced_paths = {path for table in tables for path in table.folders()}
        written_paths = (path for table in tables for path in table.written_folders())
        return [
            (self.root / path).uri
            for path in written_paths
            if path not in referenced_paths
        ]

    def _ever_written(self) -> list["Table"]:
        layers = [layer for layer in self.root.names() if layer != _FILES]
        return [
            self.table(TableSpec(layer, name))
            for layer in layers
            for name in (self.root / layer).names()
        ]


class Table:
    """A job's table handle with optimistic concurrency: a write fails if another job has written since this one read."""

    def __init__(self, warehouse: Warehouse, spec: TableSpec):
        self.warehouse = warehouse
        self.spec = spec
        root = warehouse.root
        table_dir = f"{spec.layer}/{spec.name}"
        self._data = f"{table_dir}/data"
        self._versions = Versions(
            root / table_dir / "versions", root / _COMMITS, warehouse.open_transaction
        )
        self._version_read: int | None = None

    def exists(self) -> bool:
        return self._versions.current().schema is not None

    def is_empty(self) -> bool:
        return not self.folders()

    def version(self) -> int:
        """Return the current version number, which starts at 0 and increases with every change."""
        return self._versions.current().number

    def mark(self, name: str, default: int | None = None) -> int | None:
        return self._versions.current().marks.get(name, default)

    def folders(self) -> list[str]:
        return self._versions.current().folders

    def written_folders(self) -> list[str]:
        write_ids = (self.warehouse.root / self._data).names()
        return [
            path
            for write_id in write_ids
            for path in self._folders_of(f"{self._data}/{write_id}")
        ]

    def partitions(self) -> set[str]:
        return {_partition_name(path) for path in self.folders()}

    def partitions_between(
        self, start_date: date, end_date: date = date.max
    ) -> set[str]:
        """Return the partitions that may contain rows in the inclusive date range."""
        lower = min(self.spec.partition.start_of(start_date), _LAST_PARTITION)
        upper = max(end_date, _FIRST_PARTITION)
        return {
            name
            for name in self.partitions()
            if lower <= date.fromisoformat(name) <= upper
        }

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the partitions that `df` maps to, collecting only one short name per week or day."""
        return _collect_partition_names(df.select(self._partition().alias("part")))

    def partitions_holding(
        self, keys: DataFrame, *, unique: bool = False, where: Column | None = None
    ) -> set[str]:
        """Return the partitions containing a row that matches `keys` on all of its columns.

        See `semi_join` for `unique`. `where` narrows the scan and must not filter out any matching row.
        """
        if self.is_empty():
            return set()
        df = self.read() if where is None else self.read().filter(where)
        existing_keys = df.select(*keys.columns, self._partition().alias("part"))
        # Non-key columns, such as a feed id, can be heavily skewed, so deduplicate them before the join.
        is_table_key = tuple(keys.columns) == self.spec.key
        candidates = (
            approx_semi_join(existing_keys, keys)
            if is_table_key
            else existing_keys.distinct()
        )
        return _collect_partition_names(semi_join(candidates, keys, unique=unique))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later writes do not affect the result."""
        return self._scan(*self._to_read(partitions))

    def read_keys(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read only the key columns. Directories without them are skipped and represented by a single null key."""
        current, paths = self._to_read(partitions)
        keyless = set(current.keyless).intersection(paths)
        keys = self._scan(
            current, [path for path in paths if path not in keyless]
        ).select(*self.spec.key)
        null_key = self.warehouse.spark.range(1, numPartitions=1).select()
        return keys.unionByName(null_key, allowMissingColumns=True) if keyless else keys

    def written_since(self, version: int) -> DataFrame:
        """Read the rows added after `version`, along with any older rows rewritten since."""
        current = self._versions.current()
        previous_paths = set(self._versions.load(version).folders)
        return self._scan(
            current, [path for path in current.folders if path not in previous_paths]
        )

    def create(self) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        if not self.exists():
            self._versions.publish(
                replace(self._versions.draft(), schema=self.spec.schema.jsonValue())
            )

    def append(self, df: DataFrame, marks: Marks | None = None) -> None:
        """Append `df` without a shuffle. Best suited to rows ingested at about the same time."""
        self._change((), self._placed(df), marks)

    def overwrite(self, df: DataFrame, marks: Marks | None = None) -> None:
        self.rewrite(self.partitions(), df, marks)

    def rewrite(
        self, partitions: Collection[str], df: DataFrame, marks: Marks | None = None
    ) -> None:
        """Atomically truncate `partitions` and insert `df`, whose rows may belong to any partition."""
        output_df = self._placed(df)
        # Rebalancing compacts each partition into well-sized files and splits oversized partitions.
        self._change(
            partitions,
            output_df.hint("rebalance", "part") if self.spec.partition else output_df,
            marks,
        )

    def move_to(self, layer: str) -> None:
        """Move the table to another layer without copying its data."""
        with self.warehouse.transaction() as txn:
            source = txn.table(self.spec)
            target = txn.table(replace(self.spec, layer=layer))
            if target.exists():
                raise FileExistsError(f"{target.spec} exists already")
            source_version = source._versions.draft()
            target._versions.publish(
                replace(source_version, number=target._versions.draft().number)
            )
            source._versions.publish(Version(source_version.number))

    def _partition(self) -> Column:
        if self.spec.partition is None:
            return F.lit("all")
        # Clamp null and out-of-range dates to the first or last partition so bad data cannot create unbounded partitions.
        return F.least(
            F.greatest(self.spec.partition(), F.lit(_FIRST_PARTITION)),
            F.lit(_LAST_PARTITION),
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        """Cast `df` to the declared schema and add the `part` partition column. Missing columns read back as null."""
        if self.spec.schema is not None:
            present_fields = [
                field for field in self.spec.schema if field.name in df.columns
            ]
            df = df.select(
                *(F.col(field.name).cast(field.dataType) for field in present_fields)
            )
        return df.withColumn("part", self._partition())

    def _change(
        self, dropped_partitions: Collection[str], df: DataFrame, marks: Marks | None
    ) -> None:
        before = self._versions.draft(based_on=self._version_read)
        write_dir = f"{self._data}/{uuid.uuid4().hex}"
        df.write.partitionBy("part").parquet((self.warehouse.root / write_dir).uri)
        retained_paths = [
            path
            for path in before.folders
            if _partition_name(path) not in dropped_partitions
        ]
        new_paths = self._folders_of(write_dir)
        schema = self.spec.schema or df.drop("part").schema
        keyless = [
            path
            for path in before.keyless
            if _partition_name(path) not in dropped_partitions
        ]
        if self.spec.key and set(self.spec.key).isdisjoint(df.columns):
            keyless += new_paths
        marks = before.marks | (marks or {})
        after = replace(
            before,
            schema=schema.jsonValue(),
            folders=retained_paths + new_paths,
            marks=marks,
            keyless=keyless,
        )
        if after != before:
            self._versions.publish(after)
            log.info(
                "Wrote version %d of %s: %d new folders, %d kept",
                after.number,
                self.spec,
                len(new_paths),
                len(retained_paths),
            )
        self._version_read = None

    def _folders_of(self, write_dir: str) -> list[str]:
        return [
            f"{write_dir}/{name}" for name in (self.warehouse.root / write_dir).names()
        ]

    def _to_read(self, partitions: Collection[str] | None) -> tuple[Version, list[str]]:
        current = self._versions.current()
        if self._version_read is None:
            self._version_read = current.number
        return current, [
            path
            for path in current.folders
            if partitions is None or _partition_name(path) in partitions
        ]

    def _scan(self, version: Version, paths: list[str]) -> DataFrame:
        schema = (
            StructType.fromJson(version.schema) if version.schema else self.spec.schema
        )
        if schema is None:
            raise FileNotFoundError(f"{self.spec} has not been built")
        spark = self.warehouse.spark
        root = self.warehouse.root
        if not paths:
            return spark.createDataFrame([], schema).limit(0)
        return spark.read.schema(schema).parquet(*((root / path).uri for path in paths))


def _collect_partition_names(df: DataFrame) -> set[str]:
    return {
        name
        for (name,) in df.select("part")
        .distinct()
        .selectExpr("CAST(part AS string)")
        .collect()
    }


def _partition_name(path: str) -> str:
    return path.rpartition("=")[2]
