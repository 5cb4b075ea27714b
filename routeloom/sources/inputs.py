"""Batch and streaming readers for the jobs' input directory.

The directory can contain any table in `schemas.INPUT_TABLES`, as a `<name>.parquet` file or folder.
Downloads and polled documents can instead be stored as raw files:

    feed_archives/gtfs/<agency>/**/*.zip, or folders of extracted members
    departure_files/**/departures_*.json
    stop_files/**/stops_*.json
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from routeloom.schemas import INPUT_TABLES
from routeloom.session import configure
from routeloom.sources import folders
from routeloom.sources.streams import Stream, file_stream_reader
from routeloom.storage.location import Location

# Default reference time for the named queries. It is fixed to keep their results reproducible;
# the CLI passes the current time instead.
DEFAULT_NOW = datetime(2025, 12, 1, 18, tzinfo=UTC)

_POLL_PATTERNS = {"departure_files": "departures_*.json", "stop_files": "stops_*.json"}


class Inputs:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = Location(spark, str(folder))

    def has(self, name: str) -> bool:
        return self._table(name).exists() or self._is_tree(name)

    def read(self, name: str) -> DataFrame:
        if not self._is_tree(name):
            return self.spark.read.schema(INPUT_TABLES[name]).parquet(
                self._table(name).uri
            )
        if name in _POLL_PATTERNS:
            return folders.read_polled_files(
                self.spark.read, (self.folder / name).uri, _POLL_PATTERNS[name]
            )
        return folders.feed_archives(self.spark, (self.folder / name).uri)

    def downloads(self) -> DataFrame:
        """Read the feed archives as input for `feeds.unpack_archives`. Extracted members remain separate files."""
        if self._is_tree("feed_archives"):
            return folders.read_feed_files(
                self.spark, (self.folder / "feed_archives").uri
            )
        return self.read("feed_archives")

    def listing(self, name: str) -> DataFrame:
        """List `path`, `modified_at` and `size` for a table's files or for raw polled files, without opening them."""
        if self._is_tree(name):
            return folders.listing(
                self.spark, (self.folder / name).uri, _POLL_PATTERNS[name]
            )
        return folders.listing(self.spark, self._table(name).uri, "*")

    def read_files(self, name: str, paths: Sequence[str]) -> DataFrame:
        """Read a subset of the files returned by `listing`."""
        if not paths:
            return self.read(name).limit(0)
        # Treat paths literally, even if they contain glob characters.
        reader = self.spark.read.option("__globPaths__", False)
        if self._is_tree(name):
            return folders.read_polled_files(reader, list(paths), _POLL_PATTERNS[name])
        if self._table(name).is_folder():
            reader = reader.option("basePath", self._table(name).uri)
        df = reader.schema(INPUT_TABLES[name]).parquet(*paths)
        return self._dealt_out(df, len(paths)) if name in _POLL_PATTERNS else df

    def stream(self, name: str, files_per_batch: int | None = None) -> Stream:
        """Read a table as a stream that also picks up files added later, regardless of their age."""
        reader = file_stream_reader(self.spark, files_per_batch)
        if name in _POLL_PATTERNS and self._is_tree(name):
            source_dir = self.folder / name
            return Stream(
                folders.read_polled_files(reader, source_dir.uri, _POLL_PATTERNS[name]),
                source_dir.qualified_uri(),
            )
        # File streams require a directory or a glob. The braces make this a glob, so single-file tables work too.
        df = reader.schema(INPUT_TABLES[name]).parquet(
            (self.folder / f"{{{name}}}.parquet").uri
        )
        return Stream(df, self._table(name).qualified_uri())

    def documents(self, name: str) -> DataFrame:
        """Read JSON documents or archives, repartitioning if needed because parsing costs far more than scanning."""
        df = self.read(name)
        return self._dealt_out(df, len(df.inputFiles()))

    def document_stream(self, name: str, files_per_batch: int | None = None) -> Stream:
        df, source_uri = self.stream(name, files_per_batch)
        return Stream(
            self._dealt_out(df, len(self.read(name).inputFiles())), source_uri
        )

    def _dealt_out(self, df: DataFrame, num_files: int) -> DataFrame:
        """Repartition across all cores if there are fewer input files than cores."""
        num_cores = self.spark.sparkContext.defaultParallelism
        id_column = df.columns[0]
        return df.repartition(num_cores, id_column) if num_files < num_cores else df

    def _table(self, name: str) -> Location:
        return self.folder / f"{name}.parquet"

    def _is_tree(self, name: str) -> bool:
        """Return whether the input is a directory of raw files. A Parquet table takes precedence if both exist."""
        supports_raw_files = name in ("feed_archives", *_POLL_PATTERNS)
        return (
            supports_raw_files
            and not self._table(name).exists()
            and (self.folder / name).exists()
        )
