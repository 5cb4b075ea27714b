"""Shared helpers for streaming sources."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

# By default, Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "100000d"


class Stream(NamedTuple):
    """A streaming DataFrame and the source name under which jobs checkpoint their progress."""

    rows: DataFrame
    source: str


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader that accepts files of any age, at most `files_per_batch` per micro-batch."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
