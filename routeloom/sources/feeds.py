"""Parse downloaded GTFS archives into typed landing rows.

ZIP files are not splittable, so each is decompressed by a single task. That task only validates the
archive and splits its members into text blocks. The blocks are then shuffled, so that even the
largest feed is parsed, cast and written in parallel across the cluster.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import MapType, StructField, StructType

from routeloom import schemas
from routeloom.functions.basics import or_else
from routeloom.functions.keys import feed_id
from routeloom.functions.numbers import read_double, read_int
from routeloom.schemas import BOOLEAN, STRING, TIMESTAMP, array_of, record
from routeloom.sources import zip_members


class ArchiveMember(NamedTuple):
    file_name: str
    columns: StructType


STOPS = ArchiveMember("stops.txt", schemas.GTFS_STOPS)
ROUTES = ArchiveMember("routes.txt", schemas.GTFS_ROUTES)
TRIPS = ArchiveMember("trips.txt", schemas.GTFS_TRIPS)
STOP_TIMES = ArchiveMember("stop_times.txt", schemas.GTFS_STOP_TIMES)
CALENDAR = ArchiveMember("calendar.txt", schemas.GTFS_CALENDAR)
CALENDAR_DATES = ArchiveMember("calendar_dates.txt", schemas.GTFS_CALENDAR_DATES)
CORE_MEMBERS = (STOPS, ROUTES, TRIPS, STOP_TIMES)
CALENDAR_MEMBERS = (CALENDAR, CALENDAR_DATES)

# Defaults for missing or unparseable numbers. All other numeric columns default to null.
NUMERIC_DEFAULTS = {
    "location_type": 0,
    "stop_sequence": 0,
    "pickup_type": 0,
    "drop_off_type": 0,
    "timepoint": 1,
}
# Landing column name -> CSV header name, where they differ.
HEADER_NAMES = {"exception_date": "date"}

DOWNLOAD_SCHEMA = record(
    source_file=STRING,
    agency=STRING,
    feed_id=STRING,
    service_date=STRING,
    loaded_at=TIMESTAMP,
)
_BLOCK_SCHEMA = record(
    readable=BOOLEAN, member=STRING, header=array_of(STRING), block=STRING
)
_BLOCKS_PER_BATCH = 256


def unpack_archives(archives: DataFrame, members: Sequence[ArchiveMember]) -> DataFrame:
    """Return a `readable` status row per archive and, if it is readable, one row per `block` of each `member`.

    An archive is readable if it is a valid ZIP whose core members and `members`, where present, are
    UTF-8. Every row includes the `DOWNLOAD_SCHEMA` columns. An input row with `loose_member` set
    contains only that extracted file, and is validated independently.
    """
    requested_members = [member.file_name for member in members]
    text_members = [member.file_name for member in (*CORE_MEMBERS, *members)]
    schema = record(DOWNLOAD_SCHEMA, _BLOCK_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def iter_archive_rows(content: bytes, loose_member: str | None) -> Iterator[dict]:
        archive = zip_members.open_validated_archive(
            content, text_members, loose_member
        )
        yield {"readable": archive is not None}
        for member in requested_members if archive else ():
            for header, block in zip_members.iter_csv_blocks(archive, member):
                yield {
                    "readable": True,
                    "member": member,
                    "header": header,
                    "block": block,
                }

    def split_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered_rows, buffered_size = [], 0
        for download in (
            arrow_row.as_py()
            for batch in batches
            for arrow_row in batch.to_struct_array()
        ):
            for row in iter_archive_rows(
                download.pop("zip_bytes"), download.pop("loose_member", None)
            ):
                buffered_rows.append(download | row)
                buffered_size += len(row.get("block", ""))
                if buffered_size >= zip_members.BLOCK_SIZE:
                    yield pa.RecordBatch.from_pylist(buffered_rows, arrow_schema)
                    buffered_rows, buffered_size = [], 0
        yield pa.RecordBatch.from_pylist(buffered_rows, arrow_schema)

    return archives.select(
        "source_file",
        "agency",
        feed_id("agency", "fetched_at").alias("feed_id"),
        F.date_format("fetched_at", "yyyy-MM-dd").alias("service_date"),
        F.col("fetched_at").alias("loaded_at"),
        *(name for name in ("zip_bytes", "loose_member") if name in archives.columns),
    ).mapInArrow(split_into_blocks, schema)


def parse_landing_rows(unpacked_df: DataFrame, member: ArchiveMember) -> DataFrame:
    """Parse one member's CSV blocks into typed rows with download metadata, matching columns by header name."""
    column_names = member.columns.names
    metadata_names = DOWNLOAD_SCHEMA.names
    header_names = [HEADER_NAMES.get(name, name) for name in column_names]

    def parse_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each batch returned to Spark has a fixed overhead, so combine small members into larger batches.
        buffered_batches, buffered_size = [], 0
        for arrow_row in (
            arrow_row for batch in batches for arrow_row in batch.to_struct_array()
        ):
            block = arrow_row["block"].as_py()
            data_arrays = zip_members.parse_csv_block(
                arrow_row["header"].as_py(), block, header_names
            )
            metadata_arrays = [
                pa.repeat(arrow_row[name], len(data_arrays[0]))
                for name in metadata_names
            ]
            buffered_batches.append(
                pa.record_batch(
                    data_arrays + metadata_arrays, column_names + metadata_names
                )
            )
            buffered_size += len(block)
            if (
                buffered_size >= zip_members.BLOCK_SIZE
                or len(buffered_batches) == _BLOCKS_PER_BATCH
            ):
                yield from pa.Table.from_batches(
                    buffered_batches
                ).combine_chunks().to_batches()
                buffered_batches, buffered_size = [], 0
        if buffered_batches:
            yield from pa.Table.from_batches(
                buffered_batches
            ).combine_chunks().to_batches()

    blocks_df = unpacked_df.where(F.col("member") == member.file_name).select(
        *metadata_names, "header", "block"
    )
    # Use a fixed partition count: AQE coalesces by byte size and would put thousands of small members in one task.
    repartitioned_df = blocks_df.repartition(
        blocks_df.sparkSession.sparkContext.defaultParallelism, "source_file", "block"
    )
    parsed_df = repartitioned_df.mapInArrow(
        parse_blocks,
        record(record(**dict.fromkeys(column_names, STRING)), DOWNLOAD_SCHEMA),
    )
    source_file, *other_metadata_names = metadata_names
    return parsed_df.select(
        source_file,
        *(_cast_column(field).alias(field.name) for field in member.columns),
        *other_metadata_names,
    )


def list_archive_members() -> Column:
    """List the member names in `zip_bytes` without decompressing. Returns null if the ZIP directory is unreadable."""

    @F.arrow_udf("array<string>")
    def list_members(contents: pa.Array) -> pa.Array:
        archives = (zip_members.open_archive(content.as_py()) for content in contents)
        return pa.array(
            [archive and archive.namelist() for archive in archives],
            pa.list_(pa.string()),
        )

    # Mark the UDF nondeterministic so the optimizer does not duplicate it in every filter on its result.
    return list_members.asNondeterministic()("zip_bytes")


def unpack_to_nested_columns(
    archives: DataFrame, row_limits: Mapping[str, int | None]
) -> DataFrame:
    """Replace `zip_bytes` with one array column per member in `row_limits`, holding its rows as column-to-value maps.

    `row_counts` holds each member's total row count, regardless of its limit.
    """
    member_types = dict.fromkeys(row_limits, array_of(MapType(STRING, STRING)))
    schema = record(
        schemas.drop_fields(archives.schema, "zip_bytes"),
        **member_types,
        row_counts=MapType(STRING, schemas.LONG),
    )
    arrow_schema = to_arrow_schema(schema)

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (
            arrow_row.as_py()
            for batch in batches
            for arrow_row in batch.to_struct_array()
        ):
            archive = zip_members.open_validated_archive(row.pop("zip_bytes"))
            row_counts = row["row_counts"] = {}
            for name, limit in row_limits.items():
                row[name], row_counts[name] = (
                    zip_members.read_csv_records(archive, f"{name}.txt", limit)
                    if archive
                    else ([], 0)
                )
            # Feeds are many times larger once unpacked, so yield each before opening the next to limit memory use.
            yield pa.RecordBatch.from_pylist([row], arrow_schema)

    return archives.mapInArrow(unpack_batches, schema)


def _cast_column(field: StructField) -> Column:
    if field.dataType == STRING:
        return F.col(field.name)
    parse_number = read_int if field.dataType == schemas.INT else read_double
    return or_else(parse_number(field.name), NUMERIC_DEFAULTS.get(field.name))
