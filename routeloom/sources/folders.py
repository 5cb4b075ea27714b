"""Read directory trees of raw files into the same schemas as the input tables."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from routeloom.functions.agencies import path_agency
from routeloom.sources import zip_members
from routeloom.sources.feeds import CALENDAR_MEMBERS, CORE_MEMBERS
from routeloom.storage.scratch import materialize

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Hadoop's default local file system cannot open file names with a colon, such as departures_2025-11-19T10:52:40.json.
_RAW_LOCAL_FS_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def read_polled_files(
    reader: DataFrameReader | DataStreamReader, folder: str | list[str], pattern: str
) -> DataFrame:
    """Recursively read the polled files under `folder` that match `pattern`, as a batch or streaming DataFrame.

    The ingestion ID is a hash of the file's path and modification time, so it is stable across reads.
    """
    return _load_binary_files(reader, folder, pattern).select(
        F.xxhash64("path", "modificationTime").alias("ingestion_id"),
        F.col("modificationTime").alias("ingestion_timestamp"),
        F.col("path").alias("source_file"),
        F.col("content").cast("string").alias("raw_json"),
    )


def listing(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    return _load_binary_files(spark.read, folder, pattern).selectExpr(
        "path", "modificationTime AS modified_at", "length AS size"
    )


def read_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read every ZIP file and extracted member under `folder`, one row per file.

    For an extracted member, `loose_member` is its file name and the download metadata describes its folder.
    The agency is the folder name after gtfs/, and the download time is the latest modification time of its files.
    """
    members_df = _read_extracted_members(spark, folder)
    download_times_df = members_df.groupBy("path").agg(
        F.max("modificationTime").alias("modificationTime")
    )
    timestamped_df = members_df.drop("modificationTime").join(
        materialize(download_times_df), "path"
    )
    files_df = _load_binary_files(spark.read, folder, "*.zip").unionByName(
        timestamped_df, allowMissingColumns=True
    )
    return _to_feed_downloads(files_df, "loose_member")


def feed_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Like `read_feed_files`, but zip each folder's members (at most six) for jobs that need one archive per feed."""
    member_contents = F.map_from_entries(
        F.collect_list(F.struct("loose_member", "content"))
    )
    zip_udf = F.udf(zip_members.pack, "binary", useArrow=True)
    zipped_df = (
        _read_extracted_members(spark, folder)
        .groupBy("path")
        .agg(
            F.max("modificationTime").alias("modificationTime"),
            zip_udf(member_contents).alias("content"),
        )
    )
    return _to_feed_downloads(
        _load_binary_files(spark.read, folder, "*.zip")
        .drop("length")
        .unionByName(zipped_df)
    )


def _read_extracted_members(spark: SparkSession, folder: str) -> DataFrame:
    file_names = ",".join(
        member.file_name for member in (*CORE_MEMBERS, *CALENDAR_MEMBERS)
    )
    path_columns = {
        "loose_member": F.substring_index("path", "/", -1),
        "path": F.regexp_replace("path", "/[^/]*$", ""),
    }
    return _load_binary_files(spark.read, folder, f"{{{file_names}}}").withColumns(
        path_columns
    )


def _to_feed_downloads(files_df: DataFrame, *extra_columns: str) -> DataFrame:
    return files_df.select(
        F.col("path").alias("source_file"),
        path_agency("path").alias("agency"),
        F.col("path").alias("feed_url"),
        F.col("modificationTime").alias("fetched_at"),
        F.col("content").alias("zip_bytes"),
        *extra_columns,
    )


def _load_binary_files(
    reader: DataFrameReader | DataStreamReader, folder: str | list[str], pattern: str
) -> DataFrame:
    binary_reader = (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(**_RAW_LOCAL_FS_OPTIONS)
    )
    return binary_reader.options(pathGlobFilter=pattern, recursiveFileLookup=True).load(
        folder
    )
