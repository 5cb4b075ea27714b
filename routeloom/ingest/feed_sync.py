"""Daily feed sync: validate downloaded archives, store the valid ones, and record every result."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom import tables
from routeloom.functions.basics import first_match
from routeloom.ingest.feed_store import store_archives
from routeloom.operators.joins import lookup_join
from routeloom.sources import feeds
from routeloom.storage.merge import replace_matching
from routeloom.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

REQUIRED_FILES = sorted(member.file_name for member in feeds.CORE_MEMBERS)
CALENDAR_FILES = [member.file_name for member in feeds.CALENDAR_MEMBERS]


def validate_archives(archives: DataFrame) -> DataFrame:
    """Validate each archive using only its ZIP signature and member list."""
    is_zip = (F.length("zip_bytes") >= 4) & (
        F.substring("zip_bytes", 1, 2) == F.lit(b"PK")
    )
    missing_members = F.array_except(F.lit(REQUIRED_FILES), "members")
    error_code = first_match(
        [
            (~is_zip, "not_zip"),
            (F.isnull("members"), "bad_zip"),
            (F.size(missing_members) > 0, "missing_members"),
        ]
    )
    text_file_count = F.size(F.filter("members", lambda name: name.endswith(".txt")))
    return archives.withColumn(
        "members", F.when(is_zip, feeds.list_archive_members())
    ).select(
        *archives.columns,
        F.to_date("fetched_at").alias("sync_date"),
        F.when(error_code.isNull(), "success").otherwise("error").alias("status"),
        error_code.alias("problem"),
        F.array_join(missing_members, ",").alias("missing_members"),
        F.arrays_overlap("members", F.lit(CALENDAR_FILES)).alias("has_calendar"),
        F.when(error_code.isNull(), text_file_count)
        .otherwise(0)
        .alias("extracted_files"),
    )


def sync_feeds(warehouse: Warehouse, archives: DataFrame) -> None:
    """Write valid archives to the warehouse's `gtfs` file location and record every validation result."""
    results = validate_archives(archives)
    metadata_columns = (
        "agency",
        "feed_url",
        "source_file",
        "fetched_at",
        "has_calendar",
    )
    # Two downloads for an agency can share a timestamp, so the name includes a hash of the source file name.
    stored_name = F.format_string(
        "feed_%s_%.12s", F.date_format("fetched_at", "HH-mm-ss"), F.md5("source_file")
    )
    results.filter("status = 'success'").select(
        "agency",
        "zip_bytes",
        F.date_format("fetched_at", "'year='yyyy/'month='MM/'day='dd").alias(
            "day_folder"
        ),
        stored_name.alias("stored_name"),
        F.to_json(F.struct(*metadata_columns)).alias("description"),
    ).foreachPartition(
        partial(store_archives, root_uri=warehouse.files("gtfs").qualified_uri())
    )

    table = warehouse.table(tables.FEED_SYNCS)
    replace_matching(table, archives.select("source_file"), results.drop("zip_bytes"))
    missing_calendar_count = (
        table.read().filter("status = 'success' AND NOT has_calendar").count()
    )
    if missing_calendar_count:
        log.warning(
            "%d stored feeds have no calendar, so their trips run on no known date",
            missing_calendar_count,
        )


def with_run_status(results: DataFrame) -> DataFrame:
    """Add `run_status`, the overall status of all archives with the same sync date."""
    succeeded = F.col("status") == "success"
    run_status = first_match(
        [(F.bool_and(succeeded), "success"), (F.bool_or(succeeded), "partial_success")],
        "error",
    )
    return lookup_join(
        results,
        results.groupBy("sync_date").agg(run_status.alias("run_status")),
        ["sync_date"],
    )
