"""Load timetable archives into the landing tables."""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom import tables
from routeloom.functions.agencies import path_agency
from routeloom.functions.clock import dashed_date
from routeloom.functions.keys import feed_id
from routeloom.ingest.rejects import report_files
from routeloom.operators.dedup import last_per_key
from routeloom.operators.joins import (
    lookup_join,
    semi_join,
    anti_join,
    build_pushdown_filter,
)
from routeloom.session import run_concurrently
from routeloom.sources import feeds
from routeloom.storage.merge import replace_matching
from routeloom.storage.scratch import Scratch
from routeloom.storage.warehouse import Warehouse

INITIAL_LOAD_DATE = date(2025, 8, 1)
# Default stop time limit for a nested feed row, which serves as a preview. Other members are stored in full.
PREVIEW_STOP_TIMES = 1_000

_LANDING_TABLES = {
    feeds.STOPS: tables.LANDING_STOPS,
    feeds.ROUTES: tables.LANDING_ROUTES,
    feeds.TRIPS: tables.LANDING_TRIPS,
    feeds.STOP_TIMES: tables.LANDING_STOP_TIMES,
    feeds.CALENDAR: tables.FEED_CALENDAR,
    feeds.CALENDAR_DATES: tables.FEED_CALENDAR_DATES,
}
_DOWNLOAD_ORDER = ("loaded_at", "source_file")


def plan_loads(
    archives: DataFrame,
    history: DataFrame,
    landed_stops: DataFrame,
    initial_date: date = INITIAL_LOAD_DATE,
) -> DataFrame:
    """Plan each archive's load action and start date without opening it, skipping agencies that already have stops."""
    stop_counts = landed_stops.groupBy("agency").agg(F.count("*").alias("landed_stops"))
    resume_dates = history.select(
        "feed_id", F.date_add(dashed_date("last_load_date"), 1).alias("next_date")
    )
    downloads = archives.select(
        "source_file", "agency", feed_id("agency", "fetched_at").alias("feed_id")
    )
    is_new_agency = F.isnull("landed_stops")
    return lookup_join(
        lookup_join(downloads, stop_counts, ["agency"]), resume_dates, ["feed_id"]
    ).select(
        *downloads.columns,
        F.zeroifnull("landed_stops").alias("landed_stops"),
        F.when(is_new_agency, "load").otherwise("skip").alias("load_action"),
        F.when(is_new_agency, F.greatest("next_date", F.lit(initial_date))).alias(
            "start_date"
        ),
    )


def load_feeds(
    warehouse: Warehouse, archives: DataFrame, skip_landed: bool = True
) -> None:
    """Load the four core archive members into the landing tables and update the load history.

    With `skip_landed`, an agency's archives are loaded in download order only until it has
    stops. The four landing tables and the history are updated atomically.
    """
    for spec in (*tables.LANDING_TIMETABLE, tables.LOAD_HISTORY):
        warehouse.table(spec).create()
    versions_before = [
        (spec, warehouse.table(spec).version()) for spec in tables.LANDING_TIMETABLE
    ]
    with Scratch(warehouse.spark) as scratch, warehouse.transaction() as txn:
        if skip_landed:
            # Materialize the agency list so Spark knows its size and, if it is small, avoids shuffling the archives.
            landed_agencies = scratch.keep(
                warehouse.read(tables.LANDING_STOPS).select("agency").distinct()
            )
            archives = anti_join(archives, landed_agencies)
        unpacked = scratch.keep(
            feeds.unpack_archives(archives, feeds.CORE_MEMBERS), partition_by="member"
        )
        downloads = scratch.keep(
            _get_latest_per_feed(
                _select_downloads_through_first_stops(unpacked)
                if skip_landed
                else _filter_readable_downloads(unpacked)
            )
        )
        _replace_feeds(txn, unpacked, downloads, feeds.CORE_MEMBERS)
        written_dfs = [
            txn.table(spec).written_since(version) for spec, version in versions_before
        ]
        replace_matching(
            txn.table(tables.LOAD_HISTORY),
            downloads.select("feed_id"),
            _build_load_history(downloads, written_dfs),
        )


def reload_members(
    warehouse: Warehouse, archives: DataFrame, members: Sequence[feeds.ArchiveMember]
) -> None:
    """Reload `members` from each feed's latest readable archive, including feeds that are already loaded."""
    with Scratch(warehouse.spark) as scratch, warehouse.transaction() as txn:
        unpacked = scratch.keep(
            feeds.unpack_archives(archives, members), partition_by="member"
        )
        _replace_feeds(
            txn,
            unpacked,
            scratch.keep(_get_latest_per_feed(_filter_readable_downloads(unpacked))),
            members,
        )


def load_nested_feeds(
    warehouse: Warehouse,
    archives: DataFrame,
    dry_run: bool = False,
    max_stop_times: int | None = PREVIEW_STOP_TIMES,
) -> DataFrame:
    """Store each archive as one row with its members as array columns, and return the table.

    Each row holds the first `max_stop_times` stop times (all if None) and always their total count.
    A dry run returns the rows without writing them.
    """
    row_limits = {
        "routes": None,
        "stops": None,
        "trips": None,
        "stop_times": max_stop_times,
        "calendar": None,
    }
    archives_with_metadata = archives.select(
        "source_file",
        path_agency("source_file").alias("path_agency"),
        F.length("zip_bytes").cast("long").alias("file_size_bytes"),
        "fetched_at",
        "zip_bytes",
    )
    nested_feeds = feeds.unpack_to_nested_columns(archives_with_metadata, row_limits)
    if dry_run:
        return nested_feeds
    replace_matching(
        warehouse.table(tables.RAW_FEEDS), archives.select("source_file"), nested_feeds
    )
    return warehouse.read(tables.RAW_FEEDS)


def _filter_readable_downloads(unpacked: DataFrame) -> DataFrame:
    """Return the downloads whose files are all readable."""
    files_by_download = unpacked.filter("member IS NULL").groupBy(
        *feeds.DOWNLOAD_SCHEMA.names
    )
    return (
        files_by_download.agg(F.every("readable").alias("readable"))
        .filter("readable")
        .drop("readable")
    )


def _select_downloads_through_first_stops(unpacked: DataFrame) -> DataFrame:
    """Return each agency's readable downloads up to and including the first with stops, or all if none has stops."""
    sort_key = F.struct(*_DOWNLOAD_ORDER)
    downloads = _filter_readable_downloads(unpacked)
    with_stops = semi_join(
        downloads,
        unpacked.filter(F.col("member") == feeds.STOPS.file_name).select("source_file"),
    )
    cutoffs = with_stops.groupBy("agency").agg(F.min(sort_key).alias("first"))
    return (
        lookup_join(downloads, cutoffs, ["agency"])
        .filter(sort_key <= F.coalesce("first", sort_key))
        .drop("first")
    )


def _get_latest_per_feed(downloads: DataFrame) -> DataFrame:
    return last_per_key(downloads, ["feed_id"], _DOWNLOAD_ORDER)


def _replace_feeds(
    warehouse: Warehouse,
    unpacked: DataFrame,
    downloads: DataFrame,
    members: Sequence[feeds.ArchiveMember],
) -> None:
    """Replace the landing rows of `members` for the feeds in `downloads`, and report unreadable archives."""
    feed_ids = downloads.select("feed_id")
    feed_filter = build_pushdown_filter(downloads, "feed_id")

    def replace_member(member: feeds.ArchiveMember) -> None:
        table = warehouse.table(_LANDING_TABLES[member])
        landing_rows = feeds.parse_landing_rows(
            semi_join(unpacked, downloads.select("source_file"), unique=True), member
        )
        affected_partitions = table.partitions_holding(
            feed_ids, unique=True, where=feed_filter
        )
        replace_matching(
            table, feed_ids, landing_rows, partitions=affected_partitions, unique=True
        )

    unreadable_files = unpacked.filter("member IS NULL AND NOT readable")
    report_unreadable = partial(
        report_files,
        warehouse,
        "feed_load",
        unreadable_files,
        "loaded_at",
        "damaged or not UTF-8",
    )
    run_concurrently(
        warehouse.spark,
        [report_unreadable, *(partial(replace_member, member) for member in members)],
    )


def _build_load_history(
    downloads: DataFrame, written_dfs: Iterable[DataFrame]
) -> DataFrame:
    """Build one history row per loaded download, with the number of rows written for its feed."""
    written_feed_ids = reduce(
        DataFrame.union, (df.select("feed_id") for df in written_dfs)
    )
    return downloads.join(
        written_feed_ids.groupBy("feed_id").count(), "feed_id", "left"
    ).select(
        "feed_id",
        "agency",
        F.col("service_date").alias("last_load_date"),
        F.col("loaded_at").alias("last_load_timestamp"),
        F.zeroifnull("count").alias("records_loaded"),
    )
