"""Named jobs that ingest the archives and polled files in `data_dir` and report the results."""

from pyspark.sql import DataFrame, SparkSession

from routeloom import tables
from routeloom.ingest import feed_loading, poll_loading
from routeloom.ingest.feed_sync import sync_feeds, with_run_status
from routeloom.ingest.landing import import_landing
from routeloom.ingest.poll_archive import DocumentArchive, summarize_partitions
from routeloom.sources import feeds
from routeloom.sources.inputs import Inputs
from routeloom.storage.warehouse import Warehouse
from routeloom.timetable.calendars import (
    expand_service_dates,
    compute_service_date_ranges,
)
from routeloom.views import open_tables


def feed_sync(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate downloaded archives, store the valid ones as files, and return one result per archive.

    A valid archive is a ZIP with the four core members at its top level. The raw archive, its extracted
    members and its metadata are all stored, so any past timetable can be reloaded.
    """
    warehouse = Warehouse.at(spark, warehouse_dir)
    sync_feeds(warehouse, Inputs(spark, data_dir).documents("feed_archives"))
    return with_run_status(
        warehouse.read(tables.FEED_SYNCS).drop("feed_url", "fetched_at")
    )


def feed_load_plan(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report which downloaded feeds a load would skip and the date the others load from, without opening archives.

    A feed is skipped if its agency already has stops in the landing table, which is read from the warehouse
    if one is given and from `data_dir` otherwise.
    """
    landing_source = (
        open_tables(spark, data_dir)
        if warehouse_dir is None
        else Warehouse.at(spark, warehouse_dir)
    )
    archives = Inputs(spark, data_dir).read("feed_archives")
    return feed_loading.plan_loads(
        archives,
        landing_source.read(tables.LOAD_HISTORY),
        landing_source.read(tables.LANDING_STOPS),
    )


def feed_landing_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    all_agencies: bool = False,
) -> DataFrame:
    """Load timetables into the landing tables for agencies that have none yet, and return the load history.

    With `all_agencies`, new versions of existing timetables are also loaded. A feed's stops, routes, trips
    and stop times are committed atomically. Unreadable archives are recorded in `rejected_files`.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.at(spark, warehouse_dir)
    import_landing(warehouse, inputs, [*tables.LANDING_TIMETABLE, tables.LOAD_HISTORY])
    feed_loading.load_feeds(warehouse, inputs.downloads(), skip_landed=not all_agencies)
    return warehouse.read(tables.LOAD_HISTORY)


def feed_stop_times_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stop times of every readable archive into landing rows, without writing them.

    Columns are matched by header name and their values are preserved. Missing or unparseable numbers use
    their GTFS defaults.
    """
    unpacked = feeds.unpack_archives(
        Inputs(spark, data_dir).read("feed_archives"), [feeds.STOP_TIMES]
    )
    return feeds.parse_landing_rows(unpacked, feeds.STOP_TIMES)


def feed_stops_reload(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reload the stops of every downloaded feed, even if already loaded, and return the landing stops table.

    Use this when an agency corrects a feed. The day's latest readable download overwrites only that feed's
    rows.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.at(spark, warehouse_dir)
    import_landing(warehouse, inputs, [tables.LANDING_STOPS])
    feed_loading.reload_members(warehouse, inputs.downloads(), [feeds.STOPS])
    return warehouse.read(tables.LANDING_STOPS)


def feed_calendars_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the calendars of every downloaded feed and return each loaded feed's service date range.

    `historical_departures` depends on these calendars. The end date shows when a timetable expires.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.at(spark, warehouse_dir)
    calendar_specs = (tables.FEED_CALENDAR, tables.FEED_CALENDAR_DATES)
    import_landing(warehouse, inputs, calendar_specs)
    feed_loading.reload_members(warehouse, inputs.downloads(), feeds.CALENDAR_MEMBERS)
    return compute_service_date_ranges(
        expand_service_dates(*map(warehouse.read, calendar_specs))
    )


def feed_documents_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    dry_run: bool = False,
    stop_times: int | None = feed_loading.PREVIEW_STOP_TIMES,
) -> DataFrame:
    """Load each archive as one nested row for exploration and return its array sizes.

    The row holds all routes, stops, trips and calendar entries, the first `stop_times` stop times (all if 0),
    and every member's full row count. With `dry_run`, nothing is written.
    """
    archives = Inputs(spark, data_dir).documents("feed_archives")
    warehouse = Warehouse.at(spark, warehouse_dir)
    return feed_loading.load_nested_feeds(
        warehouse, archives, dry_run, stop_times or None
    ).selectExpr(
        "source_file",
        "path_agency",
        "file_size_bytes",
        "size(routes) AS route_count",
        "size(stops) AS stop_count",
        "size(trips) AS trip_count",
        "size(stop_times) AS stop_time_count",
        "size(calendar) AS calendar_count",
        "try_element_at(stop_times, -1)['trip_id'] AS last_trip_id",
    )


def departure_files_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Load each polled departure file as is into the raw layer and return its stop, fetch time and completeness.

    Files that are not JSON objects are recorded in `rejected_files`. With `dry_run`, nothing is written.
    """
    files = Inputs(spark, data_dir).documents("departure_files")
    loaded = poll_loading.load_departure_files(
        Warehouse.at(spark, warehouse_dir), files, dry_run
    )
    return loaded.drop("ingestion_timestamp", "raw_json")


def stop_files_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Load each polled file's nearby stops into the raw layer and return its location and stop count.

    Files that are not JSON objects are recorded in `rejected_files`. With `dry_run`, nothing is written.
    """
    files = Inputs(spark, data_dir).documents("stop_files")
    loaded = poll_loading.load_stop_files(
        Warehouse.at(spark, warehouse_dir), files, dry_run
    )
    return loaded.drop("ingestion_timestamp", "raw_json")


def departure_files_archive(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Archive polled departure documents by year, month, day and hour, and return a summary per partition.

    Each distinct document is stored once, unchanged even if malformed, and recorded in `document_notices`.
    """
    return _archive_documents(
        "departures", Inputs(spark, data_dir).read("departure_files"), warehouse_dir
    )


def stop_files_archive(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Archive polled nearby-stop documents by year, month, day and hour, and return a summary per partition."""
    return _archive_documents(
        "stops", Inputs(spark, data_dir).read("stop_files"), warehouse_dir
    )


def _archive_documents(
    kind: str, files: DataFrame, warehouse_dir: str | None
) -> DataFrame:
    archive = DocumentArchive(Warehouse.at(files.sparkSession, warehouse_dir), kind)
    archive.store(files)
    return summarize_partitions(archive.read())
