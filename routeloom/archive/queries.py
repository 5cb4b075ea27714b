"""Named jobs that backfill the archive from polled files in any supported layout, and named archive reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from routeloom import tables
from routeloom.archive import backfill, reports
from routeloom.functions.agencies import ALL_AGENCIES
from routeloom.sources.inputs import Inputs
from routeloom.storage.warehouse import TableSource, Warehouse
from routeloom.views import open_tables

WATCHED_AGENCIES = ("VELMAR", "QUINOR")
_LINEAGE_COLUMNS = ("ingestion_id", "place_in_file")


def departure_files_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize all four departure file layouts to one row per polled stop, with route and departure counts."""
    return backfill.parse_polled_stops(
        Inputs(spark, data_dir).documents("departure_files")
    )


def archive_departures_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill the archive from departure files in any layout and return the latest prediction per departure.

    Files can be of any age and are safe to reload. Files with invalid JSON are recorded in `rejected_files`.
    """
    warehouse = Warehouse.at(spark, warehouse_dir)
    backfill.load_departures(warehouse, Inputs(spark, data_dir))
    return _read_polled_departures(warehouse).drop(
        "origin", "city", "load_timestamp", *_LINEAGE_COLUMNS
    )


def archive_routes_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill archived routes from departure files in any layout and return each route's latest name."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    backfill.ROUTES.merge(
        warehouse, Inputs(spark, data_dir).documents("departure_files")
    )
    return warehouse.read(tables.ARCHIVE_ROUTES).drop(*_LINEAGE_COLUMNS)


def archive_stop_activity(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    agency: str = ALL_AGENCIES,
) -> DataFrame:
    """Backfill archived stops from nearby-stop files and return each stop with its observed departure count.

    Only polled departures are counted. A persistent warehouse first loads new departure files from `data_dir`.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.at(spark, warehouse_dir)
    backfill.STOPS.merge(warehouse, inputs.documents("stop_files"))
    stops = warehouse.read(tables.ARCHIVE_STOPS).drop(
        "city", "load_timestamp", *_LINEAGE_COLUMNS
    )
    if warehouse_dir is None:
        return reports.compute_stop_activity(
            _read_polled_departures(open_tables(spark, data_dir)), stops, agency
        )
    backfill.load_departures(warehouse, inputs)
    return reports.compute_stop_activity(
        _read_polled_departures(warehouse), stops, agency
    )


def archive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report route count, polled departure count, on-time percentage and trimmed mean delay per agency."""
    source = open_tables(spark, data_dir)
    return reports.compute_agency_kpis(
        _read_polled_departures(source), source.read(tables.ARCHIVE_ROUTES)
    )


def archive_route_health(
    spark: SparkSession, data_dir: str, agency: str = ALL_AGENCIES
) -> DataFrame:
    """Rate each archived route on observed punctuality, mean delay and volume relative to the busiest route."""
    source = open_tables(spark, data_dir)
    return reports.compute_route_ratings(
        _read_polled_departures(source), source.read(tables.ARCHIVE_ROUTES), agency
    )


def archive_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cities of the backfilled stops for the dashboard's city filter."""
    return reports.summarize_cities(
        open_tables(spark, data_dir).read(tables.ARCHIVE_STOPS)
    )


def stops_by_agency(
    spark: SparkSession, data_dir: str, watched: Sequence[str] = WATCHED_AGENCIES
) -> DataFrame:
    """Count polled stops by location and operator, loosely matching operators to the watched agencies."""
    return reports.count_stops_by_place_and_operator(
        Inputs(spark, data_dir).documents("stop_files"), watched
    )


def _read_polled_departures(source: TableSource) -> DataFrame:
    return backfill.read_archived_departures(source, tables.POLLED)
