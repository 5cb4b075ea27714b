"""Named jobs that each upsert a landing table from `data_dir` into its raw table and return the raw table."""

from pyspark.sql import DataFrame, SparkSession

from routeloom import tables
from routeloom.raw.merges import merge_newer_departures, merge_newer_timetable_rows
from routeloom.storage.warehouse import TableSpec, Warehouse
from routeloom.views import open_tables


def raw_stops_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert newly landed stops into the raw table, keeping the latest row per stop id.

    Ids are matched exactly and across agencies. Stops missing from later feeds are retained.
    """
    return _merge_and_read(
        open_tables(spark, data_dir).read(tables.LANDING_STOPS),
        tables.RAW_STOPS,
        warehouse_dir,
    )


def raw_routes_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert newly landed routes into the raw table, keeping the latest row per route id and agency.

    Agencies may share a route id. Routes missing from later feeds are retained.
    """
    return _merge_and_read(
        open_tables(spark, data_dir).read(tables.LANDING_ROUTES),
        tables.RAW_ROUTES,
        warehouse_dir,
    )


def raw_trips_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert newly landed trips into the raw table, keeping the latest row per trip id.

    Trips are retained even if they reference an unknown route or are missing from later feeds.
    """
    return _merge_and_read(
        open_tables(spark, data_dir).read(tables.LANDING_TRIPS),
        tables.RAW_TRIPS,
        warehouse_dir,
    )


def raw_stop_times_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert newly landed stop times into the raw table, keeping the latest row per trip, stop and sequence.

    The sequence number distinguishes a loop trip's two visits to the same stop. Clock times remain strings.
    """
    return _merge_and_read(
        open_tables(spark, data_dir).read(tables.LANDING_STOP_TIMES),
        tables.RAW_STOP_TIMES,
        warehouse_dir,
    )


def raw_departures_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert newly landed reports into the live departures read by all marts, keeping the latest row per id.

    Drops duplicates, redelivered messages and superseded predictions. Values are not modified.
    """
    warehouse = Warehouse.at(spark, warehouse_dir)
    merge_newer_departures(
        warehouse, open_tables(spark, data_dir).read(tables.LANDING_DEPARTURES)
    )
    return warehouse.read(tables.RAW_DEPARTURES)


def _merge_and_read(
    landed: DataFrame, raw: TableSpec, warehouse_dir: str | None
) -> DataFrame:
    warehouse = Warehouse.at(landed.sparkSession, warehouse_dir)
    merge_newer_timetable_rows(warehouse, raw, landed)
    return warehouse.read(raw)
