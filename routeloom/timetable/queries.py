"""Entry points for timetable jobs and reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from routeloom import tables
from routeloom.archive.backfill import read_archived_departures
from routeloom.functions.agencies import ALL_AGENCIES
from routeloom.functions.clock import utc_date
from routeloom.raw.current import Timetable
from routeloom.sources.inputs import DEFAULT_NOW
from routeloom.storage.scratch import Scratch
from routeloom.storage.warehouse import Warehouse
from routeloom.timetable import calendars, facts, history, stations
from routeloom.views import open_tables


def route_departures(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the schedule fact table that joins each stop time to every route of its agency.

    Existing dashboards read this table. For anything new, use `route_departures_by_trip`, which is far
    smaller.
    """
    fact_df = facts.departures_by_agency(Timetable(open_tables(spark, data_dir)))
    return Warehouse.at(spark, warehouse_dir).rebuild(tables.ROUTE_DEPARTURES, fact_df)


def route_departures_by_trip(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the schedule fact table that joins each stop time to its trip's route.

    Stop times with no matching trip or route are dropped; those with no matching stop are kept.
    """
    fact_df = facts.departures_by_trip(Timetable(open_tables(spark, data_dir)))
    return Warehouse.at(spark, warehouse_dir).rebuild(
        tables.ROUTE_DEPARTURES_BY_TRIP, fact_df
    )


def service_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand weekly calendars and their exceptions into active dates per feed and service.

    Removal takes precedence when a date is both added and removed. Rows with unparseable dates are ignored.
    """
    source = open_tables(spark, data_dir)
    return calendars.expand_service_dates(
        source.read(tables.FEED_CALENDAR), source.read(tables.FEED_CALENDAR_DATES)
    )


def feed_operating_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each feed's operating days with their active service counts, to find gaps in a timetable."""
    return calendars.operating_days(service_dates(spark, data_dir))


def historical_departures(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
    months_back: int = 2,
    agency: str = ALL_AGENCIES,
    daily_cap: int | None = None,
) -> DataFrame:
    """Backfill the archive with past scheduled departures and return all archived departures of that origin.

    Each agency's latest timetable is expanded across its service dates, giving reports history from before
    live data was collected. `daily_cap` keeps only the earliest N departures per agency and day.
    """
    warehouse = Warehouse.at(spark, warehouse_dir)
    config = history.BackfillConfig(utc_date(now), months_back, agency, daily_cap)
    history.backfill_departures(warehouse, open_tables(spark, data_dir), config)
    return read_archived_departures(warehouse, tables.SCHEDULED).selectExpr(
        "departure_id",
        "agency",
        "route_id",
        "stop_id",
        "trip_id",
        "scheduled_departure_time",
        "try_cast(delay_seconds AS int) AS delay_seconds",
        "is_real_time",
    )


def station_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each stop to its root station, at any hierarchy depth, and add that station's departure count.

    Stops whose parent chain contains a cycle have no root station.
    """
    source = open_tables(spark, data_dir)
    stops = source.read(tables.RAW_STOPS)
    stop_times = source.read(tables.RAW_STOP_TIMES)
    return stations.roll_up_stops_to_stations(stops, stop_times, Scratch(spark))
