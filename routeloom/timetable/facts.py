"""Build the schedule fact table, with routes joined either by trip or by agency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom.operators.joins import salted_join, lookup_join
from routeloom.raw.current import Timetable

_ROUTE_COLUMNS = (
    "route_id",
    "route_short_name",
    "route_long_name",
    "route_type",
    "agency",
)
FACT_COLUMNS = (
    "trip_id",
    "stop_id",
    "arrival_time",
    "departure_time",
    "stop_sequence",
    *_ROUTE_COLUMNS,
    "stop_name",
    "stop_lat",
    "stop_lon",
    "service_id",
    "trip_headsign",
    "service_date",
    "loaded_at",
)


def departures_by_trip(timetable: Timetable) -> DataFrame:
    """Join each stop time to its trip's route, dropping stop times with no matching trip or route."""
    trips = timetable.trips.select(
        "trip_id", "agency", "route_id", "service_id", "trip_headsign"
    )
    trips_with_routes = lookup_join(
        trips, timetable.routes.select(*_ROUTE_COLUMNS), ["route_id", "agency"], "inner"
    )
    stop_times = lookup_join(
        timetable.stop_times, trips_with_routes, ["trip_id", "agency"], "inner"
    )
    return _join_stops(stop_times, timetable.stops).select(*FACT_COLUMNS)


def departures_by_agency(timetable: Timetable) -> DataFrame:
    """Join each stop time to every route of its agency, as existing dashboards expect.

    The result is many times larger than `departures_by_trip`, and no job in this project reads it. Stops
    and trips are joined before the fan-out, and the expanded rows are never shuffled.
    """
    trips = timetable.trips.select("trip_id", "agency", "service_id", "trip_headsign")
    stop_times = _join_stops(
        lookup_join(timetable.stop_times, trips, ["trip_id", "agency"]), timetable.stops
    )
    stop_times = stop_times.select(
        "agency", *(name for name in FACT_COLUMNS if name not in _ROUTE_COLUMNS)
    )
    routes = timetable.routes.select(
        *_ROUTE_COLUMNS, F.col("agency").alias("route_agency")
    )
    return (
        salted_join(stop_times, routes, "agency")
        .withColumn("agency", F.col("route_agency"))
        .select(*FACT_COLUMNS)
    )


def _join_stops(stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    stop_lookup = stops.select("stop_id", "agency", "stop_name", "stop_lat", "stop_lon")
    return lookup_join(stop_times, stop_lookup, ["stop_id", "agency"])
