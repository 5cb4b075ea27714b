"""Data quality check suites for each layer's tables."""

from pyspark.sql import DataFrame

from routeloom import tables
from routeloom.marts.recommendations import PRIORITIES
from routeloom.marts.summary import LiveMarts
from routeloom.quality.checks import (
    accepted,
    union_results,
    in_range,
    not_null,
    one_of,
    references,
    run_checks,
    unique,
)
from routeloom.raw.current import Timetable

DELAY_STATUSES = ("EARLY", "ON_TIME", "LATE", "VERY_LATE", "UNKNOWN")


def check_timetable(timetable: Timetable, agencies: DataFrame) -> DataFrame:
    """Check nulls, uniqueness, ranges, known agencies and referential integrity in the current timetable tables."""
    stops = timetable.stops
    routes = timetable.routes
    trips = timetable.trips
    stop_times = timetable.stop_times
    agency_checks = [not_null("agency"), accepted("agency", agencies)]
    stop_checks = [
        not_null("stop_id"),
        in_range("stop_lat", -90, 90),
        in_range("stop_lon", -180, 180),
    ]
    route_checks = [
        not_null("route_id"),
        unique("route_id"),
        in_range("route_type", 0, 7),
    ]
    trip_checks = [
        not_null("trip_id"),
        unique("trip_id"),
        not_null("route_id"),
        references("route_id", routes),
    ]
    stop_time_checks = [
        not_null("trip_id"),
        references("trip_id", trips),
        not_null("stop_id"),
        references("stop_id", stops),
        not_null("stop_sequence"),
        in_range("stop_sequence", 0),
    ]
    return union_results(
        run_checks(tables.RAW_STOPS.name, stops, stop_checks + agency_checks),
        run_checks(tables.RAW_ROUTES.name, routes, route_checks + agency_checks),
        run_checks(tables.RAW_TRIPS.name, trips, trip_checks),
        run_checks(tables.RAW_STOP_TIMES.name, stop_times, stop_time_checks),
    )


def check_departures(departures: DataFrame, agencies: DataFrame) -> DataFrame:
    """Check the raw live departures for required fields, known agencies and plausible delays."""
    required_cols = ("stop_id", "route_id", "agency", "is_real_time", "load_timestamp")
    checks = [
        *map(not_null, required_cols),
        accepted("agency", agencies),
        in_range("delay_seconds", -3600, 3600),
    ]
    return run_checks(tables.RAW_DEPARTURES.name, departures, checks)


def check_staging(departures: DataFrame, stops: DataFrame) -> DataFrame:
    """Check required fields, coordinates and delay statuses in the staging tables, which must not be empty."""
    null_checks = [
        not_null(column, needs_rows=True)
        for column in ("stop_global_id", "route_global_id", "departure_time")
    ]
    coordinate_checks = [
        in_range("stop_lat", -90, 90, required=True),
        in_range("stop_lon", -180, 180, required=True),
    ]
    return union_results(
        run_checks(
            tables.STG_DEPARTURES.name,
            departures,
            [*null_checks, one_of("delay_status", DELAY_STATUSES)],
        ),
        run_checks(tables.STG_STOPS.name, stops, coordinate_checks),
    )


def check_marts(marts: LiveMarts, recommendations: DataFrame) -> DataFrame:
    """Check score ranges, non-negative revenue, and that recommendations have a known type and a description."""

    def build_score_checks(*columns: str) -> list:
        return [in_range(column, 0, 100, decimals=2) for column in columns]

    recommendation_checks = [
        one_of("recommendation_type", PRIORITIES),
        not_null("recommendation_description"),
    ]
    return union_results(
        run_checks(
            tables.RELIABILITY_METRICS.name,
            marts.reliability,
            build_score_checks("reliability_score", "on_time_pct"),
        ),
        run_checks(
            tables.DEMAND_METRICS.name,
            marts.demand,
            build_score_checks("demand_intensity_score"),
        ),
        run_checks(
            tables.REVENUE_METRICS.name,
            marts.revenue,
            [in_range("estimated_revenue", 0, decimals=2)],
        ),
        run_checks(
            tables.DECISION_SUPPORT.name,
            recommendations,
            build_score_checks("priority_score") + recommendation_checks,
        ),
    )
