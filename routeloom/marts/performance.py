"""Scheduled service and real-time punctuality for every route in the timetable."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom.functions.basics import or_else, percent
from routeloom.functions.service import is_punctual, mean_lateness
from routeloom.operators.joins import lookup_join
from routeloom.raw.current import Timetable

_ROUTE_KEY = ("route_id", "agency")
_TOTAL_COLUMNS = ("total_trips", "total_stops", "total_departures")


def service_by_agency(timetable: Timetable) -> DataFrame:
    """Return every route with scheduled totals matching the by-agency fact table.

    That table repeats an agency's stop times for each of its routes, so the totals are agency-level
    and can be aggregated once from the stop times without building the table.
    """
    return _with_totals(timetable.routes, timetable.stop_times, ["agency"])


def service_by_trip(routes: DataFrame, departures_by_trip: DataFrame) -> DataFrame:
    """Return every route with the scheduled totals of its own trips."""
    return _with_totals(routes, departures_by_trip, _ROUTE_KEY)


def extract_scheduled_service(mart: DataFrame) -> DataFrame:
    """Select the route columns and scheduled totals from a performance mart."""
    return mart.select(
        *_ROUTE_KEY, "route_short_name", "route_long_name", *_TOTAL_COLUMNS
    )


def build_performance_mart(service: DataFrame, departures: DataFrame) -> DataFrame:
    """Join real-time metrics to scheduled service. Routes without real-time reports default to 100% on time."""
    realtime_metrics = (
        departures.filter("is_real_time")
        .groupBy("route_id", or_else("agency", "UNKNOWN").alias("agency"))
        .agg(
            F.count("*").alias("streaming_departures"),
            mean_lateness().alias("avg_delay_seconds"),
            percent(F.count_if(is_punctual()), F.count("*")).alias(
                "on_time_performance"
            ),
        )
    )
    defaults = {
        "streaming_departures": 0,
        "avg_delay_seconds": 0.0,
        "on_time_performance": 100.0,
    }
    return service.join(realtime_metrics, list(_ROUTE_KEY), "left").fillna(defaults)


def _with_totals(
    routes: DataFrame, stop_times: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    totals = stop_times.groupBy(*join_keys).agg(
        F.count_distinct("trip_id").alias("total_trips"),
        F.count_distinct("stop_id").alias("total_stops"),
        F.count("*").alias("total_departures"),
    )
    return lookup_join(routes, totals, join_keys).selectExpr(
        *_ROUTE_KEY,
        "route_short_name",
        "route_long_name",
        *(
            f"if(route_id IS NULL, 0, coalesce({name}, 0)) AS {name}"
            for name in _TOTAL_COLUMNS
        ),
    )
