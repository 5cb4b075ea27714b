"""Scheduled service aggregations shared by the timetable reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.functions.agencies import (
    ALL_AGENCIES,
    AgencyFilter,
    is_all_agencies,
    matches_agency,
)
from routeloom.functions.service import AVERAGE_FARE
from routeloom.operators.joins import lookup_join, semi_join
from routeloom.operators.unions import sum_over_unions
from routeloom.raw.current import Timetable
from routeloom.storage.scratch import materialize

# Timetable reports assume fewer riders per departure than the revenue mart does.
RIDERS_PER_SCHEDULED_DEPARTURE = 20
ROUTE_NAME_COLUMNS = ("route_short_name", "route_long_name", "agency")
# Tie-breaking sort key for named routes.
ROUTE_NAME_KEY = ("agency", "route_short_name", "route_long_name")


class Network:
    """Routes and their scheduled stop times (`calls`), optionally filtered by agency.

    A stop time joins to every route with its trip's route id, regardless of agency.
    Reports pre-aggregate stop times before joining them to routes.
    """

    def __init__(self, timetable: Timetable, agency: AgencyFilter = ALL_AGENCIES):
        trips = timetable.trips.filter("route_id IS NOT NULL").select(
            "trip_id", "route_id"
        )
        stop_times = timetable.stop_times.select("trip_id", "stop_id", "departure_time")
        self.timetable = timetable
        self.routes = timetable.routes.filter(matches_agency(agency))
        if not is_all_agencies(agency):
            trips = semi_join(trips, self.routes.select("route_id"))
        self.calls = lookup_join(stop_times, trips, ["trip_id"], "inner")

    def route_service(self, how: str = "inner") -> DataFrame:
        """Return routes with `departures`, `stops` and `trips` counts. A left join also keeps unserved routes."""
        service_counts = self.calls.groupBy("route_id").agg(
            F.count("*").alias("departures"),
            F.count_distinct("stop_id").alias("stops"),
            F.count_distinct("trip_id").alias("trips"),
        )
        return lookup_join(self.routes, service_counts, ["route_id"], how)

    def calls_by(self, *grain: Column | str) -> DataFrame:
        """Count `departures` by route id and the `grain` columns, such as stop id."""
        return self.calls.groupBy("route_id", *grain).agg(
            F.count("*").alias("departures")
        )

    def departures_by(self, *grain: Column | str) -> DataFrame:
        """Join the `calls_by` counts to every route with a matching id, adding its `agency`."""
        return lookup_join(
            self.calls_by(*grain),
            self.routes.select("route_id", "agency"),
            ["route_id"],
            "inner",
        )

    def reach_by(
        self, group_cols: Sequence[str], route_stops: DataFrame, **stop_values: Column
    ) -> DataFrame:
        """Return total `departures` per served route group, with `stop_values` summed over its distinct stops.

        `route_stops` holds departure counts by route and stop, plus any columns that `stop_values` reference.
        """
        stop_metrics = route_stops.withColumns(stop_values).select(
            "route_id", "stop_id", "departures", *stop_values
        )
        route_groups = self.routes.select("route_id", *group_cols)
        return sum_over_unions(
            route_groups,
            materialize(stop_metrics),
            "route_id",
            "stop_id",
            [*stop_values],
            ["departures"],
        )


def scheduled_revenue(departures: Column) -> Column:
    return departures * RIDERS_PER_SCHEDULED_DEPARTURE * AVERAGE_FARE
