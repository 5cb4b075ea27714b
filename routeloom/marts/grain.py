"""Grouping keys and aggregates shared by the live marts, which all have route-day grain or finer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.functions.clock import epoch_date, epoch_hour

ROUTE_DAY_KEY = ("route_global_id", "departure_date")
ROUTE_HOUR_KEY = (*ROUTE_DAY_KEY, "departure_hour")


def with_route_hour(departures: DataFrame) -> DataFrame:
    """Add the `ROUTE_HOUR_KEY` columns to raw departures, using the scheduled departure time."""
    return departures.withColumns(
        {
            "route_global_id": F.col("route_id"),
            "departure_date": epoch_date("scheduled_departure_time"),
            "departure_hour": epoch_hour("scheduled_departure_time"),
        }
    )


def name_and_last_update_aggs() -> tuple[Column, Column]:
    """Return the aggregates common to all marts. Route names vary between reports, so the maximum is used."""
    return F.max("route_short_name").alias("route_short_name"), F.max(
        "load_timestamp"
    ).alias("last_update")
