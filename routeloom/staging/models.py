"""Flatten polled files into observations of departures, routes, stops and alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom import tables
from routeloom.functions import labels
from routeloom.functions.basics import or_else
from routeloom.functions.clock import (
    day_of_week,
    epoch_date,
    epoch_hour,
    epoch_timestamp,
    format_timestamp_millis,
)
from routeloom.functions.keys import staging_key
from routeloom.functions.service import delay_status
from routeloom.functions.variants import get_field, variant_to_json
from routeloom.sources import documents
from routeloom.sources.documents import (
    FILE_COLUMNS,
    FILE_ORDER,
    ITEM_POSITION_COLUMNS,
    ROUTE_POSITION_COLUMNS,
)
from routeloom.staging.sightings import PolledModel

_ITEM_TIME_COLUMNS = (
    "arrival_time",
    "departure_time",
    "scheduled_arrival_time",
    "scheduled_departure_time",
)


def departure_sightings(files: DataFrame, fall_back: bool = False) -> DataFrame:
    """Extract schedule items that have a stop, route and departure time, adding delay and date parts.

    If `fall_back` is set, a null trip id falls back to the real-time trip id.
    """
    items = documents.explode_schedule_items(
        documents.extract_single_stop_entries(files)
    ).filter(
        "item.departure_time IS NOT NULL AND stop.global_stop_id IS NOT NULL AND route.global_route_id IS NOT NULL"
    )
    trip_id = (
        F.coalesce("item.trip_id", "item.rt_trip_id")
        if fall_back
        else F.col("item.trip_id")
    )
    departure_delay = F.try_subtract(
        "item.departure_time", "item.scheduled_departure_time"
    )
    arrival_delay = F.try_subtract("item.arrival_time", "item.scheduled_arrival_time")
    departure_date = epoch_date("item.departure_time")
    key = staging_key(
        "stop.global_stop_id",
        "route.global_route_id",
        trip_id,
        "item.departure_time",
        format_timestamp_millis("ingestion_timestamp"),
    )
    return items.select(
        key.alias("departure_key"),
        *FILE_COLUMNS,
        F.col("stop.global_stop_id").alias("stop_global_id"),
        "stop.stop_name",
        "stop.stop_lat",
        "stop.stop_lon",
        F.col("stop.parent_station.station_name").alias("parent_station_name"),
        "stop.route_type",
        F.col("route.global_route_id").alias("route_global_id"),
        "route.route_long_name",
        "route.route_short_name",
        "route.route_color",
        "route.mode",
        "itinerary.direction_headsign",
        "itinerary.direction_id",
        "itinerary.headsign",
        *(epoch_timestamp(f"item.{name}").alias(name) for name in _ITEM_TIME_COLUMNS),
        F.coalesce(departure_delay, arrival_delay).alias("delay_seconds"),
        delay_status(departure_delay).alias("delay_status"),
        trip_id.alias("trip_id"),
        "item.trip_search_key",
        "item.rt_trip_id",
        "item.is_cancelled",
        "item.is_real_time",
        "item.occupancy_status",
        "item.bikes_allowed",
        departure_date.alias("departure_date"),
        epoch_hour("item.departure_time").alias("departure_hour"),
        day_of_week(departure_date).alias("departure_day_of_week"),
        F.dayname(departure_date).alias("departure_day_name"),
        F.array(*ITEM_POSITION_COLUMNS).alias("place_in_file"),
    )


def route_sightings(files: DataFrame, fall_back: bool = False) -> DataFrame:
    """Extract routes that have an id, with their names, type and fares.

    If `fall_back` is set, a null mode falls back to the mode name.
    """
    routes = documents.explode_routes(
        documents.extract_single_stop_entries(files, documents.ROUTE_WITH_DETAILS)
    )
    mode = (
        F.coalesce("route.mode", "route.mode_name")
        if fall_back
        else F.col("route.mode")
    )
    return routes.filter("route.global_route_id IS NOT NULL").select(
        F.col("route.global_route_id").alias("route_global_id"),
        F.substring_index("route.global_route_id", ":", 1).alias("agency"),
        mode.alias("mode"),
        "route.route_long_name",
        "route.route_short_name",
        "route.route_color",
        "route.route_text_color",
        labels.mode_route_type(mode).alias("route_type"),
        get_field("route.fares", "$[0].price_min.value", "double").alias("min_fare"),
        get_field("route.fares", "$[0].price_max.value", "double").alias("max_fare"),
        get_field("route.fares", "$[0].price_min.currency_code", "string").alias(
            "fare_currency"
        ),
        F.col("ingestion_timestamp").alias("first_seen_at"),
        F.col("ingestion_timestamp").alias("last_seen_at"),
        variant_to_json("route.fares").alias("fares"),
        *FILE_ORDER,
        F.array(*ROUTE_POSITION_COLUMNS).alias("place_in_file"),
    )


def stop_sightings(files: DataFrame) -> DataFrame:
    """Extract nearby stops that have an id, mapping their codes to readable labels."""
    stops = documents.extract_nearby_stops(files).filter(
        "stop.global_stop_id IS NOT NULL"
    )
    parent_id = F.coalesce(
        "stop.parent_station.global_stop_id", "stop.parent_station_global_stop_id"
    )
    return stops.select(
        staging_key(
            "stop.global_stop_id", format_timestamp_millis("ingestion_timestamp")
        ).alias("stop_key"),
        F.col("stop.global_stop_id").alias("stop_global_id"),
        "stop.stop_name",
        "stop.stop_code",
        "stop.stop_lat",
        "stop.stop_lon",
        "stop.route_type",
        labels.route_type_name("stop.route_type").alias("route_type_name"),
        "stop.location_type",
        labels.location_type_name("stop.location_type").alias("location_type_name"),
        parent_id.alias("parent_station_id"),
        F.col("stop.parent_station.station_name").alias("parent_station_name"),
        "stop.wheelchair_boarding",
        labels.wheelchair_status("stop.wheelchair_boarding").alias("wheelchair_status"),
        F.col("stop.distance").alias("distance_meters"),
        "stop.raw_stop_id",
        "stop.rt_stop_id",
        "stop.city_name",
        or_else("location.lat", 0.0).alias("query_lat"),
        or_else("location.lon", 0.0).alias("query_lon"),
        *FILE_COLUMNS,
        F.array("stop_no").alias("place_in_file"),
    )


def alert_sightings(files: DataFrame) -> DataFrame:
    """Extract service alerts that have a title or a description."""
    routes = documents.explode_routes(
        documents.extract_single_stop_entries(files, documents.ROUTE_WITH_ALERTS)
    )
    alerts = documents.posexplode_non_null(routes, "route.alerts", "alert")
    key = staging_key(
        "route.global_route_id",
        "alert.title",
        "alert.created_at",
        format_timestamp_millis("ingestion_timestamp"),
    )
    text_fields = ("title", "description", "severity", "effect", "cause", "url")
    return alerts.filter(
        "alert.title IS NOT NULL OR alert.description IS NOT NULL"
    ).select(
        key.alias("alert_key"),
        *(F.col(f"alert.{name}").alias(f"alert_{name}") for name in text_fields),
        F.col("route.global_route_id").alias("route_global_id"),
        epoch_timestamp("alert.created_at").alias("alert_created_at"),
        epoch_timestamp("alert.updated_at").alias("alert_updated_at"),
        variant_to_json("alert.active_period").alias("active_period"),
        variant_to_json("alert.informed_entities").alias("informed_entities"),
        *FILE_COLUMNS,
        F.array(*ROUTE_POSITION_COLUMNS, "alert_no").alias("place_in_file"),
    )


DEPARTURES = PolledModel(tables.STG_DEPARTURES, "departure_files", departure_sightings)
ROUTES = PolledModel(tables.STG_ROUTES, "departure_files", route_sightings)
STOPS = PolledModel(tables.STG_STOPS, "stop_files", stop_sightings)
ALERTS = PolledModel(tables.STG_ALERTS, "departure_files", alert_sightings)
ALL_MODELS = (DEPARTURES, ROUTES, STOPS, ALERTS)
