"""Backfill the archive tables from polled files in any supported layout, keeping the latest record per key."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom import tables
from routeloom.functions.agencies import id_prefix
from routeloom.functions.basics import first_non_empty, or_else
from routeloom.functions.keys import event_key
from routeloom.functions.service import compute_delay
from routeloom.ingest.progress import read_new_files
from routeloom.ingest.rejects import report_files
from routeloom.session import run_concurrently
from routeloom.sources import documents
from routeloom.sources.inputs import Inputs
from routeloom.staging.sightings import PolledModel
from routeloom.storage.warehouse import TableSource, Warehouse

UNKNOWN_AGENCY = "UNKNOWN"
_OBSERVATION_ORDER = ("load_timestamp", "ingestion_id", "place_in_file")


def parse_polled_stops(files: DataFrame) -> DataFrame:
    """Return one row per departure file entry, with its route and departure counts."""
    # For every route, the number of schedule items in each of its itineraries.
    item_counts_sql = """
        transform(array_compact(coalesce(routes, array())), route ->
            transform(array_compact(coalesce(route.itineraries, array())), itinerary ->
                size(array_compact(coalesce(itinerary.schedule_items, array())))))
    """
    return (
        documents.extract_all_entries(files)
        .withColumn("items", F.expr(item_counts_sql))
        .selectExpr(
            "ingestion_id",
            "shape",
            "stop.global_stop_id AS stop_id",
            "stop.stop_name",
            "size(items) AS route_count",
            "aggregate(flatten(items), 0, (total, count) -> total + count) AS departure_count",
            "aggregate(items, 0, (total, counts) -> total + zeroifnull(get(counts, 0))) AS first_itinerary_count",
        )
    )


def departure_sightings(files: DataFrame) -> DataFrame:
    """Return one row per schedule item. Successive predictions for a departure share a `departure_id`."""
    stop_id = F.col("stop.global_stop_id")
    route_id = or_else("route.global_route_id", "")
    trip_id = F.coalesce("item.rt_trip_id", "item.trip_search_key", F.lit(""))
    return documents.explode_schedule_items(
        documents.extract_all_entries(files)
    ).select(
        event_key(stop_id, route_id, trip_id, "item.scheduled_departure_time").alias(
            "departure_id"
        ),
        F.lit(tables.POLLED).alias("origin"),
        stop_id.alias("stop_id"),
        route_id.alias("route_id"),
        trip_id.alias("trip_id"),
        "item.scheduled_departure_time",
        "item.scheduled_arrival_time",
        F.col("item.departure_time").alias("actual_departure_time"),
        F.col("item.arrival_time").alias("actual_arrival_time"),
        or_else("item.is_real_time", False).alias("is_real_time"),
        or_else("item.is_cancelled", False).alias("is_cancelled"),
        compute_delay("item.departure_time", "item.scheduled_departure_time").alias(
            "delay_seconds"
        ),
        or_else("itinerary.direction_id", -1).alias("direction_id"),
        or_else("itinerary.direction_headsign", "").alias("direction_headsign"),
        id_prefix(first_non_empty(route_id, stop_id), UNKNOWN_AGENCY).alias("agency"),
        F.col("stop.city_name").alias("city"),
        *_observation_order_columns(*documents.ITEM_POSITION_COLUMNS),
    )


def route_sightings(files: DataFrame) -> DataFrame:
    """Extract route records that have an id, building each name from the route's display elements."""
    routes = documents.explode_routes(
        documents.extract_all_entries(files, documents.ROUTE_WITH_DETAILS)
    )
    display_name = F.array_join(
        F.array_remove("route.compact_display_short_name.elements", ""), " "
    )
    return routes.filter("route.global_route_id != ''").select(
        F.col("route.global_route_id").alias("route_id"),
        first_non_empty(display_name, "route.global_route_id").alias("route_name"),
        id_prefix("route.global_route_id", UNKNOWN_AGENCY).alias("agency"),
        *_observation_order_columns(*documents.ROUTE_POSITION_COLUMNS),
    )


def stop_sightings(files: DataFrame) -> DataFrame:
    """Extract stop records that have an id from the nearby-stop files."""
    return (
        documents.extract_nearby_stops(files)
        .filter("stop.global_stop_id != ''")
        .select(
            F.col("stop.global_stop_id").alias("stop_id"),
            or_else("stop.stop_name", "").alias("stop_name"),
            "stop.stop_lat",
            "stop.stop_lon",
            or_else("stop.route_type", -1).alias("route_type"),
            or_else("stop.wheelchair_boarding", 0).alias("wheelchair_boarding"),
            F.col("stop.parent_station_global_stop_id").alias("parent_station_id"),
            id_prefix("stop.global_stop_id", UNKNOWN_AGENCY).alias("agency"),
            F.col("stop.city_name").alias("city"),
            *_observation_order_columns("stop_no"),
        )
    )


def _observation_order_columns(*position_columns: str) -> tuple[Column, ...]:
    load_timestamp = F.col("ingestion_timestamp").alias("load_timestamp")
    return (
        load_timestamp,
        F.col("ingestion_id"),
        F.array(*position_columns).alias("place_in_file"),
    )


DEPARTURES = PolledModel(
    tables.ARCHIVE_DEPARTURES,
    "departure_files",
    departure_sightings,
    _OBSERVATION_ORDER,
    tables.POLLED,
)
ROUTES = PolledModel(
    tables.ARCHIVE_ROUTES, "departure_files", route_sightings, _OBSERVATION_ORDER
)
STOPS = PolledModel(
    tables.ARCHIVE_STOPS, "stop_files", stop_sightings, _OBSERVATION_ORDER
)
ALL_MODELS = (DEPARTURES, ROUTES, STOPS)


def load_departures(warehouse: Warehouse, inputs: Inputs) -> None:
    """Upsert departures from unprocessed files, and record files with invalid JSON as rejected."""
    if batch := read_new_files(
        warehouse, inputs, DEPARTURES.source, DEPARTURES.table.name
    ):
        malformed_files = documents.parse_files(batch.rows).filter("document IS NULL")
        tasks = [
            partial(DEPARTURES.merge, warehouse, batch.rows),
            partial(
                report_files,
                warehouse,
                "archive_backfill",
                malformed_files,
                "ingestion_timestamp",
                "not valid JSON",
            ),
        ]
        run_concurrently(warehouse.spark, tasks)
        batch.mark_as_read(warehouse)


def read_archived_departures(source: TableSource, *origins: str) -> DataFrame:
    """Read archived departures, filtered to the given origins."""
    return source.read(tables.ARCHIVE_DEPARTURES).filter(F.col("origin").isin(*origins))
