"""Schemas and flattening logic for polled JSON documents.

A departures file contains one entry per polled stop, nested as entry -> routes -> itineraries ->
schedule items. A stops file lists the stops near a location. Malformed files produce no rows,
and array elements that are not objects are skipped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, VariantType

from routeloom.functions.basics import ColumnOrName, first_match
from routeloom.functions.variants import get_field, has, is_object, parse_json_strict
from routeloom.schemas import DOUBLE, EPOCH, BOOLEAN, INT, STRING, array_of, record

ANY_JSON = VariantType()

STOP = record(
    global_stop_id=STRING,
    stop_name=STRING,
    stop_code=STRING,
    city_name=STRING,
    raw_stop_id=STRING,
    rt_stop_id=STRING,
    stop_lat=DOUBLE,
    stop_lon=DOUBLE,
    distance=INT,
    route_type=INT,
    location_type=INT,
    wheelchair_boarding=INT,
    parent_station_global_stop_id=STRING,
    parent_station=record(global_stop_id=STRING, station_name=STRING),
    agencies=array_of(record(name=STRING)),
)
LOCATION = record(name=STRING, lat=DOUBLE, lon=DOUBLE)
SCHEDULE_ITEM = record(
    arrival_time=EPOCH,
    departure_time=EPOCH,
    scheduled_arrival_time=EPOCH,
    scheduled_departure_time=EPOCH,
    trip_id=STRING,
    rt_trip_id=STRING,
    trip_search_key=STRING,
    is_cancelled=BOOLEAN,
    is_real_time=BOOLEAN,
    occupancy_status=STRING,
    bikes_allowed=BOOLEAN,
)
ITINERARY = record(
    direction_id=INT,
    direction_headsign=STRING,
    headsign=STRING,
    schedule_items=array_of(SCHEDULE_ITEM),
)
ALERT = record(
    title=STRING,
    description=STRING,
    severity=STRING,
    effect=STRING,
    cause=STRING,
    url=STRING,
    created_at=EPOCH,
    updated_at=EPOCH,
    active_period=ANY_JSON,
    informed_entities=ANY_JSON,
)

# Three projections of a route. Each job requests the one it needs, so unused fields are never converted.
_ROUTE = record(
    global_route_id=STRING,
    mode=STRING,
    route_short_name=STRING,
    route_long_name=STRING,
    route_color=STRING,
)
ROUTE_WITH_DEPARTURES = record(_ROUTE, itineraries=array_of(ITINERARY))
ROUTE_WITH_ALERTS = record(global_route_id=STRING, alerts=array_of(ALERT))
ROUTE_WITH_DETAILS = record(
    _ROUTE,
    mode_name=STRING,
    route_text_color=STRING,
    compact_display_short_name=record(elements=array_of(STRING)),
    fares=ANY_JSON,
)

FILE_COLUMNS = ("ingestion_id", "ingestion_timestamp", "source_file")
# Observations are ordered by file, then by position within the file.
FILE_ORDER = ("ingestion_timestamp", "ingestion_id")
ROUTE_POSITION_COLUMNS = ("entry_no", "route_no")
ITEM_POSITION_COLUMNS = (*ROUTE_POSITION_COLUMNS, "itinerary_no", "item_no")


def parse_files(files_df: DataFrame) -> DataFrame:
    """Parse each file's JSON into the variant column `document`, which is null for malformed files."""
    return files_df.select("*", parse_json_strict("raw_json").alias("document"))


def posexplode_non_null(
    df: DataFrame, array_column: ColumnOrName, alias: str
) -> DataFrame:
    """Return one row per non-null array element, with the element in `alias` and its position in `<alias>_no`."""
    # posexplode_outer avoids an inferred non-empty filter, which would evaluate `array_column` a second time.
    exploded_df = df.select(
        "*", F.posexplode_outer(array_column).alias(f"{alias}_no", alias)
    )
    return exploded_df.filter(F.isnotnull(alias))


def extract_single_stop_entries(
    files_df: DataFrame, route_schema: StructType = ROUTE_WITH_DEPARTURES
) -> DataFrame:
    """Extract `stop` and `routes` from files whose top-level object is a single entry."""
    return (
        parse_files(files_df)
        .filter(_is_entry("document"))
        .select(
            *FILE_COLUMNS,
            F.lit(0).alias("entry_no"),
            get_field("document", "$.stop", STOP).alias("stop"),
            get_field(
                "document", "$.departures.route_departures", array_of(route_schema)
            ).alias("routes"),
        )
    )


def extract_all_entries(
    files_df: DataFrame, route_schema: StructType = ROUTE_WITH_DEPARTURES
) -> DataFrame:
    """Extract `shape`, `stop` and `routes` for every entry with a non-empty stop ID.

    `shape` is the file's layout: one entry (single), entries under `departures` in a map by stop ID
    (keyed) or in an array (listed), or a top-level array of entries (bare).
    """
    is_single = _is_entry("document")
    is_keyed = is_object("document", "$.departures")
    shape = first_match(
        [(is_single, "single"), (is_keyed, "keyed"), (is_object("document"), "listed")],
        "bare",
    )
    # Variants sort their keys, so parse keyed entries from the raw JSON to preserve file order.
    keyed_entries = F.map_values(
        F.from_json("raw_json", "departures map<string, variant>")["departures"]
    )
    array_entries = F.coalesce(
        *(
            get_field("document", path, array_of(ANY_JSON))
            for path in ("$.departures", "$")
        )
    )
    entries = first_match(
        [(is_single, F.array("document")), (is_keyed, keyed_entries)], array_entries
    )
    route_candidates = (
        get_field("entry", path, array_of(route_schema))
        for path in ("$.departures.route_departures", "$.departures")
    )
    return (
        posexplode_non_null(
            parse_files(files_df).withColumn("shape", shape), entries, "entry"
        )
        .filter(get_field("entry", "$.stop.global_stop_id", STRING) != "")
        .select(
            *FILE_COLUMNS,
            "shape",
            "entry_no",
            get_field("entry", "$.stop", STOP).alias("stop"),
            F.coalesce(*route_candidates).alias("routes"),
        )
    )


def explode_routes(entries_df: DataFrame) -> DataFrame:
    """Explode entries into one row per `route`."""
    return posexplode_non_null(entries_df, "routes", "route").drop("routes")


def explode_schedule_items(entries_df: DataFrame) -> DataFrame:
    """Explode entries into one row per schedule `item`, with its `route` and `itinerary`."""
    itineraries_df = posexplode_non_null(
        explode_routes(entries_df), "route.itineraries", "itinerary"
    )
    return posexplode_non_null(itineraries_df, "itinerary.schedule_items", "item")


def extract_nearby_stops(files_df: DataFrame) -> DataFrame:
    """Explode stops files into one row per `stop`, with the polled `location`."""
    parsed_df = parse_files(files_df).select(
        *FILE_COLUMNS,
        "document",
        get_field("document", "$.location", LOCATION).alias("location"),
    )
    return posexplode_non_null(
        parsed_df, get_field("document", "$.stops", array_of(STOP)), "stop"
    ).drop("document")


def _is_entry(document_column: str) -> Column:
    return has(document_column, "stop", "departures")
