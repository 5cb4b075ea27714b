"""Explicit schemas for the input tables. The library never uses schema inference."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
BINARY = BinaryType()
EPOCH = LongType()


def record(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a struct from the fields of `base_schemas`, followed by nullable `columns`."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def array_of(element_type: DataType) -> ArrayType:
    return ArrayType(element_type)


def drop_fields(schema: StructType, *names: str) -> StructType:
    return StructType([field for field in schema if field.name not in names])


def rename_fields(schema: StructType, name_mapping: dict[str, str]) -> StructType:
    return record(
        **{name_mapping.get(field.name, field.name): field.dataType for field in schema}
    )


# The columns read from the member files of a GTFS timetable feed.
GTFS_STOPS = record(
    stop_id=STRING,
    stop_code=STRING,
    stop_name=STRING,
    stop_desc=STRING,
    stop_lat=DOUBLE,
    stop_lon=DOUBLE,
    zone_id=STRING,
    stop_url=STRING,
    location_type=INT,
    parent_station=STRING,
)
GTFS_ROUTES = record(
    route_id=STRING,
    agency_id=STRING,
    route_short_name=STRING,
    route_long_name=STRING,
    route_desc=STRING,
    route_type=INT,
    route_url=STRING,
    route_color=STRING,
    route_text_color=STRING,
)
GTFS_TRIPS = record(
    trip_id=STRING,
    route_id=STRING,
    service_id=STRING,
    trip_headsign=STRING,
    trip_short_name=STRING,
    direction_id=INT,
    block_id=STRING,
    shape_id=STRING,
    wheelchair_accessible=INT,
)
GTFS_STOP_TIMES = record(
    trip_id=STRING,
    arrival_time=STRING,
    departure_time=STRING,
    stop_id=STRING,
    stop_sequence=INT,
    stop_headsign=STRING,
    pickup_type=INT,
    drop_off_type=INT,
    shape_dist_traveled=DOUBLE,
    timepoint=INT,
)
WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)
GTFS_CALENDAR = record(
    service_id=STRING,
    **dict.fromkeys(WEEKDAYS, STRING),
    start_date=STRING,
    end_date=STRING
)
GTFS_CALENDAR_DATES = record(
    service_id=STRING, exception_date=STRING, exception_type=STRING
)

# A feed is one version of one agency's timetable.
FEED = record(agency=STRING, feed_id=STRING)

LANDING_STOPS = record(GTFS_STOPS, FEED, loaded_at=TIMESTAMP)
LANDING_ROUTES = record(GTFS_ROUTES, FEED, loaded_at=TIMESTAMP)
LANDING_TRIPS = record(GTFS_TRIPS, FEED, loaded_at=TIMESTAMP)
LANDING_STOP_TIMES = record(
    GTFS_STOP_TIMES, FEED, service_date=STRING, loaded_at=TIMESTAMP
)
FEED_CALENDAR = record(GTFS_CALENDAR, FEED)
FEED_CALENDAR_DATES = record(GTFS_CALENDAR_DATES, FEED)
LOAD_HISTORY = record(
    feed_id=STRING,
    agency=STRING,
    last_load_date=STRING,
    last_load_timestamp=TIMESTAMP,
    records_loaded=INT,
)
FEED_ARCHIVES = record(
    source_file=STRING,
    agency=STRING,
    feed_url=STRING,
    fetched_at=TIMESTAMP,
    zip_bytes=BINARY,
)

# A report of an upcoming departure: the payload shared by queue messages and landing rows.
DEPARTURE_REPORT = record(
    event_timestamp=STRING,
    global_stop_id=STRING,
    stop_name=STRING,
    global_route_id=STRING,
    route_short_name=STRING,
    route_long_name=STRING,
    agency=STRING,
    city=STRING,
    scheduled_departure_time=EPOCH,
    departure_time=EPOCH,
    is_real_time=BOOLEAN,
    trip_search_key=STRING,
    delay_seconds=INT,
)
LANDING_DEPARTURES = record(record(id=STRING), DEPARTURE_REPORT, consumed_at=TIMESTAMP)
QUEUE_MESSAGES = record(
    message_offset=LONG,
    topic=STRING,
    partition_no=INT,
    message_key=STRING,
    message_value=STRING,
    received_at=TIMESTAMP,
)
POLLED_FILES = record(
    ingestion_id=LONG,
    ingestion_timestamp=TIMESTAMP,
    source_file=STRING,
    raw_json=STRING,
)

INPUT_TABLES = {
    "landing_stops": LANDING_STOPS,
    "landing_routes": LANDING_ROUTES,
    "landing_trips": LANDING_TRIPS,
    "landing_stop_times": LANDING_STOP_TIMES,
    "feed_calendar": FEED_CALENDAR,
    "feed_calendar_dates": FEED_CALENDAR_DATES,
    "load_history": LOAD_HISTORY,
    "feed_archives": FEED_ARCHIVES,
    "landing_departures": LANDING_DEPARTURES,
    "queue_messages": QUEUE_MESSAGES,
    "departure_files": POLLED_FILES,
    "stop_files": POLLED_FILES,
}


def get_ingestion_time_column(input_name: str) -> str:
    """Return the name of an input table's ingestion time column, which is its only timestamp column."""
    (name,) = (
        field.name for field in INPUT_TABLES[input_name] if field.dataType == TIMESTAMP
    )
    return name
