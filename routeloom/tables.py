"""Table specifications for every warehouse layer."""

from routeloom import schemas
from routeloom.schemas import (
    DATE,
    DOUBLE,
    EPOCH,
    BOOLEAN,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    record,
    rename_fields,
    drop_fields,
)
from routeloom.storage.warehouse import TimePartitioning, TableSpec

LANDING = "landing"
RAW = "raw"
STAGING = "staging"
TRANSFORM = "transform"
ANALYTICS = "analytics"
ML = "ml"
ARCHIVE = "archive"
LIVE = "live"
LAYERS = (LANDING, RAW, STAGING, TRANSFORM, ANALYTICS, ML, ARCHIVE, LIVE)

_SCHEDULED_DAY_PARTITIONING = TimePartitioning(
    "scheduled_departure_time", is_epoch=True
)

# Landing: rows as ingested, including duplicates.
LANDING_STOPS = TableSpec(LANDING, "landing_stops", schemas.LANDING_STOPS)
LANDING_ROUTES = TableSpec(LANDING, "landing_routes", schemas.LANDING_ROUTES)
LANDING_TRIPS = TableSpec(LANDING, "landing_trips", schemas.LANDING_TRIPS)
LANDING_STOP_TIMES = TableSpec(
    LANDING,
    "landing_stop_times",
    schemas.LANDING_STOP_TIMES,
    partition=TimePartitioning("loaded_at", weekly=True),
)
FEED_CALENDAR = TableSpec(LANDING, "feed_calendar", schemas.FEED_CALENDAR)
FEED_CALENDAR_DATES = TableSpec(
    LANDING, "feed_calendar_dates", schemas.FEED_CALENDAR_DATES
)
LOAD_HISTORY = TableSpec(
    LANDING, "load_history", schemas.LOAD_HISTORY, key=("feed_id",)
)

# Source position of a message. The segment is null for a broker's main topic; otherwise it names the topic or file.
MESSAGE_POSITION = record(message_offset=LONG, partition_no=INT, segment=STRING)
# Each landed report includes its lineage: either a message position, or a polled file and a trip within it.
LANDING_DEPARTURES = TableSpec(
    LANDING,
    "landing_departures",
    record(
        schemas.LANDING_DEPARTURES, MESSAGE_POSITION, ingestion_id=LONG, trip_key=STRING
    ),
    key=tuple(MESSAGE_POSITION.names),
    partition=TimePartitioning("consumed_at", weekly=True),
    arrival="consumed_at",
)
LANDING_TIMETABLE = (LANDING_STOPS, LANDING_ROUTES, LANDING_TRIPS, LANDING_STOP_TIMES)
LANDING_TABLES = (*LANDING_TIMETABLE, LANDING_DEPARTURES, LOAD_HISTORY)

FEED_SYNCS = TableSpec(
    LANDING,
    "feed_syncs",
    key=("source_file",),
    partition=TimePartitioning("fetched_at", weekly=True),
)
DOCUMENT_NOTICES = TableSpec(
    LANDING,
    "document_notices",
    record(document_id=STRING, type=STRING, path=STRING, timestamp=TIMESTAMP),
    key=("document_id",),
)
REJECTED_FILES = TableSpec(
    LANDING,
    "rejected_files",
    record(job=STRING, source_file=STRING, received_at=TIMESTAMP, problem=STRING),
    key=("job", "source_file", "received_at"),
)
REJECTED_MESSAGES = TableSpec(
    LANDING,
    "rejected_messages",
    record(
        MESSAGE_POSITION, received_at=TIMESTAMP, problem=STRING, message_value=STRING
    ),
    key=tuple(MESSAGE_POSITION.names),
)


def _raw_table_spec(landing_spec: TableSpec, name: str, *key_columns: str) -> TableSpec:
    return TableSpec(
        RAW,
        name,
        drop_fields(landing_spec.schema, "feed_id"),
        key_columns,
        landing_spec.partition,
        arrival="loaded_at",
    )


# Raw: the latest row for each key.
RAW_STOPS = _raw_table_spec(LANDING_STOPS, "raw_stops", "stop_id")
RAW_ROUTES = _raw_table_spec(LANDING_ROUTES, "raw_routes", "route_id", "agency")
RAW_TRIPS = _raw_table_spec(LANDING_TRIPS, "raw_trips", "trip_id")
RAW_STOP_TIMES = _raw_table_spec(
    LANDING_STOP_TIMES, "raw_stop_times", "trip_id", "stop_id", "stop_sequence"
)
RAW_TIMETABLE = (RAW_STOPS, RAW_ROUTES, RAW_TRIPS, RAW_STOP_TIMES)
RAW_DEPARTURE_RENAMES = {
    "global_stop_id": "stop_id",
    "global_route_id": "route_id",
    "departure_time": "actual_departure_time",
    "consumed_at": "load_timestamp",
}
RAW_DEPARTURES = TableSpec(
    RAW,
    "raw_departures",
    rename_fields(schemas.LANDING_DEPARTURES, RAW_DEPARTURE_RENAMES),
    key=("id",),
    partition=_SCHEDULED_DAY_PARTITIONING,
    arrival="load_timestamp",
)
# Change log: the routes and departure times (at hourly grain) of raw departures inserted or updated by merges.
DEPARTURE_CHANGES = TableSpec(
    RAW,
    "departure_changes",
    record(
        route_id=STRING, scheduled_departure_time=EPOCH, actual_departure_time=EPOCH
    ),
)
RAW_FEEDS = TableSpec(RAW, "raw_feeds", key=("source_file",))
RAW_DEPARTURE_DOCUMENTS = TableSpec(
    RAW, "raw_departure_documents", key=("ingestion_id",)
)
RAW_STOP_DOCUMENTS = TableSpec(RAW, "raw_stop_documents", key=("ingestion_id",))


def _daily_staging_spec(name: str, key_column: str) -> TableSpec:
    return TableSpec(
        STAGING,
        name,
        key=(key_column,),
        partition=TimePartitioning("ingestion_timestamp"),
        arrival="ingestion_timestamp",
    )


# Staging: flattened polled documents.
STG_DEPARTURES = _daily_staging_spec("stg_departures", "departure_key")
STG_STOPS = _daily_staging_spec("stg_stops", "stop_key")
STG_ALERTS = _daily_staging_spec("stg_alerts", "alert_key")
STG_ROUTES = TableSpec(
    STAGING, "stg_routes", key=("route_global_id",), arrival="ingestion_timestamp"
)

# Transform: schedule fact tables.
ROUTE_DEPARTURES = TableSpec(TRANSFORM, "route_departures")
ROUTE_DEPARTURES_BY_TRIP = TableSpec(TRANSFORM, "route_departures_by_trip")


def _live_mart_spec(name: str) -> TableSpec:
    return TableSpec(
        ANALYTICS,
        name,
        key=("id",),
        partition=TimePartitioning("departure_date", weekly=True),
    )


# Analytics: data marts.
RELIABILITY_METRICS = _live_mart_spec("reliability_metrics")
DEMAND_METRICS = _live_mart_spec("demand_metrics")
CROWDING_METRICS = _live_mart_spec("crowding_metrics")
REVENUE_METRICS = _live_mart_spec("revenue_metrics")
LIVE_MARTS = (RELIABILITY_METRICS, DEMAND_METRICS, CROWDING_METRICS, REVENUE_METRICS)
# Scheduled totals cover the route's whole agency in ROUTE_PERFORMANCE, and its own trips in ROUTE_PERFORMANCE_BY_TRIP.
ROUTE_PERFORMANCE = TableSpec(
    ANALYTICS,
    "route_performance",
    record(
        route_id=STRING,
        agency=STRING,
        route_short_name=STRING,
        route_long_name=STRING,
        total_trips=LONG,
        total_stops=LONG,
        total_departures=LONG,
        streaming_departures=LONG,
        avg_delay_seconds=DOUBLE,
        on_time_performance=DOUBLE,
    ),
)
ROUTE_PERFORMANCE_BY_TRIP = TableSpec(
    ANALYTICS, "route_performance_by_trip", ROUTE_PERFORMANCE.schema
)
DECISION_SUPPORT = TableSpec(ANALYTICS, "decision_support")

# ML: forecasts and their models.
_FORECAST_BASE_SCHEMA = record(
    route_id=STRING, route_short_name=STRING, agency=STRING, forecast_date=DATE
)
DEMAND_FORECAST = TableSpec(
    ML,
    "demand_forecast",
    record(
        _FORECAST_BASE_SCHEMA,
        predicted_departures=LONG,
        lower_bound=LONG,
        upper_bound=LONG,
        basis=STRING,
        generated_at=TIMESTAMP,
    ),
)
DELAY_FORECAST = TableSpec(
    ML,
    "delay_forecast",
    record(
        _FORECAST_BASE_SCHEMA,
        predicted_avg_delay=DOUBLE,
        predicted_median_delay=DOUBLE,
        lower_bound=DOUBLE,
        upper_bound=DOUBLE,
        generated_at=TIMESTAMP,
    ),
)
DEMAND_BASELINE_FORECAST = TableSpec(ML, "demand_baseline_forecast")
DELAY_BASELINE_FORECAST = TableSpec(ML, "delay_baseline_forecast")
HOURLY_MODELS = TableSpec(ML, "hourly_models")

# Archive: departures, routes and stops backfilled from stored files, timetables and messages.
# A departure's origin is a polled file, the timetable, a live message, or a landed report.
POLLED = "polled"
SCHEDULED = "scheduled"
MESSAGED = "live"
LANDED = "landed"
ARCHIVE_DEPARTURES = TableSpec(
    ARCHIVE,
    "archive_departures",
    record(
        departure_id=STRING,
        origin=STRING,
        stop_id=STRING,
        route_id=STRING,
        trip_id=STRING,
        scheduled_departure_time=EPOCH,
        scheduled_arrival_time=EPOCH,
        actual_departure_time=EPOCH,
        actual_arrival_time=EPOCH,
        is_real_time=BOOLEAN,
        is_cancelled=BOOLEAN,
        delay_seconds=LONG,
        direction_id=INT,
        direction_headsign=STRING,
        agency=STRING,
        city=STRING,
        load_timestamp=TIMESTAMP,
        ingestion_id=LONG,
    ),
    key=("departure_id",),
    partition=_SCHEDULED_DAY_PARTITIONING,
)
ARCHIVE_ROUTES = TableSpec(ARCHIVE, "archive_routes", key=("route_id",))
ARCHIVE_STOPS = TableSpec(ARCHIVE, "archive_stops", key=("stop_id",))

# Live: tables maintained by the streaming jobs.
FIRST_REPORTS = TableSpec(
    LIVE,
    "first_reports",
    schemas.LANDING_DEPARTURES,
    key=("id",),
    partition=TimePartitioning("consumed_at", weekly=True),
)
LAST_PREDICTIONS = TableSpec(
    LIVE,
    "last_predictions",
    record(trip_key=STRING, departure_time=EPOCH, consumed_at=TIMESTAMP),
    key=("trip_key",),
    partition=TimePartitioning("consumed_at", weekly=True),
)
HOURLY_COUNTS = TableSpec(
    LIVE,
    "hourly_counts",
    record(
        agency=STRING,
        hour_start=TIMESTAMP,
        departures=LONG,
        realtime_departures=LONG,
        delayed_departures=LONG,
    ),
    key=("hour_start", "agency"),
    partition=TimePartitioning("hour_start", weekly=True),
)
STREAM_ACTIVITY = TableSpec(
    LIVE,
    "stream_activity",
    record(agency=STRING, seen_at=TIMESTAMP, reports=LONG, latest_at=TIMESTAMP),
)
WATCHED_STOPS = TableSpec(
    LIVE,
    "watched_stops",
    record(
        global_stop_id=STRING,
        stop_name=STRING,
        city=STRING,
        agency=STRING,
        ingestion_id=LONG,
        first_seen_at=TIMESTAMP,
    ),
    key=("global_stop_id",),
)
STORED_OBJECTS = TableSpec(
    LIVE,
    "stored_objects",
    record(
        MESSAGE_POSITION,
        record_index=INT,
        bucket_name=STRING,
        object_key=STRING,
        received_at=TIMESTAMP,
    ),
    key=(*MESSAGE_POSITION.names, "record_index"),
    partition=TimePartitioning("received_at", weekly=True),
)


def processed_files_spec(step_name: str) -> TableSpec:
    """Return the spec of the table that tracks which input files a job step has processed."""
    return TableSpec(
        "progress", step_name, record(path=STRING, modified_at=TIMESTAMP, size=LONG)
    )
