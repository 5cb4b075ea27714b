"""Convert polled departure documents into one keyed JSON message per departure."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from routeloom.functions.agencies import id_prefix
from routeloom.functions.basics import or_else
from routeloom.functions.clock import format_iso_timestamp
from routeloom.functions.keys import event_key
from routeloom.functions.service import compute_delay
from routeloom.sources import documents
from routeloom.storage.warehouse import Warehouse
from routeloom.streaming.messages import DEPARTURE_MESSAGE
from routeloom.streaming.topics import FolderTopic, Topic

# Message defaults for string fields that are missing from the source document.
_TEXT_DEFAULTS = {
    "stop_name": "Unknown",
    "global_route_id": "",
    "route_short_name": "",
    "route_long_name": "",
    "trip_search_key": "",
}


def extract_departure_reports(
    files: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Return a departure report, without an agency, for each schedule item in single-stop files with a stop id."""
    entries = documents.extract_single_stop_entries(files).filter(
        "stop.global_stop_id != ''"
    )
    is_real_time = or_else("item.is_real_time", False)
    delay = F.when(
        is_real_time,
        compute_delay("item.departure_time", "item.scheduled_departure_time"),
    )
    return documents.explode_schedule_items(entries).select(
        format_iso_timestamp("ingestion_timestamp").alias("event_timestamp"),
        "stop.global_stop_id",
        "stop.stop_name",
        "route.global_route_id",
        "route.route_short_name",
        "route.route_long_name",
        F.col("stop.city_name").alias("city"),
        "item.scheduled_departure_time",
        "item.departure_time",
        is_real_time.alias("is_real_time"),
        "item.trip_search_key",
        delay.try_cast("int").alias("delay_seconds"),
        *extra_columns,
    )


def build_departure_messages(files: DataFrame) -> DataFrame:
    """Build the key and JSON value for each departure, using its file's ingestion time as `received_at`."""
    reports = extract_departure_reports(files, "ingestion_timestamp").fillna(
        _TEXT_DEFAULTS
    )
    reports = reports.withColumnRenamed("event_timestamp", "timestamp")
    return reports.withColumn("agency", id_prefix("global_route_id", "Unknown")).select(
        event_key("global_stop_id", "global_route_id", "trip_search_key").alias(
            "message_key"
        ),
        F.to_json(
            F.struct(*DEPARTURE_MESSAGE.names), {"ignoreNullFields": "false"}
        ).alias("message_value"),
        F.col("ingestion_timestamp").alias("received_at"),
    )


def produce(files: DataFrame, warehouse: Warehouse, topic: Topic) -> DataStreamWriter:
    """Build a job that publishes departures from a stream of polled files to a topic."""
    return topic.writer(build_departure_messages(files), warehouse)


def copy_backlog(
    messages: DataFrame, warehouse: Warehouse, topic: FolderTopic
) -> DataStreamWriter:
    """Build a job that copies exported broker messages to a file-backed topic, preserving partitions and offsets."""
    return topic.writer(messages.filter(F.col("topic") == topic.name), warehouse)
