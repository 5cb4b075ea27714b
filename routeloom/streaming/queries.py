"""Named streaming jobs. Each processes new data from an input in `data_dir`, stops, and returns its stored output.

Jobs that read messages or landed reports can also consume a warehouse's file-backed topic.
`files_per_batch` limits the micro-batch size; remaining files go into later batches of the same run.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeloom import schemas, tables
from routeloom.marts import refresh
from routeloom.marts.building import merge_dimensions
from routeloom.sources.inputs import DEFAULT_NOW, Inputs
from routeloom.sources.streams import Stream
from routeloom.storage.warehouse import Warehouse
from routeloom.streaming import consumers, first_seen, monitoring, predictions, producer
from routeloom.streaming.live_marts import keep_marts_current
from routeloom.streaming.messages import DEPARTURE_MESSAGE, parse_valid_reports
from routeloom.streaming.running import run_available
from routeloom.streaming.topics import (
    DEPARTURES_TOPIC,
    FILES_PER_BATCH,
    MESSAGES_PER_BATCH,
    is_broker_position,
    open_topic,
)
from routeloom.views import open_tables


def stream_departure_messages(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
    topic: str = DEPARTURES_TOPIC,
    kafka_servers: str | None = None,
) -> DataFrame:
    """Publish one keyed JSON message per polled departure and return the decoded messages.

    Only single-stop files are used. Without `kafka_servers`, the topic is stored in the warehouse
    and each file is published exactly once, even across restarts.
    """
    warehouse = Warehouse.at(spark, warehouse_dir)
    target = open_topic(warehouse, topic, kafka_servers)
    files = Inputs(spark, data_dir).document_stream("departure_files", files_per_batch)
    run_available(producer.produce, [files], warehouse, target)
    published = (
        target.read() if kafka_servers else target.read().filter("segment IS NOT NULL")
    )
    decoded = published.select(
        "message_key", F.from_json("message_value", DEPARTURE_MESSAGE).alias("body")
    )
    return decoded.select("message_key", "body.*").withColumnRenamed(
        "timestamp", "event_timestamp"
    )


def stream_messages_to_landing(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = FILES_PER_BATCH,
    topic: str = DEPARTURES_TOPIC,
    kafka_servers: str | None = None,
    messages_per_batch: int = MESSAGES_PER_BATCH,
) -> DataFrame:
    """Consume departure messages into the landing table, assigning each an id, and return the landed rows.

    Reads from the first available source: the broker at `kafka_servers`, the `queue_messages` input in
    `data_dir`, or the topic stored there. Redelivered messages are deduplicated, and malformed messages
    go to `rejected_messages`.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.at(spark, warehouse_dir)
    use_export = not kafka_servers and inputs.has("queue_messages")
    source = open_topic(
        Warehouse.at(spark, data_dir),
        topic,
        kafka_servers,
        files_per_batch,
        messages_per_batch,
    )
    streams = (
        [inputs.stream("queue_messages", files_per_batch)]
        if use_export
        else source.subscribe()
    )
    run_available(consumers.land_reports, streams, warehouse, topic)
    landed = warehouse.read(tables.LANDING_DEPARTURES).filter(
        "message_offset IS NOT NULL"
    )
    consumed = (
        landed.filter(is_broker_position(topic))
        if use_export or kafka_servers
        else landed
    )
    return consumed.select(
        "partition_no", "message_offset", *schemas.LANDING_DEPARTURES.names
    )


def stream_rejected_messages(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Run the consumer on `queue_messages` and return the rejected messages with their rejection reasons."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    messages = Inputs(spark, data_dir).stream("queue_messages", files_per_batch)
    run_available(consumers.land_reports, [messages], warehouse)
    rejected = warehouse.read(tables.REJECTED_MESSAGES).filter(
        is_broker_position(DEPARTURES_TOPIC)
    )
    return rejected.select("partition_no", "message_offset", "received_at", "problem")


def stream_prediction_changes(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Land a polled departure only if its trip's predicted time has changed, and return the landed rows.

    Successive polls are mostly duplicates, so this keeps the landing table small. Trip state never
    expires.
    """
    warehouse = Warehouse.at(spark, warehouse_dir)
    files = Inputs(spark, data_dir).stream("departure_files", files_per_batch)
    run_available(predictions.land_changes, [files], warehouse)
    changes = warehouse.read(tables.LANDING_DEPARTURES).filter("trip_key IS NOT NULL")
    return changes.select(
        "id",
        "ingestion_id",
        "trip_key",
        "global_stop_id",
        "global_route_id",
        "agency",
        "scheduled_departure_time",
        "departure_time",
        "is_real_time",
        "delay_seconds",
    )


def stream_departures_dedup(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Store and return the earliest landed report for each id, regardless of how late duplicates arrive."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    run_available(
        first_seen.keep_first_reports,
        _open_landing_streams(spark, data_dir, files_per_batch),
        warehouse,
    )
    return warehouse.read(tables.FIRST_REPORTS)


def stream_recent_merge(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Merge the last hour's messages into the departures archive and return the newly inserted rows.

    Landed reports in `data_dir` are archived first. Existing rows are never updated.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.at(spark, warehouse_dir)
    consumers.archive_landed_reports(warehouse, inputs)
    departures = warehouse.table(tables.ARCHIVE_DEPARTURES)
    start_version = departures.version()
    run_available(
        consumers.archive_recent_reports,
        [inputs.stream("queue_messages", files_per_batch)],
        warehouse,
        now,
    )
    return departures.written_since(start_version).selectExpr(
        "departure_id",
        "stop_id",
        "route_id",
        "agency",
        "city",
        "scheduled_departure_time",
        "actual_departure_time",
        "CAST(delay_seconds AS int) AS delay_seconds",
        "is_real_time",
        "load_timestamp",
    )


def stream_reliability_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally refresh the reliability mart from the stream of landed reports and return it.

    Reports may arrive in any order. After each batch, the mart matches a full rebuild from the reports so far.
    """
    return _stream_into_mart(
        refresh.RELIABILITY,
        data_dir,
        Warehouse.at(spark, warehouse_dir),
        files_per_batch,
    )


def stream_demand_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally refresh the demand mart from the stream of landed reports and return it.

    Reports may arrive in any order. After each batch, the mart matches a full rebuild from the reports so far.
    """
    return _stream_into_mart(
        refresh.DEMAND, data_dir, Warehouse.at(spark, warehouse_dir), files_per_batch
    ).drop("id")


def stream_hourly_counts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count total, real-time and delayed reports per agency and hour.

    The current hour is included. Late reports are always added to their hour's counts.
    """
    warehouse = Warehouse.at(spark, warehouse_dir)
    run_available(
        monitoring.count_hourly,
        _open_landing_streams(spark, data_dir, files_per_batch),
        warehouse,
    )
    return warehouse.read(tables.HOURLY_COUNTS)


def stream_freshness(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return whether each agency reported in the last hour, and the age of its latest report."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    run_available(
        monitoring.track_activity,
        _open_landing_streams(spark, data_dir, files_per_batch),
        warehouse,
        now,
    )
    return monitoring.compute_freshness(warehouse.read(tables.STREAM_ACTIVITY), now)


def stream_stop_discovery(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Discover stops to watch from overlapping nearby-stop polls, tagging each with its first polled location."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    files = Inputs(spark, data_dir).document_stream("stop_files", files_per_batch)
    run_available(first_seen.discover_stops, [files], warehouse)
    return warehouse.read(tables.WATCHED_STOPS)


def stream_storage_events(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Consume storage notifications and return the newly stored objects that are waiting to be loaded."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    messages = Inputs(spark, data_dir).stream("queue_messages", files_per_batch)
    run_available(consumers.list_stored_objects, [messages], warehouse)
    columns = (
        "partition_no",
        "message_offset",
        "record_index",
        "bucket_name",
        "object_key",
    )
    return warehouse.read(tables.STORED_OBJECTS).select(*columns)


def _open_landing_streams(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> list[Stream]:
    source = open_tables(spark, data_dir)
    if isinstance(source, Warehouse):
        streams = open_topic(source, files_per_batch=files_per_batch).subscribe()
        return [
            Stream(parse_valid_reports(messages), name) for messages, name in streams
        ]
    return [source.inputs.stream("landing_departures", files_per_batch)]


def _stream_into_mart(
    mart: refresh.Mart, data_dir: str, warehouse: Warehouse, files_per_batch: int | None
) -> DataFrame:
    merge_dimensions(warehouse, open_tables(warehouse.spark, data_dir), [mart])
    run_available(
        keep_marts_current,
        _open_landing_streams(warehouse.spark, data_dir, files_per_batch),
        warehouse,
        [mart],
    )
    # Even if no batch ran, the mart may need to be created or refreshed for a new timetable.
    refresh.refresh_marts(warehouse, [mart])
    return warehouse.read(mart.table)
