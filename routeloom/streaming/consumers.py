"""Streaming jobs that consume topics.

A broker can redeliver a message, and a micro-batch can be replayed. These jobs are idempotent because
they only insert rows whose key is not in the target table. This needs no streaming state that could
outgrow memory and no watermark that would drop late data.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from routeloom import tables
from routeloom.ingest.progress import read_new_files
from routeloom.ingest.rejects import report
from routeloom.operators.dedup import first_per_key
from routeloom.operators.joins import anti_join
from routeloom.sources.inputs import Inputs
from routeloom.storage.merge import insert_missing, find_existing_partitions
from routeloom.storage.scratch import cached
from routeloom.storage.warehouse import Table, Warehouse
from routeloom.streaming.messages import (
    POSITION_COLUMNS,
    parse_storage_notifications,
    parse_reports,
)
from routeloom.streaming.running import for_each_batch
from routeloom.streaming.topics import (
    DEPARTURES_TOPIC,
    STORAGE_EVENTS_TOPIC,
    select_topic_messages,
)

RECENT_WINDOW = timedelta(hours=1)
LIVE_ID_PREFIX = "STREAM_"


def land_reports(
    messages: DataFrame,
    warehouse: Warehouse,
    topic: str = DEPARTURES_TOPIC,
    consumed_at: Column | None = None,
) -> DataStreamWriter:
    """Build a job that appends valid departure messages to the landing table and records rejected ones.

    `consumed_at` defaults to the time the message was received.
    """
    landed_at = F.col("received_at") if consumed_at is None else consumed_at

    def process_batch(batch_df: DataFrame) -> None:
        # Deduplicating first also spreads the parsing across tasks, even if the topic's partitions are skewed.
        with cached(parse_reports(first_per_key(batch_df, POSITION_COLUMNS))) as parsed:
            valid_reports = parsed.filter("problem IS NULL").withColumn(
                "consumed_at", landed_at
            )
            _insert_new_messages(
                warehouse.table(tables.LANDING_DEPARTURES), valid_reports
            )
            report(
                warehouse.table(tables.REJECTED_MESSAGES),
                parsed.filter("problem IS NOT NULL"),
            )

    return for_each_batch(
        select_topic_messages(messages, topic), warehouse, "consumer", process_batch
    )


def archive_landed_reports(warehouse: Warehouse, inputs: Inputs) -> None:
    """Insert the earliest report per id from unprocessed landing files into the departures archive."""
    if new_files := read_new_files(
        warehouse, inputs, "landing_departures", tables.ARCHIVE
    ):
        departures = _to_archive_departures(new_files.rows, tables.LANDED)
        tiebreakers = (
            name
            for name in tables.ARCHIVE_DEPARTURES.schema.names
            if name in departures.columns
        )
        _insert_reported_departures(
            warehouse,
            first_per_key(departures, ["id"], ["load_timestamp", *tiebreakers]),
        )
        new_files.mark_as_read(warehouse)


def archive_recent_reports(
    messages: DataFrame, warehouse: Warehouse, now: datetime
) -> DataStreamWriter:
    """Build a job that archives the last hour's messages with both departure times set, skipping existing ids."""
    valid_filter = "problem IS NULL AND scheduled_departure_time IS NOT NULL AND departure_time IS NOT NULL"

    def process_batch(batch_df: DataFrame) -> None:
        with cached(parse_reports(first_per_key(batch_df, POSITION_COLUMNS))) as parsed:
            reports = parsed.filter(valid_filter).withColumnRenamed(
                "received_at", "consumed_at"
            )
            earliest = first_per_key(
                reports,
                ["id"],
                ["consumed_at", "partition_no", "message_offset", "segment"],
            )
            _insert_reported_departures(
                warehouse, _to_archive_departures(earliest, tables.MESSAGED)
            )
            report(
                warehouse.table(tables.REJECTED_MESSAGES),
                parsed.filter("problem IS NOT NULL"),
            )

    recent = select_topic_messages(messages, DEPARTURES_TOPIC).filter(
        F.col("received_at") >= now - RECENT_WINDOW
    )
    return for_each_batch(recent, warehouse, "recent_reports", process_batch)


def list_stored_objects(messages: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Build a job that records newly stored objects that are waiting to be loaded."""

    def process_batch(batch_df: DataFrame) -> None:
        _insert_new_messages(
            warehouse.table(tables.STORED_OBJECTS), batch_df.distinct()
        )

    objects = parse_storage_notifications(
        select_topic_messages(messages, STORAGE_EVENTS_TOPIC)
    )
    return for_each_batch(objects, warehouse, "storage_events", process_batch)


def _to_archive_departures(landed: DataFrame, origin: str) -> DataFrame:
    renamed = landed.withColumnsRenamed(tables.RAW_DEPARTURE_RENAMES).fillna(
        {"is_real_time": False}
    )
    return renamed.withColumns(
        {"departure_id": F.concat(F.lit(LIVE_ID_PREFIX), "id"), "origin": F.lit(origin)}
    )


def _insert_reported_departures(warehouse: Warehouse, departures: DataFrame) -> None:
    """Insert departures whose id is not yet in the archive.

    An id does not determine the date, so partitions cannot be pruned. Filtering on the id prefix
    still lets the scan skip files from other origins.
    """
    table = warehouse.table(tables.ARCHIVE_DEPARTURES)
    existing_ids = (
        table.read()
        .filter(F.col("departure_id").startswith(LIVE_ID_PREFIX))
        .select("departure_id")
    )
    table.rewrite((), anti_join(departures, existing_ids))


def _insert_new_messages(table: Table, df: DataFrame) -> None:
    """Insert rows whose key is not yet in the table.

    A redelivered message keeps its timestamp, so only the batch's partitions need to be checked.
    """
    insert_missing(table, df, partitions=find_existing_partitions(table, df))
