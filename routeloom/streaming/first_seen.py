"""Streaming jobs that permanently store the first occurrence of each key.

A watermark would expire keys, but duplicates can arrive at any time, so the target table holds the
deduplication state. Every upsert keeps the earliest row, so the result is independent of batch order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from routeloom import tables
from routeloom.functions.agencies import id_prefix
from routeloom.functions.basics import or_else
from routeloom.operators.dedup import first_per_key
from routeloom.raw.current import LANDED_REPORT_ORDER
from routeloom.sources.documents import extract_nearby_stops
from routeloom.storage.merge import upsert
from routeloom.storage.warehouse import Warehouse
from routeloom.streaming.running import for_each_batch


def keep_first_reports(landed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Build a job that stores the earliest report for each id."""

    def upsert_batch(batch_df: DataFrame) -> None:
        upsert(
            warehouse.table(tables.FIRST_REPORTS),
            batch_df,
            LANDED_REPORT_ORDER,
            keep=first_per_key,
        )

    return for_each_batch(landed, warehouse, tables.FIRST_REPORTS.name, upsert_batch)


def discover_stops(stop_files: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Build a job that records the stops to watch, tagging each with the first polled location that returned it."""
    valid_stops = extract_nearby_stops(stop_files).filter("stop.global_stop_id != ''")
    observations = valid_stops.select(
        "stop.global_stop_id",
        F.coalesce("stop.stop_name", "stop.global_stop_id").alias("stop_name"),
        or_else("location.name", "Unknown").alias("city"),
        id_prefix("stop.global_stop_id", "Unknown").alias("agency"),
        "ingestion_id",
        F.col("ingestion_timestamp").alias("first_seen_at"),
        "stop_no",
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        order_by = ["first_seen_at", "ingestion_id", "stop_no"]
        upsert(
            warehouse.table(tables.WATCHED_STOPS),
            batch_df,
            order_by,
            keep=first_per_key,
        )

    return for_each_batch(
        observations, warehouse, tables.WATCHED_STOPS.name, upsert_batch
    )
