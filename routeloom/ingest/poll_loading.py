"""Load polled JSON files into the raw document tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom import tables
from routeloom.functions.basics import or_else
from routeloom.functions.clock import folder_hour, iso_timestamp
from routeloom.functions.variants import get_field, has, is_object
from routeloom.ingest.rejects import report_files
from routeloom.sources.documents import FILE_COLUMNS, parse_files
from routeloom.storage.warehouse import Table, Warehouse

REQUIRED_FIELDS = ("stop", "departures", "timestamp")


def load_departure_files(
    warehouse: Warehouse, files: DataFrame, dry_run: bool = False
) -> DataFrame:
    """Append each raw JSON object with its stop and fetch time, and return the table contents.

    A dry run writes nothing and returns the rows that would have been appended.
    """
    payload_time = iso_timestamp(get_field("document", "$.timestamp", "string"))
    fetch_time = F.when(has("document", "timestamp"), payload_time).otherwise(
        F.col("ingestion_timestamp")
    )
    table = warehouse.table(tables.RAW_DEPARTURE_DOCUMENTS)
    files = _filter_new_files(table, files)
    documents = _parse_json_objects(files).select(
        *FILE_COLUMNS,
        or_else(get_field("document", "$.stop.global_stop_id", "string"), "").alias(
            "stop_global_id"
        ),
        or_else(get_field("document", "$.stop.stop_name", "string"), "").alias(
            "stop_name"
        ),
        fetch_time.alias("fetch_timestamp"),
        folder_hour("source_file").alias("folder_hour"),
        has("document", *REQUIRED_FIELDS).alias("has_required_fields"),
        "raw_json",
    )
    return _load(table, files, documents, dry_run)


def load_stop_files(
    warehouse: Warehouse, files: DataFrame, dry_run: bool = False
) -> DataFrame:
    """Append each JSON object's stops array with the polled location, and return the table contents.

    A dry run writes nothing and returns the rows that would have been appended.
    """
    stops = F.coalesce(get_field("document", "$.stops", "array<variant>"), F.array())
    table = warehouse.table(tables.RAW_STOP_DOCUMENTS)
    files = _filter_new_files(table, files)
    parsed = _parse_json_objects(files).withColumn("stops", stops)
    documents = parsed.select(
        *FILE_COLUMNS,
        or_else(get_field("document", "$.location.lat", "double"), 0.0).alias(
            "location_lat"
        ),
        or_else(get_field("document", "$.location.lon", "double"), 0.0).alias(
            "location_lon"
        ),
        F.size("stops").alias("stops_count"),
        F.to_json(F.struct("stops")).alias("raw_json"),
    )
    return _load(table, files, documents, dry_run)


def _filter_new_files(table: Table, files: DataFrame) -> DataFrame:
    return (
        files
        if table.is_empty()
        else files.join(table.read(), "ingestion_id", "left_anti")
    )


def _parse_json_objects(files: DataFrame) -> DataFrame:
    return parse_files(files).filter(is_object("document"))


def _load(
    table: Table, files: DataFrame, documents: DataFrame, dry_run: bool
) -> DataFrame:
    if dry_run:
        return documents
    table.append(documents)
    # Files missing from the table were rejected. An anti-join on the ID finds them without reparsing.
    rejected = files.join(table.read(), "ingestion_id", "left_anti")
    report_files(
        table.warehouse,
        table.spec.name,
        rejected,
        "ingestion_timestamp",
        "not a JSON object",
    )
    return table.read()
