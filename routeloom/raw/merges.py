"""Incremental upserts into the stored raw tables.

Landed rows are new if their input file is unprocessed, or if they were added to a warehouse's landing table
after the last merged version. Timestamps are ignored, so late-arriving and tied rows are picked up.
Only the `merge_newer_` functions use a high watermark, for sources that are known to deliver in order.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom import tables
from routeloom.functions.clock import HOUR
from routeloom.ingest.progress import read_new_files
from routeloom.operators.dedup import greatest_per_key
from routeloom.raw.current import RAW_REPORT_ORDER, TIMETABLE_SOURCES, as_raw_departures
from routeloom.session import run_concurrently
from routeloom.storage.merge import find_changes, get_high_watermark, upsert
from routeloom.storage.scratch import Scratch
from routeloom.storage.versions import Marks
from routeloom.storage.warehouse import TableSpec, Warehouse
from routeloom.views import Views


def merge_timetable_rows(
    warehouse: Warehouse, raw: TableSpec, landed: DataFrame, marks: Marks | None = None
) -> None:
    """Upsert landed rows into a raw timetable table by key, without a watermark filter."""
    upsert(
        warehouse.table(raw), landed, ["loaded_at"], keep=greatest_per_key, marks=marks
    )


def merge_departures(
    warehouse: Warehouse, landed: DataFrame, marks: Marks | None = None
) -> None:
    """Upsert reports by id, without a watermark filter, and log the changes for incremental mart updates.

    The initial load is not logged, because an empty mart is always built in full.
    """
    reports = as_raw_departures(landed)
    if warehouse.table(tables.RAW_DEPARTURES).is_empty():
        upsert(
            warehouse.table(tables.RAW_DEPARTURES),
            reports,
            RAW_REPORT_ORDER,
            marks=marks,
        )
        return
    with Scratch(warehouse.spark) as scratch, warehouse.transaction() as txn:
        raw = txn.table(tables.RAW_DEPARTURES)
        change_log = txn.table(tables.DEPARTURE_CHANGES)
        changes = find_changes(raw, reports, RAW_REPORT_ORDER, scratch)
        changed_route_hours = _distinct_route_hours(
            changes.added.unionByName(changes.replaced)
        )
        run_concurrently(
            warehouse.spark,
            [
                partial(change_log.append, changed_route_hours),
                partial(changes.apply_to, raw, marks),
            ],
        )


def merge_newer_timetable_rows(
    warehouse: Warehouse, raw: TableSpec, landed: DataFrame
) -> None:
    """Upsert landed rows loaded after the table's high watermark, or all rows on the first run."""
    watermark = get_high_watermark(warehouse.table(raw))
    merge_timetable_rows(
        warehouse,
        raw,
        landed if watermark is None else landed.filter(F.col("loaded_at") > watermark),
    )


def merge_newer_departures(warehouse: Warehouse, landed: DataFrame) -> None:
    """Upsert reports consumed after the table's high watermark, or all reports on the first run."""
    watermark = get_high_watermark(warehouse.table(tables.RAW_DEPARTURES))
    merge_departures(
        warehouse,
        (
            landed
            if watermark is None
            else landed.filter(F.col("consumed_at") > watermark)
        ),
    )


def merge_landed_timetable(
    warehouse: Warehouse,
    source: Views | Warehouse,
    specs: Sequence[TableSpec] = tables.RAW_TIMETABLE,
) -> None:
    """Incrementally merge the landing tables of `source` into the raw timetable tables in `specs`."""

    def merge(raw: TableSpec, landing: TableSpec) -> None:
        _merge_incremental(
            warehouse,
            source,
            raw,
            landing,
            partial(merge_timetable_rows, warehouse, raw),
        )

    run_concurrently(
        warehouse.spark,
        [
            partial(merge, raw, landing)
            for raw, landing in TIMETABLE_SOURCES
            if raw in specs
        ],
    )


def merge_landed_departures(
    warehouse: Warehouse,
    source: Views | Warehouse,
    cutoffs: Sequence[datetime] = (),
    after_cutoff: Callable[[], None] = lambda: None,
) -> None:
    """Incrementally merge the landed reports of `source` into the raw departures.

    Reports consumed before each of `cutoffs` are merged as a separate batch.
    """

    def merge(landed: DataFrame, marks: Marks) -> None:
        for cutoff in sorted(cutoffs):
            merge_departures(warehouse, landed.filter(F.col("consumed_at") < cutoff))
            after_cutoff()
            landed = landed.filter(F.col("consumed_at") >= cutoff)
        merge_departures(warehouse, landed, marks)

    _merge_incremental(
        warehouse, source, tables.RAW_DEPARTURES, tables.LANDING_DEPARTURES, merge
    )


def merge_stored_landing(warehouse: Warehouse) -> None:
    """Incrementally merge the warehouse's own landing tables into all five raw tables."""
    merges = (merge_landed_departures, merge_landed_timetable)
    run_concurrently(
        warehouse.spark, [partial(merge, warehouse, warehouse) for merge in merges]
    )


def departures_are_merged(warehouse: Warehouse) -> bool:
    """Return whether the raw departures are up to date with the warehouse's own landing table."""
    merged_version = warehouse.table(tables.RAW_DEPARTURES).mark(
        _version_mark_key(warehouse), 0
    )
    return merged_version == warehouse.table(tables.LANDING_DEPARTURES).version()


def _version_mark_key(source: Warehouse) -> str:
    return f"landing version of {source.root.qualified_uri()}"


def _merge_incremental(
    warehouse: Warehouse,
    source: Views | Warehouse,
    raw: TableSpec,
    landing: TableSpec,
    merge: Callable[[DataFrame, Marks], None],
) -> None:
    if isinstance(source, Warehouse):
        mark_key = _version_mark_key(source)
        source_version = source.table(landing).version()
        merged_version = warehouse.table(raw).mark(mark_key, 0)
        if source_version > merged_version:
            merge(
                source.table(landing).written_since(merged_version),
                {mark_key: source_version},
            )
    elif new_files := read_new_files(warehouse, source.inputs, landing.name, raw.name):
        merge(new_files.rows, {})
        new_files.mark_as_read(warehouse)
    warehouse.table(raw).create()


def _distinct_route_hours(departures: DataFrame) -> DataFrame:
    time_cols = ("scheduled_departure_time", "actual_departure_time")
    hour_cols = (
        F.try_subtract(column, F.pmod(column, F.lit(HOUR))).alias(column)
        for column in time_cols
    )
    return departures.select("route_id", *hour_cols).distinct()
