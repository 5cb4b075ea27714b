"""History pipeline: build one departures table from polled files, the timetable and live messages."""

from collections.abc import Collection
from datetime import datetime

from routeloom import tables
from routeloom.archive.backfill import load_departures
from routeloom.archive.reports import HISTORY_ORIGINS
from routeloom.functions.clock import utc_date
from routeloom.sources.inputs import Inputs
from routeloom.storage.warehouse import Warehouse
from routeloom.streaming.consumers import archive_recent_reports
from routeloom.streaming.running import run_available
from routeloom.timetable.history import BackfillConfig, backfill_departures
from routeloom.views import Views


def run_history(
    warehouse: Warehouse,
    inputs: Inputs,
    now: datetime,
    origins: Collection[str] = HISTORY_ORIGINS,
) -> None:
    """Load the selected origins (all by default) in order. The first origin to load an id takes precedence.

    Reads the timetable from `inputs`, falling back to the warehouse's landing tables.
    """
    if unknown := set(origins) - set(HISTORY_ORIGINS):
        raise ValueError(
            f"Unknown origins {sorted(unknown)}; choose from {HISTORY_ORIGINS}"
        )
    if tables.POLLED in origins:
        load_departures(warehouse, inputs)
    if tables.SCHEDULED in origins:
        timetable_source = (
            Views(inputs) if inputs.has(tables.LANDING_TRIPS.name) else warehouse
        )
        backfill_departures(warehouse, timetable_source, BackfillConfig(utc_date(now)))
    if tables.MESSAGED in origins:
        run_available(
            archive_recent_reports, [inputs.stream("queue_messages")], warehouse, now
        )
