"""Batch pipeline: process downloaded feeds through the landing, raw and fact layers into all marts."""

import logging
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame

from routeloom import tables
from routeloom.ingest.feed_loading import load_feeds
from routeloom.marts.building import is_stale, rebuild_if_stale, refresh_recommendations
from routeloom.marts.performance import (
    build_performance_mart,
    service_by_trip,
    extract_scheduled_service,
)
from routeloom.raw.current import Timetable
from routeloom.raw.merges import merge_stored_landing
from routeloom.session import run_concurrently
from routeloom.storage.warehouse import Warehouse
from routeloom.timetable.facts import departures_by_trip

log = logging.getLogger(__name__)

STAGES = ("landing", "raw", "facts", "marts")

_DECLARED_TABLES = (
    *tables.LANDING_TABLES,
    *tables.RAW_TIMETABLE,
    tables.RAW_DEPARTURES,
    tables.ROUTE_PERFORMANCE_BY_TRIP,
)
_SERVICE_SOURCES = (tables.RAW_ROUTES, tables.ROUTE_DEPARTURES_BY_TRIP)
_PERFORMANCE_SOURCES = (*_SERVICE_SOURCES, tables.RAW_DEPARTURES)


def run_batch(
    warehouse: Warehouse, archives: DataFrame, stages: Collection[str] = STAGES
) -> None:
    """Run the selected stages (all by default) in order.

    A failed stage raises, so later stages do not start. Table writes are atomic and stages are
    idempotent, so an interrupted run can be recovered by rerunning it.
    """
    unknown = set(stages) - set(STAGES)
    if unknown:
        raise ValueError(f"Unknown stages {sorted(unknown)}; choose from {STAGES}")
    for spec in _DECLARED_TABLES:
        warehouse.table(spec).create()
    jobs = (
        partial(load_feeds, archives=archives),
        merge_stored_landing,
        _build_facts,
        _build_marts,
    )
    for stage, job in zip(STAGES, jobs, strict=True):
        if stage in stages:
            log.info("Batch stage: %s", stage)
            job(warehouse)


def _build_facts(warehouse: Warehouse) -> None:
    rebuild_if_stale(
        warehouse, tables.ROUTE_DEPARTURES_BY_TRIP, tables.RAW_TIMETABLE, _compute_facts
    )


def _build_marts(warehouse: Warehouse) -> None:
    steps = [
        partial(refresh_recommendations, warehouse),
        partial(
            rebuild_if_stale,
            warehouse,
            tables.ROUTE_PERFORMANCE_BY_TRIP,
            _PERFORMANCE_SOURCES,
            _compute_performance,
        ),
    ]
    run_concurrently(warehouse.spark, steps)


def _compute_facts(warehouse: Warehouse) -> DataFrame:
    return departures_by_trip(Timetable(warehouse))


def _compute_performance(warehouse: Warehouse) -> DataFrame:
    """Compute the performance mart, reusing the stored scheduled totals unless they are stale.

    Reports arrive far more often than timetables and do not affect those totals.
    """
    if is_stale(warehouse, tables.ROUTE_PERFORMANCE_BY_TRIP, _SERVICE_SOURCES):
        service = service_by_trip(*map(warehouse.read, _SERVICE_SOURCES))
    else:
        service = extract_scheduled_service(
            warehouse.read(tables.ROUTE_PERFORMANCE_BY_TRIP)
        )
    return build_performance_mart(service, warehouse.read(tables.RAW_DEPARTURES))
