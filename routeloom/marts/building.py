"""Jobs that incrementally update the live marts and fully rebuild the other marts."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from routeloom import tables
from routeloom.marts.recommendations import build_recommendation_mart
from routeloom.marts.refresh import ALL_MARTS, Mart, refresh_marts
from routeloom.marts.summary import LiveMarts
from routeloom.raw.merges import merge_landed_departures, merge_landed_timetable
from routeloom.storage.versions import Marks
from routeloom.storage.warehouse import TableSpec, Warehouse
from routeloom.views import Views


def merge_dimensions(
    warehouse: Warehouse, source: Views | Warehouse, marts: Sequence[Mart] = ALL_MARTS
) -> None:
    """Merge the landed timetable tables that the given marts use as dimensions."""
    merge_landed_timetable(
        warehouse,
        source,
        [dimension for mart in marts for dimension in mart.dimensions],
    )


def update_marts(
    warehouse: Warehouse,
    source: Views | Warehouse,
    marts: Sequence[Mart] = ALL_MARTS,
    cutoffs: Sequence[datetime] = (),
) -> None:
    """Merge data landed in `source` since the last run, refreshing the marts after each cutoff and at the end."""
    refresh = partial(refresh_marts, warehouse, marts)
    merge_dimensions(warehouse, source, marts)
    merge_landed_departures(warehouse, source, cutoffs, refresh)
    refresh()


def refresh_recommendations(warehouse: Warehouse) -> None:
    """Refresh the four live marts, then rebuild the downstream recommendation mart if it is stale."""
    refresh_marts(warehouse)
    rebuild_if_stale(
        warehouse, tables.DECISION_SUPPORT, tables.LIVE_MARTS, _build_recommendations
    )


def rebuild_if_stale(
    warehouse: Warehouse,
    spec: TableSpec,
    sources: Sequence[TableSpec],
    build: Callable[[Warehouse], DataFrame],
) -> None:
    """Fully rebuild a table if it or any of its `sources` has changed since the last build."""
    table = warehouse.table(spec)
    source_versions = _versions(warehouse, sources)
    if is_stale(warehouse, spec, sources):
        table.overwrite(
            build(warehouse), source_versions | {spec.name: table.version() + 1}
        )


def is_stale(
    warehouse: Warehouse, spec: TableSpec, sources: Sequence[TableSpec]
) -> bool:
    """Return whether the table or any of `sources` has changed since `rebuild_if_stale` last built it."""
    table = warehouse.table(spec)
    return any(
        table.mark(name) != version
        for name, version in _versions(warehouse, (*sources, spec)).items()
    )


def _versions(warehouse: Warehouse, specs: Sequence[TableSpec]) -> Marks:
    return {spec.name: warehouse.table(spec).version() for spec in specs}


def _build_recommendations(warehouse: Warehouse) -> DataFrame:
    return build_recommendation_mart(LiveMarts.of(warehouse))
