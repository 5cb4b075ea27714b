"""Incrementally refresh the four live marts, producing the same result as a full rebuild.

Every merge into the raw departures logs the routes and hours of the rows it inserted or replaced,
and every mart tracks the last change log version it applied. A refresh maps the unapplied entries
to route-days, recomputes those from all of their raw rows, and replaces their stored rows. This keeps
results exact for medians, late-arriving reports and reports that moved to another day.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from routeloom import tables
from routeloom.marts.changes import (
    RouteDays,
    get_headway_refresh_scope,
    get_changed_route_days,
)
from routeloom.marts.crowding import crowding_mart
from routeloom.marts.demand import demand_mart, redescribed_rows
from routeloom.marts.reliability import reliability_mart
from routeloom.marts.revenue import revenue_mart
from routeloom.operators.joins import semi_join
from routeloom.session import run_concurrently
from routeloom.storage.merge import replace_matching
from routeloom.storage.scratch import Scratch
from routeloom.storage.versions import Marks
from routeloom.storage.warehouse import TableSource, TableSpec, Warehouse

_CHANGE_LOG = tables.DEPARTURE_CHANGES
# IDs are hashes of concatenated strings, which can collide across routes when names contain the separator.
_ROW_KEY = ("id", "route_global_id")


class Mart(NamedTuple):
    """Definition of a mart's table, build function and dependencies.

    Attributes:
        build: Takes the raw departures, then the `upstream` marts, then the `dimensions`.
        renew: Takes stored rows and the `dimensions`, and returns updated rows for those with stale attributes.
        uses_headways: Whether a departure also affects the mart row of the next departure. If so,
            `build` also takes `with_predecessors`.
    """

    table: TableSpec
    build: Callable[..., DataFrame]
    upstream: tuple["Mart", ...] = ()
    dimensions: tuple[TableSpec, ...] = ()
    renew: Callable[..., DataFrame] | None = None
    uses_headways: bool = False

    @property
    def inputs(self) -> tuple[TableSpec, ...]:
        return (
            tables.RAW_DEPARTURES,
            *(dependency.table for dependency in self.upstream),
            *self.dimensions,
        )


RELIABILITY = Mart(tables.RELIABILITY_METRICS, reliability_mart, uses_headways=True)
DEMAND = Mart(
    tables.DEMAND_METRICS,
    demand_mart,
    dimensions=(tables.RAW_STOPS, tables.RAW_ROUTES),
    renew=redescribed_rows,
)
CROWDING = Mart(tables.CROWDING_METRICS, crowding_mart)
REVENUE = Mart(tables.REVENUE_METRICS, revenue_mart, upstream=(RELIABILITY,))
ALL_MARTS = (RELIABILITY, DEMAND, CROWDING, REVENUE)


class _PendingRefresh(NamedTuple):
    """The scope of an incremental refresh, computed once and shared by all marts."""

    changed: RouteDays
    with_predecessors: DataFrame | None
    # Mart partitions that contain the changed days.
    weeks: set[str]


def refresh_marts(
    warehouse: Warehouse,
    marts: Sequence[Mart] = ALL_MARTS,
    source: TableSource | None = None,
) -> None:
    """Refresh marts from the raw tables in dependency order.

    An empty mart is built in full. Pass `source` to supply its input tables if the warehouse does not
    store them. A mart's rows and its applied change log version are committed atomically, so an
    interrupted refresh is safe to rerun.
    """
    chains = (
        _build_dependency_chains(marts)
        if source is None
        else [(mart,) for mart in marts]
    )
    target_marts = [mart for chain in chains for mart in chain]
    log_version = warehouse.table(_CHANGE_LOG).version()
    applied_versions = {
        mart.table.name: _get_applied_log_version(warehouse, mart)
        for mart in target_marts
    }
    min_version = min(
        (version for version in applied_versions.values() if version is not None),
        default=log_version,
    )

    with Scratch(warehouse.spark) as scratch:
        pending = (
            _get_pending_refresh(warehouse, target_marts, min_version, scratch)
            if min_version < log_version
            else None
        )

        def refresh_chain(chain: Sequence[Mart]) -> None:
            *upstream, mart = chain
            run_concurrently(
                warehouse.spark,
                [partial(refresh_chain, [dependency]) for dependency in upstream],
            )
            if applied_versions[mart.table.name] is None:
                _rebuild_mart(
                    warehouse,
                    mart,
                    source or warehouse,
                    {_CHANGE_LOG.name: log_version},
                )
            elif applied_versions[mart.table.name] < log_version:
                _merge_changed_days(
                    warehouse, mart, pending, {_CHANGE_LOG.name: log_version}
                )
            _refresh_dimension_columns(warehouse, mart)

        run_concurrently(
            warehouse.spark, [partial(refresh_chain, chain) for chain in chains]
        )


def _build_dependency_chains(marts: Sequence[Mart]) -> list[tuple[Mart, ...]]:
    """Group marts into independent chains in which the last mart depends on the others."""
    if CROWDING in marts:
        # The crowding mart is being refreshed anyway, so reusing it saves the revenue mart a scan of the departures.
        marts = [
            (
                mart._replace(upstream=(*mart.upstream, CROWDING))
                if mart == REVENUE
                else mart
            )
            for mart in marts
        ]
    upstream = [dependency for mart in marts for dependency in mart.upstream]
    return [(*mart.upstream, mart) for mart in marts if mart not in upstream]


def _get_applied_log_version(warehouse: Warehouse, mart: Mart) -> int | None:
    """Return the last change log version applied to the mart, or None if it needs a full build."""
    table = warehouse.table(mart.table)
    return None if table.is_empty() else table.mark(_CHANGE_LOG.name)


def _get_dimension_versions(warehouse: Warehouse, mart: Mart) -> Marks:
    return {
        dimension.name: warehouse.table(dimension).version()
        for dimension in mart.dimensions
    }


def _rebuild_mart(
    warehouse: Warehouse, mart: Mart, source: TableSource, marks: Marks
) -> None:
    marks = marks | _get_dimension_versions(warehouse, mart)
    warehouse.table(mart.table).overwrite(
        mart.build(*map(source.read, mart.inputs)), marks
    )


def _merge_changed_days(
    warehouse: Warehouse, mart: Mart, pending: _PendingRefresh, marks: Marks
) -> None:
    """Recompute and replace the rows of the changed route-days. Rows with no remaining reports are deleted."""
    changed, with_predecessors, partitions = pending
    build = (
        partial(mart.build, with_predecessors=with_predecessors)
        if mart.uses_headways
        else mart.build
    )
    upstream_dfs = (
        semi_join(
            warehouse.table(dependency.table).read(partitions),
            changed.days,
            unique=True,
        )
        for dependency in mart.upstream
    )
    updates = build(
        changed.departures, *upstream_dfs, *map(warehouse.read, mart.dimensions)
    )
    replace_matching(
        warehouse.table(mart.table),
        changed.days,
        updates,
        partitions=partitions,
        marks=marks,
        unique=True,
    )


def _refresh_dimension_columns(warehouse: Warehouse, mart: Mart) -> None:
    """Update the dimension columns of stored rows after a timetable change, without reading departures."""
    table = warehouse.table(mart.table)
    versions = _get_dimension_versions(warehouse, mart)
    if any(table.mark(name) != version for name, version in versions.items()):
        with Scratch(warehouse.spark) as scratch:
            updates = scratch.keep(
                mart.renew(table.read(), *map(warehouse.read, mart.dimensions))
            )
            stale_keys = updates.select(*_ROW_KEY)
            replace_matching(
                table,
                stale_keys,
                updates,
                partitions=table.partitions_of(updates),
                marks=versions,
            )


def _get_pending_refresh(
    warehouse: Warehouse, marts: Sequence[Mart], applied_version: int, scratch: Scratch
) -> _PendingRefresh:
    """Return the refresh scope for changes after `applied_version`. All live marts share the same partitioning."""
    raw = warehouse.table(tables.RAW_DEPARTURES)
    log_entries = warehouse.table(_CHANGE_LOG).written_since(applied_version)
    if any(mart.uses_headways for mart in marts):
        changed, with_predecessors = get_headway_refresh_scope(
            log_entries, raw, scratch
        )
    else:
        changed = RouteDays.of(raw, scratch.keep(get_changed_route_days(log_entries)))
        with_predecessors = None
    return _PendingRefresh(
        changed,
        with_predecessors,
        warehouse.table(marts[0].table).partitions_of(changed.days),
    )
