"""Build the twenty tables that dashboards expect, and verify that they exist."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom import tables
from routeloom.forecasting.delay import compute_delay_baseline
from routeloom.forecasting.demand import compute_demand_baseline
from routeloom.functions.basics import first_match
from routeloom.marts.building import refresh_recommendations
from routeloom.marts.performance import build_performance_mart, service_by_agency
from routeloom.raw.current import Timetable
from routeloom.raw.merges import merge_stored_landing
from routeloom.session import run_concurrently
from routeloom.storage.warehouse import TableSpec, Warehouse
from routeloom.timetable.facts import departures_by_agency

EXPECTED_TABLES = (
    *tables.LANDING_TABLES,
    *tables.RAW_TIMETABLE,
    tables.RAW_DEPARTURES,
    tables.ROUTE_DEPARTURES,
    *tables.LIVE_MARTS,
    tables.ROUTE_PERFORMANCE,
    tables.DECISION_SUPPORT,
    tables.DEMAND_BASELINE_FORECAST,
    tables.DELAY_BASELINE_FORECAST,
)


class MissingTablesError(Exception):
    """Raised when expected tables do not exist."""


def build_all_layers(warehouse: Warehouse, today: date) -> None:
    """Build every expected table from the warehouse's landing tables."""
    merge_stored_landing(warehouse)
    timetable = Timetable(warehouse)
    departures = warehouse.read(tables.RAW_DEPARTURES)
    performance = build_performance_mart(service_by_agency(timetable), departures)
    steps = [
        partial(refresh_recommendations, warehouse),
        partial(warehouse.rebuild, tables.ROUTE_PERFORMANCE, performance),
        partial(
            warehouse.rebuild, tables.ROUTE_DEPARTURES, departures_by_agency(timetable)
        ),
        partial(
            warehouse.rebuild,
            tables.DEMAND_BASELINE_FORECAST,
            compute_demand_baseline(timetable, today),
        ),
        partial(
            warehouse.rebuild,
            tables.DELAY_BASELINE_FORECAST,
            compute_delay_baseline(departures, today),
        ),
    ]
    run_concurrently(warehouse.spark, steps)


def take_inventory(
    warehouse: Warehouse, specs: Sequence[TableSpec] = EXPECTED_TABLES
) -> DataFrame:
    """Return each table's row count and status (ok, empty or missing) without reading any column data."""
    exists_flags = [warehouse.stores(spec) for spec in specs]
    placeholder_rows = (
        F.struct(
            F.lit(spec.layer.upper()),
            F.lit(spec.name),
            F.lit(0 if exists else None).cast("int"),
        )
        for spec, exists in zip(specs, exists_flags, strict=True)
    )
    table_dfs = (
        warehouse.read(spec).select(
            F.lit(spec.layer.upper()), F.lit(spec.name), F.lit(1)
        )
        for spec, exists in zip(specs, exists_flags, strict=True)
        if exists
    )
    all_rows = reduce(
        DataFrame.union,
        table_dfs,
        warehouse.spark.tvf.inline(F.array(*placeholder_rows)),
    )
    row_count = F.sum("rows")
    status = first_match([(row_count > 0, "ok"), (row_count == 0, "empty")], "missing")
    per_table = all_rows.toDF("layer", "table_name", "rows").groupBy(
        "layer", "table_name"
    )
    return per_table.agg(row_count.alias("row_count"), status.alias("status"))


def require_tables(
    warehouse: Warehouse, specs: Sequence[TableSpec] = EXPECTED_TABLES
) -> None:
    """Raise `MissingTablesError` if any table in `specs` does not exist."""
    missing = [str(spec) for spec in specs if not warehouse.stores(spec)]
    if missing:
        raise MissingTablesError(f"Missing tables: {', '.join(missing)}")
