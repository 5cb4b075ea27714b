"""End-to-end pipeline tests for crash recovery and idempotency."""

import pytest

from routeloom import tables
from routeloom.forecasting.queries import delay_forecast_7d, forecast_daily_totals
from routeloom.ingest.landing import import_landing
from routeloom.plans import migration, queries
from routeloom.plans.forecasts import daily_runs_before
from routeloom.sources.inputs import Inputs
from routeloom.storage.warehouse import TableSpec, Warehouse
from tests.support import plain_feeds
from tests.support.building import (
    InputFolder,
    at,
    entry,
    item,
    landed,
    polled,
    report,
    route,
    read_sample_rows,
)
from tests.support.comparing import (
    assert_same_rows,
    run_sql_definition,
    connect_duckdb,
    collect_sorted_tuples,
)
from tests.support.failing import crashing_at


@pytest.fixture(scope="module")
def sample(sample_data):
    return sample_data / "sf0.001"


@pytest.fixture(scope="module")
def loaded_by_hand(sample, tmp_path_factory):
    """Return a DuckDB connection to the landing tables expected after loading the sample's feed archives."""
    landing_rows = {
        spec.name: read_sample_rows(sample, spec.name) for spec in tables.LANDING_TABLES
    }
    expected_rows = plain_feeds.load(
        read_sample_rows(sample, "feed_archives"), landing_rows, skip_landed=True
    )
    return connect_duckdb(
        InputFolder(tmp_path_factory.mktemp("loaded")).add(**expected_rows)
    )


@pytest.fixture(scope="module")
def after_batch(spark, sample, tmp_path_factory) -> Warehouse:
    """Return a warehouse whose batch run crashed once in each stage before succeeding."""
    warehouse = Warehouse.at(spark, str(tmp_path_factory.mktemp("warehouse")))
    for crash_point in (
        "_commits",
        "raw_trips",
        "route_departures_by_trip",
        "revenue_metrics",
    ):
        with crashing_at(crash_point):
            queries.schedule_batch_run(spark, str(sample), warehouse.root.uri)
        assert not warehouse.table(tables.DECISION_SUPPORT).exists()
    queries.schedule_batch_run(spark, str(sample), warehouse.root.uri)
    return warehouse


def test_batch_run_is_idempotent(spark, sample, after_batch):
    snapshots = [table.read() for table in after_batch.tables()]
    queries.schedule_batch_run(spark, str(sample), after_batch.root.uri)
    for table, snapshot_df in zip(after_batch.tables(), snapshots, strict=True):
        assert_same_rows(table.read(), snapshot_df)


def test_batch_run_executes_only_selected_stages(spark, inputs, warehouse):
    inputs.add(landing_routes=[landed(route_id="r")])
    assert queries.schedule_batch_run(
        spark, inputs.path, warehouse.root.uri, stages=["raw"]
    ).isEmpty()
    assert warehouse.read(tables.RAW_ROUTES).count() == 1
    assert not warehouse.table(tables.ROUTE_DEPARTURES_BY_TRIP).exists()
    with pytest.raises(ValueError, match="Unknown stages"):
        queries.schedule_batch_run(
            spark, inputs.path, warehouse.root.uri, stages=["everything"]
        )


def test_live_run_resumes_after_crash_and_merges_late_arriving_reports(
    spark, inputs, warehouse
):
    inputs.add(
        landing_departures=[report("landed", "11-30")],
        departure_files=[polled(1, entry(route(item())))],
    )
    queries.live_stream_run(spark, inputs.path, warehouse.root.uri)
    for ingestion_id in (2, 3):
        inputs.add(
            departure_files=[
                polled(ingestion_id, entry(route(item(ingestion_id))), "11-01")
            ]
        )
    for crash_point in ("landing_departures", "raw_departures"):
        with crashing_at(crash_point, after=True):
            queries.live_stream_run(
                spark, inputs.path, warehouse.root.uri, files_per_batch=1
            )
    merged_df = queries.live_stream_run(spark, inputs.path, warehouse.root.uri)
    assert_same_rows(
        merged_df, run_sql_definition(connect_duckdb(inputs.path), "live_stream_run")
    )
    assert (merged_df.count(), warehouse.read(tables.LANDING_DEPARTURES).count()) == (
        3,
        4,
    )

    versions = [table.version() for table in warehouse.tables()]
    queries.live_stream_run(spark, inputs.path, warehouse.root.uri)
    assert [table.version() for table in warehouse.tables()] == versions


def test_missed_daily_runs_are_strictly_before_now():
    assert daily_runs_before(at("12-01 02:00"), 2) == [
        at("11-29 02:00"),
        at("11-30 02:00"),
    ]
    assert daily_runs_before(at("12-01 02:01"), 1) == [at("12-01 02:00")]


def test_migration_preserves_data_and_is_idempotent(spark, sample, warehouse):
    first_run_df = queries.table_migration(spark, str(sample), warehouse.root.uri)
    assert_same_rows(
        queries.table_migration(spark, str(sample), warehouse.root.uri), first_run_df
    )
    for spec in tables.LANDING_TABLES:
        source_df = Inputs(spark, str(sample)).read(spec.name)
        assert_same_rows(warehouse.read(TableSpec("landing", spec.name)), source_df)
        assert_same_rows(
            warehouse.read(TableSpec("analytics_backup", spec.name)), source_df
        )


def test_migration_leaves_failed_table_in_place_and_continues(spark, inputs, warehouse):
    specs = [tables.LANDING_STOPS, tables.LANDING_ROUTES]
    inputs.add(
        landing_stops=[landed(stop_id="s")], landing_routes=[landed(route_id="r")]
    )
    import_landing(
        warehouse, Inputs(spark, inputs.path), migration.specs_for_layer("mixed", specs)
    )
    warehouse.table(tables.LANDING_STOPS).create()
    assert migration.migrate_tables(warehouse, specs, "mixed", "backup") == [
        "landing_stops"
    ]
    assert collect_sorted_tuples(
        migration.migration_report(warehouse, specs, "mixed", "backup")
    ) == [
        ("landing_routes", "LANDING", 1, 1, False),
        ("landing_stops", "LANDING", 1, 0, True),
    ]
