"""Named end-to-end pipeline jobs, each returning its main table.

Each landing table file in `data_dir`, if any, is ingested once per warehouse.
"""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from routeloom import tables
from routeloom.archive.backfill import read_archived_departures
from routeloom.archive.reports import HISTORY_ORIGINS, summarize_route_history
from routeloom.forecasting.demand import get_scheduled_totals
from routeloom.forecasting.publishing import read_published_forecasts
from routeloom.functions.clock import utc_date
from routeloom.ingest.landing import import_landing
from routeloom.marts.building import update_marts
from routeloom.plans import chain, inventory, migration
from routeloom.plans.batch import STAGES, run_batch
from routeloom.plans.forecasts import daily_runs_before, departures_as_of, run_forecasts
from routeloom.plans.history import run_history
from routeloom.plans.live import reconcile_message_counts, run_live
from routeloom.plans.polls import POLLED_TABLES, run_polled_files
from routeloom.sources.inputs import DEFAULT_NOW, Inputs
from routeloom.storage.warehouse import Warehouse
from routeloom.streaming.consumers import land_reports
from routeloom.streaming.producer import copy_backlog, produce
from routeloom.streaming.running import run_available
from routeloom.streaming.topics import (
    DEPARTURES_TOPIC,
    FILES_PER_BATCH,
    MESSAGES_PER_BATCH,
    open_topic,
)
from routeloom.views import open_tables

# Process a backlog in batches: up to the last month, up to the last day, then the remainder.
BACKLOG_CUTOFFS = (
    datetime(2025, 11, 1, tzinfo=UTC),
    datetime(2025, 11, 30, 8, tzinfo=UTC),
)


def schedule_batch_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    stages: Sequence[str] = STAGES,
) -> DataFrame:
    """Run the six-hourly batch from downloaded feeds to all marts and return route performance by trip.

    The stages ingest feeds from new agencies, merge the raw tables, rebuild the by-trip fact table, and
    update the six marts. Pass `stages` to run a subset. Safe to rerun after a failure.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.at(spark, warehouse_dir)
    import_landing(warehouse, inputs)
    run_batch(warehouse, inputs.downloads(), stages)
    return warehouse.read(tables.ROUTE_PERFORMANCE_BY_TRIP)


def live_stream_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    kafka_servers: str | None = None,
    files_per_batch: int | None = FILES_PER_BATCH,
    topic: str = DEPARTURES_TOPIC,
    messages_per_batch: int = MESSAGES_PER_BATCH,
) -> DataFrame:
    """Run the hourly live load from polled files into the raw departures table and return that table.

    New files are published as messages, which are appended to the landing table and then upserted by id.
    Without `kafka_servers`, the topic is backed by a directory in the warehouse.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.at(spark, warehouse_dir)
    import_reports = partial(
        import_landing, warehouse, inputs, [tables.LANDING_DEPARTURES]
    )
    message_topic = open_topic(
        warehouse, topic, kafka_servers, files_per_batch, messages_per_batch
    )
    run_live(
        warehouse,
        inputs.document_stream("departure_files", files_per_batch),
        message_topic,
        import_reports,
    )
    return warehouse.read(tables.RAW_DEPARTURES)


def warehouse_chain_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
    cycles: int = 2,
) -> DataFrame:
    """Run the batch, live load and forecasts on one warehouse and return the route overview.

    Each of the `cycles` loads incrementally. The second propagates the first cycle's live reports to the marts.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.at(spark, warehouse_dir)
    trained_on = None
    for _ in range(cycles):
        trained_on = chain.run_cycle(warehouse, inputs, now, trained_on)
    return chain.route_overview(warehouse, now)


def stream_topic_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = FILES_PER_BATCH,
    topic: str = DEPARTURES_TOPIC,
) -> DataFrame:
    """Consume a file-backed topic's backlog, produce and consume new messages, and return hourly message counts.

    The backlog is the topic's records in `queue_messages`. Every message is either landed or rejected. To run only
    the producer or consumer, or to use a broker, see `stream_departure_messages` and `stream_messages_to_landing`.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.at(spark, warehouse_dir)
    file_topic = open_topic(warehouse, topic, files_per_batch=files_per_batch)
    backlog = inputs.stream("queue_messages", files_per_batch)
    files = inputs.document_stream("departure_files", files_per_batch)
    for publish, stream in ((copy_backlog, backlog), (produce, files)):
        run_available(publish, [stream], warehouse, file_topic)
        run_available(land_reports, file_topic.subscribe(), warehouse, topic)
    return reconcile_message_counts(warehouse, file_topic)


def departure_history_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
    origins: Sequence[str] = HISTORY_ORIGINS,
) -> DataFrame:
    """Backfill the archive from polled files, the timetable and live messages, and return each route's city and health.

    Pass `origins` to run a subset of the three loads. No load modifies another's rows.
    """
    warehouse = Warehouse.at(spark, warehouse_dir)
    run_history(warehouse, Inputs(spark, data_dir), now, origins)
    return summarize_route_history(
        read_archived_departures(warehouse, *HISTORY_ORIGINS)
    )


def polled_files_run(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the polled files into the raw, staging and archive layers and return row counts per table.

    Populates the tables read by the alerts, archive reports and staging checks.
    """
    warehouse = Warehouse.at(spark, warehouse_dir)
    run_polled_files(warehouse, Inputs(spark, data_dir))
    return inventory.take_inventory(warehouse, POLLED_TABLES)


def incremental_marts_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoffs: Sequence[datetime] = BACKLOG_CUTOFFS,
) -> DataFrame:
    """Incrementally update the four live marts from newly landed reports and return the revenue mart.

    Runs once for the reports landed before each of `cutoffs` and once for the remainder, so a large backlog
    is committed in batches. After every batch the marts match a full rebuild.
    """
    warehouse = Warehouse.at(spark, warehouse_dir)
    update_marts(warehouse, open_tables(spark, data_dir), cutoffs=cutoffs)
    return warehouse.read(tables.REVENUE_METRICS).drop("id")


def forecast_daily_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
    catch_up: int = 2,
    by_trip: bool = False,
) -> DataFrame:
    """Retrain the demand and delay models, publish their forecasts and return all unexpired forecasts.

    First backfills the last `catch_up` daily runs, each using only the reports landed as of its
    run time. Forecasts expire after 24 hours. See `demand_forecast_7d` for `by_trip`.
    """
    source = open_tables(spark, data_dir)
    warehouse = Warehouse.at(spark, warehouse_dir)
    scheduled_totals = get_scheduled_totals(source, by_trip)
    for run_time in (*daily_runs_before(now, catch_up), now):
        run_forecasts(
            warehouse, scheduled_totals, departures_as_of(source, run_time), run_time
        )
    return read_published_forecasts(warehouse)


def warehouse_inventory(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Build every layer from the landing tables and return row counts for the twenty expected tables.

    Use this to bootstrap a warehouse for the dashboards. Raises `MissingTablesError` if a table is missing
    after the build.
    """
    warehouse = Warehouse.at(spark, warehouse_dir)
    import_landing(warehouse, Inputs(spark, data_dir))
    inventory.build_all_layers(warehouse, utc_date(now))
    inventory.require_tables(warehouse)
    return inventory.take_inventory(warehouse)


def table_migration(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    old_layer: str = tables.ANALYTICS,
) -> DataFrame:
    """Migrate the landing tables from `old_layer` to their own layer and return each table's outcome.

    Every table is first backed up to `<old_layer>_backup`. A table that fails to migrate is left in place and
    does not block the others.
    """
    warehouse = Warehouse.at(spark, warehouse_dir)
    backup_layer = f"{old_layer}_backup"
    pending_specs = [
        spec for spec in tables.LANDING_TABLES if not warehouse.stores(spec)
    ]
    import_landing(
        warehouse,
        Inputs(spark, data_dir),
        migration.specs_for_layer(old_layer, pending_specs),
    )
    migration.migrate_tables(warehouse, tables.LANDING_TABLES, old_layer, backup_layer)
    return migration.migration_report(
        warehouse, tables.LANDING_TABLES, old_layer, backup_layer
    )
