"""Run the batch, live and forecast pipelines in sequence against one warehouse."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom import tables
from routeloom.forecasting.demand import get_scheduled_totals
from routeloom.forecasting.publishing import get_latest_forecasts
from routeloom.functions.clock import utc_date
from routeloom.ingest.landing import import_landing
from routeloom.operators.joins import lookup_join
from routeloom.plans.batch import run_batch
from routeloom.plans.forecasts import departures_as_of, run_forecasts
from routeloom.plans.live import run_live
from routeloom.sources.inputs import Inputs
from routeloom.storage.versions import Marks
from routeloom.storage.warehouse import TableSpec, Warehouse
from routeloom.streaming.topics import open_topic

# The models train on departure reports (first two tables) and the batch pipeline's scheduled totals (last two).
_TRAINING_TABLES = (
    tables.LANDING_DEPARTURES,
    tables.RAW_DEPARTURES,
    tables.RAW_ROUTES,
    tables.ROUTE_DEPARTURES_BY_TRIP,
)


def run_cycle(
    warehouse: Warehouse,
    inputs: Inputs,
    now: datetime,
    last_trained_versions: Marks | None = None,
) -> Marks:
    """Run each stage on the data stored so far. Data from the live pipeline reaches the marts in the next cycle.

    A failed stage raises, so later stages do not start. Every stage is idempotent.

    Returns the table versions that the published forecasts were trained on. Pass them as
    `last_trained_versions` to a later cycle with the same `now` to retrain only if a table has
    changed, since retraining would otherwise publish the same rows.
    """
    import_landing(warehouse, inputs)
    run_batch(warehouse, inputs.downloads())
    run_live(
        warehouse, inputs.document_stream("departure_files"), open_topic(warehouse)
    )
    versions = {spec.name: warehouse.table(spec).version() for spec in _TRAINING_TABLES}
    if versions != last_trained_versions:
        run_forecasts(
            warehouse,
            get_scheduled_totals(warehouse, by_trip=True),
            departures_as_of(warehouse, now),
            now,
        )
    return versions


def route_overview(warehouse: Warehouse, now: datetime) -> DataFrame:
    """Enrich each route in the performance mart with metrics from the other marts and today's forecasts."""

    def agg_by_route(
        spec: TableSpec, route_id_col: str, aggregate: Column
    ) -> DataFrame:
        return (
            warehouse.read(spec)
            .groupBy(F.col(route_id_col).alias("route_id"))
            .agg(aggregate)
        )

    metric_dfs = (
        agg_by_route(
            tables.RELIABILITY_METRICS,
            "route_global_id",
            F.sum("total_departures").alias("measured_departures"),
        ),
        agg_by_route(
            tables.REVENUE_METRICS,
            "route_global_id",
            F.sum("estimated_revenue").alias("estimated_revenue"),
        ),
        agg_by_route(
            tables.DELAY_FORECAST, "route_id", F.count("*").alias("delay_forecast_days")
        ),
        warehouse.read(tables.DECISION_SUPPORT).selectExpr(
            "route_global_id AS route_id", "recommendation_type"
        ),
    )
    routes = warehouse.read(tables.ROUTE_PERFORMANCE_BY_TRIP).select(
        "route_id",
        "agency",
        "total_departures",
        "streaming_departures",
        "on_time_performance",
    )
    for metric_df in metric_dfs:
        routes = lookup_join(routes, metric_df, ["route_id"])
    forecasts = get_latest_forecasts(
        warehouse.read(tables.DEMAND_FORECAST).filter(
            F.col("forecast_date") == utc_date(now)
        )
    )
    routes = lookup_join(
        routes,
        forecasts.select("route_id", "agency", "predicted_departures"),
        ["route_id", "agency"],
    )
    return routes.fillna(
        0, ["measured_departures", "estimated_revenue", "delay_forecast_days"]
    )
