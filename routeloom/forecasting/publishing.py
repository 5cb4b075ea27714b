"""Store daily forecasts and serve them by horizon."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routeloom import tables
from routeloom.functions.agencies import ALL_AGENCIES, matches_agency
from routeloom.functions.clock import utc_date
from routeloom.operators.dedup import last_per_key
from routeloom.storage.warehouse import Table, TableSpec, Warehouse

log = logging.getLogger(__name__)

RETENTION_PERIOD = timedelta(hours=24)


def publish(table: Table, forecast: DataFrame, now: datetime) -> int:
    """Write a forecast generated at `now`, expire those past retention, and return the published row count.

    Both happen in one overwrite. Rerunning with the same `now` replaces its rows instead of duplicating them.
    """
    table.create()
    generated_at = F.col("generated_at")
    retained_forecasts = table.read().filter(
        (generated_at >= now - RETENTION_PERIOD) & (generated_at != now)
    )
    table.overwrite(
        retained_forecasts.unionByName(forecast.withColumn("generated_at", F.lit(now)))
    )
    published_count = table.read().filter(generated_at == now).count()
    log.info("Published %d rows to %s", published_count, table.spec.name)
    return published_count


def get_latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the latest published forecast for each route, agency and date."""
    return last_per_key(
        forecasts, ["route_id", "agency", "forecast_date"], ["generated_at"]
    )


def read_published_forecasts(warehouse: Warehouse) -> DataFrame:
    """Return the union of the stored demand and delay forecasts."""

    def read_forecast(measure: str, spec: TableSpec, prediction_col: str) -> DataFrame:
        return warehouse.read(spec).select(
            F.lit(measure).alias("measure"),
            "route_id",
            "agency",
            "route_short_name",
            "forecast_date",
            "generated_at",
            F.col(prediction_col).cast("double").alias("predicted"),
            F.col("lower_bound").cast("double"),
            F.col("upper_bound").cast("double"),
        )

    demand = read_forecast("demand", tables.DEMAND_FORECAST, "predicted_departures")
    return demand.union(
        read_forecast("delay", tables.DELAY_FORECAST, "predicted_avg_delay")
    )


def filter_to_horizon(
    forecast: DataFrame,
    now: datetime,
    hours: int | None,
    agency: str | None = ALL_AGENCIES,
) -> DataFrame:
    """Filter a forecast by agency and to dates covering the next `hours`, or from today onward if `hours` is None."""
    today = utc_date(now)
    forecast_date = F.col("forecast_date")
    in_horizon = (
        forecast_date >= today
        if hours is None
        else forecast_date.between(today, today + timedelta(hours // 24 + 1))
    )
    return forecast.filter(in_horizon & matches_agency(agency))


def sort_by_date(forecast: DataFrame) -> DataFrame:
    return forecast.orderBy("forecast_date", "route_short_name", "agency", "route_id")


def compute_daily_totals(demand: DataFrame) -> DataFrame:
    """Aggregate a demand forecast by agency and day, flag each agency's peak day, and estimate crowding."""
    daily_totals = demand.groupBy("agency", "forecast_date").agg(
        F.count("*").alias("route_count"),
        F.sum("predicted_departures").alias("predicted_departures"),
    )
    agency_window = Window.partitionBy("agency")
    rank_window = agency_window.orderBy(F.desc("predicted_departures"), "forecast_date")
    return daily_totals.withColumns(
        {
            "horizon_total": F.sum("predicted_departures").over(agency_window),
            "is_peak": F.row_number().over(rank_window) == 1,
            "crowding_pct": F.least(F.col("predicted_departures") / 2, F.lit(100.0)),
        }
    )
