"""Forecast pipeline: retrain both daily models, publish their forecasts and expire old ones."""

from datetime import UTC, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom import tables
from routeloom.forecasting.delay import compute_daily_delays, forecast_delays
from routeloom.forecasting.demand import forecast_scheduled_demand
from routeloom.forecasting.publishing import publish
from routeloom.forecasting.windows import history_start
from routeloom.functions.clock import utc_date
from routeloom.raw.current import current_departures
from routeloom.raw.merges import departures_are_merged
from routeloom.session import run_concurrently
from routeloom.storage.scratch import Scratch
from routeloom.storage.warehouse import TableSource, Warehouse

DAILY_RUN_TIME = time(2, tzinfo=UTC)


def run_forecasts(
    warehouse: Warehouse, service: DataFrame, departures: DataFrame, now: datetime
) -> dict[str, int]:
    """Publish the demand forecast, then the delay forecast, and return the row count of each.

    `service` holds every route with its scheduled total, as in the route performance mart, and
    `departures` holds the raw departures. A model with insufficient data publishes nothing.
    """
    today = utc_date(now)
    with Scratch(warehouse.spark) as scratch:
        steps = [
            lambda: publish(
                warehouse.table(tables.DEMAND_FORECAST),
                forecast_scheduled_demand(service, today),
                now,
            ),
            lambda: scratch.keep(compute_daily_delays(departures, today)),
        ]
        demand_count, daily_delays = run_concurrently(warehouse.spark, steps)
        delay_count = publish(
            warehouse.table(tables.DELAY_FORECAST),
            forecast_delays(daily_delays, service, today),
            now,
        )
    return {"demand": demand_count, "delay": delay_count}


def departures_as_of(source: TableSource, as_of: datetime) -> DataFrame:
    """Return the report that was current at `as_of` for each id in the training window.

    Reads the warehouse's raw table if it is up to date and has no rows loaded after `as_of`.
    Otherwise, deduplicates the reports in the landing table again.
    """
    since = history_start(utc_date(as_of))
    if isinstance(source, Warehouse) and departures_are_merged(source):
        newer_rows = source.read(tables.RAW_DEPARTURES).filter(
            F.col("load_timestamp") > as_of
        )
        if newer_rows.isEmpty():
            return source.read(tables.RAW_DEPARTURES, since)
    return current_departures(
        source.read(tables.LANDING_DEPARTURES, since).filter(
            F.col("consumed_at") <= as_of
        )
    )


def daily_runs_before(now: datetime, count: int) -> list[datetime]:
    """Return the last `count` scheduled daily run times before `now`, oldest first."""
    latest_run = datetime.combine(utc_date(now), DAILY_RUN_TIME)
    if latest_run >= now:
        latest_run -= timedelta(days=1)
    return [latest_run - timedelta(days) for days in reversed(range(count))]
