"""Named jobs for model training and forecast publishing, and named forecast reports."""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeloom import tables
from routeloom.forecasting import delay, demand, hourly, profiles, publishing
from routeloom.forecasting.windows import history_start
from routeloom.functions.agencies import ALL_AGENCIES
from routeloom.functions.clock import utc_date
from routeloom.raw.current import Timetable
from routeloom.sources.inputs import DEFAULT_NOW
from routeloom.storage.scratch import materialize
from routeloom.storage.warehouse import TableSource, TableSpec, Warehouse
from routeloom.views import open_tables

DELAY_TRAINING_VIEW = "delay_training_series"


def demand_forecast_7d(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
    by_trip: bool = False,
) -> DataFrame:
    """Publish a seven-day forecast of scheduled departures per route, with prediction intervals.

    The model is trained on 90 days of route totals from `route_performance`, or from
    `route_performance_by_trip` if `by_trip` is set. For observed demand, see `live_demand_forecast_7d`.
    """
    table = Warehouse.at(spark, warehouse_dir).table(tables.DEMAND_FORECAST)
    publishing.publish(
        table, _build_demand_forecast(open_tables(spark, data_dir), now, by_trip), now
    )
    return (
        table.read().filter(F.col("generated_at") == now).drop("basis", "generated_at")
    )


def demand_outlook(
    spark: SparkSession,
    data_dir: str,
    now: datetime = DEFAULT_NOW,
    hours: int = 24,
    agency: str = ALL_AGENCIES,
) -> DataFrame:
    """Return each route's demand forecast for the dates covering the next `hours`.

    Reads the published forecast from the warehouse, or computes one if none exists. `generated_at` is the
    generation time, and `basis` identifies the source mart.
    """
    return publishing.sort_by_date(
        _serve_demand_forecast(open_tables(spark, data_dir), now, hours, agency)
    )


def forecast_daily_totals(
    spark: SparkSession,
    data_dir: str,
    now: datetime = DEFAULT_NOW,
    hours: int = 24,
    agency: str = ALL_AGENCIES,
) -> DataFrame:
    """Aggregate the served demand forecast by agency and day, with a peak-day flag and a crowding estimate."""
    return publishing.compute_daily_totals(
        _serve_demand_forecast(open_tables(spark, data_dir), now, hours, agency)
    )


def live_demand_forecast_7d(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Forecast next week's departures for each regularly observed route, with 95% prediction intervals.

    Also backtests the past week, training only on earlier days, to show the model's accuracy.
    """
    return demand.forecast_observed_demand(_departures(spark, data_dir), utc_date(now))


def delay_training_series(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Build the delay model's training data: each route's mean delay on days with at least five reports.

    The result is also registered as the temp view `delay_training_series`.
    """
    series = _build_delay_series(open_tables(spark, data_dir), now)
    series.createOrReplaceTempView(DELAY_TRAINING_VIEW)
    return series


def delay_forecast_7d(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
    hours: int | None = None,
    agency: str = ALL_AGENCIES,
) -> DataFrame:
    """Publish a seven-day forecast of mean delay per route, with 95% prediction intervals.

    `hours` and `agency` filter the returned rows, not the published ones. No rows are published if there is
    insufficient training data.
    """
    table = Warehouse.at(spark, warehouse_dir).table(tables.DELAY_FORECAST)
    publishing.publish(
        table, _build_delay_forecast(open_tables(spark, data_dir), now), now
    )
    return publishing.filter_to_horizon(
        publishing.get_latest_forecasts(table.read()), now, hours, agency
    ).drop("generated_at")


def delay_outlook(
    spark: SparkSession,
    data_dir: str,
    now: datetime = DEFAULT_NOW,
    hours: int = 6,
    agency: str = ALL_AGENCIES,
) -> DataFrame:
    """Return the delay forecast for the dates covering the next `hours`, or no rows if none is available.

    Reads the published forecast, or computes one if none was ever published. `generated_at` is the generation time.
    """
    forecast = _get_or_compute_forecast(
        open_tables(spark, data_dir), tables.DELAY_FORECAST, _build_delay_forecast, now
    )
    return publishing.sort_by_date(
        publishing.filter_to_horizon(forecast, now, hours, agency)
    )


def delay_forecast_backtest(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Backtest the delay model on the last full week against actuals and a simple mean baseline."""
    return delay.backtest_delays(
        materialize(_build_delay_series(open_tables(spark, data_dir), now)),
        utc_date(now),
    )


def hourly_forecast_models(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
    retrain_days: int = 7,
    half_life_days: float = hourly.HALF_LIFE_DAYS,
) -> DataFrame:
    """Generate hourly forecasts: 24 hours of route demand, stop demand and crowding, and 48 hours of delay.

    The models are trained on all history, with sample weights that halve every `half_life_days`.
    They are persisted, and retrained once they are `retrain_days` old.
    """
    warehouse = Warehouse.at(spark, warehouse_dir)
    hourly.retrain_if_due(
        warehouse,
        _departures(spark, data_dir),
        now,
        timedelta(retrain_days),
        half_life_days,
    )
    return hourly.forecast(warehouse.read(tables.HOURLY_MODELS), now)


def hourly_forecast_backtest(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Backtest the hourly models, reporting each model's error and coverage on held-out hours."""
    return hourly.backtest(_departures(spark, data_dir), now)


def demand_baseline_forecast(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Rebuild the demand baseline: stop times per route and load date over the last 90 days."""
    baseline = demand.compute_demand_baseline(
        Timetable(open_tables(spark, data_dir)), utc_date(now)
    )
    return Warehouse.at(spark, warehouse_dir).rebuild(
        tables.DEMAND_BASELINE_FORECAST, baseline
    )


def delay_baseline_forecast(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Rebuild the delay baseline: mean and exact median per route and day over the last 90 days."""
    source = open_tables(spark, data_dir)
    today = utc_date(now)
    baseline = delay.compute_delay_baseline(
        source.read(tables.RAW_DEPARTURES, history_start(today)), today
    )
    return Warehouse.at(spark, warehouse_dir).rebuild(
        tables.DELAY_BASELINE_FORECAST, baseline
    )


def demand_profile_forecast(
    spark: SparkSession,
    data_dir: str,
    now: datetime = DEFAULT_NOW,
    hours: int = 24,
    agency: str = ALL_AGENCIES,
) -> DataFrame:
    """Forecast hourly demand from the 30-day profile by weekday and hour, without a trained model."""
    return profiles.forecast_demand_by_profile(
        _read_recent_departures(spark, data_dir, now), now, hours, agency
    )


def delay_profile_forecast(
    spark: SparkSession,
    data_dir: str,
    now: datetime = DEFAULT_NOW,
    hours: int = 24,
    route_id: str | None = None,
) -> DataFrame:
    """Forecast each route's hourly delay from its typical delay by hour of day, without a trained model."""
    return profiles.forecast_delay_by_profile(
        _departures(spark, data_dir), now, hours, route_id
    )


def weekly_demand_pattern(
    spark: SparkSession,
    data_dir: str,
    now: datetime = DEFAULT_NOW,
    agency: str = ALL_AGENCIES,
) -> DataFrame:
    """Return mean departures per agency, weekday and hour over the last 30 days.

    The mean includes only dates with observations for that hour, so polling gaps do not lower it.
    """
    return profiles.build_weekly_profile(
        _read_recent_departures(spark, data_dir, now), now, agency
    )


def _read_recent_departures(
    spark: SparkSession, data_dir: str, now: datetime
) -> DataFrame:
    return open_tables(spark, data_dir).read_from(
        tables.RAW_DEPARTURES, utc_date(now - profiles.PROFILE_LOOKBACK)
    )


def _departures(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_tables(spark, data_dir).read(tables.RAW_DEPARTURES)


def _build_demand_forecast(
    source: TableSource, now: datetime, by_trip: bool = False
) -> DataFrame:
    return demand.forecast_scheduled_demand(
        demand.get_scheduled_totals(source, by_trip), utc_date(now)
    )


def _serve_demand_forecast(
    source: TableSource, now: datetime, hours: int, agency: str
) -> DataFrame:
    forecast = _get_or_compute_forecast(
        source, tables.DEMAND_FORECAST, _build_demand_forecast, now
    )
    return publishing.filter_to_horizon(forecast, now, hours, agency)


def _get_or_compute_forecast(
    source: TableSource,
    spec: TableSpec,
    build_forecast: Callable[[TableSource, datetime], DataFrame],
    now: datetime,
) -> DataFrame:
    if source.stores(spec):
        return publishing.get_latest_forecasts(source.read(spec))
    return build_forecast(source, now).withColumn("generated_at", F.lit(now))


def _build_delay_series(source: TableSource, now: datetime) -> DataFrame:
    today = utc_date(now)
    return delay.compute_daily_delays(
        source.read(tables.RAW_DEPARTURES, history_start(today)), today
    )


def _build_delay_forecast(source: TableSource, now: datetime) -> DataFrame:
    return delay.forecast_delays(
        materialize(_build_delay_series(source, now)),
        source.read(tables.RAW_ROUTES),
        utc_date(now),
    )
