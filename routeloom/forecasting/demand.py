"""Daily demand forecasts based on the timetable or on observed departures."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom import tables
from routeloom.forecasting.trend_model import TrendModel, predict
from routeloom.forecasting.windows import (
    HORIZON_DAYS,
    MIN_BACKTEST_DAYS,
    MIN_TRAINING_POINTS,
    has_min_rows,
    history_days,
    history_start,
)
from routeloom.functions.clock import date_sequence, epoch_date
from routeloom.marts.performance import service_by_agency, service_by_trip
from routeloom.operators.joins import lookup_join
from routeloom.raw.current import Timetable
from routeloom.storage.scratch import materialize
from routeloom.storage.warehouse import TableSource
from routeloom.timetable.facts import departures_by_trip

log = logging.getLogger(__name__)

SCHEDULED_MODEL = TrendModel()
# Observed departure counts also vary with each route's polling coverage.
OBSERVED_MODEL = TrendModel(level_risk=0.1)
_ROUTE_COLUMNS = ("route_id", "route_short_name", "agency")


def get_scheduled_totals(source: TableSource, by_trip: bool = False) -> DataFrame:
    """Return total departures per route as counted by one of the two performance marts, named in `basis`."""
    timetable = Timetable(source)
    mart = tables.ROUTE_PERFORMANCE_BY_TRIP if by_trip else tables.ROUTE_PERFORMANCE
    if not by_trip:
        route_totals = service_by_agency(timetable)
    elif source.stores(mart):
        route_totals = source.read(mart)
    else:
        route_totals = service_by_trip(timetable.routes, departures_by_trip(timetable))
    return materialize(
        route_totals.select(
            *_ROUTE_COLUMNS, "total_departures", F.lit(mart.name).alias("basis")
        )
    )


def build_scheduled_history(route_totals: DataFrame, today: date) -> DataFrame:
    """Build a daily series per route with departures. It is constant, as the timetable is the same every day."""
    route_name = F.coalesce("route_short_name", "route_id").alias("route_short_name")
    value = F.col("total_departures").alias("value")
    active_routes = route_totals.filter("total_departures > 0").select(
        "route_id", route_name, "agency", "basis", value
    )
    return active_routes.withColumn("day", F.explode(history_days(today)))


def forecast_scheduled_demand(route_totals: DataFrame, today: date) -> DataFrame:
    """Forecast departures per route for the week starting `today`. Return no rows if training data is insufficient."""
    history = build_scheduled_history(route_totals, today)
    if not has_min_rows(history, MIN_TRAINING_POINTS):
        log.warning("Too little scheduled service to train the demand model")
        history = history.limit(0)
    predictions = predict(
        SCHEDULED_MODEL.fit(history, (*_ROUTE_COLUMNS, "basis"), today),
        date_sequence(today, HORIZON_DAYS),
        floor=0,
    )
    column_aliases = {
        "predicted": "predicted_departures",
        "lower_bound": "lower_bound",
        "upper_bound": "upper_bound",
    }
    rounded_columns = (
        F.round(column).cast("long").alias(alias)
        for column, alias in column_aliases.items()
    )
    return predictions.select(
        *_ROUTE_COLUMNS, "forecast_date", *rounded_columns, "basis"
    )


def forecast_observed_demand(departures: DataFrame, today: date) -> DataFrame:
    """Forecast the coming week's departures for each regularly observed route, and backtest the past week.

    The `backtest` phase is trained only on the days before the holdout week.
    """
    holdout_start = today - timedelta(HORIZON_DAYS)
    daily_counts = materialize(
        _count_daily_departures(departures, today, holdout_start)
    )
    all_days = daily_counts.withColumn("day", F.explode(history_days(today)))
    history = all_days.selectExpr("route_id", "day", "zeroifnull(by_day[day]) AS value")

    def forecast_week(start: date, phase: str) -> DataFrame:
        models = OBSERVED_MODEL.fit(
            history.filter(F.col("day") < start), ["route_id"], start
        )
        return predict(models, date_sequence(start, HORIZON_DAYS), floor=0).withColumn(
            "phase", F.lit(phase)
        )

    actuals = history.filter(F.col("day") >= holdout_start).toDF(
        "route_id", "forecast_date", "actual_departures"
    )
    predictions = forecast_week(holdout_start, "backtest").union(
        forecast_week(today, "forecast")
    )
    return predictions.join(actuals, ["route_id", "forecast_date"], "left").selectExpr(
        "route_id",
        "forecast_date",
        "phase",
        "actual_departures",
        "mean AS baseline_departures",
        "predicted AS predicted_departures",
        "lower_bound",
        "upper_bound",
    )


def compute_demand_baseline(timetable: Timetable, today: date) -> DataFrame:
    """Count stop times per route and load date as a model-free baseline."""
    stop_times = timetable.stop_times_loaded_since(history_start(today))
    per_trip = stop_times.groupBy(
        "trip_id", F.to_date("loaded_at").alias("forecast_date")
    ).count()
    per_route = (
        per_trip.join(
            timetable.trips.filter("route_id IS NOT NULL").select(
                "trip_id", "route_id"
            ),
            "trip_id",
        )
        .groupBy("route_id", "forecast_date")
        .agg(F.sum("count").alias("predicted_departures"))
    )
    enriched = lookup_join(
        per_route, timetable.routes.select(*_ROUTE_COLUMNS), ["route_id"]
    )
    return enriched.select(*_ROUTE_COLUMNS, "forecast_date", "predicted_departures")


def _count_daily_departures(
    departures: DataFrame, today: date, holdout_start: date
) -> DataFrame:
    """Return one row per regularly observed route, with a map of day to departure count (at most 90 entries)."""
    day = epoch_date("scheduled_departure_time")
    in_history = day.between(history_start(today).date(), today - timedelta(1))
    daily_counts = (
        departures.filter(F.isnotnull("route_id") & in_history)
        .groupBy("route_id", day.alias("day"))
        .count()
    )
    routes = daily_counts.groupBy("route_id").agg(
        F.count_if(F.col("day") < holdout_start).alias("days_seen"),
        F.map_from_entries(F.collect_list(F.struct("day", "count"))).alias("by_day"),
    )
    return routes.filter(F.col("days_seen") >= MIN_BACKTEST_DAYS).drop("days_seen")
