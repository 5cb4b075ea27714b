"""Daily forecasts of each route's mean delay."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom.forecasting.trend_model import TrendModel, predict
from routeloom.forecasting.windows import (
    HORIZON_DAYS,
    MIN_BACKTEST_DAYS,
    MIN_TRAINING_POINTS,
    has_min_rows,
    history_start,
)
from routeloom.functions.clock import date_sequence
from routeloom.raw.current import deduplicate_routes_by_id

log = logging.getLogger(__name__)

# A single vehicle breakdown can skew a daily mean, and delays drift slowly.
DELAY_MODEL = TrendModel(
    half_life_days=56, slope_penalty=3_000, weekday_prior=1, outlier_fence=1.5
)
MIN_DAILY_REPORTS = 5
MIN_SERIES_DAYS = 2


def compute_daily_delays(departures: DataFrame, today: date) -> DataFrame:
    """Build the training series: mean delay per route and load date, for days with enough reports."""
    grouped = (
        _filter_recent_delays(departures, today)
        .filter("route_id IS NOT NULL")
        .groupBy("route_id", "load_date")
    )
    series = grouped.agg(
        F.count("*").alias("report_count"),
        F.avg("delay_seconds").alias("avg_delay_seconds"),
    )
    return series.filter(F.col("report_count") >= MIN_DAILY_REPORTS)


def forecast_delays(series: DataFrame, routes: DataFrame, today: date) -> DataFrame:
    """Forecast the week after each series' last day, excluding dates before `today`.

    Return no rows unless the series have at least ten daily points in total, and thus at least fifty reports.
    """
    if not has_min_rows(series, MIN_TRAINING_POINTS):
        log.warning("Too few delay reports to train the delay model")
        series = series.limit(0)
    models = _fit(series, today, MIN_SERIES_DAYS).join(
        deduplicate_routes_by_id(routes, "route_short_name"), "route_id", "left"
    )
    predictions = predict(
        models, date_sequence(F.date_add("last_day", 1), HORIZON_DAYS)
    )
    return predictions.filter(F.col("forecast_date") >= today).selectExpr(
        "route_id",
        "coalesce(route_short_name, route_id) AS route_short_name",
        "coalesce(agency, 'UNKNOWN') AS agency",
        "forecast_date",
        "predicted AS predicted_avg_delay",
        # The model's errors are symmetric, so its mean is also its median.
        "predicted AS predicted_median_delay",
        "lower_bound",
        "upper_bound",
    )


def backtest_delays(series: DataFrame, today: date) -> DataFrame:
    """Predict the week before `today` from earlier data, and return it with actuals and a mean baseline."""
    holdout_start = today - timedelta(HORIZON_DAYS)
    models = _fit(
        series.filter(F.col("load_date") < holdout_start),
        holdout_start,
        MIN_BACKTEST_DAYS,
    )
    predictions = predict(models, date_sequence(holdout_start, HORIZON_DAYS))
    actuals = series.filter(F.col("load_date") >= holdout_start).withColumnRenamed(
        "load_date", "forecast_date"
    )
    return predictions.join(actuals, ["route_id", "forecast_date"]).selectExpr(
        "route_id",
        "forecast_date",
        "avg_delay_seconds AS actual_delay",
        "mean AS baseline_delay",
        "predicted AS predicted_delay",
        "lower_bound",
        "upper_bound",
    )


def compute_delay_baseline(departures: DataFrame, today: date) -> DataFrame:
    """Compute mean and exact median delay per route and load date as a model-free baseline."""
    recent_delays = _filter_recent_delays(departures, today).withColumnRenamed(
        "load_date", "forecast_date"
    )
    return recent_delays.groupBy(
        "route_id", "route_short_name", "agency", "forecast_date"
    ).agg(
        F.avg("delay_seconds").alias("predicted_avg_delay"),
        F.median("delay_seconds").alias("predicted_median_delay"),
    )


def _filter_recent_delays(departures: DataFrame, today: date) -> DataFrame:
    is_recent = F.col("load_timestamp") >= history_start(today)
    return departures.filter(is_recent & F.isnotnull("delay_seconds")).withColumn(
        "load_date", F.to_date("load_timestamp")
    )


def _fit(series: DataFrame, as_of: date, min_days: int) -> DataFrame:
    history = series.selectExpr(
        "route_id", "load_date AS day", "avg_delay_seconds AS value"
    )
    return DELAY_MODEL.fit(history, ["route_id"], as_of).filter(
        F.col("days") >= min_days
    )
