"""Hourly fallback forecasts based on 30-day historical profiles, with no trained model required."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.functions.agencies import matches_agency
from routeloom.functions.basics import or_else, floor_divide
from routeloom.functions.clock import (
    MINUTE,
    day_of_week,
    epoch_date,
    epoch_hour,
    hour_sequence,
)
from routeloom.functions.service import MAX_TYPICAL_DELAY, is_rush_hour

PROFILE_LOOKBACK = timedelta(days=30)
# Fallback for a weekday and hour with no observations.
DEFAULT_HOURLY_DEPARTURES = 50


def forecast_demand_by_profile(
    departures: DataFrame, now: datetime, hours: int = 24, agency: str | None = None
) -> DataFrame:
    """Forecast hourly departures from the 30-day total for the same weekday and hour."""
    history = departures.filter(
        matches_agency(agency) & _in_profile_window(now)
    ).groupBy(
        F.weekday(epoch_date("scheduled_departure_time")).alias("weekday"),
        epoch_hour("scheduled_departure_time").alias("hour"),
    )
    horizon = departures.sparkSession.tvf.explode(hour_sequence(now, hours)).toDF(
        "forecast_time"
    )
    multiplier_tenths = F.when(is_rush_hour("hour"), 13).otherwise(8)
    return (
        horizon.withColumns(
            {"weekday": F.weekday("forecast_time"), "hour": F.hour("forecast_time")}
        )
        .join(history.count(), ["weekday", "hour"], "left")
        .select(
            "forecast_time",
            F.zeroifnull("count").alias("history_count"),
            floor_divide(
                or_else("count", DEFAULT_HOURLY_DEPARTURES) * multiplier_tenths, 10
            ).alias("predicted_departures"),
        )
    )


def build_weekly_profile(
    departures: DataFrame, now: datetime, agency: str | None = None
) -> DataFrame:
    """Count departures per agency, weekday and hour, and average them over the dates with departures."""
    day = epoch_date("scheduled_departure_time")
    hour = epoch_hour("scheduled_departure_time")
    recent_departures = departures.filter(
        matches_agency(agency) & _in_profile_window(now)
    )
    hourly_counts = recent_departures.groupBy(
        "agency", day.alias("day"), hour.alias("hour_of_day")
    ).count()
    return hourly_counts.groupBy(
        "agency", day_of_week("day").alias("day_of_week"), "hour_of_day"
    ).agg(
        F.sum("count").alias("departures"),
        F.count("*").alias("dates_seen"),
        F.avg("count").alias("avg_departures"),
    )


def forecast_delay_by_profile(
    departures: DataFrame, now: datetime, hours: int = 24, route_id: str | None = None
) -> DataFrame:
    """Forecast each route's hourly delay in minutes as its mean typical positive delay, or 0 if there is none."""
    route_filter = (
        F.isnotnull("route_id") if route_id is None else F.col("route_id") == route_id
    )
    typical_delay = F.when(
        _in_profile_window(now) & F.col("delay_seconds").between(1, MAX_TYPICAL_DELAY),
        F.col("delay_seconds"),
    )
    delays = departures.filter(route_filter).select(
        "route_id",
        epoch_hour("scheduled_departure_time").alias("hour"),
        typical_delay.alias("delay"),
    )
    avg_delay_by_hour = F.array(
        *(F.expr(f"avg(delay) FILTER (WHERE hour = {hour})") for hour in range(24))
    )
    return (
        delays.groupBy("route_id")
        .agg(avg_delay_by_hour.alias("by_hour"))
        .withColumn("forecast_time", F.explode(hour_sequence(now, hours)))
        .select(
            "route_id",
            "forecast_time",
            (F.zeroifnull(F.get("by_hour", F.hour("forecast_time"))) / MINUTE).alias(
                "predicted_delay_minutes"
            ),
        )
    )


def _in_profile_window(now: datetime) -> Column:
    return F.col("scheduled_departure_time") >= int(
        (now - PROFILE_LOOKBACK).timestamp()
    )
