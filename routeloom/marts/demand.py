"""Daily departures per stop and route."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.functions.basics import first_match, percent
from routeloom.functions.clock import day_of_week
from routeloom.functions.keys import surrogate_key
from routeloom.functions.service import day_period
from routeloom.marts.grain import ROUTE_DAY_KEY, with_route_hour
from routeloom.operators.joins import lookup_join, semi_join
from routeloom.raw.current import deduplicate_routes_by_id

# Maps the minimum number of daily departures to an intensity score.
INTENSITY_SCORES = {100: 100, 50: 80, 20: 60, 10: 40, 5: 20, 0: 10}

_STOP_DAY_KEY = ("stop_global_id", *ROUTE_DAY_KEY)
_PERIODS = ("am_peak", "pm_peak", "midday", "evening", "overnight")
_STOP_DETAIL_COLUMNS = ("stop_lat", "stop_lon", "location_type", "parent_station")
_ROUTE_DETAIL_COLUMNS = ("route_long_name", "agency", "route_type")


def demand_mart(
    departures: DataFrame, stops: DataFrame, routes: DataFrame
) -> DataFrame:
    """Count departures per stop, route and day, split by time of day and enriched with timetable attributes."""
    return with_timetable_details(_aggregate_daily_counts(departures), stops, routes)


def with_timetable_details(
    daily_counts: DataFrame, stops: DataFrame, routes: DataFrame
) -> DataFrame:
    """Build mart rows from daily counts, or refresh the dimension attributes of existing mart rows."""
    return _join_dimensions(
        daily_counts.drop(*_STOP_DETAIL_COLUMNS, *_ROUTE_DETAIL_COLUMNS), stops, routes
    ).select(
        surrogate_key(*_STOP_DAY_KEY).alias("id"),
        "stop_global_id",
        "stop_name",
        *_STOP_DETAIL_COLUMNS,
        "route_global_id",
        "route_short_name",
        *_ROUTE_DETAIL_COLUMNS,
        "departure_date",
        day_of_week("departure_date").alias("departure_day_of_week"),
        F.dayname("departure_date").alias("departure_day_name"),
        "total_departures",
        *(f"{period}_departures" for period in _PERIODS),
        "avg_hourly_departures",
        "max_hourly_departures",
        percent(
            F.expr("am_peak_departures + pm_peak_departures"), "total_departures"
        ).alias("peak_pct"),
        intensity_score(F.col("total_departures")).alias("demand_intensity_score"),
        "last_update",
    )


def redescribed_rows(mart: DataFrame, stops: DataFrame, routes: DataFrame) -> DataFrame:
    """Return the mart rows with stale stop or route attributes, updated from the current timetable."""
    key_cols = ("stop_global_id", "route_global_id")
    detail_cols = (*_STOP_DETAIL_COLUMNS, *_ROUTE_DETAIL_COLUMNS)
    existing = mart.select(*key_cols, F.struct(*detail_cols).alias("stored")).distinct()
    stale = _join_dimensions(existing, stops, routes).filter(
        F.col("stored") != F.struct(*detail_cols)
    )
    return with_timetable_details(
        semi_join(mart, stale.select(*key_cols)), stops, routes
    )


def intensity_score(departures: Column) -> Column:
    return first_match(
        (departures >= threshold, score)
        for threshold, score in INTENSITY_SCORES.items()
    )


def _join_dimensions(df: DataFrame, stops: DataFrame, routes: DataFrame) -> DataFrame:
    stop_dim = stops.selectExpr("stop_id AS stop_global_id", *_STOP_DETAIL_COLUMNS)
    route_dim = deduplicate_routes_by_id(
        routes, "route_long_name", "route_type"
    ).withColumnRenamed("route_id", "route_global_id")
    return lookup_join(
        lookup_join(df, stop_dim, ["stop_global_id"]), route_dim, ["route_global_id"]
    )


def _aggregate_daily_counts(departures: DataFrame) -> DataFrame:
    hourly_counts = (
        with_route_hour(
            departures.filter("stop_id IS NOT NULL AND route_id IS NOT NULL")
        )
        .withColumnRenamed("stop_id", "stop_global_id")
        .groupBy(*_STOP_DAY_KEY, "departure_hour")
        .agg(
            *_max_aggs("stop_name", "route_short_name", "load_timestamp"),
            F.count("*").alias("departures"),
        )
        .withColumns(
            {
                "period": day_period("departure_hour"),
                "last_update": F.col("load_timestamp"),
            }
        )
    )
    return hourly_counts.groupBy(*_STOP_DAY_KEY).agg(
        *_max_aggs("stop_name", "route_short_name", "last_update"),
        F.sum("departures").alias("total_departures"),
        *(
            F.expr(
                f"sum(if(period = '{period}', departures, 0)) AS {period}_departures"
            )
            for period in _PERIODS
        ),
        F.avg("departures").alias("avg_hourly_departures"),
        F.max("departures").alias("max_hourly_departures"),
    )


def _max_aggs(*column_names: str) -> list[Column]:
    return [F.max(name).alias(name) for name in column_names]
