"""Reports on archived departures, routes and stops."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom import tables
from routeloom.archive.backfill import UNKNOWN_AGENCY
from routeloom.functions.agencies import (
    ALL_AGENCIES,
    id_prefix,
    matches_agency,
    watched_agency,
)
from routeloom.functions.basics import clamp, first_non_empty, or_else, percent
from routeloom.functions.clock import MINUTE
from routeloom.functions.service import MAX_TYPICAL_DELAY, is_punctual, score_band
from routeloom.operators.ranking import scalar_aggregate
from routeloom.sources.documents import extract_nearby_stops
from routeloom.storage.scratch import materialize

HISTORY_ORIGINS = (tables.POLLED, tables.SCHEDULED, tables.MESSAGED)


def compute_agency_kpis(departures: DataFrame, routes: DataFrame) -> DataFrame:
    """Compute volume, punctuality and mean delay per agency. The mean excludes negative and extreme delays."""
    delay = F.col("delay_seconds")
    departure_stats = departures.groupBy("agency").agg(
        F.count("*").alias("total_departures"),
        percent(F.count_if(is_punctual()), F.count(delay)).alias("on_time_pct"),
        (F.avg(F.when(delay.between(0, MAX_TYPICAL_DELAY), delay)) / MINUTE).alias(
            "avg_delay_minutes"
        ),
    )
    route_counts = routes.groupBy("agency").agg(F.count("*").alias("active_routes"))
    return (
        route_counts.join(departure_stats, "agency", "full")
        .fillna({"on_time_pct": 100.0})
        .fillna(0)
    )


def compute_route_ratings(
    departures: DataFrame, routes: DataFrame, agency: str | None = ALL_AGENCIES
) -> DataFrame:
    """Compute each route's punctuality, reliability from mean delay, and volume relative to the busiest route."""
    per_route = departures.groupBy("route_id").agg(
        F.count("*").alias("total_departures"),
        F.count_if(is_punctual()).alias("punctual"),
        F.avg("delay_seconds").alias("mean_delay"),
    )
    route_stats = materialize(per_route)
    on_time_pct = F.when(
        F.isnotnull("mean_delay"), percent("punctual", "total_departures")
    ).otherwise(100.0)
    routes_with_stats = routes.filter(matches_agency(agency)).join(
        route_stats, "route_id", "left"
    )
    return routes_with_stats.select(
        "route_id",
        "route_name",
        "agency",
        F.zeroifnull("total_departures").alias("total_departures"),
        on_time_pct.alias("on_time_pct"),
        # The score falls linearly from 100 to 0 at a mean delay of five minutes.
        clamp(100 - F.zeroifnull("mean_delay") / 3, 0.0, 100.0).alias("reliability"),
        percent(
            "total_departures",
            scalar_aggregate(route_stats, F.max("total_departures")),
            0.0,
        ).alias("utilization"),
        score_band(on_time_pct, best="healthy").alias("status"),
    )


def summarize_route_history(departures: DataFrame) -> DataFrame:
    """Return each route's departure counts by origin, most frequent city, and health based on observed delays."""
    delay = F.when(F.col("origin") != tables.SCHEDULED, F.col("delay_seconds"))
    count_aggs = {
        f"{origin}_departures": F.count_if(F.col("origin") == origin)
        for origin in HISTORY_ORIGINS
    }
    delay_aggs = {
        "measured": F.count(delay),
        "punctual": F.count_if(is_punctual(delay)),
        "delay": F.sum(delay * 1.0),
    }
    by_city = departures.groupBy("route_id", "city").agg(
        F.count("*").alias("rows"),
        *(expr.alias(name) for name, expr in (count_aggs | delay_aggs).items()),
    )
    most_frequent_city = F.min(
        F.when(F.col("city") != "", F.struct(-F.col("rows"), "city"))
    ).city
    routes = by_city.groupBy("route_id").agg(
        or_else(most_frequent_city, "Unknown").alias("city"),
        *(F.sum(name).alias(name) for name in count_aggs),
        percent(F.sum("punctual"), F.sum("measured"), 100.0).alias("on_time_pct"),
        F.zeroifnull(F.try_divide(F.sum("delay"), F.sum("measured"))).alias(
            "avg_delay_seconds"
        ),
    )
    return routes.withColumn("status", score_band("on_time_pct", best="healthy"))


def compute_stop_activity(
    departures: DataFrame, stops: DataFrame, agency: str | None = ALL_AGENCIES
) -> DataFrame:
    """Return each stop with its observed departure count."""
    departure_counts = departures.groupBy("stop_id").agg(
        F.count("*").alias("departures"), F.lit("active").alias("status")
    )
    stops_with_counts = stops.filter(matches_agency(agency)).join(
        departure_counts, "stop_id", "left"
    )
    return stops_with_counts.fillna({"departures": 0, "status": "inactive"})


def summarize_cities(stops: DataFrame) -> DataFrame:
    """Count stops and distinct agencies per city, excluding stops without a city name."""
    count_aggs = F.count("*").alias("stops"), F.count_distinct("agency").alias(
        "agencies"
    )
    return stops.filter("city != ''").groupBy("city").agg(*count_aggs).orderBy("city")


def count_stops_by_place_and_operator(
    stop_files: DataFrame, watched: Sequence[str]
) -> DataFrame:
    """Polled stops per place and operator, with the watched agency that each operator's name suggests."""
    operator = F.coalesce(
        F.get("stop.agencies", 0)["name"],
        id_prefix("stop.global_stop_id", UNKNOWN_AGENCY),
    )
    stop_counts = (
        extract_nearby_stops(stop_files)
        .groupBy(
            or_else("location.name", "Unknown").alias("location_name"),
            operator.alias("agency"),
        )
        .agg(
            F.count("*").alias("sightings"),
            F.count_distinct(first_non_empty("stop.global_stop_id")).alias("stops"),
        )
    )
    target_agency = watched_agency("agency", watched).alias("target_agency")
    return stop_counts.select(
        "location_name", "agency", target_agency, "sightings", "stops"
    )
