"""Timetable reports with one row per route."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.functions.basics import first_non_empty, or_else, percent
from routeloom.operators.ranking import scalar_aggregate, top
from routeloom.reports.network import (
    ROUTE_NAME_KEY,
    ROUTE_NAME_COLUMNS,
    Network,
    scheduled_revenue,
)
from routeloom.storage.scratch import materialize

DEFAULT_COLOR = "3FB950"
DEFAULT_UTILIZATION = 60.0
# Report name -> (ranking metric, row limit).
SERVICE_RANKINGS = {
    "most_stops": ("stops", 10),
    "most_departures": ("departures", 20),
    "most_revenue": ("estimated_revenue", 10),
}


def display_name(fallback: Column) -> Column:
    return F.coalesce(
        first_non_empty("route_long_name", "route_short_name"), fallback
    ).alias("route_name")


def stop_coverage(routes_df: DataFrame) -> Column:
    """Return a route's stop count as a percentage of the maximum stop count in `routes_df`."""
    return percent("stops", scalar_aggregate(routes_df, F.max("stops")), 0.0).alias(
        "utilization"
    )


def route_listing(network: Network) -> DataFrame:
    """List every route with its names, colour, stop utilization and estimated revenue."""
    departures = F.zeroifnull("departures")
    return network.route_service("left").select(
        "route_id",
        "agency",
        display_name(F.lit("Unknown")),
        "route_short_name",
        F.concat(
            F.lit("#"), first_non_empty("route_color", otherwise=DEFAULT_COLOR)
        ).alias("color"),
        departures.alias("departures"),
        or_else(F.nullifzero("stops") / 10, DEFAULT_UTILIZATION).alias("utilization"),
        scheduled_revenue(departures).alias("revenue"),
    )


def busiest_and_quietest(network: Network, limit: int = 10) -> DataFrame:
    """Return the top and bottom `limit` routes by departures, without computing a full ranking."""
    columns = (
        "route_id",
        "agency",
        display_name(F.col("route_id")),
        "departures",
        "stops",
        "trips",
    )
    served_routes_df = materialize(network.route_service().select(*columns))
    top_df = top(
        served_routes_df, [F.desc("departures"), "route_id", "agency"], limit, "place"
    )
    bottom_df = top(
        served_routes_df,
        ["departures", F.desc("route_id"), F.desc("agency")],
        limit,
        "place",
    )
    bottom_overall_rank = (
        scalar_aggregate(served_routes_df, F.count("*")) + 1 - F.col("place")
    )

    def with_category_and_rank(
        routes_df: DataFrame, category: str, rank: Column
    ) -> DataFrame:
        label_columns = F.lit(category).alias("category"), rank.cast("long").alias(
            "overall_rank"
        )
        return routes_df.select(*label_columns, *served_routes_df.columns)

    ranked_df = with_category_and_rank(top_df, "top", F.col("place")).union(
        with_category_and_rank(bottom_df, "bottom", bottom_overall_rank)
    )
    return ranked_df.select("*", stop_coverage(served_routes_df))


def coverage_by_name(network: Network) -> DataFrame:
    """Return stop coverage by route name. An agency's routes with identical names are grouped together."""
    named_routes_df = _aggregate_by_route_name(network)
    name_columns = (
        "route_long_name",
        "route_short_name",
        "agency",
        display_name(F.lit("Unknown")),
    )
    return named_routes_df.select(
        *name_columns, "stops", "departures", stop_coverage(named_routes_df)
    )


def service_rankings(network: Network) -> DataFrame:
    """Return the top named routes by stop count, departures and estimated revenue."""
    named_routes_df = _aggregate_by_route_name(network).withColumn(
        "estimated_revenue", scheduled_revenue(F.col("departures"))
    )
    ranking_dfs = (
        top(
            named_routes_df, [F.desc(metric), *ROUTE_NAME_KEY], limit, "report_rank"
        ).select(F.lit(report).alias("report"), "*")
        for report, (metric, limit) in SERVICE_RANKINGS.items()
    )
    return reduce(DataFrame.union, ranking_dfs)


def _aggregate_by_route_name(network: Network) -> DataFrame:
    """Count stops and departures by route name. Null stop IDs are not counted but still mark the route as served."""
    has_stop = F.isnotnull("stop_id").cast("long")
    route_stops_df = network.calls_by("stop_id").withColumn(
        "departures", F.col("departures") * has_stop
    )
    return materialize(
        network.reach_by(ROUTE_NAME_COLUMNS, route_stops_df, stops=has_stop)
    )
