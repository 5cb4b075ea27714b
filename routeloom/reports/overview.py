"""Timetable reports at the network, agency, hour and stop level."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.functions.basics import clamp, first_match, first_non_empty, floor_divide
from routeloom.functions.clock import HOUR, clock_seconds
from routeloom.functions.labels import route_type_or_number
from routeloom.functions.service import is_rush_hour
from routeloom.operators.joins import lookup_join
from routeloom.operators.ranking import scalar_aggregate, top_per_group
from routeloom.raw.current import Timetable
from routeloom.reports.health import ASSUMED_ON_TIME_PCT
from routeloom.reports.live import ACTIVE_FOR, last_seen
from routeloom.reports.network import Network
from routeloom.storage.scratch import materialize

# Map legend labels, keyed by the inclusive upper bound on departures.
DEMAND_BANDS = {1: "1", 10: "2-10", 50: "11-50"}
TOP_DEMAND_BAND = "51+"


def headline_figures(network: Network) -> DataFrame:
    """Return one row of active route and departure counts. The on-time rate is assumed, as timetables have no delays."""
    return network.departures_by().agg(
        F.count_distinct("route_id").alias("active_routes"),
        F.zeroifnull(F.sum("departures")).alias("total_departures"),
        F.lit(ASSUMED_ON_TIME_PCT).alias("on_time_performance"),
    )


def data_status_summary(
    timetable: Timetable, landed: DataFrame, now: datetime
) -> DataFrame:
    """Return one row with current timetable counts and the freshness of the live report stream."""
    recent_count = F.count_if(last_seen() >= now - ACTIVE_FOR)
    stream_stats = landed.agg(
        F.count("*").alias("landed_reports"),
        recent_count.alias("recent_reports"),
        F.when(recent_count > 0, "active").otherwise("inactive").alias("stream_status"),
        F.max("consumed_at").alias("last_landed_at"),
    )
    return stream_stats.select(
        scalar_aggregate(timetable.routes, F.count_distinct("agency")).alias(
            "agencies"
        ),
        scalar_aggregate(timetable.routes, F.count("*")).alias("routes"),
        scalar_aggregate(timetable.stops, F.count("*")).alias("stops"),
        scalar_aggregate(timetable.stop_times, F.count("*")).alias("stop_times"),
        "*",
    )


def hourly_service(network: Network) -> DataFrame:
    """Count departures and active routes for each of the 24 hours, with an estimate based on the daily total."""
    hour = (
        (clock_seconds("departure_time", below_hours=24) / HOUR)
        .cast("int")
        .alias("hour_of_day")
    )
    agg_exprs = F.sum("departures").alias("departures"), F.count_distinct(
        "route_id"
    ).alias("routes")
    hourly_counts = materialize(
        network.departures_by(hour).groupBy("hour_of_day").agg(*agg_exprs)
    )
    hourly_avg = floor_divide(scalar_aggregate(hourly_counts, F.sum("departures")), 24)
    weight_tenths = F.when(is_rush_hour("hour_of_day"), 18).otherwise(6)
    all_hours = hourly_counts.sparkSession.range(0, 24, numPartitions=1).selectExpr(
        "CAST(id AS int) AS hour_of_day"
    )
    return (
        all_hours.join(hourly_counts, "hour_of_day", "left")
        .select(
            "hour_of_day",
            F.format_string("%02d:00", "hour_of_day").alias("hour_label"),
            "departures",
            "routes",
            floor_divide(hourly_avg * weight_tenths, 10).alias("estimated_departures"),
        )
        .fillna(0)
    )


def stop_markers(network: Network) -> DataFrame:
    """Return map marker attributes, with one row per served stop and serving agency."""
    served_stops = (
        network.departures_by("stop_id")
        .groupBy("stop_id", "agency")
        .agg(
            F.sum("departures").alias("departures"), F.count("*").alias("routes_served")
        )
    )
    stop_locations = network.timetable.stops.select(
        "stop_id", "stop_name", "stop_lat", "stop_lon"
    )
    band = first_match(
        (
            (F.col("departures") <= upper, label)
            for upper, label in DEMAND_BANDS.items()
        ),
        TOP_DEMAND_BAND,
    )
    return lookup_join(served_stops, stop_locations, ["stop_id"], "inner").select(
        "stop_id",
        "agency",
        first_non_empty("stop_name", otherwise="Unknown Stop").alias("stop_name"),
        "stop_lat",
        "stop_lon",
        "departures",
        "routes_served",
        band.alias("demand_band"),
        clamp(F.sqrt(F.col("departures") / 10), 8.0, 25.0).alias("marker_size"),
    )


def agency_totals(network: Network) -> DataFrame:
    """Return route, served stop and departure counts per agency, with the centroid of its stops."""
    has_valid_coords = F.expr(
        "stop_lat BETWEEN -90 AND 90 AND stop_lon BETWEEN -180 AND 180"
    )
    stop_locations = network.timetable.stops.select(
        "stop_id", "stop_lat", "stop_lon", F.lit(1).alias("known")
    )
    stop_totals = network.reach_by(
        ["agency"],
        lookup_join(network.calls_by("stop_id"), stop_locations, ["stop_id"]),
        known=F.col("known"),
        located=has_valid_coords.cast("int"),
        lat=F.when(has_valid_coords, F.col("stop_lat")),
        lon=F.when(has_valid_coords, F.col("stop_lon")),
    )
    route_counts = network.routes.groupBy("agency").agg(
        F.count("*").alias("route_count"), F.max("loaded_at").alias("last_loaded_at")
    )
    return route_counts.join(stop_totals, "agency", "left").select(
        "agency",
        "route_count",
        F.zeroifnull("known").alias("stop_count"),
        F.zeroifnull("departures").alias("departure_count"),
        F.try_divide("lat", "located").alias("center_lat"),
        F.try_divide("lon", "located").alias("center_lon"),
        "last_loaded_at",
    )


def service_by_mode(network: Network) -> DataFrame:
    """Count routes and scheduled departures by agency and transit mode."""
    by_mode = network.route_service("left").groupBy(
        "agency", route_type_or_number("route_type").alias("mode")
    )
    return by_mode.agg(
        F.count("*").alias("routes"),
        F.zeroifnull(F.sum("departures")).alias("departures"),
    )


def sample_timetable_rows(timetable: Timetable, limit: int = 5) -> DataFrame:
    """Return the first `limit` routes, stops and stop times for each agency."""

    def preview(
        kind: str, df: DataFrame, order_cols: list[str], detail_col: str
    ) -> DataFrame:
        sample = top_per_group(
            df,
            ["agency"],
            [F.asc_nulls_last(column) for column in order_cols],
            limit,
            "sample_no",
        )
        return sample.select(
            "agency", F.lit(kind), "sample_no", order_cols[0], detail_col
        )

    samples = (
        preview("route", timetable.routes, ["route_id"], "route_long_name"),
        preview("stop", timetable.stops, ["stop_id"], "stop_name"),
        preview(
            "stop_time",
            timetable.stop_times,
            ["trip_id", "stop_sequence", "stop_id"],
            "departure_time",
        ),
    )
    return reduce(DataFrame.union, samples).toDF(
        "agency", "kind", "sample_no", "item_id", "detail"
    )


def approx_distinct_stops_and_trips(
    landed_stop_times: DataFrame, sketch_bits: int = 14
) -> DataFrame:
    """Estimate distinct stop and trip counts per agency and overall, across all feed versions.

    Theta sketches keep the smallest 2**`sketch_bits` hashes. They are exact up to that cardinality
    and within about 1% above it, are independent of row order, and can be merged for the network total.
    """

    def build_sketch(column: str) -> Column:
        # Prefix the ids because sketches ignore empty strings, which are valid ids here.
        return F.theta_sketch_agg(F.concat(F.lit("#"), column), sketch_bits).alias(
            column
        )

    def estimate_distinct(column: str) -> Column:
        return F.theta_sketch_estimate(F.theta_union_agg(column, sketch_bits))

    sketches = landed_stop_times.groupBy("agency").agg(
        F.count("*").alias("rows"), build_sketch("stop_id"), build_sketch("trip_id")
    )
    agg_exprs = (
        F.zeroifnull(F.sum("rows")).alias("stop_time_rows"),
        estimate_distinct("stop_id").alias("approx_stops"),
        estimate_distinct("trip_id").alias("approx_trips"),
    )
    agency_stats = (
        sketches.groupBy("agency").agg(*agg_exprs).selectExpr("'agency' AS scope", "*")
    )
    return agency_stats.union(
        sketches.agg(*agg_exprs).selectExpr("'network'", "CAST(NULL AS string)", "*")
    )
