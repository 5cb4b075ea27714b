"""Roll platforms, entrances and boarding areas up to their stations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom.operators.hierarchy import resolve_roots
from routeloom.operators.joins import lookup_join
from routeloom.storage.scratch import Scratch


def roll_up_stops_to_stations(
    stops: DataFrame, stop_times: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return each stop with its root station and the departure counts for both.

    Stops whose parent chain contains a cycle have no root station.
    """
    departure_counts = stop_times.groupBy("stop_id").agg(
        F.count("*").alias("own_departures")
    )
    valid_stops = stops.filter("stop_id IS NOT NULL").select(
        "stop_id", "stop_name", "parent_station"
    )
    stops_with_counts = scratch.keep(
        valid_stops.join(departure_counts, "stop_id", "left").fillna(
            {"own_departures": 0}
        )
    )

    edges = stops_with_counts.selectExpr(
        "stop_id AS node", "nullif(parent_station, '') AS parent"
    )
    roots = resolve_roots(edges, scratch).toDF("stop_id", "root_stop_id", "depth")
    stops_with_roots = stops_with_counts.join(roots, "stop_id", "left")
    station_totals = stops_with_roots.groupBy("root_stop_id").agg(
        F.max(F.when(F.col("depth") == 0, F.col("stop_name"))).alias("root_stop_name"),
        F.sum("own_departures").alias("station_departures"),
    )
    return lookup_join(stops_with_roots, station_totals, ["root_stop_id"]).select(
        "stop_id",
        "root_stop_id",
        "root_stop_name",
        "depth",
        "own_departures",
        "station_departures",
    )
