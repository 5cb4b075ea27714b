"""Punctuality per stop, for the map."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom.functions.basics import first_match, first_non_empty, percent
from routeloom.functions.service import is_punctual
from routeloom.operators.joins import lookup_join

# Minimum on-time percentage -> performance band in the map legend.
PERFORMANCE_BANDS = {90: "excellent", 75: "good", 60: "poor", 0: "very_poor"}


def punctuality_by_stop(departures_df: DataFrame, stops_df: DataFrame) -> DataFrame:
    """Compute punctuality for every stop with live departures.

    Names and coordinates come from the timetable where available. Stops with no measured delays are 100% on time.
    """
    metrics_df = (
        departures_df.filter("stop_id IS NOT NULL")
        .groupBy("stop_id")
        .agg(
            F.max("stop_name").alias("reported_name"),
            F.count("*").alias("departures"),
            F.count("delay_seconds").alias("measured_departures"),
            percent(F.count_if(is_punctual()), F.count("delay_seconds"), 100.0).alias(
                "on_time_pct"
            ),
            F.zeroifnull(F.avg("delay_seconds")).alias("avg_delay_seconds"),
        )
    )
    band = first_match(
        (F.col("on_time_pct") >= threshold, name)
        for threshold, name in PERFORMANCE_BANDS.items()
    )
    return lookup_join(
        metrics_df,
        stops_df.select("stop_id", "stop_name", "stop_lat", "stop_lon"),
        ["stop_id"],
    ).select(
        "stop_id",
        first_non_empty("stop_name", "reported_name", otherwise="Unknown Stop").alias(
            "stop_name"
        ),
        "stop_lat",
        "stop_lon",
        "departures",
        "measured_departures",
        "on_time_pct",
        "avg_delay_seconds",
        band.alias("performance_band"),
    )
