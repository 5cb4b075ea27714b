"""Estimated vehicle occupancy per route and hour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom.functions.basics import percent
from routeloom.functions.keys import surrogate_key
from routeloom.functions.service import estimated_occupancy
from routeloom.marts.grain import (
    ROUTE_HOUR_KEY,
    name_and_last_update_aggs,
    with_route_hour,
)

# Occupancy thresholds as fractions of vehicle capacity.
CROWDED_THRESHOLD = 0.9
NEAR_CAPACITY_THRESHOLD = 0.75
LOW_OCCUPANCY_THRESHOLD = 0.25


def crowding_mart(departures: DataFrame) -> DataFrame:
    """Compute occupancy statistics, capacity utilization and real-time coverage per route and hour."""
    occupancy = F.col("occupancy")
    levels = {
        "crowded": occupancy >= CROWDED_THRESHOLD,
        "near_capacity": occupancy >= NEAR_CAPACITY_THRESHOLD,
        "low_occupancy": occupancy <= LOW_OCCUPANCY_THRESHOLD,
    }
    hourly_stats = (
        with_route_hour(departures.filter("scheduled_departure_time IS NOT NULL"))
        .withColumn("occupancy", estimated_occupancy("departure_hour", "delay_seconds"))
        .groupBy(*ROUTE_HOUR_KEY)
        .agg(
            *name_and_last_update_aggs(),
            F.count("*").alias("total_departures"),
            F.count_if("is_real_time").alias("realtime_departures"),
            F.avg(occupancy).alias("avg_occupancy_ratio"),
            F.median(occupancy).alias("median_occupancy_ratio"),
            F.max(occupancy).alias("max_occupancy_ratio"),
            *(
                F.count_if(condition).alias(f"{level}_count")
                for level, condition in levels.items()
            ),
        )
    )
    return hourly_stats.select(
        surrogate_key(*ROUTE_HOUR_KEY).alias("id"),
        "route_global_id",
        "route_short_name",
        "departure_date",
        "departure_hour",
        "total_departures",
        "realtime_departures",
        "avg_occupancy_ratio",
        "median_occupancy_ratio",
        "max_occupancy_ratio",
        *(f"{level}_count" for level in levels),
        *(
            percent(f"{level}_count", "total_departures").alias(f"{level}_pct")
            for level in levels
        ),
        (F.col("avg_occupancy_ratio") * 100).alias("capacity_utilization_score"),
        percent("realtime_departures", "total_departures").alias("realtime_pct"),
        "last_update",
    )
